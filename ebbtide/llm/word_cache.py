"""A bounded memory of per-word results, for tokenizers inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

#: Words a worker remembers. Frequent words come early and stay.
REMEMBERED_WORDS = 500_000


class WordCache(dict):
    """Results by word; ``compute`` gives that of a word not met before."""

    def __init__(self, compute: Callable[[bytes], object]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: bytes) -> object:
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 2):
                self.popitem()  # the newest first
        result = self[word] = self.compute(word)
        return result
