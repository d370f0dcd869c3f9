"""Token counts of texts under a SentencePiece BPE model, without encoding them.

The models this works for mark spaces with ``▁`` and never merge across the
start of a run of spaces, so a text's tokens are those of its words, each with
the spaces before it. Most words are in the vocabulary as they stand. Which of
those strings really come out as one token is proven once, before counting, by
encoding each of them alone. In a text, such words count 1 by a lookup; only
the others go through the merges, each once for all its occurrences that a
worker meets.

Results for unusual rows: NULL and empty texts have 0 bytes and 0 tokens;
repeated rows get equal counts; control strings such as ``<s>`` inside a text
are ordinary text, as in the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ebbtide.llm.common import read_table
from ebbtide.llm.word_cache import WordCache

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

MARK = "▁"
SPACED_WORD = re.compile(rb" +[^ ]*")


def whole_tokens(model: bytes) -> list[bytes]:
    """Vocabulary strings that are one token when they follow a single space.

    Raises an error for a vocabulary with spaces inside or after words, since
    words could then not be counted one by one.
    """
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces):
        raise ValueError("the vocabulary joins words")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == MARK and p[1] != MARK]
    return [w.encode() for w, ids in zip(words, processor.encode(words, num_threads=1))
            if len(ids) == 1]


class TokenCounter:
    """Counts tokens by word; ``proven`` words are known to be one token each."""

    def __init__(self, model: bytes, proven: list[bytes]):
        encode = SentencePieceProcessor(model_proto=model).encode
        # The model puts a space before each text; a word's own first space stands for it.
        self.cache = WordCache(lambda word: len(encode(word.decode())))
        self.cache.update(dict.fromkeys(proven, 1))
        self.cache[b""] = 1  # a single space with no word after it

    def words(self, text: bytes) -> list[bytes]:
        """The text cut before each run of spaces; every part less one space."""
        if not text:
            return []
        text = text.replace(MARK.encode(), b" ")
        if b"  " in text or text[0] == 32:
            return [w[1:] for w in SPACED_WORD.findall(b" " + text)]
        return text.split(b" ")

    def count(self, text: bytes | None) -> int:
        return sum(map(self.cache.__getitem__, self.words(text or b"")))


@lru_cache(maxsize=1)
def _worker_counter(model: bytes, proven: tuple[bytes, ...]) -> TokenCounter:
    """Kept by a worker from task to task, with the words it has met."""
    return TokenCounter(model, list(proven))


def token_counts(docs: DataFrame, model: bytes, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) per document, over its whole text."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast((model, tuple(whole_tokens(model))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(*shared.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            tokens = [counter.count(text.as_py()) for text in texts]
            sizes = np.array([len(text.as_py() or b"") for text in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    The model is read from the folder in environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as source:
        model = source.read()
    counts = token_counts(read_table(spark, data_dir, "documents"), model)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
