"""Find benchmark items inside documents, allowing a few edits.

An item may occur with up to one edit (a character inserted, deleted or
replaced) per ``CHARS_PER_EDIT`` characters. Shorter items allow no edit and count
only where they stand as words of their own. An item with a budget of k edits
is split into k + 1 pieces: k edits cannot touch all of them, so every
occurrence contains at least one piece exactly. All pieces are searched in one
pass over each text, and around each hit the whole item is verified with
Myers' bit-parallel edit distance.

Texts and items are compared in lower case with runs of white space as one
space; reported positions count characters of that form. Results for unusual
rows: a NULL or empty text or item matches nothing; repeated rows get equal
results; an empty item table matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import ahocorasick
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.common import read_table

CHARS_PER_EDIT = 20
#: Characters of items searched in one pass; a larger item table takes more passes.
PASS_CHARS = 8_000_000

MATCHES = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def normal_form(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than its edit budget: (offset, piece)."""
    n = edit_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_occurrence(item: str, window: str) -> tuple[int, int]:
    """(edits, end) of the occurrence of ``item`` in ``window`` with fewest edits.

    Myers' algorithm: a column of the edit-distance table is two bit vectors,
    here Python integers of any length, updated once per character.
    """
    m = len(item)
    ones, last = (1 << m) - 1, 1 << (m - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, edits = ones, 0, m
    best = (m, 0)
    for end, c in enumerate(window, 1):
        equal = at.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & ones
        right_down = up & diagonal
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
        right_up, right_down = right_up << 1 & ones, right_down << 1 & ones
        up = right_down | ~(diagonal | right_up) & ones
        down = right_up & diagonal
        if edits < best[0]:
            best = (edits, end)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word reaches across either end of ``text[start:end]``."""
    return not any(0 < cut < len(text) and text[cut - 1].isalnum() and text[cut].isalnum()
                   for cut in (start, end))


def occurrences(text: str, items: list[tuple[int | None, str]], automaton) -> list[dict]:
    """Non-overlapping occurrences of each (id, item) in ``text``, in normal form."""
    found: list[dict] = []
    settled: dict[int, int] = {}  # by item: the end of its last occurrence
    for hit_end, hits in automaton.iter(text):
        for which, offset, length in hits:
            item_id, item = items[which]
            budget = edit_budget(item)
            start = hit_end + 1 - length - offset  # of the item, if nothing shifts it
            if start + len(item) - budget <= settled.get(which, 0):
                continue
            if not budget and not stands_alone(text, start, hit_end + 1):
                continue
            first = max(0, start - budget, settled.get(which, 0))
            window = text[first:start + len(item) + budget]
            edits, end = best_occurrence(item, window)
            if edits <= budget:
                _, length = best_occurrence(item[::-1], window[:end][::-1])
                found.append({"item_id": item_id, "start": first + end - length,
                              "end": first + end, "edits": edits})
                settled[which] = first + end
    return found


def piece_automaton(items: list[tuple[int | None, str]]) -> ahocorasick.Automaton:
    """Finds the pieces of all items; a hit lists (item's place, offset, length)."""
    by_piece: dict[str, list[tuple[int, int, int]]] = {}
    for which, (_, item) in enumerate(items):
        for offset, piece in pieces(item):
            by_piece.setdefault(piece, []).append((which, offset, len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, hits in by_piece.items():
        automaton.add_word(piece, hits)
    automaton.make_automaton()
    return automaton


@dataclass(frozen=True)
class ItemGroup:
    """Items on their way to the executors, known by name."""

    name: str
    items: Broadcast = field(compare=False)


@lru_cache(maxsize=1)
def _worker_automaton(group: ItemGroup) -> ahocorasick.Automaton:
    """Kept by a worker from task to task."""
    return piece_automaton(group.items.value)


def _search(items: Broadcast) -> Callable[[Column], Column]:
    group = ItemGroup(uuid4().hex, items)

    @F.pandas_udf(MATCHES)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _worker_automaton(group)
        for batch in texts:
            yield pd.Series([occurrences(normal_form(t), group.items.value, automaton)
                             for t in batch], dtype=object)

    return search


def _passes(items: Iterator) -> Iterator[list[tuple[int | None, str]]]:
    """Items in normal form, in groups of at most ``PASS_CHARS`` characters."""
    group, chars = [], 0
    for item_id, text in items:
        text = normal_form(text)
        if not text:
            continue
        if group and chars + len(text) > PASS_CHARS:
            yield group
            group, chars = [], 0
        group.append((item_id, text))
        chars += len(text)
    if group:
        yield group


def item_matches(items: DataFrame, text: Column, id_column: str = "item_id",
                 text_column: str = "text") -> Column:
    """All occurrences of ``items`` in a text column, as an array of structs.

    Items reach the executors in groups of bounded size, one search each.
    """
    context = items.sparkSession.sparkContext
    rows = items.select(F.col(id_column).cast("long"), text_column).distinct()
    found = [_search(context.broadcast(group))(text) for group in _passes(rows.toLocalIterator())]
    return F.concat(*found) if found else F.array().cast(MATCHES)


def without_benchmark_items(docs: DataFrame, items: DataFrame,
                            text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that contain an item, columns unchanged."""
    return docs.where(F.size(item_matches(items, F.col(text_column))) == 0)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a ``benchmark`` item in a document."""
    docs = read_table(spark, data_dir, "documents")
    matches = item_matches(read_table(spark, data_dir, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.inline(matches))
