"""A hashed maximum-entropy language model that scores whole texts.

The probability of a word is factored over word classes:
p(word | history) = p(class | history) * p(word | class, history). The class
follows a softmax over weights of hashed history features: the word before, the
two words before, and the word before last alone (a skip feature). Inside its
class a word follows a hierarchical softmax over the same features: the words
are leaves of a binary tree, and each inner node chooses a side. Without history
that gives a word its share of the class's occurrences. Classes group words that
follow the same frequent words.

The corpus is read once for word counts and once to write the texts as word
numbers. Training runs in rounds: each task takes gradient steps over its own
part of the round's texts, then the weights of all tasks are averaged, each by how
much the task learnt of it, and the next round starts from there. A hash of ``doc_id``
deals the texts, so scores do not depend on files or cores. The number of weights
grows with the square root of the vocabulary. Frequent words (``FREQUENT_WORDS`` at most) are known to every
task. All other words share one class, and their exact counts reach the texts
by a join, so the vocabulary has no upper bound. Words never seen in training
are one event of that class, whose probability comes from absolute discounting.

Texts are lower-cased in A-Z and cut at white space; an end token closes each.
Results for unusual rows: a NULL or empty text is scored as the end token alone;
repeated rows are scored alike; without training texts all scores come from
the smoothing alone; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heapreplace
from itertools import repeat
from math import isqrt
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.common import id_fold, read_table, stored

HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2
FREQUENT_WORDS = 262_144
LONGEST_FREQUENT_WORD = 64
#: Words grouped into classes, and the words whose followers tell them apart.
CLASSED_WORDS, LANDMARKS = 65_536, 32
WORD_CLASSES = 16
#: Feature buckets of the class weights and weights of choices inside classes, both times the
#: square root of the number of distinct words, rounded down to a power of two.
CLASS_BUCKETS, CHOICE_WEIGHTS = 8, 2_048
#: Weights of four levels of a word tree lie side by side, found by one hash.
ROW = 16
#: A step changes all weights of a table, so it waits for one token per so many of them.
WEIGHTS_PER_TOKEN = 16
LEARNING_RATE = 0.3
#: Log odds beyond which a model cannot be surer; keeps slopes in the range of fast arithmetic.
SURE = 30
ROUNDS, TOKENS_PER_TASK = 3, 1 << 23
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 400_000
#: Tokens that are read or scored together.
TOKENS_AT_ONCE = 1 << 18
#: Tokens whose probabilities are worked out together, few enough for the processor's cache.
TOKENS_IN_CACHE = 1 << 12

END, OTHER = 0, 1  # word numbers: the end token, any word that is not frequent
FIRST_WORD = 2
END_CLASS, OTHER_CLASS, FIRST_CLASS = 0, 1, 2


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``: (word, n)."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update((text.as_py() or b"").lower().split())
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return (texts.select("text").mapInArrow(counted, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of the frequent words by word number, and totals of all others."""

    words: list[bytes]
    counts: np.ndarray
    other_tokens: int
    other_words: int
    discount: float

    @property
    def tokens(self) -> int:
        return int(self.counts.sum()) + self.other_tokens

    @property
    def distinct(self) -> int:
        return len(self.words) + self.other_words + int(self.counts[END] > 0)


def is_frequent(least: int):
    return (F.col("n") >= least) & (F.octet_length("word") <= LONGEST_FREQUENT_WORD)


def vocabulary(counts: DataFrame, texts: int) -> tuple[Vocabulary, int]:
    """The vocabulary of ``texts`` training texts, and the least count of its frequent words."""
    # Few different counts exist, so this table stays small.
    sizes = sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True)
    frequent = 0
    least = sizes[0][0] + 1 if sizes else 1
    for n, words in sizes:
        if frequent + words > FREQUENT_WORDS:
            break
        frequent, least = frequent + words, n
    known = counts.where(is_frequent(least)).toPandas()
    known = known.sort_values(["n", "word"], ascending=[False, True])
    once, twice = (next((w for n, w in sizes if n == k), 0) for k in (1, 2))
    n_all, words_all = sum(n * w for n, w in sizes), sum(w for _, w in sizes)
    return Vocabulary(
        [bytes(w) for w in known["word"]], np.concatenate([[texts, 0], known["n"]]).astype(np.int64),
        n_all - int(known["n"].sum()), words_all - len(known),
        once / (once + 2 * twice) if twice else 0.5), least


@lru_cache(maxsize=1)
def _word_numbers(name: str, words: tuple[bytes, ...]) -> dict[bytes, int]:
    """Kept by a worker from task to task."""
    return {word: number for number, word in enumerate(words, FIRST_WORD)}


def numbered_texts(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Texts as word numbers: (row_id, doc_id, trains, ids, others).

    ``ids`` are unsigned 32-bit numbers closed by the end token; ``others``
    lists the words that are not frequent.
    """
    shared = docs.sparkSession.sparkContext.broadcast((uuid4().hex, tuple(words)))

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _word_numbers(*shared.value).get
        for batch in batches:
            ids, others = [], []
            for text in batch.column(3).cast(pa.binary()):
                split = (text.as_py() or b"").lower().split()
                numbers = np.fromiter(map(number, split, repeat(OTHER)), np.uint32, len(split))
                others.append([split[i] for i in np.flatnonzero(numbers == OTHER)])
                ids.append(np.append(numbers, np.uint32(END)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ids, pa.binary()), pa.array(others, pa.list_(pa.binary()))],
                ["row_id", "doc_id", "trains", "ids", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "trains", "text")
            .mapInArrow(converted, f"row_id long, doc_id {kind}, trains boolean,"
                                   " ids binary, others array<binary>"))


def streams(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    """Word numbers of whole texts in a row, about ``TOKENS_AT_ONCE`` at a time."""
    parts, size = [], 0
    for batch in batches:
        for ids in batch.column(column):
            parts.append(np.frombuffer(ids.as_py(), np.uint32))
            size += len(parts[-1])
            if size >= TOKENS_AT_ONCE:
                yield np.concatenate(parts).astype(np.int64)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts).astype(np.int64)


def histories(stream: np.ndarray) -> np.ndarray:
    """Each token's three history features: word before, last two words, word before last."""
    before = np.concatenate([[END], stream[:-1]])
    second = np.concatenate([[END, END], stream[:-2]])[:len(stream)]
    second[before == END] = END  # the text before is no history
    return np.stack([before, (before * 0x9E3779B1 + second * 0x85EBCA77) >> 15, second])


def summed(parts: DataFrame, copies: int) -> dict[int, np.ndarray]:
    """Element-wise sums of arrays by block: ``parts`` is (block, values) with 32-bit floats.

    About ``copies`` tasks send arrays of each block. They are added in two steps, so no task
    reads all of them, and as they arrive, so a task holds one sum for each of its blocks.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                array = np.frombuffer(values.as_py(), np.float32)
                sums[block] = sums[block] + array if block in sums else array.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()),
             pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())],
            ["block", "values"])

    some = F.spark_partition_id() % (isqrt(copies) // 2 + 1)
    first = (parts.withColumn("some", some).repartition("block", "some").select("block", "values")
             .mapInArrow(added, "block int, values binary"))
    rows = first.repartition("block").mapInArrow(added, "block int, values binary").collect()
    return {row["block"]: np.frombuffer(row["values"], np.float32) for row in rows}


def blocks(table: np.ndarray, rows: int) -> pa.RecordBatch:
    """``table`` cut into blocks of ``rows`` rows; blocks of zeros are left out."""
    cut = [(at // rows, table[at:at + rows].astype(np.float32))
           for at in range(0, len(table), rows) if table[at:at + rows].any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in cut], pa.int32()), pa.array([x.tobytes() for _, x in cut], pa.binary())],
        ["block", "values"])


def joined(sums: dict[int, np.ndarray], shape: tuple[int, int], rows: int) -> np.ndarray:
    table = np.zeros(shape, np.float32)
    for block, values in sums.items():
        table[block * rows:(block + 1) * rows] = values.reshape(-1, shape[1])
    return table


BLOCK_ROWS = 1024


def word_classes(texts: DataFrame, n_words: int, tasks: int) -> np.ndarray:
    """Class of every word number, from the frequent words that come before it."""
    classed = min(n_words, CLASSED_WORDS)

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(classed * LANDMARKS)
        for stream in streams(batches, 0):
            before, word = stream[:-1] - FIRST_WORD, stream[1:] - FIRST_WORD
            use = (before >= 0) & (before < LANDMARKS) & (word >= 0) & (word < classed)
            table += np.bincount(word[use] * LANDMARKS + before[use], minlength=len(table))
        yield blocks(table.reshape(-1, LANDMARKS), BLOCK_ROWS)

    seen = joined(summed(texts.select("ids").mapInArrow(followed, "block int, values binary"), tasks),
                  (classed, LANDMARKS), BLOCK_ROWS)
    classes = np.full(n_words + FIRST_WORD, OTHER_CLASS)
    classes[END] = END_CLASS
    classes[FIRST_WORD:FIRST_WORD + classed] = FIRST_CLASS + clustered(seen)
    return classes


def clustered(seen: np.ndarray) -> np.ndarray:
    """Spherical k-means of count rows, started from rows far apart."""
    points = np.sqrt(seen)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    candidates = points[seen.any(axis=1)][:1024]  # the most frequent words have the clearest rows
    centres = candidates[:1]
    while len(centres) < min(WORD_CLASSES, len(candidates)):
        centres = np.vstack([centres, candidates[(candidates @ centres.T).max(axis=1).argmin()]])
    nearest = np.zeros(len(points), np.int64)
    for _ in range(20 if len(candidates) else 0):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[nearest == c].sum(axis=0) for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return nearest


@dataclass
class WordPaths:
    """The choices that lead to each word inside its class, from the word up to the top.

    Word ``w`` owns ``depths[w]`` choices from ``starts[w]`` on.
    """

    starts: np.ndarray
    depths: np.ndarray
    places: np.ndarray
    odds: np.ndarray


@dataclass
class WordTrees:
    """A binary tree over the words of each class: leaves are word numbers, inner nodes follow.

    The choice of a node's side is listed with the nodes on either side of it.
    """

    n_words: int
    parents: np.ndarray  # -1 at the top
    places: np.ndarray  # hash of the row with a choice's weights, and the place in that row
    #: Natural log of the occurrences on the right side to those on the left, which are no more;
    #: the sign tells this node's own side, also that of zero.
    odds: np.ndarray

    @cached_property
    def paths(self) -> WordPaths:
        """Worked out by each worker, as it is ten times the size of the trees."""
        words = at = np.flatnonzero(self.parents[:self.n_words] >= 0)
        steps = []
        while len(at):
            steps.append((words, at))
            further = self.parents[self.parents[at]] >= 0
            words, at = words[further], self.parents[at[further]]
        depths = sum((np.bincount(words, minlength=self.n_words) for words, _ in steps),
                     np.zeros(self.n_words, np.int64))
        starts = np.cumsum(depths) - depths
        places, odds = np.empty(depths.sum(), np.int64), np.empty(depths.sum(), np.float32)
        for up, (words, at) in enumerate(steps):
            places[starts[words] + up], odds[starts[words] + up] = self.places[at], self.odds[at]
        return WordPaths(starts, depths, places, odds)


def hashed_rows(keys: np.ndarray, size: int) -> np.ndarray:
    """First place of a row for each key, in a table of ``size`` weights (a power of two)."""
    return (keys + 1) * 0x1E3779B97F4A7C15 >> 17 & (size - ROW)


def word_trees(classes: np.ndarray, counts: np.ndarray, size: int) -> WordTrees:
    """Huffman trees, so frequent words take few choices."""
    n_words = len(classes)
    parents, right, odds = [-1] * (2 * n_words), [False] * (2 * n_words), [1.0] * (2 * n_words)
    node = n_words
    for own in range(FIRST_CLASS + WORD_CLASSES):
        members = np.flatnonzero(classes == own)
        heap = list(zip(counts[members].tolist(), members.tolist()))
        heapify(heap)
        while len(heap) > 1:
            n_left, left = heappop(heap)
            n_right, other = heap[0]
            parents[left] = parents[other] = node
            right[other] = True
            odds[node] = max(n_right, 1) / max(n_left, 1)
            heapreplace(heap, (n_left + n_right, node))
            node += 1
    parents, right, odds = np.array(parents[:node]), np.array(right[:node], int), np.log(odds[:node])

    levels = [np.flatnonzero(parents < 0)]  # nodes by their distance from the top
    by_parent = np.argsort(parents, kind="stable")[len(levels[0]):].reshape(-1, 2)  # sides of each inner node
    while len(inner := levels[-1][levels[-1] >= n_words]):
        levels.append(by_parent[inner - n_words].ravel())
    tops, places = np.arange(node), np.ones(node, np.int64)  # of rows; the top has place 1, its sides 2 and 3
    for level in levels[1:]:
        place = 2 * places[parents[level]] + right[level]
        same = level[place < ROW]
        tops[same], places[same] = tops[parents[same]], place[place < ROW]
    places |= hashed_rows(tops, size)

    return WordTrees(n_words, parents.astype(np.int32), places[parents].astype(np.int32),
                     np.copysign(odds[parents], right - 0.5).astype(np.float32))


@dataclass
class Weights:
    """A table of weights and the summed squares of their slopes, which set the size of steps."""

    values: np.ndarray
    squares: np.ndarray

    @classmethod
    def zeros(cls, size: int) -> Weights:
        return cls(np.zeros(size, np.float32), np.zeros(size, np.float32))

    def copy(self) -> Weights:
        return Weights(self.values.copy(), self.squares.copy())

    def step(self, slope: np.ndarray) -> None:
        """Move against ``slope`` and set it to zero, in pieces that fit the processor's cache."""
        for at in range(0, len(slope), 1 << 15):
            piece = slice(at, at + (1 << 15))
            self.squares[piece] += slope[piece] * slope[piece]
            self.values[piece] -= LEARNING_RATE * slope[piece] / np.sqrt(self.squares[piece] + 1)
            slope[piece] = 0


@dataclass
class LanguageModel:
    """Class weights by feature, weights of choices inside classes, and what is fixed per word."""

    classes: np.ndarray
    trees: WordTrees
    bias: np.ndarray
    by_class: Weights
    choices: Weights

    def features(self, history: np.ndarray) -> np.ndarray:
        """Row of the class weights for each history feature."""
        buckets = len(self.by_class.values) // len(self.bias) // 3
        return history % buckets + np.arange(3)[:, None] * buckets

    def class_chances(self, rows: np.ndarray) -> np.ndarray:
        """Each class's probability for features ``rows`` (3 x tokens)."""
        weights = self.by_class.values.reshape(-1, len(self.bias))
        chances = weights.take(rows[0], axis=0)
        chances += weights.take(rows[1], axis=0)
        chances += weights.take(rows[2], axis=0)
        chances += self.bias
        np.exp(np.clip(chances, -SURE, SURE, out=chances), out=chances)
        chances /= (chances @ np.ones(chances.shape[1], np.float32))[:, None]
        return chances

    def word_choices(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """All choices that lead to ``words``: (places of their weights, 1 for the right side or -1, odds against).

        ``keys`` are the rows that the three history features hash to.
        """
        paths = self.trees.paths
        depths = paths.depths.take(words)
        at = np.repeat(paths.starts.take(words) - np.cumsum(depths) + depths, depths)
        at += np.arange(len(at))
        places = np.repeat(keys, depths, axis=1)
        places ^= paths.places.take(at)
        odds = paths.odds.take(at)
        sides = np.copysign(np.float32(1), odds)
        lead = self.choices.values.take(places[0])
        lead += self.choices.values.take(places[1])
        lead += self.choices.values.take(places[2])
        lead *= sides
        lead += odds
        np.negative(np.clip(lead, -SURE, SURE, out=lead), out=lead)
        return places, sides, np.exp(lead, out=lead)

    def pieces(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """A stream's (words, feature rows of the class weights, hashed rows of the choices)."""
        history = histories(stream)
        rows = self.features(history)
        keys = hashed_rows(history * 3 + np.arange(3)[:, None] << 20, len(self.choices.values))
        for at in range(0, len(stream), TOKENS_IN_CACHE):
            piece = slice(at, at + TOKENS_IN_CACHE)
            yield stream[piece], rows[:, piece], keys[:, piece]

    def token_logs(self, stream: np.ndarray) -> np.ndarray:
        """Natural log probability per token, without a non-frequent word's share."""
        logs = []
        for words, rows, keys in self.pieces(stream):
            chances = self.class_chances(rows)[np.arange(len(words)), self.classes[words]]
            _, _, against = self.word_choices(words, keys)
            against += 1
            total = np.concatenate([[0], np.cumsum(np.log(against), dtype=float)])
            ends = np.cumsum(self.trees.paths.depths.take(words))
            logs.append(np.log(np.maximum(chances, 1e-30)) - np.diff(total[ends], prepend=0))
        return np.concatenate(logs)


def power_of_two(size: float) -> int:
    """The largest power of two up to ``size``."""
    return 1 << int(size).bit_length() - 1


def untrained_model(known: Vocabulary, classes: np.ndarray) -> LanguageModel:
    """A model that knows word and class frequencies, but no history yet."""
    counts = known.counts.astype(float)
    counts[OTHER] = known.other_tokens + 1  # one for words never seen
    per_class = np.bincount(classes, counts, FIRST_CLASS + WORD_CLASSES)
    bias = np.log((per_class + 1) / (per_class + 1).sum())
    scale = max(known.distinct, 4096) ** 0.5
    choices = power_of_two(CHOICE_WEIGHTS * scale)
    return LanguageModel(classes, word_trees(classes, counts, choices), bias.astype(np.float32),
                         Weights.zeros(3 * power_of_two(CLASS_BUCKETS * scale) * len(bias)),
                         Weights.zeros(choices))


def train_on(model: LanguageModel, parts: Iterator[np.ndarray]) -> None:
    """Run gradient steps over token streams; changes the weights of ``model``."""
    tables = (model.by_class, model.choices)
    slopes = class_slope, choice_slope = [np.zeros_like(table.values) for table in tables]
    waiting = [0, 0]  # tokens whose slopes are not used yet
    # Two neighbouring classes are added at once, as one complex number.
    pairs = np.arange(len(model.bias) // 2)
    for stream in parts:
        for words, rows, keys in model.pieces(stream):
            error = model.class_chances(rows)
            error[np.arange(len(words)), model.classes[words]] -= 1
            for kind in rows:
                np.add.at(class_slope.view(np.complex64), (kind[:, None] * len(pairs) + pairs).ravel(),
                          error.view(np.complex64).ravel())
            places, sides, against = model.word_choices(words, keys)
            missed = -sides * (against / (1 + against))
            for kind in places:
                np.add.at(choice_slope, kind, missed)
            for i, (table, slope) in enumerate(zip(tables, slopes)):
                waiting[i] += len(words)
                if waiting[i] * WEIGHTS_PER_TOKEN >= len(slope):
                    table.step(slope)
                    waiting[i] = 0
    for table, slope in zip(tables, slopes):
        table.step(slope)


def tasks_per_round(tokens: int) -> int:
    return -(-max(tokens, 1) // (ROUNDS * TOKENS_PER_TASK))


def trained_model(texts: DataFrame, model: LanguageModel, tasks: int) -> LanguageModel:
    """``model`` after ``ROUNDS`` rounds, each over its own texts in ``tasks`` parts."""
    deal = F.xxhash64("doc_id")
    for number in range(ROUNDS):
        own = (texts.where(F.pmod(deal, F.lit(ROUNDS)) == number)
               .select("ids", deal.alias("deal"))
               .repartitionById(tasks, F.pmod(F.floor(F.col("deal") / ROUNDS), F.lit(tasks)).cast("int"))
               .sortWithinPartitions("deal", "ids"))
        model = after_round(own.select("ids"), model, tasks)
    return model


def after_round(texts: DataFrame, start: LanguageModel, tasks: int) -> LanguageModel:
    """``start`` moved by the average change of all tasks, each weighted by its squared slopes."""
    shared = texts.sparkSession.sparkContext.broadcast(start)
    width = BLOCK_ROWS * 16
    tables = (start.by_class, start.choices)
    firsts = (0, -(-len(start.by_class.values) // width))  # number of each table's first block

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = shared.value
        own = replace(old, by_class=old.by_class.copy(), choices=old.choices.copy())
        train_on(own, streams(batches, 0))
        for first, before, after in ((firsts[0], old.by_class, own.by_class),
                                     (firsts[1], old.choices, own.choices)):
            gained = after.squares - before.squares
            part = blocks(np.stack([(after.values - before.values) * gained, gained], axis=1), width)
            yield part.set_column(0, "block", pa.array(np.asarray(part.column(0)) + first, pa.int32()))

    sums = summed(texts.mapInArrow(trained, "block int, values binary"), tasks)
    moved = []
    for first, table in zip(firsts, tables):
        own = {b - first: v for b, v in sums.items() if 0 <= b - first < -(-len(table.values) // width)}
        change, gained = joined(own, (len(table.values), 2), width).T
        moved.append(Weights(table.values + change / np.maximum(gained, 1e-9), table.squares + gained / tasks))
    shared.destroy()
    return replace(start, by_class=moved[0], choices=moved[1])


def scored_texts(texts: DataFrame, model: Broadcast, counts: np.ndarray) -> DataFrame:
    """Sums over each text's end and frequent words, and its number of tokens."""
    context = texts.sparkSession.sparkContext
    base_logs = context.broadcast(np.log10(counts + 1.0))
    known = context.broadcast(counts > 0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_py()) // 4 for x in batch.column(3)])
            sums = np.zeros((3, len(sizes)))
            done = 0
            for stream in streams(iter([batch]), 3):
                ends = np.flatnonzero(stream == END)
                starts = np.concatenate([[0], ends[:-1] + 1])
                for row, values in enumerate((model.value.token_logs(stream), base_logs.value[stream],
                                              known.value[stream])):
                    sums[row, done:done + len(ends)] = np.add.reduceat(values, starts, dtype=float)
                done += len(ends)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(sums[0] / np.log(10)),
                 pa.array(sums[1]), pa.array(sums[2].astype(np.int64))],
                ["row_id", "doc_id", "trains", "n_tokens", "logs", "base_logs", "n_known"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("row_id", "doc_id", "trains", "ids").mapInArrow(
        scored, f"row_id long, doc_id {kind}, trains boolean, n_tokens long,"
                " logs double, base_logs double, n_known long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text, trains) marked so, and score all.

    Returns doc_id, trains, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram) and score; both scores are log10
    probabilities of the whole text.
    """
    spark = docs.sparkSession
    training = docs.where("trains")
    counts = stored(count_words(training), "word-counts")
    known, least = vocabulary(counts, training.count())
    texts = stored(numbered_texts(docs, known.words), "numbered-texts")
    train_texts = texts.where("trains")
    tasks = tasks_per_round(known.tokens)
    model = untrained_model(known, word_classes(train_texts, len(known.words), ROUNDS * tasks))
    model = trained_model(train_texts, model, tasks)
    parts = scored_texts(texts, spark.sparkContext.broadcast(model), known.counts)

    # Words that are not frequent: their own counts decide.
    others = texts.select("row_id", F.explode("others").alias("word"))
    n = F.coalesce("n", F.lit(0))
    mass = known.other_tokens + 1
    share = F.when(n > 0, n - known.discount).otherwise(known.discount * known.other_words + 1) / mass
    rest = (others.join(counts.where(~is_frequent(least)), "word", "left").groupBy("row_id")
            .agg(F.sum(F.log10(share)).alias("o_logs"), F.sum(F.log10(n + 1)).alias("o_base"),
                 F.sum((n > 0).cast("long")).alias("o_known")))
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return parts.join(rest, "row_id", "left").select(
        "doc_id", "trains", "n_tokens", both("n_known", "o_known").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (both("base_logs", "o_base")
         - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))).alias("base_score"),
        both("logs", "o_logs").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one fold in seven is never trained on."""
    held_out = id_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    return score_texts(docs).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
