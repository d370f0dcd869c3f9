"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles; two documents are
linked when their fingerprints differ in at most ``max_bits`` (2) bits, and
linked documents form components.

Candidates come from a grid. A fingerprint is cut into 16 segments of 4 bits
and mapped to the number of set bits in each: a point with 16 coordinates from
0 to 4. The Manhattan distance of two points never exceeds the number of bits
in which the fingerprints differ, so fingerprints two bits apart lie in cells
at most two steps apart and share a cell one step from both. Each fingerprint
is therefore entered in its own cell and in those one step away; fingerprints
that meet in a cell are compared exactly.

Copies share a fingerprint and enter the grid once. A cell of many different
fingerprints (a large family of near copies) is not compared pairwise: there,
each fingerprint is entered under itself and its 64 one-bit changes. Two
fingerprints meet under such a key exactly when they differ in at most two
bits, and no key can have more than 65 of them.

Results for unusual rows: a NULL or wordless text has fingerprint zero and is
linked like any other; a text of fewer words than a shingle has its whole word
sequence as the only shingle; repeated rows are copies; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.common import numbered, read_table, stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
#: Cells with more fingerprints than this are linked by one-bit changes.
PAIRWISE_CELL = 64

_BYTE_LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: the majority of each bit over shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.empty(64, np.int64)
    blocks = np.arange(0, n, 255)  # a byte lane holds sums up to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, blocks)
        counts[bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, fingerprint as long) per document, over its whole text."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in texts),
                                 np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(rows, f"id {kind}, fingerprint long")


def _cell(fingerprint: Column) -> Column:
    """Bit counts of the 16 four-bit segments, each in its own four bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    ones = F.lit(0x5555555555555555)
    pairs = (F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(ones), 1)
             .bitwiseOR(fingerprint.bitwiseXOR(shifted).bitwiseAND(ones)))
    threes = F.lit(0x3333333333333333)
    return pairs.bitwiseAND(threes) + F.shiftrightunsigned(pairs, 2).bitwiseAND(threes)


def _cells_in_reach(cell: Column) -> Column:
    """The cell and those one step away."""
    near = [cell]
    for segment in range(16):
        count = F.shiftrightunsigned(cell, 4 * segment).bitwiseAND(F.lit(7))
        step = F.lit(1 << 4 * segment)
        near += [F.when(count < 4, cell + step), F.when(count > 0, cell - step)]
    return F.array_compact(F.array(*near))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one distinct ``fingerprint`` per row; ``max_bits`` is 2 or less.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("cells one step away cover at most 2 differing bits")
    entered = (prints.select("fingerprint", _cell(F.col("fingerprint")).alias("own"))
               .select("fingerprint", F.explode(_cells_in_reach(F.col("own"))).alias("cell")))
    company = F.count("*").over(Window.partitionBy("cell"))
    members = stored(entered.withColumn("n", company).where("n > 1"), "simhash-cells")
    few = members.where(F.col("n") <= PAIRWISE_CELL)
    compared = (few.alias("x").join(few.alias("y"), "cell")
                .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
                .where("a < b")
                .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    crowded = members.where(F.col("n") > PAIRWISE_CELL).select("fingerprint").distinct()
    return compared.unionByName(_linked_by_changes(crowded, max_bits)).distinct()


def _linked_by_changes(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``prints`` through shared one-bit changes, without pairs."""
    own = F.col("fingerprint")
    changes = [own.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)]
    keyed = prints.select(own, F.explode(F.array(own, *changes)).alias("key"))
    if max_bits < 2:  # only a key that is a fingerprint itself is near enough
        near = keyed if max_bits else keyed.where("key = fingerprint")
        return (near.select("fingerprint", F.col("key").alias("b"))
                .join(prints.select(own.alias("b")), "b")
                .select(own.alias("a"), "b").where("a < b"))
    groups = keyed.groupBy("key").agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return (groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
            .where("a <> b"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) per linked node.

    Each round every node joins the neighbour (or itself) that comes first in a
    random order drawn anew, and links are carried over to the joined nodes. A
    fixed share of the nodes disappears per round on average, long chains
    included, so the rounds grow with the logarithm of the input.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = stored(ends.select("node", F.col("node").alias("root")), "roots")
    draw = 0
    while not links.isEmpty():
        draw += 1
        both = links.union(links.select("b", "a"))
        joined = stored(
            both.groupBy("a").agg(F.min(_drawn("b", draw)).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", _drawn("a", draw))["id"].alias("to")),
            "joined")
        roots = stored(
            roots.join(joined.select(F.col("node").alias("root"), "to"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")), "roots")
        links = stored(
            links.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
    return roots


def _drawn(column: str, draw: int) -> Column:
    """The node of ``column`` behind its place in the random order of this draw."""
    return F.struct(F.xxhash64(F.col(column), F.lit(draw)).alias("place"), F.col(column).alias("id"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, fingerprint, component_id) per document.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                      "distinct-fingerprints")
    roots = components(close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = stored(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")),
        "rooted-fingerprints")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(firsts, "root").select("fingerprint", "component_id"),
                       "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, text_column: str = "text",
                            shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each component, columns unchanged."""
    rows = numbered(docs, "documents")
    texts = rows.select("row_id", F.col(f"row.{text_column}").alias("text"))
    groups = near_duplicate_groups(texts, "row_id", "text", shingle_words, max_bits)
    first = groups.where("id = component_id").select(F.col("id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
