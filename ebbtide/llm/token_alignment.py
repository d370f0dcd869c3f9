"""Which tokens of one tokenizer stand for which of another, learnt from a corpus.

Both tokenizers cut the same bytes. Where two of their cuts fall on the same
byte, a group of tokens ends; all tokens of one side in a group are linked with
all of the other. How well a pair of tokens fits is the number of documents that
hold it linked.

The corpus is indexed by pair. Documents are numbered in blocks, and each pair
keeps per block a compressed bitmap of the documents that link it, built by
joining the bits of all its places with OR. Documents that link a pair several
times have the further links in binary planes beside the bitmap: bit k of their
number in plane k. Set bits then give a pair's document and link counts, and the
same bitmaps carry the pairs' counts back to the documents.

Both tokenizers are run on words: the byte-level one never joins text across a
space after a visible character, nor does the other, so a text's tokens are those
of its words in a row, and each word is aligned once.

Results for unusual rows: texts that are NULL, empty or not given back exactly by
the tokens of both tokenizers have no tokens; repeated rows count as documents of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from ebbtide.llm.common import read_table, stored
from ebbtide.llm.word_cache import WordCache

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
MARK = "▁"

#: A block ends at this many documents, so that 16 bits number them, or at this
#: many links, so that a task holds it in memory.
BLOCK_DOCS = 1 << 16
BLOCK_LINKS = 2_000_000
#: Bits of a pair's number that hold the second token.
TOKEN_BITS = 21

#: Eight documents of a bitmap; bytes without a document are left out.
BITMAP_BYTE = np.dtype([("place", "<u2"), ("bits", "u1")])

#: Where byte-level tokenizers cut a text before merging.
BYTE_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
              r"|\s+(?!\S)|\s+")
WORD_BREAK = re.compile(r"(?<=\S) ")
UNUSUAL_SPACE = re.compile(r"^ |\s ")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def words_of(text: str) -> list[str]:
    """The text cut at spaces after a visible character, less those spaces."""
    return WORD_BREAK.split(text) if UNUSUAL_SPACE.search(text) else text.split(" ")


def byte_symbols() -> dict[str, int]:
    """Bytes by the characters that byte-level vocabularies write for them.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(0x100)) - visible)
    return {chr(c): c for c in visible} | {chr(0x100 + i): c for i, c in enumerate(hidden)}


class WordAligner:
    """Aligns the tokens of a word together with the space before it.

    ``words`` gives for a word its counts (tokens of both sides, groups, links)
    and its links (pair, number), both as flat 64-bit integers, and its groups as
    text; None for a word that its tokens do not give back.
    """

    def __init__(self, byte_definition: str, piece_model: bytes):
        symbols = byte_symbols()
        tokenizer = Tokenizer.from_str(byte_definition)
        special = tokenizer.get_added_tokens_decoder()
        ranks = {bytes(map(symbols.__getitem__, token)): i
                 for token, i in tokenizer.get_vocab().items() if i not in special}
        # The same merges as in the definition: a token's id is the rank of its merge.
        self.bytewise = Encoding("bytewise", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = {i: len(token) for token, i in ranks.items()}
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the vocabulary joins words")
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i)
                        else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        self.lone_space = [self.pieces.piece_to_id(MARK)]
        self.words = WordCache(self._align)

    def _align(self, word: str) -> tuple[bytes, bytes, str] | None:
        spaced = f" {word}"
        a = self.bytewise.encode_ordinary(spaced)
        b = self.pieces.encode(word) if word else self.lone_space
        b_bytes = [self.b_bytes[y] for y in b]
        if b"".join(b_bytes) != spaced.encode():
            return None
        links, groups = array("q"), []
        rest = zip(b, map(len, b_bytes))
        group_a, group_b = [], []
        end_a = end_b = 0
        for x in a:
            group_a.append(x)
            end_a += self.a_sizes[x]
            while end_b < end_a:
                y, size = next(rest)
                group_b.append(y)
                end_b += size
            if end_a == end_b:
                if len(group_a) == len(group_b) == 1:
                    links.extend((x << TOKEN_BITS | y, 1))
                    groups.append(f"{x}|{y}")
                else:
                    in_b = Counter(group_b).items()
                    for x, n in Counter(group_a).items():
                        for y, m in in_b:
                            links.extend((x << TOKEN_BITS | y, n * m))
                    groups.append(f"{','.join(map(str, group_a))}|{','.join(map(str, group_b))}")
                group_a, group_b = [], []
        counts = array("q", (len(a), len(b), len(groups), sum(links[1::2])))
        return counts.tobytes(), links.tobytes(), ";".join(groups)

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, str]:
        """Counts, links (pair, number) and a digest of the groups of a whole text."""
        words = [self.words[w] for w in words_of(text)] if text else [None]
        if None in words:
            return np.zeros(4, np.int64), np.empty((0, 2), np.int64), ""
        counts, links, groups = zip(*words)
        return (np.frombuffer(b"".join(counts), np.int64).reshape(-1, 4).sum(axis=0),
                np.frombuffer(b"".join(links), np.int64).reshape(-1, 2),
                sha256(";".join(groups).encode()).hexdigest())


@lru_cache(maxsize=1)
def _worker_aligner(byte_definition: str, piece_model: bytes) -> WordAligner:
    """Kept by a worker from task to task, with the words it has met."""
    return WordAligner(byte_definition, piece_model)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins in sorted columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _worth(plane: np.ndarray) -> np.ndarray:
    """Links that one bit of a plane counts for."""
    return 1 << np.maximum(plane - 1, 0).astype(np.int64)


def pair_bitmaps(keys: np.ndarray, numbers: np.ndarray) -> dict[str, pa.Array]:
    """The bitmaps of a block, by pair, with their document and link counts.

    ``keys`` hold a pair and in the last 16 bits a document, ``numbers`` how often
    it links the pair. Plane 0 is the bitmap of the documents; the next ones hold
    in binary how many links beyond the first each document has, if any has.
    """
    order = np.argsort(keys)
    keys, numbers = keys[order], numbers[order]
    first = _starts(keys)
    keys, further = keys[first], np.add.reduceat(numbers, first) - 1
    levels = [np.arange(len(keys)),
              *[np.flatnonzero(further >> k & 1) for k in range(int(further.max()).bit_length())]]
    plane = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    keys = keys[np.concatenate(levels)]
    pair, place = keys >> 16, keys >> 3 & 0x1FFF
    order = np.lexsort((place, plane, pair))
    keys, pair, plane, place = keys[order], pair[order], plane[order], place[order]
    first = _starts(pair, plane, place)
    bitmap = np.empty(len(first), BITMAP_BYTE)
    bitmap["place"], bitmap["bits"] = place[first], np.bitwise_or.reduceat(1 << (keys & 7), first)
    pair, plane = pair[first], plane[first]

    by_plane = _starts(pair, plane)
    set_bits = np.add.reduceat(np.bitwise_count(bitmap["bits"]).astype(np.int64), by_plane)
    pair, plane = pair[by_plane], plane[by_plane]
    by_pair = _starts(pair)
    ends = (np.append(by_plane, len(bitmap)) * BITMAP_BYTE.itemsize).astype(np.int32)
    maps = pa.Array.from_buffers(pa.binary(), len(by_plane),
                                 [None, pa.py_buffer(ends), pa.py_buffer(bitmap.tobytes())])
    planes = pa.StructArray.from_arrays([pa.array(plane.astype(np.int32)), maps], ["plane", "bitmap"])
    return {"pair": pa.array(pair[by_pair]),
            "pair_docs": pa.array(set_bits[by_pair]),
            "pair_links": pa.array(np.add.reduceat(set_bits * _worth(plane), by_pair)),
            "planes": pa.ListArray.from_arrays(
                pa.array(np.append(by_pair, len(by_plane)).astype(np.int32)), planes)}


def links_in(planes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, document, links) for every set bit in a column of bitmaps by plane."""
    planes = planes.combine_chunks()
    flat = planes.flatten()
    maps = flat.field("bitmap").to_pylist()
    row = np.repeat(np.arange(len(planes)), planes.value_lengths().to_numpy(zero_copy_only=False))
    sizes = [len(m) // BITMAP_BYTE.itemsize for m in maps]
    data = np.frombuffer(b"".join(maps), BITMAP_BYTE)
    byte, bit = np.nonzero(np.unpackbits(data["bits"][:, None], axis=1, bitorder="little"))
    worth = np.repeat(_worth(flat.field("plane").to_numpy()), sizes)
    return np.repeat(row, sizes)[byte], data["place"][byte].astype(np.int64) * 8 + bit, worth[byte]


class Block:
    """Documents of one task, collected until their links are indexed."""

    def __init__(self, number: int):
        self.number = number
        self.docs: list[tuple] = []
        self.keys: list[np.ndarray] = []
        self.numbers: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: object, counts: np.ndarray, links: np.ndarray, groups: str) -> None:
        self.keys.append(links[:, 0] << 16 | len(self.docs))
        self.numbers.append(links[:, 1])
        self.docs.append((doc_id, *counts.tolist(), groups))
        self.size += len(links)

    def is_full(self) -> bool:
        return len(self.docs) == BLOCK_DOCS or self.size >= BLOCK_LINKS

    def lines(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """One line per document, then one per pair; fields of the other kind are NULL."""
        docs = dict(zip(["id", *COUNTS, "groups_sha256"], zip(*self.docs)))
        yield self._batch(schema, len(self.docs), docs | {"place": range(len(self.docs))})
        if self.size:
            pairs = pair_bitmaps(np.concatenate(self.keys), np.concatenate(self.numbers))
            yield self._batch(schema, len(pairs["pair"]), pairs)

    def _batch(self, schema: pa.Schema, n: int, columns: dict) -> pa.RecordBatch:
        columns |= {"block": np.full(n, self.number)}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
             for f in schema], schema=schema)


def link_index(docs: DataFrame, byte_definition: str, piece_model: bytes,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored index of linked pairs: lines of documents and lines of pairs, by block.

    ``byte_definition`` is the byte-level tokenizer as JSON text, ``piece_model`` the
    other one's model file.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    files = docs.sparkSession.sparkContext.broadcast((byte_definition, piece_model))
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("place", T.LongType()), source.schema["id"],
        *[T.StructField(name, T.LongType()) for name in COUNTS], T.StructField("groups_sha256", T.StringType()),
        *[T.StructField(name, T.LongType()) for name in ("pair", "pair_docs", "pair_links")],
        T.StructField("planes", T.ArrayType(T.StructType([
            T.StructField("plane", T.IntegerType()), T.StructField("bitmap", T.BinaryType())])))])
    arrow_schema = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*files.value)
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                block.add(doc_id.as_py(), *aligner.align(text.as_py()))
                if block.is_full():
                    yield from block.lines(arrow_schema)
                    block = Block(block.number + 1)
        if block.docs:
            yield from block.lines(arrow_schema)

    return stored(source.mapInArrow(indexed, schema), "link-index")


def linked_pairs(index: DataFrame) -> DataFrame:
    """Every linked pair: a_id, b_id, its documents and links in the corpus, and whether it is best.

    Best are the pairs with the most documents of their first token, ties included.
    """
    of_a = Window.partitionBy("a_id")  # at most as many rows as the other vocabulary
    return (index.where("pair IS NOT NULL").groupBy("pair")
            .agg(F.sum("pair_docs").alias("n_docs"), F.sum("pair_links").alias("n_links"))
            .select("pair", F.shiftright("pair", TOKEN_BITS).alias("a_id"),
                    F.col("pair").bitwiseAND(F.lit((1 << TOKEN_BITS) - 1)).alias("b_id"), "n_docs", "n_links")
            .withColumn("best", F.col("n_docs") == F.max("n_docs").over(of_a)))


def document_links(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """The index's documents with n_best and count_sum: their links of best pairs, and
    the sum of the pairs' document counts over all their links."""

    def scored(rows: pa.Table) -> pa.Table:
        row, place, links = links_in(rows["planes"])
        best = rows["best"].to_numpy()[row] * links
        count = rows["n_docs"].to_numpy()[row] * links
        found, place = np.unique(place, return_inverse=True)
        sums = [np.bincount(place, values).astype(np.int64) for values in (best, count)]
        return pa.table({"block": np.full(len(found), rows["block"][0].as_py()), "place": found,
                         "n_best": sums[0], "count_sum": sums[1]})

    scores = (index.where("pair IS NOT NULL").select("block", "pair", "planes")
              .join(pairs.select("pair", "n_docs", "best"), "pair").groupBy("block")
              .applyInArrow(scored, "block long, place long, n_best long, count_sum long"))
    return (index.where("pair IS NULL").join(scores, ["block", "place"], "left")
            .select("id", *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document line up between the two tokenizers.

    Their files are read from the folder in environment variable TOKENIZER_DIR.
    """
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER_FILE), encoding="utf-8") as source:
        byte_definition = source.read()
    with open(os.path.join(folder, PIECE_TOKENIZER_FILE), "rb") as source:
        piece_model = source.read()
    index = link_index(read_table(spark, data_dir, "documents"), byte_definition, piece_model)
    found = document_links(index, stored(linked_pairs(index), "linked-pairs"))
    return found.withColumnRenamed("id", "doc_id")
