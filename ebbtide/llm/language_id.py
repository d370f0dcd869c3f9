"""Language of a text by prediction by partial matching.

For each language, counts of byte triples over all training texts form a
context tree: how often a byte followed the two, the one or no bytes before it.
The probability of a byte is its share in the longest context it was seen in;
for each longer context the escape probability is paid, and bytes that the
longer context would have predicted are excluded. The statistics are frozen
after training, so the exact code length of any text is a sum of table entries,
and the language with the shortest code wins.

Bytes are folded to 72 symbols first: letters without case, digits, marks and
white space as one symbol each, and the bytes of other letters in 43 groups.

Results for unusual rows: a text that is NULL or has no letter is ``und`` with
score 0, and so is every text when there is nothing to learn from; training
rows with a NULL text or language are left out; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.common import id_fold, read_table

UNDETERMINED = "und"
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
#: Languages whose counts a task keeps before it passes them on.
LANGUAGES_AT_ONCE = 32
#: Bytes of text that are looked up together.
BYTES_AT_ONCE = 1 << 21

SPACE, DIGIT, OTHER_MARK = 26, 27, 28
FIRST_OF_CONTINUED, FIRST_OF_LEADS = 29, 61
SYMBOLS = 72

ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _fold_table() -> np.ndarray:
    table = np.full(256, OTHER_MARK, np.int32)
    for byte in range(256):
        char = chr(byte)
        if byte < 128 and char.isalpha():
            table[byte] = ord(char.lower()) - ord("a")
        elif byte < 128 and char.isspace():
            table[byte] = SPACE
        elif byte < 128 and char.isdigit():
            table[byte] = DIGIT
        elif 0x80 <= byte < 0xC0:  # upper and lower case of many letters differ in bit 5
            table[byte] = FIRST_OF_CONTINUED + (byte & 31)
        elif byte >= 0xC0:
            table[byte] = FIRST_OF_LEADS + min((byte - 0xC0) >> 2, SYMBOLS - FIRST_OF_LEADS - 1)
    return table


FOLD = _fold_table()


def triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte triples of texts in a row, one per byte, and where each text starts.

    Every text is preceded by two spaces.
    """
    symbols = FOLD[np.frombuffer(b"  " + b"  ".join(texts), np.uint8)]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 2)[:-1]])
    return codes, starts


def count_triples(docs: DataFrame) -> DataFrame:
    """How often each byte triple occurs in each language: (lang, code, n).

    ``docs`` has columns ``lang`` and ``text``, neither NULL. Tasks count their
    own texts first; the table has at most 72 ** 3 rows per language.
    """

    def table(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            codes = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "code": codes, "n": n[codes]})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                if lang not in counts:
                    if len(counts) >= LANGUAGES_AT_ONCE:
                        yield from table(counts)
                        counts = {}
                    counts[lang] = np.zeros(SYMBOLS ** 3, np.int64)
                codes, _ = triples([text.as_py()])
                np.add.at(counts[lang], codes, 1)
        yield from table(counts)

    parts = docs.select("lang", "text").mapInArrow(counted, "lang string, code long, n long")
    return parts.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every byte triple's last byte after the first two, from triple counts."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        shorter = np.broadcast_to(chance, seen.shape)  # contexts lack their first byte
        left = np.where(seen > 0, 0, shorter)
        left_total = left.sum(-1, keepdims=True)
        escape = np.where(left_total > 0, kinds, 0)
        chance = np.where(seen > 0, seen, escape * left / np.maximum(left_total, 1e-300))
        chance = np.where(total > 0, chance / np.maximum(total + escape, 1), shorter)
    return -np.log2(chance).ravel().astype(np.float32)


def fit_language_tables(docs: DataFrame) -> dict[str, np.ndarray]:
    """Code-length table by language, learnt from all ``docs`` (lang, text)."""
    counts = count_triples(docs.where("lang is not null and text is not null")).toPandas()
    tables = {}
    for lang, rows in counts.groupby("lang"):
        n = np.zeros(SYMBOLS ** 3)
        n[rows["code"]] = rows["n"]
        tables[lang] = code_lengths(n)
    return dict(sorted(tables.items()))


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def text_bits(texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
    """Code length of each text in each language."""
    codes, starts = triples(texts)
    ends = starts + [len(t) for t in texts]
    bits = np.zeros((len(texts), len(tables)))
    places = np.ravel(np.column_stack([starts, ends]))  # texts and the gaps between them
    codes = np.append(codes, 0)  # the last text's end is a place, too
    for at, table in enumerate(tables):
        bits[:, at] = np.add.reduceat(table[codes], places, dtype=np.float64)[::2]
    return bits


def predict_languages(docs: DataFrame, tables: dict[str, np.ndarray], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row (id, lang_pred, score) per document, over its whole text.

    ``score`` is the winner's probability if all languages are equally likely beforehand.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def groups(texts: pa.Array) -> Iterator[list[tuple[int, bytes]]]:
        group, size = [], 0
        for place, text in enumerate(texts):
            text = text.as_py() or b""
            if has_letter(text):
                group.append((place, text))
                size += len(text)
            if size >= BYTES_AT_ONCE:
                yield group
                group, size = [], 0
        if group:
            yield group

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(list(shared.value), object)
        for batch in batches:
            langs = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            for group in groups(batch.column(1).cast(pa.binary())) if len(names) else ():
                places, texts = map(list, zip(*group))
                bits = text_bits(texts, list(shared.value.values()))
                over = bits - bits.min(axis=1, keepdims=True)
                langs[places] = names[over.argmin(axis=1)]
                scores[places] = 1 / np.exp2(-over).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                ["id", "lang_pred", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predicted, f"id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in four is never learnt from."""
    docs = read_table(spark, data_dir, "documents")
    tables = fit_language_tables(docs.where(id_fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD))
    predicted = predict_languages(docs, tables).withColumnRenamed("id", "doc_id")
    return predicted.select(
        "doc_id", (id_fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "lang_pred", "score")
