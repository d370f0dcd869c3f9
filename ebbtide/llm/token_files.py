"""Token ids as flat binary files that training jobs map into memory.

A token folder holds numbered parts, each of three flat little-endian files:

* ``*.ids``: the token ids of all its documents, one after another, each
  document closed by an end id; unsigned 16-bit if the vocabulary allows it,
  else unsigned 32-bit;
* ``*.offsets``: unsigned 64-bit, where each document starts in ``*.ids``
  (counted in ids), and at the end the number of ids;
* ``*.keys``: signed 64-bit document ids (the lowest value stands for NULL).

The ``index`` table beside them lists the parts in ascending order of document
id with ``base``, the number of ids in all parts before: the prefix sums that
turn a place within a part into a place in the whole corpus.

Executors write the parts independently. The index names only files of tasks
that succeeded, so repeated or lost tasks leave nothing that a reader sees.

Results for unusual rows: NULL and empty texts have the end id only; documents
without an id come first; repeated rows are all written; an empty table gives
an index without parts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ebbtide.llm.common import read_table
from ebbtide.llm.word_cache import WordCache
from ebbtide.session import fresh_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
NO_KEY = np.iinfo(np.int64).min
#: Words that the tokenizer's cleaning leaves alone and cuts only before the marks.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)")

INDEX = "part long, name string, id_type string, n_docs long, n_ids long"


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that never joins words.

    The tokenizer must drop white space and cut texts there, so that the ids
    of a text are those of its words in a row; each word is encoded once. Words
    of plain letters go straight to the tokenizer's merges, if a trial shows
    that this gives the same ids. If the tokenizer ignores case, texts are
    lower-cased first, except those that may hold special tokens, whose case
    counts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.id_type = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.cache = WordCache(self._encode_word)
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special_start = os.path.commonprefix(specials).encode()
        self.ignores_case = (bool(self.special_start)
                             and self._encode_fully("Word") == self._encode_fully("word"))
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_marks = {c: as_bytes(chr(c))[0][0] for c in range(ord("a"), 0x100)}
        self.takes_plain_words = all(
            self._encode_plain(*PLAIN_WORD.fullmatch(w).groups()) == self._encode_fully(w)
            for w in ("word", "größe,", "été?!", "a.", "señor;:"))

    def _flat(self, ids: list[int]) -> bytes:
        return array("H" if self.id_type == "<u2" else "I", ids).tobytes()

    def _encode_fully(self, word: str) -> bytes:
        return self._flat(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _encode_plain(self, letters: str, marks: str) -> bytes:
        """Ids of lower-case letters and the marks behind them, straight from the merges."""
        merge = self.tokenizer.model.tokenize
        ids = self._flat([t.id for t in merge(letters.translate(self.byte_marks))])
        return ids + self._flat([t.id for t in merge(marks)]) if marks else ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text) if self.takes_plain_words else None
        return self._encode_plain(*plain.groups()) if plain else self._encode_fully(text)

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a text as flat bytes of ``id_type``."""
        text = text or b""
        if self.ignores_case and self.special_start not in text:
            text = text.lower()
        return b"".join(map(self.cache.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """Kept by a worker from task to task, with the words it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(Tokenizer.from_str(definition))


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write ``docs`` as a token folder at ``path`` and return its index table.

    ``definition`` is the tokenizer as JSON text; ``path`` is a folder that all
    executors can reach.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(definition)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_tokenizer(tokenizer.value)
        end = np.array([end_id], encoder.id_type).tobytes()
        width = len(end)
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        name = f"part-{uuid4().hex}"
        keys, sizes, first = [], [], None
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).fill_null(NO_KEY).to_numpy())
                texts = batch.column(1).cast(pa.binary())
                for text in texts:
                    ids = encoder.encode(text.as_py()) + end
                    out.write(ids)
                    sizes.append(len(ids) // width)
        if not sizes:
            store.delete_file(f"{folder}/{name}.ids")
            return
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
        for kind, values in (("offsets", offsets), ("keys", np.concatenate(keys).astype("<i8"))):
            with store.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {"first": [int(keys[0][0])], "name": [name], "id_type": [encoder.id_type],
             "n_docs": [len(sizes)], "n_ids": [int(offsets[-1])]})

    parts = (docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write_part, "first long, name string, id_type string, n_docs long, n_ids long")
             .collect())  # one row per part
    base, rows = 0, []
    for number, part in enumerate(sorted(parts, key=lambda p: p["first"])):
        rows.append((number, part["name"], part["id_type"], part["n_docs"], part["n_ids"], base))
        base += part["n_ids"]
    index = spark.createDataFrame(rows, f"{INDEX}, base long")
    index.repartition(max(1, len(rows)), "part").write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def open_array(path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory if it is on a mounted disk."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with store.open_input_stream(name) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token folder.

    Returns doc_id, start (ids of all documents before it), n_tokens (end id
    included) and ids_crc32 (CRC-32 of the ids as unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                name = f"{path}/{part.name}"
                ids = open_array(f"{name}.ids", part.id_type)
                offsets = open_array(f"{name}.offsets", "<u8").astype(np.int64)
                keys = open_array(f"{name}.keys", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])]
                yield pd.DataFrame({
                    "doc_id": pd.Series(keys, dtype="Int64").mask(keys == NO_KEY),
                    "start": part.base + offsets[:-1], "n_tokens": np.diff(offsets),
                    "ids_crc32": sums})

    return (spark.read.parquet(f"{path}/index")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_to_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as a token folder in the shared folder and read it back."""
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    path = fresh_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, definition, path)
    return read_token_files(docs.sparkSession, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and list what they hold.

    The tokenizer is read from the folder in environment variable TOKENIZER_DIR.
    """
    return tokenize_to_files(read_table(spark, data_dir, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
