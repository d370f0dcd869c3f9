"""Token counts and token files agree with the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbtide.llm import token_counts, token_files


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def test_counts_equal_the_library(odd_docs, odd_texts, no_docs, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = {r["id"]: (r["n_bytes"], r["n_tokens"])
            for r in token_counts.token_counts(odd_docs, model).collect()}
    assert rows == {i: (len((t or "").encode()), len(library.encode(t or "")))
                    for i, t in odd_texts.items()}
    assert token_counts.token_counts(no_docs, model).count() == 0


def test_token_files_hold_the_library_ids_in_order(odd_docs, odd_texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    docs = odd_docs.unionByName(odd_docs.where("doc_id = 5")).unionByName(
        odd_docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long")))
    found = token_files.tokenize_to_files(docs, tokenizer_path).orderBy("start").collect()
    wanted = [(None, odd_texts[6]), *sorted([*odd_texts.items(), (5, odd_texts[5])], key=lambda x: x[0])]
    start = 0
    for row, (doc_id, text) in zip(found, wanted, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_no_documents_give_no_token_files(no_docs, tokenizer_path):
    assert token_files.tokenize_to_files(no_docs, tokenizer_path).count() == 0


@pytest.mark.parametrize("text", [
    "It's a DON'T <|endoftext|> x<|ENDOFTEXT|>", "Áb İstanbul ΣΑΣ ½ ² ªº", "a\x1cb　c", "é́ ́x",
    "ok..,,!! naïve, ÷× Straße."])
def test_words_alone_encode_like_the_text(text, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    encoder = token_files.WordTokenizer(library)
    ids = np.frombuffer(encoder.encode(text.encode()), encoder.id_type)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
