"""From raw documents to token files for training a language model.

Each stage takes the documents that the stage before it kept, read back from
Parquet, and returns those that go on; the last writes token files and returns
what they hold per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ebbtide.llm import decontamination, mixing, near_duplicates, quality, token_files
from ebbtide.llm.common import read_table, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text scores below the quality threshold."""
    return quality.without_poor_texts(docs, read_table(spark, sf_dir, "labels"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each near-duplicate component."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and list their documents: id, start, tokens, checksum."""
    return token_files.tokenize_to_files(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
