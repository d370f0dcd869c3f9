"""The corpus pipeline over odd documents."""

from __future__ import annotations

import corpus_pipeline
from ebbtide.llm.common import stored


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    item = docs.where("doc_id = 8").select("doc_id", "text").toDF("item_id", "text")
    item.write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_the_columns_of_documents(spark, odd_docs, tmp_path):
    write_tables(spark, str(tmp_path), odd_docs)
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.schema == odd_docs.schema
    ids = {r["doc_id"] for r in docs.collect()}
    assert 8 not in ids and len({3, 30, 31} & ids) <= 1
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ids


def test_no_documents(spark, no_docs, tmp_path):
    write_tables(spark, str(tmp_path), no_docs)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
