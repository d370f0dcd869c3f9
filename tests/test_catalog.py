"""The catalog report lists the tables of a weekly run, however often it runs."""

from __future__ import annotations

from ebbtide.plans import catalog, weekly


def test_report_counts_rows_files_and_columns(spark, small_dir):
    first = {(r["schema_name"], r["table_name"]): r for r in catalog.catalog_table_report(spark, small_dir).collect()}
    rows = {f"{schema}.{table}": r["n_rows"] for (schema, table), r in first.items()}
    wanted = {r["table_name"]: r["row_count"] for r in weekly.table_row_count_report(spark, small_dir).collect()}
    training = spark.read.parquet(f"{small_dir}/churn_training_rows.parquet").count()
    assert rows == wanted | {catalog.T_TRAINING: training}
    assert all(r["n_files"] > 0 and r["n_bytes"] > 0 for r in first.values() if r["n_rows"])
    batch = first["raw", "customer_batch"]
    assert batch["columns"][:2] == ["CustomerID string", "Age int"]
    comments = {c.name: c.description for c in spark.catalog.listColumns("raw.customer_batch")}
    assert comments["Age"] == "Age in years"
    again = {(r["schema_name"], r["table_name"]): r["n_rows"]
             for r in catalog.catalog_table_report(spark, small_dir).collect()}
    assert again == {key: r["n_rows"] for key, r in first.items()}
