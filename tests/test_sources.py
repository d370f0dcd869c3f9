"""Sources and sinks: catalog tables, CSV, the table store and its write log."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ebbtide.plans import publish
from ebbtide.session import fresh_work_dir
from ebbtide.sources import files
from ebbtide.sources import tables as TB
from ebbtide.sources.tables import ColumnSpec, TableContract, TableStore


@pytest.fixture()
def schema(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{fresh_work_dir(spark, 'catalog')}'")
    yield name
    spark.sql(f"DROP SCHEMA {name} CASCADE")


def test_declared_table_keeps_types_and_is_idempotent(spark, schema):
    contract = TableContract(columns=(
        ColumnSpec("CustomerID", "string", nullable=False, max_length=10, comment="customer key"),
        ColumnSpec("Age", "int"), ColumnSpec("source", "string")))
    name = f"{schema}.batch"
    TB.declare_table(spark, name, contract)
    TB.declare_table(spark, name, contract)
    df = spark.createDataFrame([("AB-1", "41", "feed_a")], "CustomerID string, Age string, source string")
    TB.overwrite_table(df, name)
    TB.overwrite_table(df, name)
    assert TB.read_table(spark, name).count() == 1
    assert dict(spark.table(name).dtypes)["Age"] == "int"
    TB.append_table(df.withColumn("Age", F.lit(42)), name)
    assert TB.read_table(spark, name).count() == 2
    inv = {(r["schema_name"], r["table_name"]) for r in TB.table_inventory(spark, [schema]).collect()}
    assert (schema, "batch") in inv
    detail = TB.table_detail(spark, [name]).first()
    assert detail["format"] == "parquet" and detail["num_files"] >= 1 and detail["size_in_bytes"] > 0


def test_replace_table_as_replaces_schema(spark, schema):
    spark.range(3).createOrReplaceTempView("nums")
    out = TB.replace_table_as(spark, f"{schema}.sq", "SELECT id, id * id AS sq FROM nums")
    assert sorted(r["sq"] for r in out.collect()) == [0, 1, 4]
    out = TB.replace_table_as(spark, f"{schema}.sq", "SELECT CAST(id AS STRING) AS k FROM nums")
    assert out.columns == ["k"]


def test_csv_reads_null_tokens_before_casting(spark):
    path = fresh_work_dir(spark, "csv") + "/in"
    # Made-up rows with the text a weekly extract might hold.
    df = spark.createDataFrame([("AB-1", "NA", 'say "hi", ok'), ("AB-2", "45", " lead")],
                               "k string, age string, note string")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "k string, age string, note string", null_tokens=["NA"])
    got = {r["k"]: (r["age"], r["note"]) for r in back.collect()}
    assert got == {"AB-1": (None, 'say "hi", ok'), "AB-2": ("45", " lead")}


def test_store_logs_versions_and_partition_writes_are_idempotent(spark):
    store = TableStore(spark, fresh_work_dir(spark, "store"))
    df = spark.createDataFrame([("AB-1",), ("AB-2",)], "k string")
    assert store.overwrite(df, "raw.t") == 2
    assert store.overwrite(df.limit(1), "raw.t") == 1
    store.overwrite_partition(df, "raw.m", "batch_id", "w1")
    store.overwrite_partition(df, "raw.m", "batch_id", "w1")
    store.overwrite_partition(df.limit(1), "raw.m", "batch_id", "w2")
    assert store.read("raw.m").count() == 3
    log = {(r["table_name"], r["version"]): r for r in store.write_log().collect()}
    assert log[("raw.t", 0)]["operation"] == "CREATE OR REPLACE TABLE AS SELECT"
    assert log[("raw.t", 1)]["operation"] == "WRITE" and log[("raw.t", 1)]["n_rows"] == 1
    assert sorted(v for t, v in log if t == "raw.m") == [0, 1, 2]
    again = TableStore(spark, store.root)
    again.overwrite(df, "raw.t")
    assert again.write_log().where("table_name = 'raw.t'").agg(F.max("version")).first()[0] == 2


def test_checkpoint_folder_is_created_only_when_none_is_configured():
    import os
    import subprocess
    import sys
    import tempfile

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "from ebbtide.session import checkpoint_root, cut_lineage\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert s.sparkContext.getCheckpointDir() is None\n"
        "root = checkpoint_root(s)\n"
        "assert root == checkpoint_root(s) and 'ebbtide-checkpoints-' in root\n"
        "print(cut_lineage(s.range(3)).count())\n" % repo)
    empty_conf = tempfile.mkdtemp(prefix="ebbtide-noconf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().endswith("3")


def test_every_write_is_logged_with_its_own_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(5).selectExpr("id", "id % 2 as k")
    assert store.append(rows, "layer.t") == 5 and store.append(rows.limit(3), "layer.t") == 3
    assert store.overwrite_partitions(rows.where("k = 1"), "layer.p", ["k"]) == 2
    log = store.write_log().orderBy("table_name", "version").select("table_name", "version", "n_rows")
    assert [tuple(r) for r in log.collect()] == [("layer.p", 0, 2), ("layer.t", 0, 5), ("layer.t", 1, 3)]


def test_reports_read_the_stored_output_without_publishing_again(spark, small_dir):
    store = TableStore(spark, fresh_work_dir(spark, "test-stored"))
    published = publish.publish_predictions(spark, small_dir, store).count()
    writes = store.write_log().count()
    assert publish.preview_published_rows(spark, small_dir, store=store).count() == 10
    assert publish.export_predictions_csv(spark, small_dir, store).count() == published
    assert store.write_log().count() == writes


def test_several_writers_share_one_write_log(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    root = str(tmp_path / "store")

    def write(writer):
        store = TableStore(spark, root)
        for _ in range(8):
            store.append(spark.range(writer + 1).toDF("x"), f"raw.t{writer % 2}_{writer}")
            store.overwrite(spark.range(3).toDF("x"), f"raw.own_{writer}")

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, range(3)))
    log = TableStore(spark, root).write_log().collect()
    assert len(log) == 3 * 16
    for table in {r["table_name"] for r in log}:
        assert sorted(r["version"] for r in log if r["table_name"] == table) == list(range(8))
