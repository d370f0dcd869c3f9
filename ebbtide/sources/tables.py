"""Table storage for the flow, and catalog-table helpers.

``TableStore`` keeps each ``layer.table`` of the flow as a Parquet folder under
one root (``<root>/<layer>/<table>``) on shared storage. Every write goes
through it, so it can count the rows it stored (from Parquet footers, without
a data scan) and append one line per write to a write log that the table
reports read.

Appends that must happen exactly once (a batch into the master table) are
written as a dynamic overwrite of that batch's partition: rerunning the same
batch replaces its rows instead of adding them, so a job stopped between two
writes can simply be run again.

The ``*_table`` functions below do the same jobs on Spark's session catalog
for deployments that keep the tables in a metastore.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("written_at", T.TimestampType(), False),
])
# A line as stored; versions are counted when the log is read.
LOG_LINE_SCHEMA = T.StructType([f for f in WRITE_LOG_SCHEMA if f.name != "version"])


class TableStore:
    """Parquet tables addressed as ``layer.table`` under one shared root."""

    LOG = "_audit.table_writes"

    def __init__(self, spark: SparkSession, root: str, log_writes: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_writes = log_writes

    def path(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: T.StructType | None = None,
             partition: dict | None = None) -> DataFrame:
        """Read a table, or one partition folder of it (``{column: value}``)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        path = self.path(name)
        for col, value in (partition or {}).items():
            path = f"{path}/{col}={value}"
        return reader.parquet(path)

    def _write(self, df: DataFrame, name: str, mode: str, operation: str,
               partition_by: Sequence[str] = (), only: dict | None = None) -> int:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))
        n = self.count(name, only)
        self.log_write(name, operation, n)
        return n

    def count(self, name: str, partition: dict | None = None) -> int:
        """Rows stored in a table or one partition; reads only Parquet footers."""
        try:
            return self.read(name, partition=partition).count()
        except AnalysisException:
            return 0

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Replace all rows of a table; returns the number of rows stored.

        The write that makes a table is logged as a create, later ones as writes.
        """
        op = "WRITE" if self.log_writes and self.exists(name) else "CREATE OR REPLACE TABLE AS SELECT"
        return self._write(df, name, "overwrite", op, partition_by)

    def overwrite_partition(self, df: DataFrame, name: str, column: str, value: str) -> int:
        """Replace one partition (``column = value``) and leave the others.

        ``df`` must hold only rows of that partition. Writing the same
        partition again replaces it, which makes batch appends idempotent.
        """
        return self._write(df.withColumn(column, F.lit(value)), name, "overwrite", "WRITE",
                           [column], only={column: value})

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> int:
        """Replace the partitions present in ``df`` and leave the others; returns its rows.

        Rows are first gathered by partition in tasks of even size, so that a
        partition gets few files and a large one is still written by many tasks.
        """
        df = df.hint("rebalance", *map(F.col, partition_by)).persist(StorageLevel.MEMORY_AND_DISK)  # counted and written from one computation
        try:
            n = df.count()
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by).parquet(self.path(name)))
        finally:
            df.unpersist()
        self.log_write(name, "WRITE", n)
        return n

    def empty_partition(self, name: str, schema: T.StructType, column: str, value: str) -> None:
        """Leave a partition (``column = value``) of a table with ``schema`` without rows."""
        rows = self.spark.createDataFrame([], schema).drop(column)
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")
        self.log_write(name, "WRITE", 0)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Add rows; returns how many were added."""
        before = self.count(name)
        writer = df.write.mode("append")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(self.path(name))
        added = self.count(name) - before
        self.log_write(name, "WRITE", added)
        return added

    # -- write log ---------------------------------------------------------

    def log_write(self, name: str, operation: str, n_rows: int | None) -> None:
        """Add a line to the write log, in a folder of its own.

        So several threads or jobs can log at once: none touches another's files.
        """
        if not self.log_writes or name == self.LOG:
            return
        row = (name, operation, n_rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        (self.spark.createDataFrame([row], LOG_LINE_SCHEMA).coalesce(1)
         .write.parquet(f"{self.path(self.LOG)}/line={uuid4().hex}"))

    def write_log(self) -> DataFrame:
        """The write log: one row per write, ``(table_name, version, operation, n_rows, written_at)``.

        A table's versions count its writes from 0 in the order of their times.
        """
        if not self.exists(self.LOG):
            return self.spark.createDataFrame([], WRITE_LOG_SCHEMA)
        in_time = Window.partitionBy("table_name").orderBy("written_at", "line")
        return self.read(self.LOG, LOG_LINE_SCHEMA).select(
            "table_name", (F.row_number().over(in_time) - 1).cast("bigint").alias("version"),
            "operation", "n_rows", "written_at")


def table_row_counts(frames: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One ``(table_name, row_count)`` row per named frame, joined by UNION ALL."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames]
    return reduce(DataFrame.unionByName, parts)


# -- declared tables ---------------------------------------------------------


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: name, SQL type, nullability, length and comment."""
    name: str
    sql_type: str
    nullable: bool = True
    max_length: int | None = None
    comment: str = ""


@dataclass(frozen=True)
class TableContract:
    """Columns and constraints a table declares."""

    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    comment: str = ""
    extra: dict = field(default_factory=dict)

    def ddl_columns(self) -> str:
        parts = []
        for c in self.columns:
            typ = f"VARCHAR({c.max_length})" if c.max_length else c.sql_type.upper()
            null = "" if c.nullable else " NOT NULL"
            comment = f" COMMENT '{_quote(c.comment)}'" if c.comment else ""
            parts.append(f"`{c.name}` {typ}{null}{comment}")
        return ", ".join(parts)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def declare_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema whose tables lie under ``location``, unless it exists."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{_quote(location)}'")


def declare_table(spark: SparkSession, name: str, contract: TableContract,
                  replace: bool = False, fmt: str = "parquet") -> None:
    """Create the table's schema and a typed, commented table.

    With ``replace`` the table is dropped and created again; otherwise it is
    created only when absent, so running the declaration twice is harmless.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.', 1)[0]}`")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    comment = f" COMMENT '{_quote(contract.comment)}'" if contract.comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({contract.ddl_columns()}) "
              f"USING {fmt}{comment}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table's rows, keeping a declared table's types.

    Columns are matched by name and cast to the declared types; insertion
    then goes by position in the table's order.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        fields = spark.table(name).schema.fields
        df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields]) \
            .write.insertInto(name, overwrite=True)
    else:
        df.write.mode("overwrite").saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Add rows to a catalog table without deduplicating against earlier ones."""
    df.write.mode("append").saveAsTable(name)


def replace_table_as(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Materialise a query, replacing the table's rows and schema; read it back."""
    spark.sql(sql).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def table_inventory(spark: SparkSession, schemas: Sequence[str] | None = None) -> DataFrame:
    """``(schema_name, table_name)`` of every table in the given schemas."""
    names = schemas if schemas is not None else [d.name for d in spark.catalog.listDatabases()]
    rows = [(s, t.name) for s in names for t in spark.catalog.listTables(s)
            if not t.isTemporary]
    schema = "schema_name string, table_name string"
    return spark.createDataFrame(rows, schema)


def table_detail(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Format, location, file count, bytes and rows of each catalog table.

    All three counts come from one scan of the ``_metadata`` column, so they see
    the files that hold the table's current rows.
    """
    parts = []
    for name in tables:
        info = {r["col_name"]: r["data_type"]
                for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        files = (spark.table(name).select("_metadata.file_path", "_metadata.file_size")
                 .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.count(F.lit(1)).alias("num_files"),
                      F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_in_bytes"),
                      F.coalesce(F.sum("n"), F.lit(0)).alias("num_rows")))
        parts.append(files.select(
            F.lit(name).alias("table_name"),
            F.lit(info.get("Provider")).alias("format"),
            F.lit(info.get("Location")).alias("location"),
            "num_files", "size_in_bytes", "num_rows"))
    return reduce(DataFrame.unionByName, parts)
