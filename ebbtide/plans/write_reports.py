"""Reports over a table write log: history per table, each table's latest
write, and a week-by-week audit that shows paused weeks and reruns.

The log has one row per write, ``(table_name, version, operation, n_rows,
written_at)``; rows delivered twice are exact copies and collapse to one.
The same functions read the flow's own log (``TableStore.write_log``) or a
log loaded from ``data_dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.dates import utc_monday
from ebbtide.operators.dedupe import pick_per_key
from ebbtide.sources.feeds import load_table

CREATE = "CREATE TABLE"
# The weeks of the audited span (Mondays, inclusive).
AUDIT_FIRST_WEEK = dt.date(2026, 1, 5)
AUDIT_LAST_WEEK = dt.date(2026, 6, 29)


def read_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write log table from ``data_dir``."""
    return load_table(spark, data_dir, "table_writes").select(
        "table_name", "version", "operation", "n_rows", "written_at")


def write_history(log: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per (table_name, version); exact copies collapse."""
    out = log.dropDuplicates()
    if tables:
        out = out.where(F.col("table_name").isin(list(tables)))
    return out


def latest_writes(log: DataFrame) -> DataFrame:
    """Each table's newest version with its row, plus the number of writes
    (distinct versions that are not CREATE TABLE)."""
    clean = log.dropDuplicates()
    last = pick_per_key(clean, ["table_name"], [F.col("version")])
    counts = clean.groupBy("table_name").agg(
        F.count_distinct(F.when(F.col("operation") != CREATE, F.col("version")))
        .cast("bigint").alias("n_writes"))
    return last.join(counts, "table_name").select(
        "table_name", "version", "operation", "n_rows", "written_at", "n_writes")


def weekly_audit(log: DataFrame, first_week: dt.date = AUDIT_FIRST_WEEK,
                 last_week: dt.date = AUDIT_LAST_WEEK) -> DataFrame:
    """Writes and rows written per table and week of the span, empty weeks included."""
    writes = log.dropDuplicates().where(F.col("operation") != CREATE)
    week = utc_monday(F.col("written_at"))
    per_week = writes.groupBy("table_name", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_writes"), F.sum("n_rows").alias("rows_written"))
    weeks = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
    grid = log.select("table_name").distinct().select(
        "table_name", F.explode(weeks).alias("week_start"))
    return grid.join(per_week, ["table_name", "week_start"], "left").select(
        "table_name", "week_start", F.coalesce("n_writes", F.lit(0)).cast("bigint").alias("n_writes"),
        F.col("rows_written").cast("bigint"))


TABLE_WRITE_HISTORY_SQL = "SELECT DISTINCT table_name, version, operation, n_rows, written_at FROM table_writes"


def table_write_history(spark: SparkSession, data_dir: str,
                        tables: Sequence[str] | None = None) -> DataFrame:
    """Write history of the flow's tables, one row per table version."""
    return write_history(read_write_log(spark, data_dir), tables)


LATEST_WRITE_PER_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM table_writes)
SELECT table_name, version, operation, n_rows, written_at,
       (SELECT count(DISTINCT version) FROM d d2 WHERE d2.table_name = d.table_name
          AND d2.operation <> 'CREATE TABLE')::BIGINT AS n_writes
FROM d QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC) = 1
"""


def latest_write_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's last write and its number of writes."""
    return latest_writes(read_write_log(spark, data_dir))


WEEKLY_WRITE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM table_writes),
w AS (SELECT date_trunc('week', written_at)::DATE AS week_start, table_name, count(*) AS n_writes,
             sum(n_rows) AS rows_written
      FROM d WHERE operation <> 'CREATE TABLE' GROUP BY ALL),
g AS (SELECT t.table_name, s.week_start::DATE AS week_start
      FROM (SELECT DISTINCT table_name FROM table_writes) t,
           generate_series(DATE '2026-01-05', DATE '2026-06-29', INTERVAL 7 DAY) s(week_start))
SELECT g.table_name, g.week_start, coalesce(w.n_writes, 0)::BIGINT AS n_writes, w.rows_written::BIGINT AS rows_written
FROM g LEFT JOIN w USING (table_name, week_start)
"""


def weekly_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and rows per table and week of the span, exposing pauses and reruns."""
    return weekly_audit(read_write_log(spark, data_dir))
