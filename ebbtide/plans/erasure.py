"""Erasure of customers: cleaned copies of every customer table, and a report.

Keys are compared trimmed of spaces and in lower case, since feeds spell them
differently. The given tables are not changed; each cleaned copy replaces the one
of an earlier run, so a job that stopped is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.session import cut_lineage, fresh_work_dir
from ebbtide.sources.feeds import load_table
from ebbtide.sources.tables import TableStore

CUSTOMER_TABLES = ["feed_a_extract", "feed_b_query_rows", "churn_training_rows", "prediction_rows",
                   "holdout_scores", "published_scores"]
T_REPORT = "audit.customer_erasures"


def common_key(key: str = P.KEY) -> Column:
    """A customer key without outer spaces and differences of case."""
    return F.lower(F.trim(key))


def cleaned_table(name: str) -> str:
    """Name of a table's cleaned copy in the store."""
    return f"cleaned.{name}"


def erase(store: TableStore, tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Write ``tables`` without the rows of ``requests`` (``common_key``); returns the stored report."""
    requests = cut_lineage(requests.select("common_key").where("common_key IS NOT NULL").distinct())
    found = []
    for name, rows in tables.items():
        same = common_key() == F.col("common_key")
        store.overwrite(rows.join(requests, same, "left_anti"), cleaned_table(name))
        found.append(rows.select(common_key().alias("common_key")).join(requests, "common_key", "left_semi")
                     .groupBy("common_key").agg(F.count(F.lit(1)).alias("n_erased"))
                     .withColumn("table_name", F.lit(name)))
    everywhere = requests.withColumn("table_name", F.explode(F.array(*map(F.lit, tables))))
    report = everywhere.join(reduce(DataFrame.unionByName, found), ["common_key", "table_name"], "left")
    store.overwrite(report.fillna(0, ["n_erased"]), T_REPORT)
    return store.read(T_REPORT)


def erase_customers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Erase the customers who left a two-year contract from every customer table."""
    store = store or TableStore(spark, fresh_work_dir(spark, "erasure"))
    tables = {name: load_table(spark, data_dir, name) for name in CUSTOMER_TABLES}
    requests = tables["churn_training_rows"].where("ContractType = 'Two Year' AND Churn = 'Yes'")
    return erase(store, tables, requests.select(common_key().alias("common_key")))


_FOUND_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, trim(lower(CustomerID), ' ') AS common_key FROM {name}" for name in CUSTOMER_TABLES)

ERASE_CUSTOMERS_SQL = f"""
WITH r AS (SELECT DISTINCT trim(lower(CustomerID), ' ') AS common_key FROM churn_training_rows
           WHERE ContractType = 'Two Year' AND Churn = 'Yes' AND CustomerID IS NOT NULL),
f AS ({_FOUND_SQL}), t AS (SELECT unnest({CUSTOMER_TABLES}) AS table_name)
SELECT r.common_key, t.table_name, count(f.common_key) AS n_erased
FROM r CROSS JOIN t LEFT JOIN f ON f.common_key = r.common_key AND f.table_name = t.table_name GROUP BY ALL
"""
