"""Reading from and writing to external databases over JDBC.

Reads can run in parallel: give ``partition_column`` with bounds and a
partition count and Spark issues one range query per partition. Writes replace
the target table's rows by default (``truncate`` keeps its definition when the
database allows it).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str | None = None,
               table: str | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The whole result of a query (or a table) in an external database; no row cap."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if table is None:
            if query is None:
                raise ValueError("give a query or a table")
            table = f"({query}) q"
        reader = (reader.option("dbtable", table)
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    elif query is not None:
        reader = reader.option("query", query)
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        raise ValueError("give a query or a table")
    return reader.load()


def write_external(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                   truncate: bool = True, num_partitions: int | None = None,
                   options: Mapping[str, str] | None = None) -> None:
    """Write rows to a table of an external database, replacing its contents by default.

    ``num_partitions`` caps the number of parallel connections.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("truncate", str(truncate).lower()))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
