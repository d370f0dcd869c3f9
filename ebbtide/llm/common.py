"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.session import fresh_work_dir

#: Hash buckets that ``positions`` deals the rows of a group over.
POSITION_BUCKETS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``.

    A row without an id counts as one with an empty text, so it has a fold too.
    """
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Later steps start from the files, so neither a second use nor a lost
    executor computes the rows again.
    """
    path = fresh_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, purpose: str) -> DataFrame:
    """Stored rows, each whole in column ``row`` beside a unique ``row_id``.

    Keeping the original columns in a struct leaves them free to have any name.
    """
    return stored(rows.select(F.monotonically_increasing_id().alias("row_id"),
                              F.struct("*").alias("row")), purpose)


def positions(rows: DataFrame, keys: list[str], order: list[str],
              name: str = "position") -> DataFrame:
    """Add each row's position (from 0) within its group of ``keys``.

    Rows are dealt over hash buckets of the ``order`` columns, numbered inside
    the bucket and moved up by the counts of the buckets before it. So no task
    sorts a whole group, however large. The order is arbitrary but repeatable
    as long as ``order`` tells the rows apart.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(POSITION_BUCKETS)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    same = F.lit(True)
    for column in [*keys, "_bucket"]:
        same = same & F.col(f"r.{column}").eqNullSafe(F.col(f"b.{column}"))
    return (dealt.withColumn("_inside", F.row_number().over(inside) - 1).alias("r")
            .join(before.alias("b"), same)
            .select(*[F.col(f"r.{c}") for c in rows.columns],
                    (F.col("_before") + F.col("_inside")).alias(name)))
