"""Keeping one row per key, and removing exact copies.

One placeholder key can hold a large share of all rows, so the per-key choice
is an aggregation (``max``/``min`` over a struct that starts with the ordering
columns and carries the whole row), not a window over each key's rows. Spark
runs the aggregate partially on the map side, so a hot key is reduced to one
row per input partition before the shuffle and no task ever holds all of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_row"
_PICK = "_pick"


def _ordered_struct(order: Sequence[Column], df: DataFrame) -> Column:
    keys = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(_ROW)
    return F.struct(*keys, row)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 largest: bool = True) -> DataFrame:
    """One whole row per key: the row whose ``order`` values are largest.

    ``order`` is compared left to right; NULL sorts below every value, so it
    loses a ``largest`` pick and wins a smallest one (wrap it in a flag when
    that is not wanted). Remaining ties go to the larger (or smaller) row as a
    whole, which makes the choice repeatable. No field is filled from another
    row.
    """
    agg = F.max if largest else F.min
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        agg(_ordered_struct(order, df)).alias(_PICK))
    return picked.select(f"{_PICK}.{_ROW}.*")


def dedupe_by_priority(df: DataFrame, key: str, priority_col: str,
                       priority: Sequence[str], tiebreak: Sequence[Column] = ()) -> DataFrame:
    """One row per key, preferring earlier values of ``priority_col``.

    ``priority`` lists the preferred values first (feed A over feed B); ties
    within a value go to the largest ``tiebreak`` values.
    """
    rank = F.lit(0)
    for i, value in enumerate(priority):
        rank = F.when(F.col(priority_col) == value, F.lit(len(priority) - i)).otherwise(rank)
    return pick_per_key(df, [key], [rank, *tiebreak])


def dedupe_keep_first(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """First row of each key in input order (smallest ``order_by``)."""
    return pick_per_key(df, [key], [F.col(order_by)], largest=False)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def tag_source(df: DataFrame, name: str, column: str = "source") -> DataFrame:
    """Add a constant source column."""
    return df.withColumn(column, F.lit(name))


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name keeping duplicates; a missing column is an error."""
    return reduce(DataFrame.unionByName, frames)
