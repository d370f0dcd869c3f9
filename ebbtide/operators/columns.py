"""Column-level operators: choose, rename, cast and clean column names, choose
columns by type, and small whole-table summaries.

All are projections or single aggregations that Catalyst folds into the
surrounding plan, so a chain of them costs one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.operators.profile import present

KINDS = ("string", "numeric", "non_numeric")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the given columns, in order; names may contain spaces."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not in ``df`` are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to SQL types. With ``lenient`` a value that does not fit
    becomes NULL instead of failing the job."""
    def cast(c: str, t: str) -> Column:
        x = F.col(f"`{c}`")
        return x.try_cast(t) if lenient else x.cast(t)
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each space in a column name with ``_``; refuse names that collide."""
    names = [c.replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after replacing spaces: {names}")
    return df.toDF(*names)


def columns_of_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of string, numeric or non-numeric columns (any numeric type counts)."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        numeric = isinstance(f.dataType, T.NumericType)
        if (kind == "string" and isinstance(f.dataType, T.StringType)) or \
                (kind == "numeric" and numeric) or (kind == "non_numeric" and not numeric):
            out.append(f.name)
    return out


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep only the columns of one kind (see ``columns_of_kind``)."""
    return select_columns(df, columns_of_kind(df, kind, exclude))


def row_count(df: DataFrame) -> DataFrame:
    """One row ``(row_count)``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, mean, std)`` with the sample std, from one aggregation."""
    agg = df.agg(*[F.avg(present(c, df)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(present(c, df)).alias(f"s{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("double").alias("mean"),
                              F.col(f"s{i}").cast("double").alias("std"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def head(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the same rows on every run.

    An ordered head is a distributed top-n: each task keeps its n best rows.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
