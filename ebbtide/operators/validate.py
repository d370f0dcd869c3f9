"""Data-quality checks. Findings are rows; no check ever stops a job.

Every finding is ``(check, column, passed, n_bad, sample)``. ``sample`` holds
up to five of the smallest distinct offending values as text, so a finding
stays small however many rows break the rule. Counts of several checks come
from one aggregation over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.operators.profile import duplicate_surplus, is_missing

FINDING_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("n_bad", T.LongType(), False),
    T.StructField("sample", T.ArrayType(T.StringType(), False), False),
])
SAMPLE_SIZE = 5

NUMERIC_OR_BOOL = (T.NumericType, T.BooleanType)


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, decimal, floating and boolean types count as numeric."""
    return isinstance(dtype, NUMERIC_OR_BOOL)


def out_of_range(x: Column, low: float | None, high: float | None) -> Column:
    """True when a present value lies outside the inclusive bounds; NULL and NaN pass."""
    v = x.cast("double")
    bad = F.lit(False)
    if low is not None:
        bad = bad | (v < F.lit(float(low)))
    if high is not None:
        bad = bad | (v > F.lit(float(high)))
    return F.coalesce(~F.isnan(v) & bad, F.lit(False))


def unexpected(x: Column, allowed: Sequence[str]) -> Column:
    """True when the value is NULL or not exactly one of ``allowed``."""
    return x.isNull() | ~x.isin(list(allowed))


def contract_violations(df: DataFrame, not_null: Sequence[str] = (),
                        max_lengths: Mapping[str, int] | None = None,
                        primary_key: str | None = None) -> DataFrame:
    """Rows breaking NOT NULL and length declarations, and repeated primary keys.

    Returns ``(constraint, column, n_violations)``. Length counts characters
    and NULL passes; the key check counts distinct non-NULL keys that occur
    more than once.
    """
    max_lengths = dict(max_lengths or {})
    spark = df.sparkSession
    exprs, rows = [], []
    for c in not_null:
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"_v{len(rows)}"))
        rows.append(("not_null", c))
    for c, n in max_lengths.items():
        exprs.append(F.count_if(F.length(F.col(c)) > n).alias(f"_v{len(rows)}"))
        rows.append(("max_length", c))
    parts = []
    if exprs:
        agg = df.agg(*exprs)
        arr = F.array(*[F.struct(F.lit(k).alias("constraint"), F.lit(c).alias("column"),
                                 F.col(f"_v{i}").cast("bigint").alias("n_violations"))
                        for i, (k, c) in enumerate(rows)])
        parts.append(agg.select(F.inline(arr)))
    if primary_key:
        dup = (df.where(F.col(primary_key).isNotNull()).groupBy(primary_key)
               .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
               .agg(F.count(F.lit(1)).cast("bigint").alias("n_violations"))
               .select(F.lit("primary_key").alias("constraint"),
                       F.lit(primary_key).alias("column"), "n_violations"))
        parts.append(dup)
    if not parts:
        return spark.createDataFrame([], "constraint string, column string, n_violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _samples(df: DataFrame, rules: list[tuple[str, str, Column, Column, Column]]) -> DataFrame:
    """``(check, column, sample)`` from (check, column, bad, numeric key, text) rules."""
    if not rules:
        return df.sparkSession.createDataFrame([], "check string, column string, sample array<string>")
    cand = F.array(*[F.struct(F.lit(ch).alias("check"), F.lit(co).alias("column"),
                              F.when(bad, num).alias("num"), F.when(bad, txt).alias("txt"))
                     for ch, co, bad, num, txt in rules])
    offenders = df.select(F.inline(cand)).where(F.col("txt").isNotNull()).distinct()
    first = Window.partitionBy("check", "column").orderBy(
        F.col("num").asc_nulls_last(), F.col("txt"))
    top = offenders.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= SAMPLE_SIZE)
    return top.groupBy("check", "column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "txt"))), lambda s: s["txt"])
        .alias("sample"))


ALL_CHECKS = ("columns", "nulls", "duplicate_rows", "numeric_type", "range", "allowed_values")


def validation_report(df: DataFrame, expected: Sequence[str], numeric: Sequence[str],
                      ranges: Mapping[str, tuple], allowed: Mapping[str, Sequence[str]],
                      checks: Sequence[str] = ALL_CHECKS) -> DataFrame:
    """Findings of the column, null, duplicate, type, range and allowed-value checks.

    The null, range and allowed-value counts come from one aggregation. A rule
    whose column is absent is reported by the ``columns`` check and skipped
    elsewhere (the type check reports it as not numeric).
    """
    spark: SparkSession = df.sparkSession
    cols = set(df.columns)
    fixed = []
    if "columns" in checks:
        fixed += [("columns", c, 0 if c in cols else 1) for c in expected]
    if "numeric_type" in checks:
        fixed += [("numeric_type", c,
                   0 if c in cols and is_numeric_type(df.schema[c].dataType) else 1)
                  for c in numeric]

    counted: list[tuple[str, str]] = []
    exprs = []
    if "nulls" in checks:
        for c in df.columns:
            exprs.append(F.count_if(is_missing(c, df)).alias(f"_n{len(counted)}"))
            counted.append(("nulls", c))
    rules = []
    if "range" in checks:
        for c, (lo, hi) in ranges.items():
            if c not in cols:
                continue
            bad = out_of_range(F.col(c), lo, hi)
            exprs.append(F.count_if(bad).alias(f"_n{len(counted)}"))
            counted.append(("range", c))
            rules.append(("range", c, bad, F.col(c).cast("double"), F.col(c).cast("string")))
    if "allowed_values" in checks:
        for c, values in allowed.items():
            if c not in cols:
                continue
            bad = unexpected(F.col(c), values)
            exprs.append(F.count_if(bad).alias(f"_n{len(counted)}"))
            counted.append(("allowed_values", c))
            rules.append(("allowed_values", c, bad, F.lit(None).cast("double"), F.col(c)))

    allc = spark.createDataFrame(fixed, "check string, column string, n_bad bigint")
    if exprs:
        counts = df.agg(*exprs).select(F.inline(F.array(*[
            F.struct(F.lit(ch).alias("check"), F.lit(co).alias("column"),
                     F.col(f"_n{i}").cast("bigint").alias("n_bad"))
            for i, (ch, co) in enumerate(counted)])))
        allc = allc.unionByName(counts)
    if "duplicate_rows" in checks:
        dup = duplicate_surplus(df).select(F.lit("duplicate_rows").alias("check"),
                                           F.lit("*").alias("column"),
                                           F.col("surplus").alias("n_bad"))
        allc = allc.unionByName(dup)
    out = allc.join(_samples(df, rules), ["check", "column"], "left")
    return out.select(
        "check", "column", (F.col("n_bad") == 0).alias("passed"), F.col("n_bad").cast("bigint"),
        F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample"))


def check_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Expected columns that are absent (exact names; extra columns allowed; no scan)."""
    return validation_report(df, expected, [], {}, {}, checks=("columns",))


def check_nulls(df: DataFrame) -> DataFrame:
    """NULL (and NaN) count of every column."""
    return validation_report(df, [], [], {}, {}, checks=("nulls",))


def check_duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus copies of whole rows (three equal rows count 2)."""
    return validation_report(df, [], [], {}, {}, checks=("duplicate_rows",))


def check_numeric_types(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns whose stored type is not numeric (booleans count as numeric; no scan)."""
    return validation_report(df, [], cols, {}, {}, checks=("numeric_type",))


def check_ranges(df: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Values outside inclusive bounds; NULL and NaN pass."""
    return validation_report(df, [], [], ranges, {}, checks=("range",))


def check_allowed_values(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Values outside exact allowed lists; NULL counts as unexpected."""
    return validation_report(df, [], [], {}, allowed, checks=("allowed_values",))


def check_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with the five smallest as a sample.

    The count and the sample (a distributed top-5) are unioned into at most
    six rows and combined by one small aggregation.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1))
    n = repeated.agg(F.count(F.lit(1)).alias("n"), F.lit(None).cast("string").alias("s"))
    smallest = repeated.orderBy(F.col(key)).limit(SAMPLE_SIZE).select(
        F.lit(0).cast("bigint").alias("n"), F.col(key).cast("string").alias("s"))
    both = n.unionByName(smallest).agg(F.sum("n").cast("bigint").alias("n_bad"),
                                       F.array_sort(F.collect_list("s")).alias("sample"))
    return both.select(F.lit("duplicate_keys").alias("check"), F.lit(key).alias("column"),
                       (F.col("n_bad") == 0).alias("passed"), "n_bad", "sample")
