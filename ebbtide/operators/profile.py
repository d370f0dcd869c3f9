"""Profiling operators: counts, distinct values, summaries, quantiles, modes,
histograms, density curves and correlations.

Statistics over several columns are computed in one aggregation where
possible. Per-value work first reduces to one row per distinct value, so a
value repeated in many rows costs one row after the map-side combine.
Missing numbers are NULL or NaN; both are left out of numeric statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.operators.ordering import join_small, values_at_ranks

def present(c: str, df: DataFrame) -> Column:
    """The column with NaN turned into NULL (other types unchanged)."""
    dtype = df.schema[c].dataType
    x = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(x), F.lit(None)).otherwise(x)
    return x


def is_missing(c: str, df: DataFrame) -> Column:
    """NULL, or NaN in a floating column."""
    dtype = df.schema[c].dataType
    x = F.col(f"`{c}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value double)`` for every present (non-NULL, non-NaN) value."""
    wide = df.select(*[present(c, df).cast("double").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column", "value")
    return long.where(F.col("value").isNotNull())


def text_long(df: DataFrame, cols: Sequence[str], keep_null: bool = False) -> DataFrame:
    """``(column, value string)`` for every value of the given columns."""
    wide = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column", "value")
    return long if keep_null else long.where(F.col("value").isNotNull())


def _column_order(cols: Sequence[str]) -> Column:
    """A sort key that keeps the requested column order."""
    expr = F.lit(len(cols))
    for i, c in enumerate(reversed(cols)):
        expr = F.when(F.col("column") == c, F.lit(len(cols) - 1 - i)).otherwise(expr)
    return expr


# -- counts and distinct values ------------------------------------------------


def column_profile(df: DataFrame) -> DataFrame:
    """Position (from 1), name, SQL type, non-NULL count and row count of each column."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
                              F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows), F.col("_n").alias("n_rows")).select(
        F.col("position").cast("int"), "name", "type",
        F.col("non_null").cast("bigint"), F.col("n_rows").cast("bigint"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(c, df)).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows), F.col("_n").alias("n_rows")).select(
        "column", F.col("n_rows").cast("bigint"), F.col("n_missing").cast("bigint"),
        F.try_divide(F.col("n_missing"), F.col("n_rows")).cast("double").alias("share"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, n)`` for every distinct non-NULL value."""
    return (text_long(df, cols).groupBy("column", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value)`` for every distinct value, NULL included."""
    return text_long(df, cols, keep_null=True).distinct()


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values in each column."""
    cols = list(cols or df.columns)
    return (text_long(df, cols).distinct().groupBy("column")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .join(df.sparkSession.createDataFrame([(c,) for c in cols], "column string"),
                  "column", "right")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def duplicate_surplus(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row ``(n_rows, surplus)``: rows minus distinct rows over ``cols``."""
    cols = list(cols or df.columns)
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_rows"),
                      (F.coalesce(F.sum("_k"), F.lit(0)) - F.count(F.lit(1)))
                      .cast("bigint").alias("surplus"))


# -- summaries and quantiles ---------------------------------------------------


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))


def _all_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column string")


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                     rel_error: float = 0.01) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column.

    Exact quartiles interpolate linearly at position ``(count - 1) * p`` of
    the ascending values; the approximate ones come from a quantile sketch with
    ``rel_error`` rank error.
    """
    long = numeric_long(df, cols)
    stats = _moments(long)
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    if exact:
        pos = {k: (F.col("count") - 1) * p for k, p in probs.items()}
        targets = []
        for k in probs:
            lo = F.floor(pos[k]).cast("bigint")
            targets.append(F.struct(F.lit(f"{k}_lo").alias("target"), (lo + 1).alias("r")))
            targets.append(F.struct(F.lit(f"{k}_hi").alias("target"),
                                    F.least(lo + 2, F.col("count")).alias("r")))
        ranks = stats.where(F.col("count") > 0).select("column", F.inline(F.array(*targets)))
        picked = values_at_ranks(long, ["column"], "value", ranks)
        wide = picked.groupBy("column").pivot("target", [f"{k}_{s}" for k in probs
                                                       for s in ("lo", "hi")]).agg(F.first("value"))
        quart = stats.join(wide, "column", "left")
        for k, p in probs.items():
            frac = pos[k] - F.floor(pos[k])
            quart = quart.withColumn(
                k, F.col(f"{k}_lo") + frac * (F.col(f"{k}_hi") - F.col(f"{k}_lo")))
    else:
        accuracy = int(math.ceil(2.0 / rel_error))
        approx = long.groupBy("column").agg(
            F.percentile_approx("value", list(probs.values()), accuracy).alias("_q"))
        quart = stats.join(approx, "column", "left")
        for i, k in enumerate(probs):
            quart = quart.withColumn(k, F.col("_q")[i])
    out = _all_columns(df, cols).join(quart, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")]
    ).orderBy(_column_order(cols))


def lower_medians(df: DataFrame, cols: Sequence[str], exact: bool = True,
                  rel_error: float = 0.01) -> DataFrame:
    """``(column, median)``: the lower median (an observed value) of each column.

    Exact: the smallest value with at least half the values at or below it.
    Approximate: a value whose rank is within ``rel_error * n`` of ``n / 2``.
    """
    long = numeric_long(df, cols)
    if exact:
        counts = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
        ranks = counts.select("column", F.lit("median").alias("target"),
                              F.ceil(F.col("n") / 2).cast("bigint").alias("r"))
        med = values_at_ranks(long, ["column"], "value", ranks).select(
            "column", F.col("value").alias("median"))
    else:
        accuracy = int(math.ceil(2.0 / rel_error))
        med = long.groupBy("column").agg(
            F.percentile_approx("value", 0.5, accuracy).alias("median"))
    return (_all_columns(df, cols).join(med, "column", "left")
            .select("column", F.col("median").cast("double")).orderBy(_column_order(cols)))


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, mode, n)``: the most frequent non-NULL value, ties to the smallest."""
    counted = value_counts(df, cols)
    best = counted.groupBy("column").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("_b"))
    out = _all_columns(df, cols).join(best, "column", "left")
    return out.select("column", F.col("_b.value").alias("mode"),
                      F.coalesce(-F.col("_b.neg_n"), F.lit(0)).cast("bigint").alias("n")
                      ).orderBy(_column_order(cols))


# -- distributions ---------------------------------------------------------------


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max (constant columns: value -+ 0.5).

    A value falls in bin 1 plus the number of inner edges ``lo + i * w`` at or
    below it, so the maximum lands in the last bin. Empty bins are kept.
    """
    long = numeric_long(df, cols)
    span = long.groupBy("column").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    span = span.select(
        "column",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("k"))
    x = join_small(per_value, span, ["column"])
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    x = x.withColumn("_g", guess)
    # Correct the floor guess by one step so the edges are exactly lo + i * w.
    up = (F.col("_g") + 1 <= bins - 1) & (F.col("lo") + (F.col("_g") + 1) * F.col("w") <= F.col("value"))
    down = (F.col("_g") >= 1) & (F.col("lo") + F.col("_g") * F.col("w") > F.col("value"))
    x = x.withColumn("bin", F.when(up, F.col("_g") + 2).when(down, F.col("_g")).otherwise(F.col("_g") + 1))
    counts = x.groupBy("column", "bin").agg(F.sum("k").alias("n"))
    grid = span.select("column", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left")
    return out.select(
        "column", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(
            F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def kernel_density(df: DataFrame, cols: Sequence[str], grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max.

    Bandwidth is Scott's rule, ``h = sample std * n^(-1/5)``. Columns with ``h``
    0 or NULL give no rows. Tasks add up the curves of their own values, equal
    ones once, so only whole curves are shuffled.
    """
    long = numeric_long(df, cols)
    h = F.col("std") * F.pow(F.col("count").cast("double"), -0.2)
    curves = {r["column"]: r for r in _moments(long).withColumn("h", h).where("h > 0").collect()}
    points = {c: np.linspace(r["min"], r["max"], grid) for c, r in curves.items()}

    def partial_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {c: np.zeros(grid) for c in curves}
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            for c in curves:
                values, n = np.unique(batch.column(1).to_numpy()[column == c], return_counts=True)
                for i in range(0, len(values), 1024):  # keeps the table of distances small
                    distance = (points[c] - values[i:i + 1024, None]) / curves[c]["h"]
                    sums[c] += n[i:i + 1024] @ np.exp(-distance ** 2 / 2)
        yield pa.RecordBatch.from_pydict({"column": pa.array(list(sums), pa.string()),
                                          "sums": pa.array([s.tolist() for s in sums.values()],
                                                           pa.list_(pa.float64()))})

    scale = df.sparkSession.createDataFrame(
        [(c, points[c].tolist(), r["count"] * r["h"] * math.sqrt(2 * math.pi)) for c, r in curves.items()],
        "column string, xs array<double>, total double")
    summed = (long.mapInArrow(partial_curves, "column string, sums array<double>")
              .select("column", F.posexplode("sums").alias("point", "s"))
              .groupBy("column", "point").agg(F.sum("s").alias("s")))
    return join_small(summed, scale, ["column"]).select(
        "column", "point", F.get("xs", "point").alias("x"), (F.col("s") / F.col("total")).alias("density"))


def truncate_toward_zero(c: Column) -> Column:
    """Drop the fraction of a number, rounding toward zero."""
    return F.signum(c) * F.floor(F.abs(c))


def correlation_matrix(df: DataFrame, cols: Sequence[str],
                       truncate: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    Both standard deviations come from those rows; a zero deviation or fewer
    than two rows gives NULL. ``truncate`` columns are first cut to integers
    toward zero. One aggregation computes all pairs.
    """
    clean = df.select(*[
        (truncate_toward_zero(present(c, df).cast("double")) if c in truncate
         else present(c, df).cast("double")).alias(c) for c in cols])
    exprs, names = [], []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a))
            xb = F.when(both, F.col(b))
            r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            r = F.when(F.stddev_samp(xa) * F.stddev_samp(xb) == 0, F.lit(None)).otherwise(r)
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            exprs.append(r.alias(f"_r{len(names)}"))
            names.append((a, b))
    row = clean.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"_r{i}").cast("double").alias("correlation"))
                      for i, (a, b) in enumerate(names)])
    return row.select(F.inline(pairs))


def class_balance(df: DataFrame, label: str, positive: str = "Yes",
                  bounds: tuple[float, float] = (0.4, 0.6)) -> DataFrame:
    """Count and percentage of each label value, and the balance verdict.

    Imbalanced when the positive share is strictly below or above ``bounds``.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    # ``counts`` has one row per label value, so this window is over a handful of rows.
    total = F.sum("n").over(everything)
    share = F.sum(F.when(F.col(label) == positive, F.col("n")).otherwise(0)).over(everything) / total
    lo, hi = bounds
    return counts.select(
        label, F.col("n").cast("bigint"),
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
        ((share < lo) | (share > hi)).alias("imbalanced"))
