"""Running totals and order statistics without a one-task window.

A window ordered over a whole group (or the whole table) runs in one task.
``running_totals`` instead cuts each group into value ranges using approximate
quantile bounds, takes running sums inside each range (one task per range),
and adds the total of all earlier ranges. The ranges only balance the work;
the result is exact.

Callers pre-aggregate first (one row per group and distinct value, with a
count or weight), so a value repeated in a third of all rows is one row here.
Small lookup tables are broadcast only after their row count is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup table (rows) that is broadcast; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 20_000
MIN_RANGES = 64
# Relative rank accuracy of the range bounds (1 / SKETCH_ACCURACY).
SKETCH_ACCURACY = 1_000
# Most range bounds that reach the driver, over all groups together.
BOUNDS_LIMIT = 2_000_000
# Groups up to this many rows are ordered in one task.
ROWS_PER_RANGE = 2_000_000
# Parts into which a search for a rank cuts a range of values at each step.
BINS = 4096

_BUCKET = "_range"
_BOUNDS = "_bounds"
_OFFSET = "_offset"


def default_ranges(df: DataFrame) -> int:
    """Ranges per group: at least 64, or the session's shuffle partitions."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_RANGES, parts)


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column,
               how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table, broadcasting it only when it has at most ``limit`` rows.

    The lookup is collected once (at most ``limit + 1`` rows reach the driver)
    and rebuilt as a local relation; beyond the limit a shuffle join is used.
    Columns joined by name match NULL with NULL, so a NULL group has its row.
    """
    rows = small.limit(limit + 1).collect()
    few = len(rows) <= limit
    if few:
        small = big.sparkSession.createDataFrame(rows, small.schema)
    same = on
    if not isinstance(on, Column):
        small = small.withColumnsRenamed({c: f"_key_{c}" for c in on})
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on], F.lit(True))
    joined = big.join(F.broadcast(small) if few else small, same, how)
    return joined if isinstance(on, Column) else joined.drop(*[f"_key_{c}" for c in on])


def count_below(bounds: Column, key: Column, max_len: int) -> Column:
    """How many of the ascending ``bounds`` lie below ``key``: a binary search.

    Each step compares one array element, so the search is about
    log2(max_len) compiled comparisons per row; positions past the end of a
    shorter array read as NULL and never count.
    """
    idx = F.lit(0)
    step = 1
    while step * 2 <= max_len:
        step *= 2
    while step >= 1:
        probe = idx + step
        idx = F.when(F.try_element_at(bounds, probe) < key, probe).otherwise(idx)
        step //= 2
    return idx.cast("int")


def running_totals(df: DataFrame, groups: Sequence[str], order: str, sums: Sequence[str],
                   descending: bool = False, tiebreak: Sequence[str] = (),
                   ranges: int | None = None, prefix: str = "cum_",
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``cum_<s>``: the sum of ``s`` over rows of the same group up to this row.

    Rows are taken in ``order`` (descending when asked). Without ``tiebreak``
    equal order values count together, so each row's total includes all rows
    with an equal value. With ``tiebreak`` the order is total and each row gets
    its own running position. ``order`` must be numeric.

    A first aggregation counts each group's rows and finds approximate
    quantile bounds. Groups with at most ``rows_per_range`` rows are ordered in
    one task; larger groups are cut at the bounds into up to ``ranges`` value
    ranges, each ordered in its own task, and every range adds the totals of
    the ranges before it.
    """
    ranges = ranges or default_ranges(df)
    groups = list(groups)
    key = F.col(order).cast("double")
    if descending:
        key = -key
    work = df.withColumn("_key", key)
    probs = [i / ranges for i in range(1, ranges)]
    # The bounds only balance the ranges, so a coarse sketch is enough.
    stats = work.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_key", probs, SKETCH_ACCURACY).alias(_BOUNDS))
    # Keep bounds only for groups too large for one task.
    stats = stats.select(*groups, F.when(F.col("_n") > rows_per_range, F.col(_BOUNDS))
                         .otherwise(F.array().cast("array<double>")).alias(_BOUNDS))
    most = min(BROADCAST_ROW_LIMIT, BOUNDS_LIMIT // ranges)
    rows = stats.limit(most + 1).collect()
    split = len(rows) > most or any(r[_BOUNDS] for r in rows)

    within = Window.partitionBy(*groups, *([_BUCKET] if split else []))
    if tiebreak:
        within = within.orderBy("_key", *tiebreak).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
    else:
        within = within.orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    if not split:
        return work.select(*df.columns, *[F.sum(s).over(within).alias(f"{prefix}{s}")
                                          for s in sums])

    if groups:
        work = join_small(work, stats, groups, "left", most)
    else:
        work = join_small(work.withColumn("_all", F.lit(1)),
                          stats.withColumn("_all", F.lit(1)), ["_all"], "left").drop("_all")
    work = work.withColumn(_BUCKET, count_below(F.col(_BOUNDS), F.col("_key"), ranges - 1)).drop(
        _BOUNDS)

    # Totals per range, and the sum of all earlier ranges of the group; this
    # table has at most ``ranges`` rows per group.
    per_range = work.groupBy(*groups, _BUCKET).agg(
        *[F.sum(s).alias(f"_tot_{s}") for s in sums])
    earlier = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups, _BUCKET,
        *[F.coalesce(F.sum(f"_tot_{s}").over(earlier), F.lit(0)).alias(f"{_OFFSET}_{s}")
          for s in sums])
    work = join_small(work, offsets, [*groups, _BUCKET], "left")
    return work.select(
        *df.columns,
        *[(F.sum(s).over(within) + F.col(f"{_OFFSET}_{s}")).alias(f"{prefix}{s}")
          for s in sums])


def _scaled(x: Column) -> Column:
    """A number on a logarithmic scale, which even far outliers do not stretch."""
    return F.signum(x) * F.log1p(F.abs(x))


def _bin(x: str, low: str, high: str, logarithmic: bool) -> Column:
    """The bin of ``x`` when ``low`` to ``high`` is cut into ``BINS`` parts of equal width.

    The ends always lie in the first and last bin, infinities and NaN included, so
    a range of several values falls apart.
    """
    a, b, c = (_scaled(F.col(name)) / 2 if logarithmic else F.col(name) / 2 for name in (low, x, high))
    share = F.least(F.greatest(F.try_divide(b - a, c - a), F.lit(0.0)), F.lit(1.0))
    inner = F.coalesce(F.nanvl(share, F.lit(0.5)), F.lit(0.5))
    return (F.when(F.col(x) == F.col(low), 0).when(F.col(x) == F.col(high), BINS - 1)
            .otherwise(F.floor(inner * (BINS - 1)).cast("int")))


def values_at_ranks(df: DataFrame, groups: Sequence[str], value: str,
                    ranks: DataFrame) -> DataFrame:
    """The value at given 1-based ranks of each group's ascending values.

    ``df`` holds one row per value occurrence (NULLs removed); values are compared
    as doubles. ``ranks`` holds ``(groups, target, r)``: ``target`` names the
    request and ``r`` the rank. Returns ``(groups, target, r, value)``. Exact.

    The values are never sorted or shuffled. They are counted in bins, the bin that
    holds the wanted rank is cut into bins again, and so on until it holds a single
    value. Tasks send bin counts only, and the driver keeps one row per request.
    """
    groups = list(groups)
    spark = df.sparkSession
    values = df.select(*groups, F.col(value).cast("double").alias("_x"))
    keys = [ranks.schema[g] for g in groups]
    span = [*groups, "_low", "_high"]
    span_schema = T.StructType([*keys, *[T.StructField(c, T.DoubleType()) for c in ("_low", "_high")]])
    state_schema = T.StructType([*span_schema, ranks.schema["target"], ranks.schema["r"],
                                 T.StructField("_before", T.LongType())])
    ends = values.groupBy(*groups).agg(F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    state = join_small(ranks, ends, groups).where("r >= 1").select(
        *span, "target", "r", F.lit(0).cast("bigint").alias("_before"),
        (F.col("_low") < F.col("_high")).alias("_open"))
    rows, found, logarithmic = state.collect(), [], True
    while rows:
        found += [row[:-1] for row in rows if not row["_open"]]
        wanted = [row[:-1] for row in rows if row["_open"]]
        if not wanted:
            break
        spans = spark.createDataFrame([row[:len(span)] for row in wanted], span_schema).distinct()
        bins = (join_small(values, spans, groups).where(F.col("_x").between(F.col("_low"), F.col("_high")))
                .groupBy(*span, _bin("_x", "_low", "_high", logarithmic).alias("_bin"))
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_least"), F.max("_x").alias("_most")))
        upto = Window.partitionBy(*span).orderBy("_bin")  # at most BINS rows each
        counted = bins.withColumn("_upto", F.sum("_n").over(upto))
        last = F.col("_before") + F.col("_upto")
        rows = (join_small(counted, spark.createDataFrame(wanted, state_schema), span)
                .where((last - F.col("_n") < F.col("r")) & (F.col("r") <= last))
                .select(*groups, "_least", "_most", "target", "r", last - F.col("_n"),
                        (F.col("_least") < F.col("_most")).alias("_open")).collect())
        logarithmic = not logarithmic
    return spark.createDataFrame(found, state_schema).select(
        *groups, "target", "r", F.col("_low").alias("value"))
