"""Feature engineering: category clean-up, imputation, outlier trimming,
flags, scaling, dummy and one-hot encoding, and the stratified split.

Fitted steps compute a few statistics in one aggregation (the only values
that reach the driver) and then apply them as literals, so a row's output
depends only on that row and the fitted state.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions.flags import threshold_flag
from ebbtide.functions.text import canonical_value, normalize_text
from ebbtide.operators import profile
from ebbtide.operators.ordering import join_small, values_at_ranks
from ebbtide.session import cut_lineage


def normalize_categories(df: DataFrame, cols: Sequence[str],
                         synonyms: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Lower-case and trim U+0020 spaces, then map synonyms per column.

    Idempotent: applying it twice equals applying it once.
    """
    synonyms = synonyms or {}
    out = {}
    for c in cols:
        x = normalize_text(c)
        if c in synonyms:
            x = canonical_value(x, synonyms[c])
        out[c] = x
    return df.withColumns(out)


def fit_fill_values(df: DataFrame, numeric: Sequence[str], categories: Sequence[str],
                    exact: bool = True, rel_error: float = 0.01) -> dict:
    """Lower medians of numeric columns and modes of category columns."""
    fills: dict = {}
    if numeric:
        for r in profile.lower_medians(df, numeric, exact, rel_error).collect():
            fills[r["column"]] = r["median"]
    if categories:
        for r in profile.column_modes(df, categories).collect():
            fills[r["column"]] = r["mode"]
    return fills


def apply_fill_values(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN) with the fitted value, keeping each column's type.

    A column whose fitted value is None (it had no values) stays as it is.
    """
    out = {}
    for c, v in fills.items():
        if v is None or c not in df.columns:
            continue
        dtype = df.schema[c].dataType.simpleString()
        out[c] = F.coalesce(profile.present(c, df), F.lit(v).cast(dtype))
    return df.withColumns(out)


def impute(df: DataFrame, numeric: Sequence[str], categories: Sequence[str],
           exact: bool = True) -> DataFrame:
    """Fit fill values on ``df`` and apply them to it."""
    return apply_fill_values(df, fit_fill_values(df, numeric, categories, exact))


def trim_outliers(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    """Keep rows with |x - mean| / sample std < z, one column after another.

    Each column's statistics come from the rows kept by the previous columns.
    A NULL or NaN value drops its row at that column's pass; a column whose std
    is 0 or NULL is skipped. Each pass adds one filter with literal bounds.
    """
    kept = df
    for c in cols:
        x = profile.present(c, kept).cast("double")
        mean, std = kept.agg(F.avg(x), F.stddev_samp(x)).first()
        if std is None or std == 0 or math.isnan(std):
            continue
        kept = kept.where(F.abs((x - F.lit(mean)) / F.lit(std)) < F.lit(z))
    return kept


def add_flags(df: DataFrame, rules: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Named 0/1 flags: 1 when the column is at least the threshold (NULL gives 0)."""
    return df.withColumns({name: threshold_flag(c, t) for name, (c, t) in rules.items()})


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and population std of each column over its present values."""
    row = df.agg(*[F.avg(profile.present(c, df)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(profile.present(c, df)).alias(f"s{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_scaler(df: DataFrame, stats: Mapping[str, tuple]) -> DataFrame:
    """``(x - mean) / std`` as double, or ``x - mean`` when std is 0; NULL stays NULL."""
    out = {}
    for c, (mean, std) in stats.items():
        x = profile.present(c, df).cast("double")
        if mean is None:
            out[c] = x
            continue
        scale = std if std not in (None, 0.0) and not math.isnan(std) else 1.0
        out[c] = (x - F.lit(mean)) / F.lit(scale)
    return df.withColumns(out)


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit the scaler on ``df`` and apply it to it."""
    return apply_scaler(df, fit_scaler(df, cols))


def fit_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The level table ``(column, level)``: distinct non-NULL values of each column, stored."""
    return cut_lineage(profile.text_long(df, cols).distinct().withColumnRenamed("value", "level"))


def feature_name(column: str, level: str) -> str:
    """``<column>_<level>`` with spaces as ``_``, fit for a column name."""
    return f"{column}_{level}".replace(" ", "_")


def indicator_columns(levels: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """One 0/1 column per (column, level); NULL and unseen values give 0."""
    return {feature_name(c, v): F.col(c).eqNullSafe(F.lit(v)).cast("int")
            for c, vals in levels.items() for v in vals}


def encode_long(df: DataFrame, keys: Sequence[str], levels: DataFrame) -> DataFrame:
    """``(keys, feature, value)``: one row per input row and level of the level table.

    A feature is named ``<column>_<level>`` with the level's text as it is, so
    different levels never share a name. Levels meet the rows in a join, however
    many they are.
    """
    cols = sorted(r[0] for r in levels.select("column").distinct().collect())  # column names
    if not cols:
        return df.select(*keys, F.lit("").alias("feature"), F.lit(0).alias("value")).limit(0)
    long = df.select(*keys, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(keys), cols, "_column", "_value")
    return join_small(long, levels.withColumnRenamed("column", "_column"), ["_column"]).select(
        *keys, F.concat_ws("_", "_column", "level").alias("feature"),
        F.col("_value").eqNullSafe(F.col("level")).cast("int").alias("value"))


def drop_first(levels: DataFrame) -> DataFrame:
    """A level table without the first level of each column, in code-point order."""
    first = levels.groupBy("column").agg(F.min("level").alias("_first"))
    return join_small(levels, first, ["column"]).where("level > _first").drop("_first")


def largest_remainder(total: int, sizes: Mapping[str, int], first: str | None = None) -> dict:
    """Share ``total`` among classes in proportion to ``sizes``.

    Floors first, then one more to the largest remainders; ties go to
    ``first`` and then to the smaller class name.
    """
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    base = {k: (total * v) // n for k, v in sizes.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-((total * sizes[k]) % n), k != first, k))
    for k in order[:left]:
        base[k] += 1
    return base


def split_quotas(sizes: Mapping[str, int], test_share: float, first: str | None) -> dict:
    """Test rows per class: ceil(share * n) in all, training shared by largest remainder."""
    n = sum(sizes.values())
    n_test = math.ceil(round(test_share * n, 9))
    train = largest_remainder(n - n_test, sizes, first)
    return {k: sizes[k] - train[k] for k in sizes}


def _cuts(hashed: DataFrame, quotas: Mapping[str, int], label: str, key: str) -> list[tuple]:
    """(class, hash, key) of the last test row of each class, in order of hash and key."""
    spark = hashed.sparkSession
    ranks = spark.createDataFrame([(k, "cut", n) for k, n in quotas.items() if n > 0],
                                  T.StructType([hashed.schema[label], T.StructField("target", T.StringType()),
                                                T.StructField("r", T.LongType())]))
    cuts = values_at_ranks(hashed, [label], "_h", ranks).select(label, "r", F.col("value").alias("_cut"))
    near = join_small(hashed, cuts, [label]).where(F.col("_h") <= F.col("_cut"))
    # Rows below the cut count as one line; those on it are nearly always a single row.
    lines = near.groupBy(label, "r", "_cut", F.when(F.col("_h") == F.col("_cut"), F.col(key)).alias("_last"),
                         (F.col("_h") == F.col("_cut")).alias("_on")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(label).orderBy("_on", "_last"))
    return (lines.withColumn("_upto", upto).where(F.col("_on") & (F.col("_upto") >= F.col("r")))
            .groupBy(label, "_cut").agg(F.min("_last").alias("_last")).collect())


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.25,
                     seed: int = 42, first: str | None = "No") -> DataFrame:
    """Add ``is_test``: a repeatable split that keeps class shares.

    Each class is taken in the order of a seeded hash of ``key`` (ties by key), and
    its first ``quota`` rows are test rows. Only the hash where the quota ends is
    looked up; the split is then a comparison of each row with it. It depends on
    the seed and the rows alone. Rows with equal keys stay on one side.
    """
    sizes = dict(df.groupBy(label).agg(F.count(F.lit(1))).collect())  # one row per class
    quotas = split_quotas(sizes, test_share, first)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)).cast("double"))
    cuts = df.sparkSession.createDataFrame(
        _cuts(hashed, quotas, label, key),
        T.StructType([df.schema[label], T.StructField("_cut", T.DoubleType()),
                      T.StructField("_last", df.schema[key].dataType)]))
    is_test = (F.col("_h") < F.col("_cut")) | ((F.col("_h") == F.col("_cut")) & (F.col(key) <= F.col("_last")))
    return (join_small(hashed, cuts, [label], "left")
            .withColumn("is_test", F.coalesce(is_test, F.lit(False))).drop("_h", "_cut", "_last"))
