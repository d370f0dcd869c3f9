"""Reports over the labelled training extract: churn rates, profiles,
summaries, quantiles, modes, distributions, correlations and key checks.

Each job reads ``churn_training_rows`` from ``data_dir``. The ``*_SQL``
constants state the same results in DuckDB SQL over a view of that name; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import profile
from ebbtide.operators.dedupe import dedupe_keep_first
from ebbtide.sources.feeds import read_training


def labelled_first_lines(training: DataFrame) -> DataFrame:
    """Rows with a label, then the first line (smallest source_line) of each customer."""
    return dedupe_keep_first(training.where(F.col(P.LABEL).isNotNull()), P.KEY, "source_line")


def _rate_by(df: DataFrame, *groups) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(P.LABEL) == P.POSITIVE).cast("bigint").alias("n_yes"),
    ).withColumn("churn_rate", (F.col("n_yes") / F.col("n")).cast("double"))


LABELLED_FIRST_SQL = """
SELECT * FROM churn_training_rows WHERE Churn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY source_line) = 1
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH t AS ({LABELLED_FIRST_SQL})
SELECT ContractType, PaymentMethod, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS n_yes,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM t GROUP BY ContractType, PaymentMethod
"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by contract type and payment method (NULL is its own group)."""
    t = labelled_first_lines(read_training(spark, data_dir))
    return _rate_by(t, "ContractType", "PaymentMethod")


CHURN_RATE_BY_TENURE_BAND_SQL = f"""
WITH t AS ({LABELLED_FIRST_SQL})
SELECT (12 * floor(Tenure / 12))::INTEGER AS band_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS n_yes,
       (count(*) FILTER (WHERE Churn = 'Yes'))::DOUBLE / count(*) AS churn_rate
FROM t GROUP BY 1
"""


def churn_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by 12-month tenure band; band_start = 12 * floor(Tenure / 12)."""
    t = labelled_first_lines(read_training(spark, data_dir))
    band = (F.floor(F.col("Tenure") / 12) * 12).cast("int").alias("band_start")
    return _rate_by(t, band)


DEDUPE_TRAINING_KEEP_FIRST_SQL = """
SELECT * FROM churn_training_rows
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY source_line) = 1
"""


def dedupe_training_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each customer in the training extract."""
    return dedupe_keep_first(read_training(spark, data_dir), P.KEY, "source_line")


NULL_COUNTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM churn_training_rows)
SELECT c."column", n.n::BIGINT AS n_rows, c.n_missing::BIGINT AS n_missing,
       c.n_missing::DOUBLE / n.n AS share
FROM (
  SELECT 'source_line' AS "column", count(*) FILTER (WHERE source_line IS NULL) AS n_missing FROM churn_training_rows
  UNION ALL SELECT 'CustomerID', count(*) FILTER (WHERE CustomerID IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'Age', count(*) FILTER (WHERE Age IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'Gender', count(*) FILTER (WHERE Gender IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'Tenure', count(*) FILTER (WHERE Tenure IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'MonthlyCharges', count(*) FILTER (WHERE MonthlyCharges IS NULL OR isnan(MonthlyCharges)) FROM churn_training_rows
  UNION ALL SELECT 'TotalCharges', count(*) FILTER (WHERE TotalCharges IS NULL OR isnan(TotalCharges)) FROM churn_training_rows
  UNION ALL SELECT 'ContractType', count(*) FILTER (WHERE ContractType IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'PaymentMethod', count(*) FILTER (WHERE PaymentMethod IS NULL) FROM churn_training_rows
  UNION ALL SELECT 'Churn', count(*) FILTER (WHERE Churn IS NULL) FROM churn_training_rows
) c, n
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, NaN) in every column of the training extract."""
    return profile.null_counts(read_training(spark, data_dir))


_NUMERIC_LONG_SQL = """
SELECT 'Age' AS "column", Age::DOUBLE AS value FROM churn_training_rows WHERE Age IS NOT NULL
UNION ALL SELECT 'Tenure', Tenure::DOUBLE FROM churn_training_rows WHERE Tenure IS NOT NULL
UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM churn_training_rows
  WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
UNION ALL SELECT 'TotalCharges', TotalCharges FROM churn_training_rows
  WHERE TotalCharges IS NOT NULL AND NOT isnan(TotalCharges)
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH v AS ({_NUMERIC_LONG_SQL})
SELECT "column", count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM v GROUP BY "column"
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the four numeric columns with exact interpolated quartiles."""
    return profile.describe_numeric(read_training(spark, data_dir), P.NUMERIC_COLUMNS, exact=True)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles (1% rank error)."""
    return profile.describe_numeric(read_training(spark, data_dir), P.NUMERIC_COLUMNS, exact=False)


IMPUTATION_MEDIANS_SQL = f"""
WITH v AS ({_NUMERIC_LONG_SQL})
SELECT "column", quantile_disc(value, 0.5) AS median FROM v GROUP BY "column"
"""


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of each numeric column: the fill value for missing numbers."""
    return profile.lower_medians(read_training(spark, data_dir), P.NUMERIC_COLUMNS, exact=True)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians with 1% rank error, as the cleaning step uses."""
    return profile.lower_medians(read_training(spark, data_dir), P.NUMERIC_COLUMNS,
                                 exact=False, rel_error=0.01)


_CATEGORY_LONG_SQL = """
SELECT 'Gender' AS "column", Gender AS value FROM churn_training_rows WHERE Gender IS NOT NULL
UNION ALL SELECT 'ContractType', ContractType FROM churn_training_rows WHERE ContractType IS NOT NULL
UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM churn_training_rows WHERE PaymentMethod IS NOT NULL
"""

COLUMN_MODES_SQL = f"""
WITH c AS (SELECT "column", value, count(*) AS n FROM ({_CATEGORY_LONG_SQL}) GROUP BY ALL)
SELECT "column", value AS mode, n::BIGINT AS n FROM c
QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") = 1
"""


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each category column, ties to the smallest."""
    return profile.column_modes(read_training(spark, data_dir), P.CATEGORY_COLUMNS)


VALUE_COUNTS_SQL = f"""
SELECT "column", value, count(*)::BIGINT AS n FROM (
  {_CATEGORY_LONG_SQL}
  UNION ALL SELECT 'Churn', Churn FROM churn_training_rows WHERE Churn IS NOT NULL
) GROUP BY ALL
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per distinct value of the category columns and the label."""
    return profile.value_counts(read_training(spark, data_dir), P.CATEGORY_COLUMNS + [P.LABEL])


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of the four numeric columns (20 bins)."""
    return profile.histogram(read_training(spark, data_dir), P.NUMERIC_COLUMNS, bins)


NUMERIC_HISTOGRAMS_SQL = f"""
WITH v AS ({_NUMERIC_LONG_SQL}),
s AS (SELECT "column",
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY "column"),
w AS (SELECT "column", lo, hi, (hi - lo) / 20 AS w FROM s),
b AS (SELECT v."column", 1 + (SELECT count(*) FROM range(1, 20) r(i) WHERE w.lo + r.i * w.w <= v.value) AS bin
      FROM v JOIN w USING ("column")),
g AS (SELECT "column", lo, hi, w, i AS bin FROM w, range(1, 21) r(i))
SELECT g."column", g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo,
       CASE WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * g.w END AS bin_hi,
       count(b.bin)::BIGINT AS n
FROM g LEFT JOIN b ON g."column" = b."column" AND g.bin = b.bin
GROUP BY ALL
"""


def density_curves(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each numeric column on a 200-point grid."""
    return profile.kernel_density(read_training(spark, data_dir), P.NUMERIC_COLUMNS, grid)


DENSITY_CURVES_SQL = f"""
WITH v AS ({_NUMERIC_LONG_SQL}),
s AS (SELECT "column", count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
             min(value) AS mn, max(value) AS mx FROM v GROUP BY "column"),
g AS (SELECT "column", n, h, i AS point, mn + i * (mx - mn) / 199 AS x
      FROM s, range(0, 200) r(i) WHERE h > 0)
SELECT g."column", g.point::INTEGER AS point, g.x,
       sum(exp(-pow((g.x - v.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING ("column") GROUP BY g."column", g.point, g.x, g.n, g.h
"""

CORRELATION_MATRIX_SQL = """
WITH t AS (
  SELECT Age::DOUBLE AS Age, trunc(Tenure::DOUBLE) AS Tenure,
         trunc(CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS MonthlyCharges,
         trunc(CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END) AS TotalCharges
  FROM churn_training_rows),
l AS (SELECT row_number() OVER () AS rid, * FROM t),
u AS (UNPIVOT l ON Age, Tenure, MonthlyCharges, TotalCharges INTO NAME "column" VALUE value),
p AS (SELECT a."column" AS column_a, b."column" AS column_b, a.value AS x, b.value AS y
      FROM u a JOIN u b USING (rid))
SELECT column_a, column_b,
       CASE WHEN stddev_samp(x) * stddev_samp(y) = 0 OR count(*) < 2 THEN NULL
            WHEN column_a = column_b THEN 1.0
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY column_a, column_b
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns after integer truncation."""
    return profile.correlation_matrix(read_training(spark, data_dir), P.NUMERIC_COLUMNS,
                                      truncate=["Tenure", "MonthlyCharges", "TotalCharges"])


DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT CustomerID, count(*)::BIGINT AS n_rows,
       count(DISTINCT (Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType,
                       PaymentMethod, Churn))::BIGINT AS n_versions,
       min(source_line) AS first_line
FROM churn_training_rows GROUP BY CustomerID HAVING count(*) > 1
"""


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once, with their number of distinct versions."""
    t = read_training(spark, data_dir)
    others = [c for c in t.columns if c not in ("source_line", P.KEY)]
    return (t.groupBy(P.KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.struct(*others)).cast("bigint").alias("n_versions"),
        F.min("source_line").alias("first_line"))
        .where(F.col("n_rows") > 1))


TRAINING_LABEL_BALANCE_SQL = """
WITH c AS (SELECT Churn, count(*) AS n FROM churn_training_rows WHERE Churn IS NOT NULL GROUP BY Churn),
t AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE Churn = 'Yes') AS yes FROM c)
SELECT Churn, n::BIGINT AS n, 100.0 * n / total AS pct,
       (coalesce(yes, 0)::DOUBLE / total < 0.4 OR coalesce(yes, 0)::DOUBLE / total > 0.6) AS imbalanced
FROM c, t
"""


def training_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each churn class, with the balance verdict."""
    return profile.class_balance(read_training(spark, data_dir), P.LABEL, P.POSITIVE,
                                 P.BALANCE_BOUNDS)
