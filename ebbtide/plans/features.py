"""Feature jobs: the customer feature table and the individual cleaning and
encoding steps over the training extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import features as fe
from ebbtide.plans.merge import MERGE_CUSTOMER_BATCH_SQL, merge_customer_batch
from ebbtide.session import cut_lineage, fresh_work_dir
from ebbtide.sources.feeds import read_training
from ebbtide.sources.tables import TableStore

FEATURE_COLUMNS = (P.NUMERIC_COLUMNS + list(P.FLAG_RULES)
                   + [fe.feature_name(c, v) for c, v in P.FEATURE_INDICATORS])


def clean_categories(df: DataFrame) -> DataFrame:
    """Lower-case and trim the category columns and unify gender spellings."""
    return fe.normalize_categories(df, P.CATEGORY_COLUMNS, {"Gender": P.GENDER_SYNONYMS})


def indicator_levels() -> dict:
    """The cleaned levels that get an indicator column, by column."""
    levels: dict = {}
    for c, v in P.FEATURE_INDICATORS:
        levels.setdefault(c, []).append(v)
    return levels


def feature_table(batch: DataFrame) -> DataFrame:
    """The 12-column feature table from a merged batch.

    Steps, in order: drop ``source`` and exact duplicate rows; clean the
    category text; fill missing numbers with lower medians and categories with
    modes; trim outliers column by column; flag seniors and long tenure; scale
    the four numbers with the population std of the kept rows; add the five
    indicators. The key is never changed.
    """
    rows = batch.drop("source").dropDuplicates()
    # The fill values and each outlier pass read these rows again: keep them
    # instead of repeating the dedupe shuffle for every statistic.
    rows = cut_lineage(clean_categories(rows))
    rows = fe.impute(rows, P.NUMERIC_COLUMNS, P.CATEGORY_COLUMNS, exact=True)
    rows = fe.trim_outliers(rows, P.OUTLIER_COLUMNS, P.OUTLIER_Z)
    rows = fe.add_flags(rows, P.FLAG_RULES)
    rows = fe.standard_scale(rows, P.NUMERIC_COLUMNS)
    rows = rows.withColumns(fe.indicator_columns(indicator_levels()))
    return rows.select(P.KEY, *FEATURE_COLUMNS)


def prepare_feature_table(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Merge the feeds and replace the customer feature table."""
    store = store or TableStore(spark, fresh_work_dir(spark, "features"))
    batch = merge_customer_batch(spark, data_dir, store)
    store.overwrite(feature_table(batch), P.T_FEATURES)
    return store.read(P.T_FEATURES)


NORMALIZE_CATEGORIES_SQL = """
WITH t AS (SELECT source_line, CustomerID, trim(lower(Gender), ' ') AS g,
                  trim(lower(ContractType), ' ') AS ContractType, trim(lower(PaymentMethod), ' ') AS PaymentMethod
           FROM churn_training_rows)
SELECT source_line, CustomerID,
       CASE WHEN g IN ('m', 'male') THEN 'male' WHEN g IN ('f', 'female') THEN 'female' ELSE g END AS Gender,
       ContractType, PaymentMethod FROM t
"""


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned category text of the training extract; the key is untouched."""
    t = read_training(spark, data_dir)
    return clean_categories(t).select("source_line", P.KEY, *P.CATEGORY_COLUMNS)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with missing numbers and categories filled."""
    t = read_training(spark, data_dir)
    return fe.impute(t, P.NUMERIC_COLUMNS, P.CATEGORY_COLUMNS, exact=True)


IMPUTE_MISSING_VALUES_SQL = """
WITH med AS (
  SELECT quantile_disc(Age, 0.5) AS Age, quantile_disc(Tenure, 0.5) AS Tenure,
         quantile_disc(MonthlyCharges, 0.5) FILTER (WHERE NOT isnan(MonthlyCharges)) AS MonthlyCharges,
         quantile_disc(TotalCharges, 0.5) FILTER (WHERE NOT isnan(TotalCharges)) AS TotalCharges
  FROM churn_training_rows),
m AS (
  SELECT (SELECT Gender FROM churn_training_rows WHERE Gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 COLLATE "C" LIMIT 1) AS Gender,
         (SELECT ContractType FROM churn_training_rows WHERE ContractType IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 COLLATE "C" LIMIT 1) AS ContractType,
         (SELECT PaymentMethod FROM churn_training_rows WHERE PaymentMethod IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 COLLATE "C" LIMIT 1) AS PaymentMethod)
SELECT t.source_line, t.CustomerID, coalesce(t.Age, med.Age) AS Age, coalesce(t.Gender, m.Gender) AS Gender,
       coalesce(t.Tenure, med.Tenure) AS Tenure,
       coalesce(CASE WHEN isnan(t.MonthlyCharges) THEN NULL ELSE t.MonthlyCharges END, med.MonthlyCharges) AS MonthlyCharges,
       coalesce(CASE WHEN isnan(t.TotalCharges) THEN NULL ELSE t.TotalCharges END, med.TotalCharges) AS TotalCharges,
       coalesce(t.ContractType, m.ContractType) AS ContractType, coalesce(t.PaymentMethod, m.PaymentMethod) AS PaymentMethod,
       t.Churn
FROM churn_training_rows t, med, m
"""


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows kept by the sequential three-sigma filter."""
    return fe.trim_outliers(read_training(spark, data_dir), P.OUTLIER_COLUMNS, P.OUTLIER_Z)


def _outlier_pass(prev: str, col: str) -> str:
    return f"""(SELECT * FROM {prev}, (SELECT avg({col}) AS m, stddev_samp({col}) AS s FROM {prev}
      WHERE {col} IS NOT NULL AND NOT isnan({col})) st
    WHERE st.s IS NULL OR st.s = 0 OR abs(({col} - st.m) / st.s) < 3)"""


TRIM_OUTLIERS_SQL = """
WITH p0 AS (SELECT * FROM churn_training_rows),
p1 AS (SELECT * EXCLUDE (m, s) FROM {p1}),
p2 AS (SELECT * EXCLUDE (m, s) FROM {p2}),
p3 AS (SELECT * EXCLUDE (m, s) FROM {p3}),
p4 AS (SELECT * EXCLUDE (m, s) FROM {p4})
SELECT * FROM p4
""".format(p1=_outlier_pass("p0", "MonthlyCharges"), p2=_outlier_pass("p1", "TotalCharges"),
           p3=_outlier_pass("p2", "Age::DOUBLE"), p4=_outlier_pass("p3", "Tenure::DOUBLE"))


THRESHOLD_FLAGS_SQL = """
SELECT source_line, CASE WHEN Age >= 60 THEN 1 ELSE 0 END AS SeniorCitizenFlag,
       CASE WHEN Tenure >= 24 THEN 1 ELSE 0 END AS LongTenureFlag
FROM churn_training_rows
"""


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior-citizen and long-tenure flags from raw age and tenure."""
    t = read_training(spark, data_dir)
    return fe.add_flags(t, P.FLAG_RULES).select("source_line", *P.FLAG_RULES)


STANDARD_SCALE_SQL = """
WITH s AS (SELECT avg(Age) AS ma, stddev_pop(Age) AS sa, avg(Tenure) AS mt, stddev_pop(Tenure) AS st,
                  avg(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS mm,
                  stddev_pop(MonthlyCharges) FILTER (WHERE NOT isnan(MonthlyCharges)) AS sm,
                  avg(TotalCharges) FILTER (WHERE NOT isnan(TotalCharges)) AS mc,
                  stddev_pop(TotalCharges) FILTER (WHERE NOT isnan(TotalCharges)) AS sc
           FROM churn_training_rows)
SELECT source_line, (Age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS Age,
       (Tenure - mt) / CASE WHEN st = 0 THEN 1 ELSE st END AS Tenure,
       (CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS MonthlyCharges,
       (CASE WHEN isnan(TotalCharges) THEN NULL ELSE TotalCharges END - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS TotalCharges
FROM churn_training_rows, s
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric training columns standardised with population std."""
    t = read_training(spark, data_dir)
    return fe.standard_scale(t, P.NUMERIC_COLUMNS).select("source_line", *P.NUMERIC_COLUMNS)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first dummies of the category columns, one row per row and level."""
    t = read_training(spark, data_dir)
    levels = fe.drop_first(fe.fit_levels(t, P.CATEGORY_COLUMNS))
    return fe.encode_long(t, ["source_line"], levels)


DUMMY_ENCODE_SQL = """
WITH lv AS (
  SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") AS k FROM (
    SELECT DISTINCT 'Gender' AS "column", Gender AS value FROM churn_training_rows WHERE Gender IS NOT NULL
    UNION ALL SELECT DISTINCT 'ContractType', ContractType FROM churn_training_rows WHERE ContractType IS NOT NULL
    UNION ALL SELECT DISTINCT 'PaymentMethod', PaymentMethod FROM churn_training_rows WHERE PaymentMethod IS NOT NULL)),
t AS (SELECT source_line, 'Gender' AS "column", Gender AS v FROM churn_training_rows
      UNION ALL SELECT source_line, 'ContractType', ContractType FROM churn_training_rows
      UNION ALL SELECT source_line, 'PaymentMethod', PaymentMethod FROM churn_training_rows)
SELECT t.source_line, lv."column" || '_' || lv.value AS feature,
       CASE WHEN t.v = lv.value THEN 1 ELSE 0 END AS value
FROM t JOIN lv ON t."column" = lv."column" WHERE lv.k > 1
"""


def fitted_one_hot_encode(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """All-level one-hot vocabulary fitted on training rows, applied to the batch.

    Unseen levels and NULL give zeros in every column of that category.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "one-hot"))
    levels = fe.fit_levels(clean_categories(read_training(spark, data_dir)), P.CATEGORY_COLUMNS)
    batch = clean_categories(merge_customer_batch(spark, data_dir, store))
    return fe.encode_long(batch, [P.KEY], levels)


FITTED_ONE_HOT_ENCODE_SQL = f"""
WITH n AS ({NORMALIZE_CATEGORIES_SQL}),
lv AS (SELECT DISTINCT 'Gender' AS "column", Gender AS value FROM n WHERE Gender IS NOT NULL
       UNION ALL SELECT DISTINCT 'ContractType', ContractType FROM n WHERE ContractType IS NOT NULL
       UNION ALL SELECT DISTINCT 'PaymentMethod', PaymentMethod FROM n WHERE PaymentMethod IS NOT NULL),
b0 AS ({MERGE_CUSTOMER_BATCH_SQL}),
b AS (SELECT CustomerID, trim(lower(Gender), ' ') AS g, trim(lower(ContractType), ' ') AS ContractType,
             trim(lower(PaymentMethod), ' ') AS PaymentMethod FROM b0),
bn AS (SELECT CustomerID, CASE WHEN g IN ('m', 'male') THEN 'male' WHEN g IN ('f', 'female') THEN 'female' ELSE g END AS Gender,
              ContractType, PaymentMethod FROM b),
t AS (SELECT CustomerID, 'Gender' AS "column", Gender AS v FROM bn
      UNION ALL SELECT CustomerID, 'ContractType', ContractType FROM bn
      UNION ALL SELECT CustomerID, 'PaymentMethod', PaymentMethod FROM bn)
SELECT t.CustomerID, lv."column" || '_' || lv.value AS feature,
       CASE WHEN t.v = lv.value THEN 1 ELSE 0 END AS value
FROM t JOIN lv ON t."column" = lv."column"
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75/25 split of labelled training rows keeping class shares."""
    t = read_training(spark, data_dir).where(F.col(P.LABEL).isNotNull())
    out = fe.stratified_split(t, P.LABEL, "source_line", P.TEST_SHARE, P.SPLIT_SEED, P.NEGATIVE)
    return out.select("source_line", P.LABEL, "is_test")


def _mode_sql(src: str, col: str) -> str:
    return (f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY 1 "
            f"ORDER BY count(*) DESC, 1 COLLATE \"C\" LIMIT 1)")


PREPARE_FEATURE_TABLE_SQL = """
WITH b AS ({merge}),
d AS (SELECT DISTINCT CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType, PaymentMethod FROM b),
l AS (SELECT *, trim(lower(Gender), ' ') AS g FROM d),
n AS (SELECT CustomerID, Age,
             CASE WHEN g IN ('m', 'male') THEN 'male' WHEN g IN ('f', 'female') THEN 'female' ELSE g END AS Gender,
             Tenure, MonthlyCharges, TotalCharges, trim(lower(ContractType), ' ') AS ContractType,
             trim(lower(PaymentMethod), ' ') AS PaymentMethod FROM l),
med AS (SELECT quantile_disc(Age, 0.5) AS Age, quantile_disc(Tenure, 0.5) AS Tenure,
               quantile_disc(MonthlyCharges, 0.5) AS MonthlyCharges, quantile_disc(TotalCharges, 0.5) AS TotalCharges FROM n),
mo AS (SELECT {mg} AS Gender, {mc} AS ContractType, {mp} AS PaymentMethod),
p0 AS (SELECT n.CustomerID, coalesce(n.Age, med.Age) AS Age, coalesce(n.Gender, mo.Gender) AS Gender,
              coalesce(n.Tenure, med.Tenure) AS Tenure, coalesce(n.MonthlyCharges, med.MonthlyCharges) AS MonthlyCharges,
              coalesce(n.TotalCharges, med.TotalCharges) AS TotalCharges,
              coalesce(n.ContractType, mo.ContractType) AS ContractType,
              coalesce(n.PaymentMethod, mo.PaymentMethod) AS PaymentMethod FROM n, med, mo),
p1 AS (SELECT * EXCLUDE (m, s) FROM {p1}),
p2 AS (SELECT * EXCLUDE (m, s) FROM {p2}),
p3 AS (SELECT * EXCLUDE (m, s) FROM {p3}),
p4 AS (SELECT * EXCLUDE (m, s) FROM {p4}),
st AS (SELECT avg(Age) AS ma, stddev_pop(Age) AS sa, avg(Tenure) AS mt, stddev_pop(Tenure) AS s_t,
              avg(MonthlyCharges) AS mm, stddev_pop(MonthlyCharges) AS sm,
              avg(TotalCharges) AS mc, stddev_pop(TotalCharges) AS sc FROM p4)
SELECT CustomerID,
       (Age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS Age,
       (Tenure - mt) / CASE WHEN s_t = 0 THEN 1 ELSE s_t END AS Tenure,
       (MonthlyCharges - mm) / CASE WHEN sm = 0 THEN 1 ELSE sm END AS MonthlyCharges,
       (TotalCharges - mc) / CASE WHEN sc = 0 THEN 1 ELSE sc END AS TotalCharges,
       CASE WHEN Age >= 60 THEN 1 ELSE 0 END AS SeniorCitizenFlag,
       CASE WHEN Tenure >= 24 THEN 1 ELSE 0 END AS LongTenureFlag,
       CASE WHEN Gender = 'male' THEN 1 ELSE 0 END AS Gender_male,
       CASE WHEN ContractType = 'one year' THEN 1 ELSE 0 END AS ContractType_one_year,
       CASE WHEN ContractType = 'two year' THEN 1 ELSE 0 END AS ContractType_two_year,
       CASE WHEN PaymentMethod = 'credit card' THEN 1 ELSE 0 END AS PaymentMethod_credit_card,
       CASE WHEN PaymentMethod = 'mailed check' THEN 1 ELSE 0 END AS PaymentMethod_mailed_check
FROM p4, st
""".format(merge=MERGE_CUSTOMER_BATCH_SQL, mg=_mode_sql("n", "Gender"),
           mc=_mode_sql("n", "ContractType"), mp=_mode_sql("n", "PaymentMethod"),
           p1=_outlier_pass("p0", "MonthlyCharges"), p2=_outlier_pass("p1", "TotalCharges"),
           p3=_outlier_pass("p2", "Age::DOUBLE"), p4=_outlier_pass("p3", "Tenure::DOUBLE"))
