"""What becomes of customers: training labels, outcomes of published scores,
survival by tenure and the revenue to expect.

Feed A tells why a customer left; the week of the first row with a reason is the
week of leaving. Everything per customer is an aggregation by key, and the curves
are computed from one row per contract type and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators.dedupe import dedupe_keep_first, pick_per_key
from ebbtide.operators.ordering import join_small
from ebbtide.plans.features import clean_categories
from ebbtide.plans.history import WEEK, WEEKLY_BATCHES_SQL, weekly_batches
from ebbtide.plans.merge import MERGE_CUSTOMER_BATCH_SQL, merge_customer_batch
from ebbtide.plans.monitoring import latest_weekly_scores
from ebbtide.session import fresh_work_dir
from ebbtide.sources.feeds import conformed_feeds, load_table, read_feed_a, read_training, storable_key
from ebbtide.sources.tables import TableStore

T_TRAINING = "raw.training_rows"
HORIZON_WEEKS = 8
#: Months over which the expected revenue is summed.
REVENUE_MONTHS = 12


def leaving_weeks(feed_a: DataFrame) -> DataFrame:
    """``(CustomerID, left_week)`` for every key of raw feed A; NULL while a customer stays."""
    gave_reason = F.trim("ChurnReason") != ""
    return feed_a.groupBy(P.KEY).agg(
        F.min(F.when(gave_reason, utc_monday(F.col("extracted_at")))).alias("left_week"))


# -- training table --------------------------------------------------------------------


def labelled_records(weekly: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each customer's latest weekly record before leaving, labelled with whether they left."""
    before = F.col("left_week").isNull() | (F.col(WEEK) < F.col("left_week"))
    latest = pick_per_key(weekly.join(outcomes, P.KEY).where(before), [P.KEY], [F.col(WEEK)])
    churn = F.when(F.col("left_week").isNull(), P.NEGATIVE).otherwise(P.POSITIVE)
    return latest.select(*P.RECORD_COLUMNS, churn.alias(P.LABEL), F.col(WEEK).alias("as_of_week"))


def build_training_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the table that model training reads; returns it."""
    store = store or TableStore(spark, fresh_work_dir(spark, "training-table"))
    outcomes = leaving_weeks(read_feed_a(spark, data_dir).where(storable_key(F.col(P.KEY))))
    store.overwrite(labelled_records(weekly_batches(*conformed_feeds(spark, data_dir)), outcomes), T_TRAINING)
    return store.read(T_TRAINING)


_LEFT_SQL = """
SELECT CustomerID, min(date_trunc('week', extracted_at)::DATE) FILTER (WHERE trim(ChurnReason, ' ') <> '') AS left_week
FROM feed_a_extract WHERE length(CustomerID) <= 10 GROUP BY CustomerID
"""

BUILD_TRAINING_TABLE_SQL = f"""
SELECT CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType, PaymentMethod,
       CASE WHEN left_week IS NULL THEN 'No' ELSE 'Yes' END AS Churn, batch_week AS as_of_week
FROM ({WEEKLY_BATCHES_SQL}) JOIN ({_LEFT_SQL}) USING (CustomerID)
WHERE left_week IS NULL OR batch_week < left_week
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY batch_week DESC) = 1
"""


# -- outcomes of published scores --------------------------------------------------------


def published_score_outcomes(spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Per week of published scores: how many customers were flagged, left and were caught.

    A week counts once its ``horizon`` following weeks lie in feed A.
    """
    feed_a = read_feed_a(spark, data_dir)
    latest = feed_a.agg(utc_monday(F.max("extracted_at"))).first()[0]
    scores = (latest_weekly_scores(load_table(spark, data_dir, "published_scores"))
              .where(F.date_add("week_start", 7 * horizon) <= F.lit(latest))
              .groupBy("week_start", P.KEY).agg(F.max("p").alias("p")))
    still_there = F.col("left_week").isNull() | (F.col("left_week") > F.col("week_start"))
    leaves = F.coalesce(F.col("left_week") <= F.date_add("week_start", 7 * horizon), F.lit(False))
    flagged = F.col("p") > 0.5
    counts = (scores.join(leaving_weeks(feed_a).where("left_week IS NOT NULL"), P.KEY, "left").where(still_there)
              .groupBy("week_start").agg(
                  F.count(F.lit(1)).alias("n_scored"), F.count_if(flagged).alias("n_flagged"),
                  F.count_if(leaves).alias("n_left"), F.count_if(flagged & leaves).alias("n_caught")))

    def share(of: str) -> Column:
        return F.coalesce(F.try_divide("n_caught", of), F.lit(0.0))

    return counts.select("*", share("n_flagged").alias("precision"), share("n_left").alias("recall"))


PUBLISHED_SCORE_OUTCOMES_SQL = f"""
WITH s AS (SELECT date_trunc('week', published_at)::DATE AS week_start, published_at, CustomerID, Churn_Probability AS p
           FROM published_scores QUALIFY published_at = max(published_at) OVER (PARTITION BY date_trunc('week', published_at))),
c AS (SELECT week_start, CustomerID, max(p) AS p FROM s WHERE p IS NOT NULL AND NOT isnan(p) GROUP BY ALL),
l AS (SELECT CustomerID, min(date_trunc('week', extracted_at)::DATE) AS left_week
      FROM feed_a_extract WHERE trim(ChurnReason, ' ') <> '' GROUP BY CustomerID),
j AS (SELECT week_start, p > 0.5 AS flagged, coalesce(left_week <= week_start + {7 * HORIZON_WEEKS}, false) AS leaves
      FROM c LEFT JOIN l USING (CustomerID)
      WHERE (left_week IS NULL OR left_week > week_start)
        AND week_start + {7 * HORIZON_WEEKS} <= (SELECT max(date_trunc('week', extracted_at)::DATE) FROM feed_a_extract)),
n AS (SELECT week_start, count(*) AS n_scored, count(*) FILTER (WHERE flagged) AS n_flagged,
             count(*) FILTER (WHERE leaves) AS n_left, count(*) FILTER (WHERE flagged AND leaves) AS n_caught
      FROM j GROUP BY week_start)
SELECT *, CASE WHEN n_flagged = 0 THEN 0 ELSE n_caught / n_flagged END AS "precision",
       CASE WHEN n_left = 0 THEN 0 ELSE n_caught / n_left END AS recall FROM n
"""


# -- survival and revenue ----------------------------------------------------------------


def survival_curves(rows: DataFrame, group: str, month: str, left: Column) -> DataFrame:
    """Kaplan-Meier curve of each ``group`` value and, under NULL, of all ``rows``.

    ``month`` is how long a row was observed and ``left`` whether it ended then.
    """
    with_all = F.when(F.col(group).isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array(F.col(group), F.lit(None).cast("string")))
    counts = (rows.groupBy(group, month).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("churned"))
              .select(F.explode(with_all).alias(group), F.col(month).alias("month"), "n", "churned")
              .groupBy(group, "month").agg(F.sum("n").alias("n"), F.sum("churned").alias("n_churned")))
    # From here on a curve has one row per month.
    onwards = Window.partitionBy(group).orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy(group).orderBy("month")
    return (counts.withColumn("n_at_risk", F.sum("n").over(onwards))
            .select(group, "month", "n_at_risk", "n_churned",
                    F.product(1 - F.col("n_churned") / F.col("n_at_risk")).over(so_far).alias("survival")))


def customer_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still there after each month of tenure, by contract type."""
    rows = dedupe_keep_first(read_training(spark, data_dir).where(F.col(P.LABEL).isNotNull()), P.KEY, "source_line")
    return survival_curves(clean_categories(rows.where("Tenure >= 0")), "ContractType", "Tenure",
                           F.col(P.LABEL) == P.POSITIVE)


CUSTOMER_SURVIVAL_CURVES_SQL = """
WITH f AS (SELECT * FROM churn_training_rows WHERE Churn IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY source_line) = 1),
t AS (SELECT trim(lower(ContractType), ' ') AS ContractType, Tenure AS month, Churn FROM f WHERE Tenure >= 0),
a AS (SELECT * FROM t WHERE ContractType IS NOT NULL UNION ALL SELECT NULL, month, Churn FROM t),
c AS (SELECT ContractType, month, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS n_churned FROM a GROUP BY ALL),
r AS (SELECT *, (sum(n) OVER (PARTITION BY ContractType ORDER BY month DESC))::BIGINT AS n_at_risk FROM c)
SELECT ContractType, month, n_at_risk, n_churned,
       CASE WHEN min(n_at_risk - n_churned) OVER k = 0 THEN 0
            ELSE exp(sum(ln(greatest(n_at_risk - n_churned, 0.5) / n_at_risk)) OVER k) END AS survival
FROM r WINDOW k AS (PARTITION BY ContractType ORDER BY month)
"""


def expected_months(customers: DataFrame, curves: DataFrame, months: int = REVENUE_MONTHS) -> DataFrame:
    """``(curve, Tenure, expected_months)`` for each different curve and tenure of ``customers``.

    The share still there ``k`` months from now, among those there today, is summed
    over the next ``months``.
    """
    ages = (customers.where("Tenure >= 0").select("curve", "Tenure").distinct()
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(months)))))
    at = F.col("Tenure") + F.col("k")
    steps = curves.select(F.col("ContractType").alias("_curve"), "month", "survival")
    reached = F.col("curve").eqNullSafe(F.col("_curve")) & (F.col("month") <= at)
    survival = ages.join(steps, reached, "left").groupBy("curve", "Tenure", "k").agg(
        F.coalesce(F.max_by("survival", "month"), F.lit(1.0)).alias("s"))
    now = F.max(F.when(F.col("k") == 0, F.col("s")))
    return survival.groupBy("curve", "Tenure").agg(
        F.when(now > 0, F.sum(F.when(F.col("k") > 0, F.col("s"))) / now).alias("expected_months"))


def expected_customer_revenue(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Revenue to expect from each customer of the merged batch over the next twelve months."""
    batch = merge_customer_batch(spark, data_dir, store)
    curves = customer_survival_curves(spark, data_dir)
    known = curves.where("ContractType IS NOT NULL").select(F.col("ContractType").alias("curve")).distinct()
    cleaned = clean_categories(batch.select(P.KEY, "ContractType", "PaymentMethod", "Gender")
                               .withColumn("_type", F.col("ContractType"))).select("_type", F.col("ContractType").alias("curve"))
    of_type = join_small(cleaned.distinct(), known.withColumn("_known", F.lit(True)), ["curve"], "left").select(
        F.col("_type").alias("ContractType"), F.when(F.col("_known"), F.col("curve")).alias("curve"))
    customers = join_small(batch, of_type, ["ContractType"])
    found = join_small(customers, expected_months(customers, curves), ["curve", "Tenure"], "left")
    return found.select(P.KEY, "ContractType", "Tenure", "MonthlyCharges", "expected_months",
                        (F.col("MonthlyCharges") * F.col("expected_months")).alias("expected_revenue"))


EXPECTED_CUSTOMER_REVENUE_SQL = f"""
WITH b AS ({MERGE_CUSTOMER_BATCH_SQL}), c AS ({CUSTOMER_SURVIVAL_CURVES_SQL}),
m AS (SELECT CustomerID, ContractType, Tenure, MonthlyCharges,
             CASE WHEN trim(lower(ContractType), ' ') IN (SELECT ContractType FROM c WHERE ContractType IS NOT NULL)
                  THEN trim(lower(ContractType), ' ') END AS curve FROM b),
d AS (SELECT DISTINCT curve, Tenure FROM m WHERE Tenure >= 0),
s AS (SELECT d.curve, d.Tenure, k, coalesce(arg_max(survival, month), 1) AS s
      FROM d CROSS JOIN range(0, {REVENUE_MONTHS + 1}) r(k)
      LEFT JOIN c ON c.ContractType IS NOT DISTINCT FROM d.curve AND month <= d.Tenure + k GROUP BY ALL),
e AS (SELECT curve, Tenure, sum(s) FILTER (WHERE k > 0) AS ahead, max(s) FILTER (WHERE k = 0) AS now FROM s GROUP BY ALL)
SELECT CustomerID, ContractType, m.Tenure, MonthlyCharges,
       CASE WHEN now > 0 THEN ahead / now END AS expected_months,
       MonthlyCharges * CASE WHEN now > 0 THEN ahead / now END AS expected_revenue
FROM m LEFT JOIN e ON e.curve IS NOT DISTINCT FROM m.curve AND e.Tenure = m.Tenure
"""
