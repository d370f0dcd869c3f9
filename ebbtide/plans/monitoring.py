"""Reports that watch the flow from week to week and the keys of its customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators import profile
from ebbtide.operators.ordering import join_small, values_at_ranks
from ebbtide.plans.features import clean_categories
from ebbtide.plans.history import WEEK, WEEKLY_BATCHES_SQL, weekly_batches
from ebbtide.plans.merge import MERGE_CUSTOMER_BATCH_SQL, merge_customer_batch
from ebbtide.sources.feeds import conformed_feeds, load_table, read_training

SCORE_EDGES = tuple(i / 10 for i in range(1, 10))
DRIFT_LIMIT = 0.2
#: Shares below this count as this much, so that an empty bin has a finite shift.
LEAST_SHARE = 0.0001


def stability_term(share: Column, previous: Column) -> Column:
    """One bin's part of the population stability index; NULL without a previous share."""
    now, before = (F.greatest(x, F.lit(LEAST_SHARE)) for x in (share, previous))
    return F.when(previous.isNotNull(), (now - before) * F.log(now / before))


def latest_weekly_scores(published: DataFrame) -> DataFrame:
    """``(week_start, CustomerID, p)`` of each week's last publishing run.

    Publishing replaces earlier output of the week. Rows without a probability
    are left out.
    """
    scores = published.select("published_at", utc_monday(F.col("published_at")).alias("week_start"),
                              P.KEY, F.col("Churn_Probability").alias("p"))
    last = scores.groupBy("week_start").agg(F.max("published_at").alias("published_at"))
    return (join_small(scores, last, ["week_start", "published_at"])
            .where(F.col("p").isNotNull() & ~F.isnan("p")).drop("published_at"))


def score_shift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distribution of published churn probabilities and its shift.

    Rows are reduced to ten counts
    per week first; the windows see only those.
    """
    scores = latest_weekly_scores(load_table(spark, data_dir, "published_scores"))
    bin_of = F.lit(1) + sum((F.col("p") >= edge).cast("int") for edge in SCORE_EDGES)
    counts = scores.groupBy("week_start", bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"))
    bins = counts.select("week_start").distinct().select(
        "week_start", F.explode(F.sequence(F.lit(1), F.lit(len(SCORE_EDGES) + 1))).alias("bin"))
    week = Window.partitionBy("week_start")
    shares = (bins.join(counts, ["week_start", "bin"], "left").fillna(0, ["n", "total"])
              .withColumn("share", F.col("n") / F.sum("n").over(week))
              .withColumn("mean_probability", F.sum("total").over(week) / F.sum("n").over(week))
              .withColumn("previous_share", F.lag("share").over(
                  Window.partitionBy("bin").orderBy("week_start"))))
    return shares.select(
        "week_start", "bin", "n", "share", "previous_share", "mean_probability",
        F.sum(stability_term(F.col("share"), F.col("previous_share"))).over(week).alias("psi"))


SCORE_SHIFT_BY_WEEK_SQL = """
WITH s AS (SELECT date_trunc('week', published_at)::DATE AS week_start, published_at, Churn_Probability AS p
           FROM published_scores),
l AS (SELECT * FROM s QUALIFY published_at = max(published_at) OVER (PARTITION BY week_start)),
b AS (SELECT week_start, p, 1 + (SELECT count(*) FROM range(1, 10) e(i) WHERE i / 10.0::DOUBLE <= p) AS bin
      FROM l WHERE p IS NOT NULL AND NOT isnan(p)),
w AS (SELECT week_start, count(*) AS total, avg(p) AS mean_probability FROM b GROUP BY ALL),
c AS (SELECT week_start, r.bin::INTEGER AS bin, mean_probability, total,
             (SELECT count(*) FROM b WHERE b.week_start = w.week_start AND b.bin = r.bin) AS n
      FROM w, range(1, 11) r(bin)),
h AS (SELECT *, n / total AS share, lag(n / total) OVER (PARTITION BY bin ORDER BY week_start) AS previous_share
      FROM c)
SELECT week_start, bin, n::BIGINT AS n, share, previous_share, mean_probability,
       sum((greatest(share, 0.0001) - greatest(previous_share, 0.0001))
           * ln(greatest(share, 0.0001) / greatest(previous_share, 0.0001)))
         FILTER (WHERE previous_share IS NOT NULL) OVER (PARTITION BY week_start) AS psi
FROM h
"""


def key_variants(batch: DataFrame, key: str = P.KEY) -> DataFrame:
    """Groups of keys that differ only in letter case or outer spaces."""
    groups = batch.groupBy(F.lower(F.trim(key)).alias("common_key")).agg(
        F.sort_array(F.collect_set(key)).alias("keys"))
    return groups.where(F.size("keys") > 1).select(
        "common_key", F.size("keys").cast("long").alias("n_keys"), "keys")


def customer_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that the merged batch holds more than once under variant keys."""
    return key_variants(merge_customer_batch(spark, data_dir))


CUSTOMER_KEY_VARIANTS_SQL = f"""
SELECT lower(trim(CustomerID, ' ')) AS common_key, count(*)::BIGINT AS n_keys, list(CustomerID ORDER BY CustomerID) AS keys
FROM ({MERGE_CUSTOMER_BATCH_SQL}) GROUP BY 1 HAVING count(*) > 1
"""


def newly_at_risk(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Customers above ``threshold`` who were not when last scored, by week.

    ``scores`` are weekly scores; a customer scored several times in a week
    counts with the highest. Each customer then has one row per week to compare.
    """
    best = scores.groupBy(P.KEY, "week_start").agg(F.max("p").alias("p"))
    by_week = Window.partitionBy(P.KEY).orderBy("week_start")
    before = best.select("*", F.lag("week_start").over(by_week).alias("previous_week"),
                         F.lag("p").over(by_week).alias("previous_probability"))
    return before.where((F.col("p") > threshold) & (F.col("previous_probability") <= threshold)).select(
        P.KEY, "week_start", "previous_week", F.col("p").alias("Churn_Probability"),
        "previous_probability")


def newly_at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose published prediction turned to churn since they were last scored."""
    return newly_at_risk(latest_weekly_scores(load_table(spark, data_dir, "published_scores")))


NEWLY_AT_RISK_CUSTOMERS_SQL = """
WITH s AS (SELECT date_trunc('week', published_at)::DATE AS week_start, * FROM published_scores),
l AS (SELECT * FROM s QUALIFY published_at = max(published_at) OVER (PARTITION BY week_start)),
b AS (SELECT CustomerID, week_start, max(Churn_Probability) AS p FROM l
      WHERE Churn_Probability IS NOT NULL AND NOT isnan(Churn_Probability) GROUP BY ALL),
h AS (SELECT *, lag(week_start) OVER k AS previous_week, lag(p) OVER k AS previous_probability
      FROM b WINDOW k AS (PARTITION BY CustomerID ORDER BY week_start))
SELECT CustomerID, week_start, previous_week, p AS Churn_Probability, previous_probability
FROM h WHERE p > 0.5 AND previous_probability <= 0.5
"""


def feature_classes(rows: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """``(feature, class)`` for every row and record field; a missing value has class NULL.

    A number's class is how many of its column's ``edges`` lie below it, a
    category's class is its cleaned text.
    """
    rows = clean_categories(rows)
    numbers = {c: sum(((profile.present(c, rows) > edge).cast("int") for edge in edges.get(c, [])),
                      F.when(profile.present(c, rows).isNotNull(), F.lit(0))) for c in P.NUMERIC_COLUMNS}
    classes = rows.select(*[x.cast("string").alias(c) for c, x in numbers.items()], *P.CATEGORY_COLUMNS)
    return classes.unpivot([], P.NUMERIC_COLUMNS + P.CATEGORY_COLUMNS, "feature", "class")


def decile_edges(rows: DataFrame) -> dict[str, list[float]]:
    """The nine values of each numeric column that split its present values into tenths."""
    values = profile.numeric_long(rows, P.NUMERIC_COLUMNS)
    ranks = values.groupBy("column").agg(F.count(F.lit(1)).alias("n")).select(
        "column", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("target"), "n").select(
        "column", "target", F.expr("(target * n + 9) div 10").alias("r"))
    edges: dict[str, list[float]] = {}
    for r in values_at_ranks(values, ["column"], "value", ranks).collect():  # 9 per column
        edges.setdefault(r["column"], []).append(r["value"])
    return edges


def feature_drift(training: DataFrame, batch: DataFrame, limit: float = DRIFT_LIMIT) -> DataFrame:
    """Population stability index of each record field between two sets of records.

    Both sides are reduced to a count per class before they meet.
    """
    edges = decile_edges(training)
    sides = [feature_classes(x, edges).withColumn("is_batch", F.lit(side))
             for side, x in enumerate((training, batch))]
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "class").agg(
        F.count_if(F.col("is_batch") == 0).alias("t"), F.count_if(F.col("is_batch") == 1).alias("b"))
    feature = Window.partitionBy("feature")
    share = {c: F.coalesce(F.try_divide(F.col(c), F.sum(c).over(feature)), F.lit(0.0)) for c in "tb"}
    shares = counts.select("feature", "class", share["t"].alias("t"), share["b"].alias("b"))
    missing = F.col("class").isNull()
    return shares.groupBy("feature").agg(
        F.sum(stability_term(F.col("b"), F.col("t"))).alias("psi"),
        F.sum(F.when(missing, F.col("t")).otherwise(0.0)).alias("missing_training"),
        F.sum(F.when(missing, F.col("b")).otherwise(0.0)).alias("missing_batch"),
    ).withColumn("drifted", F.col("psi") > limit)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each record field from the training extract to the merged batch."""
    return feature_drift(read_training(spark, data_dir), merge_customer_batch(spark, data_dir))


_CLASSED_RECORD_SQL = """
SELECT Age::DOUBLE AS Age, Tenure::DOUBLE AS Tenure, MonthlyCharges, TotalCharges,
       CASE trim(lower(Gender), ' ') WHEN 'm' THEN 'male' WHEN 'f' THEN 'female'
            ELSE trim(lower(Gender), ' ') END AS Gender,
       trim(lower(ContractType), ' ') AS ContractType, trim(lower(PaymentMethod), ' ') AS PaymentMethod
"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH r AS ({_CLASSED_RECORD_SQL}, 0 AS side FROM churn_training_rows
           UNION ALL {_CLASSED_RECORD_SQL}, 1 FROM ({MERGE_CUSTOMER_BATCH_SQL})),
x AS (SELECT side, f.feature, CASE WHEN isnan(f.v) THEN NULL ELSE f.v END AS v
      FROM (SELECT side, unnest([{{'feature': 'Age', 'v': Age}}, {{'feature': 'Tenure', 'v': Tenure}},
                                 {{'feature': 'MonthlyCharges', 'v': MonthlyCharges}},
                                 {{'feature': 'TotalCharges', 'v': TotalCharges}}]) AS f FROM r)),
q AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto,
             count(*) OVER (PARTITION BY feature) AS n FROM x WHERE side = 0 AND v IS NOT NULL),
e AS (SELECT feature, i, min(v) AS edge FROM q, range(1, 10) t(i) WHERE upto * 10 >= i * n GROUP BY ALL),
el AS (SELECT feature, list(edge) AS edges FROM e GROUP BY ALL),
k AS (SELECT side, feature, CASE WHEN v IS NOT NULL THEN len(list_filter(edges, lambda z: z < v))::VARCHAR END AS class
      FROM x LEFT JOIN el USING (feature)
      UNION ALL SELECT side, 'Gender', Gender FROM r UNION ALL SELECT side, 'ContractType', ContractType FROM r
      UNION ALL SELECT side, 'PaymentMethod', PaymentMethod FROM r),
c AS (SELECT feature, class, count(*) FILTER (WHERE side = 0) AS t, count(*) FILTER (WHERE side = 1) AS b
      FROM k GROUP BY ALL),
s AS (SELECT feature, class, t / sum(t) OVER (PARTITION BY feature) AS t,
             b / sum(b) OVER (PARTITION BY feature) AS b FROM c)
SELECT feature, sum((greatest(b, 0.0001) - greatest(t, 0.0001)) * ln(greatest(b, 0.0001) / greatest(t, 0.0001))) AS psi,
       coalesce(sum(t) FILTER (WHERE class IS NULL), 0) AS missing_training,
       coalesce(sum(b) FILTER (WHERE class IS NULL), 0) AS missing_batch, psi > 0.2 AS drifted
FROM s GROUP BY feature
"""


def distributions(batch: DataFrame, bins: int = 5) -> DataFrame:
    """Histogram and density curve of each number, row counts of each category value.

    One long table: ``kind`` tells which of the three a row belongs to, and
    columns that say nothing about that kind are NULL.
    """
    no_number, no_count = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    histogram = profile.histogram(batch, P.NUMERIC_COLUMNS, bins).select(
        "column", F.lit("histogram").alias("kind"), F.col("bin").cast("string").alias("item"),
        F.col("bin_lo").alias("x_lo"), F.col("bin_hi").alias("x_hi"), "n", no_number.alias("density"))
    density = profile.kernel_density(batch, P.NUMERIC_COLUMNS).select(
        "column", F.lit("density").alias("kind"), F.col("point").cast("string").alias("item"),
        F.col("x").alias("x_lo"), no_number.alias("x_hi"), no_count.alias("n"), "density")
    counts = profile.value_counts(batch, [*P.CATEGORY_COLUMNS, "source"]).select(
        "column", F.lit("count").alias("kind"), F.col("value").alias("item"),
        no_number.alias("x_lo"), no_number.alias("x_hi"), "n", no_number.alias("density"))
    return histogram.unionByName(density).unionByName(counts)


def batch_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributions of every column of the merged customer batch."""
    return distributions(merge_customer_batch(spark, data_dir))


BATCH_DISTRIBUTION_REPORT_SQL = f"""
WITH m AS ({MERGE_CUSTOMER_BATCH_SQL}),
v AS (SELECT 'Age' AS "column", Age::DOUBLE AS v FROM m UNION ALL SELECT 'Tenure', Tenure FROM m
      UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM m UNION ALL SELECT 'TotalCharges', TotalCharges FROM m),
s AS (SELECT "column", min(v) AS mn, max(v) AS mx, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
      FROM v WHERE v IS NOT NULL GROUP BY ALL),
w AS (SELECT "column", CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, (hi - lo) / 5 AS w FROM s),
b AS (SELECT "column", 1 + (SELECT count(*) FROM range(1, 5) r(i) WHERE lo + i * w <= v) AS bin
      FROM v JOIN w USING ("column") WHERE v IS NOT NULL),
t AS (SELECT 'Gender' AS "column", Gender AS item FROM m UNION ALL SELECT 'ContractType', ContractType FROM m
      UNION ALL SELECT 'PaymentMethod', PaymentMethod FROM m UNION ALL SELECT 'source', source FROM m)
SELECT "column", 'histogram' AS kind, i::VARCHAR AS item, lo + (i - 1) * w AS x_lo,
       CASE WHEN i = 5 THEN hi ELSE lo + i * w END AS x_hi,
       (SELECT count(*) FROM b WHERE b."column" = w."column" AND b.bin = i)::BIGINT AS n, NULL::DOUBLE AS density
FROM w, range(1, 6) r(i)
UNION ALL
SELECT "column", 'density', i::VARCHAR, mn + i * (mx - mn) / 199 AS x, NULL, NULL,
       sum(exp(-pow((mn + i * (mx - mn) / 199 - v) / h, 2) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi()))
FROM v JOIN s USING ("column"), range(0, 200) r(i) WHERE h > 0 AND v IS NOT NULL GROUP BY "column", i, x
UNION ALL
SELECT "column", 'count', item, NULL, NULL, count(*), NULL FROM t WHERE item IS NOT NULL GROUP BY "column", item
"""


def batch_changes(weekly: DataFrame) -> DataFrame:
    """How each week's batch differs from the latest batch before it.

    ``weekly`` has one row per week and customer. Every row learns the
    customer's previous week; rows are then counted by that week, so that what
    is left per batch is one short list of counts.
    """
    mine = Window.partitionBy(P.KEY).orderBy(WEEK)
    watched = {"n_contract_changed": "ContractType", "n_charge_changed": "MonthlyCharges",
               "n_source_changed": "source"}
    rows = weekly.select(WEEK, F.lag(WEEK).over(mine).alias("seen"), *[
        (~F.col(c).eqNullSafe(F.lag(c).over(mine))).alias(name) for name, c in watched.items()])
    counts = rows.groupBy(WEEK, "seen").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(name).alias(name) for name in watched])
    weeks = counts.groupBy(WEEK).agg(
        F.sum("n").alias("n_customers"), F.collect_list(F.struct("seen", "n", *watched)).alias("by_seen"))
    in_order = Window.orderBy(WEEK)  # one row per week
    weeks = weeks.select("*", F.lag(WEEK).over(in_order).alias("before"),
                         F.lag("n_customers", 1, 0).over(in_order).alias("n_before"))
    stayed = F.filter("by_seen", lambda x: x["seen"] == F.col("before"))
    new = F.filter("by_seen", lambda x: x["seen"].isNull())
    weeks = weeks.select("*", F.get(stayed, F.lit(0)).alias("stayed"), F.get(new, F.lit(0))["n"].alias("new"))
    weeks = weeks.select(
        F.col(WEEK).alias("week_start"), "n_customers", F.coalesce("new", F.lit(0)).alias("n_new"),
        F.coalesce("stayed.n", F.lit(0)).alias("n_stayed"), "n_before",
        *[F.coalesce(f"stayed.{name}", F.lit(0)).alias(name) for name in watched])
    return weeks.select(
        "week_start", "n_customers", "n_new",
        (F.col("n_customers") - F.col("n_new") - F.col("n_stayed")).alias("n_returned"), "n_stayed",
        (F.col("n_before") - F.col("n_stayed")).alias("n_gone"), *watched)


def weekly_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers gained, lost, kept and changed from one weekly batch to the next."""
    return batch_changes(weekly_batches(*conformed_feeds(spark, data_dir)))


WEEKLY_BATCH_CHANGES_SQL = f"""
WITH w AS ({WEEKLY_BATCHES_SQL}),
k AS (SELECT batch_week, lag(batch_week) OVER (ORDER BY batch_week) AS before FROM (SELECT DISTINCT batch_week FROM w)),
j AS (SELECT k.batch_week, k.before, w.CustomerID, p.CustomerID IS NOT NULL AS stayed,
             EXISTS (SELECT 1 FROM w o WHERE o.CustomerID = w.CustomerID AND o.batch_week < w.batch_week) AS known,
             w.ContractType IS DISTINCT FROM p.ContractType AS contract,
             w.MonthlyCharges IS DISTINCT FROM p.MonthlyCharges AS charge, w.source IS DISTINCT FROM p.source AS source
      FROM k JOIN w USING (batch_week) LEFT JOIN w p ON p.batch_week = k.before AND p.CustomerID = w.CustomerID)
SELECT batch_week AS week_start, count(*)::BIGINT AS n_customers,
       count(*) FILTER (WHERE NOT known)::BIGINT AS n_new,
       count(*) FILTER (WHERE known AND NOT stayed)::BIGINT AS n_returned,
       count(*) FILTER (WHERE stayed)::BIGINT AS n_stayed,
       (SELECT count(*) FROM w p WHERE p.batch_week = j.before AND NOT EXISTS (
          SELECT 1 FROM w c WHERE c.batch_week = j.batch_week AND c.CustomerID = p.CustomerID))::BIGINT AS n_gone,
       count(*) FILTER (WHERE stayed AND contract)::BIGINT AS n_contract_changed,
       count(*) FILTER (WHERE stayed AND charge)::BIGINT AS n_charge_changed,
       count(*) FILTER (WHERE stayed AND source)::BIGINT AS n_source_changed
FROM j GROUP BY batch_week, before
"""
