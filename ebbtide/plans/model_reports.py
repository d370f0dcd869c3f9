"""Reports over held-out scores of candidate models, per training run and model.

Each job reads ``holdout_scores`` (run_id, model_name, CustomerID, actual,
score) from ``data_dir``. ``actual = 'Yes'`` is the positive class and a row
is predicted positive when its score exceeds 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import evaluate as ev
from ebbtide.operators import features as fe
from ebbtide.operators.dedupe import dedupe_keep_first
from ebbtide.plans.features import clean_categories
from ebbtide.session import fresh_work_dir
from ebbtide.sources.feeds import load_table, read_training
from ebbtide.sources.tables import TableStore

GROUPS = ["run_id", "model_name"]
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores: run, model, key, actual label and score."""
    return load_table(spark, data_dir, "holdout_scores").select(
        "run_id", "model_name", "CustomerID", "actual", "score")


CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT run_id, model_name FROM holdout_scores),
cells AS (SELECT * FROM g, (VALUES ('No', 'No'), ('No', 'Yes'), ('Yes', 'No'), ('Yes', 'Yes')) c(actual, predicted)),
c AS (SELECT run_id, model_name, CASE WHEN actual = 'Yes' THEN 'Yes' ELSE 'No' END AS actual,
             CASE WHEN score > 0.5 THEN 'Yes' ELSE 'No' END AS predicted, count(*) AS n
      FROM holdout_scores GROUP BY ALL)
SELECT run_id, model_name, actual, predicted, coalesce(n, 0)::BIGINT AS n
FROM cells LEFT JOIN c USING (run_id, model_name, actual, predicted)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four confusion cells of each run and model (empty cells 0)."""
    return ev.confusion_counts(read_scores(spark, data_dir), GROUPS, "actual", "score")


_COUNTS_SQL = """
SELECT run_id, model_name, count(*) AS n,
       count(*) FILTER (WHERE actual = 'Yes' AND score > 0.5) AS tp,
       count(*) FILTER (WHERE actual <> 'Yes' AND score > 0.5) AS fp,
       count(*) FILTER (WHERE actual = 'Yes' AND NOT score > 0.5) AS fn,
       count(*) FILTER (WHERE actual <> 'Yes' AND NOT score > 0.5) AS tn
FROM holdout_scores GROUP BY run_id, model_name
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
m AS (SELECT run_id, model_name, (tp + tn)::DOUBLE / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the churn class per run and model."""
    return ev.classification_metrics(read_scores(spark, data_dir), GROUPS, "actual", "score")


_SCORE_STEPS_SQL = """
WITH s AS (SELECT run_id, model_name, score, count(*) FILTER (WHERE actual = 'Yes') AS pos,
                  count(*) FILTER (WHERE actual <> 'Yes') AS neg
           FROM holdout_scores GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point
      FROM s WINDOW w AS (PARTITION BY run_id, model_name ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT run_id, model_name, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY ALL)
"""

ROC_CURVE_SQL = f"""
{_SCORE_STEPS_SQL}
SELECT run_id, model_name, point::INTEGER AS point, score AS threshold, tp::BIGINT AS tp,
       fp::BIGINT AS fp, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM c JOIN t USING (run_id, model_name)
UNION ALL
SELECT run_id, model_name, 0, NULL, 0, 0, CASE WHEN P > 0 THEN 0.0 END, CASE WHEN N > 0 THEN 0.0 END FROM t
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each run and model at every distinct score threshold."""
    return ev.roc_curve(read_scores(spark, data_dir), GROUPS, "actual", "score")


ROC_AUC_SQL = """
WITH p AS (SELECT run_id, model_name, score FROM holdout_scores WHERE actual = 'Yes'),
n AS (SELECT run_id, model_name, score FROM holdout_scores WHERE actual <> 'Yes'),
g AS (SELECT DISTINCT run_id, model_name FROM holdout_scores),
pairs AS (SELECT p.run_id, p.model_name,
                 sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS good,
                 count(*) AS total
          FROM p JOIN n USING (run_id, model_name) GROUP BY ALL)
SELECT g.run_id, g.model_name, good / total AS roc_auc FROM g LEFT JOIN pairs USING (run_id, model_name)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each run and model."""
    return ev.roc_auc(read_scores(spark, data_dir), GROUPS, "actual", "score")


PRECISION_RECALL_CURVE_SQL = f"""
{_SCORE_STEPS_SQL}
SELECT run_id, model_name, point::INTEGER AS point, score AS threshold,
       tp::DOUBLE / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM c JOIN t USING (run_id, model_name)
UNION ALL
SELECT run_id, model_name, 0, NULL, 1.0, 0.0 FROM t
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of each run and model at every distinct score."""
    return ev.precision_recall_curve(read_scores(spark, data_dir), GROUPS, "actual", "score")


SELECT_BEST_MODEL_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL})
SELECT run_id, model_name, recall FROM m
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY recall DESC,
  CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 ELSE 2 END,
  model_name COLLATE "C") = 1
"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the candidate with the highest held-out recall (earlier candidate on a tie)."""
    m = ev.classification_metrics(read_scores(spark, data_dir), GROUPS, "actual", "score")
    return ev.select_best(m, ["run_id"], "model_name", P.SELECTION_METRIC, P.CANDIDATE_MODELS)


def all_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per run and model."""
    m = ev.classification_metrics(scores, GROUPS, "actual", "score")
    auc = ev.roc_auc(scores, GROUPS, "actual", "score")
    return m.join(auc, GROUPS, "left")


MODEL_METRICS_TABLE_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), a AS ({ROC_AUC_SQL}),
j AS (SELECT * FROM m LEFT JOIN a USING (run_id, model_name))
SELECT run_id, model_name, 'accuracy' AS metric, accuracy AS value FROM j
UNION ALL SELECT run_id, model_name, 'precision', precision FROM j
UNION ALL SELECT run_id, model_name, 'recall', recall FROM j
UNION ALL SELECT run_id, model_name, 'f1', f1 FROM j
UNION ALL SELECT run_id, model_name, 'roc_auc', roc_auc FROM j
"""


def write_model_metrics(store: TableStore, metrics: DataFrame) -> None:
    """Put each run's metrics into the metrics table, replacing a rerun's rows.

    The table is partitioned by run; every run present in ``metrics`` has its
    partition rewritten and other runs stay as they are.
    """
    long = ev.metrics_long(metrics, GROUPS, METRIC_NAMES)
    store.overwrite_partitions(long, P.T_MODEL_METRICS, ["run_id"])


def model_metrics_table(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Long-form metrics of every run and model, appended to the metrics table."""
    store = store or TableStore(spark, fresh_work_dir(spark, "metrics"))
    write_model_metrics(store, all_metrics(read_scores(spark, data_dir)))
    return store.read(P.T_MODEL_METRICS).select("run_id", "model_name", "metric", "value")


SCORE_CALIBRATION_BINS_SQL = """
SELECT run_id, model_name, (least(floor(score * 10), 9) + 1)::INTEGER AS bin, count(*)::BIGINT AS n,
       avg(score) AS mean_score, (count(*) FILTER (WHERE actual = 'Yes'))::DOUBLE / count(*) AS positive_rate
FROM holdout_scores GROUP BY ALL
"""


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed churn rate in ten score bins per run and model."""
    return ev.calibration_bins(read_scores(spark, data_dir), GROUPS, "actual", "score", 10)


TOP_DECILE_LIFT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model_name ORDER BY score DESC) AS pos,
                  count(*) OVER (PARTITION BY run_id, model_name) AS n,
                  count(*) FILTER (WHERE actual = 'Yes') OVER (PARTITION BY run_id, model_name) AS positives
           FROM holdout_scores),
t AS (SELECT run_id, model_name, n, positives, score AS t FROM r WHERE pos = ceil(0.1 * n))
SELECT h.run_id, h.model_name, count(*)::BIGINT AS n_top,
       (count(*) FILTER (WHERE actual = 'Yes'))::BIGINT AS positives_top,
       CASE WHEN t.positives > 0 THEN ((count(*) FILTER (WHERE actual = 'Yes'))::DOUBLE / count(*))
            / (t.positives::DOUBLE / t.n) END AS lift
FROM holdout_scores h JOIN t USING (run_id, model_name) WHERE h.score >= t.t
GROUP BY h.run_id, h.model_name, t.positives, t.n
"""


def top_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more churn the top tenth of scores captures than average."""
    return ev.top_share_lift(read_scores(spark, data_dir), GROUPS, "actual", "score", 0.1)


def metric_trend_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's metrics run by run, with the change from its previous run.

    Runs are ordered by their id. The window is per model and metric over the
    metrics table, which holds one row per run, so each partition is small.
    """
    long = ev.metrics_long(all_metrics(read_scores(spark, data_dir)), GROUPS, METRIC_NAMES)
    prev = F.lag("value").over(Window.partitionBy("model_name", "metric").orderBy("run_id"))
    return long.select("model_name", "metric", "run_id", "value",
                       prev.alias("previous_value"), (F.col("value") - prev).alias("change"))


METRIC_TREND_BY_RUN_SQL = f"""
WITH m AS ({MODEL_METRICS_TABLE_SQL})
SELECT model_name, metric, run_id, value,
       lag(value) OVER (PARTITION BY model_name, metric ORDER BY run_id) AS previous_value,
       value - lag(value) OVER (PARTITION BY model_name, metric ORDER BY run_id) AS change
FROM m
"""


SEGMENTS = [*P.CATEGORY_COLUMNS, "SeniorCitizenFlag"]


def metrics_by_segment(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Recall, precision and false alarms of each run and model within customer segments.

    ``customers`` has one row per key. Scores are counted per customer before
    they meet the records, so that a key with many scores is one row there.
    """
    outcomes = ["n", "tp", "fp", "fn", "tn"]
    counted = ev.outcome_counts(scores, [*GROUPS, P.KEY], "actual", "score")
    records = fe.add_flags(clean_categories(customers), P.FLAG_RULES).select(
        P.KEY, *[F.col(c).cast("string") for c in SEGMENTS])
    joined = counted.join(records, P.KEY, "left")
    sums = (joined.unpivot([*GROUPS, *outcomes], SEGMENTS, "segment", "value")
            .groupBy(*GROUPS, "segment", "value").agg(*[F.sum(c).alias(c) for c in outcomes]))
    yes, no, alarms = (F.col(a) + F.col(b) for a, b in (("tp", "fn"), ("fp", "tn"), ("tp", "fp")))
    return sums.select(
        *GROUPS, "segment", "value", "n", yes.alias("n_churned"),
        ev.ratio(F.col("tp"), yes).alias("recall"), ev.ratio(F.col("tp"), alarms).alias("precision"),
        ev.ratio(F.col("fp"), no).alias("false_positive_rate"))


def model_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of each candidate model by gender, contract, payment and age group."""
    customers = dedupe_keep_first(read_training(spark, data_dir), P.KEY, "source_line")
    return metrics_by_segment(read_scores(spark, data_dir), customers)


MODEL_METRICS_BY_SEGMENT_SQL = """
WITH f AS (SELECT * FROM churn_training_rows
           QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY source_line) = 1),
r AS (SELECT CustomerID, CASE trim(lower(Gender), ' ') WHEN 'm' THEN 'male' WHEN 'f' THEN 'female'
                              ELSE trim(lower(Gender), ' ') END AS Gender,
             trim(lower(ContractType), ' ') AS ContractType, trim(lower(PaymentMethod), ' ') AS PaymentMethod,
             CASE WHEN Age >= 60 THEN '1' ELSE '0' END AS Senior FROM f),
j AS (SELECT h.*, r.* EXCLUDE (CustomerID) FROM holdout_scores h LEFT JOIN r USING (CustomerID)),
l AS (SELECT run_id, model_name, actual = 'Yes' AS y, score > 0.5 AS p, 'Gender' AS segment, Gender AS value FROM j
      UNION ALL SELECT run_id, model_name, actual = 'Yes', score > 0.5, 'ContractType', ContractType FROM j
      UNION ALL SELECT run_id, model_name, actual = 'Yes', score > 0.5, 'PaymentMethod', PaymentMethod FROM j
      UNION ALL SELECT run_id, model_name, actual = 'Yes', score > 0.5, 'SeniorCitizenFlag', Senior FROM j)
SELECT run_id, model_name, segment, value, count(*)::BIGINT AS n, (count(*) FILTER (WHERE y))::BIGINT AS n_churned,
       coalesce((count(*) FILTER (WHERE y AND p)) / nullif(count(*) FILTER (WHERE y), 0), 0) AS recall,
       coalesce((count(*) FILTER (WHERE y AND p)) / nullif(count(*) FILTER (WHERE p), 0), 0) AS precision,
       coalesce((count(*) FILTER (WHERE p AND NOT y)) / nullif(count(*) FILTER (WHERE NOT y), 0), 0) AS false_positive_rate
FROM l GROUP BY ALL
"""
