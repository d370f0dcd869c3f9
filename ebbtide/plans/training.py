"""Training, selection and scoring jobs.

Training rows are the labelled training extract with the first line of each
customer. Preparation (cleaning, filling, flags, scaling, indicators) is
fitted on training rows only and saved together with the classifier, so
scoring a batch applies exactly the state learned in training.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import evaluate as ev
from ebbtide.operators import features as fe
from ebbtide.operators import models as M
from ebbtide.plans.merge import merge_customer_batch
from ebbtide.plans.model_reports import write_model_metrics
from ebbtide.plans.training_reports import labelled_first_lines
from ebbtide.session import fresh_work_dir
from ebbtide.sources.feeds import read_training
from ebbtide.sources.tables import TableStore

MODEL_PATH = "models.churn_model"
MODEL_MARK = "models.churn_model_complete"
LOGISTIC_PATH = "models.logistic_regression"
PENALIZED_PATH = "models.logistic_penalized_intercept"
FOREST_PATH = "models.random_forest"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled first lines with a numeric ``label`` (1 for Yes)."""
    return M.with_label(labelled_first_lines(read_training(spark, data_dir)))


def split_rows(rows: DataFrame) -> DataFrame:
    """Training rows with ``is_test`` from the stratified split."""
    return fe.stratified_split(rows, P.LABEL, "source_line", P.TEST_SHARE, P.SPLIT_SEED,
                               P.NEGATIVE)


def fit_logistic_on_all_rows(spark: SparkSession, data_dir: str):
    """L2 logistic regression (unpenalised intercept) on all training rows.

    Returns the fitted preparation, the classifier and each feature's mean over
    the training rows.
    """
    rows = training_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    prep = M.fit_preparation(rows)
    prepared = prep.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    lr = M.fit_logistic(prepared, prep.features())
    means = prepared.agg(*[F.avg(c).alias(c) for c in prep.features()]).first().asDict()
    prepared.unpersist()
    rows.unpersist()
    return prep, lr, means


def train_logistic(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Weights of the L2 logistic regression on all training rows; saves the model."""
    store = store or TableStore(spark, fresh_work_dir(spark, "train-logistic"))
    prep, lr, _ = fit_logistic_on_all_rows(spark, data_dir)
    M.save_model(M.scoring_pipeline(prep, lr), store.path(LOGISTIC_PATH))
    return M.weights_table(spark, prep.features(), lr.coefficients.toArray(), lr.intercept)


def train_logistic_penalized_intercept(spark: SparkSession, data_dir: str,
                                       store: TableStore | None = None) -> DataFrame:
    """Weights of the logistic regression that also penalises the intercept."""
    store = store or TableStore(spark, fresh_work_dir(spark, "train-penalized"))
    rows = training_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    prep = M.fit_preparation(rows)
    prepared = prep.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    lr = M.fit_logistic_penalized_intercept(prepared, prep.features(), "source_line")
    M.save_model(M.scoring_pipeline(prep, lr, with_bias=True), store.path(PENALIZED_PATH))
    w = lr.coefficients.toArray()
    out = M.weights_table(spark, prep.features(), w[:-1], w[-1])
    prepared.unpersist()
    rows.unpersist()
    return out


def train_random_forest(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Held-out probabilities of a 100-tree forest fitted on the training split."""
    store = store or TableStore(spark, fresh_work_dir(spark, "train-forest"))
    rows = split_rows(training_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(~F.col("is_test"))
    prep = M.fit_preparation(train)
    rf = M.fit_random_forest(prep.transform(train), prep.features(), "source_line")
    model = M.scoring_pipeline(prep, rf)
    M.save_model(model, store.path(FOREST_PATH))
    test = rows.where(F.col("is_test"))
    return M.score(model, test, ["source_line", F.col(P.LABEL).alias("actual")]).select(
        "source_line", "actual", F.col("Churn_Confidence").alias("probability"))


def run_id_of(rows: DataFrame) -> str:
    """A name for a training run, fixed by its input rows (a rerun keeps it)."""
    n, last = rows.agg(F.count(F.lit(1)), F.max("source_line")).first()
    return "train-" + hashlib.sha1(f"{n}:{last}".encode()).hexdigest()[:10]


def mark_model(store: TableStore, complete: bool) -> None:
    """Note beside the model whether it and its metrics are fully written."""
    store.spark.range(int(complete)).coalesce(1).write.mode("overwrite").parquet(
        store.path(MODEL_MARK))


def model_is_complete(store: TableStore) -> bool:
    return store.count(MODEL_MARK) > 0


def train_and_select(rows: DataFrame, store: TableStore, run_id: str | None = None):
    """Split, fit both candidates on training rows, evaluate on test rows and
    keep the one with the best recall. Returns ``(metrics, selected model)``."""
    # The split ranks and reads the deduplicated rows several times.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    run_id = run_id or run_id_of(rows)
    split = split_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    prep = M.fit_preparation(train)
    cols = prep.features()
    prepared = prep.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    # The two fits are independent Spark jobs; submitting them from two
    # threads lets the forest use the cores the logistic iterations leave idle.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr = pool.submit(M.fit_logistic, prepared, cols)
        rf = pool.submit(M.fit_random_forest, prepared, cols, "source_line")
        candidates = {
            "logistic_regression": M.scoring_pipeline(prep, lr.result()),
            "random_forest": M.scoring_pipeline(prep, rf.result()),
        }
    scored = None
    for name, model in candidates.items():
        s = M.score(model, test, [F.lit(name).alias("model_name"), F.col(P.LABEL).alias("actual")])
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.select("model_name", "actual", F.col("Churn_Confidence").alias("score")).persist(
        StorageLevel.MEMORY_AND_DISK)
    metrics = ev.classification_metrics(scored, ["model_name"], "actual", "score")
    auc = ev.roc_auc(scored, ["model_name"], "actual", "score")
    metrics = metrics.join(auc, "model_name", "left").persist(StorageLevel.MEMORY_AND_DISK)
    best = ev.select_best(metrics, [], "model_name", P.SELECTION_METRIC,
                          P.CANDIDATE_MODELS).first()["model_name"]
    # A stop at any point below leaves the model unmarked, and the next run trains again.
    mark_model(store, complete=False)
    write_model_metrics(store, metrics.withColumn("run_id", F.lit(run_id)))
    M.save_model(candidates[best], store.path(MODEL_PATH))
    mark_model(store, complete=True)
    out = metrics.select("model_name", "accuracy", "precision", "recall", "f1",
                         (F.col("model_name") == best).alias("selected"))
    rows_out = out.collect()
    for df in (prepared, split, metrics, scored, rows):
        df.unpersist()
    return rows_out, candidates[best]


def train_and_select_model(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Train both candidates, evaluate on held-out rows and keep the best by recall.

    Saves the fitted preparation with the selected model and appends the
    run's metrics to the metrics table.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "train-select"))
    rows, _ = train_and_select(training_rows(spark, data_dir), store)
    return spark.createDataFrame(
        rows, "model_name string, accuracy double, precision double, recall double, "
              "f1 double, selected boolean")


def ensure_model(spark: SparkSession, data_dir: str, store: TableStore) -> str:
    """The saved model's path, training it first when the store has no complete one."""
    if not model_is_complete(store):
        train_and_select(training_rows(spark, data_dir), store)
    return store.path(MODEL_PATH)


def score_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Score a batch with the saved model; one row per batch row."""
    model = M.load_model(store.path(MODEL_PATH))
    return M.score(model, batch, [P.KEY])


def score_customer_batch(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Score every customer of the merged batch and replace the predictions table."""
    store = store or TableStore(spark, fresh_work_dir(spark, "score"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        # Training and the merge read different tables: run them side by side.
        model = pool.submit(ensure_model, spark, data_dir, store)
        batch = merge_customer_batch(spark, data_dir, store)
        model.result()
    store.overwrite(score_batch(store, batch), P.T_PREDICTIONS)
    return store.read(P.T_PREDICTIONS)


def model_save_reload(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Scores of the batch from the fitted model and from its reloaded copy.

    The copy is loaded in a fresh session from storage alone.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "save-reload"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        # Training and the merge read different tables: run them side by side.
        trained = pool.submit(train_and_select, training_rows(spark, data_dir), store)
        batch = merge_customer_batch(spark, data_dir, store)
        _, model = trained.result()
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(store.path(MODEL_PATH))
    first = (M.score(model, batch, batch.columns).drop("Churn_Prediction")
             .withColumnRenamed("Churn_Confidence", "_first"))
    second = M.score(reloaded, first, [P.KEY, "_first"])
    return second.select(P.KEY, F.col("_first").alias("Churn_Confidence"),
                         F.col("Churn_Confidence").alias("reloaded_confidence"))
