"""Scores beyond the weekly run: why a customer scores high, and weeks that were never published."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.dates import utc_monday
from ebbtide.operators import features as fe
from ebbtide.operators import models as M
from ebbtide.plans.history import WEEK, weekly_batches
from ebbtide.plans.merge import merge_customer_batch
from ebbtide.plans.training import MODEL_PATH, ensure_model, fit_logistic_on_all_rows
from ebbtide.session import fresh_work_dir
from ebbtide.sources.feeds import conformed_feeds, load_table
from ebbtide.sources.tables import TableStore

T_ARCHIVE = "datamart.published_scores"
ARCHIVE_SCHEMA = ("published_at timestamp, CustomerID string, source string, Churn string,"
                  " Churn_Probability double, week_start date")


def field_of_feature() -> dict[str, str]:
    """The record field that each feature of the model is made from."""
    return ({c: c for c in P.NUMERIC_COLUMNS} | {flag: c for flag, (c, _) in P.FLAG_RULES.items()}
            | {fe.feature_name(c, v): c for c, v in P.FEATURE_INDICATORS})


def explain_scores(batch: DataFrame, prep: M.ChurnPreparationModel, weights: dict[str, float],
                   intercept: float, means: dict[str, float]) -> DataFrame:
    """How much each record field moves a customer's log-odds from the average customer's.

    One row per customer and field, ranked from the strongest push towards
    churn. A customer's rows depend on its own record and the model only.
    """
    fields = field_of_feature()
    parts: dict[str, Column] = {}
    for feature, weight in weights.items():
        part = F.lit(weight) * (F.col(feature) - F.lit(means[feature]))
        field = fields[feature]
        parts[field] = parts[field] + part if field in parts else part
    log_odds = sum((F.lit(w) * F.col(c) for c, w in weights.items()), F.lit(intercept))
    # Sorted by contribution, highest first, then by field name.
    reasons = F.array_sort(F.array(*[
        F.struct((-part).alias("against"), F.lit(field).alias("field")) for field, part in parts.items()]))
    return (prep.transform(batch)
            .select(P.KEY, (1 / (1 + F.exp(-log_odds))).alias("Churn_Probability"),
                    F.posexplode(reasons).alias("place", "reason"))
            .select(P.KEY, "reason.field", (-F.col("reason.against")).alias("contribution"),
                    (F.col("place") + 1).alias("reason_rank"), "Churn_Probability"))


def explain_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for the churn score of every customer of the merged batch."""
    prep, model, means = fit_logistic_on_all_rows(spark, data_dir)
    weights = dict(zip(prep.features(), model.coefficients.toArray().tolist()))
    return explain_scores(merge_customer_batch(spark, data_dir), prep, weights, model.intercept, means)


def _weeks(rows: DataFrame, week: Column) -> set[dt.date]:
    return {r[0] for r in rows.select(week).distinct().collect()}


def archived_weeks(store: TableStore) -> set[dt.date]:
    """Weeks that the archive of published scores holds."""
    try:
        return _weeks(store.read(T_ARCHIVE, ARCHIVE_SCHEMA), F.col("week_start"))
    except AnalysisException:
        return set()


def archive_published(store: TableStore, published: DataFrame) -> None:
    """Copy published scores of weeks that the archive lacks into it."""
    rows = published.select("published_at", P.KEY, F.lit(None).cast("string").alias("source"), P.LABEL,
                            "Churn_Probability", utc_monday(F.col("published_at")).alias("week_start"))
    store.overwrite_partitions(rows.where(~F.col("week_start").isin(archived_weeks(store))),
                               T_ARCHIVE, ["week_start"])


def score_weeks(store: TableStore, batches: DataFrame) -> None:
    """Score weekly batches with the saved model and archive them under their own weeks.

    A week appears in the archive whole or not at all, so after a stop only
    the weeks still absent are left to do. Their publishing time is the start
    of the week.
    """
    scored = M.score(M.load_model(store.path(MODEL_PATH)), batches, [WEEK, P.KEY, "source"])
    start = F.timestamp_seconds(F.unix_date(WEEK).cast("long") * 86400)
    store.overwrite_partitions(
        scored.select(start.alias("published_at"), P.KEY, "source",
                      F.col("Churn_Prediction").alias(P.LABEL),
                      F.col("Churn_Confidence").alias("Churn_Probability"), F.col(WEEK).alias("week_start")),
        T_ARCHIVE, ["week_start"])


def backfill_missing_weeks(spark: SparkSession, data_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    """Score and archive the weeks that have feed rows but were never published.

    Returns the archive's rows of those weeks; running it again adds nothing.
    """
    store = store or TableStore(spark, fresh_work_dir(spark, "backfill"))
    published = load_table(spark, data_dir, "published_scores")
    feed_a, feed_b = conformed_feeds(spark, data_dir)
    week = utc_monday(F.col("extracted_at"))
    missing = (_weeks(feed_a, week) | _weeks(feed_b, week)) - _weeks(published, utc_monday(F.col("published_at")))
    archive_published(store, published)
    todo = missing - archived_weeks(store)
    if todo:
        ensure_model(spark, data_dir, store)
        score_weeks(store, weekly_batches(*[x.where(week.isin(todo)) for x in (feed_a, feed_b)]))
    return store.read(T_ARCHIVE, ARCHIVE_SCHEMA).where(F.col("week_start").isin(missing)).select(
        "week_start", P.KEY, "source", P.LABEL, "Churn_Probability")
