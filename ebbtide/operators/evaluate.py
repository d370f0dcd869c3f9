"""Evaluating churn scores: confusion counts, metrics, ROC and precision-recall
curves, area under the curve, calibration, lift and model selection.

All operators take a frame of ``(groups..., label, score)`` rows, where the
label holds the positive value (``Yes``) or anything else, and work per group
(for example per training run and model). Curves reduce the rows to one per
group and distinct score first, then take running totals in descending score
order without putting a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.ordering import join_small, running_totals, values_at_ranks
from ebbtide.session import cut_lineage


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def predicted_label(score: Column, threshold: float = 0.5, positive: str = "Yes",
                    negative: str = "No") -> Column:
    """Positive when the score exceeds the threshold."""
    return F.when(score > threshold, F.lit(positive)).otherwise(F.lit(negative))


def confusion_counts(df: DataFrame, groups: Sequence[str], label: str, score: str,
                     threshold: float = 0.5, positive: str = "Yes",
                     negative: str = "No") -> DataFrame:
    """``(groups, actual, predicted, n)`` with all four cells, empty ones 0."""
    counted = df.groupBy(
        *groups,
        F.when(F.col(label) == positive, F.lit(positive)).otherwise(F.lit(negative)).alias("actual"),
        predicted_label(F.col(score), threshold, positive, negative).alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (negative, positive) for p in (negative, positive)])
    grid = df.select(*groups).distinct().select(*groups, F.inline(cells))
    return grid.join(counted, [*groups, "actual", "predicted"], "left").select(
        *groups, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def outcome_counts(df: DataFrame, groups: Sequence[str], label: str, score: str,
                   threshold: float = 0.5, positive: str = "Yes") -> DataFrame:
    """Rows, and true and false positives and negatives, of each group."""
    pos = F.col(label) == positive
    pred = F.col(score) > threshold
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"))


def classification_metrics(df: DataFrame, groups: Sequence[str], label: str, score: str,
                           threshold: float = 0.5, positive: str = "Yes") -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class (0 on a zero denominator)."""
    c = outcome_counts(df, groups, label, score, threshold, positive)
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select(*groups, ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                   precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def score_counts(df: DataFrame, groups: Sequence[str], label: str, score: str,
                 positive: str = "Yes") -> DataFrame:
    """One row per group and distinct score: positives, negatives, and the
    running totals ``cum_pos`` / ``cum_neg`` of rows scoring at least as high,
    plus ``point``, the score's position in descending order (from 1)."""
    per_score = df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == positive).alias("pos"),
        F.count_if(F.col(label) != positive).alias("neg")).withColumn("one", F.lit(1))
    return running_totals(cut_lineage(per_score), groups, score, ["pos", "neg", "one"], descending=True)


def _class_totals(df: DataFrame, groups: Sequence[str], label: str, positive: str) -> DataFrame:
    return df.groupBy(*groups).agg(F.count_if(F.col(label) == positive).alias("P"),
                                   F.count_if(F.col(label) != positive).alias("N"))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def roc_curve(df: DataFrame, groups: Sequence[str], label: str, score: str,
              positive: str = "Yes") -> DataFrame:
    """True- and false-positive rates at every distinct score, descending.

    Point 0 has threshold NULL and no positives; point k is the k-th highest
    score, and a row counts as positive there when its score is at least it.
    Rates are NULL when their class is absent. Collinear points are kept.
    """
    sc = score_counts(df, groups, label, score, positive)
    totals = _class_totals(df, groups, label, positive)
    pts = join_small(sc, totals, list(groups)).select(
        *groups, F.col("cum_one").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
        _rate(F.col("cum_pos"), F.col("P")).alias("tpr"),
        _rate(F.col("cum_neg"), F.col("N")).alias("fpr"))
    origin = totals.select(*groups, F.lit(0).alias("point"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                           _rate(F.lit(0), F.col("P")).alias("tpr"),
                           _rate(F.lit(0), F.col("N")).alias("fpr"))
    return origin.unionByName(pts)


def precision_recall_curve(df: DataFrame, groups: Sequence[str], label: str, score: str,
                           positive: str = "Yes") -> DataFrame:
    """Precision and recall at every distinct score, descending, plus point 0
    (threshold NULL, recall 0, precision 1)."""
    sc = score_counts(df, groups, label, score, positive)
    totals = _class_totals(df, groups, label, positive)
    pts = join_small(sc, totals, list(groups)).select(
        *groups, F.col("cum_one").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).cast("double").alias("precision"),
        _rate(F.col("cum_pos"), F.col("P")).alias("recall"))
    origin = totals.select(*groups, F.lit(0).alias("point"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return origin.unionByName(pts)


def roc_auc(df: DataFrame, groups: Sequence[str], label: str, score: str,
            positive: str = "Yes") -> DataFrame:
    """Area under the ROC curve; NULL when a group has only one class.

    Computed as the share of (positive, negative) pairs ranked correctly, ties
    counting one half, which equals the trapezoid area under ``roc_curve``.
    """
    sc = score_counts(df, groups, label, score, positive)
    above = F.col("cum_pos") - F.col("pos")  # positives scoring strictly higher
    area = sc.groupBy(*groups).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_pairs"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select(*groups, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                       F.col("_pairs") / (F.col("P") * F.col("N")))
                       .cast("double").alias("roc_auc"))


def calibration_bins(df: DataFrame, groups: Sequence[str], label: str, score: str,
                     bins: int = 10, positive: str = "Yes") -> DataFrame:
    """Mean score and observed positive rate in equal-width score bins.

    Bin b = min(floor(score * bins), bins - 1) + 1; only non-empty bins appear.
    """
    b = (F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)) + 1).cast("int")
    return df.groupBy(*groups, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(score).alias("mean_score"),
        (F.count_if(F.col(label) == positive) / F.count(F.lit(1))).cast("double")
        .alias("positive_rate"))


def top_share_lift(df: DataFrame, groups: Sequence[str], label: str, score: str,
                   share: float = 0.1, positive: str = "Yes") -> DataFrame:
    """Lift of the top ``share`` of scores: (positive rate among them) / (overall rate).

    The cut-off t is the score at position ceil(share * n) in descending
    order; every row scoring at least t is in the top set, so ties may make it
    larger than the share. Lift is NULL when the group has no positives.
    """
    totals = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col(label) == positive).alias("positives"))
    # Position ceil(share * n) from the top is rank n - ceil(share * n) + 1 ascending.
    ranks = totals.select(*groups, F.lit("cut").alias("target"),
                          (F.col("n") - F.ceil(F.col("n") * share) + 1).cast("bigint").alias("r"))
    cut = values_at_ranks(df.select(*groups, score).where(F.col(score).isNotNull()),
                          groups, score, ranks).select(*groups, F.col("value").alias("_t"))
    top = join_small(df, cut, list(groups)).where(F.col(score) >= F.col("_t")).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_top"),
        F.count_if(F.col(label) == positive).alias("positives_top"))
    out = top.join(totals, list(groups))
    return out.select(
        *groups, F.col("n_top").cast("bigint"), F.col("positives_top").cast("bigint"),
        F.when(F.col("positives") > 0,
               (F.col("positives_top") / F.col("n_top")) / (F.col("positives") / F.col("n")))
        .cast("double").alias("lift"))


def select_best(metrics: DataFrame, by_group: Sequence[str], candidate: str, metric: str,
                preference: Sequence[str] = ()) -> DataFrame:
    """Per ``by_group``, the candidate with the highest ``metric``.

    Ties go to the candidate listed earlier in ``preference``, then to the
    smallest name.
    """
    order = F.lit(len(preference))
    for i, name in reversed(list(enumerate(preference))):
        order = F.when(F.col(candidate) == name, F.lit(i)).otherwise(order)
    best = metrics.groupBy(*by_group).agg(F.min(F.struct(
        (-F.col(metric)).alias("_neg"), order.alias("_pref"), F.col(candidate).alias("_name"),
        F.col(metric).alias("_value"))).alias("_b"))
    return best.select(*by_group, F.col("_b._name").alias(candidate),
                       F.col("_b._value").alias(metric))


def metrics_long(metrics: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``(keys, metric, value)``: one row per metric, NULL values kept."""
    return metrics.select(*keys, *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        list(keys), list(names), "metric", "value")
