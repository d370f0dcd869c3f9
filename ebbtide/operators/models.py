"""Churn models on MLlib: a fitted preparation step, two logistic regressions,
a random forest, scoring, and saving/loading everything as one pipeline.

``ChurnPreparation`` learns fill values (lower medians, modes) and scaling
statistics from training rows and turns any batch into the 11 feature
columns. Its fitted state is a JSON parameter, so a ``PipelineModel`` of
preparation, assembler and classifier saves and loads as one unit and
scoring needs no training data. A row's features depend only on that row and
the fitted state.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.operators import features as fe
from ebbtide.operators.counted_forest import CountedForestModel, fit_counted_forest
from ebbtide.operators.forest import forest_probability, probability_of

FEATURES = "features"
LABEL_COL = "label"
BIAS = "bias"


def default_spec() -> dict:
    """The preset preparation: columns, synonyms, flags and indicators."""
    return {
        "numeric": P.NUMERIC_COLUMNS,
        "categories": P.CATEGORY_COLUMNS,
        "synonyms": {"Gender": P.GENDER_SYNONYMS},
        "flags": {k: list(v) for k, v in P.FLAG_RULES.items()},
        "indicators": [list(x) for x in P.FEATURE_INDICATORS],
        "use_flags": True,
    }


def feature_columns(spec: dict) -> list[str]:
    """Names of the feature columns the preparation produces, in order."""
    flags = list(spec["flags"]) if spec.get("use_flags", True) else []
    return (list(spec["numeric"]) + flags
            + [fe.feature_name(c, v) for c, v in spec["indicators"]])


class _StateParams(Params):
    state = Param(Params._dummy(), "state", "JSON of the specification and fitted state",
                  typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class ChurnPreparation(Estimator, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns fill values and scaling from training rows."""

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        self._setDefault(state=json.dumps(default_spec()))
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "ChurnPreparationModel":
        spec = self._state()
        clean = fe.normalize_categories(dataset, spec["categories"], spec["synonyms"])
        fills = fe.fit_fill_values(clean, spec["numeric"], spec["categories"], exact=True)
        filled = fe.apply_fill_values(clean, fills)
        scaler = fe.fit_scaler(filled, spec["numeric"])
        state = dict(spec, fills=fills, scaler={k: list(v) for k, v in scaler.items()})
        return ChurnPreparationModel(state=json.dumps(state))


class ChurnPreparationModel(Model, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted cleaning, filling, flags, scaling and indicators."""

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self._state()
        out = fe.normalize_categories(dataset, s["categories"], s["synonyms"])
        out = fe.apply_fill_values(out, s["fills"])
        if s.get("use_flags", True):
            out = fe.add_flags(out, {k: tuple(v) for k, v in s["flags"].items()})
        out = fe.apply_scaler(out, {k: tuple(v) for k, v in s["scaler"].items()})
        levels: dict = {}
        for c, v in s["indicators"]:
            levels.setdefault(c, []).append(v)
        return out.withColumns(fe.indicator_columns(levels))

    def features(self) -> list[str]:
        return feature_columns(self._state())


def with_label(df: DataFrame, label: str = P.LABEL, positive: str = P.POSITIVE) -> DataFrame:
    """Add the numeric ``label`` column: 1.0 for the positive class, else 0.0."""
    return df.withColumn(LABEL_COL, (F.col(label) == positive).cast("double"))


def assembler(cols: Sequence[str]) -> VectorAssembler:
    """Assemble the given columns into the ``features`` vector (NULLs kept as NaN)."""
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES, handleInvalid="keep")


def fit_logistic(prepared: DataFrame, cols: Sequence[str], C: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-10):
    """L2 logistic regression minimising C * sum(log-loss) + |w|^2 / 2.

    MLlib minimises mean(log-loss) + regParam / 2 * |w|^2 with an unpenalised
    intercept, so regParam = 1 / (C * n) and no internal standardisation give
    the same minimiser.
    """
    n = prepared.count()
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_COL,
                            regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(assembler(cols).transform(prepared))


def fit_logistic_penalized_intercept(prepared: DataFrame, cols: Sequence[str], key: str,
                                     C: float = 1.0, max_iter: int = 1000, tol: float = 1e-10):
    """Logistic regression that penalises the intercept like a weight.

    The intercept becomes the weight of a bias feature. MLlib gives a constant
    column no weight, so on about half the rows (chosen by a hash of the key)
    the features and bias are negated and the label flipped; the log-loss of
    each row is unchanged, and the bias column is no longer constant. Scoring
    uses the bias at +1.
    """
    n = prepared.count()
    for salt in range(8):
        sign = F.when(F.xxhash64(F.lit(salt), F.col(key)) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        flipped = prepared.withColumn("_s", sign)
        k = flipped.agg(F.count_if(F.col("_s") > 0), F.count_if(F.col("_s") < 0)).first()
        if k[0] > 0 and k[1] > 0:
            break
    flipped = flipped.withColumns({c: F.col(c) * F.col("_s") for c in cols}).withColumns({
        BIAS: F.col("_s"),
        LABEL_COL: F.when(F.col("_s") > 0, F.col(LABEL_COL)).otherwise(1.0 - F.col(LABEL_COL))})
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_COL,
                            regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=False, maxIter=max_iter, tol=tol)
    return lr.fit(assembler([*cols, BIAS]).transform(flipped))


# Rows per partition of the forest's input. In each of the forest's passes every
# partition shuffles statistics of all the nodes being split, however few rows it
# has, so beyond FOREST_PARTITIONS partitions get fuller before there are more.
FOREST_ROWS_PER_PARTITION = 5_000
FOREST_PARTITIONS = 24
FOREST_FULL_PARTITION = 250_000
# Input of more rows than this counts as large: it is laid out so that neither the
# nodes' statistics nor the place of every row in every tree slow the passes down.
FOREST_LARGE = FOREST_ROWS_PER_PARTITION * FOREST_PARTITIONS
# Input of more rows than this is fitted by ``counted_forest``, whose passes take a
# fraction of the time; its fixed costs do not pay for smaller tables.
FOREST_COUNTED = 500_000


def forest_partitions(n_rows: int) -> int:
    """Partitions of a forest's input; they follow the row count alone."""
    spread = min(math.ceil(n_rows / FOREST_ROWS_PER_PARTITION), FOREST_PARTITIONS)
    return max(1, spread, math.ceil(n_rows / FOREST_FULL_PARTITION))


def forest_order(n_rows: int, cols: Sequence[str], order_key: str) -> list[Column]:
    """Sort order of a forest's input within its partitions; always ends with the key.

    The statistics of all nodes being split are far larger than a processor's cache.
    In large tables similar rows therefore stand together: they fall into the same
    nodes, whose statistics then stay in the cache from one row to the next.
    """
    near = [F.floor(c) for c in reversed(cols)] if n_rows > FOREST_LARGE else []
    return [*near, F.col(order_key)]


def fit_random_forest(prepared: DataFrame, cols: Sequence[str], order_key: str,
                      n_trees: int = 100, seed: int = 42, max_depth: int = 10,
                      partitions: int | None = None):
    """Random forest of ``n_trees`` trees, each split choosing among sqrt(p) features.

    Bootstrap samples depend on each row's partition and position, so the
    rows are first placed by a hash of ``order_key`` and sorted within each
    partition; refitting the same rows then gives the same forest. By default
    the partition count follows the row count alone (``forest_partitions``),
    never a session setting. Large tables are sorted by ``forest_order``, and each
    pass finds a row's nodes from the trees: a stored list of them would hold a number
    per row and tree and be written anew in every pass. The list would not change the
    forest. Tables of more than ``FOREST_COUNTED`` rows get the same kind of forest from
    ``fit_counted_forest``, which needs no placing.
    """
    n_rows = prepared.count()
    if n_rows > FOREST_COUNTED:
        return fit_counted_forest(prepared, cols, LABEL_COL, order_key, n_trees, seed, max_depth)
    if partitions is None:
        partitions = forest_partitions(n_rows)
    placed = prepared.repartition(partitions, order_key).sortWithinPartitions(
        *forest_order(n_rows, cols, order_key))
    rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_COL, numTrees=n_trees,
                                seed=seed, maxDepth=max_depth, featureSubsetStrategy="sqrt",
                                maxBins=64, maxMemoryInMB=1024, cacheNodeIds=n_rows <= FOREST_LARGE)
    return rf.fit(assembler(cols).transform(placed))


def scoring_pipeline(prep: ChurnPreparationModel, classifier, with_bias: bool = False) -> PipelineModel:
    """Preparation, assembler and classifier as one model that scores raw records."""
    cols = prep.features()
    stages: list[Transformer] = [prep]
    if with_bias:
        stages.append(SQLTransformer(statement=f"SELECT *, 1.0 AS {BIAS} FROM __THIS__"))
        cols = [*cols, BIAS]
    stages += [assembler(cols), classifier]
    return PipelineModel(stages=stages)


def fit_preparation(train: DataFrame, spec: dict | None = None) -> ChurnPreparationModel:
    """Fit the preparation (fill values, scaling) on training rows."""
    return ChurnPreparation(state=json.dumps(spec or default_spec())).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str | Column],
          threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``Churn_Prediction`` (Yes above ``threshold``) and
    ``Churn_Confidence``, the probability of Yes.

    ``keep`` is evaluated on the input rows, before preparation rewrites any
    column, and carried through the model under private names.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    names = df.select(*cols).columns
    out = df.select(*[c.alias(f"_keep{i}") for i, c in enumerate(cols)], *df.columns)
    *preparation, vectors, classifier = model.stages
    if isinstance(classifier, (RandomForestClassificationModel, CountedForestModel)):
        for stage in preparation:
            out = stage.transform(out)
        features = vectors.getInputCols()
        out = out.withColumn("_conf", probability_of(classifier.trees(), [F.col(c) for c in features])
                             if isinstance(classifier, CountedForestModel)
                             else forest_probability(df.sparkSession, classifier, features))
    else:
        out = model.transform(out).withColumn("_conf", vector_to_array("probability")[1])
    conf = F.col("_conf")
    return out.select(*[F.col(f"_keep{i}").alias(n) for i, n in enumerate(names)],
                      F.when(conf > threshold, F.lit(P.POSITIVE))
                      .otherwise(F.lit(P.NEGATIVE)).alias("Churn_Prediction"),
                      conf.alias("Churn_Confidence"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a pipeline model, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline model saved with ``save_model``."""
    return PipelineModel.load(path)


def weights_table(spark: SparkSession, names: Sequence[str], coefficients,
                  intercept: float) -> DataFrame:
    """``(feature, weight)`` rows plus one ``intercept`` row."""
    rows = [(n, float(w)) for n, w in zip(names, coefficients)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")
