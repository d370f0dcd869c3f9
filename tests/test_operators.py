"""Small edge cases of the operators, on rows built here.

The customer keys and values below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ebbtide import presets as P
from ebbtide.functions.text import decimal_from_text, whole_number_from_text
from ebbtide.operators import evaluate as ev
from ebbtide.operators import features as fe
from ebbtide.operators import profile
from ebbtide.operators import validate as V
from ebbtide.operators.dedupe import dedupe_by_priority, dedupe_keep_first, pick_per_key
from ebbtide.plans.features import clean_categories
from ebbtide.plans.merge import merge_feeds
from ebbtide.plans.publish import attach_predictions


def test_lower_median_is_an_observed_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    got = profile.lower_medians(df, ["x"]).first()["median"]
    assert got == 2.0


def test_mode_ignores_null_and_takes_smallest_on_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), (None,)], "g string")
    row = profile.column_modes(df, ["g"]).first()
    assert (row["mode"], row["n"]) == ("a", 1)


def test_all_null_column_has_no_mode_and_no_median(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "g string, x double")
    assert profile.column_modes(df, ["g"]).first()["mode"] is None
    assert profile.lower_medians(df, ["x"]).first()["median"] is None


def test_distinct_values_counts_and_surplus(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), (None,)], "g string")
    assert profile.distinct_values(df, ["g"]).count() == 3
    assert profile.distinct_counts(df, ["g"]).first()["n_distinct"] == 2
    counts = {r["value"]: r["n"] for r in profile.value_counts(df, ["g"]).collect()}
    assert counts == {"b": 2, "a": 1}
    assert profile.duplicate_surplus(df).first()["surplus"] == 2


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = profile.describe_numeric(df, ["x"]).first()
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 2.5, 3.25))


def test_histogram_edges_match_numpy(spark):
    df = spark.createDataFrame([(i / 10,) for i in range(11)], "x double")
    got = [r["n"] for r in profile.histogram(df, ["x"], 5).orderBy("bin").collect()]
    assert got == [2, 2, 3, 1, 3]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(const, ["x"], 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [0, 0, 2, 0, 0]
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["column_a"], r["column_b"]): r["correlation"]
           for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    mean, std = fe.fit_scaler(df, ["x"])["x"]
    assert mean == 2.5 and std == pytest.approx(1.118034, abs=1e-6)
    one = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [r["x"] for r in fe.standard_scale(one, ["x"]).collect()] == [0.0, 0.0]


def test_dummy_encoding_drops_first_level_and_null_gives_zero(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id int, g string")
    levels = fe.drop_first(fe.fit_levels(df, ["g"]))
    got = {(r["id"], r["feature"]): r["value"] for r in fe.encode_long(df, ["id"], levels).collect()}
    assert got == {(1, "g_b"): 1, (2, "g_b"): 0, (3, "g_b"): 0}


def test_unseen_level_gives_all_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",)], "g string")
    other = spark.createDataFrame([(1, "c")], "id int, g string")
    got = fe.encode_long(other, ["id"], fe.fit_levels(train, ["g"])).collect()
    assert sorted((r["feature"], r["value"]) for r in got) == [("g_a", 0), ("g_b", 0)]


def test_outlier_filter_is_sequential(spark):
    rows = [(0.0, 0.0)] * 9 + [(1.0, 1.0)] * 9 + [(1000.0, 1000.0), (0.0, 50.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert fe.trim_outliers(df, ["a", "b"]).count() == 18


def test_flags_and_nan(spark):
    df = spark.createDataFrame([(59,), (60,), (None,)], "Age int")
    got = [r["f"] for r in fe.add_flags(df, {"f": ("Age", 60)}).collect()]
    assert got == [0, 1, 0]


def test_category_cleaning_keeps_tabs_and_unknown_values(spark):
    # Made-up spellings, including a tab and a no-break space.
    df = spark.createDataFrame([(" M ",), ("FEMALE",), ("x",), (None,), ("male\t",), ("f\xa0",)],
                               "Gender string")
    df = df.withColumns({"ContractType": F.lit(None).cast("string"),
                         "PaymentMethod": F.lit(None).cast("string")})
    got = [r["Gender"] for r in clean_categories(df).collect()]
    assert got == ["male", "female", "x", None, "male\t", "f\xa0"]
    again = [r["Gender"] for r in clean_categories(clean_categories(df)).collect()]
    assert again == got


def test_text_numbers(spark):
    df = spark.createDataFrame([(" 45 ",), ("45.0",), ("NA",), ("",), (" ",), ("$12.50",),
                                ("4150.4439999999995",), ("-1",), ("99999999999",), (None,)],
                               "t string")
    got = df.select(whole_number_from_text("t").alias("i"), decimal_from_text("t").alias("d")).collect()
    assert [r["i"] for r in got] == [45, 45, None, None, None, None, None, -1, None, None]
    assert [r["d"] for r in got][:7] == [45.0, 45.0, None, None, None, None, 4150.4439999999995]


def test_range_check_lets_null_and_nan_pass(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (120.0,), (121.0,), (None,), (float("nan"),)],
                               "Age double")
    bad = df.where(V.out_of_range(F.col("Age"), 0, 120)).collect()
    assert sorted(r["Age"] for r in bad) == [-1.0, 121.0]


def test_allowed_values_count_null_as_unexpected(spark):
    df = spark.createDataFrame([("M",), ("m",), (None,)], "Gender string")
    assert df.where(V.unexpected(F.col("Gender"), ["M", "F"])).count() == 2


def test_validation_report_samples_are_small_and_sorted(spark):
    rows = [(f"K{i:04d}", 200 + i, "x" + str(i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "CustomerID string, Age int, Gender string")
    out = {(r["check"], r["column"]): r for r in V.validation_report(
        df, ["CustomerID", "Age", "Gender", "Tenure"], ["Age", "Tenure"],
        {"Age": (0, 120)}, {"Gender": ["M", "F"]}).collect()}
    assert out[("range", "Age")]["n_bad"] == 50
    assert out[("range", "Age")]["sample"] == ["200", "201", "202", "203", "204"]
    assert out[("allowed_values", "Gender")]["sample"] == ["x0", "x1", "x2", "x3", "x4"]
    assert out[("columns", "Tenure")]["n_bad"] == 1
    assert out[("numeric_type", "Tenure")]["n_bad"] == 1
    assert out[("duplicate_rows", "*")]["passed"]


def test_contract_violations_one_of_each(spark):
    df = spark.createDataFrame([(None,), ("ABCDEFGHIJK",), ("AB-1",), ("AB-1",)], "CustomerID string")
    got = {(r["constraint"], r["column"]): r["n_violations"] for r in V.contract_violations(
        df, not_null=["CustomerID"], max_lengths={"CustomerID": 10}, primary_key="CustomerID").collect()}
    assert got == {("not_null", "CustomerID"): 1, ("max_length", "CustomerID"): 1,
                   ("primary_key", "CustomerID"): 1}


SCORES = [(1, 0.9), (0, 0.7), (1, 0.7), (1, 0.4), (0, 0.2), (0, 0.1)]


def _scores(spark):
    return spark.createDataFrame([("g", "Yes" if y else "No", s) for y, s in SCORES],
                                 "g string, actual string, score double")


def test_roc_points_and_area(spark):
    df = _scores(spark)
    pts = [(r["tp"], r["fp"]) for r in ev.roc_curve(df, ["g"], "actual", "score").orderBy("point").collect()]
    assert pts == [(0, 0), (1, 0), (2, 1), (3, 1), (3, 2), (3, 3)]
    assert ev.roc_auc(df, ["g"], "actual", "score").first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)


def test_metrics_at_half(spark):
    m = ev.classification_metrics(_scores(spark), ["g"], "actual", "score").first()
    for k in ("accuracy", "precision", "recall", "f1"):
        assert m[k] == pytest.approx(2 / 3)
    cells = {(r["actual"], r["predicted"]): r["n"]
             for r in ev.confusion_counts(_scores(spark), ["g"], "actual", "score").collect()}
    assert cells == {("Yes", "Yes"): 2, ("No", "Yes"): 1, ("Yes", "No"): 1, ("No", "No"): 2}


def test_metrics_without_positive_predictions_are_zero(spark):
    df = spark.createDataFrame([("g", "Yes", 0.1), ("g", "No", 0.2)], "g string, actual string, score double")
    m = ev.classification_metrics(df, ["g"], "actual", "score").first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_single_class_has_no_area(spark):
    df = spark.createDataFrame([("g", "No", 0.1), ("g", "No", 0.2)], "g string, actual string, score double")
    assert ev.roc_auc(df, ["g"], "actual", "score").first()["roc_auc"] is None


def test_pr_curve_starts_at_precision_one(spark):
    rows = ev.precision_recall_curve(_scores(spark), ["g"], "actual", "score").orderBy("point").collect()
    assert (rows[0]["precision"], rows[0]["recall"]) == (1.0, 0.0)
    assert rows[1]["precision"] == 1.0 and rows[-1]["recall"] == 1.0


def test_select_best_prefers_earlier_candidate_on_tie(spark):
    m = spark.createDataFrame([("r", "random_forest", 0.5), ("r", "logistic_regression", 0.5)],
                              "run_id string, model_name string, recall double")
    best = ev.select_best(m, ["run_id"], "model_name", "recall", P.CANDIDATE_MODELS).first()
    assert best["model_name"] == "logistic_regression"


def test_lift_counts_ties_in_the_top_set(spark):
    rows = [("g", "Yes", 0.9), ("g", "No", 0.9)] + [("g", "No", 0.1)] * 8
    df = spark.createDataFrame(rows, "g string, actual string, score double")
    r = ev.top_share_lift(df, ["g"], "actual", "score", 0.1).first()
    assert (r["n_top"], r["positives_top"]) == (2, 1)
    assert r["lift"] == pytest.approx((1 / 2) / (1 / 10))


def test_class_balance(spark):
    df = spark.createDataFrame([("Yes",)] * 4 + [("No",)] * 6 + [(None,)], "Churn string")
    rows = {r["Churn"]: r for r in profile.class_balance(df, "Churn").collect()}
    assert rows["Yes"]["pct"] == 40.0 and not rows["Yes"]["imbalanced"]


def test_split_sizes(spark):
    df = spark.createDataFrame([(i, "No" if i < 12 else "Yes") for i in range(20)],
                               "source_line long, Churn string")
    out = fe.stratified_split(df, "Churn", "source_line", 0.25, 42, "No")
    test = {r["Churn"]: r["n"] for r in out.where("is_test").groupBy("Churn").count()
            .withColumnRenamed("count", "n").collect()}
    assert test == {"No": 3, "Yes": 2}
    again = out.repartition(5).where("is_test").select("source_line").collect()
    assert sorted(r[0] for r in again) == sorted(
        r[0] for r in out.where("is_test").select("source_line").collect())


def test_largest_remainder_ties_go_to_first_class():
    assert fe.split_quotas({"No": 1, "Yes": 1}, 0.25, "No") == {"No": 0, "Yes": 1}
    assert sum(fe.split_quotas({"No": 7, "Yes": 6}, 0.25, "No").values()) == math.ceil(0.25 * 13)


def test_priority_pick_takes_whole_row(spark):
    a = spark.createDataFrame([("AB-1", None, "2026-01-02")], "k string, Age int, t string")
    b = spark.createDataFrame([("AB-1", 40, "2026-01-09")], "k string, Age int, t string")
    both = a.withColumn("source", F.lit("feed_a")).unionByName(b.withColumn("source", F.lit("feed_b")))
    r = dedupe_by_priority(both, "k", "source", ["feed_a", "feed_b"], [F.col("t")]).first()
    assert (r["source"], r["Age"]) == ("feed_a", None)


def test_keep_first_and_hot_key(spark):
    # One key holding most rows must still give one row, the first line.
    rows = [(i, "HOT", i % 3) for i in range(1000)] + [(5000, "COLD", 1)]
    df = spark.createDataFrame(rows, "line long, k string, v int").repartition(7)
    out = {r["k"]: r["line"] for r in dedupe_keep_first(df, "k", "line").collect()}
    assert out == {"HOT": 0, "COLD": 5000}


def test_pick_nulls_lose_a_largest_pick(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 3, 2)], "k string, t int, v int")
    assert pick_per_key(df, ["k"], [F.col("t")]).first()["v"] == 2


def test_merge_is_exact_text_and_latest_update(spark):
    cols = "CustomerID string, Age int, Gender string, Tenure int, MonthlyCharges double, " \
           "TotalCharges double, ContractType string, PaymentMethod string, " \
           "extracted_at timestamp, updated_at timestamp"
    a = spark.createDataFrame([], cols)
    b = spark.sql("""SELECT * FROM VALUES
        ('AB-1', 30, 'M', 1, 1.0, 1.0, 'x', 'y', TIMESTAMP'2026-01-05', TIMESTAMP'2026-01-01'),
        ('AB-1', 31, 'M', 2, 1.0, 1.0, 'x', 'y', TIMESTAMP'2026-01-12', NULL),
        ('ab-1', 32, 'M', 3, 1.0, 1.0, 'x', 'y', TIMESTAMP'2026-01-12', TIMESTAMP'2026-01-10')
        AS t(CustomerID, Age, Gender, Tenure, MonthlyCharges, TotalCharges, ContractType,
             PaymentMethod, extracted_at, updated_at)""")
    out = {r["CustomerID"]: r["Age"] for r in merge_feeds(a, b).collect()}
    assert out == {"AB-1": 30, "ab-1": 32}


def test_publish_keeps_unmatched_and_repeats_keys(spark):
    batch = spark.createDataFrame(
        [(k, None, None, None, None, None, None, None, "feed_a") for k in ("AB-1", "AB-2", "AB-3")],
        "CustomerID string, Age int, Gender string, Tenure int, MonthlyCharges double, "
        "TotalCharges double, ContractType string, PaymentMethod string, source string")
    preds = spark.createDataFrame([("AB-1", "Yes", 0.9), ("AB-2", "No", 0.1), ("AB-2", "No", 0.2),
                                   ("ZZ-9", "No", 0.3)],
                                  "CustomerID string, Churn_Prediction string, Churn_Confidence double")
    out = attach_predictions(batch, preds).collect()
    assert len(out) == 4
    assert [r["Churn"] for r in out if r["CustomerID"] == "AB-3"] == [None]


def test_single_checks_and_duplicate_keys(spark):
    df = spark.createDataFrame([("AB-1", 5), ("AB-1", 6), ("AB-2", 200), ("AB-3", None)],
                               "CustomerID string, Age int")
    assert V.check_columns(df, ["CustomerID", "Gender"]).where("n_bad = 1").first()["column"] == "Gender"
    nulls = {r["column"]: r["n_bad"] for r in V.check_nulls(df).collect()}
    assert nulls == {"CustomerID": 0, "Age": 1}
    assert V.check_duplicate_rows(df).first()["n_bad"] == 0
    assert V.check_numeric_types(df, ["Age", "CustomerID"]).where("n_bad = 1").count() == 1
    r = V.check_ranges(df, {"Age": (0, 120)}).first()
    assert (r["n_bad"], r["sample"]) == (1, ["200"])
    keys = V.check_duplicate_keys(df, "CustomerID").first()
    assert (keys["n_bad"], keys["sample"], keys["passed"]) == (1, ["AB-1"], False)


def test_column_operators(spark):
    from ebbtide.operators import columns as C

    df = spark.createDataFrame([("1", 2.5, "x")], "`Customer ID` string, `Monthly Charge` double, g string")
    assert C.sanitize_names(df).columns == ["Customer_ID", "Monthly_Charge", "g"]
    with pytest.raises(ValueError):
        C.sanitize_names(df.withColumn("Customer_ID", F.lit(1)))
    assert C.columns_of_kind(df, "numeric") == ["Monthly Charge"]
    assert C.columns_of_kind(df, "string", exclude=["g"]) == ["Customer ID"]
    cast = C.cast_columns(df, {"Customer ID": "int", "g": "int"}, lenient=True).first()
    assert (cast["Customer ID"], cast["g"]) == (1, None)
    assert C.rename_columns(df, {"g": "h"}).columns[-1] == "h"
    assert C.row_count(df).first()["row_count"] == 1
    m = C.column_moments(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"]).first()
    assert (m["mean"], m["std"]) == (2.0, pytest.approx(2 ** 0.5))
    ordered = C.head(spark.range(100).withColumnRenamed("id", "v"), 3, [F.col("v").desc()])
    assert [r["v"] for r in ordered.collect()] == [99, 98, 97]


def test_publish_with_a_hot_prediction_key_equals_a_left_join(spark):
    from collections import Counter

    keys = [f"K{i:03d}" for i in range(40)]
    batch_rows = [(k, None, None, None, None, None, None, None, "feed_a") for k in keys]
    # Made-up predictions: one key holds most of them, a few keys have none.
    preds_rows = [("K000", "Yes", i / 400) for i in range(300)]
    preds_rows += [(k, "No", 0.1) for k in keys[1:30]] + [("ZZZ", "No", 0.2)]
    batch = spark.createDataFrame(
        batch_rows, "CustomerID string, Age int, Gender string, Tenure int, MonthlyCharges double, "
        "TotalCharges double, ContractType string, PaymentMethod string, source string").repartition(4)
    preds = spark.createDataFrame(
        preds_rows, "CustomerID string, Churn_Prediction string, Churn_Confidence double").repartition(4)
    got = Counter((r["CustomerID"], r["Churn"], r["Churn_Probability"])
                  for r in attach_predictions(batch, preds).collect())
    want = Counter()
    for k in keys:
        matches = [(p, c) for kk, p, c in preds_rows if kk == k]
        for p, c in matches or [(None, None)]:
            want[(k, p, c)] += 1
    assert got == want


def test_number_text_with_a_final_newline_is_no_number(spark):
    df = spark.createDataFrame([("45\n",), ("45",), ("4.5\n",)], "t string")
    got = [tuple(r) for r in df.select(whole_number_from_text("t"), decimal_from_text("t")).collect()]
    assert got == [(None, None), (45, 45.0), (None, None)]


def test_levels_that_differ_only_in_spaces_are_features_of_their_own(spark):
    df = spark.createDataFrame([(1, "b c"), (2, "b_c"), (3, None)], "id int, g string")
    got = fe.encode_long(df, ["id"], fe.fit_levels(df, ["g"])).collect()
    assert sorted((r["id"], r["feature"], r["value"]) for r in got) == [
        (1, "g_b c", 1), (1, "g_b_c", 0), (2, "g_b c", 0), (2, "g_b_c", 1), (3, "g_b c", 0), (3, "g_b_c", 0)]


def test_many_levels_are_encoded(spark):
    df = spark.range(1500).selectExpr("id", "concat('level ', id) as g")
    levels = fe.fit_levels(df, ["g"])
    got = fe.encode_long(df, ["id"], levels)
    assert got.count() == 1500 * 1500 and got.where("value = 1").count() == 1500


def test_a_hundred_thousand_levels_are_joined_not_collected(spark):
    df = spark.range(100_000).selectExpr("id", "concat('level ', id) as g")
    levels = fe.drop_first(fe.fit_levels(df, ["g"]))
    got = fe.encode_long(df.where("id in (0, 7, 99999)"), ["id"], levels)
    assert got.count() == 3 * 99_999
    assert sorted(r["feature"] for r in got.where("value = 1").collect()) == ["g_level 7", "g_level 99999"]
