"""Plan checks: no Python UDFs, no window over row-level data in one task,
pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ebbtide.plans import feed_reports, features, history, model_reports, training_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def window_partitions(plan: str) -> list[str]:
    """The partition spec of every Window node in a formatted plan."""
    specs = []
    for block in plan.split("\n\n"):
        if re.search(r"^\(\d+\) Window\b", block, re.M):
            m = re.search(r"Arguments: \[.*\], \[(.*?)\], \[", block)
            specs.append(m.group(1) if m else "")
    return specs


ROW_LEVEL_JOBS = [
    (training_reports.describe_numeric, "describe_numeric"),
    (training_reports.imputation_medians, "imputation_medians"),
    (model_reports.roc_curve, "roc_curve"),
    (model_reports.roc_auc, "roc_auc"),
    (model_reports.top_decile_lift, "top_decile_lift"),
    (features.stratified_split, "stratified_split"),
    (feed_reports.feed_disagreements, "feed_disagreements"),
    (history.customer_master_history, "customer_master_history"),
    (features.standard_scale, "standard_scale"),
    (training_reports.density_curves, "density_curves"),
]


@pytest.mark.parametrize("job,name", ROW_LEVEL_JOBS, ids=[n for _, n in ROW_LEVEL_JOBS])
def test_no_python_and_every_window_is_partitioned(spark, small_dir, job, name):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    for spec in window_partitions(plan):
        assert spec.strip(), f"{name} has a window without partitioning"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(feed_reports.weekly_feed_volume(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<CustomerID:string,extracted_at:timestamp,updated_at:timestamp>" in schemas
    assert all("ChurnReason" not in s for s in schemas)


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(training_reports.churn_rate_by_segment(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(Churn\)", plan)


def test_per_key_pick_combines_before_the_shuffle(spark, small_dir):
    plan = plan_of(feed_reports.feed_disagreements(spark, small_dir))
    # A partial aggregation runs before each exchange on the key.
    assert "Partial" in plan or "partial_max" in plan
