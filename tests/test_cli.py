"""The command-line entry runs a job by name."""

from __future__ import annotations

import contextlib
import io

from ebbtide.__main__ import find_job, main


def test_finds_jobs_by_name():
    assert find_job("merge_customer_batch").__name__ == "merge_customer_batch"
    assert find_job("no_such_job") is None


def test_runs_a_job_and_writes_its_result(spark, small_dir):
    from ebbtide.session import fresh_work_dir

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["top_keys_by_rows", small_dir, "--show", "2"]) == 0
    assert "customer_id" in buf.getvalue()
    out = fresh_work_dir(spark, "cli") + "/out"
    assert main(["churn_rate_by_tenure_band", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
