"""The command-line entry runs a job and writes its result."""

import os

import pytest

from quantlake.__main__ import _job_names, main


def test_lists_jobs_taking_spark_and_a_folder():
    names = _job_names()
    assert "fact_daily_prices" in names and "daily_warehouse_run" in names
    assert "table" not in names and "lake_root" not in names


def test_writes_a_job_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_sharpe", sf0001, "--write", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_a_stopped_daily_run_fails(spark, sf0001, scratch_dir):
    from quantlake.operators.quality import QualityGateError

    with pytest.raises(QualityGateError):
        main(["daily_warehouse_run", sf0001, "--out", os.path.join(scratch_dir, "lake")])
