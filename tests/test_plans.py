"""Plan shape: pushed-down scans, two exchanges for the features, no Python."""

import os

from quantlake.operators.features import add_features
from quantlake.operators.gate import gated_bars
from quantlake.sources.bar_feed import load_current_bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shuffles_twice_and_stays_in_the_jvm(spark, sf0001):
    path = os.path.join(sf0001, "bar_feed.parquet")
    plan = _plan(add_features(gated_bars(load_current_bars(spark, path))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 4
    assert "hashpartitioning(ticker" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_projection_prunes_the_scan(spark, sf0001):
    from quantlake import jobs

    plan = _plan(jobs.extract_summary(spark, sf0001))
    assert "ReadSchema: struct<ticker:string>" in plan


def test_features_of_the_feed_shuffle_the_bars_once(spark, sf0001):
    from quantlake import jobs

    assert _plan(jobs.features(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_features_are_computed_in_all_shuffle_partitions(spark, sf0001):
    """Joined into fewer, larger partitions, the bars would not fit in a task's memory on large feeds."""
    from quantlake import jobs

    assert jobs.features(spark, sf0001).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_features_are_not_sorted_once_they_are_computed(spark, sf0001):
    from quantlake import jobs

    # The plan is printed from its end: the last sort moves the bars, before any rolling value exists.
    last_sort = _plan(jobs.features(spark, sf0001)).split("Sort [")[0]
    assert "stddev_samp" in last_sort and "sma_10" in last_sort


def test_signals_over_stored_features_shuffle_a_row_per_ticker(spark, sf0001):
    from quantlake import jobs
    from quantlake.operators.signals import signal_table
    from quantlake.session import materialize

    plan = _plan(signal_table(materialize(jobs.features(spark, sf0001))))
    assert "Window" not in plan and "partial_max_by" in plan.split("Exchange hashpartitioning")[1]
