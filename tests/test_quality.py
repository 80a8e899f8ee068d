"""Quality checks, the report and the gate on small feeds made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake.operators import quality
from quantlake.sources.bar_feed import cast_types
from tests.bars import feed_rows, weekdays

AS_OF = dt.datetime(2020, 3, 1, 12, 0)


def _feed(spark, counts, last=dt.date(2020, 2, 28), extra=()):
    rows = []
    ts = dt.datetime(2020, 2, 28, 20, 0)
    for ticker, n in counts.items():
        days = [d for d in weekdays(400, dt.date(2019, 1, 1)) if d <= last][-n:]
        for d in days:
            rows.append((ticker, d.isoformat(), 10.0, 11.0, 9.0, 10.5, 100, "S", "f", ts, 1))
    rows.extend(extra)
    return cast_types(feed_rows(spark, rows))


def _report(df, as_of=AS_OF):
    return {r["check_name"]: r for r in quality.quality_report(df, as_of).collect()}


def test_clean_feed_passes_every_check(spark):
    df = _feed(spark, {"AAA": 25, "BBB": 20})
    report = _report(df)
    assert list(report) == list(quality.CHECK_NAMES)
    assert all(r["passed"] for r in report.values())
    assert {r["stage"] for r in report.values()} == {"raw"}
    quality.enforce_gate(quality.quality_report(df, AS_OF))
    gate = quality.gate_summary(quality.quality_report(df, AS_OF), AS_OF).first()
    assert (gate["passed"], gate["total_checks"], gate["passed_checks"]) == (True, 7, 7)


def test_gate_edges(spark):
    ts = dt.datetime(2020, 2, 28, 20, 0)
    dup = ("BBB", "2020-02-21", 10.0, 11.0, 9.0, 10.5, 100, "S", "f", ts, 2)
    df = _feed(spark, {"AAA": 19, "BBB": 20}, last=dt.date(2020, 2, 21), extra=[dup, dup])
    report = _report(df, dt.datetime(2020, 2, 28, 12, 0))
    assert not report["minimum_row_count"]["passed"]
    short = quality.short_tickers(df).collect()
    assert [(r["ticker"], r["row_count"]) for r in short] == [("AAA", 19)]
    assert quality.no_duplicates(df).first()["surplus_rows"] == 2
    assert not report["no_duplicates"]["passed"]
    # newest bar exactly 7 days before a noon as_of is stale
    assert not report["data_freshness"]["passed"]
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(quality.quality_report(df, dt.datetime(2020, 2, 28, 12, 0)))


def test_missing_column_still_reports(spark):
    df = _feed(spark, {"AAA": 25}).drop("close")
    report = _report(df)
    assert not report["schema_completeness"]["passed"]
    assert "close" in report["schema_completeness"]["message"]
    assert not report["null_values"]["passed"]
    assert not report["price_integrity"]["passed"]
    assert report["volume_positive"]["passed"]
    sc = quality.schema_completeness(spark, df).first()
    assert (sc["passed"], sc["missing"]) == (False, ["close"])


def test_nulls_breaches_and_volumes_are_counted_per_row(spark):
    ts = dt.datetime(2020, 2, 28, 20, 0)
    bad = [
        ("CCC", "2020-02-03", 10.0, 9.0, 11.0, 10.0, 100, None, "f", ts, 1),   # high < low
        ("CCC", "2020-02-04", 10.0, 11.0, 9.0, -1.0, 100, None, "f", ts, 1),   # close <= 0, < low
        ("CCC", "2020-02-05", None, 11.0, 9.0, float("nan"), 0, None, "f", ts, 1),
        ("CCC", "2020-02-06", -5.0, 11.0, -9.0, 10.0, None, None, "f", ts, 1),  # allowed
    ]
    df = _feed(spark, {"AAA": 25}, extra=bad)
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_counts(df).collect()}
    assert nulls == {"open": 1, "high": 0, "low": 0, "close": 1, "volume": 1}
    assert quality.price_integrity(df).first()["violations"] == 2
    assert quality.volume_positive(df).first()["bad_rows"] == 1
    assert quality.quality_report(df, AS_OF).where(F.col("passed")).count() == 3


def test_the_file_decides_which_columns_exist(spark, scratch_dir):
    from quantlake import jobs, schemas

    ts = dt.datetime(2020, 2, 28, 20, 0)
    feed = feed_rows(spark, [("AAA", "2020-02-28", 10.0, 11.0, 9.0, 10.5, 100, "S", "f", ts, 1)])
    for name in schemas.REQUIRED_BAR_COLUMNS:
        folder = f"{scratch_dir}/without_{name}"
        feed.drop(name).write.parquet(f"{folder}/bar_feed.parquet")
        assert jobs.schema_completeness(spark, folder).first()["missing"] == [name]
        for report in (jobs.quality_report(spark, folder), jobs.quality_report_current(spark, folder)):
            failed = {r["check_name"] for r in report.collect() if not r["passed"]}
            assert {"schema_completeness", *(c for c, needs in quality.CHECK_NEEDS.items() if name in needs)} <= failed
        assert not jobs.quality_gate(spark, folder).first()["passed"]


def test_freshness_to_the_microsecond(spark):
    df = _feed(spark, {"AAA": 20}, last=dt.date(2020, 2, 21))
    week = dt.datetime(2020, 2, 28)
    assert quality.data_freshness(df, week).first()["passed"]
    assert not quality.data_freshness(df, week + dt.timedelta(microseconds=1)).first()["passed"]
