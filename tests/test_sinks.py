"""Audit sinks round-trip every value. Text values are made up for the test."""

import datetime as dt
import json
import os

from quantlake import schemas
from tests.bars import feed_rows
from quantlake.sources.bar_feed import cast_types


def _raw(spark):
    ts = dt.datetime(2021, 3, 4, 5, 6, 7, 891011)
    rows = [
        ("AAA1X", "2021-01-04", 1.25, 2.5, 1.0, 2.0, 10, "Tech, \"Hard\"", "feed", ts, 7),
        ("ÄÖÜ1X", "2021-01-05", None, 2.5, 1.0, float("nan"), None, None, "feed", ts, 8),
        ("NL1X", "2021-01-06", 1.0, 1.0, 1.0, 1.0, 1, "two\nlines\r\n\\n and \\\\ end\\", "feed", ts, 9),
        ("  SP1X ", "2021-01-05", 0.1 + 0.2, 1e-7, 123456.7891, 3.0, -5, "", "feed", ts, None),
    ]
    return cast_types(feed_rows(spark, rows))


def test_staging_and_extract_take_the_listed_sector(spark, scratch_dir):
    """Worked out by hand: two bars, 10 then 11, of a ticker whose metadata names another sector."""
    from quantlake import jobs

    ts = dt.datetime(2021, 3, 4)
    rows = [("AAA1X", f"2021-01-0{d}", c, c, c, c, 100, "delivered", "feed", ts, 1) for d, c in ((4, 10.0), (5, 11.0))]
    feed_rows(spark, rows).write.parquet(f"{scratch_dir}/bar_feed.parquet")
    spark.createDataFrame([("AAA1X", None, "Listed", None)], schemas.TICKER_META).write.parquet(
        f"{scratch_dir}/ticker_meta.parquet")
    out = f"{scratch_dir}/out"
    assert {r["sector"] for r in jobs.daily_extract(spark, scratch_dir).collect()} == {"Listed"}
    staged = jobs.staging_features(spark, scratch_dir, out).orderBy("date").collect()
    assert [(r["close"], r["sector"], r["dollar_volume"], r["is_up_day"]) for r in staged] == [
        (10.0, "Listed", 1000.0, 0), (11.0, "Listed", 1100.0, 0)]
    assert staged[0]["daily_return"] is None and abs(staged[1]["daily_return"] - 0.1) < 1e-12
    assert sorted(map(tuple, jobs.staging_csv_sink(spark, scratch_dir, out).collect())) == sorted(map(tuple, staged))
