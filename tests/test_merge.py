"""Laws of the delivery merge."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quantlake.sources.bar_feed import cast_types, current_bars, read_bar_feed
from tests.bars import feed_rows


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_and_repeats_do_not_matter(spark, sf0001):
    feed = read_bar_feed(spark, os.path.join(sf0001, "bar_feed.parquet"))
    base = current_bars(cast_types(feed))
    shuffled = feed.unionByName(feed.sample(fraction=0.3, seed=7)).orderBy(F.rand(3)).repartition(5)
    assert _same(current_bars(cast_types(shuffled)), base)


def test_merging_in_batches_equals_merging_all(spark, sf0001):
    feed = cast_types(read_bar_feed(spark, os.path.join(sf0001, "bar_feed.parquet")))
    part = F.pmod(F.hash("extract_id"), F.lit(3))
    merged = current_bars(feed.where(part == 2))
    for i in (0, 1):
        merged = current_bars(merged.unionByName(feed.where(part == i).select(*merged.columns)))
    assert _same(merged, current_bars(feed).select(*merged.columns))


def test_newest_delivery_wins_and_ties_go_to_the_greater_extract(spark):
    # deliveries made up for the test
    early, late = dt.datetime(2021, 1, 5, 2), dt.datetime(2021, 1, 9, 2)
    rows = [
        ("AAA1X", "2021-01-04", 1.0, 2.0, 0.5, 1.5, 10, "S", "feed_north", early, 1),
        ("AAA1X", "2021-01-04", 1.1, 2.1, 0.6, float("nan"), 11, "S", "correction", late, 2),
        ("AAA1X", "2021-01-04", 1.2, 2.2, 0.7, 1.7, 12, "S", "correction", late, 3),
        ("AAA1X", "2021-01-05", 1.0, 2.0, 0.5, 1.5, 10, "S", "backfill", late, 4),
        ("AAA1X", "2021-01-05", 9.0, 9.0, 9.0, 9.0, 90, "S", "feed_north", early, 5),
        ("AAA1X", "2021-01-06", 1.0, 2.0, 0.5, float("nan"), 10, None, "feed_north", early, 6),
    ]
    got = {r["date"].isoformat(): r for r in current_bars(cast_types(feed_rows(spark, rows))).collect()}
    assert got["2021-01-04"]["extract_id"] == 3 and got["2021-01-04"]["close"] == 1.7
    assert got["2021-01-05"]["extract_id"] == 4
    assert got["2021-01-06"]["close"] is None and got["2021-01-06"]["sector"] is None
