"""Streamed indicators equal those of the batch features after every part of the feed. Prices come from the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from quantlake.operators.features import add_features
from quantlake.operators.gate import gated_bars
from quantlake.sources.bar_feed import cast_types, current_bars
from quantlake.streaming.indicators import read_indicators, start_indicators

COLUMNS = ["ticker", "date", "close", "ema_12", "ema_26", "rsi_14", "rsi_signal"]


def same(spark, table, feed):
    want = {r[:2]: r for r in map(tuple, add_features(gated_bars(current_bars(cast_types(feed)))).select(COLUMNS).collect())}
    rows = read_indicators(spark, table).select(COLUMNS).collect()
    assert len(rows) == len(want)
    for r in map(tuple, rows):
        expected = want[r[:2]]
        assert r[2] == expected[2] and r[3:5] == pytest.approx(expected[3:5], rel=1e-12)
        assert (r[5] is None) == (expected[5] is None)
        assert r[5] is None or (r[5] == pytest.approx(expected[5], abs=0.011) and (r[5] != expected[5] or r[6] == expected[6]))


@pytest.mark.parametrize("newest_first", [False, True])
def test_equals_the_batch_result_after_every_restart(spark, sf0001, scratch_dir, newest_first):
    feed = spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet"))
    bounds = [r[0] for r in feed.selectExpr("explode(percentile(extract_id, array(0.5, 0.7, 0.9)))").collect()]
    part = sum((F.col("extract_id") > b).cast("int") for b in bounds)
    source, table = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "table")
    read = []
    for i in (3, 1, 2, 0) if newest_first else (0, 1, 2, 3):
        # Each part comes twice: repeated deliveries change nothing.
        for _ in range(2):
            feed.where(part == i).coalesce(1).write.mode("append").parquet(source)
        read.append(i)
        start_indicators(spark, source, table, os.path.join(scratch_dir, "progress"),
                         max_files_per_trigger=1, snapshot_every=3).awaitTermination()
        same(spark, table, feed.where(part.isin(read)))
    assert len(os.listdir(os.path.join(table, "snapshots", "published"))) >= 2
