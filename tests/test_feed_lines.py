"""Parsing text extract lines. All lines here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from quantlake import schemas

HEADER = "ticker,date,open,high,low,close,volume,sector,source"


def _lines(spark, file_name, bodies):
    ts = dt.datetime(2021, 5, 1, 9, 30)
    rows = [(i, file_name, i, b, ts) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_parse_laws_on_the_tables(spark, odd_dir):
    from quantlake import jobs

    c = jobs._classified(spark, odd_dir)
    total = jobs.read_feed_lines(spark, odd_dir).count()
    counts = {r["kind"]: r["count"] for r in c.groupBy("kind").count().collect()}
    assert sum(counts.values()) == total
    assert c.where((F.col("kind") == "parsed") & F.col("date").isNull()).count() == 0
