"""Small bar series built by the tests (invented prices, not market data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from quantlake import schemas


def weekdays(n: int, start: dt.date = dt.date(2020, 1, 6)) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars(spark: SparkSession, series: dict[str, list[float]], volume: int = 1000,
         volumes: dict[str, list[int]] | None = None):
    """Gated-bar rows: open = high = low = close unless stated."""
    rows = []
    ts = dt.datetime(2021, 1, 1, 12, 0)
    for ticker, closes in series.items():
        vols = (volumes or {}).get(ticker) or [volume] * len(closes)
        for i, (d, c) in enumerate(zip(weekdays(len(closes)), closes)):
            rows.append((ticker, d, c, c, c, c, vols[i], "test", ts, 1))
    schema = "ticker string, date date, open double, high double, low double, close double, " \
             "volume bigint, source string, ingested_at timestamp, extract_id bigint"
    return spark.createDataFrame(rows, schema)


def feed_rows(spark: SparkSession, rows: list[tuple]):
    """Rows in the delivered-feed schema."""
    return spark.createDataFrame(rows, schemas.BAR_FEED)
