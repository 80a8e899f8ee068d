"""The structured bar feed: typed reading and the merge of deliveries.

A (ticker, date) bar can be delivered many times: full re-sends, corrections
days later, backfills a year later, and intraday extracts of a benchmark
symbol that re-deliver a growing bar many times a day. The current version of
a bar is its latest delivery: greatest ``ingested_at``, then greatest
``extract_id``. Rows equal in (extract_id, ticker, date) are identical copies,
so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions import nan_to_null

_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "sector", "source")
#: What the row gate and the features read.
PRICE_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def read_bar_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered bars with the declared feed schema (no inference)."""
    return spark.read.schema(schemas.BAR_FEED).parquet(path)


def read_stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """Delivered bars with the columns that the file really has, for checks of its schema."""
    return spark.read.parquet(path)


def parse_bar_date(c) -> "F.Column":
    """DATE of a ``YYYY-MM-DD`` text; NULL for any other text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def cast_types(feed: DataFrame) -> DataFrame:
    """Type raw bars: DATE dates, NaN-free double prices, 64-bit volume.

    One row per input row; nothing is dropped and text passes through exactly.
    """
    cols = set(feed.columns)
    out = []
    for field in schemas.RAW_BARS.fields:
        name = field.name
        if name not in cols:
            continue
        c = F.col(name)
        if name == "date":
            c = parse_bar_date(c) if dict(feed.dtypes)[name] == "string" else c.cast("date")
        elif name in schemas.PRICE_COLUMNS:
            c = nan_to_null(c.cast("double"))
        elif name == "volume":
            c = c.cast("bigint")
        out.append(c.alias(name))
    extra = [F.col(c) for c in feed.columns if c not in schemas.RAW_BARS.fieldNames()]
    return feed.select(*out, *extra)


def current_bars(bars: DataFrame, value_columns=_VALUE_COLUMNS, per: tuple[str, ...] = ()) -> DataFrame:
    """The latest delivery of each (ticker, date), for each value of the columns ``per``.

    An aggregate on the bar key: Spark combines deliveries map-side before
    the shuffle, so a key re-delivered thousands of times (the intraday
    benchmark bars) reaches the reducer as one row per map task. The ordering
    struct puts ``ingested_at`` and ``extract_id`` first, so ``max`` picks the
    newest delivery and the remaining fields ride along.

    ``value_columns`` names the fields carried along. Spark cannot prune fields
    of an aggregated struct, so a caller that needs fewer of them (the
    features need only prices and volume) passes them here and the scan reads
    only those columns.
    """
    values = [c for c in value_columns if c in bars.columns]
    latest = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("extract_id"),
            *[F.col(c) for c in values],
        )
    ).alias("_latest")
    return bars.groupBy(*per, "ticker", "date").agg(latest).select(
        *per,
        "ticker",
        "date",
        *[F.col(f"_latest.{c}").alias(c) for c in values],
        F.col("_latest.ingested_at").alias("ingested_at"),
        F.col("_latest.extract_id").alias("extract_id"),
    )


def ticker_series(bars: DataFrame, value_columns=_VALUE_COLUMNS) -> DataFrame:
    """:func:`current_bars` with each ticker's bars in one partition, ready for the features.

    The deliveries are shuffled by ticker alone. That serves the merge as well as every
    window over a ticker's bars, so the bars move once instead of twice.

    The number of partitions is given, as Spark would otherwise join small ones by their
    compressed size. The features sort and buffer their bars in memory, where they take several
    times as much, and joined partitions made them spill.
    """
    partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return current_bars(bars.repartition(partitions, "ticker"), value_columns)


def load_current_bars(spark: SparkSession, bar_feed_path: str) -> DataFrame:
    """Read, type and merge the feed in one lazy plan."""
    return current_bars(cast_types(read_bar_feed(spark, bar_feed_path)))
