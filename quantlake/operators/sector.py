"""Ticker metadata: sector lookup, the ticker dimension, the sector summary.

Metadata is matched on the exact ticker text (case and white space matter)
and taken as stored. Missing metadata falls back to defaults: sector and
exchange 'Unknown', company name the ticker itself.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import by_ticker, round_to, running, safe_div
from quantlake.operators.gate import rejection_reason

UNKNOWN = "Unknown"


def sector_lookup(bars: DataFrame, meta: DataFrame) -> DataFrame:
    """Add ``sector`` from the metadata (replacing any delivered sector)."""
    lookup = meta.select("ticker", F.col("sector").alias("_meta_sector"))
    base = bars.drop("sector") if "sector" in bars.columns else bars
    return base.join(lookup, "ticker", "left").withColumn(
        "sector", F.coalesce(F.col("_meta_sector"), F.lit(UNKNOWN))
    ).drop("_meta_sector")


def dim_tickers(bars: DataFrame, meta: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ticker (and ``per``) of ``bars`` with name, sector and exchange."""
    tickers = bars.select(*per, "ticker").distinct()
    joined = tickers.join(meta.select("ticker", "company_name", "sector", "exchange"),
                         "ticker", "left")
    return joined.select(
        *per,
        "ticker",
        F.coalesce(F.col("company_name"), F.col("ticker")).alias("company_name"),
        F.coalesce(F.col("sector"), F.lit(UNKNOWN)).alias("sector"),
        F.coalesce(F.col("exchange"), F.lit(UNKNOWN)).alias("exchange"),
    )


def sector_summary(features: DataFrame, meta: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Per sector (and ``per``): tickers, mean return and volatility in percent, traded value.

    Means weigh every ticker-day the same. Each ticker is first reduced to a
    few partial sums on data already partitioned by ticker; only those rows
    (one per ticker) are shuffled by sector, so a sector holding most of the
    bars costs no more than any other.
    """
    partial = features.groupBy(*per, "ticker").agg(
        F.sum("daily_return").alias("_sum_r"),
        F.count("daily_return").alias("_n_r"),
        F.sum("vol_20d").alias("_sum_v"),
        F.count("vol_20d").alias("_n_v"),
        F.sum("dollar_volume").alias("_sum_dv"),
    )
    with_sector = sector_lookup(partial, meta)
    agg = with_sector.groupBy(*per, "sector").agg(
        F.count("*").alias("ticker_count"),
        F.sum("_sum_r").alias("_sum_r"),
        F.sum("_n_r").alias("_n_r"),
        F.sum("_sum_v").alias("_sum_v"),
        F.sum("_n_v").alias("_n_v"),
        F.sum("_sum_dv").alias("_sum_dv"),
    )
    return agg.select(
        *per,
        "sector",
        F.col("ticker_count").cast("bigint").alias("ticker_count"),
        round_to(safe_div(F.col("_sum_r"), F.col("_n_r")) * F.lit(100.0), 4).alias("avg_return"),
        round_to(safe_div(F.col("_sum_v"), F.col("_n_v")) * F.lit(100.0), 4).alias("avg_volatility"),
        round_to(F.col("_sum_dv"), 0).alias("total_dollar_volume"),
    )


def sector_periods(current: DataFrame) -> DataFrame:
    """``ticker, sector, valid_from, valid_to, bars``: when each ticker was delivered with which sector.

    A period begins with the first bar that carries another sector than the labelled bar
    before it, and ends the day before the next one; the last has no end. Case and outer
    spaces don't matter. ``bars`` counts the gated bars of the period. Every bar finds its
    period by looking back in date order, so no join of dates and periods is needed.
    """
    plain = F.translate(F.trim("sector"), string.ascii_uppercase, string.ascii_lowercase)
    label = F.col("label")
    before = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    bars = current.select("ticker", "date", F.when(plain != "", plain).alias("label"), rejection_reason().isNull().alias("gated"))
    begins = label.isNotNull() & ~label.eqNullSafe(F.last("label", ignorenulls=True).over(before))
    dated = bars.withColumn("begins", begins).withColumn(
        "valid_from", F.max(F.when(F.col("begins"), F.col("date"))).over(running(by_ticker())))
    periods = dated.where(F.col("valid_from").isNotNull()).groupBy("ticker", "valid_from").agg(
        F.max(F.when(F.col("begins"), label)).alias("sector"), F.count_if("gated").alias("bars"))
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("valid_from"))
    return periods.select("ticker", "sector", "valid_from", F.date_sub(following, 1).alias("valid_to"), "bars")
