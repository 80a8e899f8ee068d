"""A vendor's bars against the feed's, before the source is switched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.operators.features import add_features
from quantlake.operators.gate import gated_bars
from quantlake.operators.signals import signal_table

BAR = ("ticker", "date", "open", "high", "low", "close", "volume")


def vendor_switch_report(current: DataFrame, offered: DataFrame) -> DataFrame:
    """Per ticker: days in common, days of one side only, the mean gap of closes and each side's signal.

    ``current`` holds the feed's current bars, ``offered`` the vendor's typed ones. Compared are
    the bars that pass the row rules, over the period of the vendor's dates. The signals see that
    side's bars of the period and nothing earlier. Both sides go through one feature plan.
    """
    first, last = offered.agg(F.min("date"), F.max("date")).first()
    feed = gated_bars(current.where(F.col("date").between(F.lit(first), F.lit(last))))
    vendor = gated_bars(offered).dropDuplicates(["ticker", "date"])
    bars = feed.select(F.lit("feed").alias("side"), *BAR).unionByName(vendor.select(F.lit("vendor").alias("side"), *BAR))

    def close(side: str) -> F.Column:
        return F.max(F.when(F.col("side") == side, F.col("close"))).alias(side)

    def signal(side: str) -> F.Column:
        return F.max(F.when(F.col("side") == side, F.col("overall_signal"))).alias(f"{side}_signal")

    both = F.col("feed").isNotNull() & F.col("vendor").isNotNull()
    days = bars.groupBy("ticker", "date").agg(close("feed"), close("vendor")).groupBy("ticker").agg(
        F.count_if(both).alias("common_days"),
        F.count_if(F.col("vendor").isNull()).alias("feed_only_days"),
        F.count_if(F.col("feed").isNull()).alias("vendor_only_days"),
        F.avg(F.abs(F.col("vendor") / F.col("feed") - 1) * 100).alias("mean_gap_pct"))
    signals = signal_table(add_features(bars, per=("side",)), per=("side",)).groupBy("ticker").agg(
        signal("feed"), signal("vendor"))
    return days.join(signals, "ticker")
