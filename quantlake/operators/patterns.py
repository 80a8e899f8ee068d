"""Patterns over consecutive bars: breakouts after falls and recoveries from oversold.

A pattern ends at a bar, and everything before its end is found by looking back, so
later bars never change an occurrence. All looks back share one window over the
ticker's bars, which the features are already partitioned and sorted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import by_ticker

#: Falls in a row that a breakout needs before it.
FALLS = 3


def bar_patterns(features: DataFrame) -> DataFrame:
    """``pattern, ticker, from_date, to_date, bars``: one row per occurrence.

    * ``breakout``: every fall of a run of three or more, then a close above the upper band;
    * ``recovery``: an oversold bar, any number of weak or neutral ones, then a strong or overbought one.

    A missing return, band or class fits no part of a pattern.
    """
    w = by_ticker()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    here = F.struct("row", "date", "rsi_signal")
    fell_before = F.coalesce(F.lag("falls").over(w), F.lit(False))
    bars = features.select(
        "ticker", "date", "rsi_signal", F.row_number().over(w).alias("row"),
        F.coalesce(F.col("daily_return") < 0, F.lit(False)).alias("falls"),
        F.coalesce(F.col("close") > F.col("bb_upper"), F.lit(False)).alias("above_band"))
    bars = bars.withColumns({
        "fell_before": fell_before,
        "first_fall": F.when(F.col("falls") & ~fell_before, here),
        "turn": F.when(~F.coalesce(F.col("rsi_signal").isin("weak", "neutral"), F.lit(False)), here),
    }).withColumns({
        "run": F.last("first_fall", ignorenulls=True).over(before),
        "left_at": F.last("turn", ignorenulls=True).over(before),
    })

    def occurrence(name: str, start: str, found) -> F.Column:
        return F.when(found, F.struct(
            F.lit(name).alias("pattern"), "ticker", F.col(f"{start}.date").alias("from_date"),
            F.col("date").alias("to_date"), (F.col("row") - F.col(f"{start}.row") + 1).cast("bigint").alias("bars")))

    breakout = F.col("above_band") & F.col("fell_before") & (F.col("row") - F.col("run.row") >= FALLS)
    recovery = F.col("rsi_signal").isin("strong", "overbought") & (F.col("left_at.rsi_signal") == "oversold")
    return bars.select(F.inline(F.array_compact(F.array(
        occurrence("breakout", "run", breakout), occurrence("recovery", "left_at", recovery)))))
