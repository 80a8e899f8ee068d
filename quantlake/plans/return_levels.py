"""Loss levels of any period from stored monthly summaries.

Each ticker's daily returns of a month are kept as a quantile sketch. Sketches merge, so
the levels of a year or of the whole history need the summaries only, not the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. Ranks are then off by less than 0.1 % of the returns, with fewer returns not at all.
SKETCH_SIZE = 8_000
LEVELS = {"loss_1pct": 0.01, "loss_5pct": 0.05}


def monthly_summaries(features: DataFrame) -> DataFrame:
    """``ticker, month, return_days, sketch`` of the non-null ``daily_return`` values."""
    returns = features.where(F.col("daily_return").isNotNull())
    return returns.groupBy("ticker", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("return_days"), F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch"))


def loss_levels(summaries: DataFrame) -> DataFrame:
    """``ticker, period, return_days`` and the loss levels of every month, year and the whole history (``all``)."""
    periods = F.explode(F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all")))
    merged = summaries.select("ticker", periods.alias("period"), "return_days", "sketch").groupBy("ticker", "period").agg(
        F.sum("return_days").alias("return_days"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("ticker", "period", "return_days", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in LEVELS.items()])
