"""Growth, drawdown and the per-ticker return summary.

Growth is one unit invested from a ticker's second bar: the running product
of one plus each daily return. The drawdown peak is the running maximum of
growth, so by default a fall from the very first close is not counted. All
per-ticker aggregates run on data already partitioned by ticker, so they add
no shuffle after the features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.functions import by_ticker, round_to, running, safe_div

SQRT_252 = math.sqrt(252.0)

RETURN_SUMMARY_COLUMNS = (
    "ticker", "avg_daily_return", "return_std", "sharpe_ratio", "total_return_pct",
    "max_drawdown_pct", "annualized_vol", "up_days", "down_days", "win_rate",
    "avg_dollar_volume",
)


def sharpe(mean: Column, std: Column) -> Column:
    """Annualised Sharpe ratio without a risk-free rate; 0 where the returns don't vary."""
    return F.when(std > 0, round_to(mean / std * F.lit(SQRT_252), 4)).otherwise(F.lit(0.0))


def add_growth(features: DataFrame, textbook: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """Add ``growth`` and ``drawdown``; both NULL on a ticker's first bar.

    ``textbook=True`` starts the peak at the first close (growth 1), so a fall
    from the first close counts as a drawdown.
    """
    run = running(by_ticker(per))
    r = F.col("daily_return")
    df = features.withColumn(
        "growth", F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(run))
    )
    peak = F.max("growth").over(run)
    if textbook:
        peak = F.when(peak < 1.0, F.lit(1.0)).otherwise(peak)
    return df.withColumn(
        "drawdown", F.when(F.col("growth").isNotNull(), (F.col("growth") - peak) / peak)
    )


def return_summary(features: DataFrame, textbook: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticker (and ``per``): the return, risk and win-rate statistics.

    Every ticker appears, even with a single bar (then Sharpe is 0, the day
    counts are 0 and everything else is NULL).
    """
    df = add_growth(features, textbook, per)
    r = F.col("daily_return")
    agg = df.groupBy(*per, "ticker").agg(
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_std"),
        F.count(r).alias("_n"),
        F.count_if(r > 0).alias("up_days"),
        F.count_if(r < 0).alias("down_days"),
        F.avg(F.when(r.isNotNull(), F.col("dollar_volume"))).alias("_adv"),
        F.max_by("growth", F.when(F.col("growth").isNotNull(), F.col("date"))).alias("_growth_last"),
        F.min("drawdown").alias("_dd_min"),
    )
    std = F.col("_std")
    return agg.select(
        *per,
        "ticker",
        round_to(F.col("_mean"), 6).alias("avg_daily_return"),
        round_to(std, 6).alias("return_std"),
        sharpe(F.col("_mean"), std).alias("sharpe_ratio"),
        round_to((F.col("_growth_last") - F.lit(1.0)) * F.lit(100.0), 4).alias("total_return_pct"),
        round_to(F.col("_dd_min") * F.lit(100.0), 4).alias("max_drawdown_pct"),
        round_to(std * F.lit(SQRT_252) * F.lit(100.0), 4).alias("annualized_vol"),
        F.col("up_days").cast("bigint").alias("up_days"),
        F.col("down_days").cast("bigint").alias("down_days"),
        round_to(safe_div(F.col("up_days"), F.col("_n")) * F.lit(100.0), 2).alias("win_rate"),
        round_to(F.col("_adv"), 0).alias("avg_dollar_volume"),
    )


def top_by_sharpe(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k best Sharpe ratios, ties by ticker (a top-k report)."""
    return (
        summary.select("ticker", "sharpe_ratio", "total_return_pct", "win_rate", "annualized_vol")
        .orderBy(F.col("sharpe_ratio").desc(), F.col("ticker").asc())
        .limit(k)
    )
