"""Backtest of the Sharpe ranking: hold the best tickers of each month through the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import by_ticker, running
from quantlake.operators.returns import sharpe

HELD = 5
#: Bars of history that a ticker needs to be chosen.
HISTORY = 20


def ticker_months(features: DataFrame) -> DataFrame:
    """Per ticker and month: the last close, and the Sharpe ratio and bars of its history up to then."""
    so_far = running(by_ticker())
    r = F.col("daily_return")
    bars = features.select(
        "ticker", "date", "close", F.trunc("date", "month").alias("month"),
        sharpe(F.avg(r).over(so_far), F.stddev_samp(r).over(so_far)).alias("sharpe_ratio"),
        F.row_number().over(by_ticker()).alias("history"))
    last = F.max(F.struct("date", "close", "sharpe_ratio", "history")).alias("last")
    return bars.groupBy("ticker", "month").agg(last).select(
        "ticker", "month", "last.close", "last.sharpe_ratio", "last.history")


def sharpe_portfolio(features: DataFrame) -> DataFrame:
    """``month, tickers, portfolio_return, growth``: the portfolio chosen for each month but the first.

    Chosen are the best Sharpe ratios at the end of the month before, ties by ticker, among
    tickers with a bar in that month and 20 in all. A ticker without a bar in the month it is
    held returns 0; so does a month for which none could be chosen.
    """
    months = ticker_months(features)
    # One row per calendar month of the history: a few hundred, whatever the number of bars.
    in_order = Window.orderBy("month")
    calendar = months.select("month").distinct().withColumn("held_in", F.lead("month").over(in_order))

    by_month = Window.partitionBy("ticker").orderBy("month")
    following = months.withColumns({
        "next_month": F.lead("month").over(by_month), "next_close": F.lead("close").over(by_month)})
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("sharpe_ratio").desc(), "ticker"))
    chosen = following.where(F.col("history") >= HISTORY).withColumn("rank", rank).where(F.col("rank") <= HELD)
    held = calendar.where(F.col("held_in").isNotNull()).join(chosen, "month", "left")
    gain = F.when(F.col("next_month") == F.col("held_in"), F.col("next_close") / F.col("close") - 1).otherwise(0.0)
    picks = F.array_sort(F.collect_list(F.when(F.col("ticker").isNotNull(), F.struct("rank", "ticker"))))
    return held.groupBy(F.col("held_in").alias("month")).agg(
        picks["ticker"].alias("tickers"),
        F.coalesce(F.avg(F.when(F.col("ticker").isNotNull(), gain)), F.lit(0.0)).alias("portfolio_return"),
    ).withColumn("growth", F.product(1 + F.col("portfolio_return")).over(running(in_order)))
