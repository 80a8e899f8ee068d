"""Latest-bar snapshot and trading signals per ticker.

The newest bar of each ticker is picked with an aggregate. Over stored features
only one row a ticker and task is shuffled, over features just computed none, since
those are partitioned by ticker. Signal rules:

* MACD: bullish when the latest MACD is above zero (a sign test, with a
  5e-10 tolerance for floating-point noise), else bearish;
* Bollinger: the latest %B read as 0.5 when missing or exactly 0; overbought
  above 0.8, oversold below 0.2, else neutral;
* overall: bullish with two or more of three votes (RSI class neutral or
  strong, MACD bullish, Bollinger neutral), else bearish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import round_to
from quantlake.functions.numeric import TIE_TOLERANCE

SNAPSHOT_COLUMNS = (
    "ticker", "latest_date", "latest_close", "latest_rsi", "rsi_signal",
    "latest_macd", "bb_pct_rank",
)
SIGNAL_COLUMNS = (
    "ticker", "latest_close", "latest_rsi", "rsi_signal", "latest_macd",
    "macd_signal", "bb_pct_rank", "bb_signal", "anomaly_days", "overall_signal",
)


def latest_rows(features: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """What the signals need of each ticker's newest bar, with ``anomaly_days`` over its whole history."""
    newest = F.max_by(F.struct("date", "close", "rsi_14", "rsi_signal", "macd", "bb_pct_rank"), "date")
    return (
        features.groupBy(*per, "ticker")
        .agg(newest.alias("_newest"), F.sum("is_any_anomaly").cast("bigint").alias("anomaly_days"))
        .where(F.col("_newest").isNotNull())
        .select(*per, "ticker", "_newest.*", "anomaly_days")
    )


def _snapshot_values(latest: DataFrame, textbook: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    macd = F.col("macd")
    if textbook:
        rsi, macd_out, pct_b = round_to("rsi_14", 2), round_to(macd, 4), round_to("bb_pct_rank", 4)
    else:
        rsi = F.when(F.col("rsi_14") != 0, round_to("rsi_14", 2))
        macd_out = F.when(F.abs(macd) > TIE_TOLERANCE, round_to(macd, 4))
        pct_b = F.when(F.col("bb_pct_rank") != 0, round_to("bb_pct_rank", 4))
    return latest.select(
        *per,
        "ticker",
        F.col("date").alias("latest_date"),
        round_to("close", 4).alias("latest_close"),
        rsi.alias("latest_rsi"),
        F.col("rsi_signal"),
        macd_out.alias("latest_macd"),
        pct_b.alias("bb_pct_rank"),
        F.col("macd").alias("_macd"),
        F.col("bb_pct_rank").alias("_pct_b"),
        "anomaly_days",
    )


def latest_snapshot(features: DataFrame, textbook: bool = False) -> DataFrame:
    """Newest close, RSI and class, MACD and %B per ticker; zeros stored as NULL
    (kept as 0 with ``textbook=True``)."""
    return _snapshot_values(latest_rows(features), textbook).select(*SNAPSHOT_COLUMNS)


def macd_signal_expr(macd) -> "F.Column":
    macd = F.col(macd) if isinstance(macd, str) else macd
    return F.when(macd > TIE_TOLERANCE, F.lit("bullish")).otherwise(F.lit("bearish"))


def bb_signal_expr(pct_b, textbook: bool = False) -> "F.Column":
    """Bollinger signal of a %B value. A missing %B reads as 0.5; so does an
    exact 0 unless ``textbook`` (then 0 is oversold)."""
    pct_b = F.col(pct_b) if isinstance(pct_b, str) else pct_b
    missing = pct_b.isNull() if textbook else (pct_b.isNull() | (pct_b == 0))
    p = F.when(missing, F.lit(0.5)).otherwise(pct_b)
    return (
        F.when(p > 0.8, F.lit("overbought"))
        .when(p < 0.2, F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def overall_signal_expr() -> "F.Column":
    """Two or more of the three votes make a bullish call."""
    votes = (
        F.when(F.col("rsi_signal").isin("neutral", "strong"), 1).otherwise(0)
        + F.when(F.col("macd_signal") == "bullish", 1).otherwise(0)
        + F.when(F.col("bb_signal") == "neutral", 1).otherwise(0)
    )
    return F.when(votes >= 2, F.lit("bullish")).otherwise(F.lit("bearish"))


def signal_table(features: DataFrame, textbook: bool = False, per: tuple[str, ...] = ()) -> DataFrame:
    """The signal table per ticker (and ``per``), without the load stamp."""
    snap = _snapshot_values(latest_rows(features, per), textbook, per)
    snap = snap.withColumns(
        {"macd_signal": macd_signal_expr("_macd"),
         "bb_signal": bb_signal_expr("_pct_b", textbook)}
    )
    snap = snap.withColumn("overall_signal", overall_signal_expr())
    return snap.select(*per, *SIGNAL_COLUMNS)


def signal_board(signals: DataFrame) -> DataFrame:
    """Ticker, latest close and the three signals, in ticker order."""
    return signals.select(
        "ticker", "latest_close", "rsi_signal", "macd_signal", "overall_signal"
    ).orderBy("ticker")
