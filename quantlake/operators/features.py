"""Per-bar features of each ticker's gated series.

All features are window expressions over one ticker's rows in date order
("row k" is the k-th gated bar; calendar gaps are ignored). Together they form
one logical plan: a single exchange on ``ticker``, a sort, and stacked
``Window`` operators that Catalyst collapses where their specifications
agree. Rolling values are NULL until their frame holds enough non-null inputs,
so warm-up rows never average a partial frame unless the rule says so
(``sma_50`` starts at row 30).

The exponentially weighted features (EMA, RSI) use the blocked decay of
:mod:`quantlake.functions.decay`, which stays inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake import PIPELINE_VERSION
from quantlake.functions import (
    above,
    add_decayed_sums,
    by_ticker,
    clip_unit,
    rolling,
    round_to,
    running,
    safe_div,
)
from quantlake.functions.decay import BLOCK

SQRT_252 = math.sqrt(252.0)

#: RSI classes: label and its (lower, upper] bound, lower bound open.
RSI_CLASSES = (
    ("oversold", 0.0, 30.0),
    ("weak", 30.0, 45.0),
    ("neutral", 45.0, 55.0),
    ("strong", 55.0, 70.0),
    ("overbought", 70.0, 100.0),
)

#: |z| above this flags an anomaly (tested on the rounded z-score).
ANOMALY_Z = 2.5

ROW_INDEX = "_row"


def rsi_class(rsi, textbook: bool = False) -> Column:
    """Label of an RSI value; NULL outside (0, 100] and for NULL.

    With ``textbook`` the first class is closed at 0, so an RSI of 0 is
    'oversold'.
    """
    rsi = F.col(rsi) if isinstance(rsi, str) else rsi
    expr = None
    for label, lo, hi in RSI_CLASSES:
        cond = ((rsi >= lo) if textbook and lo == 0.0 else (rsi > lo)) & (rsi <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _decay_factor_span(span: int) -> tuple[float, float]:
    a = 2.0 / (span + 1.0)
    return a, 1.0 - a


def add_features(
    bars: DataFrame,
    *,
    ema_spans: tuple[int, int] = (12, 26),
    rsi_period: int = 14,
    keep_row_index: bool = False,
    textbook: bool = False,
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Add the 30 feature columns to gated bars.

    By default RSI reads an absent average loss as infinite: a series that
    never fell has RSI 0 and no class. ``textbook=True`` gives the usual 100
    and closes the first class at 0.

    ``bars`` needs ticker, date, open, high, low, close and volume with unique
    (ticker, date) and, as gated bars have, no NULL close or volume; other
    columns pass through. ``per`` names columns that keep several series of one
    ticker apart, such as the run that each belongs to.
    """
    w = by_ticker(per)
    close, open_, high, low = F.col("close"), F.col("open"), F.col("high"), F.col("low")
    volume = F.col("volume").cast("double")
    prev_close = F.lag("close").over(w)

    df = bars.withColumns(
        {
            ROW_INDEX: F.row_number().over(w) - 1,
            "_prev_close": prev_close,
        }
    )
    prev = F.col("_prev_close")
    ratio = safe_div(close, prev)
    change = close - prev
    fast, slow = ema_spans
    a_fast, d_fast = _decay_factor_span(fast)
    a_slow, d_slow = _decay_factor_span(slow)
    d_rsi = (rsi_period - 1.0) / rsi_period
    first = F.col(ROW_INDEX) == 0
    # The decayed sums need the rows in the order of their blocks. They come first, so that
    # this sort moves the bars alone and not the finished features; later windows keep its order.
    df = add_decayed_sums(
        df.withColumns(
            {
                "_ema_fast_in": F.when(first, close).otherwise(F.lit(a_fast) * close),
                "_ema_slow_in": F.when(first, close).otherwise(F.lit(a_slow) * close),
                "_gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
                "_loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
            }
        ),
        {
            "_ema_fast": ("_ema_fast_in", d_fast),
            "_ema_slow": ("_ema_slow_in", d_slow),
            "_avg_gain": ("_gain", d_rsi),
            "_avg_loss": ("_loss", d_rsi),
        },
        partition=(*per, "ticker"),
        order="date",
        row_index=ROW_INDEX,
    )
    w = Window.partitionBy(*per, "ticker").orderBy(BLOCK, "date")
    df = df.withColumns(
        {
            # price features
            "daily_return": ratio - F.lit(1.0),
            "log_return": F.when(prev.isNotNull() & (ratio > 0), F.log(ratio)).otherwise(F.lit(0.0)),
            "daily_range": high - low,
            "dollar_volume": close * volume,
            "gap_open": open_ - prev,
            "is_up_day": F.when(close > open_, F.lit(1)).otherwise(F.lit(0)),
            "typical_price": (high + low + close) / F.lit(3.0),
        }
    ).withColumn("daily_range_pct", safe_div(F.col("daily_range"), close))

    r = F.col("daily_return")
    tp_vol = F.col("typical_price") * volume
    # Gated bars never lack a close or a volume and only the first bar lacks a
    # return, so the warm-up guards follow from the row position alone.
    row = F.col(ROW_INDEX)

    def bars_ready(n: int) -> Column:
        return row >= n - 1

    def returns_ready(n: int) -> Column:
        return row >= n

    df = df.withColumns(
        {
            "sma_10": rolling(F.avg, close, 10, w, ready=bars_ready(10)),
            "sma_20": rolling(F.avg, close, 20, w, ready=bars_ready(20)),
            "sma_50": rolling(F.avg, close, 50, w, ready=bars_ready(30)),
            "vol_20d": rolling(F.stddev_samp, r, 20, w, ready=returns_ready(20))
            * F.lit(SQRT_252),
            "vwap_20d": round_to(
                safe_div(
                    rolling(F.sum, tp_vol, 20, w, ready=bars_ready(20)),
                    rolling(F.sum, volume, 20, w, ready=bars_ready(20)),
                ),
                4,
            ),
            "_close_sd20": rolling(F.stddev_samp, close, 20, w, ready=bars_ready(20)),
            "return_zscore": round_to(
                safe_div(
                    r - rolling(F.avg, r, 30, w, ready=returns_ready(30)),
                    rolling(F.stddev_samp, r, 30, w, ready=returns_ready(30)),
                ),
                3,
            ),
            "volume_zscore": round_to(
                safe_div(
                    volume - rolling(F.avg, volume, 30, w, ready=bars_ready(30)),
                    rolling(F.stddev_samp, volume, 30, w, ready=bars_ready(30)),
                ),
                3,
            ),
            "_had_loss": F.max(F.col("_loss")).over(running(w)) > 0,
        }
    )

    ema_fast, ema_slow = F.col("_ema_fast"), F.col("_ema_slow")
    df = df.withColumns({f"ema_{fast}": ema_fast, f"ema_{slow}": ema_slow})

    gain, loss = F.col("_avg_gain"), F.col("_avg_loss")
    # No loss so far: the average loss is read as infinite, so RSI is 0
    # (100 by the textbook definition).
    no_loss = F.lit(100.0 if textbook else 0.0)
    moved_rsi = (
        # A loss too old to register in the decayed sum leaves L positive but
        # negligible next to the gain of this bar, which reads as RSI 100.
        F.when((loss == 0) & F.col("_had_loss"), F.lit(100.0))
        .when(loss == 0, no_loss)
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    )
    # An unchanged close decays gains and losses alike and leaves their ratio, so
    # the RSI of the last bar that moved stays, however long the pause.
    moved = (F.col("_gain") > 0) | (F.col("_loss") > 0)
    df = df.withColumn("_rsi", F.last(F.when(moved, moved_rsi), ignorenulls=True).over(running(w)))
    rsi_raw = F.when(F.col(ROW_INDEX) >= rsi_period, F.coalesce("_rsi", no_loss))
    df = df.withColumns({"macd": ema_fast - ema_slow, "rsi_14": round_to(rsi_raw, 2)})
    sd = F.col("_close_sd20")
    df = df.withColumns(
        {
            "above_sma20": above(close, F.col("sma_20")),
            "above_sma50": above(close, F.col("sma_50")),
            "rsi_signal": rsi_class("rsi_14", textbook),
            "bb_mid": F.col("sma_20"),
            "bb_upper": F.col("sma_20") + F.lit(2.0) * sd,
            "bb_lower": F.col("sma_20") - F.lit(2.0) * sd,
            "is_price_anomaly": F.when(F.abs(F.col("return_zscore")) > ANOMALY_Z, F.lit(1)).otherwise(F.lit(0)),
            "is_volume_anomaly": F.when(F.abs(F.col("volume_zscore")) > ANOMALY_Z, F.lit(1)).otherwise(F.lit(0)),
        }
    )
    band = F.col("bb_upper") - F.col("bb_lower")
    df = df.withColumns(
        {
            "bb_width": safe_div(band, F.col("bb_mid")),
            "bb_pct_rank": round_to(clip_unit(safe_div(close - F.col("bb_lower"), band)), 4),
            "is_any_anomaly": F.greatest(F.col("is_price_anomaly"), F.col("is_volume_anomaly")),
        }
    )
    drop = ["_prev_close", "_ema_fast_in", "_ema_slow_in", "_ema_fast", "_ema_slow", "_gain", "_loss",
            "_avg_gain", "_avg_loss", "_close_sd20", "_had_loss", "_rsi", BLOCK]
    if not keep_row_index:
        drop.append(ROW_INDEX)
    return df.drop(*drop)


def stamp_lineage(df: DataFrame, run_time) -> DataFrame:
    """Add ``pipeline_version`` and ``transformed_at`` (the run time)."""
    return df.withColumns(
        {
            "pipeline_version": F.lit(PIPELINE_VERSION),
            "transformed_at": F.lit(run_time).cast("timestamp"),
        }
    )
