"""Short series with worked answers."""

import math

import pytest
from pyspark.sql import functions as F

from quantlake.functions.decay import block_size
from quantlake.operators.features import add_features
from quantlake.operators.returns import add_growth, return_summary
from quantlake.operators.signals import latest_snapshot, signal_table
from tests.bars import bars


def feats(spark, closes, **kw):
    return add_features(bars(spark, {"T": closes}, **kw)).orderBy("date").collect()


def test_three_days(spark):
    rows = feats(spark, [100.0, 110.0, 99.0])
    assert rows[0]["daily_return"] is None
    assert rows[1]["daily_return"] == pytest.approx(0.1)
    assert rows[2]["daily_return"] == pytest.approx(-0.1)
    assert rows[0]["log_return"] == 0.0
    assert [round(r["ema_12"], 6) for r in rows] == [100.0, 101.538462, 101.147929]
    assert rows[0]["macd"] == 0.0
    s = return_summary(add_features(bars(spark, {"T": [100.0, 110.0, 99.0]}))).first()
    assert s["total_return_pct"] == pytest.approx(-1.0)
    assert s["max_drawdown_pct"] == pytest.approx(-10.0)
    assert s["win_rate"] == 50.0
    assert s["avg_dollar_volume"] == 104500.0
    assert (s["up_days"], s["down_days"]) == (1, 1)


def test_first_day_fall_is_not_a_drawdown(spark):
    s = return_summary(add_features(bars(spark, {"T": [100.0, 50.0, 60.0]}))).first()
    assert s["total_return_pct"] == pytest.approx(-40.0)
    assert s["max_drawdown_pct"] == 0.0
    dd = add_growth(add_features(bars(spark, {"T": [100.0, 50.0, 60.0]})))
    assert [r["drawdown"] for r in dd.orderBy("date").collect()] == [None, 0.0, 0.0]


def test_rising_series_warm_up_and_rsi_zero(spark):
    rows = feats(spark, [101.0 + i for i in range(60)])
    assert rows[9]["sma_10"] == pytest.approx(105.5)
    assert rows[8]["sma_10"] is None
    assert rows[28]["sma_50"] is None
    assert rows[29]["sma_50"] == pytest.approx(115.5)
    assert rows[13]["rsi_14"] is None
    assert rows[14]["rsi_14"] == 0.0 and rows[14]["rsi_signal"] is None
    assert rows[19]["vol_20d"] is None and rows[20]["vol_20d"] is not None
    assert rows[18]["bb_upper"] is None and rows[19]["bb_upper"] is not None


def test_zigzag_rsi(spark):
    closes = [100.0 if i % 2 == 0 else 101.0 for i in range(15)]
    rows = feats(spark, closes)
    assert rows[14]["rsi_14"] == pytest.approx(48.15)
    assert rows[14]["rsi_signal"] == "neutral"


def test_flat_series(spark):
    df = add_features(bars(spark, {"T": [100.0] * 40}))
    rows = df.orderBy("date").collect()
    last = rows[-1]
    assert last["bb_width"] == 0.0
    assert last["bb_pct_rank"] is None
    assert last["return_zscore"] is None and last["volume_zscore"] is None
    assert last["is_any_anomaly"] == 0
    s = return_summary(df).first()
    assert s["sharpe_ratio"] == 0.0
    sig = signal_table(df).first()
    assert sig["latest_macd"] is None
    assert sig["overall_signal"] == "bearish"


def test_crash_day(spark):
    df = add_features(bars(spark, {"T": [100.0] * 39 + [80.0]}))
    last = df.orderBy(F.col("date").desc()).first()
    assert last["return_zscore"] == pytest.approx(-5.295)
    assert last["is_price_anomaly"] == 1 and last["is_any_anomaly"] == 1
    assert last["bb_pct_rank"] == 0.0
    sig = signal_table(df).first()
    assert sig["bb_pct_rank"] is None and sig["bb_signal"] == "neutral"
    assert sig["anomaly_days"] == 1


def test_single_bar_ticker(spark):
    s = return_summary(add_features(bars(spark, {"T": [100.0]}))).first()
    assert s["sharpe_ratio"] == 0.0
    assert (s["up_days"], s["down_days"]) == (0, 0)
    for col in ("avg_daily_return", "return_std", "total_return_pct", "max_drawdown_pct",
                "annualized_vol", "win_rate", "avg_dollar_volume"):
        assert s[col] is None
    snap = latest_snapshot(add_features(bars(spark, {"T": [100.0]}))).first()
    assert snap["latest_close"] == 100.0 and snap["latest_rsi"] is None


def test_long_series_matches_plain_recursion_across_blocks(spark):
    n = max(5000, 2 * block_size(11 / 13, 25 / 27, 13 / 14) + 10)
    closes = [100.0 + 10 * math.sin(i / 7.0) + (i % 13) * 0.1 for i in range(n)]
    rows = add_features(bars(spark, {"T": closes})).orderBy("date").select(
        "ema_12", "ema_26", "rsi_14").collect()
    a12, a26 = 2 / 13, 2 / 27
    y12 = y26 = None
    g = l = 0.0
    for i, c in enumerate(closes):
        y12 = c if i == 0 else (1 - a12) * y12 + a12 * c
        y26 = c if i == 0 else (1 - a26) * y26 + a26 * c
        if i > 0:
            d = c - closes[i - 1]
            g = g * 13 / 14 + max(d, 0.0)
            l = l * 13 / 14 + max(-d, 0.0)
        assert rows[i]["ema_12"] == pytest.approx(y12, rel=1e-12)
        assert rows[i]["ema_26"] == pytest.approx(y26, rel=1e-12)
        if i >= 14:
            expected = 0.0 if l == 0 else 100 - 100 / (1 + g / l)
            assert abs(rows[i]["rsi_14"] - expected) <= 0.0051


def test_tickers_are_independent_and_order_free(spark):
    a = [100.0 + (i % 7) for i in range(80)]
    b = [50.0 + (i % 5) * 0.5 for i in range(70)]
    both = add_features(bars(spark, {"A": a, "B": b}).repartition(5).orderBy(F.rand(1)))
    alone = add_features(bars(spark, {"A": a}))
    cols = ["date", "ema_12", "rsi_14", "sma_50", "vol_20d", "bb_pct_rank", "return_zscore"]
    got = [tuple(r) for r in both.where("ticker = 'A'").select(*cols).orderBy("date").collect()]
    want = [tuple(r) for r in alone.select(*cols).orderBy("date").collect()]
    assert got == want


def test_later_bars_never_change_earlier_features(spark):
    closes = [100.0 + ((i * 37) % 11) for i in range(90)]
    cols = ["date", "ema_12", "ema_26", "rsi_14", "sma_20", "vwap_20d", "volume_zscore"]
    short = add_features(bars(spark, {"T": closes[:60]})).select(*cols).orderBy("date").collect()
    full = add_features(bars(spark, {"T": closes})).select(*cols).orderBy("date").limit(60)
    assert [tuple(r) for r in full.collect()] == [tuple(r) for r in short]


def test_textbook_conventions(spark):
    rising = add_features(bars(spark, {"T": [101.0 + i for i in range(20)]}), textbook=True)
    last = rising.orderBy(F.col("date").desc()).first()
    assert last["rsi_14"] == 100.0 and last["rsi_signal"] == "overbought"
    s = return_summary(add_features(bars(spark, {"T": [100.0, 50.0, 60.0]})), textbook=True).first()
    assert s["max_drawdown_pct"] == pytest.approx(-50.0)
    crash = add_features(bars(spark, {"T": [100.0] * 39 + [80.0]}))
    sig = signal_table(crash, textbook=True).first()
    assert sig["bb_pct_rank"] == 0.0 and sig["bb_signal"] == "oversold"


def test_rsi_stays_through_a_long_pause_and_any_spans_work(spark):
    closes = [100.0 + (i * 7) % 5 for i in range(30)]
    df = bars(spark, {"AAA": closes + [closes[-1]] * 5_000})
    rsi = [r["rsi_14"] for r in add_features(df).orderBy("date").collect()]
    assert rsi[29] not in (None, 0.0) and set(rsi[29:]) == {rsi[29]}
    wide = add_features(bars(spark, {"AAA": closes}), ema_spans=(2, 200)).orderBy("date").collect()
    slow = fast = closes[0]
    for close in closes[1:]:
        slow, fast = slow + 2 / 201 * (close - slow), fast + 2 / 3 * (close - fast)
    assert abs(wide[-1]["ema_200"] - slow) < 1e-9 and abs(wide[-1]["ema_2"] - fast) < 1e-9
