"""What each job returns, stated as DuckDB SQL.

Each statement reads the input tables as views named after them
(``bar_feed``, ``ticker_meta``, ``universes``) and computes a job's result
independently of the Spark plan: the merge by ``row_number``, the
exponentially weighted values by plain recursion over the running list of
inputs. Tests run both and compare. Run-time stamps use the jobs' default
clock, the newest ``ingested_at`` of the feed.
"""

from __future__ import annotations

#: Latest delivery per (ticker, date), NaN prices as NULL.
CURRENT_BARS_CTE = """
current_bars AS (
  SELECT ticker, TRY_CAST(date AS DATE) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, sector, source, ingested_at, extract_id
  FROM bar_feed
  QUALIFY row_number() OVER (
    PARTITION BY ticker, TRY_CAST(date AS DATE)
    ORDER BY ingested_at DESC, extract_id DESC) = 1
)"""

#: Current bars that pass the row rules.
GATED_BARS_CTE = CURRENT_BARS_CTE + """,
gated_bars AS (
  SELECT ticker, date, open, high, low, close, volume, source, ingested_at, extract_id
  FROM current_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND high >= low AND open BETWEEN low AND high
    AND close BETWEEN low AND high AND close > 0 AND volume > 0
)"""

#: Every per-bar feature of the gated bars.
FEATURES_CTE = GATED_BARS_CTE + """,
f1 AS (
  SELECT *, row_number() OVER w AS k, lag(close) OVER w AS prev_close,
         list(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closes
  FROM gated_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
f2 AS (
  SELECT *,
    close / prev_close - 1 AS daily_return,
    CASE WHEN prev_close IS NOT NULL AND close / prev_close > 0
         THEN ln(close / prev_close) ELSE 0.0 END AS log_return,
    high - low AS daily_range, (high - low) / close AS daily_range_pct,
    close * volume AS dollar_volume, open - prev_close AS gap_open,
    CASE WHEN close > open THEN 1 ELSE 0 END AS is_up_day,
    (high + low + close) / 3 AS typical_price,
    CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
    CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss,
    list_reduce(closes, lambda y, c: (1 - 2 / 13) * y + (2 / 13) * c) AS ema_12,
    list_reduce(closes, lambda y, c: (1 - 2 / 27) * y + (2 / 27) * c) AS ema_26
  FROM f1
),
f3 AS (
  SELECT *,
    CASE WHEN count(close) OVER w10 >= 10 THEN avg(close) OVER w10 END AS sma_10,
    CASE WHEN count(close) OVER w20 >= 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 >= 30 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w20 >= 20 THEN stddev_samp(close) OVER w20 END AS sd_20,
    CASE WHEN count(daily_return) OVER w20 >= 20
         THEN stddev_samp(daily_return) OVER w20 * sqrt(252) END AS vol_20d,
    CASE WHEN count(close) OVER w20 >= 20
         THEN round(sum(typical_price * volume) OVER w20 / nullif(sum(volume) OVER w20, 0), 4)
    END AS vwap_20d,
    CASE WHEN count(daily_return) OVER w30 >= 30
         THEN round((daily_return - avg(daily_return) OVER w30)
                    / nullif(stddev_samp(daily_return) OVER w30, 0), 3) END AS return_zscore,
    CASE WHEN count(volume) OVER w30 >= 30
         THEN round((volume - avg(volume) OVER w30)
                    / nullif(stddev_samp(volume) OVER w30, 0), 3) END AS volume_zscore,
    list_reduce(list(gain) OVER run, lambda s, g: s * (13 / 14) + g) AS avg_gain,
    list_reduce(list(loss) OVER run, lambda s, g: s * (13 / 14) + g) AS avg_loss
  FROM f2
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         run AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w10 AS (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w50 AS (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
f4 AS (
  SELECT *,
    ema_12 - ema_26 AS macd,
    CASE WHEN k <= 14 THEN NULL WHEN avg_loss = 0 THEN 0.0
         ELSE round(100 - 100 / (1 + avg_gain / avg_loss), 2) END AS rsi_14,
    sma_20 AS bb_mid, sma_20 + 2 * sd_20 AS bb_upper, sma_20 - 2 * sd_20 AS bb_lower
  FROM f3
),
features AS (
  SELECT *,
    CASE WHEN rsi_14 > 0 AND rsi_14 <= 30 THEN 'oversold'
         WHEN rsi_14 > 30 AND rsi_14 <= 45 THEN 'weak'
         WHEN rsi_14 > 45 AND rsi_14 <= 55 THEN 'neutral'
         WHEN rsi_14 > 55 AND rsi_14 <= 70 THEN 'strong'
         WHEN rsi_14 > 70 AND rsi_14 <= 100 THEN 'overbought' END AS rsi_signal,
    (bb_upper - bb_lower) / bb_mid AS bb_width,
    round(CASE WHEN (close - bb_lower) / nullif(bb_upper - bb_lower, 0) < 0 THEN 0.0
               WHEN (close - bb_lower) / nullif(bb_upper - bb_lower, 0) > 1 THEN 1.0
               ELSE (close - bb_lower) / nullif(bb_upper - bb_lower, 0) END, 4) AS bb_pct_rank,
    CASE WHEN close - sma_20 > 5e-10 THEN 1 ELSE 0 END AS above_sma20,
    CASE WHEN close - sma_50 > 5e-10 THEN 1 ELSE 0 END AS above_sma50,
    CASE WHEN abs(return_zscore) > 2.5 THEN 1 ELSE 0 END AS is_price_anomaly,
    CASE WHEN abs(volume_zscore) > 2.5 THEN 1 ELSE 0 END AS is_volume_anomaly,
    CASE WHEN abs(return_zscore) > 2.5 OR abs(volume_zscore) > 2.5 THEN 1 ELSE 0 END
      AS is_any_anomaly
  FROM f4
),
growth AS (
  SELECT *,
    CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER run END AS growth
  FROM features
  WINDOW run AS (PARTITION BY ticker ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
drawdowns AS (
  SELECT *, (growth - max(growth) OVER run) / max(growth) OVER run AS drawdown
  FROM growth
  WINDOW run AS (PARTITION BY ticker ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
returns AS (
  SELECT ticker,
    round(avg(daily_return), 6) AS avg_daily_return,
    round(stddev_samp(daily_return), 6) AS return_std,
    CASE WHEN stddev_samp(daily_return) > 0
         THEN round(avg(daily_return) / stddev_samp(daily_return) * sqrt(252), 4)
         ELSE 0.0 END AS sharpe_ratio,
    round((arg_max(growth, date) FILTER (WHERE growth IS NOT NULL) - 1) * 100, 4)
      AS total_return_pct,
    round(min(drawdown) * 100, 4) AS max_drawdown_pct,
    round(stddev_samp(daily_return) * sqrt(252) * 100, 4) AS annualized_vol,
    count(*) FILTER (WHERE daily_return > 0) AS up_days,
    count(*) FILTER (WHERE daily_return < 0) AS down_days,
    round(100.0 * count(*) FILTER (WHERE daily_return > 0)
          / nullif(count(daily_return), 0), 2) AS win_rate,
    round(avg(dollar_volume) FILTER (WHERE daily_return IS NOT NULL), 0) AS avg_dollar_volume
  FROM drawdowns GROUP BY ticker
),
latest AS (
  SELECT ticker, date AS latest_date, round(close, 4) AS latest_close,
    CASE WHEN rsi_14 <> 0 THEN rsi_14 END AS latest_rsi, rsi_signal,
    CASE WHEN abs(macd) > 5e-10 THEN round(macd, 4) END AS latest_macd,
    CASE WHEN bb_pct_rank <> 0 THEN bb_pct_rank END AS bb_pct_rank,
    CASE WHEN macd > 5e-10 THEN 'bullish' ELSE 'bearish' END AS macd_signal,
    CASE WHEN coalesce(nullif(bb_pct_rank, 0), 0.5) > 0.8 THEN 'overbought'
         WHEN coalesce(nullif(bb_pct_rank, 0), 0.5) < 0.2 THEN 'oversold'
         ELSE 'neutral' END AS bb_signal,
    sum(is_any_anomaly) OVER (PARTITION BY ticker) AS anomaly_days
  FROM features
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
),
signals AS (
  SELECT ticker, latest_close, latest_rsi, rsi_signal, latest_macd, macd_signal,
    bb_pct_rank, bb_signal, anomaly_days,
    CASE WHEN (CASE WHEN rsi_signal IN ('neutral', 'strong') THEN 1 ELSE 0 END)
            + (CASE WHEN macd_signal = 'bullish' THEN 1 ELSE 0 END)
            + (CASE WHEN bb_signal = 'neutral' THEN 1 ELSE 0 END) >= 2
         THEN 'bullish' ELSE 'bearish' END AS overall_signal
  FROM latest
),
clock AS (SELECT max(ingested_at) AS run_time FROM bar_feed)"""


def _with(cte: str, body: str) -> str:
    """The query after its common tables; a body that starts with a comma adds tables of its own."""
    return "WITH " + cte.strip() + "\n" + body.strip()


def _per_bar(*cols: str) -> str:
    return _with(FEATURES_CTE, f"SELECT ticker, date, {', '.join(cols)} FROM features")


BAR_FEED_CURRENT_SQL = _with(CURRENT_BARS_CTE, "SELECT * FROM current_bars")
GATED_BARS_SQL = _with(GATED_BARS_CTE, "SELECT * FROM gated_bars")
BAR_QUARANTINE_SQL = _with(CURRENT_BARS_CTE, """
SELECT * FROM (
  SELECT ticker, date, extract_id, ingested_at,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
         WHEN volume IS NULL THEN 'null_volume'
         WHEN high < low OR open < low OR open > high OR close < low OR close > high
              OR close <= 0 THEN 'price_integrity'
         WHEN volume <= 0 THEN 'volume_not_positive' END AS reason
  FROM current_bars) WHERE reason IS NOT NULL""")

CAST_TYPES_SQL = """
SELECT ticker, TRY_CAST(date AS DATE) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, sector, source, ingested_at, extract_id
FROM bar_feed"""

EXTRACT_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT ticker) AS ticker_count FROM bar_feed"""

NULL_VALUES_SQL = """
SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS null_count FROM bar_feed
UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR isnan(high)) FROM bar_feed
UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR isnan(low)) FROM bar_feed
UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR isnan(close)) FROM bar_feed
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM bar_feed"""

PRICE_INTEGRITY_SQL = """
WITH b AS (
  SELECT CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM bar_feed)
SELECT count(*) FILTER (WHERE high < low OR close < low OR close > high OR open < low
                          OR open > high OR close <= 0) AS violations,
       count(*) FILTER (WHERE high < low OR close < low OR close > high OR open < low
                          OR open > high OR close <= 0) = 0 AS passed
FROM b"""

VOLUME_POSITIVE_SQL = """
SELECT count(*) FILTER (WHERE volume <= 0) AS bad_rows,
       count(*) FILTER (WHERE volume <= 0) = 0 AS passed
FROM bar_feed"""

MINIMUM_ROW_COUNT_SQL = """
SELECT ticker, count(*) AS row_count FROM bar_feed
WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) < 20"""

NO_DUPLICATES_SQL = """
SELECT coalesce(sum(c - 1), 0) AS surplus_rows, coalesce(sum(c - 1), 0) = 0 AS passed
FROM (SELECT count(*) AS c FROM bar_feed GROUP BY ticker, TRY_CAST(date AS DATE))"""

DATA_FRESHNESS_SQL = """
SELECT max(TRY_CAST(date AS DATE)) AS latest_date,
       CAST(max(TRY_CAST(date AS DATE)) AS TIMESTAMPTZ)
         >= max(ingested_at) - INTERVAL 7 DAYS AS passed
FROM bar_feed"""

DAILY_RANGE_SQL = _per_bar("daily_range", "daily_range_pct")
DOLLAR_VOLUME_SQL = _per_bar("dollar_volume")
IS_UP_DAY_SQL = _per_bar("is_up_day")
TYPICAL_PRICE_SQL = _per_bar("typical_price")
DAILY_RETURN_SQL = _per_bar("daily_return")
LOG_RETURN_SQL = _per_bar("log_return")
GAP_OPEN_SQL = _per_bar("gap_open")
SMA_SQL = _per_bar("sma_10", "sma_20", "sma_50")
ABOVE_SMA_SQL = _per_bar("above_sma20", "above_sma50")
EMA_SQL = _per_bar("ema_12", "ema_26")
MACD_SQL = _per_bar("macd")
ROLLING_VOLATILITY_SQL = _per_bar("vol_20d")
RSI_SQL = _per_bar("rsi_14")
RSI_SIGNAL_SQL = _per_bar("rsi_signal")
VWAP_SQL = _per_bar("vwap_20d")
BOLLINGER_BANDS_SQL = _per_bar("bb_mid", "bb_upper", "bb_lower")
BOLLINGER_POSITION_SQL = _per_bar("bb_width", "bb_pct_rank")
RETURN_ZSCORE_SQL = _per_bar("return_zscore")
VOLUME_ZSCORE_SQL = _per_bar("volume_zscore")
ANOMALY_FLAGS_SQL = _per_bar("is_price_anomaly", "is_volume_anomaly", "is_any_anomaly")
CUMULATIVE_GROWTH_SQL = _with(
    FEATURES_CTE, "SELECT ticker, date, growth FROM growth WHERE growth IS NOT NULL")
DRAWDOWN_SQL = _with(
    FEATURES_CTE, "SELECT ticker, date, drawdown FROM drawdowns WHERE growth IS NOT NULL")
RETURN_STATS_SQL = _with(
    FEATURES_CTE, "SELECT ticker, avg_daily_return, return_std, annualized_vol FROM returns")
SHARPE_RATIO_SQL = _with(FEATURES_CTE, "SELECT ticker, sharpe_ratio FROM returns")
TOTAL_RETURN_SQL = _with(FEATURES_CTE, "SELECT ticker, total_return_pct FROM returns")
MAX_DRAWDOWN_SQL = _with(FEATURES_CTE, "SELECT ticker, max_drawdown_pct FROM returns")
WIN_RATE_SQL = _with(FEATURES_CTE, "SELECT ticker, up_days, down_days, win_rate FROM returns")
AVG_DOLLAR_VOLUME_SQL = _with(FEATURES_CTE, "SELECT ticker, avg_dollar_volume FROM returns")
ANALYTICS_RETURNS_SQL = _with(
    FEATURES_CTE, "SELECT returns.*, clock.run_time AS loaded_at FROM returns, clock")
TOP_SHARPE_SQL = _with(FEATURES_CTE, """
SELECT ticker, sharpe_ratio, total_return_pct, win_rate, annualized_vol FROM returns
ORDER BY sharpe_ratio DESC, ticker LIMIT 5""")
LATEST_SNAPSHOT_SQL = _with(FEATURES_CTE, """
SELECT ticker, latest_date, latest_close, latest_rsi, rsi_signal, latest_macd, bb_pct_rank
FROM latest""")
ANOMALY_DAYS_SQL = _with(FEATURES_CTE, "SELECT ticker, anomaly_days FROM signals")
MACD_SIGNAL_SQL = _with(FEATURES_CTE, "SELECT ticker, macd_signal FROM signals")
BB_SIGNAL_SQL = _with(FEATURES_CTE, "SELECT ticker, bb_signal FROM signals")
OVERALL_SIGNAL_SQL = _with(FEATURES_CTE, "SELECT ticker, overall_signal FROM signals")
ANALYTICS_SIGNALS_SQL = _with(
    FEATURES_CTE, "SELECT signals.*, clock.run_time AS loaded_at FROM signals, clock")
SIGNAL_BOARD_SQL = _with(FEATURES_CTE, """
SELECT ticker, latest_close, rsi_signal, macd_signal, overall_signal FROM signals
ORDER BY ticker""")
SECTOR_LOOKUP_SQL = _with(GATED_BARS_CTE, """
SELECT g.ticker, g.date, coalesce(m.sector, 'Unknown') AS sector
FROM gated_bars g LEFT JOIN ticker_meta m ON g.ticker = m.ticker""")
DIM_TICKERS_SQL = _with(GATED_BARS_CTE, """
SELECT t.ticker, coalesce(m.company_name, t.ticker) AS company_name,
       coalesce(m.sector, 'Unknown') AS sector, coalesce(m.exchange, 'Unknown') AS exchange,
       (SELECT max(ingested_at) FROM bar_feed) AS loaded_at
FROM (SELECT DISTINCT ticker FROM gated_bars) t LEFT JOIN ticker_meta m ON t.ticker = m.ticker""")
ANALYTICS_SECTOR_SQL = _with(FEATURES_CTE, """
SELECT coalesce(m.sector, 'Unknown') AS sector, count(DISTINCT f.ticker) AS ticker_count,
       round(avg(f.daily_return) * 100, 4) AS avg_return,
       round(avg(f.vol_20d) * 100, 4) AS avg_volatility,
       round(sum(f.dollar_volume), 0) AS total_dollar_volume,
       (SELECT max(ingested_at) FROM bar_feed) AS loaded_at
FROM features f LEFT JOIN ticker_meta m ON f.ticker = m.ticker
GROUP BY 1""")
FACT_DAILY_PRICES_SQL = _with(FEATURES_CTE, """
SELECT ticker, date, open, high, low, close, volume, dollar_volume, daily_return, daily_range,
       daily_range_pct, gap_open, is_up_day, sma_10, sma_20, sma_50, ema_12, ema_26, macd,
       vol_20d, rsi_14, rsi_signal, vwap_20d, bb_upper, bb_lower, bb_width, bb_pct_rank,
       return_zscore, volume_zscore, is_price_anomaly, is_volume_anomaly, is_any_anomaly,
       above_sma20, above_sma50, '1.0.0' AS pipeline_version, clock.run_time AS loaded_at
FROM features, clock""")
SORTED_BARS_SQL = _with(GATED_BARS_CTE, """
SELECT ticker, date, open, high, low, close, volume FROM gated_bars ORDER BY ticker, date""")
LINEAGE_COLUMNS_SQL = _with(GATED_BARS_CTE, """
SELECT ticker, date, source, ingested_at, '1.0.0' AS pipeline_version,
       (SELECT max(ingested_at) FROM bar_feed) AS transformed_at
FROM gated_bars""")
TRADING_CALENDAR_SQL = """
WITH days AS (
  SELECT universe_id, coalesce(lookback_days, 90) AS n,
         CAST(unnest(generate_series(CAST(as_of AS DATE) - INTERVAL 800 DAY,
                                     CAST(as_of AS DATE) - INTERVAL 1 DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS date
  FROM universes)
SELECT universe_id, date FROM days WHERE isodow(date) <= 5
QUALIFY row_number() OVER (PARTITION BY universe_id ORDER BY date DESC) <= n"""
WAREHOUSE_ROW_COUNTS_SQL = _with(GATED_BARS_CTE, """
SELECT 'fact_daily_prices' AS table_name, count(*) AS row_count FROM gated_bars
UNION ALL SELECT 'dim_tickers', count(DISTINCT ticker) FROM gated_bars
UNION ALL SELECT 'analytics_returns', count(DISTINCT ticker) FROM gated_bars
UNION ALL SELECT 'analytics_signals', count(DISTINCT ticker) FROM gated_bars
UNION ALL SELECT 'analytics_sector', count(DISTINCT coalesce(m.sector, 'Unknown'))
  FROM gated_bars g LEFT JOIN ticker_meta m ON g.ticker = m.ticker""")

SECTOR_ROLLUP_SQL = _with(FEATURES_CTE, """
SELECT coalesce(m.sector, 'Unknown') AS sector, f.date, count(*) AS bar_count,
       round(avg(daily_return) * 100, 4) AS avg_return,
       round(sum(close * volume), 0) AS total_dollar_volume
FROM features f LEFT JOIN ticker_meta m ON f.ticker = m.ticker GROUP BY ALL""")
MARKET_MODEL_SQL = _with(FEATURES_CTE, """
SELECT f.ticker, count(m.daily_return) AS paired_days,
       CASE WHEN min(m.daily_return) < max(m.daily_return)
            THEN covar_samp(f.daily_return, m.daily_return)
                 / var_samp(m.daily_return) FILTER (WHERE f.daily_return IS NOT NULL) END AS beta,
       CASE WHEN min(m.daily_return) < max(m.daily_return) AND min(f.daily_return) < max(f.daily_return)
            THEN corr(f.daily_return, m.daily_return) END AS correlation
FROM features f LEFT JOIN features m
  ON m.ticker = 'RQI9A' AND m.date = f.date AND f.daily_return IS NOT NULL
WHERE f.ticker <> 'RQI9A' GROUP BY f.ticker""")
SIGNAL_BACKTEST_SQL = _with(FEATURES_CTE, """,
called AS (
  SELECT k, rsi_signal, CASE WHEN macd > 5e-10 THEN 'bullish' ELSE 'bearish' END AS macd_signal,
    CASE WHEN coalesce(nullif(bb_pct_rank, 0), 0.5) > 0.8 THEN 'overbought'
         WHEN coalesce(nullif(bb_pct_rank, 0), 0.5) < 0.2 THEN 'oversold' ELSE 'neutral' END AS bb_signal,
    lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return,
    lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
  FROM features),
voted AS (
  SELECT *, CASE WHEN (rsi_signal IS NOT NULL AND rsi_signal IN ('neutral', 'strong'))::INT
    + (macd_signal = 'bullish')::INT + (bb_signal = 'neutral')::INT >= 2
    THEN 'bullish' ELSE 'bearish' END AS overall_signal
  FROM called WHERE k >= 20 AND next_date IS NOT NULL)
SELECT signal_name, signal, count(*) AS bars, round(avg(next_return) * 100, 4) AS avg_next_return,
       round(100.0 * count(*) FILTER (WHERE next_return > 0) / count(*), 2) AS win_rate
FROM voted UNPIVOT (signal FOR signal_name IN (rsi_signal, macd_signal, bb_signal, overall_signal))
GROUP BY ALL""")
BACKFILL_REQUESTS_SQL = _with(GATED_BARS_CTE, """,
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM current_bars)),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM current_bars GROUP BY ticker),
open_days AS (
  SELECT s.ticker, d.date, n, c.date IS NOT NULL AS bad
  FROM spans s JOIN days d ON d.date BETWEEN lo AND hi
  LEFT JOIN current_bars c ON c.ticker = s.ticker AND c.date = d.date
  WHERE NOT EXISTS (SELECT 1 FROM gated_bars g WHERE g.ticker = s.ticker AND g.date = d.date)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM open_days)
SELECT ticker, min(date) AS from_date, max(date) AS to_date,
       count(*) FILTER (WHERE NOT bad) AS missing_days, count(*) FILTER (WHERE bad) AS bad_days
FROM runs GROUP BY ticker, run""")

SECTOR_HISTORY_SQL = _with(GATED_BARS_CTE, """,
labelled AS (
  SELECT ticker, date, translate(trim(sector, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sector
  FROM current_bars WHERE trim(sector, ' ') <> ''),
begins AS (
  SELECT * FROM labelled
  QUALIFY sector IS DISTINCT FROM lag(sector) OVER (PARTITION BY ticker ORDER BY date)),
periods AS (
  SELECT ticker, sector, date AS valid_from,
         CAST(lead(date) OVER (PARTITION BY ticker ORDER BY date) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM begins)
SELECT p.*, (SELECT count(*) FROM gated_bars g WHERE g.ticker = p.ticker AND g.date >= p.valid_from
             AND g.date <= coalesce(p.valid_to, DATE '9999-12-31')) AS bars
FROM periods p""")

BAR_PATTERNS_SQL = _with(FEATURES_CTE, """,
falls AS (
  SELECT ticker, date, k, k - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
  FROM features WHERE daily_return < 0),
runs AS (SELECT ticker, min(date) AS from_date, max(k) AS last_k, count(*) AS n FROM falls GROUP BY ticker, run),
turns AS (
  SELECT ticker, date, k, rsi_signal, lead(rsi_signal) OVER w AS next_signal, lead(date) OVER w AS next_date,
         lead(k) OVER w AS next_k
  FROM features WHERE coalesce(rsi_signal, '') NOT IN ('weak', 'neutral')
  WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT 'breakout' AS pattern, r.ticker, r.from_date, f.date AS to_date, n + 1 AS bars
FROM runs r JOIN features f ON f.ticker = r.ticker AND f.k = last_k + 1 WHERE n >= 3 AND close > bb_upper
UNION ALL
SELECT 'recovery', ticker, date, next_date, next_k - k + 1 FROM turns
WHERE rsi_signal = 'oversold' AND next_signal IN ('strong', 'overbought')""")

#: Each month's ranking is computed anew from all bars up to its end.
SHARPE_PORTFOLIO_SQL = _with(GATED_BARS_CTE, """,
bars AS (
  SELECT ticker, date, close, date_trunc('month', date)::DATE AS month,
         close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r
  FROM gated_bars),
months AS (SELECT month, lead(month) OVER (ORDER BY month) AS held_in FROM (SELECT DISTINCT month FROM bars)),
ranked AS (
  SELECT held_in, ticker, arg_max(close, date) AS last_close,
         CASE WHEN stddev_samp(r) > 0 THEN round(avg(r) / stddev_samp(r) * sqrt(252), 4) ELSE 0 END AS sharpe_ratio
  FROM months m JOIN bars b ON b.month <= m.month
  GROUP BY m.month, held_in, ticker HAVING count(*) >= 20 AND max(b.month) = m.month),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY held_in ORDER BY sharpe_ratio DESC, ticker) AS place
  FROM ranked QUALIFY place <= 5),
held AS (
  SELECT held_in, place, ticker, coalesce((SELECT arg_max(close, date) FROM bars b
    WHERE b.ticker = c.ticker AND b.month = c.held_in) / last_close - 1, 0) AS gain
  FROM chosen c),
portfolio AS (
  SELECT m.held_in AS month, coalesce(list(ticker ORDER BY place) FILTER (WHERE ticker IS NOT NULL), []) AS tickers,
         coalesce(avg(gain), 0) AS portfolio_return
  FROM months m LEFT JOIN held h ON h.held_in = m.held_in WHERE m.held_in IS NOT NULL GROUP BY m.held_in)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS growth FROM portfolio""")

#: Both sides go through the feature tables as tickers of their own, the side in front.
VENDOR_SWITCH_REPORT_SQL = _with("""
period AS (SELECT min(CAST(date AS DATE)) AS lo, max(CAST(date AS DATE)) AS hi FROM vendor_bars),
vendor AS (
  SELECT DISTINCT ticker, CAST(date AS DATE) AS date, open, high, low, close, volume FROM vendor_bars
  WHERE NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND volume > 0
    AND high >= low AND open BETWEEN low AND high AND close BETWEEN low AND high AND close > 0),
feed AS (WITH """ + GATED_BARS_CTE + """
  SELECT ticker, date, open, high, low, close, volume FROM gated_bars, period WHERE date BETWEEN lo AND hi),
gated_bars AS (
  SELECT * REPLACE ('f' || ticker AS ticker) FROM feed UNION ALL SELECT * REPLACE ('v' || ticker AS ticker) FROM vendor)
""" + FEATURES_CTE.removeprefix(GATED_BARS_CTE), """,
days AS (
  SELECT ticker, count(*) FILTER (WHERE f.close IS NOT NULL AND v.close IS NOT NULL) AS common_days,
         count(*) FILTER (WHERE v.close IS NULL) AS feed_only_days, count(*) FILTER (WHERE f.close IS NULL) AS vendor_only_days,
         avg(abs(v.close / f.close - 1) * 100) AS mean_gap_pct
  FROM feed f FULL JOIN vendor v USING (ticker, date) GROUP BY ticker)
SELECT d.*, f.overall_signal AS feed_signal, v.overall_signal AS vendor_signal
FROM days d LEFT JOIN signals f ON f.ticker = 'f' || d.ticker LEFT JOIN signals v ON v.ticker = 'v' || d.ticker""")

#: Compares every text with every listed ticker.
TICKER_ALIASES_SQL = """
WITH used AS (
  SELECT ticker FROM bar_feed UNION SELECT ticker FROM vendor_bars
  UNION SELECT unnest(tickers) FROM universes UNION SELECT unnest(tickers) FROM run_requests),
unknown AS (SELECT ticker FROM used WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ticker_meta)),
pairs AS (
  SELECT u.ticker, m.ticker AS listed, damerau_levenshtein(
    translate(trim(u.ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    translate(trim(m.ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS distance
  FROM unknown u, ticker_meta m),
nearest AS (SELECT * FROM pairs WHERE distance <= 1 QUALIFY distance = min(distance) OVER (PARTITION BY ticker))
SELECT u.ticker, count(listed) AS candidates, CAST(min(distance) AS INTEGER) AS distance,
       CASE WHEN count(listed) = 1 THEN min(listed) END AS meta_ticker
FROM unknown u LEFT JOIN nearest n ON n.ticker = u.ticker GROUP BY u.ticker"""

#: Each year's table is merged anew from the deliveries up to the year's end.
STREAM_COMPACTION_SQL = """
WITH years AS (
  SELECT unnest(range(min(year(ingested_at)), max(year(ingested_at)) + 1)) AS snapshot_year FROM bar_feed
),
latest AS (
  SELECT snapshot_year, ticker, TRY_CAST(date AS DATE) AS date, volume, ingested_at
  FROM bar_feed JOIN years ON year(ingested_at) <= snapshot_year
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_year, ticker, TRY_CAST(date AS DATE)
    ORDER BY ingested_at DESC, extract_id DESC) = 1
)
SELECT CAST(snapshot_year AS INTEGER) AS snapshot_year, ticker, count(*) AS bars, max(date) AS last_date,
       CAST(sum(volume) AS BIGINT) AS total_volume, max(ingested_at) AS last_ingested_at
FROM latest GROUP BY snapshot_year, ticker"""

#: Job name -> the SQL statement of its result.
EXPECTED_SQL = {
    name[: -len("_SQL")].lower(): sql
    for name, sql in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(sql, str)
}
