"""Declared schemas of the inputs and outputs.

Inputs are always read with these schemas: no inference, so a reader on a
cluster never samples files and a drifting file fails loudly at the scan.
"""

from pyspark.sql import types as T

REQUIRED_BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")

#: One delivered bar as the structured feed stores it (date still text).
BAR_FEED = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("extract_id", T.LongType()),
    ]
)

#: Typed raw bars: BAR_FEED with a DATE column.
RAW_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("extract_id", T.LongType()),
    ]
)

TICKER_META = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("exchange", T.StringType()),
    ]
)

UNIVERSES = T.StructType(
    [
        T.StructField("universe_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)

#: End-of-day bars as a vendor offers them (date as text).
VENDOR_BARS = T.StructType(BAR_FEED.fields[:7])

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

#: Columns of the fact table, in order.
FACT_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "volume",
    "dollar_volume", "daily_return", "daily_range", "daily_range_pct",
    "gap_open", "is_up_day", "sma_10", "sma_20", "sma_50",
    "ema_12", "ema_26", "macd", "vol_20d", "rsi_14", "rsi_signal",
    "vwap_20d", "bb_upper", "bb_lower", "bb_width", "bb_pct_rank",
    "return_zscore", "volume_zscore", "is_price_anomaly",
    "is_volume_anomaly", "is_any_anomaly", "above_sma20", "above_sma50",
    "pipeline_version", "loaded_at",
)

WAREHOUSE_TABLES = (
    "fact_daily_prices", "dim_tickers", "analytics_returns",
    "analytics_sector", "analytics_signals",
)

DIM_TICKERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ANALYTICS_RETURNS = T.StructType(
    [T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "avg_daily_return", "return_std", "sharpe_ratio", "total_return_pct",
        "max_drawdown_pct", "annualized_vol")]
    + [T.StructField("up_days", T.LongType()), T.StructField("down_days", T.LongType())]
    + [T.StructField("win_rate", T.DoubleType()),
       T.StructField("avg_dollar_volume", T.DoubleType()),
       T.StructField("loaded_at", T.TimestampType())]
)

ANALYTICS_SECTOR = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("ticker_count", T.LongType()),
        T.StructField("avg_return", T.DoubleType()),
        T.StructField("avg_volatility", T.DoubleType()),
        T.StructField("total_dollar_volume", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ANALYTICS_SIGNALS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("latest_close", T.DoubleType()),
        T.StructField("latest_rsi", T.DoubleType()),
        T.StructField("rsi_signal", T.StringType()),
        T.StructField("latest_macd", T.DoubleType()),
        T.StructField("macd_signal", T.StringType()),
        T.StructField("bb_pct_rank", T.DoubleType()),
        T.StructField("bb_signal", T.StringType()),
        T.StructField("anomaly_days", T.LongType()),
        T.StructField("overall_signal", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ROW_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


_INT_FACT_COLUMNS = {
    "is_up_day", "is_price_anomaly", "is_volume_anomaly", "is_any_anomaly",
    "above_sma20", "above_sma50",
}
_TEXT_FACT_COLUMNS = {"ticker", "rsi_signal", "pipeline_version"}


def _fact_type(name: str) -> T.DataType:
    if name in _TEXT_FACT_COLUMNS:
        return T.StringType()
    if name in _INT_FACT_COLUMNS:
        return T.IntegerType()
    if name == "date":
        return T.DateType()
    if name == "volume":
        return T.LongType()
    if name == "loaded_at":
        return T.TimestampType()
    return T.DoubleType()


FACT_DAILY_PRICES = T.StructType([T.StructField(c, _fact_type(c)) for c in FACT_COLUMNS])

#: Declared schema of each warehouse table.
WAREHOUSE_SCHEMAS = {
    "fact_daily_prices": FACT_DAILY_PRICES,
    "dim_tickers": DIM_TICKERS,
    "analytics_returns": ANALYTICS_RETURNS,
    "analytics_sector": ANALYTICS_SECTOR,
    "analytics_signals": ANALYTICS_SIGNALS,
}
