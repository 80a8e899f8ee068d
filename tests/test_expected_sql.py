"""Every job with an SQL statement of its result agrees with DuckDB's answer."""

import pytest

from quantlake import jobs
from quantlake.jobs_sql import EXPECTED_SQL
from tests.compare import compare, duckdb_result

ORDERED = {"sorted_bars", "signal_board", "top_sharpe"}
#: Per-bar feature jobs: at the small scale the fact table covers all of them.
PER_BAR = {
    "above_sma", "anomaly_flags", "bollinger_bands", "bollinger_position", "daily_range",
    "daily_return", "dollar_volume", "ema", "gap_open", "is_up_day", "log_return", "macd",
    "return_zscore", "rolling_volatility", "rsi", "rsi_signal", "sma", "typical_price",
    "volume_zscore", "vwap",
}


@pytest.mark.parametrize("name", sorted(set(EXPECTED_SQL) - PER_BAR))
def test_matches_expected_sql_on_small_scale(spark, sf0001, name):
    got = getattr(jobs, name)(spark, sf0001).toPandas()
    expected = duckdb_result(sf0001, EXPECTED_SQL[name])
    assert compare(got, expected, ordered=name in ORDERED) == []


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).toPandas()
    expected = duckdb_result(odd_dir, EXPECTED_SQL[name])
    assert compare(got, expected, ordered=name in ORDERED) == []
