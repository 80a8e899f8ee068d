"""Entry points: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as Parquet
(``bar_feed.parquet``, ``ticker_meta.parquet``, ``universes.parquet``,
``feed_lines.parquet``). Every function builds a lazy DataFrame over the
whole tables; nothing is sampled or capped.

Parameters. Jobs that stamp a run time or test freshness accept ``as_of`` and
``run_time``. When they are not given, both default to the newest
``ingested_at`` of the feed: the run is taken to happen as the last extract
lands, which keeps reruns on equal inputs equal.

Outputs. Jobs that write (sinks, staging, warehouse, quarantine, stream
state) write under ``out_dir``; by default a folder named after the input
folder inside the session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators import quality, research
from quantlake.operators.features import add_features, stamp_lineage
from quantlake.operators.gate import bar_quarantine as _bar_quarantine
from quantlake.operators.gate import gated_bars as _gated_bars
from quantlake.operators.returns import add_growth, return_summary, top_by_sharpe
from quantlake.operators.sector import dim_tickers as _dim_tickers
from quantlake.operators.sector import sector_lookup as _sector_lookup
from quantlake.operators.sector import sector_periods, sector_summary
from quantlake.operators.signals import latest_snapshot as _latest_snapshot
from quantlake.operators.signals import signal_board as _signal_board
from quantlake.operators.signals import signal_table
from quantlake.plans import warehouse as wh
from quantlake.plans.daily_run import RunLayout, extract, run_daily_warehouse
from quantlake.plans.staging import staging_features as _staging_features
from quantlake.plans.staging import read_staging, write_staging
from quantlake.session import output_root
from quantlake.sources import sinks
from quantlake.sources.bar_feed import cast_types as _cast_types
from quantlake.sources.bar_feed import PRICE_VALUE_COLUMNS, current_bars, read_bar_feed, read_stored_bars, ticker_series


# ── inputs and defaults ────────────────────────────────────────────────────


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_feed(spark, table(data_dir, "bar_feed"))


def read_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TICKER_META).parquet(table(data_dir, "ticker_meta"))


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cast_types(read_feed(spark, data_dir))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar, typed; columns that the file lacks stay absent."""
    return _cast_types(read_stored_bars(spark, table(data_dir, "bar_feed")))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(raw_bars(spark, data_dir))


def gated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gated_bars(current(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated bars with their features, merged from prices and volume only."""
    lean = ticker_series(raw_bars(spark, data_dir), PRICE_VALUE_COLUMNS)
    return add_features(_gated_bars(lean))


def feed_clock(spark: SparkSession, data_dir: str) -> _dt.datetime:
    """Newest ``ingested_at`` of the feed (the default as_of and run time)."""
    value = read_feed(spark, data_dir).agg(F.max("ingested_at")).first()[0]
    return value or _dt.datetime(1970, 1, 1)


def _clock(spark, data_dir, as_of=None, run_time=None):
    if as_of is None or run_time is None:
        default = feed_clock(spark, data_dir)
        as_of = default if as_of is None else as_of
        run_time = default if run_time is None else run_time
    return as_of, run_time


def lake_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    folder = data_dir.rstrip("/")
    # Two input folders can have one last name; the digest keeps their tables apart.
    digest = hashlib.sha256(folder.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/quantlake/{os.path.basename(folder) or 'data'}-{digest}"


def _per_bar(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("ticker", "date", *cols)


# ── merge, gate, typing ────────────────────────────────────────────────────


def bar_feed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each (ticker, date): its latest delivery."""
    return current(spark, data_dir)


def gated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars that pass the row-level rules."""
    return gated(spark, data_dir)


def bar_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   run_time=None) -> DataFrame:
    """Current bars failing a row rule, written apart and read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    folder = sinks.run_folder(f"{lake_root(spark, data_dir, out_dir)}/quarantine",
                              "bars", run_time)
    _bar_quarantine(current(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered bar, typed."""
    return raw_bars(spark, data_dir)


def lineage_columns(spark: SparkSession, data_dir: str, run_time=None) -> DataFrame:
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return stamp_lineage(gated(spark, data_dir), run_time).select(
        "ticker", "date", "source", "ingested_at", "pipeline_version", "transformed_at"
    )


def sector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sector_lookup(gated(spark, data_dir), read_meta(spark, data_dir)).select(
        "ticker", "date", "sector"
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("ticker").cast("bigint").alias("ticker_count"),
    )


def sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated bars ordered by ticker, then date."""
    return gated(spark, data_dir).select(*schemas.REQUIRED_BAR_COLUMNS).orderBy("ticker", "date")


# ── per-bar features ───────────────────────────────────────────────────────


def daily_range(spark, data_dir):
    return _per_bar(features(spark, data_dir), "daily_range", "daily_range_pct")


def dollar_volume(spark, data_dir):
    return _per_bar(features(spark, data_dir), "dollar_volume")


def is_up_day(spark, data_dir):
    return _per_bar(features(spark, data_dir), "is_up_day")


def typical_price(spark, data_dir):
    return _per_bar(features(spark, data_dir), "typical_price")


def daily_return(spark, data_dir):
    return _per_bar(features(spark, data_dir), "daily_return")


def log_return(spark, data_dir):
    return _per_bar(features(spark, data_dir), "log_return")


def gap_open(spark, data_dir):
    return _per_bar(features(spark, data_dir), "gap_open")


def sma(spark, data_dir):
    return _per_bar(features(spark, data_dir), "sma_10", "sma_20", "sma_50")


def above_sma(spark, data_dir):
    return _per_bar(features(spark, data_dir), "above_sma20", "above_sma50")


def ema(spark, data_dir):
    return _per_bar(features(spark, data_dir), "ema_12", "ema_26")


def macd(spark, data_dir):
    return _per_bar(features(spark, data_dir), "macd")


def rolling_volatility(spark, data_dir):
    return _per_bar(features(spark, data_dir), "vol_20d")


def rsi(spark, data_dir):
    return _per_bar(features(spark, data_dir), "rsi_14")


def rsi_signal(spark, data_dir):
    return _per_bar(features(spark, data_dir), "rsi_signal")


def vwap(spark, data_dir):
    return _per_bar(features(spark, data_dir), "vwap_20d")


def bollinger_bands(spark, data_dir):
    return _per_bar(features(spark, data_dir), "bb_mid", "bb_upper", "bb_lower")


def bollinger_position(spark, data_dir):
    return _per_bar(features(spark, data_dir), "bb_width", "bb_pct_rank")


def return_zscore(spark, data_dir):
    return _per_bar(features(spark, data_dir), "return_zscore")


def volume_zscore(spark, data_dir):
    return _per_bar(features(spark, data_dir), "volume_zscore")


def anomaly_flags(spark, data_dir):
    return _per_bar(features(spark, data_dir), "is_price_anomaly", "is_volume_anomaly",
                    "is_any_anomaly")


def cumulative_growth(spark, data_dir):
    return _per_bar(add_growth(features(spark, data_dir)), "growth").where(
        F.col("growth").isNotNull()
    )


def drawdown(spark, data_dir):
    return _per_bar(add_growth(features(spark, data_dir)), "drawdown").where(
        F.col("drawdown").isNotNull()
    )


def staging_features(spark, data_dir, out_dir=None, run_time=None):
    """Build the staging table, write it (Parquet) and return it read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    bars = _gated_bars(ticker_series(raw_bars(spark, data_dir), (*PRICE_VALUE_COLUMNS, "source")))
    staging = _staging_features(bars, read_meta(spark, data_dir), run_time)
    path = write_staging(staging, sinks.run_folder(
        f"{lake_root(spark, data_dir, out_dir)}/staging", "market_staging", run_time))
    return read_staging(spark, path)


# ── per-ticker summaries ───────────────────────────────────────────────────


def _returns(spark, data_dir):
    return return_summary(features(spark, data_dir))


def return_stats(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "avg_daily_return", "return_std",
                                            "annualized_vol")


def sharpe_ratio(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "sharpe_ratio")


def total_return(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "total_return_pct")


def max_drawdown(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "max_drawdown_pct")


def win_rate(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "up_days", "down_days", "win_rate")


def avg_dollar_volume(spark, data_dir):
    return _returns(spark, data_dir).select("ticker", "avg_dollar_volume")


def analytics_returns(spark, data_dir, run_time=None):
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return wh.stamp(_returns(spark, data_dir), run_time)


def analytics_sector(spark, data_dir, run_time=None):
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return wh.stamp(sector_summary(features(spark, data_dir), read_meta(spark, data_dir)), run_time)


def latest_snapshot(spark, data_dir):
    return _latest_snapshot(features(spark, data_dir))


def anomaly_days(spark, data_dir):
    return signal_table(features(spark, data_dir)).select("ticker", "anomaly_days")


def macd_signal(spark, data_dir):
    return signal_table(features(spark, data_dir)).select("ticker", "macd_signal")


def bb_signal(spark, data_dir):
    return signal_table(features(spark, data_dir)).select("ticker", "bb_signal")


def overall_signal(spark, data_dir):
    return signal_table(features(spark, data_dir)).select("ticker", "overall_signal")


def analytics_signals(spark, data_dir, run_time=None):
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return wh.stamp(signal_table(features(spark, data_dir)), run_time)


def dim_tickers(spark, data_dir, run_time=None):
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return wh.stamp(_dim_tickers(gated(spark, data_dir), read_meta(spark, data_dir)), run_time)


def fact_daily_prices(spark, data_dir, run_time=None):
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    return wh.fact_daily_prices(features(spark, data_dir), run_time)


def top_sharpe(spark, data_dir):
    return top_by_sharpe(_returns(spark, data_dir))


def signal_board(spark, data_dir):
    return _signal_board(signal_table(features(spark, data_dir)))


# ── analyses ───────────────────────────────────────────────────────────────


def sector_rollup(spark, data_dir):
    """Per sector and trading day: bars, mean return and traded value."""
    return research.sector_rollup(features(spark, data_dir), read_meta(spark, data_dir))


def market_model(spark, data_dir, benchmark: str = research.BENCHMARK):
    """Beta and correlation of each ticker against the benchmark symbol."""
    return research.market_model(features(spark, data_dir), benchmark)


def signal_backtest(spark, data_dir):
    """Mean next return and win rate after each trading signal."""
    return research.signal_backtest(features(spark, data_dir))


def backfill_requests(spark, data_dir):
    """Ranges of trading days to extract again, per ticker."""
    return research.backfill_requests(current(spark, data_dir))


def restatement_report(spark, data_dir):
    """Each ticker's return figures from first deliveries against the current ones."""
    first, now = research.first_bars(raw_bars(spark, data_dir)), current(spark, data_dir)

    def figures(bars, side):
        summary = return_summary(add_features(_gated_bars(bars)))
        return summary.select("ticker", F.col("total_return_pct").alias(f"{side}_total_return_pct"),
                              F.col("sharpe_ratio").alias(f"{side}_sharpe_ratio"))

    report = research.restated_days(first, now).join(figures(first, "first"), "ticker", "left").join(
        figures(now, "current"), "ticker", "left")
    return report.select("ticker", "bars", "restated_bars", "first_total_return_pct", "current_total_return_pct",
                         "first_sharpe_ratio", "current_sharpe_ratio")


# ── quality checks ─────────────────────────────────────────────────────────


def schema_completeness(spark, data_dir):
    return quality.schema_completeness(spark, stored_bars(spark, data_dir))


def null_values(spark, data_dir):
    return quality.null_counts(stored_bars(spark, data_dir))


def price_integrity(spark, data_dir):
    return quality.price_integrity(stored_bars(spark, data_dir))


def volume_positive(spark, data_dir):
    return quality.volume_positive(stored_bars(spark, data_dir))


def minimum_row_count(spark, data_dir):
    return quality.short_tickers(stored_bars(spark, data_dir))


def data_freshness(spark, data_dir, as_of=None):
    as_of, _ = _clock(spark, data_dir, as_of=as_of, run_time=as_of)
    return quality.data_freshness(stored_bars(spark, data_dir), as_of)


def no_duplicates(spark, data_dir):
    return quality.no_duplicates(stored_bars(spark, data_dir))


def quality_report(spark, data_dir, as_of=None):
    as_of, _ = _clock(spark, data_dir, as_of=as_of, run_time=as_of)
    return quality.quality_report(stored_bars(spark, data_dir), as_of)


def quality_gate(spark, data_dir, as_of=None, run_time=None):
    """The gate summary row. Use :func:`quality.enforce_gate` to stop a run."""
    as_of, run_time = _clock(spark, data_dir, as_of, run_time)
    return quality.gate_summary(quality.quality_report(stored_bars(spark, data_dir), as_of), run_time)


def quality_report_current(spark, data_dir, as_of=None):
    """The seven checks on the merged current bars, with what each one counted."""
    as_of, _ = _clock(spark, data_dir, as_of=as_of, run_time=as_of)
    stored = stored_bars(spark, data_dir)
    if not {"ticker", "date"} <= set(stored.columns):
        return quality.quality_findings(stored, as_of, "current")
    return quality.quality_findings(current_bars(stored), as_of, "current")


def sector_history(spark, data_dir):
    """Each ticker's sectors as delivered, with their dates of validity."""
    return sector_periods(current(spark, data_dir))


# ── return analyses ────────────────────────────────────────────────────────


def return_quantiles(spark, data_dir, out_dir=None, run_time=None):
    """Loss levels of every month, year and the whole history, from monthly summaries stored on the way."""
    from quantlake.plans.return_levels import loss_levels, monthly_summaries

    root = f"{lake_root(spark, data_dir, out_dir)}/summaries"
    return loss_levels(spark.read.parquet(wh.replace_table(
        monthly_summaries(features(spark, data_dir)), root, "monthly_returns")))


def regime_changes(spark, data_dir):
    """Each ticker's stretches of steady volatility."""
    from quantlake.operators.regimes import volatility_regimes

    return volatility_regimes(features(spark, data_dir))


def bar_patterns(spark, data_dir):
    """Breakouts after falls and recoveries from oversold."""
    from quantlake.operators.patterns import bar_patterns as _patterns

    return _patterns(features(spark, data_dir))


def sharpe_portfolio(spark, data_dir):
    """Growth of a portfolio that holds the best Sharpe ratios, chosen anew each month."""
    from quantlake.operators.portfolio import sharpe_portfolio as _portfolio

    return _portfolio(features(spark, data_dir))


def peer_tickers(spark, data_dir):
    """The ten tickers whose returns correlate most with each ticker's."""
    from quantlake.operators.peers import peer_tickers as _peers

    return _peers(features(spark, data_dir))


# ── sinks and warehouse ────────────────────────────────────────────────────


def raw_csv_sink(spark, data_dir, out_dir=None, run_time=None):
    """Write typed raw bars as CSV under a per-run folder; return it read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    folder = sinks.run_folder(f"{lake_root(spark, data_dir, out_dir)}/raw", "market_raw_csv",
                              run_time)
    sinks.write_csv(raw_bars(spark, data_dir), folder)
    return sinks.read_csv(spark, folder, schemas.RAW_BARS)


def raw_json_sink(spark, data_dir, out_dir=None, run_time=None):
    """Write typed raw bars as JSON records under a per-run folder; read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    folder = sinks.run_folder(f"{lake_root(spark, data_dir, out_dir)}/raw", "market_raw_json",
                              run_time)
    sinks.write_json(raw_bars(spark, data_dir), folder)
    return sinks.read_json(spark, folder, schemas.RAW_BARS)


def staging_csv_sink(spark, data_dir, out_dir=None, run_time=None):
    """Write the staging table as CSV with a header; return it read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    staged = staging_features(spark, data_dir, out_dir, run_time)
    folder = sinks.save_staging_csv(staged, f"{lake_root(spark, data_dir, out_dir)}/staging",
                                    run_time)
    return sinks.read_csv(spark, folder, staged.schema)


def _load(spark, data_dir, out_dir, run_time) -> dict[str, str]:
    """Build and publish the five tables; return the folder of each."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    layout = RunLayout(lake_root(spark, data_dir, out_dir))
    staged = staging_features(spark, data_dir, out_dir, run_time)
    return wh.load_warehouse(spark, staged, read_meta(spark, data_dir), layout.warehouse, run_time)


def warehouse_load(spark, data_dir, out_dir=None, run_time=None):
    """Replace the five tables from the staging table; one row per table."""
    versions = _load(spark, data_dir, out_dir, run_time)
    paths = F.create_map(*[F.lit(x) for entry in versions.items() for x in entry])
    return wh.row_counts(spark, versions).withColumn("path", paths[F.col("table_name")])


def warehouse_row_counts(spark, data_dir, out_dir=None, run_time=None):
    return wh.row_counts(spark, _load(spark, data_dir, out_dir, run_time))


def warehouse_summary(spark, data_dir, out_dir=None, run_time=None):
    return wh.warehouse_summary(spark, _load(spark, data_dir, out_dir, run_time))


def warehouse_replace(spark, data_dir, out_dir=None, run_time=None):
    """Write dim_tickers twice by replacement; return the table read back."""
    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    root = f"{lake_root(spark, data_dir, out_dir)}/warehouse"
    dim = wh.stamp(_dim_tickers(gated(spark, data_dir), read_meta(spark, data_dir)), run_time)
    wh.replace_table(dim, root, "dim_tickers")
    return spark.read.parquet(wh.replace_table(dim, root, "dim_tickers"))


def warehouse_schema(spark, data_dir, out_dir=None, run_time=None):
    """Create the five tables by name, load them, and describe their columns as SQL users see them."""
    from quantlake.plans import catalog

    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    root = RunLayout(lake_root(spark, data_dir, out_dir)).warehouse
    catalog.create_tables(spark, root)
    staged = staging_features(spark, data_dir, out_dir, run_time)
    catalog.load_tables(spark, wh.build_tables(staged, read_meta(spark, data_dir), run_time), root)
    return catalog.describe_tables(spark)


def warehouse_changes(spark, data_dir, out_dir=None, days: int = 365):
    """Publish the warehouse as it stood ``days`` before the newest delivery and as it is now; return what differs."""
    from quantlake.plans.changes import warehouse_changes as _changes

    now = feed_clock(spark, data_dir)
    root = f"{lake_root(spark, data_dir, out_dir)}/history/{wh.new_version()}"
    feed, meta = raw_bars(spark, data_dir), read_meta(spark, data_dir)

    def published(delivered):
        bars = _gated_bars(ticker_series(delivered, PRICE_VALUE_COLUMNS))
        return wh.load_warehouse(spark, add_features(bars), meta, f"{root}/warehouse", now)

    earlier = feed.where(F.col("ingested_at") < F.lit(now - _dt.timedelta(days=days)))
    return _changes(spark, published(earlier), published(feed))


def daily_warehouse_run(spark, data_dir, out_dir=None, as_of=None, run_time=None):
    """The whole daily run; one row per warehouse table.

    Raises :class:`quality.QualityGateError` when a check fails: the raw audit has
    been written then and no table was touched.
    """
    as_of, run_time = _clock(spark, data_dir, as_of, run_time)
    layout = RunLayout(lake_root(spark, data_dir, out_dir))
    return run_daily_warehouse(spark, read_feed(spark, data_dir), read_meta(spark, data_dir),
                               layout, as_of=as_of, run_time=run_time)


def daily_extract(spark, data_dir):
    """The extract the daily run gates: every delivered bar with its sector."""
    return extract(read_feed(spark, data_dir), read_meta(spark, data_dir))


# ── text extracts ──────────────────────────────────────────────────────────


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED_LINES).parquet(table(data_dir, "feed_lines"))


def _classified(spark, data_dir):
    from quantlake.sources.feed_lines import classify_lines

    return classify_lines(read_feed_lines(spark, data_dir))


def _store_lines(spark, data_dir, out_dir, run_time):
    from quantlake.sources.feed_lines import store_classified

    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    folder = sinks.run_folder(f"{lake_root(spark, data_dir, out_dir)}/feed_lines",
                              "classified", run_time)
    return store_classified(read_feed_lines(spark, data_dir), folder)


def feed_lines_parse(spark, data_dir, out_dir=None, run_time=None):
    """Typed bars parsed from the text extracts; bad lines go to quarantine."""
    from quantlake.sources.feed_lines import read_classified

    return read_classified(spark, _store_lines(spark, data_dir, out_dir, run_time), "parsed")


def feed_lines_rejects(spark, data_dir, out_dir=None, run_time=None):
    """The quarantined extract lines with their reason, read back."""
    from quantlake.sources.feed_lines import read_classified

    return read_classified(spark, _store_lines(spark, data_dir, out_dir, run_time), "rejected")


def union_feeds(spark, data_dir, out_dir=None, run_time=None):
    """Structured deliveries and parsed text extracts in one raw bar table."""
    from quantlake.sources.feed_lines import read_classified
    from quantlake.sources.feed_lines import union_feeds as _union

    folder = _store_lines(spark, data_dir, out_dir, run_time)
    return _union(raw_bars(spark, data_dir), read_classified(spark, folder, "parsed"))


# ── universes ──────────────────────────────────────────────────────────────


def read_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.UNIVERSES).parquet(table(data_dir, "universes"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RUN_REQUESTS).parquet(table(data_dir, "run_requests"))


def read_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.VENDOR_BARS).parquet(table(data_dir, "vendor_bars"))


def trading_calendar(spark, data_dir):
    """Each universe's lookback window of weekdays before its as_of date."""
    from quantlake.sources.universes import trading_calendar as _calendar

    return _calendar(read_universes(spark, data_dir))


def universe_extract(spark, data_dir, out_dir=None, run_time=None):
    """Current bars of each universe inside its window; raw audit written."""
    from quantlake.session import materialize
    from quantlake.sources.universes import feed_for_universes, universe_members
    from quantlake.sources.universes import universe_extract as _extract

    _, run_time = _clock(spark, data_dir, run_time=run_time, as_of=run_time)
    universes = read_universes(spark, data_dir)
    feed = feed_for_universes(read_feed(spark, data_dir), universe_members(universes))
    # Computed once: the two audit files and the result read the written copy.
    extracted = materialize(_extract(universes, current_bars(_cast_types(feed)),
                                     read_meta(spark, data_dir)), "universe_extract")
    sinks.save_raw_audit(extracted, f"{lake_root(spark, data_dir, out_dir)}/raw/universes",
                         run_time)
    return extracted


def universe_warehouse_run(spark, data_dir, out_dir=None):
    """The whole daily job for every requested run; one row per run with its outcome."""
    from quantlake.plans.universe_runs import run_universes

    root = f"{lake_root(spark, data_dir, out_dir)}/universe_runs"
    return run_universes(spark, read_requests(spark, data_dir), read_vendor_bars(spark, data_dir),
                         read_meta(spark, data_dir), root)


def vendor_switch_report(spark, data_dir):
    """The vendor's bars against the feed's: coverage, price gaps and the signal of each."""
    from quantlake.operators.vendors import vendor_switch_report as _report

    return _report(current(spark, data_dir), _cast_types(read_vendor_bars(spark, data_dir)))


def ticker_aliases(spark, data_dir):
    """The listed ticker that was probably meant by each delivered or requested one without metadata."""
    from quantlake.operators.aliases import listed_tickers
    from quantlake.operators.aliases import ticker_aliases as _aliases

    used = listed_tickers([read_feed(spark, data_dir), read_vendor_bars(spark, data_dir)],
                          [read_universes(spark, data_dir), read_requests(spark, data_dir)])
    return _aliases(used, read_meta(spark, data_dir))


# ── streaming ──────────────────────────────────────────────────────────────


def feed_files(data_dir: str) -> str:
    """A glob that names the feed's files inside the input folder."""
    return f"{data_dir.rstrip('/')}/bar_feed*.parquet"


def bar_feed_stream_upsert(spark, data_dir, out_dir=None):
    """Stream the feed into the keyed bars table; return the table.

    The stream's progress is kept beside the table, so running this again, in any
    session, resumes instead of starting over.
    """
    from quantlake.streaming.upsert import run_bar_upsert

    root = f"{lake_root(spark, data_dir, out_dir)}/stream"
    return run_bar_upsert(spark, feed_files(data_dir), f"{root}/bars", f"{root}/progress")


def stream_compaction(spark, data_dir, out_dir=None, compact_every=10):
    """Stream the feed into a table kept compact; return each ticker's bars at the end of every year."""
    from quantlake.streaming.upsert import compact, has_loose_segments, run_bar_upsert, yearly_summary

    root = f"{lake_root(spark, data_dir, out_dir)}/compact_stream"
    bars = f"{root}/bars"
    run_bar_upsert(spark, feed_files(data_dir), bars, f"{root}/progress", compact_every=compact_every)
    if has_loose_segments(spark, bars):
        compact(spark, bars)
    return yearly_summary(spark, bars)


def streaming_indicators(spark, data_dir, out_dir=None):
    """Stream the feed into each ticker's averages and RSI; return them for all gated bars.

    The stream's progress and state are kept beside the table, so running this again resumes.
    """
    from quantlake.streaming.indicators import read_indicators, start_indicators

    root = f"{lake_root(spark, data_dir, out_dir)}/indicators"
    start_indicators(spark, feed_files(data_dir), f"{root}/table", f"{root}/progress").awaitTermination()
    return read_indicators(spark, f"{root}/table")
