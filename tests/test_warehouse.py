"""The daily run, table replacement and the incremental refresh."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quantlake import jobs, schemas
from quantlake.operators.quality import QualityGateError
from quantlake.plans import warehouse as wh
from quantlake.plans.daily_run import RunLayout, run_daily_warehouse


def _clean_feed(spark, data_dir):
    """Gated bars of tickers with at least 20 bars: a feed that passes the gate."""
    g = jobs.gated(spark, data_dir)
    keep = g.groupBy("ticker").count().where("count >= 20").select("ticker")
    return g.join(keep, "ticker", "left_semi").select(
        "ticker", F.date_format("date", "yyyy-MM-dd").alias("date"), "open", "high", "low",
        "close", "volume", F.lit(None).cast("string").alias("sector"), "source",
        "ingested_at", "extract_id")


def _table_rows(spark, root, name):
    return sorted(map(tuple, wh.read_table(spark, root, name).collect()), key=str)


def test_daily_run_passes_on_clean_bars_and_reruns_equal(spark, sf0001, scratch_dir):
    feed = _clean_feed(spark, sf0001)
    meta = jobs.read_meta(spark, sf0001)
    as_of = dt.datetime(2027, 1, 1, 6, 0)
    layout = RunLayout(os.path.join(scratch_dir, "lake"))
    counts = {r["table_name"]: r["row_count"] for r in
              run_daily_warehouse(spark, feed, meta, layout, as_of=as_of, run_time=as_of).collect()}
    n_tickers = feed.select("ticker").distinct().count()
    assert counts["fact_daily_prices"] == feed.count()
    assert counts["dim_tickers"] == counts["analytics_returns"] == n_tickers
    assert counts["analytics_signals"] == n_tickers
    before = {t: _table_rows(spark, layout.warehouse, t) for t in schemas.WAREHOUSE_TABLES}
    run_daily_warehouse(spark, feed, meta, layout, as_of=as_of, run_time=as_of).collect()
    after = {t: _table_rows(spark, layout.warehouse, t) for t in schemas.WAREHOUSE_TABLES}
    assert before == after
    assert len(os.listdir(layout.raw)) == 4  # two runs, CSV and JSON each


def test_failed_gate_writes_raw_audit_and_no_table(spark, sf0001, scratch_dir):
    layout = RunLayout(os.path.join(scratch_dir, "lake"))
    with pytest.raises(QualityGateError):
        run_daily_warehouse(spark, jobs.read_feed(spark, sf0001), jobs.read_meta(spark, sf0001),
                            layout, as_of=dt.datetime(2027, 1, 1), run_time=dt.datetime(2027, 1, 1))
    assert len(os.listdir(layout.raw)) == 2
    assert not os.path.exists(layout.warehouse)
    with pytest.raises(QualityGateError):
        jobs.daily_warehouse_run(spark, sf0001, out_dir=os.path.join(scratch_dir, "b"))


def test_replace_never_appends(spark, sf0001, scratch_dir):
    df = jobs.warehouse_replace(spark, sf0001, out_dir=scratch_dir)
    assert df.count() == df.select("ticker").distinct().count()
    assert df.count() == jobs.gated(spark, sf0001).select("ticker").distinct().count()


def test_loaded_tables_have_the_declared_schemas(spark, sf0001, scratch_dir):
    staged = jobs.features(spark, sf0001).withColumn("sector", F.lit("S"))
    versions = wh.load_warehouse(spark, staged, jobs.read_meta(spark, sf0001), scratch_dir, dt.datetime(2027, 1, 1))
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        got = wh.read_table(spark, scratch_dir, name)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in schema], name
        assert got.count() == spark.read.parquet(versions[name]).count()


def test_readers_keep_their_version_and_failed_loads_change_nothing(spark, scratch_dir):
    wh.replace_table(spark.range(3), scratch_dir, "numbers")
    old = wh.read_table(spark, scratch_dir, "numbers")
    wh.replace_table(spark.range(5), scratch_dir, "numbers")
    assert (old.count(), wh.read_table(spark, scratch_dir, "numbers").count()) == (3, 5)
    with pytest.raises(Exception):
        wh.replace_table(spark.range(9).select(F.raise_error("stop").alias("id")), scratch_dir, "numbers")
    assert wh.read_table(spark, scratch_dir, "numbers").count() == 5
    with pytest.raises(LookupError):
        wh.read_table(spark, scratch_dir, "letters")


def test_warehouse_jobs_run_side_by_side_on_one_folder(spark, sf0001, scratch_dir):
    bars = jobs.gated(spark, sf0001)
    tickers = bars.select("ticker").distinct().count()
    run = lambda job: job(spark, sf0001, out_dir=scratch_dir).collect()
    with ThreadPoolExecutor(4) as pool:
        load, counts, summary, replaced = pool.map(run, (
            jobs.warehouse_load, jobs.warehouse_row_counts, jobs.warehouse_summary, jobs.warehouse_replace))
    expected = {"fact_daily_prices": bars.count(), "dim_tickers": tickers, "analytics_returns": tickers,
                "analytics_signals": tickers}
    for rows in (load, counts):
        assert expected.items() <= {r["table_name"]: r["row_count"] for r in rows}.items()
    assert len(replaced) == tickers
    sections = {s: [r for r in summary if r["section"] == s] for s in ("tables", "returns", "signals")}
    assert expected.items() <= {r["name"]: r["row_count"] for r in sections["tables"]}.items()
    best = [(r["ticker"], r["sharpe_ratio"]) for r in jobs.top_sharpe(spark, sf0001).collect()]
    assert [(r["name"], r["sharpe_ratio"]) for r in sorted(sections["returns"], key=lambda r: r["rank"])] == best
    assert len(sections["signals"]) == tickers
