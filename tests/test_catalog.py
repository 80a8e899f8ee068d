"""The warehouse by table name."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake import jobs, schemas
from quantlake.plans import catalog
from quantlake.plans import warehouse as wh


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS by_name")
    spark.catalog.setCurrentDatabase("by_name")
    yield
    spark.catalog.setCurrentDatabase("default")


def test_names_show_the_last_complete_load(spark, sf0001, scratch_dir, database):
    catalog.create_tables(spark, scratch_dir)
    assert {t.name for t in spark.catalog.listTables()} == set(schemas.WAREHOUSE_TABLES)
    assert all(r["row_count"] == 0 for r in spark.sql(catalog.TABLE_SIZES_SQL).collect())
    staging = jobs.staging_features(spark, sf0001, scratch_dir)
    meta, run_time = jobs.read_meta(spark, sf0001), dt.datetime(2027, 1, 1)
    tables = wh.build_tables(staging, meta, run_time)
    catalog.load_tables(spark, tables, scratch_dir)
    sizes = {r["table_name"]: r["row_count"] for r in spark.sql(catalog.TABLE_SIZES_SQL).collect()}
    assert sizes == {name: df.count() for name, df in tables.items()}
    assert spark.sql(catalog.BEST_SHARPE_SQL).collect() == jobs.top_sharpe(spark, sf0001).collect()
    assert spark.sql(catalog.SIGNAL_BOARD_SQL).collect() == jobs.signal_board(spark, sf0001).collect()

    # A query that began before a reload keeps its rows; the names then show the new ones.
    before = spark.table("dim_tickers")
    fewer = tables["dim_tickers"].orderBy("ticker").limit(3)
    catalog.load_tables(spark, {"dim_tickers": fewer.select(*reversed(fewer.columns))}, scratch_dir)
    assert before.count() == sizes["dim_tickers"] and spark.table("dim_tickers").collect() == fewer.collect()

    # Creating the tables again keeps their rows, and a load that doesn't fit changes nothing.
    catalog.create_tables(spark, scratch_dir)
    unfit = tables["analytics_sector"].withColumn("ticker_count", F.col("ticker_count").cast("int"))
    for wrong in (unfit, tables["analytics_sector"].drop("avg_return"), tables["analytics_sector"].withColumn("more", F.lit(1))):
        with pytest.raises(catalog.SchemaMismatch):
            catalog.load_tables(spark, {"dim_tickers": tables["dim_tickers"], "analytics_sector": wrong}, scratch_dir)
    assert spark.table("dim_tickers").count() == 3
    assert spark.table("analytics_sector").count() == sizes["analytics_sector"]


def test_described_columns_are_those_of_the_queries(spark, sf0001, scratch_dir, database):
    rows = jobs.warehouse_schema(spark, sf0001, scratch_dir).collect()
    for name, query in {"fact_daily_prices": jobs.fact_daily_prices, "dim_tickers": jobs.dim_tickers,
                        "analytics_sector": jobs.analytics_sector}.items():
        found = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["position"])
        result = query(spark, sf0001)
        assert [(r["column_name"], r["data_type"]) for r in found] == [(c, t.upper()) for c, t in result.dtypes]
        assert [r["filled_rows"] for r in found] == list(result.agg(*[F.count(c) for c in result.columns]).first())


def test_folders_of_one_name_have_tables_of_their_own(spark):
    roots = {jobs.lake_root(spark, folder) for folder in ("/a/feed", "/b/feed", "/b/feed/")}
    assert len(roots) == 2
