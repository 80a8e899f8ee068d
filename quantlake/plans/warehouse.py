"""The star-schema warehouse: one fact table, one dimension, three summaries.

Every load writes a table as a new version, a Parquet folder of its own, and then
publishes it with a small marker. Readers look the newest marker up once and keep
that version, so a load never disturbs them, and one that fails midway leaves
the old rows in place. A rerun never adds rows. Old versions stay on disk.

The fact table is built from the feature (staging) table. It holds all that the other
tables need, so they read its written copy and the features are computed once, even
where the staging table itself was never written.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake import PIPELINE_VERSION, schemas
from quantlake.operators.returns import return_summary, top_by_sharpe
from quantlake.operators.sector import dim_tickers, sector_summary
from quantlake.operators.signals import signal_board, signal_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version() -> str:
    """A name that sorts after those given before."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Publish ``df`` as the table's rows; return the folder of this version."""
    version = new_version()
    path = f"{table_path(root, name)}/versions/{version}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    marker = df.sparkSession.createDataFrame([(version,)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{table_path(root, name)}/published/{version}")
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the version published last, or None."""
    try:
        newest = spark.read.text(f"{table_path(root, name)}/published/*").agg(F.max("value")).first()[0]
    except AnalysisException:
        return None
    return newest and f"{table_path(root, name)}/versions/{newest}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_version(spark, root, name)
    if path is None:
        raise LookupError(f"no version of {name} is published in {root}")
    return spark.read.parquet(path)


def stamp(df: DataFrame, run_time, column: str = "loaded_at") -> DataFrame:
    return df.withColumn(column, F.lit(run_time).cast("timestamp"))


def fact_daily_prices(staging: DataFrame, run_time, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per gated bar: prices, volume, 27 features, version, load time."""
    df = staging
    if "pipeline_version" not in df.columns:
        df = df.withColumn("pipeline_version", F.lit(PIPELINE_VERSION))
    df = stamp(df, run_time)
    return df.select(*per, *[c for c in schemas.FACT_COLUMNS if c in df.columns])


def build_tables(staging: DataFrame, meta: DataFrame, run_time, per: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The five warehouse tables as DataFrames (not yet written), for each value of ``per``."""
    return {
        "fact_daily_prices": fact_daily_prices(staging, run_time, per),
        "dim_tickers": stamp(dim_tickers(staging, meta, per), run_time),
        "analytics_returns": stamp(return_summary(staging, per=per), run_time),
        "analytics_sector": stamp(sector_summary(staging, meta, per), run_time),
        "analytics_signals": stamp(signal_table(staging, per=per), run_time),
    }


def load_warehouse(
    spark: SparkSession, staging: DataFrame, meta: DataFrame, root: str, run_time
) -> dict[str, str]:
    """Replace all five tables; return the folder of each new version."""
    fact = replace_table(fact_daily_prices(staging, run_time), root, "fact_daily_prices")
    tables = build_tables(spark.read.parquet(fact), meta, run_time)
    return {name: fact if name == "fact_daily_prices" else replace_table(df, root, name)
            for name, df in tables.items()}


def row_counts(spark: SparkSession, versions: dict[str, str]) -> DataFrame:
    """Row count of each table, from table names and their folders."""
    parts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        for name, path in versions.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_summary(spark: SparkSession, versions: dict[str, str]) -> DataFrame:
    """The closing summary of a load: table sizes, top five Sharpe ratios, signal board.

    ``section`` says which columns a row fills: ``tables`` has ``row_count``,
    ``returns`` the ``rank`` and the return figures, ``signals`` the latest close and
    the calls. ``name`` is the table or ticker.
    """
    sizes = row_counts(spark, versions).select(
        F.lit("tables").alias("section"), F.col("table_name").alias("name"), "row_count")
    # The window ranks the five rows left after the top-k, so it stays tiny.
    rank = F.row_number().over(Window.orderBy(F.col("sharpe_ratio").desc(), "ticker"))
    best = top_by_sharpe(spark.read.parquet(versions["analytics_returns"])).select(
        F.lit("returns").alias("section"), F.col("ticker").alias("name"), rank.cast("int").alias("rank"),
        "sharpe_ratio", "total_return_pct", "win_rate", "annualized_vol")
    board = signal_board(spark.read.parquet(versions["analytics_signals"])).select(
        F.lit("signals").alias("section"), F.col("ticker").alias("name"),
        "latest_close", "rsi_signal", "macd_signal", "overall_signal")
    return sizes.unionByName(best, allowMissingColumns=True).unionByName(board, allowMissingColumns=True)
