"""The warehouse by table name: SQL users query ``fact_daily_prices`` and the other four tables directly.

Each name is a view on one published version of its table. A load writes new versions
first and then turns the names over to them, so a query sees the old load or the
new one and never a mixture. Unlike a table whose folder changes, a view is looked up
anew by every session, and nothing needs to be refreshed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.plans import warehouse as wh

#: Questions that the closing report of a load asks of the tables.
TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.WAREHOUSE_TABLES)
BEST_SHARPE_SQL = """
SELECT ticker, sharpe_ratio, total_return_pct, win_rate, annualized_vol
FROM analytics_returns ORDER BY sharpe_ratio DESC, ticker LIMIT 5"""
SIGNAL_BOARD_SQL = """
SELECT ticker, latest_close, rsi_signal, macd_signal, overall_signal FROM analytics_signals ORDER BY ticker"""


class SchemaMismatch(ValueError):
    """Rows whose columns don't fit their table."""


def fitted(df: DataFrame, name: str) -> DataFrame:
    """The rows with the columns in the table's order; raises :class:`SchemaMismatch` if names or types differ."""
    declared = {f.name: f.dataType.simpleString() for f in schemas.WAREHOUSE_SCHEMAS[name].fields}
    given = dict(df.dtypes)
    if declared != given or len(df.columns) != len(declared):
        differing = sorted(set(declared.items()) ^ set(given.items()))
        raise SchemaMismatch(f"{name}: {differing or 'repeated columns'}")
    return df.select(*declared)


def _show(spark: SparkSession, name: str, path: str) -> None:
    """Turn a name over to a version of its table."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def create_tables(spark: SparkSession, root: str) -> None:
    """Give the five tables their names in the current database, where they are absent.

    A table that ``root`` has a version of keeps its rows; the others are empty.
    """
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        if not spark.catalog.tableExists(name):
            path = wh.current_version(spark, root, name)
            _show(spark, name, path or wh.replace_table(spark.createDataFrame([], schema), root, name))


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Replace the rows of the tables given. A table that doesn't fit refuses the whole load."""
    fitting = {name: fitted(df, name) for name, df in tables.items()}
    written = {name: wh.replace_table(df, root, name) for name, df in fitting.items()}
    for name, path in written.items():
        _show(spark, name, path)


def describe_tables(spark: SparkSession) -> DataFrame:
    """A row for each table and column: its position, type and number of filled rows."""
    parts = []
    for name in schemas.WAREHOUSE_TABLES:
        table = spark.table(name)
        columns = [
            F.struct(F.lit(column).alias("column_name"), F.lit(at).alias("position"), F.lit(kind.upper()).alias("data_type"),
                     F.count(column).alias("filled_rows"))
            for at, (column, kind) in enumerate(table.dtypes, 1)]
        parts.append(table.agg(F.array(*columns).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
