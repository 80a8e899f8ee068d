"""The daily warehouse run.

1. Extract: every delivered bar, typed, with its sector from the metadata, written once.
2. Raw audit: the extract written as CSV and as JSON records (per-run names).
3. Quality gate: the seven checks; any failure stops the run here, before any
   feature work, and leaves every warehouse table as it was.
4. Features: merge deliveries, gate rows, build the staging table and write
   it (Parquet, plus a CSV snapshot).
5. Load: replace the five warehouse tables from the written staging table.
6. Report: one row per table with its row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quantlake.operators.gate import gated_bars
from quantlake.operators.quality import enforce_gate, quality_report
from quantlake.operators.sector import sector_lookup
from quantlake.plans.staging import staging_features, store_staging
from quantlake.plans.warehouse import load_warehouse, row_counts
from quantlake.session import materialize
from quantlake.sources.bar_feed import cast_types, current_bars
from quantlake.sources.sinks import run_folder, save_raw_audit, save_staging_csv


@dataclass(frozen=True)
class RunLayout:
    """Folders of one lake: raw audit, staging and the warehouse."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"


def extract(feed: DataFrame, meta: DataFrame) -> DataFrame:
    """Every delivered bar, typed, with the metadata sector."""
    return sector_lookup(cast_types(feed), meta)


def run_daily_warehouse(
    spark: SparkSession,
    feed: DataFrame,
    meta: DataFrame,
    layout: RunLayout,
    *,
    as_of,
    run_time,
    write_staging_csv: bool = True,
) -> DataFrame:
    """Run the whole job; return the row count of each warehouse table.

    Raises :class:`quantlake.operators.quality.QualityGateError` after the raw
    audit is written when a check fails.
    """
    raw = materialize(extract(feed, meta), "extract")
    save_raw_audit(raw, layout.raw, run_time)
    enforce_gate(quality_report(raw, as_of))

    staging = staging_features(gated_bars(current_bars(raw)), meta, run_time)
    staged = store_staging(staging, run_folder(layout.staging, "market_staging", run_time))
    if write_staging_csv:
        save_staging_csv(staged, layout.staging, run_time)
    return row_counts(spark, load_warehouse(spark, staged, meta, layout.warehouse, run_time))
