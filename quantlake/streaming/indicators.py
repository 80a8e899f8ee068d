"""Exponential averages and RSI kept up to date while deliveries stream in.

The stream keeps a small running state for each ticker, from which newer bars go on
without a look at its history. It also keeps the latest delivery of each bar, a year at a
time: a correction, a late bar or one that no longer passes the row rules makes the ticker start
over from them, and only the rows from the changed day on are written again.

Every batch writes the rows it changed as one segment, and a batch that runs again after a
failure rewrites its own. The table is read by taking each bar's row from the last segment that has it.
Every ``snapshot_every`` batches the table is published as a snapshot, so that reads stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from quantlake import schemas
from quantlake.functions import round_to
from quantlake.operators.features import rsi_class
from quantlake.operators.gate import rejection_reason
from quantlake.plans import warehouse as wh
from quantlake.sources.bar_feed import cast_types

FAST, SLOW = 2 / 13, 2 / 27
RSI_PERIOD = 14
SNAPSHOT_EVERY = 50

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_DELIVERED = "ticker string, day int, ingested long, extract long, close double"
_CHANGED = "ticker string, day int, close double, ema_12 double, ema_26 double, rsi double"
_STORED = _CHANGED + ", batch long"
#: A stored bar; its close is NaN if it fails the row rules.
_BAR = np.dtype([("day", "i4"), ("ingested", "i8"), ("extract", "i8"), ("close", "f8")])


class Running(NamedTuple):
    """What the next bar of a ticker needs to know of all earlier ones."""

    day: int = -(1 << 31)
    bars: int = 0
    close: float = 0.0
    ema_12: float = 0.0
    ema_26: float = 0.0
    gain: float = 0.0
    loss: float = 0.0
    #: The RSI of the last bar that moved; 0 until the first fall.
    rsi: float = 0.0

    def follow(self, day: int, close: float) -> Running:
        if not self.bars:
            return Running(day, 1, close, close, close)
        change, kept = close - self.close, 1 - 1 / RSI_PERIOD
        gain, loss = self.gain * kept + max(change, 0.0), self.loss * kept + max(-change, 0.0)
        rsi = self.rsi if change == 0 or loss == 0 else 100 - 100 / (1 + gain / loss)
        return Running(day, self.bars + 1, close, self.ema_12 + FAST * (close - self.ema_12),
                       self.ema_26 + SLOW * (close - self.ema_26), gain, loss, rsi)


def latest(bars: np.ndarray) -> np.ndarray:
    """The latest delivery of each day, in the order of days."""
    bars = bars[np.lexsort((bars["extract"], bars["ingested"], bars["day"]))]
    return bars[np.append(bars["day"][1:] != bars["day"][:-1], True)] if len(bars) else bars


def _as_bars(rows: pd.DataFrame) -> np.ndarray:
    bars = np.empty(len(rows), _BAR)
    for name in _BAR.names:
        bars[name] = rows[name]
    return bars


class TickerIndicators(StatefulProcessor):
    """The indicators of one ticker."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.years = handle.getMapState("years", "year int", "bars binary")
        self.running = handle.getValueState(
            "running", "day int, bars long, close double, ema_12 double, ema_26 double, gain double, loss double, rsi double")

    def close(self) -> None:
        pass

    def _store(self, delivered: np.ndarray) -> np.ndarray:
        """Keep the latest deliveries; return the bars whose close changed, appeared or went."""
        changed = []
        years = delivered["day"].astype("M8[D]").astype("M8[Y]").astype(int)
        for year in np.unique(years).tolist():
            held = self.years.getValue((year,)) if self.years.containsKey((year,)) else None
            old = np.frombuffer(held[0], _BAR) if held else np.empty(0, _BAR)
            new = latest(np.concatenate([old, delivered[years == year]]))
            if len(new) == len(old) and (new.view("V28") == old.view("V28")).all():
                continue
            self.years.updateValue((year,), (new.tobytes(),))
            before = dict(zip(old["day"].tolist(), old["close"].tolist()))
            was = np.array([before.get(day, np.nan) for day in new["day"].tolist()])
            changed.append(new[~((was == new["close"]) | (np.isnan(was) & np.isnan(new["close"])))])
        return np.concatenate(changed) if changed else np.empty(0, _BAR)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        delivered = np.empty(0, _BAR)
        for part in rows:
            delivered = latest(np.concatenate([delivered, _as_bars(part)]))
        changed = self._store(delivered)
        if not len(changed):
            return
        state = Running(*self.running.get()) if self.running.exists() else Running()
        first = int(changed["day"].min())
        if first <= state.day:
            state = Running()
            changed = np.sort(np.concatenate([np.frombuffer(held[0], _BAR) for held in self.years.values()]), order="day")
        found = []
        for day, close in zip(changed["day"].tolist(), changed["close"].tolist()):
            if close == close:
                state = state.follow(day, close)
                rsi = state.rsi if state.bars > RSI_PERIOD else None
                row = (key[0], day, close, state.ema_12, state.ema_26, rsi)
            else:
                row = (key[0], day, None, None, None, None)
            if day >= first:
                found.append(row)
        self.running.update(tuple(state))
        yield pd.DataFrame(found, columns=["ticker", "day", "close", "ema_12", "ema_26", "rsi"]).astype(
            {name: float for name in ("close", "ema_12", "ema_26", "rsi")})


def _one_delivery_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop deliveries that a later one of the same read replaces, before a ticker's rows come together."""
    for rows in batches:
        yield rows.sort_values(["ingested", "extract"]).drop_duplicates(["ticker", "day"], keep="last")


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest row of every bar, with the batch that wrote it; bars that went have a null close."""
    rows = spark.read.schema(_STORED).parquet(f"{table_path}/segments")
    snapshot = wh.current_version(spark, table_path, "snapshots")
    if snapshot:
        merged = spark.read.schema(_STORED).parquet(snapshot)
        rows = rows.where(F.col("batch") > merged.agg(F.max("batch")).first()[0]).unionByName(merged)
    newest = F.max(F.struct("batch", "close", "ema_12", "ema_26", "rsi")).alias("newest")
    return rows.groupBy("ticker", "day").agg(newest).select("ticker", "day", "newest.*")


def read_indicators(spark: SparkSession, table_path: str) -> DataFrame:
    """``ticker, date, close, ema_12, ema_26, rsi_14, rsi_signal`` of all gated bars delivered so far."""
    rows = _stored(spark, table_path).where(F.col("close").isNotNull())
    return rows.select(
        "ticker", F.date_from_unix_date("day").alias("date"), "close", "ema_12", "ema_26",
        round_to("rsi", 2).alias("rsi_14")).withColumn("rsi_signal", rsi_class("rsi_14"))


def start_indicators(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, *,
    processing_time: str | None = None, max_files_per_trigger: int | None = None, snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the stream, or resume it from ``checkpoint_path``.

    The table belongs to its checkpoint, which holds the state behind it. A new checkpoint
    needs a new table folder. Without ``processing_time`` the stream ends when it has read all there is.
    """
    reader = spark.readStream.schema(schemas.BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bars = cast_types(reader.parquet(source_path)).select(
        "ticker", F.unix_date("date").alias("day"), F.unix_micros("ingested_at").alias("ingested"),
        F.col("extract_id").alias("extract"), F.when(rejection_reason().isNull(), F.col("close")).alias("close"))
    changed = bars.mapInPandas(_one_delivery_each, _DELIVERED).groupBy("ticker").transformWithStateInPandas(
        TickerIndicators(), _CHANGED, "Update", "None")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/segments/batch={batch_id}")
        if batch_id and batch_id % snapshot_every == 0:
            wh.replace_table(_stored(batch.sparkSession, table_path), table_path, "snapshots")

    writer = changed.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)  # a query keeps the setting it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_STORE, before)
