"""Streaming upsert of bar deliveries into a keyed bars table.

Deliveries are read as an append-only file stream with the declared feed schema.
Each micro-batch writes the latest delivery of its keys as one segment, named by
the stream that wrote it and by the batch. A key keeps its latest delivery of every
calendar year, so the table can also be read as it stood at the end of a year. The table is read by merging the
segments with the rule of the batch merge (greatest ``ingested_at``, then greatest
``extract_id``), so the order of arrival plays no part and the stream needs no
state. A batch that runs again after a failure rewrites its own segment.

Every ``compact_every`` batches the table is merged into a snapshot, with a list
of the segments in it. Readers take the newest snapshot and every segment that
its list lacks, those of other streams included. A stream that starts over with
a new checkpoint therefore adds to the table and never hides behind a snapshot.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quantlake import schemas
from quantlake.functions.numeric import utc_date
from quantlake.sources.bar_feed import cast_types, current_bars

#: Batches between snapshots of the streamed table.
DEFAULT_COMPACT_EVERY = 50

_SEGMENTS = T.StructType([
    *schemas.RAW_BARS.fields, T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())])


def _read_or_none(read, path: str) -> DataFrame | None:
    try:
        return read(path)
    except AnalysisException:
        return None


def _stored(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame | None]:
    """Segments outside the newest snapshot, and that snapshot."""
    segments = spark.read.schema(_SEGMENTS).parquet(f"{table_path}/segments")
    lists = _read_or_none(spark.read.parquet, f"{table_path}/snapshot_lists/*")
    newest = lists.agg(F.max("snapshot")).first()[0] if lists is not None else None
    if newest is None:
        return segments, None
    merged = lists.where(F.col("snapshot") == newest).select("stream", "batch")
    return segments.join(merged, ["stream", "batch"], "left_anti"), spark.read.parquet(f"{table_path}/snapshots/{newest}")


def _rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Every stored delivery, not merged."""
    columns = schemas.RAW_BARS.fieldNames()
    segments, snapshot = _stored(spark, table_path)
    rows = segments.select(*columns)
    return rows if snapshot is None else rows.unionByName(snapshot.select(*columns))


def _latest_of_years(rows: DataFrame) -> DataFrame:
    """The latest delivery of each key in each UTC calendar ``year``."""
    return current_bars(rows.withColumn("year", F.year(utc_date(F.col("ingested_at")))), per=("year",))


def read_upserted_bars(spark: SparkSession, table_path: str, year: int | None = None) -> DataFrame:
    """The keyed bars table: one row per (ticker, date), its latest delivery.

    With ``year``, the table as of the end of that UTC calendar year: deliveries
    ingested later are left out, whenever the stream brought them.
    """
    rows = _rows(spark, table_path)
    if year is not None:
        rows = rows.where(F.year(utc_date(F.col("ingested_at"))) <= year)
    return current_bars(rows).select(*schemas.RAW_BARS.fieldNames())


def yearly_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """Size and extent of each ticker's bars at the end of every year from the first delivery to the last.

    A delivery is current from its own year until the year before the key's next
    one. Each is counted in those years at once, before anything is shuffled, so
    no year needs a pass of its own.
    """
    latest = _latest_of_years(_rows(spark, table_path))
    final = latest.agg(F.max("year")).first()[0]
    following = F.lead("year").over(Window.partitionBy("ticker", "date").orderBy("year"))
    until = F.coalesce(following - 1, F.lit(final))
    return (
        latest.withColumn("until", until)
        .withColumn("snapshot_year", F.explode(F.sequence("year", "until")))
        .groupBy("snapshot_year", "ticker")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.max("date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def has_loose_segments(spark: SparkSession, table_path: str) -> bool:
    """Whether any segment is missing from the newest snapshot."""
    return not _stored(spark, table_path)[0].isEmpty()


def compact(spark: SparkSession, table_path: str) -> str:
    """Merge the table into a new snapshot; return its name. Reads give the same rows before and after."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    merged = spark.read.schema(_SEGMENTS).parquet(f"{table_path}/segments").select("stream", "batch").distinct().collect()
    bars = _latest_of_years(_rows(spark, table_path)).select(*schemas.RAW_BARS.fieldNames())
    bars.write.mode("errorifexists").parquet(f"{table_path}/snapshots/{name}")
    # One row per batch, written after the snapshot itself: the list publishes it.
    listed = spark.createDataFrame([(name, *row) for row in merged], "snapshot string, stream string, batch long")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{table_path}/snapshot_lists/{name}")
    return name


def _stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """The id that Spark keeps in a checkpoint: it survives restarts and is new for a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint_path}/metadata").first()[0])["id"]


def write_batch(batch: DataFrame, stream: str, batch_id: int, table_path: str, compact_every: int) -> None:
    """Store one batch as its own segment, replacing what an earlier attempt left of it."""
    latest = _latest_of_years(cast_types(batch)).select(*schemas.RAW_BARS.fieldNames())
    latest.write.mode("overwrite").parquet(f"{table_path}/segments/stream={stream}/batch={batch_id}")
    if compact_every and batch_id and batch_id % compact_every == 0:
        compact(batch.sparkSession, table_path)


def start_bar_upsert(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_path``) the upsert stream."""
    reader = spark.readStream.schema(schemas.BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, _stream_id(batch.sparkSession, checkpoint_path), batch_id, table_path, compact_every)

    writer = reader.parquet(source_path).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_bar_upsert(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, **kwargs
) -> DataFrame:
    """Process every delivery available now, then return the keyed table."""
    query = start_bar_upsert(spark, source_path, table_path, checkpoint_path, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_upserted_bars(spark, table_path)
