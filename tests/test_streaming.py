"""The streaming upsert survives a stop and restart and equals the batch merge."""

import os

from pyspark.sql import functions as F

from quantlake.sources.bar_feed import cast_types, current_bars, load_current_bars
from quantlake.streaming.upsert import read_upserted_bars, start_bar_upsert, write_batch


def test_restart_gives_the_batch_result(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet"))
    source = os.path.join(scratch_dir, "incoming")
    # Deliveries arrive in several files, newest first, so older versions land late.
    parts = feed.withColumn("_part", F.pmod(F.hash("extract_id"), F.lit(4)))
    for i in (3, 2):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
    table = os.path.join(scratch_dir, "bars")
    ckpt = os.path.join(scratch_dir, "ckpt")
    q = start_bar_upsert(spark, source, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = read_upserted_bars(spark, table).count()
    for i in (1, 0):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
    q = start_bar_upsert(spark, source, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_upserted_bars(spark, table)
    want = load_current_bars(spark, os.path.join(sf0001, "bar_feed.parquet"))
    assert first > 0
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # a third start with nothing new changes nothing
    q = start_bar_upsert(spark, source, table, ckpt)
    q.awaitTermination()
    assert read_upserted_bars(spark, table).exceptAll(want).count() == 0


def test_snapshots_keep_the_table_and_new_checkpoints_lose_nothing(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet"))
    part = F.pmod(F.hash("extract_id"), F.lit(6))
    table = os.path.join(scratch_dir, "bars")

    def deliver(parts, folder, checkpoint):
        for i in parts:
            feed.where(part == i).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, folder))
        start_bar_upsert(spark, os.path.join(scratch_dir, folder), table, os.path.join(scratch_dir, checkpoint),
                         max_files_per_trigger=1, compact_every=2).awaitTermination()

    deliver(range(4), "first", "ckpt1")
    assert len(os.listdir(os.path.join(table, "snapshots"))) == 1
    # The second stream numbers its batches from 0 again, below the snapshot's.
    deliver((4, 5), "second", "ckpt2")
    want = load_current_bars(spark, os.path.join(sf0001, "bar_feed.parquet"))
    got = read_upserted_bars(spark, table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_replayed_batch_changes_nothing(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet"))
    part = F.pmod(F.hash("extract_id"), F.lit(3))
    for batch in (0, 1, 2, 2):
        write_batch(feed.where(part == batch), "stream", batch, scratch_dir, compact_every=2)
    want = load_current_bars(spark, os.path.join(sf0001, "bar_feed.parquet"))
    got = read_upserted_bars(spark, scratch_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_the_table_can_be_read_as_of_the_end_of_a_year(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(os.path.join(sf0001, "bar_feed.parquet"))
    # Newest deliveries first, with a snapshot in between.
    newest_first = F.pmod(-F.year("ingested_at"), F.lit(3))
    for batch in range(3):
        write_batch(feed.where(newest_first == batch), "stream", batch, scratch_dir, compact_every=1)
    first, last = feed.agg(F.min(F.year("ingested_at")), F.max(F.year("ingested_at"))).first()
    for year in {first, (first + last) // 2, last}:
        want = current_bars(cast_types(feed.where(F.year("ingested_at") <= year)))
        got = read_upserted_bars(spark, scratch_dir, year)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
