"""Sharding by weighted rendezvous hashing.

Every shard draws a random cost for every record key, and the record goes to the
cheapest one. A shard's costs depend on the key and on the shard alone, so a new
shard takes records only for itself and a removed one gives up only its own.
Dividing the costs by a shard's weight makes its part of the records proportional
to that weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.session import materialize

#: Records in one file of a written shard.
FILE_ROWS = 100_000
#: Columns that sharding adds.
RESULTS = ("shard", "slot", "grown_shard")


def _cost(key: list[Column], shard, weight) -> Column:
    """An exponential draw with rate ``weight``, from 53 bits of the hash and never infinite."""
    draw = (F.shiftrightunsigned(F.xxhash64(*key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / weight


def _cheapest(key: list[Column], weights: list[float]) -> Column:
    """``cost, shard`` of the shard that a record goes to."""
    return F.array_min(F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda weight, shard: F.struct(_cost(key, shard, weight).alias("cost"), shard.alias("shard"))))


def shard_records(records: DataFrame, key: str | tuple[str, ...], weights: list[float], new_weight: float = 1.0) -> DataFrame:
    """The records with ``shard``, ``slot`` and ``grown_shard``.

    ``shard`` is a position in ``weights``, which are all above 0. ``slot`` numbers the
    records of a shard from 0 without gaps, in the order of the input's files.
    ``grown_shard`` is where the record would be if one more shard of ``new_weight``
    were added: there, or where it is now.

    Records with equal keys share a shard, and so do all records without a key.
    Equal records keep a slot each. Columns of the input named like a result are
    replaced. An empty table gives an empty result.
    """
    columns = [F.col(f"record.`{name}`") for name in ([key] if isinstance(key, str) else key)]
    packed = records.select(F.struct("*").alias("record")).withColumn("best", _cheapest(columns, weights))
    moves = _cost(columns, F.lit(len(weights)), F.lit(float(new_weight))) < F.col("best.cost")
    rows = materialize(packed.select(
        "record", F.col("best.shard").alias("shard"),
        F.when(moves, len(weights)).otherwise(F.col("best.shard")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")), "shards").withColumn("split", F.shiftright("row", 33))
    # Rows are numbered within the input split that held them, so no task gets a whole shard.
    before = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "split").count().select(
        "shard", "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    in_split = F.row_number().over(Window.partitionBy("shard", "split").orderBy("row")) - 1
    kept = [F.col(f"record.`{name}`") for name in records.columns if name not in RESULTS]
    return rows.withColumn("at", in_split).join(starts, ["shard", "split"]).select(
        *kept, "shard", (F.col("start") + F.col("at")).alias("slot"), "grown_shard")


def write_shards(sharded: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write sharded records to a new folder: one folder a shard, ``file_rows`` consecutive slots a file."""
    file = F.floor(F.col("slot") / file_rows)
    sharded.drop("grown_shard").repartition("shard", file).sortWithinPartitions("shard", "slot").write.mode(
        "errorifexists").option("maxRecordsPerFile", file_rows).partitionBy("shard").parquet(path)
