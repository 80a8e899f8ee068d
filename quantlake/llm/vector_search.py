"""What the vector searches share: which vectors take part, how work is dealt out, and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours reported per query.
NEIGHBOURS = 10
#: Vectors, and likewise queries, that meet in one task.
BLOCK = 16_384


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows with an id whose ``embedding`` holds finite numbers only, as doubles."""
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def matrix(column) -> np.ndarray:
    return np.stack(column.to_list())


def search_blocks(
    vectors: DataFrame, is_query, search: Callable[[pd.DataFrame, pd.DataFrame], list[tuple]], score: str,
    best_first: Callable, neighbours: int,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best that ``search`` finds for each query, ties to smaller ids.

    ``vectors`` is a written table with ``vec_id, vector``. Every block of queries meets
    every block of vectors of the same length, and each vector once. A task holds one
    block of each, so its size does not grow with the data. ``search`` returns query
    id, vector id and score. Rows with one id count once, with their best score.
    """
    asked = vectors.where(is_query)
    blocks, query_blocks = (max(1, -(-rows.count() // BLOCK)) for rows in (vectors, asked))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    where = ["length", "part", "query_part"]
    length = F.size("vector").alias("length")
    rows = vectors.select("*", length, hashed(blocks).alias("part"), every(query_blocks).alias("query_part"))
    queries = asked.select("*", length, every(blocks).alias("part"), hashed(query_blocks).alias("query_part"))

    def task(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = search(queries, block) if len(queries) and len(block) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = queries.groupBy(*where).cogroup(rows.groupBy(*where)).applyInPandas(
        task, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(best_first("score"), "vec_id")
    repeat = Window.partitionBy("query_id", "vec_id").orderBy(best_first("score"))
    # Both windows reuse one exchange on the query.
    once = found.repartition("query_id").withColumn("repeat", F.row_number().over(repeat)).where(F.col("repeat") == 1)
    return once.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
