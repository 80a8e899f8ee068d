"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query reads all
lists side by side, from the end where the product with its own component is
largest, and scores every vector that it meets. What no list has shown yet can
score at most the sum of the products at the depth reached. Once that bound is
below the k-th best score, the rest of the block is left unread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.vector_search import NEIGHBOURS, matrix, search_blocks, usable
from quantlake.session import materialize

#: Components are scaled by this and rounded down.
SCALE = 1024
#: Entries read from each list at first; each further step reads twice as many.
FIRST_DEPTH = 16


class SortedLists:
    """A block of integer vectors with its sorted lists, one row per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.lists = np.argsort(rows.T, axis=1, kind="stable").astype(np.int32)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to smaller ids."""
        used, count = np.flatnonzero(query), len(self.ids)
        rising = query[used] > 0
        unseen = self.ids != query_id
        best, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        read, depth = 0, FIRST_DEPTH
        while unseen.any():
            end = min(count, read + depth)
            met = np.full(count, not len(used))  # all scores of a zero query are 0
            met[self.lists[used[rising], count - end:count - read]] = True
            met[self.lists[used[~rising], read:end]] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            best, scores = np.append(best, new), np.append(scores, self.rows[new] @ query)
            if len(best) > k:
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                near = near[np.lexsort((self.ids[best[near]], -scores[near]))[:k]]
                best, scores = best[near], scores[near]
            read, depth = end, depth * 2
            if len(best) == k and len(used):
                edge = np.where(rising, self.lists[used, count - read], self.lists[used, read - 1])
                if self.rows[edge, used] @ query[used] < scores.min():
                    break
        return self.ids[best], scores


def top_products(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's largest inner products with all other vectors.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` is a condition on ``vec_id``.
    Components are ``floor(scale * x)``, so scores are exact integers as long as
    they fit 64 bits. Ties go to the smaller id. Vectors of each length are searched among
    themselves. Null and empty vectors, ones with null or non-finite components and rows
    without an id take no part; rows with one id count once. An empty table gives an empty result.
    """
    whole = materialize(
        usable(vectors).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector")),
        "integers")

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> list[tuple]:
        asked, rows = matrix(queries["vector"]), matrix(block["vector"])
        # Doubles multiply much faster, and exactly while every sum stays below 2 to the 53rd.
        largest = float(np.abs(asked).max()) * float(np.abs(rows).max()) * rows.shape[1]
        number = np.float64 if largest < 2**53 else np.int64
        lists, found = SortedLists(block["vec_id"].to_numpy(), rows.astype(number)), []
        for query_id, query in zip(queries["vec_id"], asked.astype(number)):
            ids, scores = lists.top(query_id, query, neighbours)
            found += zip([query_id] * len(ids), ids.tolist(), scores.astype(np.int64).tolist())
        return found

    return search_blocks(whole, is_query, search, "long", F.desc, neighbours)
