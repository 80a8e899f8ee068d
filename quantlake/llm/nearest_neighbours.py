"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a fast Hadamard transform,
turns each vector; its hash is the signed axis it then lies nearest to. Several
tables use different signs. A query looks into the buckets of the axes nearest to
it in each table and adds up, for every vector that it meets there, how far it reaches
along those axes itself. The vectors with the largest sums are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.llm.vector_search import NEIGHBOURS, matrix, search_blocks, usable
from quantlake.session import materialize

TABLES = 16
#: Buckets that a query looks into per table, as a share of the table's buckets.
PROBED = 1 / 4
#: Vectors that are ranked by exact distance, as a share of all, and at least so many per neighbour.
RANKED, RANKED_EACH = 1 / 5, 10
SEED = 7


class CrossPolytope:
    """The rotations of all tables for vectors of one length."""

    def __init__(self, length: int, tables: int = TABLES, seed: int = SEED):
        self.size = 1 << max(1, (length - 1).bit_length())
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def _hadamard(self, rows: np.ndarray) -> np.ndarray:
        half = 1
        while half < self.size:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
            half *= 2
        return rows / np.sqrt(self.size)

    def axes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Per table, the coordinates along all signed axes: first the positive ones, then the negative."""
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        padded = np.pad(unit, ((0, 0), (0, self.size - vectors.shape[1])))
        for signs in self.signs:
            turned = padded
            for flip in signs:
                turned = self._hadamard(turned * flip)
            yield np.concatenate([turned, -turned], axis=1)


class Buckets:
    """The tables of one block of vectors: its positions, grouped by bucket."""

    def __init__(self, codes: np.ndarray, buckets: int):
        self.count = len(codes)
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(np.sort(column), np.arange(buckets + 1)) for column in codes.T])

    def candidates(self, axes: np.ndarray, probed: int, least: int) -> np.ndarray:
        """The ``least`` positions met with the largest sums, and all that tie with the last of them."""
        met, reach = [], []
        for table, along in enumerate(axes):
            for bucket in np.argpartition(-along, probed - 1)[:probed]:
                inside = self.order[table, self.starts[table, bucket]:self.starts[table, bucket + 1]]
                met.append(inside)
                reach.append(np.full(len(inside), along[bucket]))
        sums = np.bincount(np.concatenate(met), np.concatenate(reach), self.count)
        return np.flatnonzero(sums >= np.partition(sums, -least)[-least]) if least < self.count else np.arange(self.count)


def nearest_neighbours(
    vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, tables: int = TABLES, probed: float = PROBED,
    ranked: float = RANKED,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query, nearest first.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` is a condition on ``vec_id``.
    ``score`` is the Euclidean distance of the original vectors; ties go to the smaller id.
    Hashes see directions only, so the vectors should have similar norms. Vectors of each
    length are searched among themselves. Zero vectors have no direction and take no
    part, nor do null and empty ones, ones with null or non-finite components and rows without an
    id; rows with one id count once. An empty table gives an empty result. Small tables are
    searched completely.
    """
    nonzero = usable(vectors).where(F.exists("vector", lambda x: x != 0))

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, part in rows.groupby(rows["vector"].map(len)):
                codes = [axes.argmax(axis=1) for axes in CrossPolytope(length, tables).axes(matrix(part["vector"]))]
                yield part.assign(codes=list(np.stack(codes, axis=1).astype(np.int32)))

    index = materialize(nonzero.mapInPandas(hash_all, "vec_id long, vector array<double>, codes array<int>"), "index")

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> list[tuple]:
        ids, rows = block["vec_id"].to_numpy(), matrix(block["vector"])
        polytope = CrossPolytope(rows.shape[1], tables)
        buckets = Buckets(matrix(block["codes"]), 2 * polytope.size)
        looked = max(1, round(2 * polytope.size * probed))
        # One more, for the query itself.
        least = 1 + max(RANKED_EACH * neighbours, round(ranked * len(ids)))
        asked = matrix(queries["vector"])
        axes, found = np.stack(list(polytope.axes(asked)), axis=1), []
        for query_id, query, along in zip(queries["vec_id"], asked, axes):
            near = buckets.candidates(along, looked, least)
            near = near[ids[near] != query_id]
            distance = np.sqrt(np.square(rows[near] - query).sum(axis=1))
            if len(near) > neighbours:
                close = np.flatnonzero(distance <= np.partition(distance, neighbours - 1)[neighbours - 1])
                near, distance = near[close], distance[close]
            best = np.lexsort((ids[near], distance))[:neighbours]
            found += zip([query_id] * len(best), ids[near[best]].tolist(), distance[best].tolist())
        return found

    return search_blocks(index, is_query, search, "double", F.asc, neighbours)
