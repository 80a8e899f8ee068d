"""Sparse logistic regression trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ftrl:
    """Training parameters: per-coordinate step, L1 and L2 strength, passes over the rows."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 1.0
    epochs: int = 3
    seed: int = 0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / step)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> np.ndarray:
        """Weights of ``size`` features from rows of (distinct feature ids, values)."""
        z, n = np.zeros(size), np.zeros(size)
        shuffle = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in shuffle.permutation(len(rows)):
                ids, values = rows[i]
                zi, ni = z[ids], n[ids]
                w = self.weights(zi, ni)
                slope = (sigmoid(w @ values) - labels[i]) * values
                grown = ni + slope * slope
                z[ids] = zi + slope - (np.sqrt(grown) - np.sqrt(ni)) / self.alpha * w
                n[ids] = grown
        return self.weights(z, n)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def train(sample: DataFrame, features: Callable[[], Callable[[str], tuple]], size: int, how: Ftrl) -> np.ndarray:
    """Fit on a bounded ``text, label`` sample; one weight per feature comes back.

    Features are extracted in parallel. One task then runs the updates, which
    depend on each other; the caller bounds the sample, and with it that task.
    Without rows every weight is 0, so each score is one half.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = features()
        for rows in batches:
            found = [of(t or "") for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "label": rows["label"],
                "ids": [i.astype("<i4").tobytes() for i, _ in found],
                # Values that are all 1 need not be sent.
                "vals": [b"" if (v == 1).all() else v.astype("<f4").tobytes() for _, v in found],
            })

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for rows in batches:
            found += zip(rows["doc_id"].tolist(), rows["label"].tolist(), rows["ids"], rows["vals"])
            del rows
        found.sort(key=lambda row: row[:2])
        one = np.ones(1, "<f4")
        x = [(np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4") if v else np.broadcast_to(one, len(i) // 4))
             for _, _, i, v in found]
        w = how.fit(x, np.array([row[1] for row in found], float), size)
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"id": kept, "w": w[kept]})

    weights = np.zeros(size)
    extracted = sample.mapInPandas(extract, "doc_id long, label int, ids binary, vals binary")
    for row in extracted.repartition(1).mapInPandas(fit, "id int, w double").select(
        F.collect_list("id").alias("id"), F.collect_list("w").alias("w")
    ).collect():
        weights[np.array(row["id"], int)] = row["w"]
    return weights
