"""Whitening of embeddings, fitted on distinct vectors.

Equal vectors are grouped first. The covariance is then a weighted product of the
centred distinct vectors, in which a vector weighs one or as much as its copies.
Each distinct vector is turned into uncorrelated components of unit variance once,
and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.session import materialize

COMPONENTS = 16
#: Variances below this share of the largest one are rounding noise: such directions are constant.
LEAST_VARIANCE = 1e-12


@dataclass
class Fit:
    """What whitening learned about the vectors of one length."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray
    #: Falling variances of the kept components, and their directions as columns.
    variances: np.ndarray
    directions: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.weight

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance in each kept component."""
        return self.variances / np.trace(self.covariance)


def _totals(vectors: DataFrame, number: str, partial: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``partial(length, rows, weights)`` over all vectors of each length.

    A task adds up its own vectors, so only totals are shuffled and returned: their
    size depends on the length of the vectors, not on their number.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for rows in batches:
            for length, part in rows.groupby("length"):
                value = partial(length, np.stack(part["vector"].to_list()), part["weight"].to_numpy())
                held[length] = held.get(length, 0) + value
        for length, value in held.items():
            yield pd.DataFrame({"length": length, "at": np.arange(value.size), "value": value.ravel()})

    found = vectors.select("length", "vector", "weight").mapInPandas(add, f"length int, at int, value {number}")
    totals = found.groupBy("length", "at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return {int(length): part["value"].to_numpy() for length, part in totals.groupby("length")}


def _moments(vectors: DataFrame, number: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Weight, sums and covariance by length; the vectors are centred before they are multiplied."""
    sums = _totals(vectors, number, lambda _, rows, weights: np.append(weights.sum(), weights @ rows))
    means = {length: total[1:] / total[0] for length, total in sums.items()}

    def product(length: int, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = rows - means[length]
        return (centred * weights[:, None]).T @ centred

    products = _totals(vectors, "double", product)
    return {length: (int(total[0]), total[1:], products[length].reshape(len(total) - 1, -1) / total[0])
            for length, total in sums.items()}


def whiten(
    rows: DataFrame, column: str = "vector", components: int = COMPONENTS, weigh_copies: bool = False
) -> tuple[DataFrame, dict[int, Fit]]:
    """The rows with ``whitened``, an array of up to ``components`` numbers, and the fit by vector length.

    ``column`` is an array of long or double. Vectors of each length are whitened among
    themselves. Sums of longs are exact. A component is a direction of the covariance,
    numbered by falling variance; constant directions have none, so equal vectors alone
    give empty arrays. ``weigh_copies`` lets a vector count as often as it occurs.

    Rows with an empty vector, a null one, or one holding null or non-finite entries are left
    out. Repeated rows stay. A column named ``whitened`` is replaced. An empty table
    gives an empty result.
    """
    number = "long" if dict(rows.dtypes)[column] == "array<bigint>" else "double"
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != "whitened"]).alias("record"),
        F.col(f"`{column}`").cast(f"array<{number}>").alias("vector"),
    ).where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    weight = F.count(F.lit(1)) if weigh_copies else F.first(F.lit(1))
    distinct = materialize(packed.groupBy("vector").agg(weight.cast("long").alias("weight")).withColumn(
        "length", F.size("vector")), "distinct-vectors")

    fits = {}
    for length, (total, sums, covariance) in _moments(distinct, number).items():
        variances, directions = np.linalg.eigh(covariance)
        falling = np.argsort(-variances)[:components]
        falling = falling[variances[falling] > LEAST_VARIANCE * max(variances.max(), 0)]
        fits[length] = Fit(total, sums, covariance, variances[falling], directions[:, falling])

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            for length, part in found.groupby("length"):
                fit = fits[length]
                centred = np.stack(part["vector"].to_list()) - fit.mean
                yield part.assign(whitened=list(centred @ fit.directions / np.sqrt(fit.variances)))

    whitened = materialize(distinct.mapInPandas(
        project, f"vector array<{number}>, weight long, length int, whitened array<double>"), "whitened-vectors")
    varied = whitened.where(F.size("whitened") > 0).select("length", "weight", F.col("whitened").alias("vector"))
    for length, (_, _, covariance) in _moments(varied, "double").items():
        fits[length].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return packed.join(whitened.select("vector", "whitened"), "vector").select("record.*", "whitened"), fits
