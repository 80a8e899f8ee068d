"""Volatility regimes: the best split of a ticker's returns into stretches of steady volatility.

The cost of a regime is that of coding its returns with their own variance. An exact
dynamic programme finds the split with the least total cost, and drops starting points that a
later one has beaten for good, which keeps it near linear time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest returns in a regime.
SHORTEST = 20
#: Mean squares below this count as this much, so that a flat price has a finite cost.
LEAST_VARIANCE = 1e-10
TRADING_DAYS = 252


def best_split(returns: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Starts of the regimes with the least cost, from 0.

    A regime of k returns with mean square m costs ``k * ln(max(m, LEAST_VARIANCE))``, and every
    regime after the first ``2 * ln(n)`` more.
    """
    count = len(returns)
    if count < 2 * shortest:
        return [0]
    sums = np.concatenate(([0.0], np.cumsum(np.square(returns))))
    penalty = 2 * np.log(count)
    # A split can only cost more than the whole where the least variance plays a part; then nothing is dropped.
    prunes = (sums[shortest:] - sums[:-shortest]).min() > 2 * shortest * LEAST_VARIANCE
    cost, previous = np.full(count + 1, np.inf), np.zeros(count + 1, int)
    cost[0] = -penalty
    dropped_at = np.full(count + 1, count + 1)
    starts = np.empty(0, int)
    for end in range(shortest, count + 1):
        starts = np.append(starts[dropped_at[starts] > end], end - shortest)
        lengths = end - starts
        ended = cost[starts] + lengths * np.log(np.maximum((sums[end] - sums[starts]) / lengths, LEAST_VARIANCE))
        best = ended.argmin()
        cost[end], previous[end] = ended[best] + penalty, starts[best]
        if prunes:
            # From here on, starting at ``end`` is as good, once a regime fits in after it.
            beaten = starts[ended >= cost[end]]
            dropped_at[beaten] = np.minimum(dropped_at[beaten], end + shortest)
    found = [previous[count]]
    while found[-1]:
        found.append(previous[found[-1]])
    return [int(start) for start in reversed(found)]


def _regimes(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("date")
    returns, dates = bars["daily_return"].to_numpy(), bars["date"].to_numpy()
    starts = best_split(returns)
    ends = [*starts[1:], len(returns)]
    return pd.DataFrame({
        "ticker": bars["ticker"].iloc[0], "from_date": dates[starts], "to_date": dates[np.array(ends) - 1],
        "return_days": np.subtract(ends, starts),
        "volatility": [np.sqrt(TRADING_DAYS * np.square(returns[a:b]).mean()) for a, b in zip(starts, ends)]})


def volatility_regimes(features: DataFrame) -> DataFrame:
    """A row for each ticker and regime; a task holds one ticker, at most a return per weekday."""
    returns = features.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    return returns.groupBy("ticker").applyInPandas(
        _regimes, "ticker string, from_date date, to_date date, return_days long, volatility double")
