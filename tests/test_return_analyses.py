"""Loss levels, volatility regimes and peers against plain versions. All prices are made up."""

import itertools
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from quantlake import jobs
from quantlake.operators import regimes
from quantlake.plans.return_levels import LEVELS, loss_levels, monthly_summaries


@pytest.fixture(scope="module")
def returns(spark, sf0001):
    found = jobs.daily_return(spark, sf0001).toPandas().dropna()
    return found.assign(date=pd.to_datetime(found["date"]))


def test_levels_of_every_period_come_from_monthly_summaries(spark, sf0001, returns):
    summaries = monthly_summaries(jobs.features(spark, sf0001))
    assert summaries.count() == len(returns.groupby(["ticker", returns["date"].dt.strftime("%Y-%m")]))
    found = {(r["ticker"], r["period"]): r for r in loss_levels(summaries).collect()}
    periods = [returns["date"].dt.strftime("%Y-%m"), returns["date"].dt.strftime("%Y"), returns["date"].map(lambda d: "all")]
    groups = {(ticker, period): part["daily_return"].to_numpy()
              for by in periods for (ticker, period), part in returns.groupby(["ticker", by])}
    assert set(groups) == set(found)
    for key, values in groups.items():
        assert found[key]["return_days"] == len(values)
        for name, share in LEVELS.items():
            level = found[key][name]
            assert (np.abs(values - level) < 1e-15).any()
            assert (values < level).sum() <= (share + 0.001) * len(values) + 1
            assert (values <= level).sum() >= (share - 0.001) * len(values) - 1
        assert found[key]["loss_1pct"] <= found[key]["loss_5pct"]


def total_cost(values: np.ndarray, starts: list[int]) -> float:
    parts = [values[a:b] for a, b in itertools.pairwise([*starts, len(values)])]
    return sum(len(p) * math.log(max(np.square(p).mean(), regimes.LEAST_VARIANCE)) for p in parts) + (
        2 * math.log(len(values)) * (len(parts) - 1))


@pytest.mark.parametrize("seed", range(12))
def test_the_split_is_the_best_of_all_splits(seed):
    draw = np.random.default_rng(seed)
    quiet = 0.0 if seed % 3 == 0 else 2e-5 if seed % 3 == 1 else 0.004
    values = np.concatenate([draw.normal(size=size) * scale for size, scale in
                             zip(draw.integers(2, 12, 4), draw.permutation([quiet, 0.01, 0.03, 0.002]))])
    shortest, count = 3, len(values)
    splits = ([0, *cuts] for k in range(6) for cuts in itertools.combinations(range(shortest, count - shortest + 1), k)
              if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts])))
    best = min(total_cost(values, s) for s in splits)
    found = regimes.best_split(values, shortest)
    assert all(b - a >= shortest for a, b in itertools.pairwise([*found, count]))
    assert total_cost(values, found) <= best + 1e-9


def test_regimes_cover_every_return_once(spark, sf0001, returns):
    found = regimes.volatility_regimes(jobs.features(spark, sf0001)).toPandas()
    assert set(found["ticker"]) == set(returns["ticker"])
    for ticker, rows in found.sort_values("from_date").groupby("ticker"):
        own = returns[returns["ticker"] == ticker].sort_values("date")
        assert rows["return_days"].sum() == len(own) and (len(rows) == 1 or rows["return_days"].min() >= regimes.SHORTEST)
        at = 0
        for r in rows.itertuples():
            part = own.iloc[at:at + r.return_days]
            assert (r.from_date, r.to_date) == (part["date"].iloc[0].date(), part["date"].iloc[-1].date())
            assert r.volatility == pytest.approx(math.sqrt(252 * np.square(part["daily_return"]).mean()))
            at += r.return_days
