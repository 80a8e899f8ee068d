"""Whitening against NumPy on the same vectors."""

import numpy as np
import pytest

from quantlake.llm.whitening import whiten


def made_vectors(count: int, length: int, seed: int = 3) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return draw.normal(size=(count, length)) @ draw.normal(size=(length, length)) + 50


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_numpy_with_copies_odd_rows_and_two_lengths(spark, weigh_copies):
    long, short = made_vectors(300, 6), made_vectors(40, 3)
    copies = [long[0]] * 200  # a third of the rows are one vector
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate([*long, *copies, *short])]
    odd = [(900, None, 1.0), (901, [], 1.0), (902, [1.0, None, 2.0], 1.0), (903, [1.0, float("nan"), 2.0], 1.0),
           (904, [1.0, float("inf"), 2.0], 1.0), (None, long[1].tolist(), 1.0)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>, weight double")
    found, fits = whiten(table, components=4, weigh_copies=weigh_copies)
    assert found.columns == ["id", "vector", "weight", "whitened"]
    got = found.collect()
    assert len(got) == len(rows) + 1 and set(fits) == {6, 3}
    fitted = np.vstack([long, *copies, long[1]]) if weigh_copies else long
    covariance = np.cov(fitted.T, bias=True)
    np.testing.assert_allclose(fits[6].covariance, covariance, rtol=1e-9, atol=1e-9)
    assert fits[6].weight == len(fitted) and max(f.identity_error for f in fits.values()) < 1e-9
    variances, directions = np.linalg.eigh(covariance)
    for r in got:
        if len(r["vector"]) == 6:
            want = (np.array(r["vector"]) - fitted.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
            np.testing.assert_allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-8)
        else:
            assert len(r["whitened"]) == 3
    np.testing.assert_allclose(fits[6].explained, variances[::-1][:4] / variances.sum())


def test_sums_of_whole_numbers_are_exact_and_constant_directions_have_no_component(spark):
    large = 2**52
    rows = [(i, [large + i, 7, large - 2 * i]) for i in range(5)]
    found, fits = whiten(spark.createDataFrame(rows, "id long, vector array<bigint>"))
    assert [int(s) for s in fits[3].sums] == [5 * large + 10, 35, 5 * large - 20]
    assert {len(r["whitened"]) for r in found.collect()} == {1}


def test_equal_vectors_alone_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, vector array<double>")
    found, fits = whiten(table)
    assert [r["whitened"] for r in found.collect()] == [[], []] and fits[2].weight == 1
    found, fits = whiten(table.limit(0))
    assert found.count() == 0 and fits == {}
