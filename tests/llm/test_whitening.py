"""Eigenvectors reach double precision, also of close eigenvalues, and whitened vectors are uncorrelated."""

from collections import defaultdict

import numpy as np
import pytest

from quartercast.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, whole string"


def rotated(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    np.arange(1, 41.0), 2.0 ** -np.arange(30), [5.0] * 8 + [1.0] * 4, [1 + 1e-9 * i for i in range(12)],
    [3, 3 - 1e-7, 3 - 2e-7, 2, 1, 1, 1e-3, 0, 0], [1e12, 1e12 - 1, 7.0], [0.0] * 5, [2.0]])
def test_refined_eigenvectors(values):
    values = np.sort(np.array(values, float))[::-1]
    matrix = rotated(values)
    found, x = eigenvectors(matrix)
    size = max(abs(values).max(), 1e-300)
    assert np.abs(found - values).max() <= 1e-14 * size * len(values)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ x - x * found).max() <= 2e-14 * size


def test_whitened_vectors_match_exact_statistics(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * 0.3 + 5).astype("f4")
    vectors = {i: v.tolist() for i, v in enumerate(made)}
    vectors |= {1000 + i: vectors[0] for i in range(400)}  # a large group of copies
    odd = {5000: None, 5001: [], 5002: [None] * 20, 5003: [float("nan")] * 20, 5004: [float("inf")] * 20}
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in (vectors | odd).items()], SCHEMA).repartition(5)
    got = defaultdict(dict)
    for r in whiten(df).collect():
        got[r.vec_id][r.component] = r
    assert got.keys() == vectors.keys()
    whole = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v in vectors.items()}
    distinct = sorted({tuple(v) for v in whole.values()})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in distinct]) / n
    covariance = centred.T @ centred / n
    values, basis = np.linalg.eigh(covariance)
    for i, v in whole.items():
        assert set(got[i]) == set(range(1, 17))
        assert {r.deviation for r in got[i].values()} == {sum((n * c - s) ** 2 for c, s in zip(v, sums))}
    for component in range(1, 17):
        rows = [got[i][component] for i in whole]
        assert {(r.n, r.identity_error < 1e-12) for r in rows} == {(n, True)}
        assert abs(rows[0].explained - values[-component] / values.sum()) < 1e-14
        expected = np.array([[n * c - s for c, s in zip(v, sums)] for v in whole.values()]) / n @ basis[:, -component]
        made = np.array([r.whitened for r in rows]) * values[-component] ** 0.5
        assert min(np.abs(made - expected).max(), np.abs(made + expected).max()) < 1e-10


def test_few_vectors_large_numbers_and_empty_tables(spark):
    def whitened(rows):
        return whiten(spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(rows)], SCHEMA)).collect()

    assert whitened([]) == [] and whitened([[1.0, 2.0]] * 3) == []
    line = whitened([[0.0, 1e7], [1.0, 1e7], [-1.0, -1e7]])
    assert {r.component for r in line} == {1, 2}
    assert line[0].deviation == (3 * 0 - 0) ** 2 + (3 * 64 * 10 ** 7 - 64 * 10 ** 7) ** 2
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitened([[1.0], [1.0, 2.0]])
    with pytest.raises(Exception, match="too large"):
        whitened([[1e30], [1.0]])
