import math

import numpy as np
import pytest

from tripmart.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


@pytest.mark.parametrize("case", ["random", "repeated", "identity", "blocks", "flat"])
def test_leading_components_are_the_largest_eigenvectors(case):
    rng = np.random.default_rng(4)
    if case == "random":
        x = rng.standard_normal((200, 30))
        matrix = x.T @ x
    elif case == "repeated":
        q = np.linalg.qr(rng.standard_normal((12, 12)))[0]
        matrix = q @ np.diag([5.0, 5, 5, 5, 2, 2, 1, 1, 1, 0, 0, 0]) @ q.T
    else:
        matrix = {"identity": np.eye(9), "blocks": np.kron(np.eye(4), [[2.0, 1], [1, 2]]), "flat": np.zeros((5, 5))}[case]
    values, axes = whitening.leading_components(matrix, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], atol=1e-12 * max(1, np.abs(matrix).max()))
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-11 * max(1, np.abs(matrix).max()))


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    made = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype("f4")
    made[200:] = made[200]
    rows = [(i % 290, v.tolist(), "x") for i, v in enumerate(made)]
    odd = [(None, made[0].tolist(), None), (900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [math.nan] * 12, ""), (904, [math.inf] * 12, ""), (905, [1.0], "")]
    found = whitening.whiten(table(spark, rows + odd).repartition(5)).toPandas()

    x = np.floor(np.r_[made, made[:1]].astype(float) * 1024).astype("i8") + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n * 8 and set(found["n"]) == {n}
    assert sorted(found["deviation"][found["component"] == 1]) == sorted(((n * x - total) ** 2).sum(axis=1).tolist())
    white = (x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for c in range(8):
        part = found[found["component"] == c + 1]
        assert np.allclose(np.sort(np.abs(part["whitened"])), np.sort(np.abs(white[:, c])), atol=1e-8)
        assert np.allclose(part["explained"], values[::-1][c] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_vectors_without_variance_and_no_vectors(spark):
    same = whitening.whiten(table(spark, [(1, [0.5, 2.0], None), (1, [0.5, 2.0], None)])).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, 0.0), (2, 0, None, 0.0)] * 2
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None, None)])).count() == 0
