import math

import numpy as np

from tickframe.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_eigenvectors_reach_double_precision_also_in_clusters():
    draw = np.random.default_rng(4)
    for values in (np.arange(1.0, 41), np.r_[5, 5 + 1e-9, 5 - 1e-9, 3, 3, 3, np.linspace(0, 1, 30)], np.zeros(5), np.r_[1e12, 1, 1e-3]):
        basis = np.linalg.qr(draw.standard_normal((len(values), len(values))))[0]
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, axes = refined_eigenvectors(matrix)
        size = max(1.0, values.max())
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size)
        assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
        assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * size


def expected(vectors, components=4):
    """By the plain formulas over all distinct vectors, with numpy's own solver."""
    x = {i: np.array([math.floor(256 * float(np.float32(c))) for c in v]) for i, v in vectors}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, s = len(fit), fit.sum(axis=0)
    centred = fit - s / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return n, {i: (int(((n * v - s) ** 2).sum()), (v - s / n) @ axes[:, :components] / np.sqrt(values[:components])) for i, v in x.items()}, values / values.sum()


def test_matches_plain_formulas(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((600, 12)) * np.linspace(0.3, 1, 12) + 0.2
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)] + [(1000 + i, [float(c) for c in vectors[7]]) for i in range(50)]
    n, want, shares = expected(rows)
    got = whiten(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(7)).collect()
    assert len(got) == 4 * len(rows)
    signs = {r["component"]: np.sign(r["whitened"]) * np.sign(want[0][1][r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        k = r["component"] - 1
        assert (r["n"], r["deviation"]) == (n, want[r["vec_id"]][0])
        assert math.isclose(signs[k + 1] * r["whitened"], want[r["vec_id"]][1][k], rel_tol=1e-9, abs_tol=1e-10)
        assert math.isclose(r["explained"], shares[k], rel_tol=1e-10)
        assert r["identity_error"] < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    dropped = [(10, None), (11, [1.0, None]), (12, [nan, 1.0]), (13, [inf, 1.0])]
    flat = [(i, [float(i % 3), 2.0]) for i in range(6)]
    others = [(None, [1.0, 2.0]), (20, []), (21, [1.0, 2.0, 3.0])]
    rows = [(*r, "x") for r in dropped + flat + others]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    # The vectors vary in one direction only; a vector that is alone in its length varies in none.
    assert sorted(r["vec_id"] or -1 for r in got) == sorted([-1, 1, 2, 3, 4, 5, -1]) and {r["component"] for r in got} == {1}
    assert {r["n"] for r in got} == {3}
    huge = whiten(spark.createDataFrame([(1, [3e38, 1.0], "x"), (2, [0.0, 2.0], "x"), (3, [1.0, 5.0], "x")], SCHEMA)).collect()
    assert {r["vec_id"] for r in huge} == {1, 2, 3} and all(math.isfinite(r["whitened"]) for r in huge)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
