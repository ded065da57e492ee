import math

import numpy as np
import pytest

from tickframe.llm.hard_negatives import ScoreIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, anchors, positives=5, negatives=10):
    """Every anchor scored against every row."""
    rows = {i: (np.array([math.floor(256 * float(np.float32(c))) for c in v], dtype=object), label) for i, v, label in rows}
    out = []
    for a in anchors:
        x, label = rows[a]
        scores = sorted((-int(x @ y), i) for i, (y, _) in rows.items() if i != a and len(y) == len(x))
        for p, positive in [s for s in scores if rows[s[1]][1] == label][:positives]:
            fits = [(-n, i) for n, i in scores if rows[i][1] != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def check(spark, rows, anchors):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = hard_negatives(df, df.where(df.vec_id.isin(anchors)))
    assert sorted(map(tuple, got.collect())) == expected(rows, anchors)


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_matches_brute_force(spark, spread):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 20))
    vectors = centres[draw.integers(0, 12, 2000)] + spread * draw.standard_normal((2000, 20))
    labels = np.minimum(draw.integers(0, 9, 2000), 3)
    check(spark, [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))], list(range(0, 2000, 100)))


def test_ties_few_rows_and_odd_vectors(spark):
    rows = [(i, [1.0, float(i % 2)], i % 3) for i in range(40)] + [(50, [0.0, 0.0], 0), (51, [-1.0, -1.0], 1), (52, [1.0, 2.0, 3.0], 0), (53, [1.0], 9)]
    anchors = [0, 1, 50, 51, 52, 53]
    check(spark, rows, anchors)
    nan = float("nan")
    odd = [(None, [1.0, 1.0], 0), (60, None, 0), (61, [1.0, 1.0], None), (62, [nan, 1.0], 0), (63, [1.0, None], 0), (64, [], 0), (65, [float("inf"), 0.0], 1), *rows[:20]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = hard_negatives(df, df.where(df.vec_id.isin(anchors + [60, 61, 62, 64])))
    assert sorted(map(tuple, got.collect())) == expected(rows, anchors)
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_index_omits_dimensions_but_no_result():
    draw = np.random.default_rng(8)
    rows = (256 * draw.standard_normal((500, 40)) * np.geomspace(1, 0.01, 40)).astype(np.int64)
    query = rows[3]
    least = 0.5 * float(query @ query)
    index = ScoreIndex(rows, least / np.sqrt(float(query @ query)))
    assert index.listed.max() < len(index.lists)
    at, scores = index.reaching(query, least)
    assert sorted(at) == np.flatnonzero(rows @ query >= least).tolist() and (rows[at] @ query == scores).all()
