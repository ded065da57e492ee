import numpy as np

from tickframe.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 32)).astype("f4")
    vectors[1] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    rows = nearest_neighbours(df, df.where("vec_id % 100 = 0"), block_rows=1000, query_rows=20).collect()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], distance[[r["vec_id"] for r in own]], rtol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    odd = [(10, None), (11, [0.0, 0.0]), (12, [1.0, None]), (13, [float("nan"), 1.0]), (14, [float("inf"), 1.0]), (15, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [0.0, 0.0001]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), *odd]], SCHEMA)
    rows = nearest_neighbours(df, df.where("vec_id in (0, 10, 11)")).collect()
    assert [(r["query_id"], r["vec_id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(0, 1), (0, 3), (0, 2)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
