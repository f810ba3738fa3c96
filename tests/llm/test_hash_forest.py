"""Nearest vectors against scoring every pair."""

import numpy as np

from cardsight.llm.hash_forest import nearest


def exact(ids, v, queries, k):
    out = {}
    for q in queries:
        score = v @ v[ids.index(q)]
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-round(score[i], 12), ids[i]))
        out[q] = [ids[i] for i in order[:k]]
    return out


def test_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((3000, 32))
    v[:600] = v[rng.integers(0, 20, 600)] + 0.05 * rng.standard_normal((600, 32))
    v[700:800] = v[700]  # a hundred equal vectors
    v = (v / np.linalg.norm(v, axis=1)[:, None]).astype(np.float32)
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>").repartition(4)
    rows = nearest(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=700, block_rows=60).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - float(v[r["query_id"]].astype(float) @ v[r["vec_id"]].astype(float))) < 1e-12
    want = exact(list(range(3000)), v.astype(float), range(0, 3000, 20), 10)
    assert set(got) == set(want) and all(len(x) == 10 for x in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    assert got[720] == [i for i in range(700, 800) if i != 720][:10]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [1.0, 1.0, 1.0]), (7, [2.0, 1.0]), (8, [-1.0, 0.5]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in nearest(df, df.where("vec_id <= 6")).collect()) == [(0, 1, 7, 2.0), (0, 2, 8, -1.0)]
    assert nearest(df.limit(0), df.limit(0)).collect() == []
    again = df.union(df).union(spark.createDataFrame([(None, [3.0, 3.0])], df.schema))
    assert sorted(tuple(r) for r in nearest(again, again.where("vec_id <= 6")).collect()) == [(0, 1, 7, 2.0), (0, 2, 8, -1.0)]
