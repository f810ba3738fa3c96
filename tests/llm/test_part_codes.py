"""Vector codes by parts against a plain version that always compares everything."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cardsight.llm.corpus_jobs import vector_codes
from cardsight.llm.part_codes import compress, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(vectors: dict, parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids], np.float64) * 1024).astype(np.int64)
    books = [b.copy() for b in np.split(x[:entries], parts, axis=1)]
    for number in range(rounds + 1):
        found = []
        for part, book in zip(np.split(x, parts, axis=1), books):
            d = ((part[:, None] - book[None]) ** 2).sum(2)
            found.append((d.argmin(1), d.min(1)))
        if number < rounds:
            for part, book, (code, _) in zip(np.split(x, parts, axis=1), books, found):
                for e in set(code):
                    book[e] = part[code == e].sum(0) // (code == e).sum()
    return {i: ([int(c[n]) for c, _ in found], [int(d[n]) for _, d in found]) for n, i in enumerate(ids)}, books


def test_same_codes_as_comparing_everything(spark):
    rng = np.random.default_rng(5)
    # Few distinct values, so that many distances are equal.
    vectors = {int(i): (rng.integers(-3, 4, 8) / 4).astype(np.float32) for i in rng.permutation(400)}
    rows = [(i, [float(x) for x in v], i % 3) for i, v in vectors.items()]
    got = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=16)
    expected, books = _plain(vectors, 4, 16, 4)
    assert {r["vec_id"]: (r["codes"], r["distances"]) for r in got.rows.collect()} == expected
    assert all((a == b).all() for a, b in zip(got.codebooks, books))
    back = got.rows.select("vec_id", got.decoded(F.col("codes"), 1024).alias("v")).collect()
    error = np.mean([np.square(np.array(r["v"]) - vectors[r["vec_id"]]).sum() for r in back])
    assert error < 0.6 * np.mean([np.square(v).sum() for v in vectors.values()])


def test_large_components_are_exact():
    points, entries = np.array([[1 << 24, -5]]), np.array([[-(1 << 24), 0], [-(1 << 24) + 1, 0]])
    assert [x.tolist() for x in nearest_entries(points, entries)] == [[1], [((1 << 25) - 1) ** 2 + 25]]


def test_odd_vectors(spark, scratch):
    nan, inf = float("nan"), float("inf")
    odd = [(1, [0.5] * 4, None), (1, [0.5] * 4, None), (2, [-0.0001] * 4, None), (3, None, 1), (4, [], 1), (5, [1.0, None, 0.0, 0.0], 1),
           (6, [nan, 0.0, 0.0, 0.0], 1), (7, [1.0, 0.0, 0.0, -inf], 1), (8, [1.0] * 5, 1), (None, [0.75] * 4, 1), (9, [1e30] * 4, 2)]
    spark.createDataFrame(odd, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    rows = vector_codes(spark, scratch).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0, r["code"]) for r in rows) == [
        (False, 1, "00000000"), (False, 1, "00000000"), (False, 2, "01010101"), (False, 9, "02020202"), (True, 0, "00000000")]
    error = {r["vec_id"]: (r["error"], r["label_error"]) for r in rows}
    # Three parts share entry 0: 512, 512 and 768, whose mean is 597 rounded down.
    assert error[1] == (4 * 85 ** 2, 8 * 85 ** 2) and error[None] == (4 * 171 ** 2,) * 2 and error[2] == (0, 8 * 85 ** 2)
    entries = ",".join(["597,-1,16777216"] * 4)
    assert {r["codebooks_sha256"] for r in rows} == {hashlib.sha256(entries.encode()).hexdigest()}
    for nothing in ([], [(None, [1.0] * 4, 1)]):
        assert compress(spark.createDataFrame(nothing, SCHEMA)).rows.collect() == []
