"""Source mixing: the Poisson draw against its definition, and the mixed shares."""

from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from cardsight.llm.source_mixing import mix_sources, poisson_count


def test_poisson_count_inverts_the_distribution(spark):
    rows = [(rate, u / 40) for rate in (0.0, 0.01, 0.7, 1.0, 5.5, 60.0, 2000.0) for u in range(40)] + [(1.0, 1 - 2**-53)]
    for r in spark.createDataFrame(rows, "rate double, u double").withColumn("k", poisson_count(F.col("rate"), F.col("u"))).collect():
        k, below = 0, exp(-r.rate)
        while r.rate > 0 and below <= r.u and k < r.rate + 12 * r.rate ** 0.5 + 40:
            k += 1
            below += exp(k * log(r.rate) - r.rate - lgamma(k + 1))
        assert r.k == k or r.u > 1 - 1e-12


def test_shares_follow_the_weights(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "repeat('x', 50) as text", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' end as source", "9 as copy")
    mixed = mix_sources(docs, {"a": 1.0, "b": 1.0, None: 2.0})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n["a"] == pytest.approx(5000, rel=0.1) and n["b"] == pytest.approx(5000, rel=0.1) and n[None] == pytest.approx(10000, rel=0.1)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0
    again = mix_sources(docs.repartition(7), {"a": 1.0, "b": 1.0, None: 2.0})
    assert again.exceptAll(mixed).count() == 0 and mixed.exceptAll(again).count() == 0
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(0.5, abs=0.03)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (None, "text", "b"), (3, "text", "b"), (3, "text", "b")], "doc_id long, text string, source string")
    assert {r.doc_id for r in mix_sources(docs).collect()} <= {None, 1, 2, 3}
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs, {"unknown": 1.0}).where("source = 'b'").count() == 0
