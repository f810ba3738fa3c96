"""Keyword search against scoring every document."""

import random
import re
from collections import Counter
from math import log

import numpy as np

from cardsight.llm import keyword_search as ks
from cardsight.llm.corpus_jobs import similar_by_keywords


def assert_best(got, rows, queries, k):
    """`got` has for each query the k best other documents when every one is scored."""
    bags = {i: Counter(re.findall(r"[a-z0-9]+", (t or "").lower())) for i, t in rows}
    df, size = Counter(w for b in bags.values() for w in b), {i: sum(b.values()) for i, b in bags.items()}
    mean = np.mean(list(size.values()))
    for q in queries:
        score = {}
        for d, bag in bags.items():
            if d != q and bags[q].keys() & bag.keys():
                score[d] = sum(log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + 1.2 * (0.25 + 0.75 * size[d] / mean))
                               for w in bags[q] if w in bag)
        want = sorted(score.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
        mine = [got.get(q, {})[r] for r in sorted(got.get(q, {}))]
        assert [d for d, _ in mine] == [d for d, _ in want]
        assert np.allclose([s for _, s in mine], [s for _, s in want])


def test_search_equals_scoring_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(ks, "QUERY_WORDS", 200)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]
    texts[7], texts[9], texts[11], texts[13] = None, "", "!!", texts[12]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ks.write_index(docs, f"{scratch}/index", shard_chars=9000)
    index = ks.Index.open(spark, f"{scratch}/index")
    assert index.table.select("shard").distinct().count() > 3
    queries = docs.where("doc_id % 10 = 0 or doc_id in (7, 13)")
    got = {}
    for r in index.search(index.weigh(ks.word_counts(queries)), k=5, with_self=False).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["doc_id"], r["score"])

    assert_best(got, rows, [i for i, _ in rows if i % 10 == 0 or i in (7, 13)], 5)


def test_rows_of_index_and_queries_are_small(spark, scratch, monkeypatch):
    for name, value in (("POSTINGS", 9000), ("QUERY_WORDS", 1500), ("ROW_WORDS", 400)):
        monkeypatch.setattr(ks, name, value)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1000, 3000)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ks.write_index(docs, f"{scratch}/index")
    index = ks.Index.open(spark, f"{scratch}/index")
    assert index.table.selectExpr("max(octet_length(docs) + octet_length(terms))").first()[0] < 600_000
    queries = docs.where("doc_id % 20 = 0")
    got = {}
    for r in index.search(index.weigh(ks.word_counts(queries)), k=5, with_self=False).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["doc_id"], r["score"])
    assert_best(got, rows, range(0, 300, 20), 5)


def test_candidates_do_not_grow_with_the_shards(spark, scratch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("abcdefgh", k=20))) for i in range(900)], "doc_id long, text string")
    ks.write_index(docs, f"{scratch}/index", shard_chars=300)
    index = ks.Index.open(spark, f"{scratch}/index")
    parts = 3 * spark.sparkContext.defaultParallelism
    assert index.table.count() > 1.5 * parts
    found = index.candidates(index.weigh(ks.word_counts(docs.where("doc_id < 10"))), k=5)
    assert found.count() <= 10 * 5 * parts


def test_job_asks_by_every_word_of_a_document(spark, scratch):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(40, 90)))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {}
    for r in similar_by_keywords(spark, scratch).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["doc_id"], r["score"])
    assert_best(got, rows, range(0, 200, 20), 10)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ks.write_index(docs, f"{scratch}/index")
    index = ks.Index.open(spark, f"{scratch}/index")
    assert index.search(index.weigh(ks.word_counts(docs))).collect() == []


def test_repeated_rows_and_missing_ids(spark, scratch):
    docs = spark.createDataFrame([(1, "red green"), (2, "red blue"), (3, "green")], "doc_id long, text string")
    found = []
    for name, rows in (("once", docs), ("again", docs.union(docs).union(spark.createDataFrame([(None, "red")], docs.schema)))):
        ks.write_index(rows, f"{scratch}/{name}")
        index = ks.Index.open(spark, f"{scratch}/{name}")
        found.append(sorted(tuple(r) for r in index.search(index.weigh(ks.word_counts(rows))).collect()))
    assert found[0] == found[1] and len(found[0]) == 7
