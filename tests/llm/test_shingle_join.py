"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from cardsight.llm import shingle_join
from cardsight.llm.shingle_join import near_duplicates
from cardsight.llm.shingles import distinct, shingle_sets


def expected(rows, percent=80):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b]
                    changed = True
                elif root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b] = root[a]
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_texts(rng, n):
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß"]
    shared = rng.choices(vocabulary, k=30)
    rows, bases = [], [rng.choices(vocabulary, k=rng.choice([3, 5, 8, 40, 80, 150])) for _ in range(n // 8)]
    for i in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.2:
            words += shared
        rows.append((i * 3 + 1, rng.choice([" ", "\n", "  "]).join(words).upper() if rng.random() < 0.3 else " ".join(words)))
    return rows + [(2, None), (5, ""), (8, " \t\n"), (11, "one two"), (14, "ONE two"), (17, "one\x0btwo"), (20, "one  three")]


@pytest.mark.parametrize("block,common", [(256, 16), (6, 2), (5, 0)])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block, common):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "COMMON", common)
    rows = made_up_texts(random.Random(block), 200)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(df).collect()}
    assert got == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert near_duplicates(df.limit(0)).collect() == []
    assert sorted(map(tuple, near_duplicates(df).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


@pytest.mark.parametrize("text", ["one two three", "one", "one two three four five"])
def test_a_table_of_one_short_text(spark, text):
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 1, 1), (2, 0, 2)]


def test_each_block_gets_its_own_repeated_keys_with_their_counts():
    blocks = [np.array(k, np.uint32) for k in ([1, 4, 4, 9], [], [1, 2, 9, 9], [3])]
    kept, counts = shingle_join._repeated(blocks)
    assert [k.tolist() for k in kept] == [[1, 4, 9], [], [1, 9], []]
    assert [c.tolist() for c in counts] == [[2, 2, 3], [], [2, 3], []]
    assert {a.dtype for a in kept + counts} == {np.dtype(np.uint32)}
    assert [k.tolist() for k in shingle_join._repeated([np.zeros(0, np.uint32)])[0]] == [[]]


def test_a_set_has_each_shingle_once_in_ascending_order():
    assert distinct(np.array([2, 2, 3, 7, 7, 7], np.uint64)).tolist() == [2, 3, 7]
    assert distinct(np.zeros(0, np.uint64)).tolist() == []
    repeated, once, none, null = shingle_sets(["a b c a b c a b c", "a b c", " ", None], words=3)
    assert repeated.tolist() == sorted(set(repeated.tolist())) and len(repeated) == 3
    assert len(once) == 1 and len(none) == len(null) == 0
