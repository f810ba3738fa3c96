"""The quality and language models: gradients, held-out accuracy, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsight.llm import language_id, quality
from cardsight.llm.tables import read_corpus


@pytest.fixture(scope="module")
def halves(spark, data_root):
    docs = read_corpus(spark, f"{data_root}/sf0.01", "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return docs.where(~held_out), docs.where(held_out)


def test_quality_of_held_out_documents(spark, data_root, halves):
    labels = read_corpus(spark, f"{data_root}/sf0.01", "labels")
    model = quality.train(halves[0], labels)
    rows = halves[1].join(labels, "doc_id").select("quality", quality.quality_score(model).alias("score")).collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert np.mean([g >= 0.7 for g in good]) > 0.9


def test_quality_scores_pairs_of_features():
    rng = np.random.default_rng(0)
    f = quality.features(["one two two", None, "three"], np.array([[5.0], [0.0], [np.nan]]))
    n = (1 << quality.WORD_BITS) + f.dense.shape[1]
    model = quality.FactorisationMachine(0.1, rng.normal(size=n).astype(np.float32), rng.normal(size=(n, 3)).astype(np.float32), np.zeros(f.dense.shape[1]), np.ones(f.dense.shape[1]))
    for i, first in enumerate(np.cumsum(f.counts) - f.counts):
        words = f.words[first:first + f.counts[i]]
        x = np.concatenate([np.full(len(words), max(1, len(words)) ** -0.5), np.clip(f.dense[i], -5, 5)])
        at = np.concatenate([words, np.arange(1 << quality.WORD_BITS, n)])
        total = 0.1 + x @ model.weight[at] + sum(x[a] * x[b] * (model.factor[at[a]] @ model.factor[at[b]]) for a in range(len(x)) for b in range(a))
        assert model.score(f)[i] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-3)


def test_language_of_held_out_documents(halves):
    model = language_id.train(halves[0], max_rows=400)
    rows = halves[1].where("lang is not null").select("lang", language_id.language(model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.95


def test_language_gradients_match_differences():
    rng = np.random.default_rng(3)
    words = np.zeros((4, language_id.WORD_BYTES), np.uint8)
    for i, size in enumerate((6, 4, 4, 1)):
        words[i, :size] = rng.integers(97, 100, size)
    sizes, wanted = (words != 0).sum(axis=1), rng.normal(size=(4, language_id.WORD_BYTES, 3))
    wanted *= (np.arange(language_id.WORD_BYTES) < sizes[:, None])[:, :, None]
    reader = language_id.Reader(rng.normal(size=(256, 9)), rng.normal(size=(3, 9)))
    loss = lambda: float((reader.read(words, sizes)[0] * wanted).sum())
    slopes = reader.gradients(words, reader.read(words, sizes)[1], wanted)
    for part, slope in zip((reader.byte, reader.state), slopes):
        for at in [(98, 0), (97, 4), (99, 8)] if len(part) == 256 else [(0, 0), (1, 4), (2, 8)]:
            part[at] += 1e-2
            up = loss()
            part[at] -= 2e-2
            down = loss()
            part[at] += 1e-2
            assert (up - down) / 2e-2 == pytest.approx(slope[at], rel=2e-2, abs=2e-3)


def test_odd_rows(spark, halves):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", 0), (3, "123 !?", "en", 6), (4, "the " * 50000, "en", None)], "doc_id long, text string, lang string, n_chars long")
    model = language_id.fit(["the cat and the dog", "der hund und die katze"], ["en", "de"], states=4)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language_id.language(model).alias("found")).collect()}
    assert [found[i].lang for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang in ("en", "de")
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality.quality_score(quality.train(docs, no_labels)).alias("s")).collect()
    assert [r.s for r in scores] == [0.5] * 4
    assert docs.limit(0).select(language_id.language(model)).collect() == []
    for unknown in (docs.limit(0).withColumn("lang", F.lit("en")), docs.withColumn("lang", F.lit(None).cast("string"))):
        nothing = language_id.train(unknown)
        assert {r.found.lang for r in docs.select(language_id.language(nothing).alias("found")).collect()} == {"und"}


def test_remembered_words_read_like_every_word_by_itself():
    texts = ["the cat and the dog, the end", "der hund und die katze " * 3, "a" * 50 + " x"]
    model = language_id.fit(texts, ["en", "de", "en"], states=4)
    for text, row in zip(texts, model.predict(texts)):
        total, count = np.zeros(2), 0
        for word in text.replace(",", " ").encode().split():
            for at in range(0, len(word), language_id.WORD_BYTES):
                piece = word[at:at + language_id.WORD_BYTES]
                one = np.frombuffer(piece.ljust(language_id.WORD_BYTES, b"\0"), np.uint8)[None]
                total += model.positions(one, np.array([len(piece)]))[0][0, :len(piece)].sum(axis=0)
                count += len(piece)
        p = np.exp(total / count ** 0.5)
        assert row == pytest.approx(p / p.sum(), rel=1e-4)
