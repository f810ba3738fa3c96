"""The preparation pipeline from documents to tokens."""

import corpus_pipeline
from cardsight.llm.tables import SCHEMAS, read_corpus


def test_stages_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_corpus(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, folder)
    rows = tokens.select("doc_id", "n_tokens", "round_trip").collect()
    assert rows and all(r.round_trip for r in rows)


def test_without_labels_every_document_stays(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", 6) for i in range(5)], SCHEMAS["documents"])
    spark.createDataFrame([], SCHEMAS["labels"]).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, scratch).count() == 5


def test_one_row_of_near_duplicates_and_of_repeated_ids_stays(spark, scratch):
    long = " ".join(f"word{i}" for i in range(100))
    texts = [(1, long), (1, long), (2, long + " more"), (3, "something else entirely, told once"), (4, None), (4, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMAS["documents"])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "no id"), (1, long), (3, texts[3][1]), (4, "")]
