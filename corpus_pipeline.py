"""From raw documents to training tokens: the stages of corpus preparation in order.

Each stage takes the documents the previous one kept and returns a table with the same
columns, the last one the documents' tokens. `run` writes every stage's result as Parquet
into the session's shared folder and goes on from there, so a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.llm import byte_bpe, quality, secret_scan, shingle_join, source_mixing
from cardsight.llm.corpus_jobs import QUALITY_THRESHOLD
from cardsight.llm.tables import read_corpus
from cardsight.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality model, fitted on the labelled ones, rejects.

    Without any labelled document there is no ground to reject one, and all stay."""
    model = quality.train(docs, read_corpus(spark, sf_dir, "labels"))
    if model.blank:
        return docs
    return docs.where(quality.quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, and of rows
    with the same id one."""
    groups = shingle_join.near_duplicates(docs)
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    # A partial aggregate first, so an id repeated a million times is a few rows when it moves.
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share, and shuffle them."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, with a check that they decode to the text."""
    tokens = byte_bpe.encode_texts(docs)
    whole = byte_bpe.decode_ids(F.col("ids")) == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", "lang", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", whole.alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir` and return the tokens."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
