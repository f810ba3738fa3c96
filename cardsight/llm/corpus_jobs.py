"""The corpus jobs: each applies one operator to a whole corpus table and reports per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.llm import byte_bpe, hash_forest, hilbert_shards, keyword_search, language_id, part_codes, quality, secret_scan, shingle_join, source_mixing, token_alignment, token_shards, warc
from cardsight.llm.joins import measured_side
from cardsight.llm.tables import read_corpus
from cardsight.session import run_folder


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the secrets in its text: counts of the three base kinds, a digest of
    their spans, and the spans of every rule as kind:start:end."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_spans_text(of("assign", "access", "hex")), 256).alias("base_sha256"),
        _spans_text(F.col("found")).alias("spans"))


def _spans_text(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors found for every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, base_dir, "embeddings")
    return hash_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def token_shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id shards, read these back, and report each document's
    place in the concatenated ids and a checksum of its own."""
    path = f"{run_folder(spark, 'token_shards')}/shards"
    token_shards.write_shards(read_corpus(spark, base_dir, "documents"), path, token_shards.default_tokenizer())
    return token_shards.read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and report each page's record."""
    path = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(read_corpus(spark, base_dir, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document's text, decode the ids again, and report digests of both."""
    docs = byte_bpe.encode_texts(read_corpus(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    return docs.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode_ids(F.col("ids")), 256).alias("decoded_sha256"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    return source_mixing.mix_sources(read_corpus(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return shingle_join.near_duplicates(read_corpus(spark, base_dir, "documents"))


def _held_out() -> Column:
    """A quarter of the documents, told by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, by a network that learned from three quarters of them."""
    docs = read_corpus(spark, base_dir, "documents")
    model = language_id.train(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), language_id.language(model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


#: Documents below this quality score are rejected.
QUALITY_THRESHOLD = 0.7


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, by a model that learned from three quarters of the labels."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    model = quality.train(docs, labels.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def similar_by_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best other documents by BM25 for every document whose id is divisible by 20,
    asked by all words of its text."""
    docs = read_corpus(spark, base_dir, "documents")
    path = f"{run_folder(spark, 'keyword_search')}/index"
    keyword_search.write_index(docs, path)
    index = keyword_search.Index.open(spark, path)
    words = index.weigh(keyword_search.word_counts(docs.where("doc_id % 20 = 0")))
    # A word that no other document has finds nothing.
    return index.search(words.where("df > 1"), with_self=False)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, near each other in source, language and
    size. Only each text's size and checksum are sorted, not the text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_corpus(spark, base_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hilbert_shards.assign_shards(docs, 16, ["source", "lang"], ["size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code by parts, its error, and the error of all vectors with its label."""
    found = part_codes.compress(read_corpus(spark, base_dir, "embeddings"))
    rows = found.rows.withColumn("error", F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d))
    labels = measured_side(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, aligned, and how usual its links are."""
    found = token_alignment.align(read_corpus(spark, base_dir, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{run_folder(spark, 'token_alignment')}/aligned"
    found.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    return token_alignment.weigh_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
