"""Exact top-k search by BM25 over an inverted index.

The index is a table with a row per shard of the corpus: the shard's words, the documents that
have them, how often, and how long they are. Document frequencies and lengths are global, so
every shard scores alike and the shards' best k merge into the exact result. Shards are small, as
Spark holds several copies of a row on its way to Python; a task puts many together and searches them as one.

Queries may be whole texts of hundreds of words. The maxima of so many lists bound a document's
score too loosely to pass any over, so every document is scored. Words that many documents have are
multiplied as a matrix in single precision, other words' lists are added up, and only documents
that may still be among the best get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsight.llm.shingles import word_hashes
from cardsight.llm.unit_encoder import slices

K1, B = 1.2, 0.75
SHARD_CHARS = 1_000_000
#: Documents' words that are searched together.
POSTINGS = 2_000_000
#: Words of queries that meet a shard together, and those in one row.
QUERY_WORDS = 1_000_000
ROW_WORDS = 50_000
#: The lists of words that this share of a shard's documents have are scored as a matrix.
FREQUENT = 0.05
#: Scores of a shard's documents that are in memory at once.
SCORES = 1_000_000

#: Words are runs of letters and digits, in lower case; other ASCII separates them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))

#: `ids` and `lengths` are of the shard's documents, in order of id. `terms` ascend; the i-th one's
#: places in `ids` and its counts there end at ends[i].
INDEX_TYPE = "shard int, ids binary, lengths binary, terms binary, ends binary, docs binary, counts binary"
_ARROW_INDEX = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("ids", "lengths", "terms", "ends", "docs", "counts"))])
_QUERIES_TYPE = "piece int, queries binary, query_ends binary, query_terms binary, idfs binary"
_FOUND = pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())])


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shard_chars: int = SHARD_CHARS) -> None:
    """Index column `text` into a new table at `path`, in shards of about `shard_chars` characters.

    Keys are integers; a row delivered twice counts once, and one without a key is left out.
    Texts without words, null ones included, count as documents
    of length 0."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    shards = max(1, ceil((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / shard_chars))

    def index(group: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        part = part.filter(pa.array(np.append(True, np.diff(part["id"].to_numpy()) != 0)))
        hashes, first = word_hashes(part["text"].to_pylist(), _LETTERS)
        length, hashes = np.diff(first).astype(np.int32), hashes.view(np.int64)
        order = np.argsort(hashes, kind="stable")
        term, owner = hashes[order], np.repeat(np.arange(len(part), dtype=np.int32), length)[order]
        new = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(owner) != 0))[:len(term)])
        term, owner, count = term[new], owner[new], np.diff(np.append(new, len(term))).astype(np.int32)
        last = np.flatnonzero(np.append(np.diff(term) != 0, True)[:len(term)])
        row = (part["id"].to_numpy(), length, term[last], (last + 1).astype(np.int32), owner, count)
        return pa.Table.from_arrays([pa.array([group[0].as_py()], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in row)], schema=_ARROW_INDEX)

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    docs.select(shard, "id", "text").groupBy("shard").applyInArrow(index, INDEX_TYPE).write.option("parquet.block.size", 16 << 20).parquet(path)


def word_counts(queries: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_id, term, count) for every distinct word of every query text, one for each key."""
    def count(batches):
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["text"].to_pylist()
            for some in slices(texts):
                hashes, first = word_hashes(texts[some], _LETTERS)
                owner = np.repeat(ids[some], np.diff(first))
                pairs, n = np.unique(np.rec.fromarrays([owner, hashes.view(np.int64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs["f0"]), pa.array(pairs["f1"]), pa.array(n)], ["query_id", "term", "count"])

    return (queries.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null").dropDuplicates(["id"])
            .mapInArrow(count, "query_id long, term long, count long"))


@dataclass(frozen=True)
class Index:
    """An index on disk, with the corpus's number of documents and their mean length."""

    table: DataFrame
    n_docs: int
    mean_length: float

    @staticmethod
    def open(spark: SparkSession, path: str) -> Index:
        table = spark.read.schema(INDEX_TYPE).parquet(path)
        n, total = table.select("ids", "lengths").mapInArrow(_sizes, "n long, total long").agg(F.sum("n"), F.sum("total")).first()
        return Index(table, n or 0, (total or 0) / max(1, n or 0))

    def weigh(self, words: DataFrame) -> DataFrame:
        """`words` (query_id, term, count) with df, over all shards, and idf; unknown words go."""
        df = self.table.select("terms", "ends").mapInArrow(_frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
        return words.join(df, "term").withColumn("idf", F.log(1 + (self.n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5)))

    def search(self, terms: DataFrame, k: int = 10, with_self: bool = True) -> DataFrame:
        """The k best documents of each query: query_id, rank from 1, doc_id, score.

        `terms` has query_id, term and the term's idf, a row per distinct word. Only documents with
        one of the words are results; ties go to the smaller id. Without `with_self` a query does
        not find the document that has its own id."""
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
        found = self.candidates(terms, k, with_self).withColumn("rank", rank)
        return found.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")

    def candidates(self, terms: DataFrame, k: int, with_self: bool = True) -> DataFrame:
        """(query_id, doc_id, score) of each query's k best documents in each part of the index.
        The more queries there are, the fewer parts."""
        terms = terms.select("query_id", "term", "idf").checkpoint()
        words = terms.count()
        blocks, pieces = (max(1, ceil(words / size)) for size in (QUERY_WORDS, min(ROW_WORDS, QUERY_WORDS)))
        piece = F.pmod(F.xxhash64("query_id"), F.lit(pieces)).cast("int").alias("piece")
        packed = terms.select(piece, "*").groupBy("piece").applyInArrow(_pack, _QUERIES_TYPE).checkpoint()
        queries = packed.repartitionById(blocks, F.col("piece") % blocks)
        parts = ceil(3 * self.table.sparkSession.sparkContext.defaultParallelism / blocks)
        mean = max(self.mean_length, 1e-9)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, queries, shards, postings = [], None, [], 0
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch[c][i] for c in batch.schema.names}
                    if row["queries"].is_valid:
                        if queries:
                            raise RuntimeError("queries came after the first search")
                        asked.append(row)
                    if row["ids"].is_valid:
                        # All queries come with the first shard, so they are complete at the second.
                        if postings >= POSTINGS:
                            queries = queries or Queries(asked, k)
                            Shard(shards, mean).search(queries, with_self)
                            shards, postings = [], 0
                        shards.append(row)
                        postings += len(_numbers(row["docs"], np.int32))
            if shards:
                queries = queries or Queries(asked, k)
                Shard(shards, mean).search(queries, with_self)
                yield queries.results()

        # Every shard meets every block of queries; the index is read where it lies, without a shuffle.
        # Of all pairs in a task, the first of each row brings its content.
        shards, queries = _numbered(self.table.coalesce(parts), "_shard"), _numbered(queries, "_queries")
        met = shards.join(queries.hint("shuffle_replicate_nl"), (F.col("_shard") == 0) | (F.col("_queries") == 0)).select(
            *(F.when(F.col("_queries") == 0, F.col(c)).alias(c) for c in self.table.columns if c != "shard"),
            *(F.when(F.col("_shard") == 0, F.col(c)).alias(c) for c in packed.columns if c != "piece"))
        with _single_rows(self.table.sparkSession):
            return met.mapInArrow(best, "query_id long, doc_id long, score double").checkpoint()


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """`rows` with each one's place in its partition, from 0."""
    return rows.withColumn(name, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))


@contextmanager
def _single_rows(spark: SparkSession) -> Iterator[None]:
    """Rows go to Python one at a time in jobs run meanwhile: here a row has about a megabyte."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _joined(rows: list[dict[str, pa.Scalar]], column: str, kind: type) -> np.ndarray:
    return np.concatenate([_numbers(row[column], kind) for row in rows])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"n": len(_numbers(i, np.int64)), "total": int(_numbers(n, np.int32).sum())} for i, n in zip(batch["ids"], batch["lengths"])]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("n", pa.int64()), ("total", pa.int64())]))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, ends in zip(batch["terms"], batch["ends"]):
            df = np.diff(_numbers(ends, np.int32).astype(np.int64), prepend=0)
            yield pa.RecordBatch.from_arrays([pa.array(_numbers(terms, np.int64)), pa.array(df)], ["term", "df"])


def _pack(group: tuple, asked: pa.Table) -> pa.Table:
    """Queries as one row: their ids, where each one's words end, the words in order, and their idf."""
    asked = asked.sort_by([("query_id", "ascending"), ("term", "ascending")])
    query = asked["query_id"].to_numpy()
    last = np.flatnonzero(np.append(np.diff(query) != 0, True))
    row = (query[last], last + 1, asked["term"].to_numpy(), asked["idf"].to_numpy())
    return pa.table([pa.array([group[0].as_py()], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in row)],
                    ["piece", "queries", "query_ends", "query_terms", "idfs"])


class Queries:
    """A block of queries with the k best documents found for each so far, best first."""

    def __init__(self, rows: list[dict[str, pa.Scalar]], k: int):
        self.ids, self.terms = _joined(rows, "queries", np.int64), _joined(rows, "query_terms", np.int64)
        self.idfs = _joined(rows, "idfs", np.float64)
        self.ends = np.append(0, np.cumsum(np.concatenate([np.diff(_numbers(row["query_ends"], np.int64), prepend=0) for row in rows])))
        self.docs, self.scores = np.zeros((len(self.ids), k), np.int64), np.zeros((len(self.ids), k))

    def add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[query], docs), np.append(self.scores[query], scores)
        top = np.lexsort((docs, -scores))[:self.docs.shape[1]]
        self.docs[query], self.scores[query] = docs[top], scores[top]

    def results(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[query], self.docs[query, rank], self.scores[query, rank])], schema=_FOUND)


class Shard:
    """The lists of some shards in memory as one, each posting with its share of the score but for the idf."""

    def __init__(self, rows: list[dict[str, pa.Scalar]], mean: float):
        n_docs = [len(_numbers(row["ids"], np.int64)) for row in rows]
        docs = np.concatenate([_numbers(row["docs"], np.int32) + np.int32(n) for row, n in zip(rows, np.cumsum([0, *n_docs]))])
        tf, length = _joined(rows, "counts", np.int32), _joined(rows, "lengths", np.int32)
        # Documents in order of id; a word's lists one after the other.
        self.ids = _joined(rows, "ids", np.int64)
        order = np.argsort(self.ids)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids = self.ids[order]
        sizes = np.concatenate([np.diff(_numbers(row["ends"], np.int32), prepend=np.int32(0)) for row in rows]).astype(np.int64)
        self.terms, term = np.unique(_joined(rows, "terms", np.int64), return_inverse=True)
        lists = np.argsort(term, kind="stable")
        moved = (np.cumsum(sizes) - sizes)[lists] - (np.cumsum(sizes[lists]) - sizes[lists])
        postings = np.repeat(moved, sizes[lists]) + np.arange(len(docs))
        self.sizes = np.bincount(term, sizes, len(self.terms)).astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        docs, tf = docs[postings], tf[postings]
        self.docs = place[docs]
        self.shares = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[docs] / mean))

        frequent = self.sizes >= max(1, FREQUENT * len(self.ids))
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        postings = np.flatnonzero(np.repeat(frequent, self.sizes))
        self.matrix = np.zeros((np.count_nonzero(frequent), len(self.ids)), np.float32)
        self.matrix[np.repeat(np.arange(len(self.matrix)), self.sizes[frequent]), self.docs[postings]] = self.shares[postings]

        # The same postings document by document, each one's words in order.
        order = np.argsort(self.docs.astype(np.min_scalar_type(len(self.ids))), kind="stable")
        self.doc_words = np.repeat(np.arange(len(self.terms), dtype=np.int32), self.sizes)[order]
        self.doc_shares = self.shares[order]
        self.doc_ends = np.append(0, np.cumsum(np.bincount(self.docs, minlength=len(self.ids))))

    def search(self, asked: Queries, with_self: bool) -> None:
        """Add the documents here that are among the k best so far of a query."""
        if not len(self.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, asked.terms), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == asked.terms)
        place, idfs, bounds = place[known], asked.idfs[known], np.searchsorted(known, asked.ends)
        idf = np.zeros(len(self.terms))
        idf[place] = idfs
        # A posting's document and score lie side by side, so that a list is fetched at once.
        postings = np.stack([self.docs, (self.shares * np.repeat(idf, self.sizes)).view(np.int64)], axis=1)
        idf[:] = 0
        step = max(1, SCORES // len(self.ids))
        for a in range(0, len(asked.ids), step):
            b = min(a + step, len(asked.ids))
            score = self._rough_scores(place, idfs, bounds[a:b + 1], postings)
            if not with_self:
                own = np.minimum(np.searchsorted(self.ids, asked.ids[a:b]), len(self.ids) - 1)
                here = np.flatnonzero(self.ids[own] == asked.ids[a:b])
                score[here, own[here]] = 0
            for query, docs in self._near_best(score, asked.scores[a:b], int(np.diff(bounds[a:b + 1]).max())):
                words = slice(bounds[a + query], bounds[a + query + 1])
                idf[place[words]] = idfs[words]
                asked.add(a + query, self.ids[docs], self._exact_scores(docs, idf))
                idf[place[words]] = 0

    def _rough_scores(self, place: np.ndarray, idfs: np.ndarray, bounds: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """The scores of all documents for some queries, in single precision."""
        words = slice(bounds[0], bounds[-1])
        place, idfs, query = place[words], idfs[words], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        column = self.column[place]
        frequent = column >= 0
        weights = np.zeros((len(bounds) - 1, len(self.matrix)), np.float32)
        weights[query[frequent], column[frequent]] = idfs[frequent]
        score = weights @ self.matrix
        place, ends = place[~frequent], np.searchsorted(query[~frequent], np.arange(len(bounds))).tolist()
        lists = [postings[a:b] for a, b in zip((self.ends[place] - self.sizes[place]).tolist(), self.ends[place].tolist())]
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                found = np.concatenate(lists[a:b])
                score[i] += np.bincount(found[:, 0], found.view(np.float64)[:, 1], len(self.ids))
        return score

    @staticmethod
    def _near_best(score: np.ndarray, best: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's documents that may be among its k best, given the exact scores of the `best` so far."""
        k = best.shape[1]
        # No share is negative, so a rough score is off by at most this part of itself, twice.
        slack = 1 - (words + 8) * 2.0 ** -23
        least = np.maximum(best[:, -1] * slack, np.finfo(np.float32).tiny).astype(np.float32)
        near = score >= least[:, None]
        many = np.flatnonzero(np.count_nonzero(near, axis=1) > 2 * k)
        if len(many):
            rows = score[many]
            near[many] &= rows >= np.partition(rows, -k, axis=1)[:, -k, None] * np.float32(slack)
        for query in np.flatnonzero(near.any(axis=1)).tolist():
            yield query, np.flatnonzero(near[query])

    def _exact_scores(self, docs: np.ndarray, idf: np.ndarray) -> np.ndarray:
        # Added in the order of the words, so documents with equal counts have equal sums.
        lists = [slice(a, b) for a, b in zip(self.doc_ends[docs].tolist(), self.doc_ends[docs + 1].tolist())]
        shares = idf[np.concatenate([self.doc_words[x] for x in lists])] * np.concatenate([self.doc_shares[x] for x in lists])
        return np.bincount(np.repeat(np.arange(len(docs)), self.doc_ends[docs + 1] - self.doc_ends[docs]), shares, len(docs))
