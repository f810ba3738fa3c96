"""Token-id shards: a corpus as one concatenated array of ids with compact document offsets.

The corpus is put in document order by a range partitioning of the texts. Each task then
encodes its texts and packs them into shards: a row with the ids of many documents end to end,
two bytes each where the vocabulary allows it, and the documents' ends in Elias-Fano code.
Shards are rows of binary columns written by Spark, so any file system it knows will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsight.llm.elias_fano import EliasFano
from cardsight.llm.joins import measured_side
from cardsight.llm.unit_encoder import id_type, library_encoder, slices

SHARD_TYPE = ("part int, shard int, id_bytes int, n_tokens long, doc_ids array<long>, ids binary, "
              "ends_width int, ends_low binary, ends_high binary, ends_hints binary")
_ARROW_SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("id_bytes", pa.int32()), ("n_tokens", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()), ("ends_width", pa.int32()),
                          ("ends_low", pa.binary()), ("ends_high", pa.binary()), ("ends_hints", pa.binary())])
_ARROW_DOC = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = 1 << 22,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode `text` with the tokenizer file and write new shards in ascending `key` order.

    Every document is followed by `end_id`; one with a null or empty text is that id alone.
    A shard closes once it has `shard_tokens` ids; a document is never split. Rows with
    equal keys are all kept, side by side."""
    kind = id_type(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = library_encoder(tokenizer, kind), np.array([end_id], kind).tobytes()
        keys, ids, size, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(x) for x in ids]) // len(end))
            row = {"part": TaskContext.get().partitionId(), "shard": shard, "id_bytes": len(end), "n_tokens": size // len(end),
                   "doc_ids": keys, "ids": b"".join(ids), "ends_width": ends.low_width, "ends_low": ends.low,
                   "ends_high": ends.high, "ends_hints": ends.hints}
            return pa.RecordBatch.from_pylist([row], _ARROW_SHARD)

        for batch in batches:
            all_keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for some in slices(texts, 4_000_000):
                for k, found in zip(all_keys[some], encode([t or "" for t in texts[some]])):
                    keys.append(k)
                    ids.append(found + end)
                    size += len(ids[-1])
                    if size >= shard_tokens * len(end):
                        yield close()
                        keys, ids, size, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    docs.select(F.col(key).cast("long"), text).orderBy(key).mapInArrow(pack, SHARD_TYPE).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the shards in `path`: doc_id, start (ids of all documents before it),
    n_tokens (with the end id), and ids as little-endian unsigned 32-bit numbers."""
    shards = spark.read.schema(SHARD_TYPE).parquet(path)
    # A shard's place: the sizes of the earlier tasks, a row each, and of its task's earlier shards.
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    places = sizes.withColumn("within", within).join(parts, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("first"))
    docs = shards.mapInArrow(_unpack, "part int, shard int, doc_id long, offset long, n_tokens long, ids binary")
    return (docs.join(measured_side(places), ["part", "shard"])
            .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Only the documents `doc_ids` of the shards in `path`: doc_id, n_tokens and ids as
    `read_shards` has them, found in their shards without decoding the other documents."""
    wanted = set(doc_ids)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names if c != "ids"}
                ids = np.frombuffer(batch["ids"][i].as_buffer(), f"<u{row['id_bytes']}")
                ends = EliasFano(len(row["doc_ids"]), row["ends_width"], row["ends_low"], row["ends_high"], row["ends_hints"])
                found = []
                for at, key in enumerate(row["doc_ids"]):
                    if key in wanted:
                        start, end = ends.select(at - 1) if at else 0, ends.select(at)
                        found.append({"doc_id": key, "n_tokens": end - start, "ids": ids[start:end].astype("<u4").tobytes()})
                yield pa.RecordBatch.from_pylist(found, pa.schema([_ARROW_DOC.field(c) for c in ("doc_id", "n_tokens", "ids")]))

    shards = spark.read.schema(SHARD_TYPE).parquet(path).where(F.exists("doc_ids", lambda key: key.isin(*wanted)))
    return shards.mapInArrow(pick, "doc_id long, n_tokens long, ids binary")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            ends = EliasFano(len(row["doc_ids"]), row["ends_width"], row["ends_low"], row["ends_high"], row["ends_hints"]).all()
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(np.full(len(ends), row["shard"], np.int32)),
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], schema=_ARROW_DOC)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
