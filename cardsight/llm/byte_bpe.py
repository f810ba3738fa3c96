"""Byte-level BPE over whole texts of any length: token ids and back.

A long text is cut into overlapping chunks that are pre-tokenised in parallel. A chunk that
begins inside a pre-token sees wrong boundaries at first, but the split pattern never looks
back: from the first boundary that a chunk shares with the one before it, both agree for
good. The text is stitched there, and the pieces are encoded, again in parallel. A
pre-token longer than the overlap leaves two chunks without such a place; those rare texts
are encoded in one go. Texts that fit into one chunk need no stitching and never move.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 1 << 10

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern looks at most so far ahead of a boundary, white space aside.
_LOOKS_AHEAD = 3


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


@lru_cache(maxsize=1)
def _splitter():
    import regex

    return regex.compile(SPLIT_PATTERN)


def decode_ids(ids: Column, ranks: str | None = None) -> Column:
    """The raw bytes of an encoded text: its tokens' bytes end to end; null for null."""
    path = ranks or default_ranks()

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        token = _tokens(path).__getitem__
        return pa.array([x.as_py() if not x.is_valid else b"".join(map(token, np.frombuffer(x.as_buffer(), "<u4").tolist()))
                         for x in column], pa.binary())

    return decoded(ids)


def encode_texts(docs: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """`docs` with column `ids`: the text's token ids as little-endian unsigned 32-bit numbers.

    All rows and columns stay, but for an earlier column `ids`. A null text counts as empty;
    repeated rows get equal ids. `ranks` is a rank file that every executor can open."""
    path = ranks or default_ranks()
    docs = docs.drop(ids)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = _encoding(path)
        return pa.array([encoding.encode_to_numpy(t.as_py() or "").astype("<u4").tobytes() for t in texts], pa.binary())

    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk
    short = docs.where(~is_long).withColumn(ids, encoded(F.col(text)))
    digest = F.sha2(F.col(text), 256).alias("_digest")
    long = docs.where(is_long)
    found = _encode_long(long.select(digest, F.col(text).alias("text")).dropDuplicates(["_digest"]), path, chunk, overlap)
    return short.unionByName(long.withColumn("_digest", digest).join(found.withColumnRenamed("ids", ids), "_digest").drop("_digest"))


def _encode_long(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """(_digest, ids) of (_digest, text), stitching chunks where their boundaries agree."""
    number = F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / chunk).cast("int"))).alias("number")
    chunks = (texts.select("_digest", "text", F.length("text").alias("chars"), number)
              .select("_digest", "chars", "number", F.substring("text", F.col("number") * chunk + 1, F.lit(chunk + overlap)).alias("piece"))
              .repartition("_digest", "number"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for number, chars, piece in zip(batch["number"].to_pylist(), batch["chars"].to_pylist(), batch["piece"].to_pylist()):
                starts = np.array([m.start() for m in _splitter().finditer(piece)], np.int64)
                last = number * chunk + len(piece) == chars
                sure = starts if last else starts[starts <= len(piece) - _LOOKS_AHEAD]
                heads.append(starts[starts < overlap] + number * chunk)
                tails.append(sure[sure >= chunk] + number * chunk)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                                             names=["_digest", "chars", "number", "piece", "head", "tail"])

    marked = chunks.mapInArrow(mark, "_digest string, chars int, number int, piece string, head array<long>, tail array<long>")
    in_order = Window.partitionBy("_digest").orderBy("number")
    whole = Window.partitionBy("_digest")
    cut = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    stitched = (marked.withColumn("upto", F.when(F.lead("number").over(in_order).isNull(), F.col("chars")).otherwise(cut)).drop("head", "tail")
                .withColumn("onto", F.coalesce(F.lag("upto").over(in_order), F.lit(0)))
                .withColumn("apart", F.max(F.col("upto").isNull()).over(whole)))

    @F.arrow_udf("binary")
    def encoded(pieces: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
        encode = _encoding(path)._encode_single_piece
        out = []
        for piece, a, b in zip(pieces.to_pylist(), first.to_pylist(), end.to_pylist()):
            ids = []
            for m in _splitter().finditer(piece, a):
                if m.start() >= b:
                    break
                ids += encode(m[0].encode())
            out.append(np.array(ids, "<u4").tobytes())
        return pa.array(out, pa.binary())

    at = F.col("number").cast("long") * chunk
    parts = (stitched.where("not apart").repartition("_digest", "number")
             .select("_digest", "number", encoded("piece", F.col("onto") - at, F.col("upto") - at).alias("ids")))
    rest = (stitched.where("apart").select("_digest").distinct().join(texts, "_digest")
            .select("_digest", F.lit(0).alias("number"), encoded("text", F.lit(0), F.length("text")).alias("ids")))
    joined = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", F.hex("ids").alias("ids")))), lambda x: x["ids"]), ""))
    return parts.unionByName(rest).groupBy("_digest").agg(joined.alias("ids"))
