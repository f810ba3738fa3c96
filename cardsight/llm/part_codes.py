"""Vector compression by parts: a vector becomes one small code for each of its parts.

Every part position has a codebook, fitted by Lloyd's method on whole numbers, so that results
are exact under any partitioning. Most entries soon stop moving. A part whose own entry stayed
where it was is therefore only compared with the entries that moved, against its stored exact
distance; all other entries are as far as before. Only a part whose entry moved looks at the
whole codebook again. Vectors stay in the tasks: the codebooks and their sums are all that moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.session import remove_own_folder, run_folder

#: Components are kept to this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 24
_SLICE = 8_192
_STATE = "vec_id long, label int, vector array<int>, codes array<int>, distances array<long>"


@dataclass
class PartCodes:
    """`rows` (vec_id, label, codes, distances) and the codebooks, an array (entry, component) for each part."""
    rows: DataFrame
    codebooks: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()

    def decoded(self, codes: Column, scale: int) -> Column:
        """The approximate vector of a list of codes."""
        books = self.codebooks

        @F.arrow_udf("array<float>")
        def decode(column: pa.Array) -> pa.Array:
            if not len(column):
                return pa.array([], pa.list_(pa.float32()))
            found = _matrix(column, len(books))
            return _lists(np.hstack([(book[found[:, p]] + 0.5) / scale for p, book in enumerate(books)]).astype(np.float32))
        return decode(codes)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(matrix).ravel()))


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lowest of equally near ones, and its squared distance, exactly."""
    reach = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating point is faster, and exact while every sum stays below 2^53.
    kind = np.float64 if 4 * points.shape[1] * reach ** 2 < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    distances = (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(p)), found].astype(np.int64)


def reassign(points: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring `codes` and `distances` of parts up to date in place after the entries `moved` changed."""
    lost = moved[codes]
    if lost.any():
        codes[lost], distances[lost] = nearest_entries(points[lost], entries)
    kept, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(kept) and len(active):
        found, near = nearest_entries(points[kept], entries[active])
        found = active[found]
        better = (near < distances[kept]) | ((near == distances[kept]) & (found < codes[kept]))
        codes[kept[better]], distances[kept[better]] = found[better], near[better]


def _quantised(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.floor(_matrix(batch.column(2), length).astype(np.float64) * scale)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(np.clip(whole, -LARGEST, LARGEST).astype(np.int32))],
                                                 names=["vec_id", "label", "vector"])
    return vectors.mapInArrow(quantise, "vec_id long, label int, vector array<int>")


def _assigned(state: DataFrame, cuts: list[int], books: list[np.ndarray], moved: list[np.ndarray] | None) -> DataFrame:
    """The state with codes for `books`; `moved` marks changed entries, None means no codes yet."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                vectors = _matrix(batch["vector"], cuts[-1])
                if moved is None:
                    codes, distances = np.zeros((len(vectors), len(books)), np.int64), np.zeros((len(vectors), len(books)), np.int64)
                else:
                    codes, distances = (_matrix(batch[c], len(books)).astype(np.int64) for c in ("codes", "distances"))
                for p, book in enumerate(books):
                    part = vectors[:, cuts[p]:cuts[p + 1]]
                    if moved is None:
                        codes[:, p], distances[:, p] = nearest_entries(part, book)
                    else:
                        reassign(part, codes[:, p], distances[:, p], book, moved[p])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], _lists(codes.astype(np.int32)), _lists(distances)],
                                                 names=["vec_id", "label", "vector", "codes", "distances"])
    return state.mapInArrow(assign, _STATE)


def _means(state: DataFrame, cuts: list[int], books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry's new place: the floor of its parts' mean; entries without parts stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b), np.int64) for b in books]
        sums = [np.zeros(b.shape, np.int64) for b in books]
        for batch in batches:
            vectors, codes = _matrix(batch["vector"], cuts[-1]), _matrix(batch["codes"], len(books))
            for p in range(len(books)):
                order = np.argsort(codes[:, p], kind="stable")
                used, starts = np.unique(codes[order, p], return_index=True)
                if len(used):
                    counts[p][used] += np.diff([*starts, len(order)])
                    sums[p][used] += np.add.reduceat(vectors[order, cuts[p]:cuts[p + 1]].astype(np.int64), starts)
        for p in range(len(books)):
            used = np.flatnonzero(counts[p])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), p, np.int32)), pa.array(used.astype(np.int32)), pa.array(counts[p][used]),
                                              _lists(sums[p][used])], names=["part", "entry", "n", "sums"])

    width = max(b.shape[1] for b in books)
    partial = state.select("vector", "codes").mapInArrow(add, "part int, entry int, n long, sums array<long>")
    # One row for each entry of the codebooks, whatever the number of vectors.
    rows = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")).collect()
    new = [b.copy() for b in books]
    for r in rows:
        new[r["part"]][r["entry"]] = np.array(r["sums"][:books[r["part"]].shape[1]], np.int64) // r["n"]
    return new


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> PartCodes:
    """Codes and codebooks of `vectors` (vec_id, embedding, label) in units of 1 / `scale`, rounded down.

    The codebooks start as the parts of the `entries` smallest ids. In each round every part goes
    to its nearest entry, and entries move to the floor of their parts' mean; then parts are
    assigned once more. A null or empty vector, or one with a null or non-finite component, takes
    no part, nor does one whose length differs from that of the smallest id. If the length is no
    multiple of `parts`, some parts are one component longer. Repeated rows all count, but give one
    starting entry; a row without an id gives none. With fewer ids than `entries` the codebooks are
    shorter, and without any vector or id `rows` is empty. Components beyond 2^24 units count as 2^24."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "part_codes")
    infinite = F.lit(float("inf")).cast("float")
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).where(
        (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < infinite, F.lit(False))))
    first = usable.agg(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding")))).first()[0]
    nothing = PartCodes(spark.createDataFrame([], _STATE).drop("vector"), [])
    if first is None:
        return nothing
    cuts = [first * p // parts for p in range(parts + 1)]
    path = f"{folder}/vectors"
    _quantised(usable.where(F.size("embedding") == first), first, scale).write.parquet(path)
    state = spark.read.parquet(path)

    smallest = state.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    if smallest is None:
        return nothing
    rows = state.where(F.col("vec_id") <= smallest).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    start = np.array([r["vector"] for r in rows], np.int64).reshape(-1, first)
    books, moved = [start[:, a:b] for a, b in zip(cuts, cuts[1:])], None
    for number in range(rounds + 1):
        _assigned(state, cuts, books, moved).write.parquet(f"{folder}/codes-{number}")
        remove_own_folder(spark, path)
        path = f"{folder}/codes-{number}"
        state = spark.read.parquet(path)
        if number < rounds:
            new = _means(state, cuts, books)
            moved = [(a != b).any(1) for a, b in zip(books, new)]
            books = new
    return PartCodes(state.drop("vector"), books)
