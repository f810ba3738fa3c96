"""Groups of near-duplicate texts: an exact similarity join of their word-shingle sets.

1. The texts are dealt over blocks. Each block sends its shingles, four bytes each, to ranges
   of hashes, which send back those that occur more than once and how often. So every block
   knows the one global order of its shingles by frequency, and none holds it whole.
2. Two sets that are similar enough share one of their rarest shingles: one of the first n
   minus the least possible overlap plus one. Texts that share such a shingle are
   candidates; shingles that occur once, and with them all unique text, end here.
3. Only candidates' texts move again. Each group of candidates meets in a task, where a prefix
   tree of the ordered sets finds the similar ones. Large groups are dealt over blocks that
   have some members in common; what these leave unconnected then meets every block.

Sets that are equal are compared once. No pairs are listed, and no step holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsight.llm.components import connected_components
from cardsight.llm.joins import measured_side
from cardsight.llm.shingle_trie import SimilarityTrie
from cardsight.llm.shingles import distinct, mix, shingle_sets
from cardsight.llm.unit_encoder import slices

#: Characters of text in a block.
BLOCK_CHARS = 4_000_000
#: Sets of one group that meet in a task, and about how many of them are in every block.
BLOCK = 256
COMMON = 16

_MEASURED = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64())])
_SENT = pa.schema([("part", pa.int32()), ("range", pa.int32()), ("shingles", pa.binary()), ("counts", pa.binary())])
_SHARED = pa.schema([("shingle", pa.int64()), ("hub", pa.int64()), ("member", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: `key`, n_shingles (the size of its set) and component_id, the smallest key
    reachable by links, its own included.

    Two texts link when their sets' intersection is at least `percent` % of their union. Texts
    without words, null ones included, link with nothing. Keys are integers; rows with the
    same key count as one document and share its component."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sizes = texts.mapInArrow(_measure(words), "id long, n long, print_a long, print_b long").checkpoint()
    shared = _rare_and_shared(texts, words, percent)
    first = F.min("hub").over(Window.partitionBy("shingle"))
    edge = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    candidates = connected_components(shared.withColumn("first", first).select(F.explode(F.array(edge("member", "hub"), edge("hub", "first"))).alias("e"))
                                      .select("e.*").where("a != b"))

    # Within a group of candidates, the smallest document stands for all with an equal set.
    member = candidates.join(sizes, candidates["node"] == sizes["id"]).select("id", F.col("root").alias("group"), "print_a", "print_b")
    kind = member.groupBy("group", "print_a", "print_b").agg(F.min("id").alias("same")).checkpoint()
    equal = member.join(kind, ["group", "print_a", "print_b"]).select(F.col("id").alias("a"), F.col("same").alias("b"))
    links = _similar(texts, kind.select("group", F.col("same").alias("id")), words, percent)
    roots = connected_components(equal.unionByName(links))
    return (sizes.join(roots, sizes["id"] == roots["node"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")))


def _measure(words: int):
    """Each text's set size and a fingerprint of the set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            sets = shingle_sets(texts, words)
            ends = np.cumsum([len(x) for x in sets])[:-1]
            prints = [np.array([h.sum(dtype=np.uint64) for h in np.split(mix(np.concatenate(sets) ^ np.uint64(salt)), ends)], np.uint64).view(np.int64)
                      for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, [len(x) for x in sets], *prints)], schema=_MEASURED)

    return measure


def _rare_and_shared(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The shingles by which a text could meet a similar one, combined over a block's texts:
    per shingle its first text, the hub, and the other texts that have it, each pair once."""
    parts = max(1, ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    range_bits = min(16, (parts - 1).bit_length())  # as many ranges as blocks, up to 2^16
    key_shift = np.uint64(32 - range_bits)  # a range's number and four more bytes tell shingles apart
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).select("part", "id", "text")

    def sets_of(own: pa.Table) -> Iterator[np.ndarray]:
        every = own["text"].to_pylist()
        for some in slices(every):
            yield from shingle_sets(every[some], words)

    def send(part: tuple, own: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate(list(sets_of(own))) >> key_shift)
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(1, 1 << range_bits))
        each = np.split(keys.astype(np.uint32), ends)
        return pa.table([pa.array([part[0].as_py()] * len(each), pa.int32()), pa.array(range(len(each)), pa.int32()),
                         pa.array([k.tobytes() for k in each], pa.binary()), pa.nulls(len(each), pa.binary())], schema=_SENT)

    def repeated(sent: pa.Table) -> pa.Table:
        kept, counts = _repeated([np.frombuffer(k.as_buffer(), np.uint32) for k in sent["shingles"]])
        return pa.table([sent["part"], sent["range"], pa.array([k.tobytes() for k in kept], pa.binary()),
                         pa.array([c.tobytes() for c in counts], pa.binary())], schema=_SENT)

    def rarest(own: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(k.as_buffer(), np.uint32) | np.uint64(r) << np.uint64(32)
                                                         for r, k in zip(known["range"].to_pylist(), known["shingles"]))])
        counts = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(c.as_buffer(), np.uint32) for c in known["counts"])])
        shingles, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, x in zip(own["id"].to_pylist(), sets_of(own)):
            if len(x) and len(keys):
                at = np.minimum(np.searchsorted(keys, x >> key_shift), len(keys) - 1)
                count = np.where(keys[at] == x >> key_shift, counts[at], 1)
                first = np.argsort(count, kind="stable")[:len(x) - -(-percent * len(x) // 100) + 1]  # ties stay in order of hash
                shingles.append(x[first[count[first] > 1]])
                owners.append(np.full(len(shingles[-1]), i))
        return _combined(np.concatenate(shingles).view(np.int64), np.concatenate(owners))

    sent = "part int, range int, shingles binary, counts binary"
    known = texts.groupBy("part").applyInArrow(send, sent).groupBy("range").applyInArrow(repeated, sent)
    known = known.select(F.col("part").alias("to_part"), "range", "shingles", "counts")
    return (texts.groupBy("part").cogroup(known.groupBy("to_part"))
            .applyInArrow(rarest, "shingle long, hub long, member long"))


def _repeated(each: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each block's ascending keys, those that occur more than once in all blocks together,
    and how often. Every block looks up its own keys only, so the work grows with the keys, not
    with the keys times the blocks."""
    keys, counts = np.unique(np.concatenate(each), return_counts=True)
    counts, kept, often = counts.astype(np.uint32), [], []
    for own in map(distinct, each):
        found = counts[np.searchsorted(keys, own)]
        kept.append(own[found > 1])
        often.append(found[found > 1])
    return kept, often


def _combined(shingle: np.ndarray, owner: np.ndarray) -> pa.Table:
    order = np.lexsort((owner, shingle))
    shingle, owner = shingle[order], owner[order]
    new = np.append(True, shingle[1:] != shingle[:-1])[:len(shingle)]
    hub = owner[new][np.cumsum(new) - 1]
    pairs = np.unique(np.column_stack([owner, hub])[~new & (owner != hub)], axis=0)
    # A pair travels under a number of its own, as it has nothing to meet.
    return pa.table([np.concatenate([shingle[new], mix(pairs[:, 0].astype(np.uint64)).view(np.int64)]),
                     np.concatenate([owner[new], pairs[:, 1]]), np.concatenate([owner[new], pairs[:, 0]])], schema=_SHARED)


def _similar(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each group; `sets` has group and id."""
    count = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = sets.join(count, "group").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).withColumn("known", F.col("id"))
    spread = F.pmod(F.xxhash64("id"), F.col("size"))  # in every block if below COMMON, else in one
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64(F.lit(1), "id"), F.col("blocks")).cast("int"))
    block = F.explode(F.when(spread < COMMON, every).otherwise(own)).alias("block")
    first = _connect(texts, placed.select("group", block, F.lit(0).alias("part"), "id", "known"), words, percent).checkpoint()

    # In groups of several blocks, what is outside the largest cluster meets every block.
    large = placed.where("blocks > 1")
    if not large.take(1):
        return first
    roots = connected_components(first)
    large = (large.drop("known").join(roots, large["id"] == roots["node"], "left")
             .select("group", "blocks", "id", F.coalesce("root", "id").alias("known")).checkpoint())
    most = large.groupBy("group", "known").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max(F.struct("n", "known"))["known"].alias("main"))
    large = large.join(most, "group")
    stray = large.where("known != main")
    parts = stray.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("parts")).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    cells = (large.join(parts, "group").select("group", own[0].alias("block"), every_part, "id", "known")
             .unionByName(stray.join(parts, "group").withColumn("part", part).select("group", F.explode(every).alias("block"), "part", "id", "known"))
             .distinct())
    return first.unionByName(_connect(texts, cells, words, percent))


def _connect(texts: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the similar sets that meet in a cell (group, block, part) and are not
    `known` to be connected."""
    def connect(cell: pa.Table) -> pa.Table:
        ids, known = cell["id"].to_pylist(), cell["known"].to_pylist()
        leader: dict[int, int] = {}
        trie_sets = _ordered(shingle_sets(cell["text"].to_pylist(), words))
        trie = SimilarityTrie(1 + max(int(x[-1]) for x in trie_sets), percent, [leader.setdefault(k, i) for i, k in enumerate(known)])
        links = [(ids[i], ids[j]) for i, x in enumerate(trie_sets) for j in trie.add(i, x)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], schema=_LINKS)

    return (measured_side(cells).join(texts, "id").select("group", "block", "part", "id", "known", "text")
            .groupBy("group", "block", "part").applyInArrow(connect, "a long, b long"))


def _ordered(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets as ascending numbers, the shingles that most of them have first."""
    every, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(every), np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(every))
    return [np.sort(x) for x in np.split(place[number], np.cumsum([len(x) for x in sets])[:-1])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    for batch in batches:
        ids, texts = batch["id"].to_pylist(), batch["text"].to_pylist()
        for some in slices(texts):
            yield ids[some], texts[some]
