"""Alignment of two tokenizers' tokens over the same texts.

Two tokenizations of a text agree where a token of each ends at the same byte. Such shared cuts
divide a text into groups of tokens that stand for the same bytes. They are found by divide and
conquer: in each interval a shared end near the middle is looked up by bisection, and both
halves go on alone; an interval without one is a group. All intervals of many texts take each
step together, so the work is done on arrays.

Which id of one vocabulary stands for which of the other is then a matter of counting, over the
whole corpus, how often their tokens end together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsight.llm.joins import measured_side
from cardsight.llm.unit_encoder import UnitMemory, cut_units, library_encoder, put_together, slices, whole_units

#: Tables of up to so many id pairs are sent to the texts; longer ones are joined by a shuffle.
MAX_BROADCAST_PAIRS = 1_000_000


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in `a` of the ends that `b` has too, within the intervals from `first` up to,
    not including, `last`. Both arrays ascend."""
    cuts = []
    while len(first):
        middle = (first + last) // 2
        cut = np.full(len(first), -1)
        looking, reach = np.arange(len(first)), 1
        while len(looking):
            low = np.maximum(first[looking], middle[looking] - reach)
            high = np.minimum(last[looking], middle[looking] + reach)
            sizes = high - low
            starts = np.cumsum(sizes) - sizes
            at = np.repeat(low - starts, sizes) + np.arange(sizes.sum())
            found = np.searchsorted(b, a[at])
            shared = b[np.minimum(found, len(b) - 1)] == a[at]
            # The nearest shared end, told by its distance and side of the middle.
            nearness = np.where(shared, np.abs(2 * (at - np.repeat(middle[looking], sizes)) + 1), np.iinfo(np.int64).max)
            nearest = np.minimum.reduceat(nearness, starts)
            is_nearest = shared & (nearness == np.repeat(nearest, sizes))
            cut[np.repeat(looking, sizes)[is_nearest]] = at[is_nearest]
            whole = (low == first[looking]) & (high == last[looking])
            looking, reach = looking[(cut[looking] < 0) & ~whole], reach * 4
        divided = cut >= 0
        first, last, cut = first[divided], last[divided], cut[divided]
        cuts.append(cut)
        first, last = np.concatenate([first, cut + 1]), np.concatenate([cut, last])
        first, last = first[first < last], last[first < last]
    return np.sort(np.concatenate(cuts)) if cuts else np.array([], np.int64)


@dataclass
class Vocabulary:
    """Every id's bytes and their lengths."""
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def are_texts(self, ids: np.ndarray, after: Sequence[int], texts: list[bytes]) -> bool:
        """Whether the tokens of each text, which end before the places `after`, are its bytes."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[after]
        return np.array_equal(ends, np.cumsum(list(map(len, texts)))) and b"".join(map(self.tokens.__getitem__, ids.tolist())) == b"".join(texts)


class Aligner:
    """Both tokenizers, from a `tokenizers` JSON file and a `sentencepiece` model.

    Both end a token before a single space between two words. Texts are cut there, and each
    distinct word is aligned once."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # The letters that byte-level vocabularies write for bytes: printable ones stand for
        # themselves, the others for U+0100 and so on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {**{chr(b): b for b in printable}, **{chr(0x100 + i): b for i, b in enumerate(others)}}
        names = {i: t for t, i in Tokenizer.from_file(byte_level).get_vocab().items()}
        self.a = Vocabulary([bytes(byte_of[c] for c in names.get(i, "")) for i in range(max(names) + 1)])

        model = self.model = SentencePieceProcessor(model_file=pieces)
        self.b = Vocabulary([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                             for i in range(model.get_piece_size())])
        # A piece with a space behind other text could reach over two words.
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in self.b.tokens)
        self.encode_a = library_encoder(byte_level, "<u4").encode_units
        # Ids as text, with the mark behind them: first those inside a group, then those that end a side.
        self.written = [f"{i}{mark}" for vocabulary, end in ((self.a, "|"), (self.b, ";")) for mark in (",", end) for i in range(len(vocabulary.tokens))]
        self.memory = UnitMemory(self.align_units, remembered=150_000)

    def align_units(self, units: list[str]) -> Iterator[tuple[int, int, bytes, bytes]]:
        """For each unit, which begins with a space, the numbers of both kinds of tokens, the groups
        as `a1,a2|b1;a3|b2,b3;`, and for each group the ids that end it as one number. A unit that one
        of the tokenizers does not give back byte by byte has no tokens."""
        a, b = self.encode_a(units), self.model.encode([u[1:] for u in units], num_threads=1)
        after_a, after_b = np.cumsum(list(map(len, a))) // 4, np.cumsum(list(map(len, b)))
        a, b = np.frombuffer(b"".join(a), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        texts = [u.encode() for u in units]
        if not (self.a.are_texts(a, after_a, texts) and self.b.are_texts(b, after_b, texts)):
            each = zip(np.split(a, after_a[:-1]), np.split(b, after_b[:-1]))
            each = [(x, y) if self.a.are_texts(x, [len(x)], [t]) and self.b.are_texts(y, [len(y)], [t]) else (x[:0], y[:0]) for (x, y), t in zip(each, texts)]
            after_a, after_b = (np.cumsum(list(map(len, ids))) for ids in zip(*each))
            a, b = map(np.concatenate, zip(*each))
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        before_a, before_b = (np.concatenate([[0], after[:-1]]) for after in (after_a, after_b))
        filled = after_a > before_a
        inner = shared_ends(ends_a, ends_b, before_a[after_a - before_a > 1], after_a[after_a - before_a > 1] - 1)
        cut_a = np.sort(np.concatenate([inner, after_a[filled] - 1]))
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])

        is_cut_a, is_cut_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        is_cut_a[cut_a] = is_cut_b[cut_b] = 1
        group = np.concatenate([2 * (np.cumsum(is_cut_a) - is_cut_a), 2 * (np.cumsum(is_cut_b) - is_cut_b) + 1])
        size_a, size_b = len(self.a.tokens), len(self.b.tokens)
        marked = np.concatenate([a + size_a * is_cut_a, 2 * size_a + b + size_b * is_cut_b])[np.argsort(group, kind="stable")]
        written = list(map(self.written.__getitem__, marked.tolist()))
        links = (a[cut_a] * size_b + b[cut_b]).tobytes()
        after_links = (8 * np.searchsorted(cut_a, after_a)).tolist()
        after_a, after_b = after_a.tolist(), after_b.tolist()
        for i, j, k, from_i, from_j, from_k in zip(after_a, after_b, after_links, [0, *after_a], [0, *after_b], [0, *after_links]):
            yield i - from_i, j - from_j, "".join(written[from_i + from_j:i + j]).encode(), links[from_k:k]

    def __call__(self, texts: list[str]) -> list[pa.Array]:
        """For each text the numbers of both kinds of tokens and of groups, the groups as
        `a1,a2|b1;a3|b2,b3`, and how often which ids end together. A text that is empty, or that
        one of the tokenizers does not give back byte by byte, has no tokens."""
        spaced = [f" {t}" if t else "" for t in texts]
        units, places, borders = cut_units(spaced, at_punctuation=False) if self.by_word else whole_units(spaced)
        n_a, n_b, groups, links = zip(*self.memory(units)) if units else ((), (), (), ())
        n_a, n_b = np.array(n_a, np.int64)[places], np.array(n_b, np.int64)[places]
        n_a, n_b, changed = (np.diff(np.concatenate([[0], np.cumsum(n)])[borders]) for n in (n_a, n_b, n_a == 0))
        kept = changed == 0
        groups = pc.utf8_rtrim(put_together(groups, places, borders).cast(pa.large_string()).cast(pa.string()), ";")

        links = put_together(links, places, borders)
        n_links = pc.binary_length(links).to_numpy() // 8
        owner = np.repeat(np.arange(len(texts)), n_links)
        links = np.frombuffer(links.buffers()[2], np.int64, len(owner)) if len(owner) else np.array([], np.int64)
        size_a, size_b = len(self.a.tokens), len(self.b.tokens)
        links, times = np.unique((owner * size_a * size_b + links)[kept[owner]], return_counts=True)
        pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (links // size_b % size_a, links % size_b, times)], ["a", "b", "times"])
        ends = np.searchsorted(links, np.arange(len(texts) + 1) * size_a * size_b).astype(np.int32)
        return [*(pa.array(np.where(kept, n, 0)) for n in (n_a, n_b, n_links)), pc.if_else(pa.array(kept), groups, ""),
                pa.ListArray.from_arrays(pa.array(ends), pairs)]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def default_tokenizers() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align(docs: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Per row of `docs` (doc_id, text) both tokenizations in groups that cover the same bytes.

    `groups` holds them as `a1,a2|b1;a3|b2,b3`, `links` how often which two ids end together, and
    `row` is a number of its own for each row, so that repeated and missing ids stay apart. Null
    and empty texts, and those that a tokenizer changes, have no tokens, groups or links."""
    files = tokenizers or default_tokenizers()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for some in slices(texts, 4_000_000):
                columns = _aligner(*files)([t or "" for t in texts[some]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts[some]))), ids[some.start:some.stop], *columns],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                row += len(texts[some])

    return docs.select("doc_id", "text").mapInArrow(
        aligned, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (a, b) ends together in all rows, and whether no other `a`
    does so more often with that `b`: a translation table from one vocabulary to the other."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    # A window holds one b's partners, at most one for each id of the other vocabulary.
    return pairs.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """`aligned`, which must give the same rows whenever it is read, with n_links, n_best (links
    that are their b's best) and count_sum (their pairs' counts, added up)."""
    counted = measured_side(count_links(aligned), MAX_BROADCAST_PAIRS)
    sums = aligned.select("row", F.inline("links")).join(counted, ["a", "b"]).groupBy("row").agg(
        F.sum("times").cast("long").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    return aligned.join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
