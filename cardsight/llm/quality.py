"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure, and numeric metadata
columns. The model weighs every feature and, through a short vector for each, every pair of
features. The sum over all pairs equals half of the squared sum of the weighted vectors less
the sum of their squares, so a text is scored in time linear in its length.

The model is fitted in numpy on a bounded sample of labelled texts and travels to the tasks as
arrays of fixed size; scoring moves no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.llm.shingles import word_hashes
from cardsight.llm.unit_encoder import slices

#: Words are hashed to 2^WORD_BITS features.
WORD_BITS = 16
FACTORS = 8
#: At most so many labelled texts are used for fitting, those with the smallest hashed keys.
MAX_TRAINING_ROWS = 6000

_SYMBOLS = np.zeros(256, np.int64)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\x0b\x0c",
                                b".,;:'\"-()", b"!?", b"|/\\_<>[]{}=", b"#$%&*@+^~`"), start=1):
    _SYMBOLS[list(_chars)] = _kind
_SYMBOLS[128:] = 10
STATISTICS = 11 + 8


@dataclass(frozen=True)
class Features:
    """Per text, its words as positions in one long array, and a row of dense numbers."""

    words: np.ndarray
    counts: np.ndarray
    dense: np.ndarray


def features(texts: list[str | None], metadata: np.ndarray) -> Features:
    """`metadata` has a row per text; null numbers in it count as 0."""
    hashes, first = word_hashes(texts)
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    counts = np.diff(first)
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    size = np.array([len(d) for d in data], np.float64)
    owner = np.repeat(np.arange(len(texts)), size.astype(np.int64))
    kinds = np.bincount(owner * 11 + _SYMBOLS[np.frombuffer(b"".join(data), np.uint8)], minlength=11 * len(texts)).reshape(-1, 11)
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    n_lines = np.array([len(x) for x in lines], np.float64)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])], np.float64)
    stuck = np.append(hashes[1:] == hashes[:-1], False)[:len(hashes)]  # a word said twice in a row
    stuttering = np.sqrt(np.diff(np.concatenate([[0], np.cumsum(stuck)])[first]))
    repeated = n_lines - np.array([len(set(x)) for x in lines])
    share = lambda part, whole: part / np.maximum(whole, 1)
    dense = np.column_stack([
        np.sqrt(share(kinds, size[:, None])), np.log1p(size), np.log1p(counts), np.log1p(n_lines), share(size, counts) ** 0.5,
        share(distinct, counts), share(repeated, n_lines), stuttering, size == 0, np.log1p(np.abs(np.nan_to_num(metadata)))])
    return Features(words, counts, dense)


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights and factor vectors: of hashed words first, then of the dense columns."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @property
    def blank(self) -> bool:
        """Whether there was nothing to learn from, so that every text scores one half."""
        return not self.bias and not self.weight.any()

    def sums(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text the linear part and the weighted sum of factors and of their squares."""
        value = 1 / np.sqrt(np.maximum(f.counts, 1)).astype(np.float32)
        dense = np.clip((f.dense - self.mean) / self.scale, -5, 5).astype(np.float32)
        n = 1 << WORD_BITS
        table = np.column_stack([self.weight[:n], self.factor[:n], (self.factor[:n] ** 2).sum(axis=1)])
        total = _sum_by_text(table[f.words], f.counts)
        linear = total[:, 0] * value + dense @ self.weight[n:] + self.bias
        factors = total[:, 1:-1] * value[:, None] + dense @ self.factor[n:]
        squares = total[:, -1] * value ** 2 + dense ** 2 @ (self.factor[n:] ** 2).sum(axis=1)
        return linear, factors, squares, dense

    def score(self, f: Features) -> np.ndarray:
        """The probability of label 1 for each text."""
        linear, factors, squares, _ = self.sums(f)
        return _sigmoid(linear + ((factors ** 2).sum(axis=1) - squares) / 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -40, 40)))


def _sum_by_text(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = np.zeros((len(counts), rows.shape[1]), np.float32)
    some = np.flatnonzero(counts)
    if len(some):
        out[some] = np.add.reduceat(rows, np.cumsum(counts)[some] - counts[some], axis=0)
    return out


def fit(texts: list[str | None], metadata: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-4, seed: int = 11) -> FactorisationMachine:
    """Minimise the log loss by AdaGrad steps over shuffled batches."""
    rng = np.random.default_rng(seed)
    parts = [features(texts[some], metadata[some]) for some in slices(texts)]
    every = Features(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("words", "counts", "dense")))
    n, width = 1 << WORD_BITS, every.dense.shape[1]
    model = FactorisationMachine(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), np.zeros(n + width, np.float32),
                                 rng.normal(0, 0.02, (n + width, FACTORS)).astype(np.float32), every.dense.mean(axis=0), every.dense.std(axis=0) + 1e-6)
    seen_weight, seen_factor = np.full(n + width, 1e-2, np.float32), np.full((n + width, FACTORS), 1e-2, np.float32)
    ends = np.cumsum(every.counts)
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            words = np.concatenate([every.words[ends[i] - every.counts[i]:ends[i]] for i in some])
            f = Features(words, every.counts[some], every.dense[some])
            linear, factors, squares, dense = model.sums(f)
            error = ((_sigmoid(linear + ((factors ** 2).sum(axis=1) - squares) / 2) - labels[some]) / len(some)).astype(np.float32)
            value = np.repeat(1 / np.sqrt(np.maximum(f.counts, 1)).astype(np.float32), f.counts)
            of = np.repeat(np.arange(len(some)), f.counts)
            used, back = np.unique(words, return_inverse=True)
            step = error[of] * value
            grad_weight = np.bincount(back, step, len(used))
            grad_factor = np.column_stack([np.bincount(back, step * factors[of, k], len(used)) for k in range(FACTORS)])
            grad_factor -= np.bincount(back, step * value, len(used))[:, None] * model.factor[used]
            for rows, gw, gf in ((used, grad_weight, grad_factor),
                                 (np.arange(n, n + width), error @ dense, dense.T @ (error[:, None] * factors) - (error @ dense ** 2)[:, None] * model.factor[n:])):
                gw, gf = gw + decay * model.weight[rows], gf + decay * model.factor[rows]
                seen_weight[rows] += gw ** 2
                seen_factor[rows] += gf ** 2
                model.weight[rows] -= rate * gw / np.sqrt(seen_weight[rows])
                model.factor[rows] -= rate * gf / np.sqrt(seen_factor[rows])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          metadata: tuple[str, ...] = ("n_chars",), max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """A model of `label` (0 or 1) fitted on at most `max_rows` labelled documents.

    Unlabelled documents and labels without a document are left out; without any labelled
    document every text scores one half."""
    chosen = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label")).orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.join(F.broadcast(chosen), key).select(key, F.col(text).alias("text"), "_label", *_numbers(metadata)).toArrow().sort_by(key)
    if not rows.num_rows:
        width = STATISTICS + len(metadata)
        return FactorisationMachine(0.0, np.zeros((1 << WORD_BITS) + width, np.float32), np.zeros(((1 << WORD_BITS) + width, FACTORS), np.float32), np.zeros(width), np.ones(width))
    return fit(rows["text"].to_pylist(), _matrix(rows.select(range(3, rows.num_columns))), rows["_label"].to_numpy().astype(np.float64))


def _numbers(metadata: tuple[str, ...]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_{i}") for i, c in enumerate(metadata)]


def _matrix(columns: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([np.zeros((columns.num_rows, 0)), *(c.to_numpy(zero_copy_only=False) if isinstance(c, pa.Array) else c.to_numpy() for c in columns.columns)])


def quality_score(model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """The model's probability, from 0 to 1, that a text is of quality 1; nulls count as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            every, texts = _matrix(pa.RecordBatch.from_arrays(numbers, [str(i) for i in range(len(numbers))])) if numbers else np.zeros((len(texts), 0)), texts.to_pylist()
            yield pa.array(np.concatenate([np.zeros(0), *(model.score(features(texts[s], every[s])) for s in slices(texts))]))

    return score(F.col(text), *_numbers(metadata))
