"""Language identification by a bidirectional recurrent network over the bytes of words.

A gated recurrent unit reads each word's bytes from the left, another from the right; from
both states every position gets a probability per language. A document's languages are the
mean of its positions' log probabilities, so all of its text has a say. The network restarts
at each word, which makes equal words equal: each distinct word of a slice of texts is run
once and counts as often as it occurs.

The network is trained in numpy by backpropagation through time, on a bounded sample of
documents, and travels to the tasks as a few small arrays; prediction moves no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsight.llm.shingles import mix
from cardsight.llm.unit_encoder import slices

#: Longer words are read in pieces of so many bytes.
WORD_BYTES = 20
STATES = 24
#: At most so many documents are used for training, with all their words.
MAX_TRAINING_ROWS = 1000

#: Letters in lower case; everything else in ASCII separates words.
_LETTERS = np.array([c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint8)
_POWERS = np.cumprod(np.full(WORD_BYTES, 0x9E3779B97F4A7C15, np.uint64))


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, a row of bytes padded with 0 each; and for every occurrence its
    word's row and its text."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = _LETTERS[np.frombuffer(b" ".join(data) + b" " * WORD_BYTES, np.uint8)]
    inside = np.flatnonzero(joined != 32)
    if not len(inside):
        return np.zeros((0, WORD_BYTES), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    place = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
    first = np.flatnonzero(place % WORD_BYTES == 0)
    length = np.diff(np.append(first, len(inside)))
    hashed = mix(np.add.reduceat(joined[inside] * _POWERS[place % WORD_BYTES], first))
    _, example, word = np.unique(hashed, return_index=True, return_inverse=True)
    rows = joined[inside[first[example]][:, None] + np.arange(WORD_BYTES)]
    rows[np.arange(WORD_BYTES) >= length[example][:, None]] = 0
    return rows, word, np.searchsorted(np.cumsum([len(d) + 1 for d in data]), inside[first], "right")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass(frozen=True)
class Reader:
    """A gated recurrent unit. The gates and the candidate state lie side by side: update,
    reset, candidate. `byte` holds each byte's contribution, biases included."""

    byte: np.ndarray
    state: np.ndarray

    def read(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list]:
        """The state behind every byte of every word, and what training needs of each step.
        Words come in descending order of size, so those still open are the first rows."""
        n = self.state.shape[0]
        h, states, steps = np.zeros((len(words), n), np.float32), np.zeros((len(words), WORD_BYTES, n), np.float32), []
        for t in range(int(sizes[0])):
            on = int(np.searchsorted(-sizes, -t))
            x, before = self.byte[words[:on, t]], h[:on].copy()
            recurrent = before @ self.state
            gates = _sigmoid(x[:, :2 * n] + recurrent[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[:, 2 * n:] + r * recurrent[:, 2 * n:])
            h[:on] = states[:on, t] = c + z * (before - c)
            steps.append((on, before, z, r, c, recurrent[:, 2 * n:]))
        return states, steps

    def gradients(self, words: np.ndarray, steps: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time of `wanted`, the loss's gradient by each state."""
        n = self.state.shape[0]
        g_byte, g_state, g_h = np.zeros_like(self.byte), np.zeros_like(self.state), np.zeros((len(words), n), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            on, before, z, r, c, rec = steps[t]
            g = g_h[:on] + wanted[:on, t]
            g_c = g * (1 - z) * (1 - c * c)
            g_x = np.concatenate([g * (before - c) * z * (1 - z), g_c * rec * r * (1 - r), g_c], axis=1)
            g_rec = np.concatenate([g_x[:, :2 * n], g_c * r], axis=1)
            np.add.at(g_byte, words[:on, t], g_x)
            g_state += before.T @ g_rec
            g_h[:on] = g * z + g_rec @ self.state.T
        return g_byte, g_state


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    ahead: Reader
    back: Reader
    out: np.ndarray

    def positions(self, words: np.ndarray, sizes: np.ndarray):
        """Log probabilities of the languages at every byte, with both readers' states and steps."""
        turned = np.take_along_axis(words, np.maximum(sizes[:, None] - 1 - np.arange(WORD_BYTES), 0), axis=1)
        left, left_steps = self.ahead.read(words, sizes)
        right, right_steps = self.back.read(turned, sizes)
        right = np.take_along_axis(right, np.maximum(sizes[:, None] - 1 - np.arange(WORD_BYTES), 0)[:, :, None], axis=1)
        both = np.concatenate([left, right, np.ones((*left.shape[:2], 1), np.float32)], axis=2)
        logits = both @ self.out
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), both, (turned, left_steps, right_steps)

    def word_evidence(self, words: np.ndarray) -> np.ndarray:
        """Per word the sum over its bytes of the log probabilities, and its number of bytes."""
        sizes = (words != 0).sum(axis=1)
        order, out = np.argsort(-sizes, kind="stable"), np.zeros((len(words), len(self.languages) + 1))
        for at in range(0, len(order), 8192):
            some = order[at:at + 8192]
            log_p, _, _ = self.positions(words[some], sizes[some])
            out[some, :-1] = (log_p * (np.arange(WORD_BYTES) < sizes[some][:, None])[:, :, None]).sum(axis=1)
        out[:, -1] = sizes
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """A row of probabilities per text; all equal where it has no letters."""
        words, word, owner = words_of(texts)
        total = np.zeros((len(texts), len(self.languages) + 1))
        if len(word):
            evidence = self.word_evidence(words)[word]
            for k in range(total.shape[1]):
                total[:, k] = np.bincount(owner, evidence[:, k], len(texts))
        # The square root of the length: neighbouring bytes are far from independent witnesses.
        mean = total[:, :-1] / np.sqrt(np.maximum(total[:, -1:], 1))
        p = np.exp(mean - mean.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit(texts: list[str | None], languages: list[str], states: int = STATES, epochs: int = 4, batch: int = 256,
        rate: float = 4e-3, seed: int = 7) -> LanguageModel:
    """Train on the texts' words, each labelled with its document's language, by Adam steps."""
    names, label = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    words, word, owner = words_of(texts)
    pairs = np.unique(np.column_stack([word, label[owner]]), axis=0)
    # Every language counts the same, however many documents it has.
    weight = (len(pairs) / len(names) / np.maximum(np.bincount(pairs[:, 1], minlength=len(names)), 1)).astype(np.float32)
    spread = lambda *shape: rng.normal(0, shape[0] ** -0.5 if shape[0] != 256 else 0.3, shape).astype(np.float32)
    model = LanguageModel(tuple(names.tolist()), Reader(spread(256, 3 * states), spread(states, 3 * states)),
                          Reader(spread(256, 3 * states), spread(states, 3 * states)), spread(2 * states + 1, len(names)))
    parts = [model.ahead.byte, model.ahead.state, model.back.byte, model.back.state, model.out]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    steps = epochs * max(1, len(pairs) // batch)
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(pairs)), max(1, len(pairs) // batch)):
            some = some[np.argsort(-(words[pairs[some, 0]] != 0).sum(axis=1), kind="stable")]
            w, y = words[pairs[some, 0]], pairs[some, 1]
            sizes = (w != 0).sum(axis=1)
            log_p, both, (turned, left_steps, right_steps) = model.positions(w, sizes)
            error = np.exp(log_p)
            error[np.arange(len(y)), :, y] -= 1
            error *= ((np.arange(WORD_BYTES) < sizes[:, None]) * weight[y][:, None] / sizes.sum())[:, :, None]
            error = error.astype(np.float32)
            by_state = error @ model.out.T
            right = np.take_along_axis(by_state[:, :, states:2 * states], np.maximum(sizes[:, None] - 1 - np.arange(WORD_BYTES), 0)[:, :, None], axis=1)
            slopes = [*model.ahead.gradients(w, left_steps, by_state[:, :, :states]), *model.back.gradients(turned, right_steps, right),
                      np.einsum("ntk,ntl->kl", both, error)]
            step += 1
            now = rate * (1 - step / (steps + 1))
            for p, g, m, s in zip(parts, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """A model of `lang` trained on at most `max_rows` documents with a text and a language,
    those with the smallest hashed keys; None if there is no such document."""
    chosen = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.join(F.broadcast(chosen), key).select(key, F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null").toArrow().sort_by(key)
    if not rows.num_rows:
        return None
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def language(model: LanguageModel | None, text: str = "text") -> Column:
    """struct<lang, score>: the likeliest language of a text and its probability; `und` and 0
    if the text is null or has no letter, or without a model."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = column.to_pylist()
            p = np.concatenate([np.zeros((0, len(model.languages))), *(model.predict(texts[s]) for s in slices(texts, 2_000_000))])
            yield pa.StructArray.from_arrays([pa.array([model.languages[i] for i in p.argmax(axis=1)] if len(p) else [], pa.string()),
                                              pa.array(p.max(axis=1) if len(p) else [], pa.float64())], fields=list(kind))

    return F.when(F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}"), predicted(F.col(text))).otherwise(unknown)
