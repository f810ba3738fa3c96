"""Byte-level tokenizers that encode each distinct word once.

Byte-level BPE never merges across a space between two words, nor between a letter and the
punctuation behind it. Texts are therefore cut there into units, and the ids of each distinct
unit are kept, so a tokenizer's slow path runs once per new word instead of once per
occurrence. The result is that of encoding the whole text. The cutting and the putting together
work on whole columns of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
#: First bytes of characters that are surely no white space (which may begin with 0xC2 and 0xE1 to 0xE3).
_VISIBLE = np.array([b > _SPACE and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_PUNCTUATION = np.array([chr(b) in ",.;:!?" for b in range(256)])


def cut_units(texts: list[str], at_punctuation: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct units of some texts, the unit at each place of all texts end to end, and the
    places where the texts begin, with the end of the last.

    A unit begins with each text, at a single space before a visible character, and, if asked
    for, at punctuation behind a letter."""
    column = pa.array(texts, pa.string())
    borders = np.frombuffer(column.buffers()[1], np.int32, len(texts) + 1)
    if not borders[-1]:
        return [], np.array([], np.int32), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8, borders[-1])
    begins = np.zeros(len(data), bool)
    begins[1:-1] = (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & _VISIBLE[data[2:]]
    begins[borders[1:][borders[1:] > 0] - 1] = False  # what follows is another text
    if at_punctuation:
        begins[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    begins[borders[:-1][borders[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), column.buffers()[2])
    units = units.dictionary_encode()
    return units.dictionary.to_numpy(zero_copy_only=False).tolist(), units.indices.to_numpy(), np.searchsorted(starts, borders)


def whole_units(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Like `cut_units`, with each text that is not empty as one unit."""
    filled = [t for t in texts if t]
    return filled, np.arange(len(filled)), np.cumsum([0, *map(bool, texts)])


def put_together(found: Sequence[bytes], places: np.ndarray, borders: np.ndarray) -> pa.LargeBinaryArray:
    """For each text what was found for its units, end to end; the arrays are those of `cut_units`."""
    parts = pa.array(found, pa.large_binary()).take(pa.array(places))
    ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) if len(parts) else np.zeros(1, np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(ends[borders]), parts.buffers()[2]])


class UnitMemory:
    """What `find` gives for units, asked once per new unit.

    Units of up to `longest` characters are remembered while they keep coming: once
    `remembered` of them are new, those not seen since the last such moment are forgotten."""

    def __init__(self, find: Callable[[list[str]], Iterable], remembered: int = 300_000, longest: int = 64):
        self.find, self.remembered, self.longest = find, remembered, longest
        self.recent: dict = {}
        self.older: dict = {}

    def __call__(self, units: list[str]) -> list:
        recent, older = self.recent, self.older
        unseen = [u for u in units if u not in recent]
        recent.update([(u, older[u]) for u in unseen if u in older])
        new = [u for u in unseen if u not in older]
        for at in range(0, len(new), 10_000):
            recent.update(zip(new[at:at + 10_000], self.find(new[at:at + 10_000])))
        out = list(map(recent.__getitem__, units))
        for u in new:
            if len(u) > self.longest:
                del recent[u]
        if len(recent) > self.remembered:
            self.recent, self.older = {}, recent
        return out


def slices(texts: list[str | None], chars: int = 1_000_000) -> list[slice]:
    """Consecutive slices of `texts` of about `chars` characters each, so memory stays bounded."""
    out, first, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            out.append(slice(first, i + 1))
            first, size = i + 1, 0
    return [*out, slice(first, len(texts))] if first < len(texts) else out


class ByteLevelEncoder:
    """The tokenizer of a byte-level `tokenizers` JSON file, giving ids as `id_type`; strings of
    special tokens are ordinary text."""

    def __init__(self, path: str, id_type: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.id_type = Tokenizer.from_file(path), id_type
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a letter for each byte.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.memory = UnitMemory(self.encode_units)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.id_type)

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The binary ids of each unit."""
        # Words with their space are encoded as one text, whose ids are told apart by their bytes.
        words = [u for u in units if u[0] == " " and len(u) > 1 and not u[1].isspace()]
        ids = self._ids("".join(words))
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        cuts, ids = [0, *(ends * ids.itemsize).tolist()], ids.tobytes()
        found = {w: ids[a:b] for w, a, b in zip(words, cuts, cuts[1:])}
        return [found[u] if u in found else self._ids(u).tobytes() for u in units]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The binary ids of each text."""
        units, places, borders = cut_units(texts, at_punctuation=True)
        return put_together(self.memory(units), places, borders).to_pylist()


@lru_cache(maxsize=2)
def library_encoder(path: str, id_type: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker, so that they share the units it knows."""
    return ByteLevelEncoder(path, id_type)


def id_type(path: str) -> str:
    """Two bytes an id if the vocabulary of a `tokenizers` JSON file allows it, else four."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"
