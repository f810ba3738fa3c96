"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RANDOM = np.random.default_rng(20240601).integers(0, 1 << 63, 512, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers, one to one."""
    h = (h ^ h >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ h >> np.uint64(33)


def word_hashes(texts: list[str | None], letters: bytes = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and for each text the index of its first word
    (with one more at the end). Each byte is first replaced by `letters`, which by default
    turns A to Z into a to z; words end at ASCII white space."""
    data = [(t or "").encode("utf-8", "surrogatepass").translate(letters) for t in texts]
    joined = np.frombuffer(b" ".join(data), np.uint8)
    inside = np.flatnonzero((joined != 32) & ((joined < 9) | (joined > 13)))
    ends = np.cumsum([len(d) + 1 for d in data])
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(np.append(first, len(inside)))
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    words = mix(np.add.reduceat(_RANDOM[joined[inside]] * power[place], first))
    return words, np.concatenate([[0], np.searchsorted(inside[first], ends)])


def distinct(ordered: np.ndarray) -> np.ndarray:
    """The different values of an ascending array. With np.sort this takes a third of the time of
    np.unique, which first puts numbers into a hash table."""
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of `words` words as sorted 64-bit hashes. A text with fewer
    words has one shingle, the whole sequence; one without words or null has none."""
    hashes, first = word_hashes(texts)
    count = max(0, len(hashes) - words + 1)
    whole = mix(sum((hashes[k:count + k] * _RANDOM[256 + k] for k in range(words)), np.zeros(count, np.uint64)))
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(distinct(np.sort(whole[a:b - words + 1])))
        else:
            short = (hashes[a:b] * _RANDOM[256:256 + b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short][:b - a], np.uint64)))
    return sets
