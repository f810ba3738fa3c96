"""Aligned tokens against a plain walk over both libraries' tokens."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsight.llm.corpus_jobs import aligned_tokens
from cardsight.llm.token_alignment import Aligner, default_tokenizers, shared_ends


@pytest.mark.parametrize("seed", range(4))
def test_shared_ends_are_the_intersection(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.unique(rng.integers(0, 3_000, n)) for n in (900, 40 if seed % 2 else 1_500))
    borders = np.unique([0, *rng.integers(0, len(a), 5), len(a)])
    expected = [i for i in range(len(a)) if a[i] in set(b)]
    assert shared_ends(a, b, borders[:-1], borders[1:]).tolist() == expected
    assert shared_ends(a, b, borders[:0], borders[:0]).tolist() == []


def _plain(texts: dict):
    """The same by comparing end offsets one by one, with the libraries' own decoding."""
    files = default_tokenizers()
    bpe, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    groups, links = {}, {}
    for key, text in texts.items():
        groups[key], links[key] = [], []
        if not text:
            continue
        ids = bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        spaced = (" " + text).encode()
        to_bytes = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        if b"".join(map(to_bytes, ids[1])) != spaced:
            continue
        # Byte-level letters are one character for each byte, so their number is the length.
        ends = [np.cumsum([len(bpe.id_to_token(i)) for i in ids[0]]).tolist(), np.cumsum([len(to_bytes(i)) for i in ids[1]]).tolist()]
        at = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(end) + 1 for e in ends]
            groups[key].append([x[i:j] for x, i, j in zip(ids, at, upto)])
            links[key].append((ids[0][upto[0] - 1], ids[1][upto[1] - 1]))
            at = upto
    return groups, links


def test_same_as_walking_over_the_tokens(spark, scratch):
    texts = {1: "Plain words, plain words.", 2: None, 3: "", 4: " ", 5: "  two  spaces \n\t end  ", 6: "Größe déjà vu — 東京タワー 🙂", 7: "<|endoftext|> <s> <0x41> </s>",
             8: "a literal ▁ mark", 9: "ab" * 3_000, 10: "Plain words, plain words.", 11: "x\r\ny\x00z", 12: "1234567 3.14159 " * 40, 13: "the " * 500}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(k, t, None, None, None) for k, t in texts.items()]
    spark.createDataFrame([*rows, (None, "Plain", None, None, None), rows[0]], schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    groups, links = _plain({**texts, None: "Plain", "again": texts[1]})
    count = Counter(x for some in links.values() for x in some)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert groups[8] == []
    result = aligned_tokens(spark, scratch).collect()
    assert len(result) == len(texts) + 2 and sum(r["doc_id"] == 1 for r in result) == 2
    for r in result:
        some, linked = groups[r["doc_id"]], links[r["doc_id"]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in some)
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if some else ""), r
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(g[0]) for g in some), sum(len(g[1]) for g in some), len(some), len(linked))
        assert r["n_best"] == sum(count[x] == best[x[1]] for x in linked) and r["count_sum"] == sum(count[x] for x in linked)


def test_each_word_is_aligned_once():
    aligner, seen = Aligner(*default_tokenizers()), []
    align_units = aligner.memory.find
    aligner.memory.find = lambda units: seen.extend(units) or align_units(units)
    once, _ = aligner(["some words, some more"])[3].to_pylist(), aligner(["more words, some"] * 3)
    assert sorted(seen) == [" more", " some", " words,"]
    aligner.by_word = False
    assert aligner(["some words, some more"])[3].to_pylist() == once
