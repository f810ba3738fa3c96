"""Texts encoded by way of their distinct units, against encoding them whole."""

import random

import numpy as np

from cardsight.llm.token_shards import default_tokenizer
from cardsight.llm.unit_encoder import ByteLevelEncoder

PARTS = [" ", " ", " ", "\n", "\t", "　", "\xa0", "\x85", "\x1f", " ", "a", "b", "the", "é", "東", "🙂", "'s", "'", "23", ".", ",", "<|endoftext|>", "́"]


def test_same_ids_as_whole_texts():
    encoder, rng = ByteLevelEncoder(default_tokenizer(), "<u2"), random.Random(3)
    for _ in range(20):
        texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(200)]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder(texts)] == [w.ids for w in whole]


def test_new_words_share_calls_of_the_tokenizer():
    encoder, calls = ByteLevelEncoder(default_tokenizer(), "<u2"), []
    ids = encoder._ids
    encoder._ids = lambda text: calls.append(text) or ids(text)
    text = " ".join(f"word{i}, other" for i in range(5_000))
    first, again = encoder([text, text])
    assert first == again == ids(text).tobytes() and len(calls) < 10
