"""Byte-level BPE against the tiktoken library, with texts cut into small chunks."""

import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from cardsight.llm.byte_bpe import SPLIT_PATTERN, decode_ids, default_ranks, encode_texts, read_ranks


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})
    rng = random.Random(4)
    pieces = [" ", "  ", "\n", "\t\n ", "word", "It's", "we'll", "'", "'r", "e", "123", "é", "漢字", "😀", "...", "!?", " ", "<|endoftext|>", "\x00"]
    texts = [None, "", "a" * 700, " " * 500 + "x", "ab " * 200, "!" * 300 + " " * 90 + "end"]
    texts += ["".join(rng.choices(pieces, k=rng.choice([3, 60, 400]))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(2, texts[2])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("in the way")).repartition(3)
    out = encode_texts(df, chunk=100, overlap=40).withColumn("back", decode_ids(F.col("ids"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(texts[r["doc_id"]] or ""), repr(texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "").encode()
    assert encode_texts(df.limit(0)).count() == 0
