"""Token shards: Elias-Fano codes against the plain numbers, and shards against the tokenizer."""

import numpy as np

from cardsight.llm.elias_fano import EliasFano
from cardsight.llm.token_shards import default_tokenizer, read_documents, read_shards, write_shards


def test_elias_fano_gives_back_every_number():
    rng = np.random.default_rng(2)
    for values in ([], [0], [5], [0, 0, 0], list(range(1000)), [7] * 600, [1 << 40], np.sort(rng.integers(0, 10**9, 3000)), np.cumsum(rng.integers(1, 5000, 2000))):
        code = EliasFano.encode(np.array(values, np.int64))
        assert code.all().tolist() == [int(v) for v in values]
        assert [code.select(i) for i in range(len(values))] == [int(v) for v in values]


def test_shards_hold_the_tokenizers_ids_in_order(spark, scratch):
    from tokenizers import Tokenizer
    texts = [None, "", "Hello, world!  It's  me.", " \n\n x", "<|endoftext|> ordinary", "naïve café ２３", "word " * 3000, "a" * 5000, "x,y;z", "same", "same"]
    rows = [(i * 7 % 11 - 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_shards(df, f"{scratch}/shards", default_tokenizer(), shard_tokens=1000)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    start = 0
    got = sorted(map(tuple, read_shards(spark, f"{scratch}/shards").collect()))
    assert len(got) == len(rows)
    for (key, text), (doc_id, first, n, ids) in zip(sorted(rows, key=lambda r: r[0]), got):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (doc_id, first, n, np.frombuffer(ids, "<u4").tolist()) == (key, start, len(want), want)
        start += n
    write_shards(df.limit(0), f"{scratch}/none", default_tokenizer())
    assert read_shards(spark, f"{scratch}/none").collect() == []


def test_single_documents_are_read_as_from_whole_shards(spark, scratch):
    rows = [(i // 2 if i < 4 else i, f"text {i} " * (i % 7)) for i in range(700)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/shards", default_tokenizer(), shard_tokens=3000)
    every = [(r.doc_id, r.n_tokens, r.ids) for r in read_shards(spark, f"{scratch}/shards").collect()]
    for wanted in ([0, 1, 300, 699, 5000], []):
        got = read_documents(spark, f"{scratch}/shards", wanted).collect()
        assert sorted(map(tuple, got)) == sorted(r for r in every if r[0] in wanted)
