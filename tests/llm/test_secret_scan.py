"""Secret scan: spans against Python's own regular expressions. Every credential here is made up."""

import random
import re

from pyspark.sql import functions as F

from cardsight.llm.secret_scan import RULES, Scanner, compile_rules, mask_secrets, secret_spans


def expected(text: str) -> list[tuple]:
    found = []
    for k, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.min_length:
                found.append((m.start(), k, m.end()))
    return [(RULES[k].kind, s, e) for s, k, e in sorted(found)]


def test_spans_equal_regular_expressions_on_random_texts():
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "'", '"', " ", "  ", ":", "=", "AKIA", "A1B2C3D4E5F6G7",
              "deadbeef", "0123456789abcdef", "x", "Z", "-", "_", ".", "é", "漢", "\n", "ghp_", "a" * 40, "-----BEGIN RSA PRIVATE KEY-----",
              "-----BEGIN PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "--"]
    rng, scanner = random.Random(5), Scanner(RULES, *compile_rules(RULES))
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert scanner.find(text) == expected(text), text


def test_short_match_uses_up_its_text():
    scanner = Scanner(RULES, *compile_rules(RULES))
    assert scanner.find("token=secret:abcdefghijklmnop") == []
    assert scanner.find("secret:abcdefghijklmnop") == [("assign", 0, 23)]


def test_private_key_is_masked_with_its_body(spark):
    # Made-up keys: one whole, one with header fields, one that breaks off.
    body = "\n".join(["MIIEv+/Qx" * 7] * 20 + ["Zk9=="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----"
    texts = [f"é {begin}{body}{end} after", f"{begin}Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}{end}\nafter", f"a {begin}{body}", f"{begin[:-1]}, a header"]
    masked = [r["text"] for r in mask_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()]
    assert masked == ["é [secret] after", "[secret]\nafter", "a [secret]", "[secret], a header"]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é token: abcdefghijkl"), (3, "é token: abcdefghijkl"), (4, "a" * 300_000)]
    df = spark.createDataFrame(rows, "spans int, text string")
    got = df.select("spans", secret_spans(F.col("text")).alias("found")).collect()
    assert sorted((r[0], [tuple(s) for s in r[1]]) for r in got) == [
        (1, []), (2, []), (3, [("assign", 2, 21)]), (3, [("assign", 2, 21)]), (4, [("hex", 0, 300_000)])]
    masked = {r["spans"]: r["text"] for r in mask_secrets(df).collect()}
    assert masked == {1: None, 2: "", 3: "é [secret]", 4: "[secret]"}
    assert mask_secrets(df.limit(0)).count() == 0
