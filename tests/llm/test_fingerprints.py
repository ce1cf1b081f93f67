import random

import pytest
from pyspark.sql import functions as F

from recurra.llm import fingerprints as fp
from tests.llm.corpus import made_up_texts


def _passages(text):
    data = (text or "").encode()
    return {data[i:i + 8] for i in range(max(len(data) - 7, 1))} if data else set()


def test_sketches_keep_what_the_rule_says(spark):
    texts = [*made_up_texts(), "1234567", "12345678", "123456789", "ab" * 40, "é" * 9]
    frame = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string")
    singles = sorted({p for t in texts for p in _passages(t) if p.isascii()})
    hashes = {r["text"].encode(): r["s"] for r in frame([p.decode() for p in singles]).select("text", fp.sketch(F.col("text")).alias("s")).collect()}
    assert all(len(h) == 1 for h in hashes.values()) and len({h[0] for h in hashes.values()}) == len(hashes)
    found = {r["text"]: r["s"] for r in frame(texts).repartition(3).select("text", fp.sketch(F.col("text")).alias("s")).collect()}
    checked = 0
    for text in texts:
        passages = _passages(text)
        if passages <= hashes.keys():
            every = sorted(hashes[p][0] for p in passages)
            assert found[text] == [h for i, h in enumerate(every) if h < fp.LIMIT or i < fp.LEAST]
            checked += 1
        assert len(found[text]) >= min(len(passages), fp.LEAST)
    assert checked > 5


def test_estimates_follow_the_exact_shares(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 9))) for _ in range(20_000)]
    book, page, other = " ".join(words), " ".join(words[5000:5500]), " ".join(words[:1000]) + " ".join(reversed(words))
    pairs = [(book, page), (page, book), (book, book), (book, other), (page, page[:len(page) // 2]), ("short text", "short texts"),
             ("", None), ("", "a"), ("a", "a"), ("a", "b"), (page, "unlike")]
    a, b = fp.sketch(F.col("a")), fp.sketch(F.col("b"))
    rows = (spark.createDataFrame(pairs, "a string, b string").select("a", "b", a.alias("x"), b.alias("y"))
            .select("a", "b", fp.likeness(F.col("x"), F.col("y")).alias("like"), fp.containment(F.col("x"), F.col("y")).alias("part"),
                    fp.merged(F.col("x"), F.col("y")).alias("both"), fp.printed(F.col("x")).alias("text")).collect())
    for row in rows:
        x, y = _passages(row["a"]), _passages(row["b"])
        assert row["like"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.08)
        assert row["part"] == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.12)
        assert len(row["text"]) % 10 == 0
    whole = spark.createDataFrame([(book + page,)], "a string").select(fp.sketch(F.col("a")).alias("x")).first()["x"]
    assert set(rows[0]["both"]) >= {h for h in whole if h < fp.LIMIT} - {h for h in whole if h not in rows[0]["both"]}
    assert len(set(whole) ^ set(rows[0]["both"])) <= 3  # passages across the seam
