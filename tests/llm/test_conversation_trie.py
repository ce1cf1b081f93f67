import hashlib
import random

import pytest
from pyspark.sql import functions as F

from recurra.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(sequences):
    """Nodes of the tree, found by comparing whole beginnings."""
    members = {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = {}
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in held if len(sequences[c]) == len(node))))
        rows[min(held), len(node)] = (
            min(members[node[:-1]]) if node else None, len(held), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return rows


@pytest.mark.parametrize("segment", [4, conversation_trie.SEGMENT])
def test_tree_equals_comparing_beginnings(spark, segment):
    r = random.Random(5)  # made-up chat turns: short texts, so that many beginnings agree
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["a", "é", "", None, "b c"]))
    start = [turn() for _ in range(23)]
    sequences = {i: start[:r.choice([0, 1, 2, 9, 23])] + [turn() for _ in range(r.randint(0, 4))] for i in range(7, 60)}
    sequences |= {i: sequences[9] for i in range(60, 70)} | {100: [], 3: [("user:", "x")], 4: [("user", ":x")]}
    rows = [(c, None if d == 0 else d * 3, *t, "x") for c, turns in sequences.items() for d, t in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    found = conversation_trie.conversation_tree(turns, ids, segment).collect()
    plain = {c: [(role or "", text or "") for role, text in t] for c, t in sequences.items()}
    assert {tuple(row[:2]): tuple(row[2:]) for row in found} == _expected(plain)
    assert len(found) == len(_expected(plain))


def test_no_conversations_and_repeated_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_tree(none).count() == 0
    turns = spark.createDataFrame([(1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", "")], SCHEMA)
    found = conversation_trie.in_order(turns, text=F.col("text")).orderBy("depth").collect()
    assert [tuple(r) for r in found] == [(1, 1, "a"), (1, 2, "a"), (1, 3, "b")]
