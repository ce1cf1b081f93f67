import hashlib
import re
import zlib
from collections import Counter

import pytest

from recurra.llm import line_quality, phrase_index, shard_tree
from tests.llm.corpus import SCHEMA, made_up_documents, split_words


def repeated_words(words, width=8):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(width)})


def test_measures_equal_a_plain_count(spark):
    docs, texts = made_up_documents(spark)
    rows = {r["doc_id"]: r for r in line_quality.judge(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words, seen, repeats = split_words(text), set(), 0
        for line in (text or "").split("\n"):
            if split_words(line):
                repeats += line in seen
                seen.add(line)
        row = rows[i]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == repeats
        assert row["n_repeat_words"] == repeated_words(words)
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated_words(words) > 30 * len(words))


def test_recurring_lines_deplete_all_but_the_first_document(spark):
    line = "this notice stands on many pages of the host and says nothing about any of them at all my friend"
    rows = [(i, f"{line} {i}\nown {chr(97 + i)}", None, "s", None, None, None) for i in range(12)]
    rows += [(20, f"{line}\nzz", None, "other", None, None, None), (21, f"{line} 0\nown a", None, "s", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = {r["doc_id"]: r["kept"] for r in line_quality.judge(docs, max_documents=5).collect()}
    assert [i for i, kept in judged.items() if kept] == [0, 20, 21] or {i for i, k in judged.items() if k} == {0, 20, 21}
    assert all(r["kept"] for r in line_quality.judge(docs, max_documents=12).collect())
    kept = line_quality.keep_good(docs, max_documents=5)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {0, 20, 21}


def test_recurring_lines_leave_the_text_of_all_but_the_first_document(spark):
    own = lambda i: " ".join(f"{chr(97 + i)}{chr(97 + k)}" for k in range(25))
    rows = [(i, f"Top {i}\n{own(i)}\n\n  top, 7!\nlast {own(i + 10)}", None, "s", 999, None, None) for i in range(8)]
    rows += [(20, "Top 1\n" + own(9), None, "other", 999, None, None), (21, None, None, "s", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = {i: text for i, text, *_ in rows}
    texts |= {i: f"{own(i)}\n\nlast {own(i + 10)}" for i in range(1, 8)}
    assert {r["doc_id"]: r["text"] for r in line_quality.judge(docs, max_documents=5).collect()} == texts
    kept = {r["doc_id"]: r for r in line_quality.keep_good(docs, max_documents=5).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {i: t for i, t in texts.items() if t}
    assert {i: r["n_chars"] for i, r in kept.items()} == {i: len(t) if 0 < i < 8 else 999 for i, t in texts.items() if t}


def test_verdict_depends_on_the_share_of_the_host(spark):
    line = " ".join(f"notice{chr(97 + k)}" for k in range(25))
    own = lambda i: " ".join(chr(97 + int(d)) * 3 + chr(107 + k) for k in range(12) for d in f"{i:03}")
    rows = [(i, line + "\nown " + chr(97 + i), "small") for i in range(20)]
    rows += [(100 + i, line + "\n" + chr(97 + i % 26) + chr(97 + i // 26) if i < 300 else own(i), "hot") for i in range(600)]
    rows += [(1000 + i, line + "\n" + chr(97 + i) if i < 8 else own(i), "mixed") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    depleted = {r["doc_id"] for r in line_quality.judge(docs).collect() if r["depleted"]}
    assert depleted == {*range(1, 20), *range(101, 400)}  # 8 of 400 documents are no standing line


def test_phrase_search_equals_a_plain_scan(spark):
    docs, texts = made_up_documents(spark)
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    some = [t for t in texts.values() if t and len(t) > 300]
    items = {f"i{k}": " ".join(tokens(t)[k:k + 14]) for k, t in enumerate(some[:9])}
    items |= {"short": "same same same", "none": "!!", "empty": None, "absent": "qqq www"}
    table = spark.createDataFrame([*items.items(), ("short", "same same same"), (None, "same")], "item_id string, text string")
    found = {r["doc_id"]: r for r in phrase_index.find_items(docs, table).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, hit, held = tokens(text), set(), set()
        for name, item in items.items():
            own = tokens(item)
            for at in range(max(len(own) - 10, 0) + 1 if own else 0):
                window = own[at:at + 10]
                for start in range(len(words) - len(window) + 1):
                    if words[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        held.add(name)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["n_items"]) == (len(words), len(hit), len(held))
        assert found[i]["items_sha256"] == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert held - {"short"} <= set(found[i]["near_items"]) | {"i" + str(k) for k in range(9)}
    kept = phrase_index.without_items(docs, table)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i in texts if not found[i]["n_hit"]}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs, texts = made_up_documents(spark)
    more = docs.unionByName(spark.range(1000, 6000).selectExpr("id as doc_id"), allowMissingColumns=True)
    rows = shard_tree.shard_documents(more, 24).collect()
    assert len(rows) == len(texts) + 5000
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)
    by = {}
    for r in rows:
        by.setdefault(r["shard"], []).append(r["slot"])
        text = (texts.get(r["doc_id"]) or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    assert len(by) == 24 and all(sorted(s) == list(range(len(s))) for s in by.values())
    assert max(map(len, by.values())) < 1.4 * min(map(len, by.values()))


def test_weights_move_rows_only_below_changed_subtrees(spark):
    tree = shard_tree.even_tree(12, racks=2, per_rack=3)
    heavier = [[[(s, 2.0 if s == 1 else w) for s, w in rack] for rack in region] for region in tree]
    rows = shard_tree.place(shard_tree.place(spark.range(4000).toDF("doc_id"), tree), heavier, into="after").collect()
    moved = [(r["shard"], r["after"]) for r in rows if r["shard"] != r["after"]]
    assert moved and all(after < 6 for _, after in moved)  # into the region of the heavier shard


@pytest.mark.parametrize("make", [line_quality.judge, lambda d: shard_tree.shard_documents(d, 24)])
def test_empty_table(spark, make):
    assert make(spark.createDataFrame([], SCHEMA)).count() == 0
