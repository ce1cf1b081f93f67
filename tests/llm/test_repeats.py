import hashlib

import numpy as np
import pytest

from recurra.llm import recompression, suffix_arrays
from tests.llm.corpus import SCHEMA, made_up_documents


def plain_removal(texts, width=50):
    """Items (words or bytes) left in each text, and the mask of those removed."""
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - width + 1):
            first.setdefault(tuple(texts[i][k:k + width]), i)
    out = {}
    for i, items in texts.items():
        gone = np.zeros(len(items), bool)
        for k in range(len(items) - width + 1):
            if first[tuple(items[k:k + width])] < i:
                gone[k:k + width] = True
        out[i] = ([x for x, g in zip(items, gone) if not g], gone)
    return out


@pytest.mark.parametrize("seed", [3, 5])
def test_words_equal_a_plain_search(spark, seed):
    docs, texts = made_up_documents(spark, seed)
    expected = plain_removal({i: (t or "").encode().split() for i, t in texts.items()})
    rows = recompression.remove_repeats(docs).collect()
    assert len(rows) == len(texts) and any(r["n_removed"] for r in rows)
    for r in rows:
        kept, gone = expected[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (len(gone), gone.sum())
        assert r["kept_sha256"] == hashlib.sha256(b" ".join(kept)).hexdigest()


@pytest.mark.parametrize("seed", [3, 5])
def test_bytes_equal_a_plain_search(spark, seed):
    docs, texts = made_up_documents(spark, seed)
    expected = plain_removal({i: (t or "").encode() for i, t in texts.items()})
    rows = suffix_arrays.remove_repeats(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept, gone = expected[r["doc_id"]]
        spans = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(gone), gone.sum(), spans)
        assert r["kept_sha256"] == hashlib.sha256(bytes(kept)).hexdigest()


def test_suffix_groups():
    data = np.frombuffer(b"abcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcabcX" + b"the end " * 9, np.uint8)
    starts = np.arange(len(data) - 49)
    order, group = suffix_arrays.suffix_groups(data, starts)
    strings = [data[i:i + 50].tobytes() for i in order]
    assert sorted(order) == list(starts) and strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()


def test_equal_passages_compress_alike_inside():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 9, 60).astype(np.uint64)
    seen = []
    for _ in range(30):
        words = np.concatenate([rng.integers(0, 9, 30), passage, rng.integers(0, 9, 30)]).astype(np.uint64)
        names, low, high = recompression.compress(words, np.array([0, len(words)]))
        inside = (low >= 30) & (high <= 90)
        seen.append((set(names[inside].tolist()), set(names.tolist())))
    # what depends on the passage alone is there in every text
    assert all(len(own) > 3 and own <= everything for own, _ in seen for _, everything in seen)


@pytest.mark.parametrize("remove", [recompression.remove_repeats, suffix_arrays.remove_repeats])
def test_empty_table_and_null_ids(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"word{k}" for k in range(80))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in remove(rows).collect()) == [
        (0, False), (1, False), (1, False), (2, True)]
