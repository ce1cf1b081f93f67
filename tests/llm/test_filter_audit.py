import re
from collections import Counter
from itertools import permutations

from recurra.llm import filter_audit
from tests.llm.corpus import made_up_texts, split_words


def _failed(text: str, copy: bool) -> set[str]:
    words = split_words(text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {k for k, failed in tests.items() if failed}


def _expected(docs, labels):
    """Runs every order of the filters over the documents, one by one."""
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(smallest.get(text or "", i), i)
    parts = {}
    for i, text, lang in docs:
        failed = _failed(text or "", i is not None and i > smallest[text or ""])
        parts.setdefault(lang or "", []).append((failed, labels.get(i, (0, 0))))
    rows = {}
    for part, found in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in x[0] for x in found) - len(gone), sum(x[0] == {name} for x in found),
                    sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_running_the_filters(spark):
    texts = made_up_texts() + ["CAPITALS ONLY", "x " * 200, " ".join(map(str, range(150))), " ".join(map(str, range(150))) + " $"]
    docs = [(i, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(texts * 2)]
    docs += [(0, texts[9], "en"), (None, texts[9], "de"), docs[9], docs[9]]  # repeated rows and ids, a null id
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, len(docs), 2)]
    extra = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, failed long")
    given = spark.createDataFrame([*labels, (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.coalition_removals(filter_audit.failed_sets(extra.repartition(3), given))).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _expected(docs, {i: (q, t) for i, q, t in labels})
    assert len(found) == 4 * 600 - 600  # null and '' are one part
    none = filter_audit.failed_sets(extra.limit(0), given.limit(0))
    assert filter_audit.audit(filter_audit.coalition_removals(none)).count() == 0


def test_factors_of_two_filters_are_their_average_gains():
    assert filter_audit.shapley_factors(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
