"""Small made-up tables with odd rows for the tests of corpus preparation."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, rule string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented texts: random words, copies, near copies, shared passages and odd cases."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdefgéü") for _ in range(r.randint(1, 7))) for _ in range(300)]
    words = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, lead = words(70), words(12)
    texts: list[str | None] = [None, "", " \t\n ", "one", "tiny text here", "a b c d", "  double  spaces   and\n\nlines \n x"]
    for _ in range(25):
        body = words(r.randint(30, 200))
        texts.append(" ".join(body))
        if r.random() < 0.5:  # near copy: one word replaced
            near = list(body)
            near[r.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        if r.random() < 0.4:
            texts.append(" ".join(body[:20] + passage + body[20:]))
        if r.random() < 0.3:
            texts.append(" ".join(body))
        if r.random() < 0.4:
            texts.append("\n".join([" ".join(lead), " ".join(body[:15]), " ".join(lead), " ".join(lead)]))
    texts.append("same " * 120)
    texts.append("same " * 90 + "end")
    texts.append(" ".join(words(4000)))  # very long beside the others
    texts.append("| # $ symbols & <b> don't 1234 Über STRASSE " * 3)
    return texts


def made_up_documents(spark, seed: int = 3):
    """The texts as documents in shuffled order, with extra columns of clashing names."""
    texts = made_up_texts(seed)
    ids = list(range(5, 5 + 3 * len(texts), 3))
    random.Random(seed).shuffle(ids)
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s1"][i % 4], None, "x", None) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {i: t for i, t in zip(ids, texts)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
