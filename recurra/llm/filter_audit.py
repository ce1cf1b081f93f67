"""What each filter of a chain removes, alone, in order and in interaction.

Documents that several filters reject are credited to whichever runs first, so
counts from one order say little about a filter.  The audit tabulates, for
every set of filters (a coalition), how many documents the set removes.  Any
step of any order is then the difference of two entries of that table, and the
Shapley value, a filter's average removal over all orders, comes from the whole
table by constrained least squares: per-filter effects whose sums lie closest to
the coalitions' removals, under Shapley's kernel weights, and add up exactly to
what all filters remove together.

The normal equations have the same left side for any corpus.  They are solved
once, in rationals, for every possible right side, which gives whole-number
factors for the sum over all orders.  Documents are read once and reduced to
counts per part and set of failed filters; nothing else leaves the executors.

A null text counts as empty and a null part is the part ''.  Of several texts
that are equal, those with an id above the smallest fail ``E``; a null id is
never above another.  Repeated rows count each.  A document without labels is
neither good nor toxic; one with several label rows is what any of them says.
An empty table has no parts and gives no rows.  Further columns are ignored.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recurra.llm.tables import read_table

#: Too short, too repetitive, too many capitals, odd symbols, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

_COUNTS = ("docs", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")
    size = F.length(text)
    failed = [F.size(words) < MIN_WORDS,
              100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
              100 * (size - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > MAX_CAPITALS_PERCENT * size,
              text.rlike(f"[{SYMBOLS}]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, ``good`` and ``toxic`` documents per ``part`` and set of ``failed`` filters.

    Equal texts fail the same of A to D, so copies need no join: they are
    counted per text, and those with the text's smallest id are set apart.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("same"), text_failures(text).alias("failed"))
    said = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("is_good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("is_toxic"))
    kinds = ["same", "failed", "part", "is_good", "is_toxic"]
    by_id = (narrow.join(said, "doc_id", "left").fillna(0, ["is_good", "is_toxic"])
             .groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n")))
    copies = by_id.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least"))
    copies = copies.withColumn("smallest", F.min("least.doc_id").over(Window.partitionBy("same")))
    first = F.col("unnamed") + F.when(F.col("least.doc_id") == F.col("smallest"), F.col("least.n")).otherwise(0)
    copied = 1 << FILTERS.index("E")
    split = F.explode(F.array(F.struct(F.col("failed"), first.alias("n")),
                              F.struct((F.col("failed") + copied).alias("failed"), (F.col("n") - first).alias("n"))))
    rows = copies.select("part", "is_good", "is_toxic", split.alias("s")).select("part", "is_good", "is_toxic", "s.*")
    return rows.groupBy("part", "failed").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("is_good")).alias("good"),
        F.sum(F.col("n") * F.col("is_toxic")).alias("toxic"))


def coalition_removals(cells: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """Documents that each ``coalition`` of filters removes from each part.

    ``coalition`` is a set of filters as bits.  ``docs``, ``good`` and ``toxic``
    count the documents failing at least one of them; ``all_docs`` is the part's size.
    """
    hit = F.col("coalition").bitwiseAND(F.col("failed")) != 0
    return (cells.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1))))
            .groupBy("part", "coalition")
            .agg(F.sum("docs").alias("all_docs"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in _COUNTS]))


def shapley_factors(filters: int) -> list[list[int]]:
    """For each filter, what every coalition's removal adds to its sum over all orders.

    Minimises the kernel-weighted squares of v(S) minus the effects of S, with
    all effects adding up to v of all filters, by Gauss-Jordan elimination.
    """
    every = 2**filters - 1
    kernel = {s: Fraction(filters - 1, comb(filters, k) * k * (filters - k))
              for s in range(1, every) for k in [s.bit_count()]}
    has = lambda s, i: s >> i & 1
    rows = []  # unknowns: an effect for each filter, the multiplier; then one right side for each coalition
    for i in range(filters):
        left = [2 * sum(w for s, w in kernel.items() if has(s, i) and has(s, j)) for j in range(filters)]
        rows.append([*left, Fraction(1), *(2 * kernel.get(s, Fraction(0)) * has(s, i) for s in range(every + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(s == every) for s in range(every + 1))])
    for c in range(filters + 1):
        pivot = next(r for r in range(c, filters + 1) if rows[r][c])
        rows[c], rows[pivot] = rows[pivot], rows[c]
        rows[c] = [x / rows[c][c] for x in rows[c]]
        for r in range(filters + 1):
            if r != c and rows[r][c]:
                rows[r] = [x - rows[r][c] * y for x, y in zip(rows[r], rows[c])]
    return [[int(x * factorial(filters)) for x in row[filters + 1:]] for row in rows[:filters]]


def _steps(names: str) -> list[dict]:
    """Every step of every order: its filter, and the coalition that ran before it."""
    return [{"filter_order": "".join(names[i] for i in order), "step": k + 1, "own": order[k],
             "before": sum(1 << i for i in order[:k])}
            for order in permutations(range(len(names))) for k in range(len(names))]


def _constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def audit(removals: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the coalitions' removals."""
    every = 2 ** len(names) - 1
    table = removals.groupBy("part").agg(
        F.max("all_docs").alias("all_docs"),
        F.sort_array(F.collect_list(F.struct("coalition", *_COUNTS))).alias("v"))  # one entry for each coalition
    total = lambda factors: F.aggregate(F.zip_with(factors, F.col("v.docs"), lambda x, y: x * y),
                                        F.lit(0).cast("long"), lambda a, b: a + b)
    values = F.transform(_constant(shapley_factors(len(names)), "array<array<bigint>>"), total)
    steps = _constant(_steps(names), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    rows = table.withColumn("values", values).withColumn("s", F.explode(steps)).select("*", "s.*")
    own = F.get(F.array(*[F.lit(1 << i) for i in range(len(names))]), "own")
    at = lambda coalition: F.get("v", coalition)
    after = at(F.col("before") + own)
    lost = lambda c: after[c] - at(F.col("before"))[c]
    return rows.select(
        "part", "filter_order", "step", (F.col("all_docs") - after["docs"]).alias("kept"), lost("docs").alias("removed"),
        (at(own)["docs"] - lost("docs")).alias("redundant"),
        (at(F.lit(every))["docs"] - at(F.lit(every) - own)["docs"]).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("values", "own").alias("shapley"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of the five text filters over all documents, for each language."""
    cells = failed_sets(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return audit(coalition_removals(cells))
