"""Mixing sources to target weights by iterative proportional fitting.

Every document belongs to a source, a language and a topic.  Raking finds one
factor for each of these values such that the documents' token counts, times
their three factors, meet the target share of every source, every language
and every topic at once.  The weights then become sampling probabilities: the
weight times a common scale, at most 1, the scale being such that the expected
tokens are ``token_share`` of all.  A document's draw is a hash of its id, so
the same documents are chosen whenever a task runs again.

A topic is an anchor word: one of the ``topics`` most widespread longer words
that stand in no more than a tenth of the documents.  A document takes the
rarest anchor it contains.  Targets are the natural shares raised to
``evenness`` and normalised: 1 leaves the mix as it is, 0 makes all equal.
Topics hang on words and so on languages; their shares are raised within each
language and then added up under the language targets, which keeps the two
sets of targets within reach of each other.

Sources may be many and stay in a distributed table; languages times topics
are few, and only their sums come to the driver.  Null sources, languages and
texts count as a value of their own; documents without a word have weight but
no tokens and are kept as their group is.  Rows with equal ids are drawn alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import read_table
from recurra.session import cut_lineage

TOPICS = 12
ANCHOR_LETTERS = (6, 14)
EVENNESS = 0.8
TOKEN_SHARE = 0.8
TOLERANCE = 1e-4
BROADCAST_ROWS = 100_000

_NONE = "(none)"


def _words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+")


def anchor_words(docs: DataFrame, topics: int = TOPICS) -> list[str]:
    """The anchor words of the topics, rarest first, from all documents."""
    shortest, longest = ANCHOR_LETTERS
    words = F.array_distinct(F.filter(_words(F.col("text")), lambda w: F.length(w).between(shortest, longest)))
    counts = cut_lineage(docs.select(F.explode(words).alias("word")).groupBy("word").count()
                         .where(F.col("count") > 1))
    most = docs.count() / 10
    rows = (counts.where(F.col("count") <= most).orderBy(F.desc("count"), "word").limit(topics).collect())
    return [r["word"] for r in reversed(rows)]


def with_groups(docs: DataFrame, anchors: list[str]) -> DataFrame:
    """Add the values that are raked (``_source``, ``_lang``, ``_topic``) and ``_tokens``."""
    words = _words(F.col("text"))
    known = F.array(*[F.lit(a) for a in anchors]) if anchors else F.array().cast("array<string>")
    return (docs.withColumn("_words", words)
            .withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit(_NONE)))
            .withColumn("_lang", F.coalesce(F.col("lang").cast("string"), F.lit(_NONE)))
            .withColumn("_topic", F.coalesce(F.get(F.array_intersect(known, "_words"), F.lit(0)), F.lit(_NONE)))
            .withColumn("_tokens", F.size(F.array_remove("_words", "")).cast("double"))
            .drop("_words"))


def _factor(values: dict[str, float], key: Column) -> Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.element_at(F.create_map(*pairs), key)


def _targets(sums: dict[str, float], evenness: float) -> dict[str, float]:
    shares = {k: v**evenness for k, v in sums.items() if v > 0}
    return {k: v / sum(shares.values()) for k, v in shares.items()}


def rake(cells: DataFrame, evenness: float = EVENNESS, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit the weights of (``_source``, ``_lang``, ``_topic``, ``tokens``) cells.

    Each sweep fits the sources in place, from the other factors, and sums
    what they then give every language and topic; these few sums are fitted in
    turn until they are stable.  It ends when a sweep moves no more than
    ``tolerance`` of all mass.  Targets may contradict each other, as when one
    source alone writes a language; factors then grow without end, but the
    masses settle all the same.  Sources, fitted last, meet their targets, and
    ``language_shares`` tells how far each language is from its own.
    Cells come back with ``weight``, 1 on average over tokens.
    """
    cells = cells.where("tokens > 0")
    small = cells.groupBy("_lang", "_topic").agg(F.sum("tokens").alias("tokens")).collect()
    if not small:
        return cells.withColumn("weight", F.lit(1.0))
    total = sum(r["tokens"] for r in small)
    langs, topics = {}, {}
    for r in small:
        langs[r["_lang"]] = langs.get(r["_lang"], 0.0) + r["tokens"]
        topics[r["_topic"]] = topics.get(r["_topic"], 0.0) + r["tokens"]
    lang_target, topic_target = _targets(langs, evenness), dict.fromkeys(topics, 0.0)
    for lang, share in lang_target.items():
        own = _targets({r["_topic"]: r["tokens"] for r in small if r["_lang"] == lang}, evenness)
        for topic, part in own.items():
            topic_target[topic] += share * part
    part = F.struct("_lang", "_topic", "tokens")
    sources = cells.groupBy("_source").agg(F.collect_list(part).alias("parts"), F.sum("tokens").alias("all"))
    share = F.pow("all", F.lit(evenness))
    scale = sources.agg(F.sum(share)).first()[0]
    sources = cut_lineage(sources.select("_source", "parts", (share / F.lit(scale)).alias("target")))
    a, b = dict.fromkeys(langs, 1.0), dict.fromkeys(topics, 1.0)

    def fitted() -> DataFrame:
        mass = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + (
            p["tokens"] * _factor(a, p["_lang"]) * _factor(b, p["_topic"])))
        return (sources.withColumn("factor", F.col("target") / mass)
                .select("_source", "factor", F.explode("parts").alias("p")).select("_source", "factor", "p.*"))

    change, masses = 1.0, {}
    while change > tolerance:
        sums = {(r["_lang"], r["_topic"]): r["mass"] for r in fitted().groupBy("_lang", "_topic").agg(
            F.sum(F.col("tokens") * F.col("factor")).alias("mass")).collect()}
        new_a, new_b, inner, held = a, b, 1.0, {}
        while inner > tolerance / 10:
            last = held
            new_a = {k: t / sum(m * new_b[y] for (x, y), m in sums.items() if x == k) for k, t in lang_target.items()}
            new_b = {k: t / sum(m * new_a[x] for (x, y), m in sums.items() if y == k) for k, t in topic_target.items()}
            held = {(x, y): m * new_a[x] * new_b[y] for (x, y), m in sums.items()}
            inner = max(abs(v - last.get(k, 0.0)) for k, v in held.items())
        level = new_a[max(langs, key=langs.get)]  # factors are fixed up to a constant
        new_a, new_b = {k: v / level for k, v in new_a.items()}, {k: v * level for k, v in new_b.items()}
        change = max(abs(v - masses.get(k, 0.0)) for k, v in held.items())
        a, b, masses = new_a, new_b, held
    weight = F.col("factor") * _factor(a, F.col("_lang")) * _factor(b, F.col("_topic")) * F.lit(total)
    return fitted().select("_source", "_lang", "_topic", "tokens", weight.alias("weight"))


def language_shares(cells: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """Target and reached share of the tokens of every ``_lang`` in raked cells."""
    sums = cells.groupBy("_lang").agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("target"),
                                        F.sum(F.col("tokens") * F.col("weight")).alias("reached"))
    all_ = sums.agg(F.sum("target"), F.sum("reached")).first()
    return sums.select("_lang", (F.col("target") / F.lit(all_[0])).alias("target"), (F.col("reached") / F.lit(all_[1])).alias("reached"))


def with_probability(cells: DataFrame, token_share: float = TOKEN_SHARE) -> DataFrame:
    """Add ``probability``, the scaled weight, at most 1, that keeps ``token_share`` of the tokens."""
    scale, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(scale) >= 1
        row = cells.agg(F.sum("tokens"), F.sum(F.when(over, F.col("tokens")).otherwise(0.0)),
                        F.sum(F.when(~over, F.col("tokens") * F.col("weight")).otherwise(0.0)),
                        F.count(F.when(over, 1))).first()
        total, sure, open_mass, count = row
        if total is None or count == full or not open_mass:
            break
        full, scale = count, (token_share * total - sure) / open_mass
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(scale)))


def weigh(docs: DataFrame, topics: int = TOPICS, evenness: float = EVENNESS,
          token_share: float = TOKEN_SHARE) -> DataFrame:
    """Add the raked groups, ``_tokens``, ``weight``, ``probability`` and the draw ``chosen``."""
    grouped = with_groups(docs, anchor_words(docs, topics))
    keys = ["_source", "_lang", "_topic"]
    cells = cut_lineage(grouped.groupBy(*keys).agg(F.sum("_tokens").alias("tokens")))
    weights = cut_lineage(with_probability(cut_lineage(rake(cells, evenness)), token_share))
    weights = weights.select(*keys, "weight", "probability")
    if weights.count() <= BROADCAST_ROWS:
        weights = F.broadcast(weights)
    unit = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) / F.lit(float(2**53))
    return (grouped.join(weights, keys, "left")
            .withColumn("weight", F.coalesce("weight", F.lit(1.0)))
            .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .withColumn("chosen", unit < F.col("probability")))


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents drawn for the target mix, with their own columns."""
    own = docs.select(F.struct("*").alias("_row"), "doc_id", "source", "lang", "text")
    return weigh(own, **options).where("chosen").select("_row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group, weight, probability and draw of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "lang", "text")
    return weigh(docs).select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").cast("long").alias("n_tokens"),
        "weight", "probability", "chosen")
