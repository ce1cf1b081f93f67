"""URL filter: host and path rules, and a character language-model ratio.

Rules decide first; the longest that fits a URL wins.  The URLs they accept
and reject also train two variable-order Markov models over characters.  Both
give the probability of a character after its last three, two, one or no
characters, each order smoothed by the next shorter one (Witten-Bell: the
more distinct characters followed a context, the more weight the shorter
context gets).  A URL's score is the mean log ratio of the two models over its
characters.  Every ``HELD_OUT``-th URL that rules decide doesn't train: the cut is
the score below which ``accepted_loss`` of the accepted ones among these fall, so
it holds for URLs that the models have not seen.  Where none is held out, all
accepted URLs set the cut.

URLs are folded to 31 symbols (letters, one sign for digits, ``/ . -`` and one
sign for the rest), so a model has at most 32**4, about a million, rows; that
bound is what allows it to be broadcast.  A null URL has empty host and path
and no characters, hence score 0.  Repeated URLs are scored once and weigh
once in training.  Without any accepted or rejected URL all scores are 0 and
every URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recurra.llm.tables import read_table
from recurra.session import cut_lineage

#: (host and path prefix, verdict)
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
ORDER = 4
SYMBOLS = 32
ACCEPTED_LOSS = 0.01
HELD_OUT = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(url: Column) -> Column:
    """Every character of the folded URL with the three before it."""
    text = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://", "")
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), r"[^a-z0/.\-]", "~")
    padded = F.concat(F.lit(" " * (ORDER - 1)), text)
    starts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(padded, i, F.lit(ORDER)))


def _smoothed(counts: DataFrame, seen: str, into: str) -> DataFrame:
    """Add the probability of each gram's last character from the counts in column ``seen``."""
    out = counts.withColumn(into, F.lit(1.0 / SYMBOLS))
    for order in range(1, ORDER + 1):
        tail = F.substring("gram", ORDER - order + 1, order)
        context = F.substring("gram", ORDER - order + 1, order - 1)
        same, after = Window.partitionBy(tail), Window.partitionBy(context)
        last = F.when(F.col(seen) > 0, F.substring("gram", ORDER, 1))
        out = (out.withColumn("_n", F.sum(seen).over(same))
               .withColumn("_all", F.sum(seen).over(after))
               .withColumn("_kinds", F.size(F.collect_set(last).over(after)))
               .withColumn(into, F.when(F.col("_all") > 0, (F.col("_n") + F.col("_kinds") * F.col(into))
                                        / (F.col("_all") + F.col("_kinds"))).otherwise(F.col(into))))
    return out.drop("_n", "_all", "_kinds")


def url_scores(labelled: DataFrame) -> DataFrame:
    """Mean log ratio of the two models for every distinct URL.

    ``labelled`` has ``url`` and ``verdict`` (allow, block or null, of which
    the last doesn't train).
    """
    urls = labelled.groupBy("url").agg(F.min("verdict").alias("verdict"))
    grams = urls.select("url", "verdict", F.explode(_grams(F.col("url"))).alias("gram"))
    counts = grams.groupBy("gram").agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("accepted"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("rejected"))
    model = _smoothed(_smoothed(counts, "accepted", "p_accepted"), "rejected", "p_rejected")
    model = model.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))
    return (grams.join(F.broadcast(model), "gram")
            .groupBy("url").agg(F.avg("ratio").alias("score"), F.first("verdict").alias("verdict")))


def held_out(url: Column) -> Column:
    """Whether a URL sets the cut instead of training the models."""
    return F.pmod(F.xxhash64(url), F.lit(HELD_OUT)) == 0


def accepted_cut(scores: DataFrame, rules=RULES, accepted_loss: float = ACCEPTED_LOSS) -> float:
    """The score below which ``accepted_loss`` of the accepted URLs that didn't train fall."""
    accepted = matching_rule(*host_and_path(F.col("url")), rules)[1] == "allow"
    unseen, every = scores.agg(*[F.percentile_approx(F.when(rows, F.col("score")), accepted_loss, 10_000)
                                 for rows in (accepted & held_out(F.col("url")), accepted)]).first()
    return next((cut for cut in (unseen, every) if cut is not None), 0.0)


def filter_urls(pages: DataFrame, rules=RULES, accepted_loss: float = ACCEPTED_LOSS) -> DataFrame:
    """Add host, path, the rule that fits, the score and the verdict to rows with a ``url``."""
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = (pages.withColumn("host", host).withColumn("path", path)
             .withColumn("rule", rule).withColumn("_ruled", verdict))
    trains = F.when(~held_out(F.col("url")), F.col("_ruled"))
    scores = cut_lineage(url_scores(ruled.select("url", trains.alias("verdict"))))
    cut = accepted_cut(scores, rules, accepted_loss)
    allowed = F.when(F.coalesce("score", F.lit(0.0)) >= F.lit(cut), "allow").otherwise("block")
    return (ruled.join(scores.select("url", "score"), "url", "left")
            .withColumn("verdict", F.coalesce("_ruled", allowed)).drop("_ruled"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule, score and verdict of every page's URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
