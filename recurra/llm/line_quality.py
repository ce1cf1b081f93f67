"""Quality rules: text measures and lines that recur across a host's documents.

Two verdicts decide whether a document stays.  The base rule wants at least
``MIN_WORDS`` words and at most ``MAX_REPEAT_PERCENT`` per cent of them inside
eight-word passages that the document repeats.  The line rule normalises every
line (letters only, lower case), hashes it together with the document's host
and counts in how many distinct documents of the host it stands; exact copies
are one document.  A line recurs if it stands in more than ``max_share`` of the
host's distinct documents, so that a host's growth doesn't change the verdict,
and in more than ``max_documents``, so that a few documents are no pattern.  It
is taken out of the text of all but the first, and a document that keeps less
than ``min_left`` of its letters is depleted and rejected.  The measures and the
base rule are about the text as it came.

A null text counts as empty: all measures 0, base rule failed; it stays null.  A null source
is a host of its own.  Lines without a letter are never counted.  Repeated
rows are measured each by itself.  The input's other columns are kept by
``keep_good`` and ignored by ``judge``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.tables import read_table
from recurra.session import work_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
MAX_DOCUMENTS = 5
MAX_SHARE = 0.05
MIN_LEFT = 0.3

_SPACE = r"[ \x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.array_remove(F.split(text, _SPACE + "+"), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, for use inside lambda functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(hashes: Column, width: int = REPEAT_WORDS) -> Column:
    """Number of words inside windows that occur at least twice, from the windows' hashes."""
    def repeats(pairs: Column) -> Column:
        same = lambda pair, j: F.coalesce(F.get(pairs, j)["h"] == pair["h"], F.lit(False))
        return F.transform(F.filter(pairs, lambda pair, i: (same(pair, i + 1)) | (same(pair, i - 1))),
                           lambda pair: pair["at"])

    def reach(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        let(F.sort_array(let(pairs, repeats)), reach))


def measure(docs: DataFrame) -> DataFrame:
    """Add the text measures and ``base_failed`` to documents."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    n = F.size("_words")
    windows = F.when(n >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(1), n - (REPEAT_WORDS - 1)),
        lambda i: F.xxhash64(F.slice(F.col("_words"), i, REPEAT_WORDS)))).otherwise(F.array().cast("array<bigint>"))
    out = (docs.withColumn("_words", words_of(text)).withColumn("_lines", lines)
           .withColumn("n_words", n.cast("long"))
           .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_symbols", (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
           .withColumn("_windows", windows)
           .withColumn("n_repeat_words", repeated_words(F.col("_windows")).cast("long"))
           .drop("_words", "_lines", "_windows"))
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _same_text() -> Column:
    return F.xxhash64(F.coalesce("source", F.lit("")), F.coalesce("text", F.lit("")))


def _letters_of_lines() -> Column:
    """The letters of every line of the text, in lower case with single spaces between words."""
    plain = F.lower(F.regexp_replace("text", r"[^\p{L}\n]+", " "))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _host() -> Column:
    return F.xxhash64(F.coalesce("source", F.lit("")))


def _line_hash(letters: Column) -> Column:
    return F.xxhash64(F.coalesce("source", F.lit("")), letters)


def recurring_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT,
                    max_share: float = MAX_SHARE) -> DataFrame:
    """The lines to take out of each text that has any, and whether that depletes it.

    One row per distinct text: its hash ``same``, hashes of ``lines`` and ``depleted``.
    They are stored first: where they are few, Spark then knows it and joins them
    without moving the documents.
    """
    lines = F.transform(F.filter(_letters_of_lines(), lambda line: line != ""), lambda line: F.struct(
        _line_hash(line).alias("line"), F.length(line).alias("letters")))
    held = (docs.select("doc_id", _host().alias("host"), _same_text().alias("same"), F.explode(lines).alias("_line"))
            .groupBy(F.col("_line.line").alias("line"), "same")
            .agg(F.sum("_line.letters").alias("letters"), F.min("doc_id").alias("first"), F.min("host").alias("host")))
    hosts = (docs.select(_host().alias("host"), _same_text().alias("same")).distinct()
             .groupBy("host").agg(F.count(F.lit(1)).alias("of_host")))
    frequent = (held.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("keeper"),
                                         F.min("host").alias("host"))
                .where(F.col("documents") > max_documents).join(hosts, "host")
                .where(F.col("documents") > max_share * F.col("of_host")).select("line", "keeper"))
    taken = F.col("keeper") < F.col("first")
    found = (held.join(frequent, "line", "left").groupBy("same")
             .agg(F.sum("letters").alias("letters"), F.sum(F.when(taken, F.col("letters")).otherwise(0)).alias("lost"),
                  F.collect_list(F.when(taken, F.col("line"))).alias("lines"))
             .where(F.size("lines") > 0)
             .select("same", "lines", (F.col("letters") - F.col("lost") < min_left * F.col("letters")).alias("depleted")))
    path = f"{work_dir(docs.sparkSession, 'lines')}/recurring"
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without_lines(lines: Column) -> Column:
    """The text without the lines whose hashes are given; a null list leaves it as it is."""
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), _letters_of_lines().alias("letters"))
    left = F.filter(pairs, lambda pair: ~F.array_contains(lines, _line_hash(pair["letters"])))
    return F.when(lines.isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda pair: pair["line"]), "\n"))


def judge(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT,
          max_share: float = MAX_SHARE) -> DataFrame:
    """Measures and verdict of every document, and its ``text`` without recurring lines.

    ``kept`` is false if either rule rejects the document.
    """
    recurring = recurring_lines(docs, max_documents, min_left, max_share)
    out = measure(docs.select("doc_id", "source", "text").withColumn("same", _same_text()))
    return (out.join(recurring, "same", "left")
            .withColumn("text", _without_lines(F.col("lines"))).drop("same", "source", "lines")
            .withColumn("depleted", F.coalesce("depleted", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted")))


def keep_good(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT,
              max_share: float = MAX_SHARE) -> DataFrame:
    """The documents that both rules keep, without recurring lines and with their own columns.

    A column ``n_chars`` is the length of the text that is left.
    """
    recurring = recurring_lines(docs, max_documents, min_left, max_share).select(
        F.col("same").alias("_same"), F.col("lines").alias("_lines_out"), F.col("depleted").alias("_depleted"))
    # a filter moves below plain columns and would compute the measures anew for every use; it stays above an explode
    kept = (measure(docs.withColumn("_same", _same_text()))
            .withColumn("_failed", F.explode(F.array("base_failed"))).where(~F.col("_failed")))
    out = (kept.join(recurring, "_same", "left").where(~F.coalesce("_depleted", F.lit(False)))
           .withColumn("text", _without_lines(F.col("_lines_out"))))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_lines_out").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and quality verdict of every document; without the text, only these move."""
    return judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "depleted")
