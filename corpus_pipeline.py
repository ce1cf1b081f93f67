"""From raw documents to token files: the stages of a training corpus.

Each stage takes what the one before kept.  Its result is written to the shared
work folder and read back, so a failed run costs one stage at most and no plan
grows from stage to stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurra.llm import line_quality, near_copies, phrase_index, source_mix, token_files
from recurra.llm.tables import read_table
from recurra.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that recur in a host; drop documents that are short, repetitive or made of such lines."""
    return line_quality.keep_good(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return near_copies.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return phrase_index.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards an evener mix, keeping nine tenths of the tokens."""
    return source_mix.sample_mix(docs, evenness=0.9, token_share=0.9)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and describe each document in them."""
    return token_files.write_and_digest(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copy_removal),
    ("decontamination", decontamination),
    ("source mix", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
