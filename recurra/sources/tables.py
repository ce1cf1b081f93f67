"""Declared schemas and readers for the account, usage and workbook tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("customer", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("mrr", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

USAGE_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("customer", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("hires", T.LongType()),
    T.StructField("plan_quota", T.LongType()),
    T.StructField("assessments", T.LongType()),
    T.StructField("invitations", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("comment", T.StringType()),
])

WORKBOOK_ROWS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "usage_months": USAGE_SCHEMA,
    "workbook_rows": WORKBOOK_ROWS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """The account table; a NaN MRR is read as null (unknown), since NaN
    would otherwise rank above every number."""
    df = read_table(spark, root, "subscriptions")
    return df.withColumn("mrr", F.when(~F.isnan("mrr"), F.col("mrr")))


def read_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_months")


def read_workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbook_rows")
