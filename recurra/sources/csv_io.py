"""CSV export and read-back with declared schemas.

CSV has no types, so every read declares its schema.  Array and map columns
are written as JSON text and parsed back with ``from_json`` against the
declared type.  Doubles are written with Spark's shortest round-trip
formatting, so they read back bit-for-bit; empty strings and nulls are kept
apart by quoting empty strings and writing null as an unquoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.MapType, T.StructType))


def to_csv_frame(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; other columns unchanged."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if _is_nested(f.dataType)
                       else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with a header row."""
    (to_csv_frame(df).write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with ``schema``."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if _is_nested(f.dataType) else f.dataType,
                      f.nullable) for f in schema.fields])
    raw = (spark.read.schema(text_schema).options(**CSV_OPTIONS).option("emptyValue", "")
           .option("nullValue", "\u0000")  # what an unquoted empty field becomes, unlike a quoted one
           .option("mode", "FAILFAST")
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
           .csv(path))
    return raw.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                        if _is_nested(f.dataType) else F.col(f.name)
                        for f in schema.fields])
