"""Text survives CSV, status ignores white space, and changed inputs are noticed."""

from pyspark.sql import types as T

from recurra.functions.status import churn_label
from recurra.sources import results
from recurra.sources.csv_io import read_csv, write_csv


def test_csv_keeps_text(spark, tmp_path):
    texts = ["", " pad ", "\ttab", None, 'say "x"', "a,b\nc"]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType())])
    write_csv(spark.createDataFrame(list(enumerate(texts)), schema), str(tmp_path / "t"))
    assert [r["s"] for r in read_csv(spark, str(tmp_path / "t"), schema).orderBy("i").collect()] == texts


def test_label_ignores_white_space(spark):
    df = spark.createDataFrame([(1, "\tActive\n"), (2, "  cancelled "), (3, "act ive")], "i int, status string")
    assert [r[0] for r in df.orderBy("i").select(churn_label("status")).collect()] == [0, 1, None]


def test_fingerprint_changes_with_the_table(spark, tmp_path):
    write = lambda n: spark.range(n).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
    write(3)
    first = results.fingerprint(spark, str(tmp_path), ("t",))
    assert first and first == results.fingerprint(spark, str(tmp_path), ("t",))
    write(4)
    assert first != results.fingerprint(spark, str(tmp_path), ("t",))
