"""Small JSON result files on any Hadoop file system.

Fitted scalars (exponents, costs, centroids, fold scores) are tiny; they are
written as JSON files beside the job's tables so a rerun can reuse them.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def put_json(spark: SparkSession, path: str, value) -> None:
    """Write ``value`` as a JSON file, replacing any previous one."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(value).encode("utf-8")))
    out.close()


def get_json(spark: SparkSession, path: str):
    """Read a JSON file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def fingerprint(spark: SparkSession, root: str, tables: tuple[str, ...]) -> list[list]:
    """Name, size and modification time of every file of the tables."""
    found = []
    for table in tables:
        fs, p = _fs_path(spark, f"{root.rstrip('/')}/{table}.parquet")
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append([f"{table}/{f.getPath().getName()}", f.getLen(), f.getModificationTime()])
    return sorted(found)


def run_key(*parts) -> str:
    """A short stable digest of a job's inputs and parameters."""
    norm = [os.path.abspath(p) if isinstance(p, str) and os.path.exists(p) else p for p in parts]
    return hashlib.sha1(json.dumps(norm, default=str).encode()).hexdigest()[:16]
