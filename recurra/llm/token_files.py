"""Token ids of documents in ORC files, in ascending order of document id.

Each file holds a range of document ids in order.  ORC writes the ids with its
integer run-length encoding in stripes that tasks read in parallel, keeps the
smallest and largest document id of every stripe and of every ``INDEX_ROWS``
rows, and a Bloom filter on document ids, so that a look-up by id reads few
stripes.

Encoding goes through the tokenizers library.  A byte-level vocabulary never
joins characters across a space that follows a word, so a text is encoded in
pieces cut at its spaces, and every Python worker remembers the pieces it has met.  A
text that names an added token, such as an end mark, is encoded whole, as the
library finds those tokens before it cuts anything.

A null or empty text has the end id alone.  Documents with equal ids lie next
to each other, in any order.  Other columns are not written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recurra.llm.tables import read_table
from recurra.session import cut_lineage, work_dir

END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
STRIPE_BYTES = 32 << 20
INDEX_ROWS = 1000
REMEMBERED_PIECES = 600_000


class _Pieces(dict):
    """Token ids, as bytes, of the pieces met so far; a miss is encoded."""

    def __init__(self, tokenizer, before: str) -> None:
        super().__init__()
        self.split, self.encode, self.before = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, before

    def __missing__(self, piece: str) -> bytes:
        ids = [t.id for part, _ in self.split(self.before + piece) for t in self.encode(part)]
        found = np.array(ids, "<i4").tobytes()
        if len(self) < REMEMBERED_PIECES:
            self[piece] = found
        return found


class Encoder:
    """Encodes texts as the tokenizer file does when it is told to add no special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.whole = ["  ", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.first, self.rest = _Pieces(self.tokenizer, ""), _Pieces(self.tokenizer, " ")

    def __call__(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if any(part in text for part in self.whole):  # a run of spaces is split by what follows it
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()
        head, *tail = text.split(" ")
        return self.first[head] + b"".join(map(self.rest.__getitem__, tail)) if text else b""


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The encoder of this Python worker, which outlives its tasks."""
    return Encoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and token ids of every row, the end id last."""
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [(encoder(t) if t else b"") + end for t in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                                      ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``docs`` to ORC files below ``path``, ordered by document id."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode_documents(ordered, tokenizer).write
     .option("compression", "zstd")
     .option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, token ids and file name of every document below ``path``."""
    return spark.read.orc(path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values, at = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.diff(at).astype(np.int64)),
                                   pa.array(sums, pa.int64())], ["doc_id", "file", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path)
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = cut_lineage(rows.mapInArrow(digest, f"doc_id {kind}, file string, n_tokens long, ids_crc32 long"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("files_before"))
    within = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(F.broadcast(files), "file")  # one row per file
            .select("doc_id", (F.col("files_before") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and describe each document from them."""
    return write_and_digest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def write_and_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to a new shared folder and read their digests back."""
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'tokens')}/orc"
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_digests(spark, path)
