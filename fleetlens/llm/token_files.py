"""Token ids in ORC files that many readers can share.

Documents are written in ascending key order. A row holds the key, the
document's place in the file's id stream and the ids themselves. ORC stores the
integers run-length encoded in stripes; row indexes and Bloom filters on the
key let a reader skip stripes and row groups that cannot hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bpe import BpeCodec
from fleetlens.llm.tokens import Encoded, id_lists, map_encoded

STRIPE_BYTES = 64 << 20
INDEX_STRIDE = 1000  # rows of a row group: documents, not tokens


def write_token_files(docs: DataFrame, spec: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all documents, add ``end_id`` to each and write them to the new folder ``path``.

    Rows are sorted by key within and across files; null keys come first, and
    rows of one key lie side by side in no promised order. A null or empty
    text has the end id alone. An empty table gives a folder with no rows.

    There are as many files as ``docs`` has partitions, so their size does
    not grow with the table. Where each file's ids begin among all of them is stored beside the files.
    """
    schema = T.StructType([docs.schema[key], T.StructField("file_start", T.LongType(), False),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])

    def use(codec: BpeCodec, parts: Iterator[Encoded]) -> Iterator[pa.RecordBatch]:
        at = 0
        for keys, ids, counts in parts:
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            starts = at + np.cumsum(counts) - counts
            at += len(ids)
            yield pa.record_batch([keys, pa.array(starts), id_lists(ids, counts)], names=schema.names)

    rows = docs.select(key, text)
    ordered = rows.repartitionByRange(max(rows.rdd.getNumPartitions(), 1), F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first())
    (map_encoded(ordered, spec, use, schema, key, text).write
     .option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", "0.01")
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_STRIDE)
     .orc(path))
    store_file_starts(docs.sparkSession, path)


def store_file_starts(spark: SparkSession, path: str) -> None:
    """Write how many ids come before those of each file into the folder ``_starts`` beside them."""
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.min(rows.columns[0]).alias("first"), F.max(F.struct("file_start", F.size("ids").alias("n"))).alias("last"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    (files.select("file", F.coalesce(F.sum(F.col("last.file_start") + F.col("last.n")).over(before), F.lit(0)).alias("file_offset"))
     .write.parquet(f"{path}/_starts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_token_files``: key, ``start`` (ids of all documents before it) and ``ids``.

    Stripes are read in parallel. A filter on the key reaches the row indexes
    and Bloom filters of the files, and nothing else of them is read.
    """
    rows = spark.read.orc(path)
    starts = spark.read.parquet(f"{path}/_starts")
    return (rows.withColumn("_file", F.col("_metadata.file_name")).join(starts, F.col("_file") == F.col("file"))
            .select(rows.columns[0], (F.col("file_offset") + F.col("file_start")).alias("start"), "ids"))


def token_file_digests(stored: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: ``n_tokens`` and ``ids_crc32``, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    key = stored.columns[0]
    schema = T.StructType([stored.schema[key], stored.schema["start"], T.StructField("n_tokens", T.LongType(), False),
                           T.StructField("ids_crc32", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()),
                                   pa.array(crc, pa.int64())], names=schema.names)

    return stored.mapInArrow(run, schema)
