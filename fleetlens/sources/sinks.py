"""Writing batches and state without a transactional table format.

Published tables live in versioned folders. A small pointer table names the
current version and is written last, so readers see either the old or the
new version, and a job never overwrites a folder that its own plan reads.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, destination: str, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None, partition_by: list[str] | None = None,
                mode: str = "append") -> DataFrame:
    """Write every row of ``df`` to ``path`` and return (table, rows_written).

    The count is observed during the write itself, so the batch is computed
    once. JDBC and other formats go through ``fmt`` and ``options``.
    """
    spark = df.sparkSession
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(mode)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(path)
    rows = obs.get.get("rows", 0)
    return spark.createDataFrame([(destination, int(rows))], "table string, rows_written bigint")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


_POINTER = T.StructType([T.StructField("version", T.StringType()), T.StructField("seq", T.LongType())])


class VersionedStore:
    """Tables published as immutable versions under one folder.

    Publishing appends a pointer row; the newest row names the current
    version. Nothing is deleted or overwritten, so a crash at any moment
    leaves either the old or the new version current.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _pointer_path(self, name: str) -> str:
        return f"{self.location}/{name}/_pointers"

    def current_version(self, name: str) -> str | None:
        pointer = self._pointer_path(name)
        if not path_exists(self.spark, pointer):
            return None
        row = (self.spark.read.schema(_POINTER).json(pointer)
               .agg(F.max_by("version", "seq").alias("version")).first())
        return None if row is None else row["version"]

    def stage(self, df: DataFrame, name: str, version: str | None = None) -> str:
        """Write ``df`` as a new, not yet current, version; returns its path."""
        version = version or uuid.uuid4().hex[:12]
        path = f"{self.location}/{name}/v={version}"
        df.write.mode("overwrite").parquet(path)
        return path

    def publish(self, name: str, path: str) -> None:
        """Make a staged version current by appending a pointer row."""
        self._point(self._pointer_path(name), path.rsplit("v=", 1)[1])

    def _point(self, pointer: str, version: str) -> None:
        (self.spark.createDataFrame([(version, time.time_ns())], _POINTER).coalesce(1)
         .write.mode("append").json(pointer))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.location}/{name}/v={version}")


class TableGroup(VersionedStore):
    """Tables that share one version and one pointer, so they all become current at once."""

    def _pointer_path(self, name: str = "") -> str:
        return f"{self.location}/_pointers"

    def publish_all(self, version: str) -> None:
        """Make ``version``, under which every table was staged, current."""
        self._point(self._pointer_path(), version)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: the result has no lineage
    before this point, and is computed exactly once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_json(df: DataFrame, path: str) -> None:
    """Append rows as JSON lines; earlier files are never rewritten."""
    df.write.mode("append").json(path)
