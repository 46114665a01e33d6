"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, root) and returns the rows that the next one
works on. ``run`` stores every stage's result in the shared work folder, so a
lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import line_dedup, packing, quality, secrets, simhash, tokens
from fleetlens.llm.jobs import table
from fleetlens.session import new_work_dir


def recount(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that an earlier document already has."""
    return recount(line_dedup.remove_repeated_lines(docs).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts."""
    return recount(secrets.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all texts in windows of 1024."""
    return packing.pack_documents(docs, tokens.tokenizer_spec("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, root, "documents")
    path = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
