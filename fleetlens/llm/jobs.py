"""Jobs over a folder of tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import lexical, line_dedup, neighbours, packing, quality, secrets, sharding, simhash, substrings, token_files, tokens, url_filter
from fleetlens.session import new_work_dir
from fleetlens.sources.tables import table_path

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return tokens.encoding_digests(table(spark, root, "documents"), tokens.tokenizer_spec("byte_bpe_50k.json"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 1024 token ids."""
    return packing.packing_digests(table(spark, root, "documents"), tokens.tokenizer_spec("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to ORC files, and what those files hold for each."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(table(spark, root, "documents"), tokens.tokenizer_spec("word_bpe_49k.json"), path, end_id=2)
    return token_files.token_file_digests(token_files.read_token_files(spark, path))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold credentials."""
    return secrets.scan_secrets(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_rules(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without passages that an earlier place has."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_filter.filter_urls(table(spark, root, "pages"), URL_RULES)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.vec_id % 50 == 0)


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere, as a digest."""
    return substrings.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards chosen by ``doc_id``, and where each would be with a ninth."""
    text = F.coalesce("text", F.lit(""))
    measured = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = sharding.even_tree(8)
    grown = sharding.place(measured, sharding.with_own_region(tree, 8), names=("grown_region", "grown_rack", "grown_shard"))
    return sharding.number_slots(sharding.place(grown, tree)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return lexical.rank_documents(table(spark, root, "benchmark"), table(spark, root, "documents"))
