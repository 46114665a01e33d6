"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most ``d`` bits agree in at least one of ``d+1``
blocks of bits, so each goes to one bucket per block. Within the buckets a
binary trie is joined with itself: pairs of nodes are followed down together,
bits in which they differ add up, and a pair is given up once it has more than
``d``. Buckets that are too large are dealt out again by blocks of the bits
that are left, which loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.words import slices
from fleetlens.session import new_work_dir, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUCKET_ROWS = 20_000
PAIR_ROWS = 1_000_000  # node pairs followed at once in a task


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(len(words) - shingle + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of the whole text, for every row; a null text has no words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, print long")


def trie_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among distinct fingerprints (uint64) of each bucket, both sorted by (bucket, print).

    Pairs within ``max_bits`` are merged into groups; each fingerprint is
    linked with the smallest of its group, so the result is no larger than the input.
    """
    root = np.arange(len(prints))
    edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    ends = np.r_[edge[1:], len(prints)]
    many = ends - edge > 1
    # A node is a range of rows with one prefix; pairs (a, b) carry the bits in which they differ.
    stack = [(63, edge[many], ends[many], edge[many], ends[many], np.zeros(many.sum(), np.int64))]
    while stack:
        bit, a0, a1, b0, b1, bits = stack.pop()
        if len(a0) > PAIR_ROWS:
            half = len(a0) // 2
            stack += [(bit, *(x[:half] for x in (a0, a1, b0, b1, bits))), (bit, *(x[half:] for x in (a0, a1, b0, b1, bits)))]
            continue
        if bit < 0:
            merge(root, a0, b0)
            continue
        # Within a node the rows with this bit unset come first.
        unset = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)]
        a, b = a0 + unset[a1] - unset[a0], b0 + unset[b1] - unset[b0]
        same = a0 == b0
        parts = [(a0, a, b0, b, bits), (a, a1, b, b1, bits), (a0, a, b, b1, bits + 1),
                 tuple(x[~same] for x in (a, a1, b0, b, bits + 1))]
        a0, a1, b0, b1, bits = (np.concatenate(x) for x in zip(*parts, strict=True))
        live = (a1 > a0) & (b1 > b0) & (bits <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        if live.any():
            stack.append((bit - 1, a0[live], a1[live], b0[live], b1[live], bits[live]))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each a and b; the smallest member stands for a group."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def split_bits(bits: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, x)) for x in np.array_split(np.array(bits), parts)]


def mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints of column ``print`` within ``max_bits`` bits of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            own = np.stack([batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().view(np.uint64)])
            own = own if left is None else np.c_[left, own]
            last = np.searchsorted(-(own[0] != own[0, -1]).astype(np.int64), 0)  # where the last, unfinished bucket starts
            left = own[:, last:]
            yield from links(own[:, :last])
        if left is not None:
            yield from links(left)

    def links(own: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((own[1], own[0]))
        bucket, value = own[0][order], own[1][order]
        a, b = trie_links(bucket, value, max_bits)
        if len(a):
            yield pa.record_batch([pa.array(value[a].view(np.int64)), pa.array(value[b].view(np.int64))], names=["a", "b"])

    # Paths are the bits fixed so far; a bucket is a path and the fingerprint's value on it.
    paths: list[list[int]] = [[]]
    rows = prints.select("print").distinct().withColumn("path", F.lit(0))
    found = None
    while True:
        deeper: list[list[int]] = []
        children = []
        for fixed in paths:
            own = []
            for block in split_bits([b for b in range(64) if b not in fixed], max_bits + 1):
                own.append(F.struct(F.lit(len(deeper)).alias("path"), F.col("print").bitwiseAND(F.lit(mask(fixed + block))).alias("value")))
                deeper.append(fixed + block)
            children.append(F.array(*own))
        spread = rows.select("print", F.explode(F.get(F.array(*children), F.col("path"))).alias("to")).select(
            F.xxhash64("to.path", "to.value").alias("bucket"), "print", "to.path")
        spread = spread.dropDuplicates(["bucket", "print"]).checkpoint()
        sizes = spread.groupBy("bucket").count()
        large = sizes.where(F.col("count") > bucket_rows).select("bucket")
        rest = len(deeper[0]) < 48 and bool(large.take(1))
        fit = spread.join(sizes.where(F.col("count").between(2, bucket_rows if rest else 2**62)), "bucket", "left_semi")
        links_here = fit.select("bucket", "print").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")
        found = links_here if found is None else found.unionByName(links_here)
        if not rest:
            return found
        rows, paths = spread.join(large, "bucket", "left_semi").select("print", "path").distinct(), deeper


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and a component holds all that links reach; its id is its smallest
    key. Texts without words, null or empty, share fingerprint zero. A null key
    stays null and names a component only if it has no other.
    """
    path = new_work_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle, key, text).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    distinct = stored.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(print_links(distinct, max_bits))
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return stored.join(named, "print").select(
        F.col("doc_id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest ``key``, nulls last.

    Rows may repeat a key or have none, so each gets an id of its own, which is
    stored because it could differ if it were computed again.
    """
    path = new_work_dir(docs.sparkSession, "numbered")
    own = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("n"))
    docs.select(F.struct("*").alias("doc"), own.alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    first = near_duplicates(rows.select("row", F.col("doc")[text].alias("text")), key="row").where("row <=> component_id").select(F.col("row.n").alias("first"))
    return rows.join(first, F.col("row.n") == F.col("first"), "left_semi").select("doc.*")
