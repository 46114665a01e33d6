"""Nearest neighbours by counting collisions on single projections.

Unit vectors are projected on random lines; each line keeps its vectors sorted.
A query opens a window around its own place on every line. A vector that lies
in enough windows is verified by its exact cosine. Windows widen step by step
until the nearest vectors found are closer than the windows could miss.
Vectors are indexed in blocks. A task sorts its block once, then queries stream
past it batch by batch, so it never holds more than one block and one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ship_package

LINES = 40
SHARE = 0.7  # of the lines on which a vector must collide to be verified
FIRST_WIDTH, GROWTH = 0.5, 1.4  # half width of a window as a multiple of the spread that a unit distance has on a line
WIDTHS = FIRST_WIDTH * GROWTH ** np.arange(int(np.ceil(np.log(2 / FIRST_WIDTH) / np.log(GROWTH))) + 1)
BLOCK_VALUES = 2_000_000  # vector components in a block: some 100 MB with its sorted lines
QUERY_ROWS = 500_000  # queries that one task answers, which takes it minutes
MAX_TASKS = 20_000  # beyond that a task takes several blocks, one after the other


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Block(NamedTuple):
    """Vectors, and for every line their places on it in order."""

    ids: np.ndarray
    vectors: np.ndarray
    norm: np.ndarray
    unit: np.ndarray
    order: np.ndarray
    places: np.ndarray


def random_lines(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, LINES))


def sort_block(ids: np.ndarray, vectors: np.ndarray) -> Block:
    norm = np.sqrt((vectors * vectors).sum(axis=1))
    unit = vectors / norm[:, None]
    places = (unit @ random_lines(vectors.shape[1])).T.copy()
    order = np.argsort(places, axis=1, kind="stable")
    return Block(ids, vectors, norm, unit.astype(np.float32), order, np.take_along_axis(places, order, axis=1))


def search_block(block: Block, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and cosine of the ``k`` nearest vectors found for each query (not its own id)."""
    ids, vectors, norm, unit, order, places = block
    query_norm = np.sqrt((queries * queries).sum(axis=1))
    centres = (queries / query_norm[:, None]) @ random_lines(queries.shape[1])
    # Where the windows of every width begin and end, for all queries at once.
    begins = np.array([np.searchsorted(places[j], centres[:, j] - WIDTHS[:, None]) for j in range(LINES)])
    ends = np.array([np.searchsorted(places[j], centres[:, j] + WIDTHS[:, None], "right") for j in range(LINES)])
    out = []
    for q in range(len(queries)):
        hits = np.zeros(len(ids), np.int64)
        tested = ids == query_ids[q]
        found, near = np.empty(0, np.int64), np.empty(0, np.float32)
        direction = (queries[q] / query_norm[q]).astype(np.float32)
        for step in range(len(WIDTHS) + 1):
            if step == len(WIDTHS):  # fewer than k collide often enough: all others are verified
                fresh = np.flatnonzero(~tested)
            else:  # only what the windows gained is counted
                low, high = begins[:, step, q], ends[:, step, q]
                if step:
                    old = begins[:, step - 1, q], ends[:, step - 1, q]
                    gained = [x for j in range(LINES) for x in (order[j, low[j]:old[0][j]], order[j, old[1][j]:high[j]])]
                else:
                    gained = [order[j, low[j]:high[j]] for j in range(LINES)]
                hits += np.bincount(np.concatenate(gained), minlength=len(ids))
                fresh = np.flatnonzero((hits >= SHARE * LINES) & ~tested)
            tested[fresh] = True
            found, near = np.r_[found, fresh], np.r_[near, unit[fresh] @ direction]
            if len(found) >= k:
                # Single precision sorts out the rest; what may be among the nearest is measured exactly below.
                bound = np.partition(near, len(near) - k)[len(near) - k]
                found, near = found[near >= bound - 1e-5], near[near >= bound - 1e-5]
                if step < len(WIDTHS) and np.sqrt(max(2 - 2 * float(bound), 0)) <= WIDTHS[step]:
                    break
        scores = (vectors[found] * queries[q]).sum(axis=1) / (norm[found] * query_norm[q])
        best = np.lexsort((ids[found], -scores))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[found[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def search_batches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers to the queries of one partition, whose rows are sorted by block and vector length, vectors before queries."""
    at, held, block = None, [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[name].to_numpy() for name in ("block", "size", "asks")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), len(batch)]):
            *group, asks = keys[begin].tolist()
            rows = batch.slice(begin, end - begin)
            ids, vectors = rows["id"].to_numpy(), rows["v"].flatten().to_numpy().reshape(len(rows), -1)
            if group != at:
                at, held, block = group, [], None
            if not asks:
                held.append((ids, vectors))
                continue
            if held:
                block, held = sort_block(*(np.concatenate(x) for x in zip(*held, strict=True))), []
            if block:
                yield pa.record_batch([pa.array(x) for x in search_block(block, ids, vectors, k)], names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            block_values: int = BLOCK_VALUES, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query row.

    The score is the cosine in double precision; ties go to the smaller id. A
    query does not find its own id. Rows with a null id or an unusable vector
    take no part, vectors are compared with those of equal length only, and
    rows that repeat both id and vector count once.

    Every query meets every block of ``block_values`` components. A vector is
    sent to one task for every ``query_rows`` queries.
    """
    ship_package(vectors.sparkSession)
    rows = (vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")))
    blocks, parts = rows.agg(F.ceil(F.sum(F.size("v")) / block_values), F.ceil(F.count_if("q") / query_rows)).first()
    blocks, parts = max(int(blocks or 0), 1), max(int(parts), 1)
    # A task's number is that of its block times the parts that queries are split into, plus that of the part.
    own = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    stored = F.transform(numbers(parts), lambda part: F.struct((own(blocks) * parts + part).alias("block"), F.lit(0).cast("long").alias("asks")))
    asked = F.transform(numbers(blocks), lambda block: F.struct((block * parts + own(parts)).alias("block"), F.lit(1).cast("long").alias("asks")))
    sent = (rows.distinct().select("id", "v", F.size("v").cast("long").alias("size"), F.inline(F.when(F.col("q"), F.concat(stored, asked)).otherwise(stored)))
            .repartitionById(min(blocks * parts, MAX_TASKS), F.pmod("block", F.lit(MAX_TASKS)).cast("int"))
            .sortWithinPartitions("block", "size", "asks"))
    found = sent.mapInArrow(lambda batches: search_batches(batches, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
