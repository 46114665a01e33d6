"""Ranked lexical search of many queries ("items") over all documents, with two trees.

Both sides are sparse vectors over the items' terms. A tree over the items and
one over the documents of each batch hold the largest value that any member has
in each coordinate. So the product of two nodes is a bound on the score of every
pair below them, and where it stays under the weakest score that the node's items
still need, the whole batch of pairs is passed over. The result is exact.

Documents are reduced once to the terms that some item may have; that index is
stored, and each block of items is searched in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import slices, split_parts
from fleetlens.session import new_work_dir, ship_package

BLOCK_TERMS = 20_000  # about so many terms, repeats included, make a block of items
CELLS = 1 << 20  # numbers in a batch's table of documents and terms
SLICE_BYTES = 2 << 20  # text split into terms at once
DOC_LEAF, DOC_FANOUT, ITEM_FANOUT = 4, 4, 4


# Terms ------------------------------------------------------------------------

def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all terms in text order, the hash of each code's term, and how many terms each text has.

    A term is a longest run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
    """
    keep = np.arange(256, dtype=np.uint8)
    keep[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)]
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = keep[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    codes, terms, count = split_parts(plain)
    return codes, np.fromiter(map(xxhash.xxh3_64_intdigest, terms.to_pylist()), np.uint64, len(terms)).view(np.int64), count


def lists(values: np.ndarray, count: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)], pa.int32()), pa.array(values))


def term_vectors(rows: DataFrame, key: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``size`` (terms with repeats), and the distinct ``terms`` (hashes) of each text with their counts ``tf``.

    With ``wanted``, a table of bits by the terms' last bits, only terms whose bit is set are listed.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            codes, hashes, count = split_terms(batch.column(1))
            owner = np.repeat(np.arange(len(count)), count)
            if wanted is not None:
                at = hashes & (len(wanted) * 8 - 1)
                listed = ((wanted[at >> 3] >> (at & 7)) & 1).astype(bool)[codes]
                codes, owner = codes[listed], owner[listed]
            pairs, tf = np.unique(owner * max(len(hashes), 1) + codes, return_counts=True)
            owner, codes = np.divmod(pairs, max(len(hashes), 1))
            own = np.bincount(owner, minlength=len(count))
            yield pa.record_batch([batch.column(0), pa.array(count, pa.int64()), lists(hashes[codes], own), lists(tf.astype(np.int64), own)],
                                  names=[key, "size", "terms", "tf"])

    schema = T.StructType([rows.schema[key], T.StructField("size", T.LongType()), T.StructField("terms", T.ArrayType(T.LongType())),
                           T.StructField("tf", T.ArrayType(T.LongType()))])
    return rows.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def bit_table(terms: DataFrame, bits: int = 1 << 22) -> np.ndarray:
    """A table of ``bits`` bits, of fixed size however many ``terms`` there are, in which the last bits of each are set."""
    at = F.col("term").bitwiseAND(F.lit(bits - 1))
    # Added up by Spark in pieces of 4096 bytes.
    pieces = (terms.select((F.bitmap_bucket_number(at + 1) - 1).alias("piece"), F.bitmap_bit_position(at + 1).alias("bit"))
              .groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("map")).collect())
    table = np.zeros(bits // 8, np.uint8)
    for r in pieces:
        table[r.piece * 4096:(r.piece + 1) * 4096] = np.frombuffer(r.map, np.uint8)
    return table


# Trees ------------------------------------------------------------------------

@dataclass
class ItemNode:
    """Some items: the union of their terms, which is the largest value in each coordinate, as items have 0 or 1."""

    items: np.ndarray
    terms: np.ndarray
    children: list[ItemNode] = field(default_factory=list)


def item_tree(terms: list[np.ndarray], common: np.ndarray) -> ItemNode:
    """Tree over the items with these terms (columns). ``common`` says in how many documents each is.

    Items that share their most common terms, as those in one language do, are neighbours.
    """
    names = [tuple(t[np.argsort(-common[t], kind="stable")][:8].tolist()) for t in terms]
    nodes = [ItemNode(np.array([i]), terms[i]) for i in sorted(range(len(terms)), key=names.__getitem__)]
    while len(nodes) > 1:
        groups = [nodes[i:i + ITEM_FANOUT] for i in range(0, len(nodes), ITEM_FANOUT)]
        nodes = [ItemNode(np.concatenate([n.items for n in g]), np.unique(np.concatenate([n.terms for n in g])), g) for g in groups]
    return nodes[0]


def document_tree(values: np.ndarray) -> list[np.ndarray]:
    """Levels of the tree over documents (rows), from the leaves up: the largest value below each node by term."""
    level = np.maximum.reduceat(values, np.arange(0, len(values), DOC_LEAF), axis=0)
    levels = [level]
    while len(level) > 1:
        level = np.maximum.reduceat(level, np.arange(0, len(level), DOC_FANOUT), axis=0)
        levels.append(level)
    return levels


@dataclass
class Best:
    """The ``k`` best documents so far of every item."""

    k: int
    scores: list[np.ndarray]
    ids: list[np.ndarray]
    needed: np.ndarray  # the smallest score that can still enter
    compared: int = 0  # pairs of an item and a document whose score was computed

    @classmethod
    def empty(cls, items: int, k: int) -> Best:
        none = np.empty(0, np.int64)
        return cls(k, [none] * items, [none] * items, np.ones(items, np.int64))

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        self.compared += len(scores)
        enough = scores >= self.needed[item]
        if enough.any():
            scores, ids = np.r_[self.scores[item], scores[enough]], np.r_[self.ids[item], ids[enough]]
            first = np.lexsort((ids, -scores))[:self.k]
            self.scores[item], self.ids[item] = scores[first], ids[first]
            if len(first) == self.k:
                self.needed[item] = scores[first[-1]]


@dataclass
class Batch:
    """Documents with their values (rows; terms are columns), in the order of the tree over them."""

    ids: np.ndarray
    values: np.ndarray
    levels: list[np.ndarray]

    def visit(self, node: ItemNode, level: int, nodes: np.ndarray, best: Best) -> None:
        """Enter the documents below ``nodes`` of a level into ``best``, for the items of ``node``."""
        bound = self.levels[level][np.ix_(nodes, node.terms)].sum(axis=1)
        nodes = nodes[bound >= best.needed[node.items].min()]
        if not len(nodes):
            return
        if level or not node.children:  # a leaf of documents is opened for single items only
            fanout, size = (DOC_FANOUT, len(self.levels[level - 1])) if level else (DOC_LEAF, len(self.ids))
            nodes = (nodes[:, None] * fanout + np.arange(fanout)).ravel()
            nodes = nodes[nodes < size]
        if not level and not node.children:
            best.add(int(node.items[0]), self.values[np.ix_(nodes, node.terms)].sum(axis=1), self.ids[nodes])
            return
        for child in node.children or [node]:
            self.visit(child, max(level - 1, 0), nodes, best)


def search(root: ItemNode, ids: np.ndarray, values: np.ndarray, best: Best) -> None:
    """Enter the documents ``ids`` with these ``values`` (rows; terms are columns) into ``best``."""
    # Documents are neighbours if the same term is worth most in them.
    order = np.lexsort((values.max(axis=1), values.argmax(axis=1)))
    levels = document_tree(values := values[order])
    Batch(ids[order], values, levels).visit(root, len(levels) - 1, np.arange(1), best)


# Jobs -------------------------------------------------------------------------

def search_block(index: DataFrame, items: list[list[int]], weights: dict[int, tuple[int, int]], total: int, length: int,
                 k: int, key: str) -> DataFrame:
    """Each task's ``k`` best documents for some items, given as their terms: ``place`` in ``items``, ``doc`` and ``score``.

    ``weights`` gives each term's weight and the number of documents with it.
    """
    names = np.array(sorted(weights), np.int64)
    worth, common = (np.array([weights[t][i] for t in names.tolist()], np.int64) for i in (0, 1))
    root = item_tree([np.searchsorted(names, np.array(sorted(terms), np.int64)) for terms in items], common)
    rows = max(DOC_LEAF, CELLS // max(len(names), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.empty(len(items), k)
        for batch in batches:
            for part in (batch[i:i + rows] for i in range(0, len(batch), rows)):
                terms, tf = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                count = pc.list_value_length(part.column(2)).to_numpy()
                size = part.column(1).to_numpy()
                owner = np.repeat(np.arange(len(part)), count)
                column = np.minimum(np.searchsorted(names, terms), len(names) - 1)
                known = names[column] == terms
                owner, column, tf = owner[known], column[known], tf[known]
                norm = 50 + 50 * size * total // length
                values = np.zeros((len(part), len(names)), np.int64)
                values[owner, column] = worth[column] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[owner]))
                search(root, part.column(0).to_numpy(), values, best)
        found = [len(x) for x in best.ids]
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(items)), found)), pa.array(np.concatenate(best.ids)),
                               pa.array(np.concatenate(best.scores))], names=["place", "doc", "score"])

    return index.select(F.col(key).cast("long"), "size", "terms", "tf").mapInArrow(run, "place long, doc long, score long")


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 50, item_key: str = "item_id", key: str = "doc_id", text: str = "text",
                   item_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents of every item: item key, ``rank`` (from 1), document key and ``score``.

    A document scores for each term of the item that it has: more if few
    documents have the term, and if it has the term often for its length. Only
    documents with a score above 0 are ranked; equal scores by ascending key.
    All documents count in the statistics. Those without a key can't be named
    and are not ranked; rows that repeat a key are documents of their own. Rows
    that repeat an item's key are one item with the terms of all. Null texts
    have no terms. Document keys must be whole numbers.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "lexical-search")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    wanted = stored(term_vectors(items, item_key, item_text).select(F.col(item_key).alias("item"), F.explode("terms").alias("term")).distinct(), "items")
    index = stored(term_vectors(docs, key, text, bit_table(wanted)), "index")
    total, length = index.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    spread = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1))).cast("long")
    known = wanted.join(spread, "term").select("item", "term", "df", weight.alias("w"))
    # Items are dealt into blocks of bounded size, each of which is sent to all tasks.
    blocks = max(1, -(-wanted.count() // block_terms))
    known = stored(known.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))), "weights")
    kind = items.schema[item_key].dataType
    empty = T.StructType([T.StructField("item", kind), T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    spark.createDataFrame([], empty).write.parquet(f"{path}/found/block=-1")
    for block in range(blocks):
        rows = (known.where(F.col("block") == block).groupBy("item")
                .agg(F.collect_list(F.struct("term", "w", "df")).alias("terms")).collect())
        if rows:
            weights = {t.term: (t.w, t.df) for r in rows for t in r.terms}
            found = search_block(index.where(F.col(key).isNotNull()), [[t.term for t in r.terms] for r in rows], weights, total, length, k, key)
            names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)], T.StructType([T.StructField("place", T.LongType()), empty["item"]]))
            found.join(F.broadcast(names), "place").select("item", "doc", "score").write.parquet(f"{path}/found/block={block}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return (spark.read.schema(empty).parquet(f"{path}/found").withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.col("doc").alias(key), "score"))
