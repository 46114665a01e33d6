"""Remove byte strings that occur more than once anywhere in the documents.

Suffixes are compared as a difference cover orders them. Of every suffix only
the first ``length`` bytes matter, so one level of names is enough: tuples of
bytes at the sampled places are named and equal names brought together; a
string that repeats holds such a tuple at a sampled place of both its copies.
The suffixes around these tuples are then named by their whole prefix and
merged in the same way, and equal neighbours are the repeats.

Most of the text never gets that far. Every text is first cut into stretches
at places that its own bytes choose, so equal strings lie in stretches of equal
name; what that leaves open is cut again more finely. A stretch whose name is unique holds no repeat; one that occurs again as
a whole is a repeat throughout. Only one copy of each stretch that shares its
name with different ones is compared suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe import ragged, text_slices
from fleetlens.session import new_work_dir, ship_package

LENGTH = 200
# Every remainder of 91 is the difference of two of these.
PERIOD, COVER = 91, (0, 1, 3, 9, 27, 49, 56, 61, 77, 81)
SLICE_BYTES = 2 << 20  # text held in arrays at once; a longer text is one slice
_FACTOR = 0x2545F4914F6CDD1D
_INVERSE = pow(_FACTOR, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Names:
    """64-bit names for any strings of one array of bytes, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        values = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[data]
        self.total = np.r_[np.zeros(1, np.uint64), np.cumsum(values * powers(_FACTOR, len(data)))]
        self.turn = powers(_INVERSE, len(data))

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        name = (self.total[starts + length] - self.total[starts]) * self.turn[starts]
        name ^= name >> np.uint64(29)
        name *= np.uint64(0xBF58476D1CE4E5B9)
        return (name ^ name >> np.uint64(32)).view(np.int64)


def flat_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in slices: number of the first one, the bytes of all, and where each begins, with the end of the last."""
    texts = texts.cast(pa.large_binary())
    for a, b in text_slices(texts, SLICE_BYTES):
        part = texts[a:b]
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        yield a, data, offsets - offsets[0]


def whole_starts(edges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes start that lie within one text, and the number of that text."""
    count = np.maximum(np.diff(edges) - length + 1, 0)
    return ragged(edges[:-1], count), np.repeat(np.arange(len(count)), count)


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, edges: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Text, first and last start, name, content and ``looped`` of every stretch.

    A stretch is a run of starts whose strings have the same smallest gram of
    ``size`` bytes, which names it. ``looped`` is set if that gram occurs in it again, so that
    the stretch may repeat itself.
    """
    at, text = whole_starts(edges, length)
    if not len(at):
        return at, at, at, at, at, at > 0
    names = Names(data)
    grams = names.of(np.arange(len(data) - size + 1), size)
    least = least_ahead(grams, length - size + 1)[at]
    same = np.r_[False, (least[1:] == least[:-1]) & (text[1:] == text[:-1])]
    first = np.flatnonzero(~same)
    last = np.r_[first[1:], len(at)] - 1
    looped = np.logical_or.reduceat(same & (grams[at - 1] == least), first)
    first_at, last_at = at[first], at[last]
    return text[first], first_at - edges[text[first]], last_at - edges[text[first]], least[first], names.of(first_at, last_at - first_at + length), looped


def stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.parquet(path)


def repeated(named: DataFrame) -> DataFrame:
    """``id`` and ``starts`` of the rows (``name``, ``id``, ``start``) whose name occurs more than once."""
    again = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return named.join(again, "name", "left_semi").groupBy("id").agg(F.collect_list("start").alias("starts"))


def compared_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``first`` and ``last`` of the runs of repeated starts, found by comparing suffixes under a difference cover."""
    short = length - PERIOD + 1

    def rows(ids: pa.Array, text: np.ndarray, starts: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(names), ids.take(pa.array(text)), pa.array(starts, pa.int32())], names=["name", "id", "start"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, edges in flat_slices(batch.column(1)):
                at, text = whole_starts(edges, short)
                chosen = np.isin((at - edges[text]) % PERIOD, COVER)
                at, text = at[chosen], text[chosen]
                yield rows(batch.column(0), row + text, at - edges[text], Names(data).of(at, short))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, edges in flat_slices(batch.column(1)):
                near = batch.column(2)[row:row + len(edges) - 1]
                tuples = near.flatten().to_numpy() + np.repeat(edges[:-1], near.value_lengths().to_numpy())
                # A string can start up to a period before a tuple that it holds.
                edge = np.zeros(len(data) + 2, np.int64)
                np.add.at(edge, np.maximum(tuples - PERIOD + 1, 0), 1)
                np.add.at(edge, tuples + 1, -1)
                at, text = whole_starts(edges, length)
                close = np.cumsum(edge)[at] > 0
                at, text = at[close], text[close]
                yield rows(batch.column(0), row + text, at - edges[text], Names(data).of(at, length))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            starts = batch.column(1).flatten().to_numpy().astype(np.int64)
            starts = starts[np.lexsort((starts, text))]
            apart = np.flatnonzero((np.diff(starts) != 1) | (np.diff(text) != 0))
            first, last = np.r_[0, apart + 1], np.r_[apart, len(starts) - 1]
            yield pa.record_batch([batch.column(0).take(pa.array(text[first])), pa.array(starts[first]), pa.array(starts[last])],
                                  names=["id", "first", "last"])

    schema = "name long, id long, start int"
    near = repeated(texts.mapInArrow(sample, schema))
    around = texts.join(near, "id").select("id", "data", "starts")
    return repeated(around.mapInArrow(rest, schema)).mapInArrow(runs, "id long, first long, last long")


def repeated_starts(texts: DataFrame, length: int, grams: tuple[int, ...], path: str) -> DataFrame:
    """``id``, ``first`` and ``last`` of ranges in which strings of ``length`` bytes start that start elsewhere too.

    ``texts`` has ``id`` and ``data``. It is cut into stretches by grams of the
    first size; what these leave open is cut by the next, and at last compared
    suffix by suffix.
    """
    if not grams:
        return compared_suffixes(texts, length)
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, edges in flat_slices(batch.column(1)):
                text, *found = stretches(data, edges, length, grams[0])
                yield pa.record_batch([batch.column(0).take(pa.array(row + text)), *map(pa.array, found)],
                                      names=["id", "first", "last", "name", "content", "looped"])

    found = stored(texts.mapInArrow(cut, f"id {kind}, first long, last long, name long, content long, looped boolean"), f"{path}/stretches")
    # A name that occurs once, and in a stretch that does not loop, is no repeat.
    names = found.groupBy("name").agg(F.count("*").alias("n"), (F.bool_or("looped") | (F.min("content") != F.max("content"))).alias("mixed"))
    # Only stretches that share a name with different ones are compared further.
    compared = (F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("name", "content"))
    near = stored(found.join(names.where("n > 1 or mixed").select("name", "mixed"), "name").select("id", "first", "last", "mixed", *compared),
                  f"{path}/candidates")
    contents = stored(near.where("mixed").groupBy("name", "content").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("place")),
                      f"{path}/contents")
    copied = near.where("mixed").join(contents.where("n > 1"), ["name", "content"], "left_semi")
    whole = near.where("not mixed").unionByName(copied).select("id", "first", "last")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                owner, firsts, parts = [], [], []
                for row in range(a, b):
                    data, ranges = batch.column(1)[row].as_py(), batch.column(2)[row].values
                    first, last = (np.sort(ranges.field(i).to_numpy()) for i in (0, 1))
                    # Stretches that follow each other in a text stay together.
                    apart = np.flatnonzero(first[1:] > last[:-1] + 1)
                    first, last = first[np.r_[0, apart + 1]], last[np.r_[apart, len(last) - 1]]
                    owner += [row] * len(first)
                    firsts += first.tolist()
                    parts += [data[i:j + length] for i, j in zip(first, last, strict=True)]
                yield pa.record_batch([batch.column(0).take(pa.array(owner)), pa.array(firsts, pa.int64()), pa.array(parts, pa.binary())],
                                      names=["text", "at", "data"])

    # One copy of each content goes on.
    taken = texts.join(by_text(contents.select("place.*")), "id").select("id", "data", "ranges").mapInArrow(take, f"text {kind}, at long, data binary")
    pieces = stored(taken.withColumn("id", F.monotonically_increasing_id()), f"{path}/pieces")
    inner = repeated_starts(pieces.select("id", "data"), length, grams[1:], f"{path}/finer")
    return whole.unionByName(inner.join(pieces.select("id", "text", "at"), "id").select(
        F.col("text").alias("id"), (F.col("first") + F.col("at")).alias("first"), (F.col("last") + F.col("at")).alias("last")))


def by_text(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    Texts are taken as UTF-8. A byte goes if it lies in a string of ``length``
    bytes that starts anywhere else too, in the same document or another;
    strings are judged on the input, so no copy stays. A null text is empty.
    Rows are told apart by key and text; rows that repeat both are copies of
    each other like any others.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    spark = docs.sparkSession
    ship_package(spark)
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(data).alias("hash")).alias("id"), data.alias("data"))
    ranges = by_text(repeated_starts(rows, length, (length // 4, length * 3 // 4), new_work_dir(spark, "repeats")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                found = [without(*row) for row in zip(batch.column(1)[a:b].to_pylist(), batch.column(2)[a:b], strict=True)]
                *counts, kept = zip(*found, strict=True)
                yield pa.record_batch([batch.column(0)[a:b], *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())],
                                      names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    def without(data: bytes, ranges: pa.ListScalar) -> tuple[int, int, int, bytes]:
        if not ranges.is_valid:
            return len(data), 0, 0, data
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, ranges.values.field(0).to_numpy(), 1)
        np.add.at(edge, ranges.values.field(1).to_numpy() + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        return len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()

    kind = docs.schema[key].dataType.simpleString()
    return rows.join(ranges, "id", "left").select("id.key", "data", "ranges").mapInArrow(
        cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
