"""Remove passages of whole lines that an earlier document, or an earlier place in the same one, already has.

A passage starts at a line and runs down until it has enough words, or ends at
one and runs up. Of the lines in each passage the one with the smallest hash is
its fingerprint, so equal passages always have equal fingerprints and neighbours
mostly share theirs. Places that have their fingerprint in common are joined.
From each one the match is extended up and down, through all passages around it
that an earlier place has too.

A common line can be the fingerprint of very many places. They are not compared
in pairs: the passages around each are looked up by a hash of their whole
content, whose earliest place is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import SPACE, slices
from fleetlens.session import new_work_dir, ship_package

MIN_WORDS = 50
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FREQUENT = 1_000  # a fingerprint is frequent if more than one place in so many has it, so there are fewer of them than this


def line_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of words of every line, and how many lines each text has.

    White space at either end of a line does not count.
    """
    lists = pc.split_pattern(texts, "\n")
    coded = pc.ascii_trim_whitespace(lists.flatten()).dictionary_encode()
    lines = coded.dictionary
    words = pc.add(pc.count_substring_regex(lines, f"{SPACE}+"), pc.cast(pc.not_equal(lines, ""), pa.int32()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines.to_pylist()), np.uint64, len(lines))
    code = coded.indices.to_numpy()
    return hashes[code], words.to_numpy(zero_copy_only=False).astype(np.int64)[code], np.diff(lists.offsets.to_numpy())


def window_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of the values from ``first`` to ``last``, for many such windows.

    Each window is covered by two of the same length, a power of two; lengths are taken in turn.
    """
    out, size = np.empty(len(first), values.dtype), last - first + 1
    step, least = 1, values  # of ``step`` values from each place on
    while True:
        own = np.flatnonzero((size >= step) & (size < 2 * step))
        out[own] = np.minimum(least[first[own]], least[last[own] - step + 1])
        if 2 * step > size.max():
            return out
        least = np.minimum(least[:-step], least[step:])
        step *= 2


def passages(hashes: np.ndarray, words: np.ndarray, count: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First line, last line, content hash and place of the fingerprint of every passage; lines are numbered through all texts.

    Lines without words start no passage and are no part of its content. If the
    smallest hash occurs again in a passage, its last line counts.
    """
    text = np.repeat(np.arange(len(count)), count)[words > 0]
    line = np.flatnonzero(words > 0)
    hashes, total = hashes[line], np.r_[0, np.cumsum(words[line])]
    each = np.arange(len(line))
    # Among the lines with words: down from each, and up from each.
    first = np.r_[each, np.searchsorted(total, total[1:] - min_words, "right") - 1]
    last = np.r_[np.searchsorted(total, total[:-1] + min_words) - 1, each]
    inside = (first >= 0) & (last < len(line))
    first, last = first[inside], last[inside]
    own = text[first] == text[last]
    first, last = np.divmod(np.unique(first[own] * len(line) + last[own]), max(len(line), 1))
    if not len(first):
        return first, first, hashes[:0], first
    # A polynomial over the line hashes names each content; running sums give it without copying any lines.
    power, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(line), f % 2**64, np.uint64)], dtype=np.uint64) for f in (BASE, pow(BASE, -1, 2**64)))
    running = np.r_[np.uint64(0), np.cumsum(hashes * power[:-1], dtype=np.uint64)]
    content = (running[last + 1] - running[first]) * inverse[first]
    order = np.lexsort((-each, hashes))
    return line[first], line[last], content, line[order[window_minima(np.argsort(order), first, last)]]


def fingerprints(hashes: np.ndarray, words: np.ndarray, count: np.ndarray, min_words: int) -> tuple[np.ndarray, pa.ListArray]:
    """The lines that are fingerprints, each once, and their passages: lines above, lines below and content hash."""
    first, last, content, at = passages(hashes, words, count, min_words)
    order = np.argsort(at, kind="stable")
    first, last, content, at = first[order], last[order], content[order], at[order]
    begins = np.flatnonzero(np.diff(at, prepend=-1))
    around = pa.StructArray.from_arrays([*(pa.array(x.astype(np.int32)) for x in (at - first, last - at)), pa.array(content.view(np.int64))],
                                        names=["above", "below", "content"])
    return at[begins], pa.ListArray.from_arrays(pa.array(np.r_[begins, len(at)].astype(np.int32)), around)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that has lines to remove: its key, ``_text`` (hash of its text) and ``runs``, its
    sorted ranges of line numbers (first and last, from 0).

    A line is removed if it lies in a run of lines with ``min_words`` words or
    more that also starts earlier: in a document with a smaller key (nulls
    first), or further up in the same one.
    Rows with the same key and text count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            hashes, words, count = line_table(batch.column(2))
            at, around = fingerprints(hashes, words, count, min_words)
            starts = np.cumsum(count) - count
            doc = np.searchsorted(starts, at, "right") - 1
            own = batch.select([0, 1]).take(pa.array(doc))
            yield pa.record_batch([*own.columns, pa.array(at - starts[doc]), pa.array(hashes[at].view(np.int64)), around],
                                  names=["key", "_text", "at", "mark", "around"])

    found = (docs.select(F.col(key), F.xxhash64(text).alias("_text"), F.col(text).cast("string"))
             .mapInArrow(run, f"key {kind}, _text long, at long, mark long, around array<struct<above:int,below:int,content:bigint>>"))
    path = new_work_dir(spark, "fingerprints")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    # Most texts end here: their fingerprints occur at one place only.
    shared = found.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    # Places of a frequent fingerprint stay where they are instead of meeting in one task.
    frequent = F.broadcast(shared.where(F.col("n") > found.count() / FREQUENT).select("mark"))
    others = found.join(frequent, "mark", "left_anti").join(shared.select("mark"), "mark", "left_semi")
    joined = found.join(frequent, "mark", "left_semi").unionByName(others).select("key", "_text", "at", F.inline("around"))
    start = F.struct("key", "_text", (F.col("at") - F.col("above")).alias("first"))
    earliest = joined.groupBy("content").agg(F.min(start).alias("_earliest"), F.count("*").alias("_n")).where("_n > 1")
    later = joined.join(earliest, "content").where(start != F.col("_earliest"))
    # All passages around a place contain it, so what they cover is one run.
    extended = later.groupBy("key", "_text", "at").agg(F.max("above").alias("above"), F.max("below").alias("below"))
    ends = F.struct((F.col("at") - F.col("above")).alias("first"), (F.col("at") + F.col("below")).alias("last"))
    return extended.groupBy("key", "_text").agg(F.array_sort(F.collect_list(ends)).alias("runs")).withColumnRenamed("key", key)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated passages of ``min_words`` words or more, and with ``n_lines`` and ``n_removed``.

    The first place keeps its lines (see ``repeated_passages``). No row is
    dropped: a text that is repeated as a whole becomes empty, a null one
    stays null. Columns of these two names are replaced; all others are kept.
    """
    runs = repeated_passages(docs, min_words, key, text).select(F.col(key).alias("_key"), F.col("_text").alias("_hash"), F.col("runs").alias("_runs"))
    own = lambda c: F.col("_doc")[c]  # no helper column can meet one of the documents' own
    joined = docs.select(F.struct("*").alias("_doc")).join(runs, own(key).eqNullSafe(F.col("_key")) & (F.xxhash64(own(text)) == F.col("_hash")), "left")
    # Matches overlap, so a line's place among the merged ranges follows from one sweep over them.
    merged = F.aggregate(
        "_runs", F.array().cast("array<struct<first:bigint,last:bigint>>"),
        lambda done, r: F.when((F.size(done) > 0) & (r["first"] <= F.element_at(done, -1)["last"] + 1),
                               F.concat(F.slice(done, 1, F.size(done) - 1),
                                        F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                                                         F.greatest(F.element_at(done, -1)["last"], r["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(r))))
    lines = F.split(own(text), "\n", -1)
    ranges = F.col("_merged")
    n = F.size(ranges)
    # What is kept lies before the first range, between two, and after the last.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), n), lambda i: F.slice(
        F.col("_lines"),
        (F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["last"] + 1) + 1).cast("int"),
        (F.when(i == n, F.size("_lines")).otherwise(F.get(ranges, i)["first"])
         - F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["last"] + 1)).cast("int"))))
    hit = F.col("_runs").isNotNull()
    removed = F.aggregate("_merged", F.lit(0).cast("long"), lambda s, r: s + r["last"] - r["first"] + 1)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return (joined.withColumn("_merged", F.when(hit, merged)).withColumn("_lines", F.when(hit, lines))
            .select(*(F.when(hit, F.array_join(kept, "\n")).otherwise(own(c)).alias(c) if c == text else own(c).alias(c) for c in names),
                    F.coalesce(F.length(own(text)) - F.length(F.replace(own(text), F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed")))
