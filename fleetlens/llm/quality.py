"""Quality rules for documents: counts of repetition and symbols, and distance from ordinary language.

Reference histograms of character classes and of common words are gathered per
language over all documents. A document is compared with every language that has
enough of them, and judged by the nearest, using the Jensen-Shannon distance. So
its label does not matter for its own verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import NOT_SPACE, slices, split_parts, sums
from fleetlens.session import new_work_dir, ship_package

CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "other")
DOCUMENTS = "documents"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
TASK_GROUPS = 64  # that tasks are divided into to find common words


@dataclass(frozen=True)
class QualityLimits:
    """What a document must meet to be kept."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.32
    max_word_distance: float = 0.8
    judged_chars: int = 200  # shorter texts are not compared by character classes
    judged_words: int = 100  # nor those with fewer words by common words
    common_words: int = 64
    min_documents: int = 10  # a language with fewer is no reference, as these would be compared with themselves


def byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte; one past the last class for bytes that continue a character."""
    kind = np.full(256, CLASSES.index("mark"))
    kind[list(SYMBOLS)] = CLASSES.index("symbol")
    kind[ord("a"):ord("z") + 1] = CLASSES.index("lower")
    kind[ord("A"):ord("Z") + 1] = CLASSES.index("upper")
    kind[ord("0"):ord("9") + 1] = CLASSES.index("digit")
    kind[[32, *range(9, 14)]] = CLASSES.index("space")
    kind[128:192] = len(CLASSES)
    kind[192:] = CLASSES.index("other")
    return kind.astype(np.uint8)


def class_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class (columns) in each text (rows)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    kinds = byte_classes()[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint8)
    return np.stack([sums(kinds == k, np.diff(offsets)) for k in range(len(CLASSES))], axis=1)


def symbol_counts(texts: pa.Array) -> np.ndarray:
    return pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False)


def repeated_words(codes: np.ndarray, count: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a run of ``window`` words found twice or more in it."""
    n = len(codes) - window + 1
    if n < 1:
        return np.zeros(len(count), np.int64)
    text = np.repeat(np.arange(len(count)), count)
    # A 64-bit polynomial over random values of the words names each run within its text.
    value = np.random.default_rng(1).integers(1, 2**63, int(codes.max()) + 1, np.uint64)[codes]
    name = text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    factor = 1
    for k in range(window):
        name += value[k:k + n] * np.uint64(factor)
        factor = factor * 0x2545F4914F6CDD1D % 2**64
    start = np.flatnonzero(text[:n] == text[window - 1:])
    order = start[np.argsort(name[start], kind="stable")]
    same = name[order][1:] == name[order][:-1]
    again = order[np.r_[same, False] | np.r_[False, same]]
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[again] += 1
    edge[again + window] -= 1
    return sums(np.cumsum(edge)[:-1] > 0, count)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    codes, lines, count = split_parts(texts, lines=True)
    text = np.repeat(np.arange(len(count)), count)
    full = pc.match_substring_regex(lines, NOT_SPACE).to_numpy(zero_copy_only=False)[codes]
    key = np.sort(text[full] * (len(lines) + 1) + codes[full])
    again = key[1:][key[1:] == key[:-1]] // (len(lines) + 1)
    return np.bincount(again, minlength=len(texts))


def distance(own: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row's counts from a reference distribution; 1 for a row without counts."""
    total = own.sum(axis=1, keepdims=True)
    p = own / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(reference > 0, reference * np.log2(reference / middle), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1)), 1.0)


Reference = tuple[np.ndarray, dict[str, int]]  # characters of each class, and how often each common word occurs


def language_of(lang: str) -> Column:
    """The two or three letters of a language code, without script or region; empty for all other labels.

    So there are no more than 18,253 languages, whatever the labels.
    """
    return F.coalesce(F.lower(F.regexp_extract(F.col(lang).cast("string"), "^([A-Za-z]{2,3})(?:[-_].*)?$", 1)), F.lit(""))


def language_references(docs: DataFrame, limits: QualityLimits, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``word`` and ``n``: how often each language has each of its common words, and characters of each class.

    Every document counts. Tasks add up their own texts first. A name that
    starts with a space is no word: it stands for a character class, or for the
    language's documents with words.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1)
            codes, words, n = split_parts(texts)
            tongue = batch.column(0).dictionary_encode()
            own = tongue.indices.to_numpy()
            classes = class_counts(texts)
            key, seen = np.unique(np.repeat(own, n) * len(words) + codes, return_counts=True)
            names = tongue.dictionary
            yield pa.record_batch([names.take(pa.array(key // max(len(words), 1))), words.take(pa.array(key % max(len(words), 1))).cast(pa.string()),
                                   pa.array(seen, pa.int64())], names=["lang", "word", "n"])
            classes = np.c_[classes, n > 0]
            by = [(i, k) for i in range(len(names)) for k in range(len(CLASSES) + 1)]
            yield pa.record_batch([names.take(pa.array([i for i, _ in by], pa.int64())), pa.array([f" {(*CLASSES, DOCUMENTS)[k]}" for _, k in by], pa.string()),
                                   pa.array([int(classes[own == i, k].sum()) for i, k in by], pa.int64())], names=["lang", "word", "n"])

    counted = (docs.select(language_of(lang).alias("lang"), F.col(text).cast("string"))
               .mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    is_class = F.col("word").startswith(" ")
    # Each task's own best words meet in groups of tasks first, so few of a language's words ever reach one task.
    words = counted.where(~is_class).withColumn("group", F.spark_partition_id() % TASK_GROUPS)
    for by in (["lang", "group"], ["lang"]):
        best = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("n"), "word"))
        words = words.withColumn("place", best).where(F.col("place") <= limits.common_words)
    words = words.drop("place", "group")
    path = new_work_dir(docs.sparkSession, "languages")
    words.unionByName(counted.where(is_class)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def as_reference(counts: dict[str, int]) -> Reference:
    return (np.array([counts.get(f" {c}", 0) for c in CLASSES], float),
            {word: n for word, n in sorted(counts.items()) if not word.startswith(" ")})


def references(docs: DataFrame, limits: QualityLimits, text: str, lang: str) -> list[Reference]:
    """The references of all languages with enough documents: some 70 numbers for each language code."""
    counts = language_references(docs, limits, text, lang)
    enough = counts.where((F.col("word") == f" {DOCUMENTS}") & (F.col("n") >= limits.min_documents)).select("lang")
    rows: dict[str, dict[str, int]] = {}
    for r in counts.join(enough, "lang", "left_semi").collect():
        rows.setdefault(r.lang, {})[r.word] = r.n
    return [as_reference(own) for _, own in sorted(rows.items())]


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def nearest(codes: np.ndarray, words: pa.Array, n: np.ndarray, classes: np.ndarray, known: list[Reference]) -> np.ndarray:
    """Smallest distance of each text from the references, by character classes and by common words."""
    by_class, by_word = np.ones((2, len(n)))
    union = sorted({word for _, common in known for word in common})
    at = {word: i for i, word in enumerate(union)}
    # How often each text has each word that is common in some language.
    place = pc.index_in(words, pa.array(union, words.type)).fill_null(-1).to_numpy(zero_copy_only=False)[codes]
    hit = place >= 0
    pairs, seen = np.unique(np.repeat(np.arange(len(n)), n)[hit] * max(len(union), 1) + place[hit], return_counts=True)
    text, word = np.divmod(pairs, max(len(union), 1))
    for reference, common in known:
        by_class = np.minimum(by_class, distance(classes, reference / reference.sum()))
        # Among the common words only: how common they are together differs between kinds of text.
        weight = np.array(list(common.values()), float)
        column = np.full(len(union), -1)
        column[[at[w] for w in common]] = np.arange(len(common))
        own = column[word] >= 0
        counts = np.bincount(text[own] * len(common) + column[word[own]], seen[own], len(n) * len(common)).reshape(len(n), len(common))
        by_word = np.minimum(by_word, distance(counts, weight / weight.sum()))
    return np.stack([by_class, by_word])


def verdicts(texts: pa.Array, known: list[Reference], limits: QualityLimits) -> dict[str, np.ndarray]:
    """Counts, distances from the nearest language and verdicts of many texts."""
    codes, words, n = split_parts(texts)
    classes = class_counts(texts)
    repeat = repeated_words(codes, n)
    by_class, by_word = nearest(codes, words, n, classes, known) if known else np.zeros((2, len(texts)))
    failed = (n < limits.min_words) | (100 * repeat > limits.max_repeat_percent * n)
    strange = ((classes.sum(axis=1) >= limits.judged_chars) & (by_class > limits.max_class_distance)
               | (n >= limits.judged_words) & (by_word > limits.max_word_distance))
    word_chars = classes.sum(axis=1) - classes[:, CLASSES.index("space")]
    return dict(zip(COUNTS, (n, word_chars, symbol_counts(texts), repeated_lines(texts), repeat), strict=True)) | {
        "base_failed": failed, "kept": ~failed & ~strange, "class_distance": by_class, "word_distance": by_word}


def quality_rules(docs: DataFrame, limits: QualityLimits = QualityLimits(), key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """One row per document with its counts, its distances from the nearest language and the verdict ``kept``.

    ``base_failed`` is set for texts with too few words or too many words in
    runs that repeat. A null text has no words and fails; a null key stays
    null; equal rows are judged alike. Where no language has enough documents,
    the counts alone decide; otherwise a text in a language with too few is
    judged by the others. Documents without a language code count as one
    language. Other columns of ``docs`` are not read.
    """
    known = references(docs, limits, text, lang)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = verdicts(batch.column(1), known, limits)
            columns = [pa.array(v, pa.int64()) if k in COUNTS else pa.array(v) for k, v in found.items()]
            yield pa.record_batch([batch.column(0), *columns], names=[key, *found])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, class_distance double, word_distance double"
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs``, as they are, whose text ``quality_rules`` keeps."""
    at, known = docs.columns.index(text), references(docs, limits, text, lang)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [verdicts(s.column(0), known, limits)["kept"] for s in slices(iter([batch.select([at])]), 0)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)
