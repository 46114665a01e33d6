"""Pack token streams into training windows of a fixed length, in document order.

Windows are cut where a document or a sentence ends. Which of those places to
use is found by dynamic programming over all of them: the cost of a window is
its padding plus a penalty for a cut inside a document, and the cheapest
predecessor within reach comes from a monotone queue, so each place costs
constant time.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.bpe import BpeCodec, ragged
from fleetlens.llm.tokens import Encoded, map_encoded

SENTENCE_PENALTY = 2  # in tokens of padding
INNER_PENALTY = 64
INNER_STEP = 128  # a sentence longer than this can also be cut at every so many tokens


def window_cuts(places: np.ndarray, penalties: np.ndarray, window: int, more: bool = False) -> np.ndarray:
    """The cheapest cuts of a stream that starts at 0.

    ``places`` rise, are at most ``window`` apart (the first from 0 too), and
    the last one, where the stream ends, is always a cut. With ``more`` the
    stream goes on: what follows the last cut, at most a window,
    is left to be packed with the rest at no cost yet. Ties go to the earlier
    predecessor.
    """
    value = [0]  # cost up to a cut plus its place: what the next window starts from
    at = [0, *places.tolist()]
    before = [0]
    queue = deque([0])
    for i, penalty in enumerate(penalties.tolist(), 1):
        here = at[i]
        while at[queue[0]] < here - window:
            queue.popleft()
        best = queue[0]
        total = value[best] + window + penalty
        value.append(total)
        before.append(best)
        while queue and value[queue[-1]] > total:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(at) - 1
    if more:
        first = bisect_left(at, at[-1] - window)
        i = min(range(first, len(at)), key=lambda j: value[j] - at[j])
    while i:
        cuts.append(at[i])
        i = before[i]
    return np.array(cuts[::-1], np.int64)


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window may end, ascending, and the penalty of each."""
    places = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(np.r_[0, places])
    extra = (gaps - 1) // INNER_STEP
    inner = (places - gaps).repeat(extra) + INNER_STEP * (1 + ragged(np.zeros(len(gaps), np.int64), extra))
    everything = np.union1d(places, inner)
    penalty = np.full(len(everything), INNER_PENALTY)
    penalty[np.searchsorted(everything, sentence_ends)] = SENTENCE_PENALTY
    penalty[np.searchsorted(everything, doc_ends)] = 0
    return everything, penalty


def pack_documents(docs: DataFrame, spec: str, window: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into windows of at most ``window`` ids.

    One row per piece, the part of a document that lies in one window:
    ``start`` (the document's ids before it), ``length``, ``ids`` , ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` (where it starts in the
    window). Every id lies in exactly one piece. A null or empty text gives the
    end id alone; documents with equal or null keys are packed each for itself.

    Each partition is packed in its own order, so no rows are moved; only a
    partition's last window is left short. Sequence ids are unique and rise
    within a partition. A task holds a few million ids at a time: cuts are
    settled for one slice of the stream, and what is left goes on into the next.
    """
    return _pack(docs, spec, window, end_id, key, text, digest=False)


def packing_digests(docs: DataFrame, spec: str, window: int = 1024, end_id: int = 0,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``pack_documents`` with ``ids_crc32``, the CRC-32 of a piece's ids as
    little-endian unsigned 32-bit integers, in place of the ids."""
    return _pack(docs, spec, window, end_id, key, text, digest=True)


def _pack(docs: DataFrame, spec: str, window: int, end_id: int, key: str, text: str, digest: bool) -> DataFrame:
    if window < INNER_STEP:
        raise ValueError(f"window must be at least {INNER_STEP}")
    long = T.LongType()
    last = T.StructField("ids_crc32", long, False) if digest else T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)
    schema = T.StructType([docs.schema[key], T.StructField("start", long, False), T.StructField("length", long, False),
                           last, T.StructField("doc_tokens", long, False), T.StructField("sequence_id", long, False),
                           T.StructField("offset", long, False)])

    def use(codec: BpeCodec, parts: Iterator[Encoded]) -> Iterator[pa.RecordBatch]:
        ends_sentence = np.array([t.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n") for t in codec.token_bytes])
        sequence = TaskContext.get().partitionId() << 33
        # What is left of the slice before: its ids, and per document key, start, length and total.
        rest = None
        for keys, ids, counts in parts:
            stream = np.insert(ids, np.cumsum(counts), end_id)
            runs = np.stack([np.zeros(len(counts), np.int64), counts + 1, counts + 1])
            if rest is not None:
                keys = pa.concat_arrays([rest[0], keys])
                stream, runs = np.r_[rest[1], stream], np.c_[rest[2], runs]
            rows, n, rest = settle(keys, stream, runs, ends_sentence, sequence, False)
            sequence += n
            if rows is not None:
                yield rows
        if rest is not None:
            yield settle(*rest, ends_sentence, sequence, True)[0]

    def settle(keys: pa.Array, stream: np.ndarray, runs: np.ndarray, ends_sentence: np.ndarray, sequence: int, final: bool):
        doc_ends = np.cumsum(runs[1])
        places, penalties = cut_places(doc_ends, np.flatnonzero(ends_sentence[stream]) + 1)
        cuts = window_cuts(places, penalties, window, more=not final)
        upto = int(cuts[-1]) if len(cuts) else 0
        rest = None
        if upto < len(stream):
            first = int(np.searchsorted(doc_ends, upto, "right"))
            left = runs[:, first:].copy()
            used = left[1, 0] - (doc_ends[first] - upto)
            left[0, 0] += used
            left[1, 0] -= used
            rest = keys[first:], stream[upto:], left
        if not upto:
            return None, 0, rest
        ends = np.union1d(doc_ends[doc_ends < upto], cuts)
        begins = np.r_[0, ends[:-1]]
        doc = np.searchsorted(doc_ends, begins, "right")
        number = np.searchsorted(cuts, begins, "right")
        pieces = [stream[a:b] for a, b in zip(begins, ends, strict=True)] if digest else None
        held = (pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces], pa.int64()) if digest else
                pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(stream[:upto].astype(np.int32))))
        return pa.record_batch(
            [keys.take(pa.array(doc)), pa.array(runs[0][doc] + begins - (doc_ends - runs[1])[doc]), pa.array(ends - begins),
             held, pa.array(runs[2][doc]), pa.array(sequence + number), pa.array(begins - np.r_[0, cuts][number])],
            names=schema.names), len(cuts), rest

    return map_encoded(docs, spec, use, schema, key, text)
