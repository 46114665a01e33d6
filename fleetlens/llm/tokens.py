"""Token ids of whole documents, and the texts that ids stand for."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bpe import BpeCodec, text_slices
from fleetlens.session import ship_package

SLICE_BYTES = 16 << 20  # text encoded at once in a task


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


Encoded = tuple[pa.Array, np.ndarray, np.ndarray]  # document keys, ids of all documents, count of each


def map_encoded(docs: DataFrame, spec: str, use: Callable[[BpeCodec, Iterator[Encoded]], Iterator[pa.RecordBatch]],
                schema: T.StructType, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each partition's documents in order and hand the ids to ``use`` in the same task.

    A null text is an empty one. Texts are never cut; a task holds the ids of
    about ``SLICE_BYTES`` of text, or of one longer text, at a time. Only the
    two named columns are read.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(spec)

        def encoded() -> Iterator[Encoded]:
            for batch in batches:
                keys, texts = batch.column(0), batch.column(1)
                for a, b in text_slices(texts, SLICE_BYTES):
                    yield keys[a:b], *codec.encode(texts[a:b])

        yield from use(codec, encoded())

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``ids``, the token ids of its whole text (empty for a null or empty one)."""
    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])

    def use(codec: BpeCodec, parts: Iterator[Encoded]) -> Iterator[pa.RecordBatch]:
        for keys, ids, counts in parts:
            yield pa.record_batch([keys, id_lists(ids, counts)], names=[key, "ids"])

    return map_encoded(docs, spec, use, schema, key, text)


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))


def encoding_digests(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of tokens, the SHA-256 of its ids as
    little-endian unsigned 32-bit integers, and that of the text they decode to."""
    schema = T.StructType([docs.schema[key], T.StructField("n_tokens", T.LongType(), False),
                           T.StructField("ids_sha256", T.StringType(), False),
                           T.StructField("decoded_sha256", T.StringType(), False)])

    def use(codec: BpeCodec, parts: Iterator[Encoded]) -> Iterator[pa.RecordBatch]:
        for keys, ids, counts in parts:
            own = [ids[e - n:e] for e, n in zip(np.cumsum(counts), counts, strict=True)]
            yield pa.record_batch(
                [keys, pa.array(counts, pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                 pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in own], pa.string())],
                names=schema.names)

    return map_encoded(docs, spec, use, schema, key, text)
