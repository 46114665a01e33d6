"""Words and lines of many texts in flat arrays.

A word is a run of characters other than the ASCII white space (space, and
tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.bpe import text_slices

SLICE_BYTES = 8 << 20
SPACE = r"[\t-\r ]"
NOT_SPACE = r"[^\t-\r ]"


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes of text; nulls in column ``text`` become empty."""
    for batch in batches:
        filled = pc.fill_null(batch.column(text), "")
        batch = batch.set_column(text, batch.schema.names[text], filled.cast(pa.large_string()))
        for a, b in text_slices(batch.column(text), size):
            yield batch[a:b]


def split_parts(texts: pa.Array, lines: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all words (or lines) in text order, the distinct ones, and how many each text has."""
    lists = pc.split_pattern(texts, "\n") if lines else pc.ascii_split_whitespace(texts)
    flat, count = lists.flatten(), np.diff(lists.offsets.to_numpy())
    if not lines:  # white space at either end leaves an empty part
        full = pc.not_equal(flat, "")
        owner = np.repeat(np.arange(len(texts)), count)[full.to_numpy(zero_copy_only=False)]
        flat, count = flat.filter(full), np.bincount(owner, minlength=len(texts))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, count


def sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, which has ``count`` of them."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(count)
    return total[ends] - total[ends - count]
