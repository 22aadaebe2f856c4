"""Shared helpers: text columns as flat byte arrays or in blocks, and which documents are
held out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array, and each text's offsets in it.

    Text i is ``data[offsets[i]:offsets[i + 1]]``; a null text is empty.
    """
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if len(filled) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, block_bytes: int = 1 << 19) -> Iterator[list[str]]:
    """The texts of a column in order, in lists of about ``block_bytes`` bytes; a null text
    is empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block_bytes)))
        yield [t or "" for t in texts.slice(at, stop - at).to_pylist()]
        at = stop


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
