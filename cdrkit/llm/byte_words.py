"""Splitting many UTF-8 texts into words at once, with one look-up per byte."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Memory of a task: texts are worked on for about so many bytes at a time.
TEXT_BYTES = 16_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(*parts: str | range) -> np.ndarray:
    """A table that is true for the given ASCII characters and byte ranges."""
    table = np.zeros(256, bool)
    for part in parts:
        table[list(part.encode() if isinstance(part, str) else part)] = True
    return table


#: All ASCII characters but digits and letters.
NOT_PLAIN = byte_set(range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80))


def slices(batches: Iterator[pa.RecordBatch], size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of all texts one after another; null is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return every, offsets - offsets[0]


def cut_words(texts: pa.Array, between: np.ndarray, stops: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, rows, pieces): the words of all texts with A-Z lower-cased, the text of each, and its piece.

    Words lie between the bytes of the table ``between``. A new piece begins with
    each text, and after each byte of ``stops``, which are in ``between`` too.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    rows = np.searchsorted(offsets, starts, "right") - 1
    kept = np.r_[0, np.cumsum(inside)]
    ends = np.r_[kept[starts], kept[-1]].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    pieces = rows if stops is None else rows + np.cumsum(stops[data])[starts]
    return words, rows, pieces
