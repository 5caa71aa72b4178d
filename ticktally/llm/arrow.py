"""Small helpers for numpy work on Arrow string columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of slices holding about ``size`` bytes of text, nulls as empty texts.

    Working arrays take several bytes per character, so tasks go through a batch in such slices.
    A text longer than ``size`` is a slice of its own.
    """
    texts = pc.fill_null(texts, "")
    offsets = string_buffers(texts)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def batch_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices holding about ``size`` bytes of a text or binary column."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(row, end - row)
        row = end


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts back to back, and where each text starts (one entry more than rows)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    width = np.int64 if large else np.int32
    offsets = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * width().itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, back to back."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Where each range starts when ranges of these sizes lie back to back; one entry more."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
