"""Words of many texts at once: where they lie, and a 64-bit hash of each.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Other white space, such as the no-break space, belongs to words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ticktally.llm.arrow import offsets_of, string_buffers

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_LETTER = np.array([x >= 0x80 or chr(x).isalpha() for x in range(256)])
_BASE = 0x9E3779B97F4A7C15
_WORD_BITS = (1 << 64) - 1


@dataclass
class Words:
    """Words of a column of texts; ``rows`` holds where the words of each text start."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def find_words(texts: pa.Array, lower: bool = False, letters_only: bool = False) -> Words:
    """Words of texts without nulls.

    ``lower`` first turns A-Z into a-z; ``letters_only`` also ends words at ASCII digits and marks.
    """
    data, offsets = string_buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data] if letters_only else ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hashes(data, inside[1:-1], starts))


def _hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word over 64-bit integers, then mixed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(max(1 << 20, 1 << int(len(data)).bit_length()))
    terms = powers[: len(data)] * (data + inside.astype(np.uint64))
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, starts) * inverses[starts])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (_BASE, inverse & _WORD_BITS))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` values in a row, put together from runs of doubling length."""
    out, done, power, size = None, 0, hashes, 1
    number = max(len(hashes) - length + 1, 0)
    while True:
        if length & size:
            part = power[done : done + number]
            out = part if out is None else mix(out * np.uint64(_BASE) + part)
            done += size
        if 2 * size > length:
            return out
        power = mix(power[:-size] * np.uint64(_BASE) + power[size:])
        size *= 2


def sequence_hashes(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, and where each text's runs start."""
    counts = np.maximum(np.diff(rows) - length + 1, 0)
    if len(hashes) < length:
        return np.zeros(0, np.uint64), offsets_of(counts)
    out = run_hashes(hashes, length)
    end = np.repeat(rows[1:], np.diff(rows))[: len(out)]
    return out[np.arange(len(out)) + length <= end], offsets_of(counts)
