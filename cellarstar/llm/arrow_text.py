"""Vectorised text helpers for functions that run on Arrow batches.

The helpers look at the UTF-8 bytes of a whole slice of documents at once, so a
task handles text at numpy speed and never holds more than a slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Words are separated by the ASCII white space characters 0x20 and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_rng.integers(1, 2**62)) * 8 + 5
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def return_memory() -> None:
    """Hand freed memory back to the system.

    Python workers outlive their tasks, and what they keep adds up over the stages of a job.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``max_bytes`` per slice (one row at least).

    Null texts become empty texts.  Helpers that look at every byte need up to 70 times the
    size of a slice, so a text of 50 MB takes a worker some 3 GB.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, pa.field(column, text.type), text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
        row, done = 0, 0
        while row < batch.num_rows:
            stop = min(max(int(np.searchsorted(ends, done + max_bytes, "right")), row + 1), row + max_rows)
            yield batch.slice(row, stop - row)
            row, done = stop, int(ends[stop - 1])
        del batch, text, ends
    return_memory()


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the offset of each text (one more than texts)."""
    wide = pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type)
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        first = offsets[:-1][np.diff(offsets) > 0]
        begins[first] = inside[first]
        last = offsets[1:][np.diff(offsets) > 0] - 1
        ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    global _powers, _inverse_powers
    if len(_powers) >= n:
        return _powers[:n], _inverse_powers[:n]
    factors = np.full(max(n, SLICE_BYTES + 1), _BASE & (2**64 - 1), np.uint64)
    factors[0] = 1
    up = np.multiply.accumulate(factors)
    factors[1:] = pow(_BASE, -1, 2**64)
    down = np.multiply.accumulate(factors)
    if n <= SLICE_BYTES + 1:  # a worker keeps no table for a text longer than a slice
        _powers, _inverse_powers = up, down
    return up[:n], down[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range; equal ranges hash equally wherever they stand."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    return range_hashes(_BYTE_VALUES[data], starts, ends) + (ends - starts).astype(np.uint64)


def gather_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every range, one after another."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(total)]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    steps = np.bincount(np.clip(starts, 0, n), minlength=n + 1) - np.bincount(np.clip(ends, 0, n), minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


class Words(NamedTuple):
    """Words of a slice of documents."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(word_hashes(data, starts, ends), text, first, starts, ends, data, offsets)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[offsets])
