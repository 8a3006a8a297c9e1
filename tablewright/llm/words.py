"""Words of whole text columns as flat arrays.

A word is a run of bytes other than the six ASCII blanks. Texts arrive as Arrow batches and
are handled as one byte array per batch, so hashing and counting words costs a few array
passes and no Python step per word. Texts are never cut: a batch is worked through in slices
of whole rows.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 18

BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Letters, digits and all non-ASCII bytes.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, 2 * SEGMENT_BYTES)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64), 2 * SEGMENT_BYTES)


# Only the GNU C library has it; others return freed memory by themselves.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def return_memory() -> None:
    """Give freed memory back to the system; a Python worker would keep it for all later tasks."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each slice holds about ``limit`` bytes of text."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
        return_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins (null reads as empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal non-zero ``kind[byte]``; no run crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = kind[data]
    cut = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
    cut[offsets] = True
    inside = kinds != 0
    return np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends."""
    return runs(data, offsets, (~BLANK).astype(np.uint8))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold_case`` reads A-Z as a-z.

    The polynomial hash of a span is the difference of two running sums, shifted back to
    position zero by an inverse power, so equal words hash alike wherever they stand. Spans
    must be in order and must not overlap.
    """
    codes, out = _CODES[fold_case], np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SEGMENT_BYTES, side="right")))
        first, last = starts[a], ends[b - 1]
        powers, inverse = _POWERS, _INVERSE
        if last - first > len(powers):  # one word longer than a segment
            powers, inverse = _powers(_MULTIPLIER, int(last - first)), _INVERSE[:1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(codes[data[first:last]] * powers[: last - first], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - first] - sums[starts[a:b] - first]) * inverse[starts[a:b] - first]
        a = b
    return mix(out + (ends - starts).astype(np.uint64))


def owners(starts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row each span belongs to, and the number of spans of each row."""
    counts = np.diff(np.searchsorted(starts, offsets))
    return np.repeat(np.arange(len(counts)), counts), counts


def windows(hashes: np.ndarray, counts: np.ndarray, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` consecutive words within a row.

    Returns the position of each window's first word and its hash. With ``short``, a row of
    fewer words has one window of all its words.
    """
    ends = np.cumsum(counts)
    begins = ends - counts
    n = np.maximum(counts - width + 1, (counts > 0) * int(short))
    first = np.repeat(begins - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    widths = np.repeat(np.minimum(counts, width), n)
    out = mix(hashes[first] + widths.astype(np.uint64))
    cut = bool(len(widths)) and widths.min() < width
    for k in range(1, width):
        if not cut:
            out = mix(out * np.uint64(3) + hashes[first + k])
        else:
            at = np.flatnonzero(widths > k)
            out[at] = mix(out[at] * np.uint64(3) + hashes[first[at] + k])
    return first, out
