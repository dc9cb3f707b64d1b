"""Vectorised text primitives on Arrow string columns.

Batches are handled as one byte buffer plus document offsets, so words,
shingles and byte windows of thousands of texts are hashed in a few NumPy
passes.  Hashes are 64-bit polynomial hashes with fixed constants: every
executor and every run computes the same values.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
# Temporary arrays of a slice take some 50 times its bytes.
SLICE_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


# One 64-bit value per byte value; the base of the polynomial is odd, hence invertible.
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * U(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = -(-n // (1 << 20)) << 20
        step = np.full(size, base & (2**64 - 1), dtype=np.uint64)
        step[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(step)
    return have[:n]


def column_bytes(col: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if col.null_count:
        col = pc.fill_null(col, b"" if pa.types.is_binary(col.type) else "")
    col = col.cast(pa.large_binary())
    _, offsets, data = col.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64, count=len(col) + 1, offset=8 * col.offset) \
        if len(col) else np.zeros(1, np.int64)
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buf[offs[0]:offs[-1]], offs - offs[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each holds at most ``limit`` text bytes, or a single row.

    Finished batches give their memory back, as a worker process shares its
    executor's memory with others and outlives the task.
    """
    for batch in batches:
        release_memory()
        buf, offs = column_bytes(batch.column(column))
        row, n = 0, batch.num_rows
        while row < n:
            end = max(row + 1, int(np.searchsorted(offs, offs[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row), buf[offs[row]:offs[end]], offs[row:end + 1] - offs[row]
            row = end
        del batch, buf, offs
    release_memory()


# Where the C library can return freed memory to the system, it does so only on request.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def prefix_hash(buf: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[buf] * powers(BASE, len(buf)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal bytes give equal values anywhere."""
    inv = powers(BASE_INVERSE, len(prefix))
    return mix((prefix[end] - prefix[start]) * inv[start] + (end - start).astype(np.uint64))


def word_spans(buf: np.ndarray, offs: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and the first word of each row.

    ``is_word`` marks the 256 byte values that belong to words; runs never cross rows.
    """
    inside = np.zeros(len(buf) + 1, dtype=bool)
    inside[:-1] = is_word[buf]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    cut = offs[1:-1]
    cut = cut[(cut > 0) & (cut < len(buf))]
    joined = cut[inside[cut] & inside[cut - 1]]
    starts[joined] = True
    ends[joined] = True
    s, e = np.flatnonzero(starts), np.flatnonzero(ends)
    return s, e, np.searchsorted(s, offs)


def hashed_words(buf: np.ndarray, offs: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and each row's first word index (rows + 1 entries)."""
    s, e, first = word_spans(buf, offs, is_word)
    return span_hash(prefix_hash(LOWER[buf]), s, e), first


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of starts[i] .. starts[i] + counts[i] - 1."""
    counts = np.asarray(counts, dtype=np.int64)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - (ends - counts), counts)
