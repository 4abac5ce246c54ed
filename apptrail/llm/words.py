"""Words of whole Arrow text columns as numpy arrays of byte spans and 64-bit hashes.

A column's UTF-8 bytes are scanned in one pass, without a Python object per word. Null texts
have no words. Hashes depend on a word's bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at ASCII white space only.
NONSPACE = ~SPACE
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[first:last + 1] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240314).integers(1 << 63, size=256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
#: Bytes hashed at a time, so that working arrays stay small beside the text.
_BLOCK = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = [_powers(_BASE, _BLOCK + 1), _powers(_BASE_INVERSE, _BLOCK + 1)]


@dataclass
class Words:
    """Words of a text column. Those of row i are bounds[i] up to bounds[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins in them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of bytes marked in the 256-entry table `inside`, never across rows."""
    mask = inside[data]
    begins, stops = mask.copy(), mask.copy()
    begins[1:] &= ~mask[:-1]
    stops[:-1] &= ~mask[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = mask[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[edges] = mask[edges]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1,
                 np.searchsorted(starts, offsets))


def column_words(column: pa.Array | pa.ChunkedArray, inside: np.ndarray) -> Words:
    return split_spans(*text_bytes(column), inside)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, in order of start; `fold_case` lower-cases A-Z."""
    values, out = _FOLDED_VALUES if fold_case else _BYTE_VALUES, np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        size = int(ends[j - 1] - first)
        up, down = ((table if size < len(table) else _powers(base, size + 1))
                    for table, base in zip(_TABLES, (_BASE, _BASE_INVERSE)))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[first:first + size]] * up[:size], out=sums[1:])
        low, high = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64))
        i = j
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive values, by the position of its first value."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = block[done:done + n]
            out = part if out is None else _join(out, part)
            done += width
        if done == size:
            return out
        block, width = _join(block[:-width], block[width:]), 2 * width


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0xC2B2AE3D27D4EB4F) + right)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a run of `size` words lies within one row."""
    n, counts = int(bounds[-1]), np.diff(bounds)
    valid = np.ones(n, bool)
    short = np.minimum(counts, size - 1)
    tails = np.repeat(bounds[1:] - short, short) + (np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short))
    valid[tails] = False
    return np.flatnonzero(valid)


def text_slices(batches, text: str = "text", max_bytes: int = 4 << 20):
    """Cut Arrow batches into runs of rows whose texts take at most `max_bytes` together.

    A longer text is a run of its own, so working arrays follow the longest text, not the batch.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
