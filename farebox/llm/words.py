"""Word and window hashes of many texts at once, for functions that run on Arrow batches.

A word is a run of bytes other than space, tab and the line breaks 0x0A to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` has a few MB of text in each; one very long text stays whole."""
    for batch in batches:
        if batch.num_rows:
            _, ends = text_bytes(batch.column(column))
            group = ends[1:] // SLICE_BYTES
            cuts = np.flatnonzero(np.diff(group)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(int(start), int(end - start))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each row starts; null is empty."""
    column = pa.concat_arrays([column.cast(pa.large_binary())]).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that leaves no visible pattern."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(30))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` that do not depend on where the range lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(ODD, len(values)), out=total[1:])
    shift = powers(ODD_INVERSE, len(values) + 1)
    return scrambled((total[ends] - total[starts]) * shift[starts])


def word_hashes(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in order, and the first word of each row (with the end)."""
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[rows] = True
    before = np.r_[False, inside[:-1]] & ~cut[:-1]
    after = np.r_[inside[1:], False] & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    codes = scrambled(np.arange(1, 257, dtype=np.uint64))
    return _range_hashes(codes[data], starts, ends), np.searchsorted(starts, rows)


def window_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash of every ``length`` consecutive words; windows may cross rows."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _range_hashes(scrambled(words + np.uint64(salt)), starts, starts + length)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of every word, from the rows' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def keyed(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row and hash as one number, to look up a row's own hashes among those of a whole batch."""
    return scrambled(hashes.astype(np.uint64) + ODD * row.astype(np.uint64))


def listed(column: pa.Array) -> np.ndarray:
    """The keyed values of a column of lists of 64-bit hashes."""
    row = np.asarray(pa.compute.list_parent_indices(column))
    return keyed(row, np.asarray(column.flatten()).view(np.uint64))
