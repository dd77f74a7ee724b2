"""Texts of an Arrow batch as one NumPy byte array, for work on all bytes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the ``n + 1`` bounds of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    every = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return every, bounds - first


def row_blocks(bounds: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with at most ``most_bytes`` each; a longer row comes alone."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, min(end, rows)
        row = end


def _multipliers(count: int) -> np.ndarray:
    """Odd 64-bit numbers without a pattern, one for each place in a word (splitmix)."""
    x = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) | np.uint64(1)


_PLACES = _multipliers(1 << 12)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word ``data[start:end]``; words are sorted, apart and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    weight = _PLACES[place & 4095]
    if sizes.max() > 4096:  # places repeat in very long words; this factor tells their rounds apart
        weight *= np.uint64(2) * (place >> 12).astype(np.uint64) + np.uint64(1)
    bounds = np.stack((starts, ends), axis=1).ravel()
    summed = np.add.reduceat(np.append((data.astype(np.uint64) + np.uint64(1)) * weight, np.uint64(0)), bounds)[::2]
    mixed = (summed ^ sizes.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))
