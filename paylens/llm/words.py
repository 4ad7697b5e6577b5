"""Word and byte access to Arrow text columns without a Python object per word.

A class table gives each byte value a 64-bit code, or 0 for a separator. Words
are the longest runs of coded bytes inside one text; a word's hash combines the
codes of its bytes by position, so equal words have equal hashes wherever they
stand. Giving two byte values one code (as for upper and lower case) makes them
equal. Long columns are worked through in blocks, so memory stays bounded
whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Per word: its text's index in the column, first byte, byte after the last, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all 64 bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANK_PARTED = byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Every ASCII character other than a letter or digit parts words; others belong to them.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (with the end last); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string()) if column.null_count else column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def position_powers(n: int, _kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base up to n, and of its inverse."""
    if n > _kept.get("n", 0):
        size = max(n, BLOCK)
        pair = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        if size > 64 * BLOCK:
            return pair[0], pair[1]
        _kept.update(n=size, pair=pair)
    return _kept["pair"][0], _kept["pair"][1]


def words(column: pa.Array, codes: np.ndarray = BLANK_PARTED) -> Words:
    data, offsets = text_bytes(column)
    found, begin = [], 0
    while begin < len(data):
        stop = min(begin + BLOCK, len(data))
        while stop < len(data):  # end the block between two words
            gaps = np.flatnonzero(codes[data[begin:stop]] == 0)
            if len(gaps):
                stop = begin + int(gaps[-1]) + 1
                break
            border = offsets[np.searchsorted(offsets, begin, "right"):]
            border = border[border <= stop]
            if len(border):
                stop = int(border[-1])
                break
            stop = min(stop + BLOCK, len(data))
        code = codes[data[begin:stop]]
        inside = code != 0
        cut = np.zeros(len(code) + 1, bool)
        low, high = np.searchsorted(offsets, [begin, stop])
        cut[offsets[low:high + 1][offsets[low:high + 1] <= stop] - begin] = True
        cut[0] = cut[-1] = True
        before, after = np.append(False, inside), np.append(inside, False)
        start = np.flatnonzero(after[:-1] & (cut[:-1] | ~before[:-1]))
        end = np.flatnonzero(before[1:] & (cut[1:] | ~after[1:])) + 1
        power, inverse = position_powers(len(code))
        total = np.append(np.uint64(0), np.cumsum(code * power[:len(code)], dtype=np.uint64))
        found.append((start + begin, end + begin, mixed((total[end] - total[start]) * inverse[start])))
        begin = stop
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    start, end, hashed = (np.concatenate(x) for x in zip(*found))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hashed)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about `most_bytes` at most (one row at least)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    part = np.cumsum(lengths.astype(np.int64)) // most_bytes
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2))
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(int(a), int(b - a))
