"""Vectorised access to the texts of Arrow batches: bytes, words and their hashes.

Texts are read as the UTF-8 bytes that Arrow holds, so no Python string is
made. A word is a run of bytes for which a 256-entry table is true; bytes of
non-ASCII characters are 0x80 and above, so tables that treat those alike split
between characters only. NULL texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time: temporary arrays of eight bytes per character then
# stay near the processor's cache and far below a worker's memory.
STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

# Words as runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Words as runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

# A to Z as a to z, all else as it is.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[0x41:0x5B] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    steps = np.full(count, base & _MASK, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """The words of some texts: hash, first byte and end of each; text i has
    the words first[i] up to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins in them."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], size: int = 16 * STEP,
           text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = NOT_SPACE,
          fold: bool = True) -> Words:
    """Split texts into words and hash each; ``fold`` lower-cases A to Z first."""
    values = BYTE_VALUES[FOLDED] if fold else BYTE_VALUES
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[bounds] = True
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, up, down = 0, powers(_BASE, 0), powers(_BASE, 0)
    inverse = pow(_BASE, -1, 1 << 64)
    while at < len(data):
        end = min(at + STEP, len(data))
        while end < len(data) and table[data[end - 1]] and table[data[end]] and not begins[end]:
            end += 1
        part = data[at:end]
        inside = table[part]
        opens = begins[at:end].copy()
        opens[0] = True
        opens[1:] |= ~inside[:-1]
        closes = begins[at + 1:end + 1].copy()
        closes[-1] = True
        closes[:-1] |= ~inside[1:]
        starts, ends = np.flatnonzero(inside & opens), np.flatnonzero(inside & closes) + 1
        if len(up) < len(part) + 1:
            up, down = powers(_BASE, len(part) + 1), powers(inverse, len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up[:len(part)], out=sums[1:])
        found.append((mixed((sums[ends] - sums[starts]) * down[starts]), starts + at, ends + at))
        at = end
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def chained(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` neighbouring values."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        runs = runs * np.uint64(_BASE) + hashes[k:k + count]
    return mixed(runs)


def inner(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` neighbours that stay within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    shift = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + shift
