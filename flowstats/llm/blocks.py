"""Text columns as byte blocks: words, lines, windows and hashes with numpy.

Python stages of this package receive Arrow batches. ``blocks`` cuts a string
column into runs of whole documents of about a megabyte, so temporary arrays
stay in cache and memory is bounded by the longest document, whatever the batch
size. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``start, start + 1, ...`` of the given lengths."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class Block:
    """Some whole documents: ``data`` holds their bytes, document i is
    ``data[bounds[i]:bounds[i + 1]]`` and row ``first + i`` of the batch."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int = 0, fold_case: bool = False):
        self.data, self.bounds, self.first = data, bounds.astype(np.int64), first
        self._values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        self._sums = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self._values[self.data] * _power("up", _BASE, n)[:n], out=self._sums[1:])
        down = _power("down", _INVERSE, n + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts]
                   + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def documents_of(self, positions: np.ndarray) -> np.ndarray:
        """Document index of each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words: maximal runs of bytes other than white space."""
        n = len(self.data)
        inside = np.zeros(n + 1, bool)
        np.logical_not(SPACE[self.data], out=inside[:n])
        before = np.zeros(n + 1, bool)
        before[1:] = inside[:n]
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(inside & (~before | edge))
        ends = np.flatnonzero(before & (~inside | edge))
        return starts, ends

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and per document the index of its first word (n + 1 values)."""
        starts, ends = self.words()
        return self.hashes(starts, ends), np.searchsorted(starts, self.bounds)


def windows(word_hashes: np.ndarray, first_word: np.ndarray, size: int,
            short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one document.

    Returns (hash, document, index of the first word). With ``short``, a document
    of fewer words gives one window of all its words.
    """
    n = len(word_hashes)
    counts = np.diff(first_word)
    document = np.repeat(np.arange(len(counts)), counts)
    last = first_word[1:][document] - np.arange(n)          # words left, this one included
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = padded[k:k + n] if not short else np.where(last > k, padded[k:k + n], np.uint64(0))
        total = total * np.uint64(_BASE) + part
    keep = last >= size
    if short:
        keep |= (counts[document] < size) & (np.arange(n) == first_word[:-1][document])
    index = np.flatnonzero(keep)
    return mix(total[index]), document[index], index


def binary_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the row offsets into them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds.astype(np.int64)


def blocks(column: pa.Array, fold_case: bool = False, size: int = BLOCK_BYTES, most: int = 1 << 18) -> Iterator[Block]:
    """The column's documents in order, in blocks of about ``size`` bytes and at most ``most`` documents."""
    raw, bounds = binary_view(column)
    start, rows = 0, len(bounds) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        end = min(end, rows, start + most)
        low, high = bounds[start], bounds[end]
        yield Block(raw[low:high], bounds[start:end + 1] - low, start, fold_case)
        start = end
