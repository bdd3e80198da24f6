"""Words of whole Arrow text columns as NumPy arrays, with 64-bit hashes.

A word is a longest run of bytes outside space, tab, line feed, vertical tab, form feed and
carriage return.  All of these are single bytes in UTF-8, so texts are never decoded.

Hashes are polynomials over 64-bit words, finished with a bit mixer.  Two different short
texts share one with a probability near 2^-60, which callers treat as equality unless they
say otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20240422).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8, so powers of nearby exponents differ in their low bits
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:size], _powers["down"][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair of bounds; equal slices get equal hashes."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


@dataclass
class Words:
    """The words of several texts, one after another.

    ``data`` holds the texts' bytes and ``text_bounds`` where each text begins and ends in
    it.  Word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words
    ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Hash of each word; ``lower`` takes A-Z as a-z."""
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        return range_hashes(_BYTE_CODES[data], self.start, self.end)

    def line_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text of every line that holds a word; lines end at line feeds."""
        feeds = np.flatnonzero(self.data == 0x0A)
        start = np.union1d(self.text_bounds[:-1], feeds + 1)
        end = np.minimum(np.append(feeds, len(self.data))[np.searchsorted(feeds, start)],
                         self.text_bounds[np.searchsorted(self.text_bounds, start, side="right").clip(max=len(self.text_bounds) - 1)])
        full = np.searchsorted(self.start, end) > np.searchsorted(self.start, start)
        start, end = start[full], end[full]
        return start, end, np.searchsorted(self.text_bounds, start, side="right") - 1

    def slice_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes between each pair of bounds."""
        return range_hashes(_BYTE_CODES[self.data], start, end)

    def windows(self, size: int) -> np.ndarray:
        """Indices of the words at which ``size`` words of one text begin."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.start)) + size <= last)


def byte_set(*members: int | range) -> np.ndarray:
    """Membership of each byte value, for ``split_words``."""
    table = np.zeros(256, dtype=bool)
    for member in members:
        table[member] = True
    return table


def split_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """Words of a string column, parted by ``separators``; null and empty texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    space = separators[data]
    before = np.ones(len(data) + 1, dtype=bool)  # a word may begin after position i - 1
    before[1:] = space
    before[bounds] = True
    start = np.flatnonzero(before[:-1] & ~space)
    after = np.ones(len(data) + 1, dtype=bool)
    after[:-1] = space
    after[bounds] = True
    end = np.flatnonzero(after[1:] & ~space) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Hash of each whole value of a string column; null counts as empty."""
    none = np.ones(256, dtype=bool)
    whole = split_words(texts, none)
    return whole.slice_hashes(whole.text_bounds[:-1], whole.text_bounds[1:])


def chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes of text, so that memory stays bounded.

    A longer text gets a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
