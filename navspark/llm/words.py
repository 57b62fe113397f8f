"""Vectorised scanning of text batches: words, lines and their hashes.

A batch of texts is handled as one array of UTF-8 bytes plus the offset at
which each text starts, so that finding and hashing every word takes a few
array operations whatever the number of texts.  Words are runs of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
All of these are single bytes in UTF-8, so byte positions are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SPACES = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@dataclass
class Block:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte spans of all words of a block; those of text i are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in blocks of about ``limit`` bytes; a longer text has its own.

    NULL texts are empty.  Binary columns are taken as the bytes of texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = pc.fill_null(texts.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    count = len(texts)
    if not count:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, count + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted; for integers this beats ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << exponent
    ones = np.ones(size + 1, np.uint64)
    up, down = ones * _BASE, ones * _BASE_INVERSE
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any byte span."""
    up, _ = _powers(max(20, int(len(data)).bit_length()))
    table = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    _, down = _powers(max(20, int(len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def find_words(block: Block, members: np.ndarray = _IS_WORD) -> Words:
    """The spans of all words; none crosses from one text into the next.

    ``members`` tells for each byte value whether it belongs to words.
    """
    solid = members[block.data]
    edges = np.zeros(len(solid) + 1, bool)
    edges[block.offsets] = True
    before = np.zeros(len(solid), bool)
    before[1:] = solid[:-1]
    after = np.zeros(len(solid), bool)
    after[:-1] = solid[1:]
    start = np.flatnonzero(solid & (~before | edges[:-1]))
    end = np.flatnonzero(solid & (~after | edges[1:])) + 1
    return Words(start, end, np.searchsorted(start, block.offsets))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def window_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values, by the run's first index."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + count]
    return mix(total)


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and, per text, where its own begin.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts
    own = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], own) + np.repeat(words.bounds[:-1], own)
    full = np.repeat(counts >= width, own)
    out = np.empty(bounds[-1], np.uint64)
    out[full] = window_hash(hashes, width)[at[full]]
    for short in range(1, width):
        fits = np.repeat(counts == short, own)
        if fits.any():
            out[fits] = window_hash(hashes, short)[at[fits]]
    return out, bounds
