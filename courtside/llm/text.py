"""Word and chunk hashing over whole Arrow batches of text.

A text is handled as its UTF-8 bytes. Blocks of texts are hashed together in numpy, so no Python
object is made per word. Hashes are 64-bit polynomials over the bytes, one random code per byte
value; equal byte strings get equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            table = np.full(max(size, BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end) of `data`; `lower` ignores the case of A-Z."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Block:
    """Consecutive texts of one batch: their bytes, and where each text begins and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string array into blocks of about `size` bytes; a null text counts as empty.

    A text is never divided, so the longest text sets the memory that a task needs.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of `length` consecutive values; runs may cross text borders."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for n in range(length):
        total = total * _MULTIPLIER + hashes[n:n + count]
    return mix(total)


@dataclass
class Words:
    """The words of a block: byte ranges, and for each text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def find_words(block: Block, separators: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are no separators (space and \\x09-\\x0D by default), within each text."""
    inner = np.zeros(len(block.data) + 2, bool)
    np.logical_not(separators[block.data], out=inner[1:-1])
    begins, stops = inner[1:] & ~inner[:-1], ~inner[1:] & inner[:-1]
    cuts = block.offsets[1:-1]
    cuts = cuts[inner[cuts] & inner[cuts + 1]]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, words: Words) -> np.ndarray:
    """Hashes of the words with A-Z in lower case."""
    return segment_hashes(block.data, words.starts, words.ends, lower=True)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive bounds; an empty range gives zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0, dtype=dtype)
    return sums


def fold_of(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo `folds`; a null key falls in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))
