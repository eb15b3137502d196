"""Texts as sequences of chunks that a byte-level tokenizer handles one by one.

A chunk is white space with the text after it, up to the next white space, or up to a full stop or
comma behind a letter, which begins a chunk of its own. Byte-level BPE tokenizers split there before
they merge, so a text's tokens are its chunks' tokens in order, and each different chunk needs to be
tokenized once only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from courtside.llm.text import IS_SPACE, Block, segment_hashes

CACHED_CHUNKS = 1_000_000
CACHED_BYTES = 64 << 20
_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def find_chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets of all chunks, and for each text the index of its first chunk.

    A cut is made before ASCII white space that follows another character, and before a full stop or
    comma that follows an ASCII letter. After characters that might be white space outside ASCII no
    cut is made, which only makes that chunk longer.
    """
    data = block.data
    before = np.zeros((3, len(data)), np.uint8)
    for n in range(3):
        before[n, n + 1:] = data[:max(0, len(data) - n - 1)]
    last, second, third = before
    wide = (last >= 0x80) & ((second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (third >= 0xE1) & (third <= 0xE3))
    cut = IS_SPACE[data] & ~IS_SPACE[last] & ~((last >= 0x1C) & (last <= 0x1F)) & ~wide
    cut |= ((data == ord(".")) | (data == ord(","))) & _IS_LETTER[last]
    cut[block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, block.offsets)


class ChunkTable:
    """What a tokenizer gives for the chunks seen so far by one task: their token ids, say.

    `encode` takes a list of different chunks as bytes and returns all their integers in one array,
    and how many belong to each. The table is emptied when it exceeds its size, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.index: dict[int, int] = {}
        self.lengths = self.offsets = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def look_up(self, block: Block, starts: np.ndarray) -> np.ndarray:
        """Row numbers of the block's chunks in `lengths` and `offsets`."""
        if len(self.index) > CACHED_CHUNKS or self.values.nbytes > CACHED_BYTES:
            self.clear()
        ends = np.append(starts[1:], len(block.data))
        codes, hashes = pd.factorize(segment_hashes(block.data, starts, ends, lower=False))
        first = np.zeros(len(hashes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        rows = np.array([self.index.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            raw = block.data.tobytes()
            values, lengths = self.encode([raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            rows[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
            self.index.update(zip(hashes[new].tolist(), rows[new].tolist()))
            self.lengths = np.append(self.lengths, lengths)
            self.values = np.append(self.values, values)
            self.offsets = np.cumsum(self.lengths) - self.lengths
        return rows[codes]

    def ids(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block, and for each text the index of its first id."""
        starts, bounds = find_chunks(block)
        rows = self.look_up(block, starts)
        lengths = self.lengths[rows]
        ends = np.append(0, np.cumsum(lengths))
        at = np.arange(ends[-1]) + np.repeat(self.offsets[rows] - ends[:-1], lengths)
        return self.values[at], ends[bounds]
