"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence first fill whole sequences. What is left of each goes, in the order
of arrival, into the fill level that keeps the sum of squared counts of partly filled windows least
(sum-of-squares bin packing); a level array holds those counts. Windows still open at the end of a
task's documents are closed by laying their pieces end to end, cut where a sequence is full, and the
last rest is cut into power-of-two lengths, which are not padded.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.chunks import ChunkTable
from courtside.llm.text import blocks

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class OpenWindows:
    """Partly filled windows by fill level; `place` gives the level that a length goes to."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> int:
        """The level for a length below the window size that leaves the least sum of squared counts.

        Ties go to the fullest level.
        Moving a window from level h to h + length changes the sum by 2 (count[h + length] -
        count[h]) + 2; a new window leaves level 0 and a full one reaches the top, neither counted.
        """
        counts = self.counts
        change = 2 * (counts[length:] - counts[:self.size + 1 - length]) + 2
        change[0] = 2 * counts[length] + 1
        change[-1] = 1 - 2 * counts[self.size - length]
        change[1:][counts[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, piece: tuple, length: int) -> list | None:
        """Put a piece in its window; the window's pieces if that fills it."""
        level = self.place(length)
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.windows[level + length].append(window)
        return None

    def rest(self) -> Iterator[tuple]:
        """Pieces of all open windows, from the fullest down."""
        for level in reversed(self.windows):
            for window in level:
                yield from window


def _rest_cuts(total: int, size: int) -> list[int]:
    """Sequence lengths that hold `total` tokens without padding: full ones, then powers of two."""
    return [size] * (total // size) + [1 << b for b in reversed(range(size.bit_length())) if total % size >> b & 1]


def pack_task(documents: Iterator[tuple], size: int, first_id: int) -> Iterator[tuple]:
    """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) for documents (doc_id, ids)."""
    windows, sequence = OpenWindows(size), first_id

    def laid(pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, sequence, offset
            offset += len(ids)

    for doc_id, ids in documents:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield from laid([(doc_id, start, ids[start:start + size], len(ids))])
            sequence += 1
        if whole < len(ids):
            full = windows.add((doc_id, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
            if full:
                yield from laid(full)
                sequence += 1
    rest = list(windows.rest())
    cuts, offset = _rest_cuts(sum(len(p[2]) for p in rest), size), 0
    cuts.reverse()
    for doc_id, start, ids, total in rest:
        while len(ids):
            part = ids[:cuts[-1] - offset]
            yield doc_id, start, part, total, sequence, offset
            start, ids, offset = start + len(part), ids[len(part):], offset + len(part)
            if offset == cuts[-1]:
                cuts.pop()
                sequence, offset = sequence + 1, 0


def tokenizer_encoder(definition: str) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """An encoder of chunks by the `tokenizers` library, from a tokenizer's JSON definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)

    def encode(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [f.ids for f in tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64)

    return encode


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset where it stands.

    Every document is tokenized whole and closed with `end_id`, so an empty or null text has that
    one token; each token lies in exactly one piece. `ids_crc32` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers. Repeated rows and null ids are packed like any other.
    `size` must be a power of two. The tokenizer must be byte-level BPE; its file is read once by
    the Spark driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        table = ChunkTable(tokenizer_encoder(definition.value))
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                ids, bounds = table.ids(block)
                for n in range(block.texts):
                    yield keys[block.first + n], np.append(ids[bounds[n]:bounds[n + 1]], np.int32(end_id))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, start, ids, total, sequence, offset in pack_task(tokenized(batches), size, TaskContext.get().partitionId() << 33):
            rows.append((doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
