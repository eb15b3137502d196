"""Token counts by byte-level BPE, merged in numpy for many pre-tokens at once.

Pre-tokens are held as one ragged array of symbols. In every round each pre-token applies its own
lowest-ranked pair, at all places where it occurs, until none has a pair left that merges; the
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.chunks import ChunkTable, find_chunks
from courtside.llm.text import blocks, sum_by_text

TOKEN_LIMIT = 1024

# How byte-level BPE tokenizers split text before they merge.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class RaggedMerger:
    """Merge ranks of a tokenizer definition, applied to ragged arrays of symbols."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        plain = all(not t[k] for t in parsed["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or (parsed["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parsed["normalizer"] or not plain:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        self.byte_ids = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.split = regex.compile(PRE_TOKENS).findall
        special = "|".join(regex.escape(t["content"]) for t in parsed["added_tokens"])
        self.special = regex.compile(f"({special})") if special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], NO_RANK)

    def count_symbols(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty piece keeps once nothing merges any more."""
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        counts = np.zeros(len(pieces), np.int64)
        while len(symbols):
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            chosen = (ranks == lowest) & (lowest < NO_RANK)
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            place = np.arange(len(ranks))
            chosen &= (place - np.maximum.accumulate(np.where(chosen, -1, place))) % 2 == 1
            symbols[chosen] = self.merged[ranks[chosen]]
            done = lowest == NO_RANK
            counts += np.bincount(owner[done], minlength=len(counts))
            left = ~done
            left[1:] &= ~chosen[:-1]
            symbols, owner = symbols[left], owner[left]
        return counts

    def count_tokens(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token count of each chunk, one number for each; a special string is a single token."""
        pieces, owner = [], []
        counts = np.zeros(len(chunks), np.int64)
        for n, chunk in enumerate(chunks):
            text = chunk.decode()
            parts = self.special.split(text) if self.special else [text]
            counts[n] = len(parts) // 2
            for part in parts[::2]:
                for piece in self.split(part):
                    pieces.append(piece.encode())
                    owner.append(n)
        if pieces:
            counts += np.bincount(owner, self.count_symbols(pieces), len(chunks)).astype(np.int64)
        return counts, np.ones(len(chunks), np.int64)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens above `limit`).

    Whole texts are counted, without begin or end tokens; a null text counts as empty, with 0 bytes
    and 0 tokens. Repeated rows and null ids give one row each. `tokenizer_file` is the JSON
    definition of a byte-level BPE tokenizer, read once by the Spark driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = RaggedMerger(definition.value)
        table = ChunkTable(merger.count_tokens)
        for texts in batches:
            found = [np.zeros(0, np.int64)]
            for block in blocks(texts):
                starts, bounds = find_chunks(block)
                rows = table.look_up(block, starts)
                found.append(sum_by_text(table.values[rows], bounds))
            yield pa.array(np.concatenate(found), pa.int64())

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
