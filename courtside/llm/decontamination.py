"""Finding benchmark items inside documents, also with some words changed.

An item may differ from a passage in a fifth of its words; one of fewer than five words must be there
exactly. Cut into one piece more than that budget,
an item that occurs within the budget leaves one piece untouched, so documents are searched for the
hashes of exact pieces, and around each hit the item's edit distance to the text decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.edit_distance import best_match, word_masks
from courtside.llm.text import IS_PUNCTUATION, blocks, find_words, run_hashes, word_hashes
from courtside.session import work_folder

WORDS_PER_EDIT = 5
MIN_TELLING_WORDS = 5
INDEX_BYTES = 16 << 20
KEPT_MASKS = 4096
MATCH = "array<struct<item_id: long, distance: int, start_word: long, end_word: long, item_words: int>>"
_FILTER_BITS = 20


def edit_budget(words: int) -> int:
    """Edits allowed for an item: a fifth of its words."""
    return words // WORDS_PER_EDIT


class PieceIndex:
    """The pieces of a block of items by length and hash.

    Only the words' hashes are held for every item; what its distance is computed with is made when a
    piece is hit.
    """

    def __init__(self, items: Iterable[tuple[int | None, str]]):
        ids, texts = zip(*items)
        self.items: list[tuple[int | None, np.ndarray]] = []
        self.masks = lru_cache(KEPT_MASKS)(lambda item: word_masks(self.items[item][1].tolist()))
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for block in blocks(pa.array(texts, pa.string())):
            words = find_words(block, IS_PUNCTUATION)
            hashes = word_hashes(block, words)
            for n in range(block.texts):
                item = hashes[words.bounds[n]:words.bounds[n + 1]]
                if not len(item):
                    continue
                cuts = np.linspace(0, len(item), edit_budget(len(item)) + 2).astype(int)
                for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    key = int(run_hashes(item[start:end], end - start)[0])
                    pieces.setdefault(end - start, []).append((key, len(self.items), start))
                self.items.append((ids[block.first + n], item.copy()))
        self.pieces = []
        for length, found in pieces.items():
            keys = np.array([f[0] for f in found], np.uint64)
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.pieces.append((length, seen, keys[order], np.array([f[1:] for f in found])[order]))

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, word offset at which the whole item would begin) for every exact piece."""
        for length, seen, keys, places in self.pieces:
            runs = run_hashes(hashes, length)
            at = np.flatnonzero(seen[runs >> np.uint64(64 - _FILTER_BITS)])
            first, last = np.searchsorted(keys, runs[at], "left"), np.searchsorted(keys, runs[at], "right")
            for position, lo, hi in zip(at[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
                for item, start in places[lo:hi].tolist():
                    yield item, position - start

    def search(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For each text, the nearest match of every item that it holds within the budget."""
        for block in blocks(texts):
            words = find_words(block, IS_PUNCTUATION)
            hashes = word_hashes(block, words)
            found: dict[int, dict[int, dict]] = {}
            tried = set()
            for item, begin in self.hits(hashes):
                item_id, length = self.items[item][0], len(self.items[item][1])
                budget = edit_budget(length)
                text = int(np.searchsorted(words.bounds, max(begin, 0) + length // 2, "right")) - 1
                for n in {text, int(np.searchsorted(words.bounds, max(begin, 0), "right")) - 1}:
                    known = found.get(n, {}).get(item)
                    if n >= block.texts or (n, item, begin) in tried or (known and not known["distance"]):
                        continue
                    tried.add((n, item, begin))
                    lo, hi = int(words.bounds[n]), int(words.bounds[n + 1])
                    from_word, to_word = max(lo, begin - budget), min(hi, begin + length + budget)
                    distance, end = best_match(self.masks(item), length, hashes[from_word:to_word].tolist())
                    if distance <= budget and (known is None or distance < known["distance"]):
                        end += from_word - lo
                        found.setdefault(n, {})[item] = {"item_id": item_id, "distance": distance, "start_word": max(0, end - length), "end_word": end,
                                                         "item_words": length}
            for n in range(block.texts):
                yield [match for _, match in sorted(found.get(n, {}).items())]


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's items in blocks of about `size` bytes of text."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search(text: Column, items: Broadcast) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start_word", pa.int64()), ("end_word", pa.int64()),
                                ("item_words", pa.int32())]))

    @F.arrow_udf(MATCH)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(items.value)
        for texts in batches:
            yield pa.array(list(index.search(texts)), kind)

    return search(text)


def _stored(df: DataFrame) -> DataFrame:
    path = work_folder(df.sparkSession, "searched")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, distance, start_word, end_word, item_words.

    Words are runs of letters and digits, A-Z in lower case. The nearest match counts, its start taken as
    the item's length before its end. Clean documents give no row, and neither do null texts and items
    without words; repeated rows, null ids and items of equal text each give their own.

    A benchmark of any size can be used: its items are sent to the tasks in blocks of `index_bytes` of
    text, and one block is searched for after another.
    """
    session, found = docs.sparkSession, None
    for items in _item_blocks(benchmark, index_bytes):
        part = docs.select("doc_id", F.inline(_search(F.col("text"), session.sparkContext.broadcast(items))))
        found = part if found is None else _stored(found).unionByName(part)
    return docs.select("doc_id", F.inline(F.array().cast(MATCH))) if found is None else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The documents, with all their columns, in which no benchmark item of five words or more is found.

    Shorter items are no recognisable passages: clean documents hold them by chance. Blocks of items are
    searched for as in `find_leaks`, each in what the one before it left.
    """
    session = docs.sparkSession.sparkContext
    for n, items in enumerate(_item_blocks(benchmark, index_bytes)):
        docs = _stored(docs) if n else docs
        docs = docs.where(~F.exists(_search(docs["text"], session.broadcast(items)), lambda m: m["item_words"] >= MIN_TELLING_WORDS))
    return docs
