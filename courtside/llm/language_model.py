"""Scoring texts with a language model of all words and word pairs of the training texts.

The model is a weighted backoff automaton. Its states are the words seen in training and a root for
no context at all. A state has an arc for every pair that begins with its word, and a failure arc to
the root, which has an arc for every word. A text is read once from left to right: each token follows
its arc or first the failure arc, and the weights passed add up to the text's log probability.

All weights follow from counts. Every pair counts, however rare, so the counts grow with the corpus
and no machine holds them all: they are summed in buckets of hashes. A block of texts sends each of
its words and pairs to a bucket once and gets back the sums, which make the part of the automaton
that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from courtside.llm.text import Block, blocks, find_words, fold_of, run_hashes, sum_by_text, word_hashes

FOLDS = 5
HELD_OUT_FOLD = 1
BACKOFF_COUNT = 200.0
END = np.uint64(0)
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
STRETCH = 512
ROOT = 0


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with an end token after each text, and where each text begins."""
    words = find_words(block)
    hashes = np.insert(word_hashes(block, words), words.bounds[1:], END)
    return hashes, words.bounds + np.arange(block.texts + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0), 8 << 20):
            values, counts = np.unique(_tokens(block)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": values.view(np.int64), "n": counts})


@dataclass
class Sequences:
    """The tokens of some texts: their hashes, the texts' borders, and a hash for each pair of neighbours.

    `keys` has the tokens' hashes and then the pairs'; `seconds` are the tokens at which a pair ends.
    """

    bounds: np.ndarray
    seconds: np.ndarray
    keys: np.ndarray

    @classmethod
    def read(cls, texts: pa.ChunkedArray) -> Sequences:
        found = [_tokens(block) for chunk in texts.chunks for block in blocks(chunk)]
        hashes = np.concatenate([h for h, _ in found])
        lengths = np.concatenate([np.diff(b) for _, b in found])
        bounds = np.append(0, np.cumsum(lengths))
        inner = np.ones(len(hashes), bool)
        inner[bounds[:-1]] = False
        seconds = np.flatnonzero(inner)
        return cls(bounds, seconds, np.concatenate([run_hashes(hashes, 1), run_hashes(hashes, 2)[seconds - 1]]))


@dataclass
class Automaton:
    """States and arcs as arrays. State `ROOT` has an arc for every symbol, state n + 1 is for symbol n.

    Arcs are sorted by state and symbol, `arcs` being state * symbols + symbol; all lead to their
    symbol's state. `failures` are the weights of the arcs from each state to the root.
    """

    symbols: int
    arcs: np.ndarray
    weights: np.ndarray
    failures: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, tokens: int, distinct: int) -> Automaton:
        """From the counts of all symbols, and the pairs (first * symbols + second, sorted) seen in training.

        A word's share is its smoothed count. In a context seen c times, the root's shares weigh as much
        as `BACKOFF_COUNT` further observations.
        """
        symbols = len(counts)
        shares = (counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        first, second = pairs // symbols, pairs % symbols
        chances = (pair_counts + BACKOFF_COUNT * shares[second]) / (counts[first] + BACKOFF_COUNT)
        failures = np.append(0, np.log10(BACKOFF_COUNT / (counts + BACKOFF_COUNT)))
        return cls(symbols, np.append(np.arange(symbols), pairs + symbols), np.log10(np.append(shares, chances)), failures)

    def step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The weights passed by reading a symbol in each state."""
        wanted = states * self.symbols + read
        at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
        failed = self.arcs[at] != wanted
        return np.where(failed, self.failures[states] + self.weights[read], self.weights[at])

    def traverse(self, read: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of every token, each text being read from left to right from the root.

        Texts are read side by side. Long ones are read in stretches, each of which begins in the state
        that the token before it leads to.
        """
        lengths = np.diff(bounds)
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        left = np.minimum(lengths[text] - place, STRETCH)
        order = np.argsort(-left, kind="stable")
        begins, left, place = (bounds[text] + place)[order], left[order], place[order]
        states = np.where(place > 0, read[np.maximum(begins - 1, 0)] + 1, ROOT)
        passed = np.zeros(len(read))
        for n in range(left.max(initial=0)):
            now = begins[:np.searchsorted(-left, -n)] + n
            passed[now] = self.step(states[:len(now)], read[now])
            states = read[now] + 1
        return passed


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second ones, so that small values compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the texts of `learned` rows.

    Returns one row per document: doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (by smoothed word shares alone) and score (by the model).
    Null and empty texts have the end token only. Repeated rows and null ids give one row each.
    """
    docs = docs.select("doc_id", "text", learned.alias("learned"))
    words = docs.where("learned").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = 1 + size // BLOCK_BYTES, 1 + size // BUCKET_BYTES
    edges = np.array([(n << 64) // buckets for n in range(1, buckets)], np.uint64)
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def send(table: pa.Table) -> pa.Table:
        """A block's words and pairs with their counts in its training texts, a row for each bucket that has any."""
        found = Sequences.read(table["text"])
        known = np.repeat(table["learned"].to_numpy().astype(bool), np.diff(found.bounds))
        keys, at = np.unique(found.keys, return_inverse=True)
        counts = np.bincount(at, np.append(known, known[found.seconds])).astype("<u4")
        cuts = np.array([0, *np.searchsorted(keys, edges), len(keys)])
        rows = [(n, a, b) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.table({"bucket": pa.array([n for n, *_ in rows], pa.int64()), "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                         "counts": pa.array([pack(counts[a:b]) for _, a, b in rows], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        """The sums of a bucket's keys over all blocks, sent back to each block in its own order."""
        sent = [np.cumsum(unpack(keys.as_py(), "<u8"), dtype=np.uint64) for keys in table["keys"]]
        _, at = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.bincount(at, np.concatenate([unpack(c.as_py(), "<u4") for c in table["counts"]])).astype("<i8")[at]
        cuts = np.cumsum([0, *map(len, sent)])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "sums": pa.array([pack(sums[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences.read(table["text"])
        sums = np.concatenate([unpack(s.as_py(), "<i8") for s in answers.sort_by("bucket")["sums"]])
        seen = sums[np.unique(found.keys, return_inverse=True)[1]]
        length = found.bounds[-1]
        _, first, read = np.unique(found.keys[:length], return_index=True, return_inverse=True)
        counts = seen[:length][first]
        pairs, at = np.unique((read[found.seconds - 1] * len(counts) + read[found.seconds])[seen[length:] > 0], return_index=True)
        automaton = Automaton.build(counts, pairs, seen[length:][seen[length:] > 0][at], tokens, distinct)
        total = lambda values: sum_by_text(values, found.bounds)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(found.bounds), "n_known": total((seen[:length] > 0).astype(np.int64)),
                         "train_tokens": np.full(len(table), tokens), "base_score": total(automaton.weights[read]), "score": total(automaton.traverse(read, found.bounds))})

    sent = texts.groupBy("block").applyInArrow(send, "bucket long, block long, keys binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(add, "block long, bucket long, sums binary")
    fields = [StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")] + [StructField(n, DoubleType()) for n in ("base_score", "score")]
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, StructType([docs.schema["doc_id"], *fields]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; those with a null id are not."""
    return fold_of(doc_id, FOLDS) == HELD_OUT_FOLD
