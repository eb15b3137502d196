"""Ranked lexical search: the documents that share the most telling words with each query text.

The terms of all queries are divided among owners, the rarest first. Texts are read once, in blocks
of documents, into postings: which query term occurs how often in which document. Then bundles of
queries pass from owner to owner. At each owner a block's sparse scores meet the owner's postings of
the same block, and gain the integer contributions of its terms. Scores that the terms still to come
can't lift into the block's best are dropped on the way, which changes no result. What is left after
the last owner is ranked over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import IS_PUNCTUATION, blocks, find_words, word_hashes
from courtside.session import work_folder

OWNERS = 4
TOP = 10
BLOCK_BYTES = 8 << 20
QUERY_BYTES = 8 << 20
BUNDLE = 256
MOST_PER_TERM = 1_000_000


@dataclass
class Queries:
    """The terms of some query texts: `terms` has the different ones, `pairs` (query, term, repeats) by query."""

    items: list[int | None]
    terms: np.ndarray
    pairs: np.ndarray

    @classmethod
    def read(cls, rows: list[tuple[int | None, str]]) -> Queries:
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for block in blocks(pa.array([text for _, text in rows], pa.large_string()), BLOCK_BYTES):
            words = find_words(block, IS_PUNCTUATION)
            hashes.append(word_hashes(block, words))
            counts.append(words.counts())
        terms, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        query = np.repeat(np.arange(len(rows)), np.concatenate(counts))
        pairs, repeats = np.unique(np.stack([query, codes]), axis=1, return_counts=True)
        return cls([item for item, _ in rows], terms, np.vstack([pairs, repeats]))


def _query_groups(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int | None, str]]]:
    """The different query rows in groups of about `size` bytes of text."""
    group, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        group.append((row["item_id"], row["text"]))
        held += len(row["text"].encode())
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def find_postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """A row per block of documents: their ids and term counts, and which of `terms` they hold how often.

    `place` numbers the block's documents, `term` is an index into `terms`; the arrays of postings are
    ordered by both.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                words = find_words(block, IS_PUNCTUATION)
                hashes = word_hashes(block, words)
                codes, kinds = pd.factorize(hashes)
                at = np.minimum(np.searchsorted(terms, kinds), len(terms) - 1)
                at = np.where(terms[at] == kinds, at, -1)[codes]
                hit = at >= 0
                found, times = np.unique(words.text_of()[hit] * len(terms) + at[hit], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "ids": [batch.column("doc_id")[block.first:block.first + block.texts].to_pylist()],
                    "sizes": [words.counts().astype("<i4").tobytes()], "place": [(found // len(terms)).astype("<i4").tobytes()],
                    "term": [(found % len(terms)).astype("<i4").tobytes()], "times": [times.astype("<i4").tobytes()]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "ids array<long>, sizes binary, place binary, term binary, times binary")


def _totals(postings: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """How many documents have a term at all, how many terms they have together, and how many hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = length = 0
        holders = np.zeros(terms, np.int64)
        for batch in batches:
            for sizes, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = np.frombuffer(sizes, "<i4")
                filled, length = filled + int((n > 0).sum()), length + int(n.sum(dtype=np.int64))
                holders += np.bincount(np.frombuffer(found, "<i4"), minlength=terms)
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *used], "n": [filled, length, *holders[used]]})

    rows = postings.select("sizes", "term").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    sums = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist()))
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(terms)], np.int64)


@dataclass
class Scorer:
    """What an owner needs to add its terms' contributions: weights, queries and the corpus's totals."""

    queries: Queries
    weights: np.ndarray
    owner: np.ndarray
    documents: int
    length: int
    top: int

    def bundles(self, owner: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each bundle: its first query, the owner's terms in it, their repeats by query, and what later terms can add."""
        for first in range(0, len(self.queries.items), BUNDLE):
            size = min(BUNDLE, len(self.queries.items) - first)
            begin, end = np.searchsorted(self.queries.pairs[0], [first, first + size])
            query, term, repeats = self.queries.pairs[:, begin:end]
            own, later = self.owner[term] == owner, self.owner[term] > owner
            terms, column = np.unique(term[own], return_inverse=True)
            wanted = np.zeros((len(terms), size))
            wanted[column, query[own] - first] = repeats[own]
            rest = np.bincount(query[later] - first, (repeats * self.weights[term])[later] * MOST_PER_TERM, size)
            yield first, terms, wanted, rest

    def add(self, owner: int, row: dict, carried: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A block's scores (query, place, score) after this owner's terms.

        Sums stay far below 2^53, so that they are exact as doubles. A score stays only if, with all that
        later terms can add, it reaches the block's `top` best of its query.
        """
        sizes = np.frombuffer(row["sizes"], "<i4").astype(np.int64)
        place, term, times = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("place", "term", "times"))
        norm = 100 - 75 + (75 * sizes * self.documents) // max(1, self.length)
        gains = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[place]))
        kept = []
        for first, terms, wanted, rest in self.bundles(owner):
            scores = np.zeros((len(sizes), wanted.shape[1]))
            if len(terms):
                column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                hit = np.flatnonzero(terms[column] == term)
                for begin in range(0, len(sizes), 512):
                    lo, hi = np.searchsorted(place[hit], [begin, begin + 512])
                    part = np.zeros((min(512, len(sizes) - begin), len(terms)))
                    part[place[hit[lo:hi]] - begin, column[hit[lo:hi]]] = gains[hit[lo:hi]]
                    scores[begin:begin + 512] = part @ wanted
            query, at, score = carried
            own = (query >= first) & (query < first + wanted.shape[1])
            scores[at[own], query[own] - first] += score[own]
            least = np.partition(scores, -self.top, axis=0)[-self.top] if len(scores) > self.top else np.zeros(wanted.shape[1])
            at, query = np.nonzero((scores > 0) & (scores + rest >= least))
            kept.append((query + first, at, scores[at, query].astype(np.int64)))
        return tuple(np.concatenate(column) for column in zip(*kept))


STATE = "block string, query binary, place binary, score binary"
POSTINGS = ("sizes", "place", "term", "times")


def top_documents(docs: DataFrame, benchmark: DataFrame, top: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The `top` best documents of each benchmark item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case. A term
    scores more the fewer documents hold it, the more often it occurs in the document and the shorter
    that is; an item's repeated terms count as often as they occur. Only documents that share a term
    are returned, equal scores by doc_id. Items that are null or have no term give no row, and repeated
    item rows count once. Repeated documents and those without an id are ranked like any other.

    Items are taken in groups of `query_bytes` of text; each group reads the texts once.
    """
    spark = docs.sparkSession
    found = [_rank_group(docs, Queries.read(group), top) for group in _query_groups(benchmark, query_bytes)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    folder = work_folder(spark, "ranked")
    for part in found:
        part.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _rank_group(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    terms = len(queries.terms)
    folder = work_folder(spark, "postings")
    find_postings(docs, queries.terms if terms else np.zeros(1, np.uint64)).withColumn("block", F.expr("uuid()")).write.parquet(folder)
    postings = spark.read.parquet(folder)
    documents, length, holders = _totals(postings, max(1, terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    # Each owner has an equal share of all postings at most, so the rarest terms are many and the last are few.
    order = np.argsort(holders, kind="stable")
    owner = np.zeros(len(holders), np.int64)
    owner[order] = np.minimum(np.cumsum(holders[order]) * OWNERS // max(1, holders.sum()), OWNERS - 1)
    scorer = spark.sparkContext.broadcast(Scorer(queries, weights, owner, documents, length, top))

    def owned(number: int) -> DataFrame:
        """The postings of one owner's terms, a row per block."""

        def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owner = scorer.value.owner
            for batch in batches:
                for row in batch.to_pylist():
                    own = owner[np.frombuffer(row["term"], "<i4")] == number
                    cut = {c: [np.frombuffer(row[c], "<i4")[own].tobytes()] for c in POSTINGS[1:]}
                    yield pa.RecordBatch.from_pydict({"block": [row["block"]], "sizes": [row["sizes"]], **cut})

        return postings.select("block", *POSTINGS).mapInArrow(select, "block string, sizes binary, place binary, term binary, times binary")

    def stage(number: int):
        def add(carried: pa.Table, own: pa.Table) -> pa.Table:
            before = [np.frombuffer(b"".join(carried[c].to_pylist()), "<i8") for c in ("query", "place", "score")]
            row = own.to_pylist()[0]
            after = scorer.value.add(number, row, tuple(before))
            return pa.table({"block": [row["block"]], **{c: pa.array([v.astype("<i8").tobytes()], pa.binary()) for c, v in zip(("query", "place", "score"), after)}})

        return add

    state = spark.createDataFrame([], STATE)
    for number in range(OWNERS):
        state = state.groupBy("block").cogroup(owned(number).groupBy("block")).applyInArrow(stage(number), STATE)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores with the ids of their items and documents in place of numbers."""
        items = np.array(scorer.value.queries.items, object)
        for batch in batches:
            for row in batch.to_pylist():
                query, place, score = (np.frombuffer(row[c], "<i8") for c in ("query", "place", "score"))
                ids = np.array(row["ids"], object)
                yield pa.RecordBatch.from_pydict({"query": pa.array(query), "item_id": pa.array(items[query], pa.int64()),
                                                  "doc_id": pa.array(ids[place], pa.int64()), "score": pa.array(score)})

    best = state.join(postings.select("block", "ids"), "block").select("ids", "query", "place", "score").mapInArrow(
        name, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
