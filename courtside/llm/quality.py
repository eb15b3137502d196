"""A quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word is two terms: its letters (hashed to a fixed number of buckets) and its form (capitals
only, symbols, digits, a repeat of the word before). A term has a sparse random index vector; its
word vector is the sum of the index vectors of the terms beside it in the training texts, at unit
length. A document is the mean of its words' vectors, and a network with one hidden layer turns
that into a probability, whose temperature is set on rows that the network was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import Block, blocks, find_words, fold_of, mix, sum_by_text, word_hashes
from courtside.session import cut_lineage

BUCKETS = 1 << 14
FORMS = 32
DIMENSIONS = 32
FOLDS = 5
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3
TRAINING_TASKS = 8


def index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, one per term, derived from the term's number."""
    terms = np.arange(BUCKETS + FORMS, dtype=np.uint64)
    vectors = np.zeros((len(terms), DIMENSIONS), np.float32)
    for n in range(4):
        draw = mix(terms * np.uint64(4) + np.uint64(n + 1))
        vectors[np.arange(len(terms)), (draw % np.uint64(DIMENSIONS)).astype(int)] += 1 - 2 * (draw >> np.uint64(63)).astype(np.float32)
    return vectors


def _byte_kinds() -> np.ndarray:
    """For each byte value: is it a capital, another letter, a digit, a symbol (ASCII only)."""
    kinds = np.zeros((256, 4), np.int32)
    for value in range(256):
        char = chr(value)
        kinds[value] = ("A" <= char <= "Z", "a" <= char <= "z" or value > 127, "0" <= char <= "9",
                        33 <= value < 127 and not char.isalnum())
    return kinds


_KINDS = _byte_kinds()


def terms_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a block's words: letter terms, form terms, and where each text's words begin."""
    words = find_words(block)
    hashes = word_hashes(block, words)
    counts = []
    for kind in range(4):
        sums = np.zeros(len(block.data) + 1, np.int32)
        np.cumsum(_KINDS[:, kind][block.data], out=sums[1:])
        counts.append(sums[words.ends] - sums[words.starts])
    capitals, others, digits, symbols = counts
    repeat = np.zeros(len(hashes), bool)
    repeat[1:] = hashes[1:] == hashes[:-1]
    repeat[words.bounds[:-1][words.counts() > 0]] = False
    flags = ((capitals > 1) & (others == 0), symbols > 1, capitals + others + digits == 0, digits > 0, repeat)
    forms = sum(flag.astype(np.int64) << n for n, flag in enumerate(flags))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), forms, words.bounds


def _context_sums(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: for every term, the summed index vectors of the terms beside it."""
    index = index_vectors()
    sums = np.zeros((BUCKETS + FORMS, DIMENSIONS), np.float64)
    for batch in texts:
        for block in blocks(batch.column(0)):
            letters, forms, bounds = terms_of(block)
            own = index[letters] + index[BUCKETS + forms]
            near = index[BUCKETS + forms].copy()
            near[1:] += own[:-1]
            near[:-1] += own[1:]
            for terms in (letters, BUCKETS + forms):
                for d in range(DIMENSIONS):
                    sums[:, d] += np.bincount(terms, near[:, d], len(sums))
    yield pa.RecordBatch.from_pydict({"sums": [sums.astype(np.float32).tobytes()]})


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: the mean vector of its words' letters, then that of their forms."""
    rows = [np.zeros((0, 2 * DIMENSIONS), np.float32)]
    for block in blocks(texts):
        letters, forms, bounds = terms_of(block)
        counts = np.diff(bounds)
        text_of = np.repeat(np.arange(len(counts)), counts)
        shares = np.bincount(text_of * FORMS + forms, minlength=len(counts) * FORMS).reshape(-1, FORMS)
        both = np.hstack([sum_by_text(vectors[letters], bounds), shares @ vectors[BUCKETS:]])
        rows.append((both / np.maximum(counts, 1)[:, None]).astype(np.float32))
    return np.vstack(rows)


@dataclass
class Network:
    """A hidden layer of tanh units, a logistic output, and the temperature that divides its logit."""

    layers: list[np.ndarray]
    center: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((rows - self.center) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -500, 500)))


def undecided_network(width: int) -> Network:
    """A network that gives every row a probability of one half."""
    return Network([np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], np.zeros(width), np.ones(width))


def fit_network(rows: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 40, seed: int = 7) -> Network:
    """Fit by Adam on nine tenths of the rows, then choose the temperature by log loss on the rest.

    The rest's labels are drawn in from 0 and 1 by one row each way, so that rows which separate
    perfectly don't ask for endless certainty.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = np.split(order, [len(order) // 10])
    width = rows.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    network = Network(layers, rows[used].mean(0), rows[used].std(0) + 1e-3)
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    scaled = (rows - network.center) / network.scale
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            w1, b1, w2, b2 = layers
            inner = np.tanh(scaled[part] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -500, 500))) - labels[part]) / len(part)
            back = np.outer(error, w2) * (1 - inner ** 2)
            step += 1
            for i, grad in enumerate((scaled[part].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad ** 2
                layers[i] -= 0.005 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        choices = np.geomspace(0.25, 64, 65)
        logits = network.logits(rows[held])[None, :] / choices[:, None]
        good = labels[held].sum()
        target = np.where(labels[held] > 0.5, (good + 1) / (good + 2), 1 / (len(held) - good + 2))
        losses = (np.logaddexp(0, logits) - target * logits).mean(1)
        network.temperature = float(choices[losses.argmin()])
    return network


@dataclass
class QualityModel:
    """Word vectors and the network over their means."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is of good quality; null counts as an empty text."""
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(pool(texts, vectors)), pa.float64())

        return compute(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn quality (0 or 1) from the labelled documents outside the held-out fold.

    At most `max_rows` labelled documents are used, those whose doc_id hashes lowest; word vectors
    come from the same texts. A document labelled more than once counts with its mean label, and
    rows that repeat a doc_id count once. Rows without a doc_id or label are passed over. If no labelled
    document is left, every text scores one half, which keeps it.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & (fold_of(F.col("doc_id"), FOLDS) != 0))
    known = known.groupBy("doc_id").agg(F.avg("quality").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(known), "doc_id").groupBy("doc_id", "y").agg(F.min("text").alias("text"))
    sample = cut_lineage(labelled.repartition(TRAINING_TASKS, "doc_id").select("text", "y"))
    sums = np.zeros((BUCKETS + FORMS, DIMENSIONS))
    for row in sample.select("text").mapInArrow(_context_sums, "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"], np.float32).reshape(sums.shape)
    vectors = unit_rows(sums)
    vectors[BUCKETS:] += unit_rows(index_vectors()[BUCKETS:])

    @F.arrow_udf("binary")
    def pooled(text: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pool(text, vectors)], pa.binary())

    rows = sample.select(pooled("text").alias("x"), "y").toArrow()
    if not rows.num_rows:
        return QualityModel(vectors, undecided_network(2 * DIMENSIONS))
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    order = np.lexsort([*x.T[:4], rows["y"].to_numpy()])
    return QualityModel(vectors, fit_network(x[order].astype(np.float64), rows["y"].to_numpy()[order]))


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = KEEP_SCORE) -> DataFrame:
    """Per document: doc_id, held_out (never used to learn), score, and predicted (1 from `threshold` up)."""
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), FOLDS) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = KEEP_SCORE) -> DataFrame:
    """The documents, with all their columns, that score `threshold` or more."""
    return docs.where(model.score(docs["text"]) >= threshold)
