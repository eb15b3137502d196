"""Language identification by interpolated Kneser-Ney character models, one per language.

Texts are read as words of letters in lower case. A language's model gives each letter of a word,
and the word's end, a probability by up to three characters before it. All models share one sorted
array of character-run hashes, with a column of probabilities for each language. A text gets the
language under which its letters cost least on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import blocks, find_words, fold_of, mix, run_hashes, sum_by_text, word_hashes
from courtside.session import cut_lineage

FOLDS = 4
HELD_OUT_FOLD = 2
UNDETERMINED = "und"
ORDER = 4
MAX_LANGUAGES = 100
SAMPLE_ROWS = 4_000
MODEL_WORDS = 20_000
MODEL_CELLS = 40_000_000
MAX_WORD = 64
ACCEPTED_SHARE = 0.99
BLOCK_BYTES = 4 << 20
WORK_CELLS = 1 << 20
EDGE = ord(" ")


def letters(text: Column) -> Column:
    """A text's words of letters in lower case, one space between them; null gives an empty text."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def _runs(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the 1 to ORDER characters that end at each place, with each place's word and depth.

    Words are laid out with a space before each and one at the end, so that the space behind a word
    is its end and the start of the next. `depth` is how many characters of the word, that start
    included, precede a place; runs that are longer reach into another word and don't count.
    """
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), "<u4")
    hashes = mix(codes.astype(np.uint64) + np.uint64(1))
    edges = np.flatnonzero(codes == EDGE)
    owner = np.repeat(np.arange(len(words)), np.diff(edges))
    depth = np.arange(1, len(codes)) - edges[:-1][owner]
    runs = [np.concatenate([np.zeros(n, np.uint64), run_hashes(hashes, n + 1)]) for n in range(ORDER)]
    return runs, owner, depth


def fit_language(words: list[str], counts: np.ndarray, alphabet: int) -> pd.DataFrame:
    """An interpolated Kneser-Ney model of counted words: a row per character run.

    `chance` is the log probability of a run's last character after the others, `backoff` the log
    weight of the shorter context where the run is a context and the next character was not seen
    after it. Runs count by how many different characters precede them; the longest ones, and those
    at a word's start, by how often they occur.
    """
    runs, owner, depth = _runs(words)
    weight = counts[owner].astype(np.float64)
    tables = []
    for n in range(ORDER):
        at = np.flatnonzero(depth >= n) + 1
        rows = pd.DataFrame({"run": runs[n][at], "suffix": runs[n - 1][at] if n else np.uint64(0), "context": runs[n - 1][at - 1] if n else np.uint64(0),
                             "weight": weight[at - 1], "starts": depth[at - 1] == n})
        table = rows.groupby("run").agg(suffix=("suffix", "first"), context=("context", "first"), count=("weight", "sum"), starts=("starts", "first"))
        if n + 1 < ORDER:
            longer = np.flatnonzero(depth >= n + 1) + 1
            before = pd.DataFrame({"run": runs[n][longer], "longer": runs[n + 1][longer]}).drop_duplicates()["run"].value_counts()
            kinds = before.reindex(table.index).fillna(0).to_numpy()
            table["count"] = np.where(table["starts"] & (n > 0), table["count"], np.maximum(kinds, 1))
        tables.append(table)
    lower = pd.Series(dtype=np.float64)
    backoffs = []
    for n, table in enumerate(tables):
        once, twice = (table["count"] == 1).sum(), (table["count"] == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts = table.groupby("context")["count"].agg(["sum", "size"])
        weights = discount * contexts["size"] / contexts["sum"]
        sums, rest = contexts["sum"].reindex(table["context"]).to_numpy(), weights.reindex(table["context"]).to_numpy()
        below = lower.reindex(table["suffix"]).to_numpy() if n else 1 / alphabet
        lower = pd.Series((table["count"].to_numpy() - discount) / sums + rest * below, index=table.index)
        table["chance"] = np.log(lower)
        backoffs.append(np.log(weights))
    model = pd.concat(tables)[["chance"]].join(pd.concat(backoffs[1:]).rename("backoff"), how="outer")
    unseen = pd.DataFrame({"chance": [np.nan], "backoff": backoffs[0].to_numpy() - np.log(alphabet)}, index=[np.uint64(0)])
    return pd.concat([model, unseen])


@dataclass
class LanguageModels:
    """Character models of all languages over one sorted array of run hashes.

    `limits` has for each language the highest cost per character that its own texts usually have,
    and `sharpness` turns differences of cost into probabilities.
    """

    languages: list[str]
    runs: np.ndarray
    chances: np.ndarray
    backoffs: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0

    def __post_init__(self) -> None:
        """Hashes are spread evenly, so their leading bits tell where in the array to begin a search."""
        self.shift = np.uint64(64 - min(20, len(self.runs).bit_length() + 3))
        self.begins = np.searchsorted(self.runs, np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift)
        self.steps = int(np.diff(self.begins, append=len(self.runs)).max())

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of run hashes, and whether they are there at all."""
        at = np.minimum(self.begins[runs >> self.shift], len(self.runs) - 1)
        for _ in range(self.steps):
            at = np.minimum(at + (self.runs[at] < runs), len(self.runs) - 1)
        return at, self.runs[at] == runs

    @classmethod
    def fit(cls, words: pd.DataFrame) -> LanguageModels:
        """Models from rows of lang, word, n and place, the word's rank in its language.

        With many languages fewer words of each are used, so that the arrays keep within a fixed size.
        """
        languages = sorted(words["lang"].unique())
        words = words[words["place"] <= MODEL_CELLS // max(1, len(languages)) ** 2]
        alphabet = len(set("".join(words["word"]))) + 2
        parts = [fit_language(w["word"].tolist(), w["n"].to_numpy(), alphabet) for _, w in words.sort_values(["lang", "word"]).groupby("lang")]
        runs = np.unique(np.concatenate([p.index.to_numpy(np.uint64) for p in parts])) if parts else np.zeros(1, np.uint64)
        chances, backoffs = (np.stack([p[c].reindex(runs).to_numpy(np.float32) for p in parts], axis=1) if parts else np.zeros((1, 0), np.float32)
                             for c in ("chance", "backoff"))
        return cls(languages, runs, chances, np.nan_to_num(backoffs), np.full(len(languages), np.inf))

    def letter_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The cost (negative log probability) of every letter and word end in each language, and the word it is in."""
        runs, owner, depth = _runs(words)
        chance = np.broadcast_to(self.backoffs[0], (len(owner), len(self.languages)))
        context = None
        for n, run in enumerate(runs):
            at, known = self.find(run)
            known &= np.append(0, depth) >= n
            own = np.where(known[1:, None], self.chances[at[1:]], np.nan)
            if n:
                chance = chance + np.where(context[1][:-1, None] & (depth >= n)[:, None], self.backoffs[context[0][:-1]], 0)
            chance = np.where(np.isnan(own), chance, own)
            context = at, known
        return -chance.astype(np.float64), owner

    def word_costs(self, words: list[str]) -> np.ndarray:
        """For each word and language, the summed cost of its letters and its end."""
        costs, owner = self.letter_costs(words)
        return sum_by_text(costs, np.searchsorted(owner, np.arange(len(words) + 1)))

    def costs(self, texts: pa.Array) -> np.ndarray:
        """A row per text of `letters`: its cost per character under each language; empty texts cost nothing."""
        rows = [np.zeros((0, len(self.languages)))]
        for block in blocks(texts, BLOCK_BYTES):
            words = find_words(block)
            codes, kinds = pd.factorize(word_hashes(block, words))
            first = np.zeros(len(kinds), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = block.data.tobytes()
            different = [raw[s:e].decode() for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            if not different:
                rows.append(np.zeros((block.texts, len(self.languages))))
                continue
            sizes = np.array([len(w) + 1 for w in different])
            groups = np.cumsum(sizes) * len(self.languages) // WORK_CELLS
            cuts = [0, *np.flatnonzero(np.diff(groups)) + 1, len(different)]
            costs = np.vstack([self.word_costs(different[a:b]) for a, b in zip(cuts, cuts[1:])])
            total = sum_by_text(costs[codes], words.bounds)
            rows.append(total / np.maximum(sum_by_text(sizes[codes], words.bounds), 1)[:, None])
        return np.vstack(rows)

    def shares(self, costs: np.ndarray) -> np.ndarray:
        """Probabilities of the languages by their costs."""
        odds = np.exp(self.sharpness * (costs.min(1, keepdims=True) - costs))
        return odds / odds.sum(1, keepdims=True)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; those with a null id are not."""
    return fold_of(doc_id, FOLDS) == HELD_OUT_FOLD


def train(docs: DataFrame, learned: Column, sample_rows: int = SAMPLE_ROWS, model_words: int = MODEL_WORDS,
          max_languages: int = MAX_LANGUAGES) -> LanguageModels:
    """Learn the languages named in `lang` from the rows for which `learned` holds.

    The `max_languages` with the most documents are learned. About `sample_rows` documents of each are
    used, drawn by a hash, so every language has a fair sample however many documents it has. Nine tenths of them are counted, and
    of their words the `model_words` most frequent make the model. The others set how sure a cost
    difference makes and which cost is too high for a language. Words of over 64 letters are left out.
    """
    named = docs.where(learned & F.col("lang").isNotNull())
    sizes = named.groupBy("lang").agg(F.count("*").alias("documents_of_lang")).orderBy(F.desc("documents_of_lang"), "lang").limit(max_languages)
    drawn = named.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("documents_of_lang")) < sample_rows)
    sample = cut_lineage(drawn.select("lang", letters(F.col("text")).alias("words"), (F.pmod(F.hash("text"), F.lit(10)) > 0).alias("counted")).where("words <> ''"))
    words = sample.where("counted").select("lang", F.explode(F.split("words", " ")).alias("word")).where(F.length("word") <= MAX_WORD)
    ranked = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    models = LanguageModels.fit(ranked.where(F.col("place") <= model_words).toPandas())
    if models.languages:
        _calibrate(models, sample.where("not counted"))
    return models


def _calibrate(models: LanguageModels, texts: DataFrame) -> None:
    """Set `sharpness` by log loss, and each language's limit by its own texts' costs."""

    @F.arrow_udf("array<double>")
    def costs(words: pa.Array) -> pa.Array:
        return pa.array(list(models.costs(words)), pa.list_(pa.float64()))

    rows = texts.where(F.col("lang").isin(models.languages)).select("lang", costs("words").alias("costs")).toPandas()
    if not len(rows):
        return
    found = np.array(rows["costs"].tolist())
    truth = np.searchsorted(models.languages, rows["lang"])
    own = found[np.arange(len(found)), truth]
    choices = np.geomspace(1, 256, 33)
    gaps = found - own[:, None]
    models.sharpness = float(min(choices, key=lambda s: np.log(np.exp(np.minimum(-s * gaps, 500)).sum(1)).mean() + s / 1e4))
    models.limits = np.array([np.quantile(own[truth == n], ACCEPTED_SHARE) if (truth == n).any() else np.inf for n in range(len(models.languages))])


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Per document: doc_id, lang_pred, score (its probability among the learned languages) and accepted.

    `accepted` is false where the text costs more than nearly all texts of that language, as texts in
    a language that was not learned do. Texts that are null or have no letter are 'und' with score 0
    and not accepted, and so are all texts if no language was learned. Ties go to the first language
    by name. Repeated rows and null ids give a row each.
    """
    known = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang string, score double, accepted boolean>")
    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = known.value
        names = np.array([*models.languages, UNDETERMINED], object)
        for words in batches:
            costs = models.costs(words)
            some = (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0) & bool(models.languages)
            best, score, accepted = np.full(len(words), len(models.languages)), np.zeros(len(words)), np.zeros(len(words), bool)
            if some.any():
                best[some] = costs[some].argmin(1)
                score[some] = models.shares(costs[some]).max(1)
                accepted[some] = costs[some].min(1) <= models.limits[best[some]]
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    found = docs.select("doc_id", choose(letters(F.col("text"))).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")
