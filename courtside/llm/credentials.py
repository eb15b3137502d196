"""Finding credentials in texts, by known patterns and by the formats that those teach.

Credentials that follow a known pattern (a named assignment, an access key id, a long hexadecimal
string) are always reported. They also serve as labelled examples: for each kind an automaton learns
how its strings are built, another learns ordinary long words, and every other long word that is
far more likely under a credential's format than as a word is reported too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.automata import FormatAutomaton
from courtside.llm.text import Block, blocks, find_words

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_.=-]+")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
KINDS = ("assign", "access", "hex", "format")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RUN = 6, 20, 24, 16
EXAMPLES_PER_KIND = 2000
MAX_EXAMPLE = 256
MIN_LOG_ODDS = 12.0
MASK = "[SECRET]"

# Character classes in which formats are learned: hexadecimal and other letters, digits, marks.
_CLASSES = str.maketrans("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
                         "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20)
_CLASS_COUNT = 5 + len("+/_.=-")

SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@dataclass
class LongWord:
    """A word of at least `MIN_RUN` bytes and where it starts in its text, in code points."""

    text: str
    start: int


def _texts_with_words(texts: pa.Array) -> Iterator[tuple[str | None, list[LongWord]]]:
    """For each text: the text itself if it names a credential, and its long words."""
    for block in blocks(texts):
        words = find_words(block)
        long = np.flatnonzero(words.ends - words.starts >= MIN_RUN)
        points = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
        found = defaultdict(list)
        owners = np.searchsorted(words.bounds, long, "right") - 1
        for n, start, end in zip(owners.tolist(), words.starts[long].tolist(), words.ends[long].tolist()):
            found[n].append(LongWord(block.data[start:end].tobytes().decode(), int(points[start] - points[block.offsets[n]])))
        for n in range(block.texts):
            raw = block.data[block.offsets[n]:block.offsets[n + 1]].tobytes()
            lower = raw.lower()
            yield raw.decode() if any(k in lower for k in KEYWORDS) else None, found[n]


def _pattern_spans(text: str | None, words: list[LongWord]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known patterns, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= MIN_ASSIGNED]
    for word in words:
        for kind, pattern, least in ((1, ACCESS, MIN_ACCESS), (2, HEX, MIN_HEX)):
            spans += [(word.start + m.start(), kind, word.start + m.end()) for m in pattern.finditer(word.text) if len(m[0]) >= least]
    return sorted(spans)


def _other_runs(words: list[LongWord], spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, str]]:
    """Start and text of the long runs that touch no known span."""
    for word in words:
        for m in LONG_RUN.finditer(word.text):
            start, end = word.start + m.start(), word.start + m.end()
            if end - start >= MIN_RUN and not any(s < end and start < e for s, _, e in spans):
                yield start, m[0]


def _examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """What a text teaches: its credentials by kind number, and its ordinary long runs as kind 3."""
    for texts in batches:
        rows = []
        for text, words in _texts_with_words(texts):
            spans = _pattern_spans(text, words)
            rows.append([{"kind": 3, "value": run} for _, run in _other_runs(words, spans)])
            rows[-1] += [{"kind": 0, "value": m[2]} for m in ASSIGN.finditer(text or "") if len(m[2]) >= MIN_ASSIGNED]
            rows[-1] += [{"kind": kind, "value": m[0]} for word in words for kind, pattern, least in ((1, ACCESS, MIN_ACCESS), (2, HEX, MIN_HEX))
                         for m in pattern.finditer(word.text) if len(m[0]) >= least]
        yield pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string())])))


@dataclass
class SecretFormats:
    """Automata of the credential kinds, and one of ordinary long words."""

    credentials: list[FormatAutomaton]
    ordinary: FormatAutomaton

    def log_odds(self, run: str) -> float:
        """How much likelier a run is as a credential than as a word, in natural logs."""
        classes = run.translate(_CLASSES)
        return max((a.log_likelihood(classes) for a in self.credentials), default=-np.inf) - self.ordinary.log_likelihood(classes)


def sample_values(found: DataFrame, per_kind: int) -> DataFrame:
    """A uniform sample of the different values of each kind, `per_kind` at most: kind, value.

    Values are dealt into slots by one hash, and each slot gives the value with the least other hash,
    so that the sample is as mixed as the values, however many there are.
    """
    slot = F.pmod(F.xxhash64("value"), F.lit(per_kind)).alias("slot")
    return found.groupBy("kind", slot).agg(F.min_by("value", F.xxhash64(F.lit("order"), "value")).alias("value")).select("kind", "value")


def learn_formats(docs: DataFrame, per_kind: int = EXAMPLES_PER_KIND) -> SecretFormats:
    """Learn formats from the credentials that known patterns find in `docs`.

    Up to `per_kind` different strings of each kind are used, none longer than `MAX_EXAMPLE` characters,
    so that embedded data can't make the automata large; longer ones are scored like all others. Ordinary
    words are learned in capitals as well.
    """
    examples_in = F.arrow_udf(_examples, "array<struct<kind: int, value: string>>")
    examples = defaultdict(list)
    for row in sorted(sample_values(docs.select(F.inline(examples_in("text"))).where(F.length("value") <= MAX_EXAMPLE), per_kind).collect()):
        examples[row["kind"]].append(row["value"].translate(_CLASSES))
    ordinary = FormatAutomaton([*examples[3], *map(str.upper, examples[3])], _CLASS_COUNT)
    return SecretFormats([FormatAutomaton(examples[k], _CLASS_COUNT) for k in range(3) if examples[k]], ordinary)


def secret_spans(text: Column, formats: SecretFormats, min_log_odds: float = MIN_LOG_ODDS) -> Column:
    """Credentials in a text: an array of kind, start and end (code points, end exclusive).

    Ordered by start, then kind. Spans of kind `format` are those that only the learned formats
    find. A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for whole, words in _texts_with_words(texts):
                spans = _pattern_spans(whole, words)
                spans += [(start, 3, start + len(run)) for start, run in _other_runs(words, spans) if formats.log_odds(run) >= min_log_odds]
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            yield pa.array(rows, pa.list_(_SPAN))

    return scan(text)


def scan_documents(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """One row per document: doc_id and `found`, its credentials. Repeated rows and null ids stay."""
    return docs.select("doc_id", secret_spans(F.col("text"), formats).alias("found"))


def mask_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """All documents and columns, with `[SECRET]` in the place of every credential in `text`.

    Spans that overlap are masked together. An `n_chars` column follows the new text; a null text
    stays null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for span in found or ():
                if span["start"] >= done:
                    parts += [text[done:span["start"]], MASK]
                done = max(done, span["end"])
            out.append(text if text is None else "".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    masked = docs.withColumn("text", mask(docs["text"], secret_spans(docs["text"], formats)))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
