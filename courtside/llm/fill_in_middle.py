"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between words. The places between words are found through a learned index: the character
offsets of all boundaries of a block of texts are covered by straight lines, each within a fixed
error, and the small errors that remain are stored. A boundary's offset is then predicted from its
number and corrected exactly. Which texts are rearranged, and where they are cut, follows from their
doc_id alone, so every run gives the same texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import IS_SPACE, Block, blocks, find_words

SEED = 42
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class RankIndex:
    """A sorted, non-empty array of integers as straight lines over their ranks, with a byte per value to correct them."""

    MAX_ERROR = 127

    def __init__(self, values: np.ndarray):
        """Start from one line through the first and last value; halve each line that errs too much."""
        firsts = np.zeros(1, np.int64)
        while True:
            lasts = np.append(firsts[1:], len(values)) - 1
            self.firsts, self.origins = firsts, values[firsts]
            self.slopes = (values[lasts] - self.origins) / np.maximum(lasts - firsts, 1)
            errors = values - self._predict(np.arange(len(values)))
            bad = np.maximum.reduceat(np.abs(errors), firsts) > self.MAX_ERROR
            if not bad.any():
                break
            firsts = np.sort(np.append(firsts, (firsts + lasts + 1)[bad] // 2))
        self.errors = errors.astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.origins[line] + np.rint(self.slopes[line] * (ranks - self.firsts[line])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.errors[ranks]


def boundaries(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of all boundaries between units, and for each text the number of its first one.

    A unit is a word with the white space before it, or the white space at a text's end. A text of n
    units has n + 1 boundaries, its two ends among them.
    """
    words = find_words(block)
    begins, ends = block.offsets[:-1], block.offsets[1:]
    trailing = ends > begins
    trailing[trailing] = IS_SPACE[block.data[ends[trailing] - 1]]
    places = np.sort(np.concatenate([begins, words.ends, ends[trailing]]))
    characters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    return characters[places], np.append(0, np.cumsum(words.counts() + trailing + 1))


def find_cuts(texts: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
    """Per text its number of units, and the characters before its two cuts, chosen by two draws."""
    draws = np.stack([draw_a.to_numpy(zero_copy_only=False), draw_b.to_numpy(zero_copy_only=False)])
    found = [np.zeros((3, 0), np.int64)]
    for block in blocks(texts):
        offsets, bounds = boundaries(block)
        index = RankIndex(offsets)
        first, n = bounds[:-1], np.diff(bounds) - 1
        ranks = np.sort(draws[:, block.first:block.first + block.texts] % (n + 1), axis=0)
        found.append(np.vstack([n, index[first + ranks] - index[first]]))
    n, cut_a, cut_b = np.concatenate(found, axis=1)
    return pa.StructArray.from_arrays([pa.array(n), pa.array(cut_a), pa.array(cut_b)], ["n", "first", "second"])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four integers below 2^32 that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def rearrange(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n (its units), form, prefix_chars, middle_chars and the training text `output`.

    Form 'psm' is prefix, suffix, middle, 'spm' is suffix, prefix, middle, each part behind its mark;
    'plain' is the text as it is, for half of all documents, for empty texts and for those that hold a
    mark already. Plain texts have no prefix_chars and middle_chars. A null text counts as empty, a
    null id as an id without digits; repeated rows give a row each.
    """
    text = F.coalesce("text", F.lit(""))
    cuts = F.arrow_udf(find_cuts, "struct<n long, first long, second long>")
    cut_a, cut_b, choice, order = _draws(F.col("doc_id"), seed)
    marked = F.contains("body", F.lit(PREFIX)) | F.contains("body", F.lit(SUFFIX)) | F.contains("body", F.lit(MIDDLE))
    plain = (F.col("body") == "") | marked | (choice % 100 >= REARRANGED_PERCENT)
    form = F.when(plain, "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("body")).select("doc_id", "body", form.alias("form"), cuts("body", cut_a, cut_b).alias("cut"))
    part = lambda start, length: F.substring("body", (start + 1).cast("int"), length.cast("int"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = part(first * 0, first), part(first, second - first), part(second, F.length("body"))
    output = (F.when(F.col("form") == "plain", F.col("body"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "cut.n", "form", F.when(moved, first).alias("prefix_chars"),
                      F.when(moved, second - first).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. Marks occur once each, so the parts lie between them."""
    after = lambda mark: F.substring_index(output, mark, -1)
    between = lambda mark, stop: F.substring_index(after(mark), stop, 1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), after(MIDDLE), between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))))
