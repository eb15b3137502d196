"""Near-duplicate documents by 64-bit similarity fingerprints.

Similar texts share most word shingles, so their fingerprints differ in few bits. Every pair of
fingerprints within the allowed distance is found:

- Equal fingerprints are first reduced to one, so a text copied any number of times is one row.
- A fingerprint is cut into two blocks more than the allowed number of differing bits, which leaves
  two blocks equal in any wanted pair; fingerprints are joined on each choice of two equal blocks.
- A table of Hamming distances to fixed reference fingerprints travels with them. A pair whose
  distances to one reference differ by more than the allowed bits cannot be close (triangle
  inequality). The distance to the first reference, in bands, is part of the join key, so such pairs
  mostly never meet; the other references discard more, and the survivors' own distance is checked.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtside.llm.components import connected_components
from courtside.llm.text import mix
from courtside.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BAND_BITS = 2
PIVOTS = [int(x) for x in mix(np.arange(1, 17, dtype=np.uint64)).view(np.int64)]


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64 bits of a text as a long: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space, A-Z in lower case; a shingle counts as often as it
    occurs. A text with fewer words than a shingle is one shingle; an empty or null text gives 0.
    """

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return compute(text)


def _distance_table(value: Column) -> list[Column]:
    """Hamming distances to the reference fingerprints, eight to a long."""
    distances = [F.bit_count(value.bitwiseXOR(F.lit(p))).cast("long") for p in PIVOTS]
    return [reduce(Column.bitwiseOR, (F.shiftleft(d, 8 * i) for i, d in enumerate(distances[at:at + 8])))
            for at in range(0, len(distances), 8)]


def _within(left: Column, right: Column, bits: int) -> Column:
    """Whether all eight distances in two longs differ by `bits` at most."""
    part = lambda x, i: F.shiftright(x, 8 * i).bitwiseAND(F.lit(255))
    return reduce(and_, (F.abs(part(left, i) - part(right, i)) <= bits for i in range(8)))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (a, b), a < b, of distinct fingerprints `fp` that differ in `max_bits` bits at most.

    A pair can come back more than once, from several equal blocks. Of the two, the one nearer to the
    first reference looks for the other in every band that it can lie in, 2 ** `BAND_BITS` distances wide.
    """
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]
    width = max(hi - lo for lo, hi in zip(cuts, cuts[1:]))
    keys = F.array(*(F.struct(F.lit(n).alias("n"), F.shiftleft(x, width).bitwiseOR(y).alias("key"))
                     for n, (x, y) in enumerate(combinations(blocks, 2))))
    first = F.bit_count(F.col("fp").bitwiseXOR(F.lit(PIVOTS[0])))
    table = prints.select("fp", first.alias("first"), *(d.alias(f"d{i}") for i, d in enumerate(_distance_table(F.col("fp")))))
    band = lambda distance: F.shiftright(distance, BAND_BITS)
    reached = F.explode(F.sequence(band(F.col("first")), band(F.col("first") + max_bits)))
    x = table.select("*", reached.alias("band")).select("*", F.inline(keys)).alias("x")
    y = table.select("*", band(F.col("first")).alias("band"), F.inline(keys)).alias("y")
    near = [_within(F.col(f"x.d{i}"), F.col(f"y.d{i}"), max_bits) for i in range(len(PIVOTS) // 8)]
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("n", "key", "band")]
    once = F.struct("x.first", "x.fp") < F.struct("y.first", "y.fp")
    close = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits
    return x.join(y, reduce(and_, [*same, once, *near, close])).select(F.least("x.fp", "y.fp").alias("a"), F.greatest("x.fp", "y.fp").alias("b"))


def _with_components(prints: DataFrame, keeper: Column, max_bits: int) -> DataFrame:
    """Add `kept`, the least `keeper` of all rows whose fingerprints are linked, to rows with `fp`."""
    distinct = prints.groupBy("fp").agg(F.min(keeper).alias("least"))
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("kept"))
    return prints.join(rooted.join(least, "root").select("fp", "kept"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`.

    Documents are linked when their fingerprints differ in `max_bits` bits at most; the component's
    id is the smallest doc_id reachable over such links, its own included. Documents without words
    have fingerprint zero and are linked like any other. Repeated rows each get a row. A row with a
    null doc_id takes part; its component's id is null if no linked row has one. An empty table
    gives an empty result, and other columns are ignored.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    found = _with_components(prints, F.col("doc_id"), max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("kept").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with all their columns, one of each group of near duplicates.

    The row with the smallest doc_id stays (a null id only if no other is there; of equal ids, the
    smallest text hash). Rows that repeat a doc_id and text count as one.
    """
    row = [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]
    prints = cut_lineage(docs.select("doc_id", *row, fingerprint(F.col("text"), shingle_words).alias("fp")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "id_key", "text_key")
    kept = _with_components(prints, order, max_bits).select("kept.id_key", "kept.text_key").distinct()
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *row)
    kept = keyed.join(kept, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"])
    return kept.select(*(F.col("doc").getField(c).alias(c) for c in docs.columns))
