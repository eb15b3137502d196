"""Ranked search, fill-in-middle texts and language identification against plain versions, with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.llm import fill_in_middle, language_id, lexical_search, queries, text

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, " led by a space and éé 東京 "), (6, "has <S> inside"), (None, "no id"), (7, "x " * 30_000),
       (8, "12 34 !!"), (9, "twice"), (9, "twice")]


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd rows, with further columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "aa", 1, "b", 2.0) for i, t in ODD], "doc_id long, text string, lang string, n long, block string, score double")


def plain_ranking(docs, items, top=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower)))
    held = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    count, length = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(t for _, c in held for t in c)
    rows = []
    for item, wanted in {(i, t) for i, t in items if t}:
        scores = []
        for (i, c), n in zip(held, sizes):
            score = sum(r * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n * count // length)))
                        for t, r in terms(wanted).items() if t in c)
            if score:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=key)


def test_ranking_equals_the_plain_one(spark, odd_docs, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(400)]
    draw = lambda size: " ".join(vocabulary[int(400 * rng.random() ** 3)] for _ in range(size))
    docs = ODD + [(100 + n, draw(rng.randint(1, 200))) for n in range(600)] + [(1000 + n, "W1 w2, w3") for n in range(15)]
    items = [(n, draw(rng.randint(1, 40))) for n in range(40)] + [(50, None), (51, ""), (52, "!!"), (53, "東京 never-seen"), (54, "w1 w1 W1"), (54, "w1 w1 W1"), (None, "w2")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "BUNDLE", 7)
    want = plain_ranking(docs, items)
    assert sorted(map(tuple, lexical_search.top_documents(table, benchmark).collect()), key=key) == want
    assert sorted(map(tuple, lexical_search.top_documents(table, benchmark, query_bytes=2000).collect()), key=key) == want
    assert not lexical_search.top_documents(odd_docs.limit(0), benchmark).count()
    assert not lexical_search.top_documents(odd_docs, benchmark.limit(0)).count()


def plain_middle(i, t):
    t = t or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", t)
    digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[n:n + 8], 16) for n in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not t or re.search("<[PSM]>", t) or h[2] % 100 >= 50:
        return i, len(units), "plain", None, None, t
    if h[3] % 100 < 80:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, odd_docs):
    rng = random.Random(4)
    more = [(20 + n, "".join(rng.choice(["a", "é", "東", " ", "\n", "<", "S>", "word"]) for _ in range(rng.randint(1, 80)))) for n in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = fill_in_middle.rearrange(docs)
    assert sorted(map(tuple, found.collect()), key=key) == sorted((plain_middle(i, t) for i, t in ODD + more), key=key)
    back = found.select("doc_id", fill_in_middle.restore(F.col("output"), F.col("form")).alias("text")).collect()
    assert Counter(map(tuple, back)) == Counter((i, t or "") for i, t in ODD + more)
    assert fill_in_middle.rearrange(odd_docs).count() == len(ODD) and not fill_in_middle.rearrange(odd_docs.limit(0)).count()


def test_rank_index_is_exact_and_small():
    steps = np.random.default_rng(1).choice([1, 5, 9, 5000], 20_000, p=[0.5, 0.3, 0.19, 0.01])
    for values in (np.cumsum(steps), np.arange(1000) * 7, np.array([3]), np.zeros(5, np.int64)):
        index = fill_in_middle.RankIndex(values)
        assert (index[np.arange(len(values))] == values).all() and index.errors.itemsize == 1
    assert len(fill_in_middle.RankIndex(np.arange(1000) * 7).firsts) == 1


def test_languages_of_held_out_documents(spark, odd_docs, sf001):
    docs = queries.read_table(spark, sf001, "documents")
    models = language_id.train(docs, ~language_id.held_out(F.col("doc_id")))
    found = language_id.predict_languages(docs, models).join(docs, "doc_id").where(language_id.held_out(F.col("doc_id"))).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 100
    odd = {r.doc_id: r for r in language_id.predict_languages(odd_docs, models).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {1, 2, 3, 8} and all(0 <= r.score <= 1 for r in odd.values())
    strange = spark.createDataFrame([(1, "zxq kvvj qqzx wjkq xzzv " * 20)], "doc_id long, text string")
    assert not language_id.predict_languages(strange, models).first().accepted
    none = language_id.train(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.predict_languages(odd_docs, none).collect()} == {"und"}
    assert not language_id.predict_languages(odd_docs.limit(0), models).count()


def test_character_probabilities_add_up():
    """After any letters, the next letters, an unknown one and the word's end share a probability of one."""
    words = pd.DataFrame({"lang": ["aa"] * 5 + ["bb"] * 3, "word": ["the", "then", "ten", "net", "hen", "der", "den", "ende"],
                          "n": [9, 3, 2, 1, 1, 5, 4, 1], "place": [1, 2, 3, 4, 5, 1, 2, 3]})
    models = language_id.LanguageModels.fit(words)
    for before in ("t", "th", "the", "den", "x", "xt"):
        costs = [models.letter_costs([before + c])[0][-2] for c in sorted(set("".join(words["word"]))) + ["?"]]
        end = models.letter_costs([before])[0][-1]
        assert np.allclose(np.exp(-np.stack([*costs, end])).sum(0), 1, atol=1e-5)


def test_fold_is_by_the_id_as_text(spark):
    from zlib import crc32
    rows = spark.range(50).select("id", language_id.held_out(F.col("id")).alias("h"), text.fold_of(F.col("id"), 4).alias("f")).collect()
    assert all(r.f == crc32(str(r.id).encode()) % 4 and r.h == (r.f == 2) for r in rows)
