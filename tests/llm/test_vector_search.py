"""Exact vector search against brute force, with odd rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import vector_search


@pytest.mark.parametrize("part_rows, query_block", [(vector_search.PART_ROWS, vector_search.QUERY_BLOCK), (7, 3)])
def test_search_equals_brute_force(spark, monkeypatch, part_rows, query_block):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(vector_search, "PIVOTS", 5)
    rng = np.random.default_rng(3)
    rows = [(n, [float(x) for x in rng.normal(size=8)]) for n in range(900)]
    rows += [(n, rows[0][1]) for n in range(900, 1000)]
    usable = rows + [(1000, [0.5, 0.5])]
    odd = [(1100, None), (1200, [None] * 8), (1300, [float("nan")] * 8), (1400, [float("inf")] + [0.0] * 7), (None, rows[1][1]), rows[7]]
    table = spark.createDataFrame(usable + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1)).withColumn("v", F.lit(1))
    got = vector_search.top_products(table, F.col("vec_id") % 100 == 0).collect()
    matrix = np.zeros((len(usable), 8), np.int64)
    for n, (_, v) in enumerate(usable):
        matrix[n, :len(v)] = np.floor(1024 * np.array(v, np.float32).astype(float))
    ids = np.array([i for i, _ in usable])
    want = []
    for n in np.flatnonzero(ids % 100 == 0):
        scores = matrix @ matrix[n]
        best = [m for m in np.lexsort((ids, -scores)) if m != n][:10]
        want += [(ids[n], rank, ids[m], scores[m]) for rank, m in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert not vector_search.top_products(table.limit(0), F.col("vec_id") % 100 == 0).count()
    assert [r.vec_id for r in vector_search.top_products(table.where("vec_id in (0, 3)"), F.col("vec_id") == 0).collect()] == [3]
