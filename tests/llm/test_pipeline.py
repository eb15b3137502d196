"""The whole way from documents to packed sequences, on odd rows and on empty tables.

All texts and credentials are made up for these tests.
"""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def run(spark, **tables):
    folder = tempfile.mkdtemp(prefix="corpus-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, folder)


def test_documents_are_dropped_masked_and_packed(spark):
    rng = random.Random(1)
    draw = lambda size: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(size))
    item, text = draw(20), draw(300)
    docs = [(1, text), (2, text), (3, f"{draw(40)} {item} {draw(40)}"), (4, f"{draw(50)} password = hunter2hunter2"), (5, None), (6, ""), (7, draw(5000)), (None, "no id")]
    packed = run(spark, documents=([(i, t, "en", "web", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long"),
                 labels=([], "doc_id long, quality int, toxic int"), benchmark=([(1, item), (2, None)], "item_id long, text string")).collect()
    kept = {r.doc_id for r in packed}
    # 2 repeats 1, 3 holds a benchmark item, and 6 is as empty as 5.
    assert kept == {1, 4, 5, 7, None}
    assert sum(r.length for r in packed if r.doc_id == 7) == next(r.doc_tokens for r in packed if r.doc_id == 7) > 5000


def test_empty_tables_give_no_sequences(spark):
    assert not run(spark, documents=([], "doc_id long, text string, lang string, source string, n_chars long"), labels=([], "doc_id long, quality int, toxic int"),
                   benchmark=([], "item_id long, text string")).count()
