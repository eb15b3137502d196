"""Round trips through the CSV ingest, the stage tables and the checked CSV export."""

from __future__ import annotations

import os
import tempfile

import pytest

from courtside.plans import staged
from courtside.schemas import SCHEMAS
from courtside.sources.csv_folder import ingest_raw_folder
from courtside.sources.tables import table_path


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_checked_export(spark):
    sub = spark.createDataFrame([("2024_1_2", 0.25), ("2024_1_3", 0.5)], "id string, pred double")
    template = spark.createDataFrame([("2024_1_2", 0.5), ("2024_1_3", 0.5)], "id string, pred double")
    report = staged.submission_report(sub, template)
    assert report["passed"]
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "sub")
    assert staged.write_checked_csv(sub, report, out) == 2
    back = spark.read.option("header", True).schema("ID string, Pred double").csv(out)
    assert back.columns == ["ID", "Pred"] and sorted(map(tuple, back.collect())) == sorted(map(tuple, sub.collect()))
    for bad in (sub.limit(1), sub.union(sub), sub.select("pred", "id"),
                sub.union(spark.createDataFrame([("2024_2_3", 0.1)], "id string, pred double"))):
        report = staged.submission_report(bad, template)
        assert not report["passed"]
        target = os.path.join(tempfile.mkdtemp(prefix="export-bad-"), "sub")
        with pytest.raises(staged.SubmissionCheckFailed):
            staged.write_checked_csv(bad, report, target)
        assert not os.path.exists(target)


def test_entries_are_exported_only_if_they_pass(spark):
    """One entry covers its league's template, the other lacks a pair."""
    folder = tempfile.mkdtemp(prefix="entries-")
    pairs = ["2024_1_2", "2024_1_3", "2024_2_3"]
    tables = {"teams": [(n, f"Team {n}", 7, 2001, 2024) for n in (1, 2, 3)], "submission_template": [(p, 0.5) for p in pairs],
              "backtest_template": [], "entries": [(10, p, 0.25) for p in pairs] + [(11, p, 0.75) for p in pairs[:2]]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    good, bad = (os.path.join(folder, "out", n) for n in ("good", "bad"))
    assert tuple(staged.export_submission_csv(spark, folder, out=good).first()) == (10, 7, True, 3)
    back = spark.read.option("header", True).schema("ID string, Pred double").csv(good)
    assert back.columns == ["ID", "Pred"] and sorted(map(tuple, back.collect())) == [(p, 0.25) for p in pairs]
    assert tuple(staged.export_submission_csv(spark, folder, 11, 7, bad).first()) == (11, 7, False, 0)
    with pytest.raises(staged.SubmissionCheckFailed) as failed:
        staged.export_submission_csv(spark, folder, 11, 7, bad, strict=True)
    assert failed.value.report["n_missing"] == 1 and not os.path.exists(bad)
