"""Whether the seasons to be predicted look like those that the model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.ranking import running_totals


def _cells(matrix: DataFrame, features: list[str], scoring: int) -> DataFrame:
    """One row per value present: the feature, the value and which matrix it is from."""
    cells = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features))
    return matrix.select(F.inline(cells)).where("value is not null").withColumn("scoring", F.lit(scoring))


def feature_drift(training: DataFrame, scoring: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: values, means, scoring values outside the training range, and the greatest gap.

    The gap is between the shares of training and of scoring values that are at most some number, taken
    at the number where it is greatest: 0 for equal distributions, 1 for separate ones. NULL values are
    left out. A feature without values in one of the matrices has no gap.

    Values are counted first. Shares are running totals over ranges of values, so no task holds a
    feature's values.
    """
    both = _cells(training, features, 0).union(_cells(scoring, features, 1))
    of = lambda which, column: F.when(F.col("scoring") == which, column)
    value = F.col("value")
    spans = both.groupBy("feature").agg(
        F.count(of(0, value)).alias("n_training"), F.count(of(1, value)).alias("n_scoring"), F.avg(of(0, value)).alias("mean_training"),
        F.avg(of(1, value)).alias("mean_scoring"), F.min(of(0, value)).alias("lo"), F.max(of(0, value)).alias("hi"))
    counts = both.groupBy("feature", "value").agg(F.count(of(0, value)).alias("training"), F.count(of(1, value)).alias("scoring"))
    totals = running_totals(counts, "feature", "value", ["training", "scoring"])
    share = lambda which: F.try_divide(F.col(f"{which}_total"), F.col(f"n_{which}"))
    outside = F.when((value < F.col("lo")) | (value > F.col("hi")), F.col("scoring")).otherwise(0)
    # One row per feature.
    gaps = totals.join(F.broadcast(spans), "feature").groupBy("feature").agg(
        F.sum(outside).alias("n_outside"), F.max(F.abs(share("training") - share("scoring"))).alias("max_gap"))
    every = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none: Column = F.lit(0)
    return every.join(spans, "feature", "left").join(gaps, "feature", "left").select(
        "feature", F.coalesce("n_training", none).alias("n_training"), F.coalesce("n_scoring", none).alias("n_scoring"), "mean_training", "mean_scoring",
        F.coalesce("n_outside", none).alias("n_outside"), "max_gap")


def feature_drift_sql(training_sql: str, scoring_sql: str, features: list[str]) -> str:
    """Reference SQL comparing the features of two matrices."""
    parts = [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, {which} AS s FROM {table} WHERE {c} IS NOT NULL"
             for c in features for which, table in ((0, "tm"), (1, "sm"))]
    return f"""
WITH tm AS ({training_sql}), sm AS ({scoring_sql}), c AS ({" UNION ALL ".join(parts)}),
f AS (SELECT unnest({features}) AS feature),
n AS (SELECT feature, count(*) FILTER (s = 0) AS nt, count(*) FILTER (s = 1) AS ns, avg(v) FILTER (s = 0) AS mt, avg(v) FILTER (s = 1) AS ms,
             min(v) FILTER (s = 0) AS lo, max(v) FILTER (s = 0) AS hi FROM c GROUP BY 1),
g AS (SELECT feature, v, sum(1 - s) OVER w AS ct, sum(s) OVER w AS cs FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
m AS (SELECT g.feature, max(abs(ct / nt - cs / ns)) AS max_gap FROM g JOIN n ON n.feature = g.feature WHERE nt > 0 AND ns > 0 GROUP BY 1),
o AS (SELECT c.feature, count(*) AS n_outside FROM c JOIN n ON n.feature = c.feature WHERE s = 1 AND (v < lo OR v > hi) GROUP BY 1)
SELECT f.feature, coalesce(nt, 0) AS n_training, coalesce(ns, 0) AS n_scoring, mt AS mean_training, ms AS mean_scoring,
       coalesce(n_outside, 0) AS n_outside, max_gap
FROM f LEFT JOIN n ON n.feature = f.feature LEFT JOIN m ON m.feature = f.feature LEFT JOIN o ON o.feature = f.feature
"""
