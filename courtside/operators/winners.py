"""Predicted winners of pairs, looked up by name or in both orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.keys import pair_key, split_pair_key
from courtside.operators.pairs import id_part_sql

PICK_COLUMNS = ["entry_id", "id", "season", "lower_id", "higher_id", "pred", "team_name_lower", "team_name_higher",
                "winner_id", "winner"]


def pick_winners(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per entry and parsed pair with both names and the predicted winner.

    `pred` is the value all of the pair's rows share, NULL when they differ (NULL counts as a
    value). The lower id wins above 0.5, the higher id below 0.5, and nobody at exactly 0.5 or NULL.
    The winner comes from `pred`, never from names, so teams sharing a name stay apart.
    """
    parts = split_pair_key("id")
    parsed = (predictions.select("entry_id", "pred", *[parts[k].alias(k) for k in ("season", "lower_id", "higher_id")])
              .where(F.col("season").isNotNull() & F.col("lower_id").isNotNull() & F.col("higher_id").isNotNull()))
    pred = F.col("pred")
    one = parsed.groupBy("entry_id", "season", "lower_id", "higher_id").agg(
        F.when((F.count(pred) == F.count(F.lit(1))) & (F.min(pred) == F.max(pred)), F.min(pred)).alias("pred"))
    names = teams.select("team_id", "team_name")
    lower = names.select(F.col("team_id").alias("lower_id"), F.col("team_name").alias("team_name_lower"))
    higher = names.select(F.col("team_id").alias("higher_id"), F.col("team_name").alias("team_name_higher"))
    winner_id = F.when(pred > 0.5, F.col("lower_id")).when(pred < 0.5, F.col("higher_id"))
    winner = F.when(pred > 0.5, F.col("team_name_lower")).when(pred < 0.5, F.col("team_name_higher"))
    return (one.join(lower, "lower_id", "left").join(higher, "higher_id", "left")
            .select("entry_id", pair_key("season", "lower_id", "higher_id").alias("id"), "season", "lower_id",
                    "higher_id", "pred", "team_name_lower", "team_name_higher", winner_id.alias("winner_id"),
                    winner.alias("winner")))


def matchup_answers(picks: DataFrame, requests: DataFrame, on: str) -> DataFrame:
    """Every request with the pick rows that answer it; one with none keeps a row of NULLs.

    `requests` hold `name_a`, `name_b`, the column `on` that a pick must share (`entry_id` or
    `season`), and whatever identifies them. A pick answers when both its team names are among the
    request's two, compared exactly, which includes two teams that share one of the names. Swapping
    the names changes nothing.
    """
    a, b = F.col("name_a"), F.col("name_b")
    pairs = F.array_distinct(F.array(*(F.struct(x.alias("_n1"), y.alias("_n2")) for x, y in (
        (F.least(a, b), F.greatest(a, b)), (a, a), (b, b)))))
    keyed = picks.withColumnRenamed(on, "_on").withColumn("_n1", F.least("team_name_lower", "team_name_higher")).withColumn(
        "_n2", F.greatest("team_name_lower", "team_name_higher")).where("team_name_lower is not null and team_name_higher is not null")
    asked = requests.withColumn("_request", F.struct(*requests.columns)).select("_request", F.col(on).alias("_on"), F.inline(pairs))
    found = asked.join(keyed, ["_on", "_n1", "_n2"]).drop("_on", "_n1", "_n2").withColumnRenamed("_request", "_answered")
    same = F.struct(*requests.columns).eqNullSafe(F.col("_answered"))
    return requests.join(found, same, "left").drop("_answered")


def matchup_lookup(picks: DataFrame, entry_id: int, name_a: str, name_b: str) -> DataFrame:
    """An entry's pick rows whose two team names are both among `name_a` and `name_b`."""
    names = [name_a, name_b]
    return picks.where((F.col("entry_id") == entry_id) & F.col("team_name_lower").isin(names) & F.col("team_name_higher").isin(names))


def symmetric_winners(picks: DataFrame) -> DataFrame:
    """Each pick in both team orders, so a matchup is found whichever team is named first."""
    both = F.array(
        F.struct(F.col("lower_id").alias("first_id"), F.col("higher_id").alias("second_id")),
        F.struct(F.col("higher_id").alias("first_id"), F.col("lower_id").alias("second_id")),
    )
    return picks.select("entry_id", "season", F.inline(both), "winner_id")


def pick_winners_sql() -> str:
    s, lo, hi = id_part_sql("id", 1, "INTEGER"), id_part_sql("id", 2, "BIGINT"), id_part_sql("id", 3, "BIGINT")
    return f"""
WITH p AS (SELECT entry_id, pred, {s} AS season, {lo} AS lower_id, {hi} AS higher_id FROM entries),
g AS (SELECT entry_id, season, lower_id, higher_id,
             CASE WHEN count(pred) = count(*) AND min(pred) = max(pred) THEN min(pred) END AS pred
      FROM p WHERE season IS NOT NULL AND lower_id IS NOT NULL AND higher_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT g.entry_id, concat(g.season, '_', g.lower_id, '_', g.higher_id) AS id, g.season, g.lower_id, g.higher_id, g.pred,
       tl.team_name AS team_name_lower, th.team_name AS team_name_higher,
       CASE WHEN g.pred > 0.5 THEN g.lower_id WHEN g.pred < 0.5 THEN g.higher_id END AS winner_id,
       CASE WHEN g.pred > 0.5 THEN tl.team_name WHEN g.pred < 0.5 THEN th.team_name END AS winner
FROM g LEFT JOIN teams tl ON tl.team_id = g.lower_id LEFT JOIN teams th ON th.team_id = g.higher_id
"""


PICK_WINNERS_SQL = pick_winners_sql()

SYMMETRIC_WINNERS_SQL = f"""
WITH w AS ({PICK_WINNERS_SQL})
SELECT entry_id, season, lower_id AS first_id, higher_id AS second_id, winner_id FROM w
UNION ALL SELECT entry_id, season, higher_id, lower_id, winner_id FROM w
"""
