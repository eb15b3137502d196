"""Naive baseline: pick the team with the better regular-season record and score the picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.pairs import parse_pair_keys


def baseline_picks(template: DataFrame, records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Template pairs that were played, each with the win-percentage pick and the actual result.

    `pick` is 1 when the lower id's win percentage is strictly greater, 0 when it is not, and NULL
    when either is missing. The template is matched to the played games first, so the record
    lookups only touch the (small) set of played pairs.
    """
    played = (parse_pair_keys(template).select("id", "season", "lower_id", "higher_id")
              .join(outcomes.select("id", F.col("lower_id_won").alias("actual")), "id", "inner"))
    pct = records.select("season", "team_id", "win_pct")
    lower = pct.select("season", F.col("team_id").alias("lower_id"), F.col("win_pct").alias("win_pct_lower"))
    higher = pct.select("season", F.col("team_id").alias("higher_id"), F.col("win_pct").alias("win_pct_higher"))
    picked = played.join(lower, ["season", "lower_id"], "left").join(higher, ["season", "higher_id"], "left")
    wl, wh = F.col("win_pct_lower"), F.col("win_pct_higher")
    pick = F.when(wl > wh, F.lit(1)).when(wl <= wh, F.lit(0))
    return picked.select("id", "season", "lower_id", "higher_id", "win_pct_lower", "win_pct_higher",
                         pick.alias("pick"), "actual")


def baseline_backtest(picks: DataFrame) -> DataFrame:
    """One row: played pairs, unscored ones (NULL pick), correct picks and accuracy."""
    return picks.agg(
        F.count(F.lit(1)).alias("n_played"),
        F.count_if(F.col("pick").isNull()).alias("n_unscored"),
        F.count_if(F.col("pick") == F.col("actual")).alias("n_correct"),
    ).select("n_played", "n_unscored", "n_correct",
             F.try_divide(F.col("n_correct"), F.col("n_played") - F.col("n_unscored")).alias("accuracy"))


def baseline_confusion(picks: DataFrame) -> DataFrame:
    """Counts of each (pick, actual) combination among scored pairs."""
    return (picks.where(F.col("pick").isNotNull())
            .groupBy("pick", "actual").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("pick").cast("int"), F.col("actual").cast("int"), "n"))


BASELINE_PICKS_SQL = """
WITH rec AS (
  SELECT season, team_id, sum(won) / count(*) AS win_pct
  FROM (SELECT season, w_team_id AS team_id, 1 AS won FROM regular_games
        UNION ALL SELECT season, l_team_id, 0 FROM regular_games) GROUP BY 1, 2),
tpl AS ({parsed}),
outc AS (SELECT concat(season, '_', least(w_team_id, l_team_id), '_', greatest(w_team_id, l_team_id)) AS id,
                CASE WHEN least(w_team_id, l_team_id) = w_team_id THEN 1 ELSE 0 END AS actual
         FROM tourney_games)
SELECT t.id, CASE WHEN rl.win_pct > rh.win_pct THEN 1 WHEN rl.win_pct <= rh.win_pct THEN 0 END AS pick, o.actual
FROM tpl t JOIN outc o ON o.id = t.id
LEFT JOIN rec rl ON rl.season = t.season AND rl.team_id = t.lower_id
LEFT JOIN rec rh ON rh.season = t.season AND rh.team_id = t.higher_id
"""

BASELINE_BACKTEST_SQL = """
SELECT count(*) AS n_played, count(*) FILTER (WHERE pick IS NULL) AS n_unscored,
       count(*) FILTER (WHERE pick = actual) AS n_correct,
       CASE WHEN count(*) FILTER (WHERE pick IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE pick = actual)) / (count(*) FILTER (WHERE pick IS NOT NULL)) END AS accuracy
FROM ({picks})
"""

BASELINE_CONFUSION_SQL = """
SELECT CAST(pick AS INTEGER) AS pick, CAST(actual AS INTEGER) AS actual, count(*) AS n
FROM ({picks}) WHERE pick IS NOT NULL GROUP BY 1, 2
"""
