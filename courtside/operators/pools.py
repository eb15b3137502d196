"""Standings of bracket pools while a tournament is played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.bracket import ACTUAL_KEYS, ENTRY_KEYS
from courtside.operators.odds import ROUND_POINTS


def _winners(resolved: DataFrame, keys: list[str], name: str) -> DataFrame:
    return resolved.where("side = 'strong'").select(*keys, "slot", "round", F.col("winner_id").alias(name))


def pool_standings(entry_resolved: DataFrame, actual_resolved: DataFrame, points: tuple[float, ...] = ROUND_POINTS) -> DataFrame:
    """Every entry's points, best possible total and rank in its pool, after each round of the tournament.

    A pool is a league and season whose tournament was played, its members are the entries with a
    bracket there, and `points` is the reward of a correct pick by round. A pick of a later round still
    counts towards `max_points` while its team has lost no game. Members with equal points share a rank.

    Ranks come from counts per number of points, of which there are few, so a pool may have any number
    of members.
    """
    actual = _winners(actual_resolved, ACTUAL_KEYS, "actual_id")
    losers = actual_resolved.where("team_id <> winner_id").groupBy(*ACTUAL_KEYS, F.col("team_id").alias("winner_id")).agg(F.min("round").alias("lost_in"))
    rounds = actual_resolved.groupBy(*ACTUAL_KEYS).agg(F.array_sort(F.collect_set("round")).alias("rounds"))
    reward = F.coalesce(F.get(F.array(*(F.lit(float(p)) for p in points)), F.col("round")), F.lit(0.0))
    picks = (_winners(entry_resolved, ENTRY_KEYS, "winner_id").join(rounds, ACTUAL_KEYS)
             .join(actual.drop("round"), [*ACTUAL_KEYS, "slot"], "left").join(losers, [*ACTUAL_KEYS, "winner_id"], "left"))
    earned = F.when(F.col("winner_id") == F.col("actual_id"), reward).otherwise(0.0)
    alive = F.when(F.col("winner_id").isNotNull() & (F.col("lost_in").isNull() | (F.col("lost_in") > F.col("after"))), reward).otherwise(0.0)
    played = F.col("round") <= F.col("after")
    totals = picks.withColumn("after", F.explode("rounds")).groupBy(*ENTRY_KEYS, F.col("after").alias("round")).agg(
        F.sum(F.when(played, earned).otherwise(0.0)).alias("points"), F.sum(F.when(played, earned).otherwise(alive)).alias("max_points"))
    pool = [*ACTUAL_KEYS, "round"]
    better = Window.partitionBy(*pool).orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy(*pool, "points").agg(F.count(F.lit(1)).alias("members")).select(
        *pool, "points", (F.coalesce(F.sum("members").over(better), F.lit(0)) + 1).alias("rank"))
    return totals.join(ranks, [*pool, "points"]).select("league_id", "season", "entry_id", F.col("round").cast("int"), "points", "max_points", "rank")


def pool_standings_sql(entry_sql: str, actual_sql: str, points: tuple[float, ...] = ROUND_POINTS) -> str:
    """Reference SQL for the standings, from the resolved brackets of the entries and of the results."""
    reward = f"coalesce(list_extract([{', '.join(map(str, points))}], CAST(e.round AS INTEGER) + 1), 0)"
    out = ("EXISTS (SELECT 1 FROM a WHERE a.league_id = e.league_id AND a.season = e.season AND a.team_id = e.winner_id "
           "AND a.winner_id <> a.team_id AND a.round <= r.round)")
    return f"""
WITH e AS (SELECT * FROM ({entry_sql}) WHERE side = 'strong'), a AS ({actual_sql}),
r AS (SELECT DISTINCT league_id, season, round FROM a),
p AS (SELECT e.league_id, e.season, e.entry_id, r.round,
             CASE WHEN e.round <= r.round AND e.winner_id = w.winner_id THEN {reward} ELSE 0 END AS won,
             CASE WHEN e.round > r.round AND e.winner_id IS NOT NULL AND NOT {out} THEN {reward} ELSE 0 END AS open
      FROM e JOIN r ON r.league_id = e.league_id AND r.season = e.season
      LEFT JOIN a w ON w.league_id = e.league_id AND w.season = e.season AND w.slot = e.slot AND w.side = 'strong'),
t AS (SELECT league_id, season, entry_id, round, CAST(sum(won) AS DOUBLE) AS points, CAST(sum(won + open) AS DOUBLE) AS max_points FROM p GROUP BY 1, 2, 3, 4)
SELECT league_id, season, entry_id, CAST(round AS INTEGER) AS round, points, max_points,
       rank() OVER (PARTITION BY league_id, season, round ORDER BY points DESC) AS rank
FROM t
"""
