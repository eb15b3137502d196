"""Win-loss records per season and team, and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ranking import global_position


def team_results(games: DataFrame) -> DataFrame:
    """One row per game side: `(season, team_id, won)`, from a single scan of the games.

    Both sides come out of one `inline` over a two-element array, so the games are read once.
    """
    return games.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("w_team_id").alias("team_id"), F.lit(1).alias("won")),
            F.struct(F.col("l_team_id").alias("team_id"), F.lit(0).alias("won")),
        )),
    )


def season_records(games: DataFrame) -> DataFrame:
    """`n_wins`, `n_losses` and `win_pct` per season and team appearing on either side.

    Every row counts, repeats included; a team on both sides of a row gets a win and a loss. The
    aggregate runs partially before the shuffle, so a team in a large share of games (the pooled
    opponent) sends one partial row per partition, not its games.
    """
    return (
        team_results(games)
        .groupBy("season", "team_id")
        .agg(F.sum("won").cast("bigint").alias("n_wins"), F.count(F.lit(1)).alias("n_games"))
        .select(
            "season", "team_id", "n_wins",
            (F.col("n_games") - F.col("n_wins")).alias("n_losses"),
            (F.col("n_wins") / F.col("n_games")).alias("win_pct"),
        )
    )


def winless_unbeaten(records: DataFrame) -> DataFrame:
    """Team-seasons with no wins (`winless`) or no losses (`unbeaten`)."""
    kind = F.when(F.col("n_wins") == 0, F.lit("winless")).when(F.col("n_losses") == 0, F.lit("unbeaten"))
    return (
        records.where((F.col("n_wins") == 0) | (F.col("n_losses") == 0))
        .select("season", "team_id", kind.alias("kind"), "n_wins", "n_losses")
    )


def all_time_wins(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Wins per winning team over all rows, with its name, ranked from most wins down.

    Ties in wins go to the lower team id, so the order is total and positions are exact. The
    positions come from a range-partitioned sort, so no task holds all teams.
    """
    wins = games.groupBy(F.col("w_team_id").alias("team_id")).agg(F.count(F.lit(1)).alias("n_wins"))
    named = wins.join(teams.select("team_id", "team_name"), "team_id", "left")
    ranked = global_position(named, [F.col("n_wins").desc(), F.col("team_id").asc()])
    return ranked.select("team_id", "team_name", "n_wins", "position")


SEASON_RECORDS_SQL = """
SELECT season, team_id, CAST(sum(won) AS BIGINT) AS n_wins, CAST(count(*) - sum(won) AS BIGINT) AS n_losses,
       sum(won) / count(*) AS win_pct
FROM (SELECT season, w_team_id AS team_id, 1 AS won FROM regular_games
      UNION ALL SELECT season, l_team_id AS team_id, 0 AS won FROM regular_games)
GROUP BY season, team_id
"""

WINLESS_UNBEATEN_SQL = f"""
SELECT season, team_id, CASE WHEN n_wins = 0 THEN 'winless' ELSE 'unbeaten' END AS kind, n_wins, n_losses
FROM ({SEASON_RECORDS_SQL}) WHERE n_wins = 0 OR n_losses = 0
"""

ALL_TIME_WINS_SQL = """
SELECT w.team_id, t.team_name, w.n_wins,
       CAST(row_number() OVER (ORDER BY w.n_wins DESC, w.team_id) AS INTEGER) AS position
FROM (SELECT w_team_id AS team_id, count(*) AS n_wins FROM regular_games GROUP BY 1) w
LEFT JOIN teams t ON t.team_id = w.team_id
"""
