"""Jobs over a folder of tables: named winners, lookups and leaderboard scores of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import evaluation as ev
from courtside.operators import pairs as pr
from courtside.operators import winners as wn
from courtside.sources.tables import Catalog


def pick_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Both names and the predicted winner of every entry's pairs."""
    cat = Catalog(spark, folder)
    return wn.pick_winners(cat.entries, cat.teams)


def symmetric_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Every predicted pair in both orders with its winner."""
    cat = Catalog(spark, folder)
    return wn.symmetric_winners(wn.pick_winners(cat.entries, cat.teams))


def default_matchup(picks: DataFrame) -> tuple[int, str, str]:
    """The first named pair of the lowest entry id, used when no lookup is given."""
    row = (picks.where(F.col("team_name_lower").isNotNull() & F.col("team_name_higher").isNotNull())
           .orderBy("entry_id", "season", "lower_id", "higher_id")
           .select("entry_id", "team_name_lower", "team_name_higher").first())
    return row[0], row[1], row[2]


def matchup_lookup(spark: SparkSession, folder: str, entry_id: int | None = None, name_a: str | None = None,
                   name_b: str | None = None) -> DataFrame:
    """An entry's pick rows for two team names given in either order."""
    cat = Catalog(spark, folder)
    if entry_id is None:
        entry_id = cat.entries.agg(F.min("entry_id")).first()[0]
    picks = wn.pick_winners(cat.entries.where(F.col("entry_id") == entry_id), cat.teams)
    if name_a is None:
        entry_id, name_a, name_b = default_matchup(picks)
    return wn.matchup_lookup(picks, entry_id, name_a, name_b)


def batch_matchup_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every played tournament game, what each entry had predicted for its two team names."""
    cat = Catalog(spark, folder)
    names = cat.teams.select("team_id", "team_name")
    requests = (cat.tourney_games.select("season", "w_team_id", "l_team_id")
                .join(names.toDF("w_team_id", "name_a"), "w_team_id", "left").join(names.toDF("l_team_id", "name_b"), "l_team_id", "left")
                .select(F.concat_ws("_", "season", "w_team_id", "l_team_id").alias("request_id"), "season", "name_a", "name_b"))
    found = wn.matchup_answers(wn.pick_winners(cat.entries, cat.teams), requests, "season")
    return found.select("request_id", F.col("name_a").alias("team_a"), F.col("name_b").alias("team_b"), "entry_id", "id", "pred", "winner_id", "winner")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return ev.scored_games(cat.entries, pr.tourney_outcomes(cat.tourney_games))


def entry_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss of each entry on the games actually played, per season."""
    return ev.entry_log_loss(_scored(spark, folder))


def leaderboard_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entries with the lowest pooled log loss."""
    return ev.leaderboard_top(_scored(spark, folder), 10)


def entry_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's stated probabilities in ten bins, against the games actually won."""
    return ev.entry_calibration(_scored(spark, folder))
