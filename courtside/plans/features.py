"""Jobs over a folder of tables: records, pair outcomes, the baseline, features and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import baseline as bl
from courtside.operators import features as ft
from courtside.operators import feed as fd
from courtside.operators import form as fm
from courtside.operators import pairs as pr
from courtside.operators import ratings as rt
from courtside.operators import records as rc
from courtside.sources.tables import Catalog


def season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Win-loss record and win percentage of every team in every season of regular games."""
    return rc.season_records(Catalog(spark, folder).regular_games)


def winless_unbeaten(spark: SparkSession, folder: str) -> DataFrame:
    """Team-seasons without a regular-game win or without a loss."""
    return rc.winless_unbeaten(rc.season_records(Catalog(spark, folder).regular_games))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's rating per season by its results and the strength of its opponents."""
    return rt.team_ratings(Catalog(spark, folder).regular_games)


def all_time_wins(spark: SparkSession, folder: str) -> DataFrame:
    """All-time regular-game wins per team, with its name, ranked from most wins down."""
    cat = Catalog(spark, folder)
    return rc.all_time_wins(cat.regular_games, cat.teams)


def tourney_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tournament game with its unordered pair key and whether the lower id won."""
    return pr.tourney_outcomes(Catalog(spark, folder).tourney_games)


def parse_pair_keys(spark: SparkSession, folder: str, template: str = "backtest_template") -> DataFrame:
    """Typed season, lower and higher id of every template pair id."""
    return pr.parse_pair_keys(Catalog(spark, folder)[template])


def _baseline_picks(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog(spark, folder)
    return bl.baseline_picks(cat.backtest_template, rc.season_records(cat.regular_games),
                             pr.tourney_outcomes(cat.tourney_games))


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How often the team with the better regular-season record wins a played template pair."""
    return bl.baseline_backtest(_baseline_picks(spark, folder))


def baseline_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Win-percentage pick against the actual tournament result, as two-way counts."""
    return bl.baseline_confusion(_baseline_picks(spark, folder))


def team_perspective(spark: SparkSession, folder: str) -> DataFrame:
    """Each regular game as two team rows with own and opponent statistics."""
    return ft.team_perspective(Catalog(spark, folder).regular_games)


def season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals, shooting rates and records per team."""
    return ft.season_stats(Catalog(spark, folder).regular_games)


def team_features(spark: SparkSession, folder: str) -> DataFrame:
    """The per-team season features the model uses."""
    return ft.team_features(ft.season_stats(Catalog(spark, folder).regular_games))


def seed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric seed line of every tournament seed."""
    return ft.seed_numbers(Catalog(spark, folder).seeds)


def seeded_team_features(spark: SparkSession, folder: str) -> DataFrame:
    """Season features and seed number of every seeded team."""
    cat = Catalog(spark, folder)
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    return ft.seeded_team_features(cat.seeds, feats)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled row per tournament game with both teams' features and seed numbers."""
    cat = Catalog(spark, folder)
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    return ft.training_matrix(cat.tourney_games, feats, cat.seeds)


def scoring_matrix(spark: SparkSession, folder: str, template: str = "submission_template") -> DataFrame:
    """One row per template pair with both teams' features and seed numbers."""
    cat = Catalog(spark, folder)
    parsed = pr.parse_pair_keys(cat[template])
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    return ft.scoring_matrix(parsed, feats, cat.seeds)


def form_before_game(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' record and mean margin before each regular game."""
    cat = Catalog(spark, folder)
    return fm.form_before_game(fd.good_results(cat.regular_games, cat.teams))


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest winning and losing run of every team in every season."""
    cat = Catalog(spark, folder)
    return fm.win_streaks(fd.good_results(cat.regular_games, cat.teams))


def common_opponents(spark: SparkSession, folder: str, template: str = "submission_template") -> DataFrame:
    """Both teams of every template pair by their results against opponents that both met."""
    cat = Catalog(spark, folder)
    return fm.common_opponents(cat[template], fd.good_results(cat.regular_games, cat.teams))
