"""Jobs over a folder of tables: exploration summaries, profiles and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import checks as ck
from courtside.operators import explore as ex
from courtside.operators import features as ft
from courtside.operators import pairs as pr
from courtside.operators import profile as pf
from courtside.sources.tables import Catalog


def home_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-neutral regular games won by the home team."""
    return ex.home_win_share(Catalog(spark, folder).regular_games)


def home_win_share_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Home-court advantage per season."""
    return ex.home_win_share_by_season(Catalog(spark, folder).regular_games)


def overtime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Regular games per count of overtime periods."""
    return ex.overtime_counts(Catalog(spark, folder).regular_games)


def wloc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Regular games per winner location."""
    return ex.wloc_counts(Catalog(spark, folder).regular_games)


def region_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each region name is used for each region letter."""
    return ex.region_name_counts(Catalog(spark, folder).seasons)


def seed_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seeds per seed label over all leagues and seasons."""
    return ex.seed_label_counts(Catalog(spark, folder).seeds)


def seed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct seasons and teams of the seeds table."""
    return ex.seed_coverage(Catalog(spark, folder).seeds)


def active_team_count(spark: SparkSession, folder: str, since: int = 2020) -> DataFrame:
    """Teams still active in or after `since`."""
    return ex.active_team_count(Catalog(spark, folder).teams, since)


def season_start_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest season start as month and day."""
    return ex.season_start_range(Catalog(spark, folder).seasons)


def profile_columns(spark: SparkSession, folder: str, table: str = "regular_games") -> DataFrame:
    """Exact profile of every column of one table."""
    return pf.profile_columns(Catalog(spark, folder)[table], table)


def approx_profile_columns(spark: SparkSession, folder: str, table: str = "regular_games") -> DataFrame:
    """Profile of every column with sketched quartiles and distinct counts, for very large tables."""
    return pf.profile_columns(Catalog(spark, folder)[table], table, approximate=True)


def column_histograms(spark: SparkSession, folder: str, table: str = "regular_games", bins: int = 8) -> DataFrame:
    """A small histogram of every numeric column of one table."""
    return pf.column_histograms(Catalog(spark, folder)[table], table, bins)


def score_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histograms of winning score, losing score and margin."""
    return pf.score_histograms(Catalog(spark, folder).regular_games)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched quantiles of winning score, losing score and margin."""
    return pf.approx_score_quantiles(Catalog(spark, folder).regular_games)


def approx_distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched number of distinct teams per season."""
    return pf.approx_distinct_teams(Catalog(spark, folder).regular_games)


def matrix_missing_profile(spark: SparkSession, folder: str, template: str = "submission_template") -> DataFrame:
    """Missing cells per column of the training and scoring matrices."""
    cat = Catalog(spark, folder)
    parsed = pr.parse_pair_keys(cat[template])
    feats = ft.team_features(ft.season_stats(cat.regular_games))
    training = ft.training_matrix(cat.tourney_games, feats, cat.seeds)
    scoring = ft.scoring_matrix(parsed, feats, cat.seeds)
    return pf.matrix_missing_profile(training, scoring)


def check_unique_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids, names and id-name pairs held by more than one row."""
    return ck.check_unique_teams(Catalog(spark, folder).teams)


def check_season_contiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Gap test of the seasons table, row-count and distinct forms."""
    return ck.check_season_contiguity(Catalog(spark, folder).seasons)


def check_game_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Game labels that do not yield exactly two team rows."""
    return ck.check_game_pairs(Catalog(spark, folder).regular_games)


def check_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry against the template ids of its leagues."""
    cat = Catalog(spark, folder)
    return ck.check_submission(cat.entries, [cat.backtest_template, cat.submission_template], cat.teams)
