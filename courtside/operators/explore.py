"""Exploration summaries of the raw tables: venue shares, overtime, regions, seeds, teams and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Region letters of a bracket and the seasons columns that name them.
REGION_COLUMNS = [("W", "region_w"), ("X", "region_x"), ("Y", "region_y"), ("Z", "region_z")]


def _venue_counts(games: DataFrame, keys: list[str]) -> DataFrame:
    loc = F.col("w_loc")
    counts = [F.count_if(loc == "H").alias("n_home"), F.count_if(loc == "A").alias("n_away")]
    agg = games.groupBy(*keys).agg(*counts) if keys else games.agg(*counts)
    share = F.try_divide(F.col("n_home"), F.col("n_home") + F.col("n_away"))
    return agg.select(*keys, "n_home", "n_away", share.alias("home_win_share"))


def home_win_share(games: DataFrame) -> DataFrame:
    """One row: home wins, away wins and the home share of non-neutral games."""
    return _venue_counts(games, [])


def home_win_share_by_season(games: DataFrame) -> DataFrame:
    """Home wins, away wins and the home share of non-neutral games, per season."""
    return _venue_counts(games, ["season"])


def overtime_counts(games: DataFrame) -> DataFrame:
    """Games per number of overtime periods."""
    return games.groupBy("num_ot").agg(F.count(F.lit(1)).alias("n_games"))


def wloc_counts(games: DataFrame) -> DataFrame:
    """Games per winner location, NULL as its own value."""
    return games.groupBy("w_loc").agg(F.count(F.lit(1)).alias("n_games"))


def region_name_counts(seasons: DataFrame) -> DataFrame:
    """How many seasons rows give each name to each region letter."""
    pairs = F.array(*[F.struct(F.lit(letter).alias("region_letter"), F.col(c).alias("region_name"))
                      for letter, c in REGION_COLUMNS])
    return (seasons.select(F.inline(pairs))
            .groupBy("region_letter", "region_name").agg(F.count(F.lit(1)).alias("n")))


def seed_label_counts(seeds: DataFrame) -> DataFrame:
    """Seeds rows per seed label, over all leagues and seasons."""
    return seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))


def seed_coverage(seeds: DataFrame) -> DataFrame:
    """Distinct seasons and distinct teams of the seeds table."""
    return seeds.agg(F.count_distinct("season").alias("n_seasons"), F.count_distinct("team_id").alias("n_teams"))


def active_team_count(teams: DataFrame, since: int = 2020) -> DataFrame:
    """Teams whose last active season is `since` or later."""
    return teams.agg(F.count_if(F.col("last_d1_season") >= F.lit(since)).alias("n_teams"))


def season_start_day(day_zero) -> "F.Column":
    """`month * 100 + day` of a month/day/year date; NULL when the text is not a valid date."""
    date = F.try_to_date(day_zero, "M/d/yyyy")
    return F.month(date) * 100 + F.dayofmonth(date)


def season_start_range(seasons: DataFrame) -> DataFrame:
    """Earliest and latest season start as month and day, and the rows whose date does not parse."""
    start = season_start_day(F.col("day_zero"))
    return seasons.select(start.alias("start")).agg(
        F.min("start").alias("earliest"), F.max("start").alias("latest"),
        F.count_if(F.col("start").isNull()).alias("n_unparsed"),
    )


def _venue_sql(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    head = f"{keys}, " if keys else ""
    return (f"SELECT {head}count(*) FILTER (WHERE w_loc = 'H') AS n_home, count(*) FILTER (WHERE w_loc = 'A') AS n_away, "
            f"CASE WHEN count(*) FILTER (WHERE w_loc IN ('H', 'A')) > 0 THEN (count(*) FILTER (WHERE w_loc = 'H')) / "
            f"(count(*) FILTER (WHERE w_loc IN ('H', 'A'))) END AS home_win_share FROM regular_games {group}")


HOME_WIN_SHARE_SQL = _venue_sql("")
HOME_WIN_SHARE_BY_SEASON_SQL = _venue_sql("season")
OVERTIME_COUNTS_SQL = "SELECT num_ot, count(*) AS n_games FROM regular_games GROUP BY num_ot"
WLOC_COUNTS_SQL = "SELECT w_loc, count(*) AS n_games FROM regular_games GROUP BY w_loc"
REGION_NAME_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{letter}' AS region_letter, {c} AS region_name, count(*) AS n FROM seasons GROUP BY {c}"
    for letter, c in REGION_COLUMNS)
SEED_LABEL_COUNTS_SQL = "SELECT seed, count(*) AS n FROM seeds GROUP BY seed"
SEED_COVERAGE_SQL = "SELECT count(DISTINCT season) AS n_seasons, count(DISTINCT team_id) AS n_teams FROM seeds"
ACTIVE_TEAM_COUNT_SQL = "SELECT count(*) FILTER (WHERE last_d1_season >= 2020) AS n_teams FROM teams"
SEASON_START_RANGE_SQL = """
SELECT CAST(min(s) AS INTEGER) AS earliest, CAST(max(s) AS INTEGER) AS latest,
       count(*) FILTER (WHERE s IS NULL) AS n_unparsed
FROM (SELECT month(d) * 100 + day(d) AS s
      FROM (SELECT CASE WHEN regexp_matches(day_zero, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                        THEN TRY_CAST(try_strptime(day_zero, '%m/%d/%Y') AS DATE) END AS d FROM seasons))
"""
