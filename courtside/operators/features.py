"""Team-season features and the two model matrices built from them.

The regular games are reshaped into one row per team and game, aggregated once per season and
team, and only the much smaller aggregate is joined to tournament games and template pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.keys import game_key, seed_number
from courtside.operators.pairs import pair_columns
from courtside.schemas import BOX_STATS, paired_stats

# Shooting rates kept as features: each is made over attempted, as a ratio of season totals.
RATES = [("fgm3_percent", "fgm3", "fga3"), ("fgm_percent", "fgm", "fga"), ("ft_percent", "ftm", "fta")]


def _side(prefix: str, other: str, won: int, stats: list[str]) -> Column:
    fields = [F.col(f"{prefix}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opp_team_id"),
              F.lit(won).alias("team_won"),
              F.col(f"{prefix}_score").alias("team_score"), F.col(f"{other}_score").alias("opp_score")]
    fields += [F.col(f"{prefix}_{s}").alias(f"team_{s}") for s in stats]
    fields += [F.col(f"{other}_{s}").alias(f"opp_{s}") for s in stats]
    return F.struct(*fields)


def _team_rows(games: DataFrame, stats: list[str], with_game: bool) -> DataFrame:
    keep = ["season", "day_num"] + (["w_loc", "num_ot"] if with_game else [])
    extra = [game_key("season", "day_num", "w_team_id").alias("game_id")] if with_game else []
    both = F.array(_side("w", "l", 1, stats), _side("l", "w", 0, stats))
    return games.select(*keep, *extra, F.inline(both))


def team_perspective(games: DataFrame, stats: list[str] | None = None) -> DataFrame:
    """Two rows per game, the winner's (`team_won` 1) and the loser's (0), own and opponent values side by side.

    `w_loc` is copied to both rows, not flipped. One scan feeds both rows.
    """
    stats = stats or paired_stats(games.columns)
    rows = _team_rows(games, stats, with_game=True)
    order = (["season", "day_num", "game_id", "team_id", "opp_team_id", "team_won", "w_loc", "num_ot",
              "team_score", "opp_score"] + [f"team_{s}" for s in stats] + [f"opp_{s}" for s in stats])
    return rows.select(*order)


def _complete_sum(c: str) -> Column:
    """Sum that is NULL when any summed cell is NULL, so an incomplete total never understates."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def season_stats(games: DataFrame, stats: list[str] | None = None) -> DataFrame:
    """Per season and team: games, last game day, wins, win percentage, totals and six shooting rates.

    One partial-then-final hash aggregate on `(season, team_id)`, so what is shuffled is one row per
    team and task, also for a team that plays in a large share of all games; the rates are ratios of
    totals.
    """
    stats = stats or paired_stats(games.columns)
    rows = _team_rows(games, stats, with_game=False)
    measures = ["score"] + stats
    totals = [f"ttl_team_{m}" for m in measures] + [f"ttl_opp_{m}" for m in measures]
    sources = [f"team_{m}" for m in measures] + [f"opp_{m}" for m in measures]
    agg = rows.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.max("day_num").alias("last_game"),
        F.sum("team_won").cast("bigint").alias("wins"),
        *[_complete_sum(src).cast("bigint").alias(t) for src, t in zip(sources, totals)],
    )
    rates = []
    for side in ("team", "opp"):
        for name, made, tried in RATES:
            if made in stats and tried in stats:
                rates.append(F.try_divide(F.col(f"ttl_{side}_{made}").cast("double"),
                                          F.col(f"ttl_{side}_{tried}")).alias(f"{side}_{name}"))
    return agg.select(
        "season", "team_id", "games", "last_game", "wins",
        (F.col("wins") / F.col("games")).alias("win_pct"),
        *totals, *rates,
    )


def _per_game_stats(stats: list[str]) -> list[str]:
    """Statistics kept as per-game means: score and every one that is not a field-goal or free-throw count."""
    return ["score"] + [s for s in stats if "fg" not in s.lower() and "ft" not in s.lower()]


def team_features(stats_df: DataFrame) -> DataFrame:
    """The model's per-team features: win percentage, shooting rates and per-game means.

    Totals, games, last game and wins are dropped, and so are per-game means of shot counts.
    """
    measures = [c[len("ttl_team_"):] for c in stats_df.columns if c.startswith("ttl_team_")]
    kept = _per_game_stats([m for m in measures if m != "score"])
    rate_cols = [c for c in stats_df.columns if c.endswith("_percent")]
    per_game = [F.col("ttl_team_score") / F.col("games"), F.col("ttl_opp_score") / F.col("games")]
    names = ["pg_team_score", "pg_opp_score"]
    for side in ("team", "opp"):
        for m in kept[1:]:
            per_game.append(F.col(f"ttl_{side}_{m}") / F.col("games"))
            names.append(f"pg_{side}_{m}")
    return stats_df.select("season", "team_id", "win_pct", *rate_cols,
                           *[c.alias(n) for c, n in zip(per_game, names)])


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("season", "team_id")]


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """Seeds with `seed_num`, the numeric seed line of the label (`W01` gives 1, `Z16b` 16)."""
    return seeds.select("season", "seed", "team_id", "league_id", seed_number("seed").alias("seed_num"))


def seeded_team_features(seeds: DataFrame, features: DataFrame) -> DataFrame:
    """Every seeds row with its seed number and the team's season features (NULL if it played none)."""
    feats = feature_columns(features)
    needed = features.join(seeds.select("season", "team_id").distinct(), ["season", "team_id"], "left_semi")
    return (
        seed_numbers(seeds)
        .join(needed, ["season", "team_id"], "left")
        .select("league_id", "season", "seed", "team_id", "seed_num", *feats)
    )


def _team_side(features: DataFrame, seeds: DataFrame, keys: DataFrame) -> DataFrame:
    """Features and seed numbers per season and team, restricted to the teams in `keys`.

    A full join keeps teams with features but no seed and teams with a seed but no games; a team
    holding several seeds gives one row per seed. The restriction is a join against the
    distinct pair teams, a set bounded by the tournament fields rather than by the games.
    """
    wanted = keys.distinct()
    # Spark would move a semi join below the aggregation of the games, and then shuffle and sort every game.
    feats = features.join(wanted, ["season", "team_id"])
    nums = seed_numbers(seeds).select("season", "team_id", "seed_num").join(wanted, ["season", "team_id"],
                                                                            "left_semi")
    return feats.join(nums, ["season", "team_id"], "full")


def _attach_both_sides(pairs: DataFrame, features: DataFrame, seeds: DataFrame) -> tuple[DataFrame, list[str]]:
    feats = feature_columns(features)
    keys = (pairs.select("season", F.col("lower_id").alias("team_id"))
            .union(pairs.select("season", F.col("higher_id").alias("team_id")))
            .where(F.col("season").isNotNull() & F.col("team_id").isNotNull()))
    side = _team_side(features, seeds, keys)
    lower = side.select(F.col("season"), F.col("team_id").alias("lower_id"),
                        *[F.col(c).alias(f"{c}_lower") for c in feats + ["seed_num"]])
    higher = side.select(F.col("season"), F.col("team_id").alias("higher_id"),
                         *[F.col(c).alias(f"{c}_higher") for c in feats + ["seed_num"]])
    joined = (pairs.join(lower, ["season", "lower_id"], "left")
              .join(higher, ["season", "higher_id"], "left"))
    suffixed = [f"{c}_lower" for c in feats] + [f"{c}_higher" for c in feats] + ["seed_num_lower", "seed_num_higher"]
    return joined, suffixed


def training_matrix(tourney_games: DataFrame, features: DataFrame, seeds: DataFrame) -> DataFrame:
    """One labelled row per tournament game with both teams' features and seed numbers."""
    pair = pair_columns()
    games = tourney_games.select(
        "season", "day_num", "num_ot", (F.col("w_score") - F.col("l_score")).alias("spread"),
        pair["lower_id"].alias("lower_id"), pair["higher_id"].alias("higher_id"),
        F.when(pair["lower_id"] == F.col("w_team_id"), F.lit(1)).otherwise(F.lit(0)).alias("lower_id_won"),
    )
    joined, suffixed = _attach_both_sides(games, features, seeds)
    return joined.select("season", "day_num", "num_ot", "spread", "lower_id", "higher_id", "lower_id_won",
                         *suffixed)


def scoring_matrix(parsed_template: DataFrame, features: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per template pair with both teams' features and seed numbers, and no label."""
    joined, suffixed = _attach_both_sides(parsed_template, features, seeds)
    return joined.select("id", "pred", "season", "lower_id", "higher_id", *suffixed)


def _perspective_sql(stats: list[str]) -> str:
    def side(p, o, won):
        cols = [f"{p}_team_id AS team_id", f"{o}_team_id AS opp_team_id", f"{won} AS team_won", "w_loc", "num_ot",
                f"{p}_score AS team_score", f"{o}_score AS opp_score"]
        cols += [f"{p}_{s} AS team_{s}" for s in stats] + [f"{o}_{s} AS opp_{s}" for s in stats]
        return ("SELECT season, day_num, concat(season, '_', day_num, '_', w_team_id) AS game_id, "
                + ", ".join(cols) + " FROM regular_games")
    return f"{side('w', 'l', 1)}\nUNION ALL\n{side('l', 'w', 0)}"


def _season_stats_sql(stats: list[str]) -> str:
    measures = ["score"] + stats
    totals = []
    for side in ("team", "opp"):
        for m in measures:
            totals.append(f"CASE WHEN count({side}_{m}) = count(*) THEN CAST(sum({side}_{m}) AS BIGINT) END "
                          f"AS ttl_{side}_{m}")
    rates = [f"CASE WHEN ttl_{side}_{tried} <> 0 THEN ttl_{side}_{made} / ttl_{side}_{tried} END AS {side}_{name}"
             for side in ("team", "opp") for name, made, tried in RATES]
    names = [f"ttl_{side}_{m}" for side in ("team", "opp") for m in measures]
    return (f"SELECT season, team_id, games, last_game, wins, wins / games AS win_pct, {', '.join(names)}, "
            f"{', '.join(rates)} FROM (SELECT season, team_id, count(*) AS games, max(day_num) AS last_game, "
            f"CAST(sum(team_won) AS BIGINT) AS wins, {', '.join(totals)} "
            f"FROM ({_perspective_sql(stats)}) GROUP BY season, team_id)")


def _team_features_sql(stats: list[str]) -> str:
    kept = _per_game_stats(stats)[1:]
    rates = [f"{side}_{name}" for side in ("team", "opp") for name, _, _ in RATES]
    pg = ["ttl_team_score / games AS pg_team_score", "ttl_opp_score / games AS pg_opp_score"]
    pg += [f"ttl_{side}_{m} / games AS pg_{side}_{m}" for side in ("team", "opp") for m in kept]
    return f"SELECT season, team_id, win_pct, {', '.join(rates)}, {', '.join(pg)} FROM ({_season_stats_sql(stats)})"


def _feature_names(stats: list[str]) -> list[str]:
    kept = _per_game_stats(stats)[1:]
    return (["win_pct"] + [f"{side}_{name}" for side in ("team", "opp") for name, _, _ in RATES]
            + ["pg_team_score", "pg_opp_score"] + [f"pg_{side}_{m}" for side in ("team", "opp") for m in kept])


_SEED_NUM_SQL = ("CASE WHEN regexp_matches(regexp_replace(seed, '[^0-9.\\-]', '', 'g'), '^[+-]?[0-9]+$') "
                 "THEN TRY_CAST(regexp_replace(seed, '[^0-9.\\-]', '', 'g') AS INTEGER) END")


def _matrix_sql(pairs_sql: str, head: list[str], stats: list[str]) -> str:
    feats = _feature_names(stats)
    lower = [f"fl.{c} AS {c}_lower" for c in feats]
    higher = [f"fh.{c} AS {c}_higher" for c in feats]
    return (f"WITH tf AS ({_team_features_sql(stats)}), "
            f"sn AS (SELECT season, team_id, {_SEED_NUM_SQL} AS seed_num FROM seeds), "
            f"p AS ({pairs_sql}) "
            f"SELECT {', '.join('p.' + h for h in head)}, {', '.join(lower)}, {', '.join(higher)}, "
            f"sl.seed_num AS seed_num_lower, sh.seed_num AS seed_num_higher FROM p "
            f"LEFT JOIN tf fl ON fl.season = p.season AND fl.team_id = p.lower_id "
            f"LEFT JOIN tf fh ON fh.season = p.season AND fh.team_id = p.higher_id "
            f"LEFT JOIN sn sl ON sl.season = p.season AND sl.team_id = p.lower_id "
            f"LEFT JOIN sn sh ON sh.season = p.season AND sh.team_id = p.higher_id")


_STATS = list(BOX_STATS)

TEAM_PERSPECTIVE_SQL = _perspective_sql(_STATS)
SEASON_STATS_SQL = _season_stats_sql(_STATS)
TEAM_FEATURES_SQL = _team_features_sql(_STATS)
SEED_NUMBERS_SQL = f"SELECT season, seed, team_id, league_id, {_SEED_NUM_SQL} AS seed_num FROM seeds"
SEEDED_TEAM_FEATURES_SQL = (
    f"WITH tf AS ({TEAM_FEATURES_SQL}) SELECT s.league_id, s.season, s.seed, s.team_id, {_SEED_NUM_SQL} AS seed_num, "
    + ", ".join(f"tf.{c}" for c in _feature_names(_STATS))
    + " FROM seeds s LEFT JOIN tf ON tf.season = s.season AND tf.team_id = s.team_id"
)
TRAINING_MATRIX_SQL = _matrix_sql(
    "SELECT season, day_num, num_ot, w_score - l_score AS spread, least(w_team_id, l_team_id) AS lower_id, "
    "greatest(w_team_id, l_team_id) AS higher_id, "
    "CASE WHEN least(w_team_id, l_team_id) = w_team_id THEN 1 ELSE 0 END AS lower_id_won FROM tourney_games",
    ["season", "day_num", "num_ot", "spread", "lower_id", "higher_id", "lower_id_won"], _STATS)


def scoring_matrix_sql(parsed_template_sql: str) -> str:
    """Reference SQL for the scoring matrix of a parsed template."""
    return _matrix_sql(parsed_template_sql, ["id", "pred", "season", "lower_id", "higher_id"], _STATS)

MATRIX_FEATURES = ([f"{c}_lower" for c in _feature_names(_STATS)] + [f"{c}_higher" for c in _feature_names(_STATS)]
             + ["seed_num_lower", "seed_num_higher"])
TRAINING_MATRIX_COLUMNS = ["season", "day_num", "num_ot", "spread", "lower_id", "higher_id", "lower_id_won"] + MATRIX_FEATURES
SCORING_MATRIX_COLUMNS = ["id", "pred", "season", "lower_id", "higher_id"] + MATRIX_FEATURES
