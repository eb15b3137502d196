"""Unordered team pairs: tournament outcomes keyed by pair, and parsed template ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.keys import pair_key, split_pair_key


def pair_columns(first: str = "w_team_id", second: str = "l_team_id") -> dict:
    """`lower_id` and `higher_id` of two non-NULL team columns."""
    a, b = F.col(first), F.col(second)
    return {"lower_id": F.least(a, b), "higher_id": F.greatest(a, b)}


def tourney_outcomes(games: DataFrame) -> DataFrame:
    """Each game with its pair key and `lower_id_won`, from the team ids alone (scores play no part)."""
    pair = pair_columns()
    return games.select(
        "season", "day_num",
        pair["lower_id"].alias("lower_id"), pair["higher_id"].alias("higher_id"),
        pair_key("season", pair["lower_id"], pair["higher_id"]).alias("id"),
        F.when(pair["lower_id"] == F.col("w_team_id"), F.lit(1)).otherwise(F.lit(0)).alias("lower_id_won"),
    )


def parse_pair_keys(template: DataFrame) -> DataFrame:
    """Template rows with typed `season`, `lower_id` and `higher_id` read from the id.

    A part that is missing or not an integer is NULL and the row stays.
    """
    parts = split_pair_key("id")
    extra = [c for c in template.columns if c not in ("id", "pred")]
    return template.select("id", "pred", *extra, *[parts[k].alias(k) for k in ("season", "lower_id", "higher_id")])


TOURNEY_OUTCOMES_SQL = """
SELECT season, day_num, least(w_team_id, l_team_id) AS lower_id, greatest(w_team_id, l_team_id) AS higher_id,
       concat(season, '_', least(w_team_id, l_team_id), '_', greatest(w_team_id, l_team_id)) AS id,
       CASE WHEN least(w_team_id, l_team_id) = w_team_id THEN 1 ELSE 0 END AS lower_id_won
FROM tourney_games
"""


def id_part_sql(col: str, i: int, kind: str) -> str:
    """Reference SQL reading part `i` of a pair id as an integer of `kind`, NULL when it is not one."""
    part = f"regexp_replace(coalesce(split_part({col}, '_', {i}), ''), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({part}, '^[+-]?[0-9]+$') THEN TRY_CAST({part} AS {kind}) END"


def parse_pair_keys_sql(table: str = "backtest_template") -> str:
    """Reference SQL for `parse_pair_keys` over one template table."""
    return f"""
SELECT id, pred, {id_part_sql('id', 1, 'INTEGER')} AS season, {id_part_sql('id', 2, 'BIGINT')} AS lower_id,
       {id_part_sql('id', 3, 'BIGINT')} AS higher_id
FROM {table}
"""


PARSE_PAIR_KEYS_SQL = parse_pair_keys_sql()
