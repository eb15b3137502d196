"""Declared schemas of the head-to-head tables, in snake_case.

Box-score statistics come in pairs, `w_<stat>` for the winner and `l_<stat>` for the loser. The
operators derive the statistic list from the pairs present, so extra statistics flow through.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Box-score statistics of the game tables, in feed order: field goals, threes and free throws made
# and attempted, then offensive and defensive rebounds, assists, turnovers, steals, blocks, fouls.
BOX_STATS = ["fgm", "fga", "fgm3", "fga3", "ftm", "fta", "or", "dr", "ast", "to", "stl", "blk", "pf"]

_I, _L, _S, _D, _B = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


GAME_SCHEMA = _struct(
    [("season", _I), ("day_num", _I), ("w_team_id", _L), ("w_score", _I), ("l_team_id", _L), ("l_score", _I),
     ("w_loc", _S), ("num_ot", _I)]
    + [(f"w_{s}", _I) for s in BOX_STATS]
    + [(f"l_{s}", _I) for s in BOX_STATS]
)

SCHEMAS = {
    "teams": _struct([("team_id", _L), ("team_name", _S), ("league_id", _L), ("first_d1_season", _I),
                      ("last_d1_season", _I)]),
    "seasons": _struct([("season", _I), ("day_zero", _S), ("region_w", _S), ("region_x", _S), ("region_y", _S),
                        ("region_z", _S)]),
    "seeds": _struct([("season", _I), ("seed", _S), ("team_id", _L), ("league_id", _L)]),
    "slots": _struct([("season", _I), ("slot", _S), ("strong_seed", _S), ("weak_seed", _S), ("league_id", _L)]),
    "regular_games": GAME_SCHEMA,
    "tourney_games": GAME_SCHEMA,
    "backtest_template": _struct([("id", _S), ("pred", _D)]),
    "submission_template": _struct([("id", _S), ("pred", _D)]),
    "entries": _struct([("entry_id", _L), ("id", _S), ("pred", _D)]),
}

# The feed's CamelCase column names, mapped to ours. Game columns are mapped by rule in `snake_name`.
CAMEL_NAMES = {
    "TeamID": "team_id", "TeamName": "team_name", "LeagueID": "league_id", "FirstD1Season": "first_d1_season",
    "LastD1Season": "last_d1_season", "Season": "season", "DayZero": "day_zero", "RegionW": "region_w",
    "RegionX": "region_x", "RegionY": "region_y", "RegionZ": "region_z", "Seed": "seed", "Slot": "slot",
    "StrongSeed": "strong_seed", "WeakSeed": "weak_seed", "DayNum": "day_num", "WTeamID": "w_team_id",
    "WScore": "w_score", "LTeamID": "l_team_id", "LScore": "l_score", "WLoc": "w_loc", "NumOT": "num_ot",
    "ID": "id", "Pred": "pred", "EntryID": "entry_id",
}


def snake_name(name: str) -> str:
    """Map a feed header to our column name: `WFGM3` gives `w_fgm3`, `DayZero` gives `day_zero`."""
    if name in CAMEL_NAMES:
        return CAMEL_NAMES[name]
    if len(name) > 1 and name[0] in "WL" and name[1:].upper() == name[1:] and name[1:].lower() in BOX_STATS:
        return f"{name[0].lower()}_{name[1:].lower()}"
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper() and name[i - 1] != "_":
            out.append("_")
        out.append(ch.lower())
    return "".join(out).strip()


def paired_stats(columns) -> list[str]:
    """Statistics present as both `w_<stat>` and `l_<stat>`, besides team id, score and location."""
    cols = set(columns)
    skip = {"team_id", "score", "loc"}
    return [c[2:] for c in columns if c.startswith("w_") and c[2:] not in skip and f"l_{c[2:]}" in cols]
