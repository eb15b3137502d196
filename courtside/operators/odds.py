"""Brackets under uncertainty: each team's chance to win every slot, and the best picks for a points pool.

A bracket has at most 67 slots and 2,278 possible games. Each is gathered in one row and worked out by
one call of a small function; Spark spreads the brackets over the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.bracket import ENTRY_KEYS, bracket_picks, bracket_slots

# Points for a correct pick in rounds 0 (play-ins) to 6 (final).
ROUND_POINTS = (0, 1, 2, 4, 8, 16, 32)

_ODDS = "array<struct<slot: string, side: string, seed: string, team_id: bigint, round: int, p_reach: double, p_win: double>>"
_PICKS = "array<struct<slot: string, round: int, seed: string, winner_id: bigint, p_win: double>>"


def _bracket_odds(slots: list, lower: list, higher: list, preds: list) -> list[tuple]:
    """Side rows of one bracket with the chance to reach and to win each slot."""
    teams = sorted({*lower, *higher, *(s[f"{side}_team"] for s in slots for side in ("strong", "weak") if s[f"{side}_team"] is not None)})
    place = {team: n for n, team in enumerate(teams)}
    beats = np.full((len(teams), len(teams)), 0.5)
    low, high = [place[t] for t in lower], [place[t] for t in higher]
    beats[low, high], beats[high, low] = preds, 1 - np.array(preds, float)
    won: dict[str, list[tuple]] = {}
    rows = []
    for slot in slots:
        strong, weak = ([(slot[f"{side}_seed"], slot[f"{side}_team"], 1.0)] if slot[f"{side}_team"] is not None
                        else won.get(slot[f"{side}_seed"], []) for side in ("strong", "weak"))
        won[slot["slot"]] = []
        for side, own, others in (("strong", strong, weak), ("weak", weak, strong)):
            if own:
                chances = beats[np.ix_([place[t] for _, t, _ in own], [place[t] for _, t, _ in others])] @ np.array([p for *_, p in others], float)
                for (seed, team, reach), chance in zip(own, chances.tolist()):
                    rows.append((slot["slot"], side, seed, team, slot["round"], reach, reach * chance))
                    won[slot["slot"]].append((seed, team, reach * chance))
    return rows


def advancement_odds(prepared: DataFrame, picks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every seeded team's chance to reach and to win each slot of every bracket that an entry covers.

    `picks` hold one `pred` per entry and pair, the chance of the lower id, clipped to [0, 1]; a pair
    without one is a coin flip. Games are independent. A slot with an empty side is won by nobody, so
    its teams go on with chance 0.
    """
    chance = F.greatest(F.least(F.coalesce("pred", F.lit(0.5)), F.lit(1.0)), F.lit(0.0)).alias("pred")
    pairs = bracket_picks(picks, seeds, ["entry_id", "season"], "pred").groupBy(*ENTRY_KEYS).agg(
        F.collect_list(F.struct("lower_id", "higher_id", chance)).alias("pairs"))
    odds = F.udf(_bracket_odds, _ODDS, useArrow=True)
    return (pairs.join(bracket_slots(prepared), ["league_id", "season"])
            .select(*ENTRY_KEYS, F.inline(odds("slots", "pairs.lower_id", "pairs.higher_id", "pairs.pred"))))


def _best_picks(slots: list, odds: list, points: list) -> list[tuple]:
    """The picks of one bracket with the highest expected score.

    Going up the rounds, `value` holds for each slot and each seed that could be picked there the best
    score of all slots below with that pick. Going down again, each pick settles those that feed it.
    """
    chance = {(o["slot"], o["seed"]): (o["team_id"], o["p_win"]) for o in odds}
    value: dict[str, dict[str, float]] = {}
    for slot in slots:
        strong, weak = ({slot[f"{side}_seed"]: 0.0} if slot[f"{side}_team"] is not None else value.get(slot[f"{side}_seed"], {})
                        for side in ("strong", "weak"))
        value[slot["slot"]] = {
            seed: below + max(others.values()) + points[slot["round"]] * chance[slot["slot"], seed][1]
            for own, others in ((strong, weak), (weak, strong)) if others for seed, below in own.items()}
    picked: dict[str, str] = {}
    rows = []
    for slot in reversed(slots):
        name, options = slot["slot"], value[slot["slot"]]
        if not options:
            rows.append((name, slot["round"], None, None, None))
            continue
        pick = picked.get(name) or max(sorted(options), key=options.get)
        rows.append((name, slot["round"], pick, *chance[name, pick]))
        for side in ("strong", "weak"):
            feeder = slot[f"{side}_seed"]
            if slot[f"{side}_team"] is None and pick in value[feeder]:
                picked[feeder] = pick
    return rows


def best_pool_bracket(odds: DataFrame, prepared: DataFrame, points: tuple[float, ...] = ROUND_POINTS) -> DataFrame:
    """For every bracket, a full set of picks with the highest expected score in a points pool.

    `odds` are rows of `advancement_odds`, `points` the reward of a correct pick by round. Of equally
    good picks the first seed by name is taken. A slot with an empty side has no pick.
    """
    rows = odds.groupBy(*ENTRY_KEYS).agg(F.collect_list(F.struct("slot", "seed", "team_id", "p_win")).alias("odds"))
    best = F.udf(_best_picks, _PICKS, useArrow=True)
    reward = F.array(*(F.lit(float(p)) for p in points))
    picks = rows.join(bracket_slots(prepared), ["league_id", "season"]).select(*ENTRY_KEYS, best("slots", "odds", reward).alias("picks"))
    score = F.aggregate("picks", F.lit(0.0), lambda total, p: total + F.coalesce(F.get(reward, p["round"]) * p["p_win"], F.lit(0.0)))
    return picks.select(*ENTRY_KEYS, score.alias("expected_score"), F.inline("picks")).select(
        *ENTRY_KEYS, "slot", "round", "seed", "winner_id", "p_win", "expected_score")
