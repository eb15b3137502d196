"""Bracket odds and pool picks against full enumeration, ratings against a direct solution, feed cleaning by hand."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import bracket as bk
from courtside.operators import odds as od
from courtside.operators import ratings as rt
from courtside.operators import winners as wn
from courtside.plans import brackets as pb
from courtside.plans import features as pfe
from courtside.sources.tables import Catalog
from helpers import game_rows

SEEDS = [("W01", 1), ("W02", 2), ("W03", 3), ("W04a", 4), ("W04b", 5)]
SLOTS = [("W04", "W04a", "W04b"), ("R1W1", "W01", "W04"), ("R1W2", "W02", "W03"), ("R2W1", "R1W1", "R1W2")]
PREDS = {(1, 2): 0.55, (1, 3): 0.8, (1, 4): 0.9, (1, 5): None, (2, 3): 0.35, (2, 4): 1.2, (3, 4): 0.6, (4, 5): 0.25}


def _bracket(spark, seeds=SEEDS):
    seeds = spark.createDataFrame([(2024, s, t, 7) for s, t in seeds], "season int, seed string, team_id bigint, league_id bigint")
    slots = spark.createDataFrame([(2024, *s, 7) for s in SLOTS], "season int, slot string, strong_seed string, weak_seed string, league_id bigint")
    entries = spark.createDataFrame([(9, f"2024_{a}_{b}", p) for (a, b), p in PREDS.items()], "entry_id bigint, id string, pred double")
    teams = spark.createDataFrame([(t, f"T{t}") for t in range(1, 6)], "team_id bigint, team_name string")
    prepared = bk.prepare_slots(slots, seeds)
    return prepared, od.advancement_odds(prepared, wn.pick_winners(entries, teams), seeds)


def _beats(a, b):
    p = PREDS.get((min(a, b), max(a, b)))
    p = 0.5 if p is None else min(max(p, 0.0), 1.0)
    return p if a < b else 1 - p


def _outcomes():
    """Every way in which the bracket can end: the winner of each slot, and its probability."""
    holder = dict(SEEDS)
    for ways in product((0, 1), repeat=len(SLOTS)):
        won, chance = dict(holder), 1.0
        for (slot, *sides), way in zip(SLOTS, ways):
            teams = [won[s] for s in sides]
            won[slot] = teams[way]
            chance *= _beats(teams[way], teams[1 - way])
        yield {slot: won[slot] for slot, *_ in SLOTS}, chance


def test_odds_and_picks_match_enumeration(spark):
    prepared, odds = _bracket(spark)
    rows = odds.collect()
    assert len(rows) == 2 + 3 + 2 + 5
    for r in rows:
        assert r.p_win == pytest.approx(sum(p for won, p in _outcomes() if won[r.slot] == r.team_id))
    points = dict(zip([s for s, *_ in SLOTS], (3.0, 1.0, 1.0, 2.0)))
    p_win = {(r.slot, r.team_id): r.p_win for r in rows}
    best = max(sum(points[s] * p_win[s, t] for s, t in won.items()) for won, _ in _outcomes())
    picks = od.best_pool_bracket(odds, prepared, (3.0, 1.0, 2.0)).collect()
    assert len(picks) == len(SLOTS)
    assert {round(r.expected_score, 9) for r in picks} == {round(best, 9)}
    assert {r.slot: r.winner_id for r in picks} in [won for won, _ in _outcomes()]
    assert sum(points[r.slot] * r.p_win for r in picks) == pytest.approx(best)


def test_empty_side_leaves_no_pick(spark):
    prepared, odds = _bracket(spark, SEEDS[:2] + SEEDS[3:])
    chances = {(r.slot, r.seed): (r.p_reach, r.p_win) for r in odds.collect()}
    assert chances["R1W2", "W02"] == (1.0, 0.0) and chances["R2W1", "W02"] == (0.0, 0.0)
    picks = {r.slot: r for r in od.best_pool_bracket(odds, prepared).collect()}
    assert picks["R1W2"].winner_id is None and picks["R2W1"].winner_id is None
    assert picks["R1W1"].winner_id == 1 and picks["W04"].winner_id is not None


def test_laws_over_all_brackets(spark, sf001):
    odds = pb.advancement_odds(spark, sf001).cache()
    total = odds.groupBy(*bk.ENTRY_KEYS, "slot").agg(F.sum("p_win").alias("p"))
    assert total.where(F.abs(F.col("p") - 1) > 1e-9).count() == 0
    reward = F.array(*(F.lit(float(p)) for p in od.ROUND_POINTS))
    likely = (pb.resolve_bracket(spark, sf001).where("team_id = winner_id").join(odds.select(*bk.ENTRY_KEYS, "slot", "side", "team_id", "p_win"),
              [*bk.ENTRY_KEYS, "slot", "side", "team_id"]).groupBy(*bk.ENTRY_KEYS).agg(F.sum(F.get(reward, "round") * F.col("p_win")).alias("likely")))
    best = pb.best_pool_bracket(spark, sf001).select(*bk.ENTRY_KEYS, "expected_score").distinct()
    both = best.join(likely, bk.ENTRY_KEYS, "left")
    assert both.count() == odds.select(*bk.ENTRY_KEYS).distinct().count()
    assert both.where("expected_score < likely - 1e-9").count() == 0
    odds.unpersist()


def test_two_team_rating(spark):
    box = (25, 50, 5, 15, 15, 20)
    rows = {r.team_id: r for r in rt.team_ratings(game_rows(spark, [(2020, 10, 1, 70, 2, 60, "H", box, box)])).collect()}
    assert (rows[1].rating, rows[2].rating) == pytest.approx((0.625, 0.375), abs=1e-6)
    assert (rows[1].schedule, rows[1].n_games, rows[2].n_wins) == (pytest.approx(0.375, abs=1e-6), 1, 0)


def test_ratings_match_direct_solution(spark, sf0001, odd):
    for folder in (sf0001, odd):
        games = Catalog(spark, folder).regular_games.select("season", "w_team_id", "l_team_id").toPandas()
        rated = pfe.team_ratings(spark, folder).toPandas()
        for season, part in games.groupby("season"):
            got = rated[rated.season == season].sort_values("team_id")
            teams = got.team_id.to_numpy()
            assert set(teams) == {*part.w_team_id, *part.l_team_id}
            w, l = np.searchsorted(teams, part.w_team_id), np.searchsorted(teams, part.l_team_id)
            left, right = 2 * np.eye(len(teams)), np.ones(len(teams))
            np.add.at(left, (w, w), 1), np.add.at(left, (l, l), 1)
            np.add.at(left, (w, l), -1), np.add.at(left, (l, w), -1)
            np.add.at(right, w, 0.5), np.add.at(right, l, -0.5)
            assert np.abs(np.linalg.solve(left, right) - got.rating).max() < 1e-6


def _solved(games, teams):
    """One season's ratings from its equations, for pairs of winner and loser."""
    w, l = (np.searchsorted(teams, side) for side in np.array(games).T)
    left, right = 2 * np.eye(len(teams)), np.ones(len(teams))
    for a, b, half in ((w, l, 0.5), (l, w, -0.5)):
        np.add.at(left, (a, a), 1), np.add.at(left, (a, b), -1), np.add.at(right, a, half)
    return np.linalg.solve(left, right)


def test_ratings_do_not_depend_on_how_teams_and_games_are_dealt(spark):
    """Many chunks and pieces, with repeated games, a team in nearly every game and a team against itself."""
    games = {2020: [(1, t) for t in range(2, 12)] * 2 + [(t, t + 3) for t in range(2, 9)] + [(5, 5)], 2021: [(3, 900), (900, 4)]}
    rows = [(season, *game) for season, played in games.items() for game in played] + [(None, 1, 2), (2021, None, 3)]
    table = spark.createDataFrame(rows, "season int, w_team_id bigint, l_team_id bigint")
    rated = rt.team_ratings(table, chunk_teams=4, piece_games=3).toPandas().sort_values("team_id")
    for season, played in games.items():
        got, teams = rated[rated.season == season], sorted({t for game in played for t in game})
        assert got.team_id.tolist() == teams
        assert np.abs(_solved(played, teams) - got.rating).max() < 1e-6
        assert got.n_games.tolist() == [sum((w == t) + (l == t) for w, l in played) for t in teams]
        assert got.n_wins.tolist() == [sum(w == t for w, _ in played) for t in teams]
        of = dict(zip(teams, got.rating))
        met = [np.mean([of[l] for w, l in played if w == t] + [of[w] for w, l in played if l == t]) for t in teams]
        assert np.abs(met - got.schedule).max() < 1e-6


def test_a_step_of_the_ratings_moves_no_games(spark, monkeypatch):
    """The games are read from where they were stored; only the teams' values are shuffled to them."""
    plans, pulls = [], rt._pulls

    def noted(*given):
        found = pulls(*given)
        plans.append(found._jdf.queryExecution().executedPlan().toString().splitlines())
        return found

    monkeypatch.setattr(rt, "_pulls", noted)
    rt.team_ratings(spark.createDataFrame([(2020, 1, 2), (2020, 2, 3), (2020, 3, 1)], "season int, w_team_id bigint, l_team_id bigint"), chunk_teams=2)
    lines = plans[-1]
    first, stored = (next(i for i, line in enumerate(lines) if name in line) for name in ("FlatMapCoGroupsInPandas", "InMemoryTableScan"))
    assert not [line for line in lines[first + 1:stored] if "Exchange" in line or "Sort" in line], "\n".join(lines)
