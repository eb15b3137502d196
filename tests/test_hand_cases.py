"""Hand-sized cases with values worked out by hand: ties, missing teams, zero attempts, play-ins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from courtside.operators import baseline as bl
from courtside.operators import bracket as bk
from courtside.operators import explore as ex
from courtside.operators import features as ft
from courtside.operators import pairs as pr
from courtside.operators import profile as pf
from courtside.operators import records as rc
from courtside.operators import winners as wn
from helpers import game_rows

GAMES = [
    (2020, 10, 1, 70, 2, 60, "H", (25, 50, 5, 15, 15, 20), (22, 55, 6, 20, 10, 12)),
    (2020, 20, 1, 80, 3, 75, "A", (30, 60, 8, 20, 12, 16), (28, 58, 7, 21, 12, 15)),
    (2020, 30, 2, 65, 3, 64, "N", (24, 52, 4, 12, 13, 18), (29, 60, 6, 18, 0, 0)),
    (2020, 40, 4, 68, 2, 66, "H", (31, 62, 6, 16, 0, 0), (25, 50, 5, 14, 11, 14)),
    (2020, 50, 5, 61, 3, 59, "H", (23, 49, 5, 13, 10, 13), (22, 51, 4, 17, 11, 16)),
]


@pytest.fixture(scope="module")
def games(spark):
    return game_rows(spark, GAMES)


def test_home_share(games):
    row = ex.home_win_share(games).first()
    assert (row.n_home, row.n_away, row.home_win_share) == (3, 1, 0.75)


def test_season_stats_and_features(games):
    stats = {r.team_id: r for r in ft.season_stats(games).collect()}
    feats = {r.team_id: r for r in ft.team_features(ft.season_stats(games)).collect()}
    expected = {1: (2, 2, 20, 75, 67.5, 55 / 110, 27 / 36), 2: (3, 1, 40, 191 / 3, 202 / 3, 71 / 157, 34 / 44),
                3: (3, 0, 50, 66, 206 / 3, 79 / 169, 23 / 31), 4: (1, 1, 40, 68, 66, 31 / 62, None),
                5: (1, 1, 50, 61, 59, 23 / 49, 10 / 13)}
    for team, (g, w, last, pts, opp, fgp, ftp) in expected.items():
        s, f = stats[team], feats[team]
        assert (s.games, s.wins, s.last_game) == (g, w, last)
        assert math.isclose(f.pg_team_score, pts) and math.isclose(f.pg_opp_score, opp)
        assert math.isclose(f.team_fgm_percent, fgp)
        assert (f.team_ft_percent is None) if ftp is None else math.isclose(f.team_ft_percent, ftp)
    assert "pg_team_fgm" not in feats[1].asDict() and "pg_team_ftm" not in feats[1].asDict()
    assert len(ft.team_features(ft.season_stats(games)).columns) == 25


def test_missing_cell_makes_total_missing(spark):
    rows = game_rows(spark, GAMES[:2]).withColumn("w_stl", F.when(F.col("day_num") == 10, None).otherwise(F.col("w_stl")))
    team1 = ft.season_stats(rows).where("team_id = 1").first()
    assert team1.ttl_team_stl is None and team1.ttl_team_blk is not None


def test_records_laws(games):
    rec = rc.season_records(games)
    sums = rec.agg(F.sum("n_wins"), F.sum("n_losses")).first()
    assert sums[0] == sums[1] == len(GAMES)
    both = rc.season_records(game_rows(games.sparkSession, [(2020, 1, 9, 50, 9, 40, "N", (1,) * 6, (1,) * 6)]))
    row = both.first()
    assert (row.n_wins, row.n_losses, row.win_pct) == (1, 1, 0.5)


def test_baseline_cases(spark, games):
    # Made-up tournament results and template pairs for the worked baseline cases.
    tourney = game_rows(spark, [(2020, 140, 1, 70, 2, 60, "N", (1,) * 6, (1,) * 6),
                                (2020, 141, 3, 70, 2, 60, "N", (1,) * 6, (1,) * 6),
                                (2020, 142, 4, 70, 1, 60, "N", (1,) * 6, (1,) * 6),
                                (2020, 143, 1, 70, 6, 60, "N", (1,) * 6, (1,) * 6)])
    template = spark.createDataFrame([(k, 0.5) for k in ["2020_1_2", "2020_2_3", "2020_1_4", "2020_1_6", "2020_3_5"]],
                                     "id string, pred double")
    picks = bl.baseline_picks(template, rc.season_records(games), pr.tourney_outcomes(tourney))
    got = {r.id: (r.pick, r.actual) for r in picks.collect()}
    assert got == {"2020_1_2": (1, 1), "2020_2_3": (1, 0), "2020_1_4": (0, 0), "2020_1_6": (None, 1)}
    row = bl.baseline_backtest(picks).first()
    assert (row.n_played, row.n_unscored, row.n_correct) == (4, 1, 2)
    assert math.isclose(row.accuracy, 2 / 3)


def _bracket_inputs(spark, preds):
    seeds = spark.createDataFrame([(2020, s, t, 7) for s, t in
                                   [("W01", 1), ("W02a", 2), ("W02b", 5), ("W03", 3), ("W04", 4)]],
                                  "season int, seed string, team_id bigint, league_id bigint")
    slots = spark.createDataFrame([(2020, "W02", "W02a", "W02b", 7), (2020, "R1W1", "W01", "W04", 7),
                                   (2020, "R1W2", "W02", "W03", 7), (2020, "R2W1", "R1W1", "R1W2", 7)],
                                  "season int, slot string, strong_seed string, weak_seed string, league_id bigint")
    teams = spark.createDataFrame([(t, f"Team {t}", 7, 2000, 2024) for t in range(1, 6)],
                                  "team_id bigint, team_name string, league_id bigint, first_d1_season int, "
                                  "last_d1_season int")
    entries = spark.createDataFrame([(1, f"2020_{a}_{b}", p) for (a, b), p in preds.items()],
                                    "entry_id bigint, id string, pred double")
    return seeds, slots, teams, entries


def _winners(spark, preds):
    seeds, slots, teams, entries = _bracket_inputs(spark, preds)
    picks = wn.pick_winners(entries, teams)
    resolved = bk.resolve_bracket(bk.prepare_slots(slots, seeds), picks, seeds)
    return {r.slot: r.winner_id for r in resolved.where("side = 'strong'").collect()}


def test_bracket_resolution(spark):
    preds = {(2, 5): 0.4, (1, 4): 0.9, (3, 5): 0.3, (1, 5): 0.45, (1, 2): 0.6, (1, 3): 0.7}
    assert _winners(spark, preds) == {"W02": 5, "R1W1": 1, "R1W2": 5, "R2W1": 5}
    undecided = {**preds, (3, 5): 0.5}
    assert _winners(spark, undecided) == {"W02": 5, "R1W1": 1, "R1W2": None, "R2W1": None}
    absent = {k: v for k, v in preds.items() if k != (3, 5)}
    assert _winners(spark, absent) == {"W02": 5, "R1W1": 1, "R1W2": None, "R2W1": None}


def test_bracket_pairs_are_found_in_either_order(spark):
    preds = {(2, 5): 0.4, (1, 4): 0.9, (3, 5): 0.3, (1, 5): 0.45, (1, 2): 0.6, (1, 3): 0.7}
    turned = {(5, 2) if k == (2, 5) else k: 0.6 if k == (2, 5) else v for k, v in preds.items()}
    assert _winners(spark, turned) == _winners(spark, preds)
    assert _winners(spark, {**preds, (5, 2): 0.6}) == _winners(spark, preds)
    # The two orders name different winners, so the play-in stays open.
    assert _winners(spark, {**preds, (5, 2): 0.4}) == {"W02": None, "R1W1": 1, "R1W2": None, "R2W1": None}


def test_a_team_does_not_beat_an_empty_side(spark):
    itself = {(1, 1): 0.9, (3, 3): 0.9, (1, 4): 0.9}
    assert _winners(spark, itself) == {"W02": None, "R1W1": 1, "R1W2": None, "R2W1": None}


def test_pick_winners_rules(spark):
    teams = spark.createDataFrame([(1, "Same", 7, 2000, 2024), (2, "Same", 7, 2000, 2024), (3, "Other", 7, 2000, 2024)],
                                  "team_id bigint, team_name string, league_id bigint, first_d1_season int, "
                                  "last_d1_season int")
    entries = spark.createDataFrame([(1, "2020_1_2", 0.7), (1, "2020_1_3", 0.5), (1, "2020_2_3", 0.2),
                                     (1, "2020_2_3", 0.3), (1, " 2020_1_2 ", 0.7), (1, "bad", 0.9)],
                                    "entry_id bigint, id string, pred double")
    picks = {r.id: r for r in wn.pick_winners(entries, teams).collect()}
    assert set(picks) == {"2020_1_2", "2020_1_3", "2020_2_3"}
    assert picks["2020_1_2"].winner_id == 1 and picks["2020_1_3"].winner_id is None
    assert picks["2020_2_3"].pred is None and picks["2020_2_3"].winner_id is None
    named = wn.pick_winners(entries, teams)
    assert [r.id for r in wn.matchup_lookup(named, 1, "Same", "Same").collect()] == ["2020_1_2"]
    swapped, forward = wn.matchup_lookup(named, 1, "Other", "Same"), wn.matchup_lookup(named, 1, "Same", "Other")
    assert sorted(r.id for r in swapped.collect()) == sorted(r.id for r in forward.collect()) == ["2020_1_2", "2020_1_3", "2020_2_3"]
    requests = spark.createDataFrame([("r1", 1, "Other", "Same"), ("r2", 1, "Same", "Same"), ("r3", 1, "None", "Same"), ("r4", 2, "Same", "Other")],
                                     "request_id string, entry_id bigint, name_a string, name_b string")
    answers = {(r.request_id, r.id) for r in wn.matchup_answers(named, requests, "entry_id").collect()}
    assert answers == {("r1", "2020_1_2"), ("r1", "2020_1_3"), ("r1", "2020_2_3"), ("r2", "2020_1_2"), ("r3", "2020_1_2"), ("r4", None)}


def test_overall_seed_order(spark):
    rows = []
    for letter, num in bk.REGION_ORDER:
        for s in range(1, 17):
            rows.append((1, 7, 2020, f"R1{letter}{s}", "strong", f"{letter}{s:02d}", None, 1, None, None, None, letter, num))
    labelled = spark.createDataFrame(rows, "entry_id bigint, league_id bigint, season int, slot string, side string, "
                                           "seed string, team_id bigint, round int, winner_id bigint, team_name string, "
                                           "winner_name string, region string, region_num int")
    order = {r.overall_seed: r.seed for r in bk.overall_seeds(labelled).collect()}
    assert sorted(order) == list(range(1, 65))
    assert [order[i] for i in range(1, 9)] == ["Y01", "Z01", "W01", "X01", "X02", "W02", "Z02", "Y02"]
    assert order[64] == "Y16"


def _teams(spark, rows):
    return spark.createDataFrame(rows, "team_id bigint, team_name string, league_id bigint, first_d1_season int, "
                                       "last_d1_season int")


def test_constant_histogram_has_one_bin(spark):
    games = game_rows(spark, [(2020, d, 1, 70, 2, 70 - d, "H", (1,) * 6, (1,) * 6) for d in (1, 2, 3)])
    rows = {(r.measure, r.bin): r for r in pf.score_histograms(games).collect()}
    assert [k for k in rows if k[0] == "w_score"] == [("w_score", 1)]
    assert rows[("w_score", 1)].bin_lo == rows[("w_score", 1)].bin_hi == 70 and rows[("w_score", 1)].n == 3
    margins = sorted((k[1], r.n) for k, r in rows.items() if k[0] == "margin")
    assert len(margins) == 30 and margins[0] == (1, 1) and margins[-1] == (30, 1) and sum(n for _, n in margins) == 3
