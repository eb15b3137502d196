"""Blended submissions and forecasts of regular games, on small made-up results."""

from __future__ import annotations

import random

import numpy as np

from courtside.operators import blends
from helpers import game_rows


def test_weights_are_the_best_of_a_fine_grid():
    rng = np.random.default_rng(3)
    for case in range(6):
        chances = rng.uniform(0.05, 0.95, (80, 2)) if case % 2 else np.clip(rng.normal([0.7, 0.5], 0.2, (80, 2)), 0, 1)
        weights, loss = blends.best_weights(chances)
        grid = np.linspace(0, 1, 20_001)
        mixed = np.clip(np.outer(grid, chances[:, 0]) + np.outer(1 - grid, chances[:, 1]), 1e-15, 1 - 1e-15)
        assert abs(weights.sum() - 1) < 1e-12 and weights.min() >= 0 and loss <= -np.log(mixed).mean(1).min() + 1e-6
    assert blends.best_weights(np.zeros((0, 4)))[0].tolist() == [0.25] * 4


def test_a_blend_follows_the_better_entrant(spark):
    """In league 7 entry 1 was right and entry 2 wrong; league 8 has no past games, league 9 no entrants."""
    teams = spark.createDataFrame([(n, f"Team {n}", 7 + n // 10, 2001, 2024) for n in (1, 2, 3, 10, 11, 20, 21)],
                                  "team_id bigint, team_name string, league_id bigint, first_d1_season int, last_d1_season int")
    picks = [(1, 2023, 1, 2, 0.9), (2, 2023, 1, 2, 0.1), (1, 2023, 2, 3, 0.8), (1, 2024, 1, 2, 0.7), (2, 2024, 1, 2, 0.2), (3, 2024, 10, 11, 0.4), (4, 2024, 10, 11, 1.5)]
    picked = spark.createDataFrame(picks, "entry_id bigint, season int, lower_id bigint, higher_id bigint, pred double")
    box = (1,) * 6
    games = game_rows(spark, [(2023, 140, 1, 70, 2, 60, "N", box, box), (2023, 141, 2, 70, 3, 60, "N", box, box), (2023, 142, 1, 70, 3, 60, "N", box, box)])
    weights = blends.blend_weights(picked, teams, games)
    template = spark.createDataFrame([(i, 0.5) for i in ("2024_1_2", "2024_1_3", "2024_10_11", "2024_20_21", "odd")], "id string, pred double")
    rows = {r.id: r for r in blends.blended_submission(template, picked, teams, weights).collect()}
    assert abs(rows["2024_1_2"].pred - 0.7) < 1e-3 and rows["2024_1_3"].pred == 0.5
    assert abs(rows["2024_1_2"].past_log_loss + (np.log(0.9) + np.log(0.8)) / 2) < 1e-5
    assert abs(rows["2024_10_11"].pred - 0.7) < 1e-12 and rows["2024_10_11"].past_log_loss is None
    assert all(rows[i].pred == 0.5 and rows[i].past_log_loss is None for i in ("2024_20_21", "odd"))
