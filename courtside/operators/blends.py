"""One submission blended from the entries of each league."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.evaluation import EPS
from courtside.operators.pairs import parse_pair_keys, tourney_outcomes

PAIR = ["season", "lower_id", "higher_id"]
MAX_GAP = 1e-7
MAX_STEPS = 100_000


def best_weights(chances: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Weights of the columns, none below 0 and in sum 1, whose weighted mean makes the outcomes likeliest.

    `chances` has a row per game with the probability that each entrant gave to what happened. The log
    loss is convex in the weights. Each weight is multiplied by the mean advantage of its entrant over
    the blend, to a power that grows while that helps. The greatest advantage bounds how far the loss is
    from the least possible; below `MAX_GAP` the search ends. Also returns the loss, None without games.
    """
    weights = np.full(chances.shape[1], 1 / chances.shape[1])
    if not len(chances):
        return weights, None
    loss = lambda w: float(-np.log(np.clip(chances @ w, EPS, 1 - EPS)).mean())
    chances, power, now = np.maximum(chances, EPS), 1.0, None
    for _ in range(MAX_STEPS):
        now = loss(weights) if now is None else now
        advantage = (chances / (chances @ weights)[:, None]).mean(0)
        if advantage.max() - 1 < MAX_GAP:
            break
        moved = weights * advantage ** power
        moved /= moved.sum()
        then = loss(moved)
        if then <= now or power == 1:
            weights, now, power = moved, then, power * 1.5
        else:
            power = max(1.0, power / 4)
    return weights, now


def blend_weights(picks: DataFrame, teams: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Per league and entry, its weight in the league's blend: league_id, entry_id, weight, past_log_loss.

    `picks` hold one `pred` per entry and pair, clipped to [0, 1]; without one an entrant's chance is one
    half. A pair's league is that of its lower id. The weights are those that would have predicted the
    league's past games best; without such games they are equal. A league's games and entrants meet in
    one task, a number for each of both.
    """
    league = teams.select(F.col("team_id").alias("lower_id"), "league_id").where("league_id is not null")
    picks = picks.select("entry_id", *PAIR, "pred").join(league, "lower_id")
    games = tourney_outcomes(tourney_games).select(*PAIR, "lower_id_won").withColumn("game", F.monotonically_increasing_id()).join(league, "lower_id")
    games = games.join(picks.select(*PAIR).distinct(), PAIR, "left_semi")
    chance = F.greatest(F.least(F.coalesce("pred", F.lit(0.5)), F.lit(1.0)), F.lit(0.0))
    stated = (picks.select("league_id", "entry_id").distinct().join(games, "league_id", "left").join(picks.drop("league_id"), ["entry_id", *PAIR], "left")
              .select("league_id", "entry_id", *PAIR, "game", F.when(F.col("lower_id_won") == 1, chance).otherwise(1 - chance).alias("chance")))

    def fit(table: pa.Table) -> pa.Table:
        entries, column = np.unique(table["entry_id"].to_numpy(), return_inverse=True)
        played = table["game"].is_valid().to_numpy()
        games, row = np.unique(table["game"].to_numpy()[played].astype(np.int64), return_inverse=True)
        chances = np.full((len(games), len(entries)), 0.5)
        chances[row, column[played]] = table["chance"].to_numpy()[played]
        weights, loss = best_weights(chances)
        return pa.table({"league_id": pa.array([table["league_id"][0].as_py()] * len(entries), pa.int64()), "entry_id": entries, "weight": weights,
                         "past_log_loss": pa.array([loss] * len(entries), pa.float64())})

    return stated.groupBy("league_id").applyInArrow(fit, "league_id long, entry_id long, weight double, past_log_loss double")


def blended_submission(template: DataFrame, picks: DataFrame, teams: DataFrame, weights: DataFrame) -> DataFrame:
    """Every template id with its league's blend: id, pred and past_log_loss.

    Ids without a league or without entrants get one half and no loss.
    """
    league = teams.select(F.col("team_id").alias("lower_id"), "league_id")
    asked = parse_pair_keys(template).select("id", *PAIR).distinct().join(league, "lower_id").join(weights, "league_id")
    chance = F.greatest(F.least(F.coalesce("pred", F.lit(0.5)), F.lit(1.0)), F.lit(0.0))
    blend = asked.join(picks.select("entry_id", *PAIR, "pred"), ["entry_id", *PAIR], "left").groupBy("id").agg(
        F.sum(F.col("weight") * chance).alias("blend"), F.max("past_log_loss").alias("past_log_loss"))
    return template.select("id").join(blend, "id", "left").select("id", F.coalesce("blend", F.lit(0.5)).alias("pred"), "past_log_loss")
