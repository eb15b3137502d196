"""Team ratings that weigh every result by the strength of the opponent."""

from __future__ import annotations

import sys
from math import sqrt

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage

# Functions that run inside Spark tasks are sent along with each job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["season", "team_id"]
CHUNK = ["season", "chunk"]
PIECE = ["season", "low", "high", "part"]
STATE = "season int, chunk int, weight binary, rating binary, residual binary, step binary"
SUMS = ["pq", "rr", "rq", "qq", "r2", "r1", "q2"]


def team_ratings(games: DataFrame, tolerance: float = 1e-7, chunk_teams: int = 200_000, piece_games: int = 2_000_000) -> DataFrame:
    """Each team's rating and its opponents' mean rating, per season.

    With n games, w wins and l losses a team's rating is (1 + (w - l) / 2 + s) / (2 + n), where s sums
    its opponents' ratings over its games. These linear equations are solved for all seasons at once by
    conjugate gradients. A season's teams are dealt into chunks of about `chunk_teams`, one row with
    arrays each, and its games into pieces of about `piece_games` between two chunks. The pieces are
    packed and stored once and stay in place: a step sends them only their chunks' arrays, and only a
    few sums per season reach the Spark driver. Each equation's own weight exceeds the others' by 2, so
    an error is at most half the residual; steps end when that is within `tolerance` for every season.
    Games without a season or a team id are left out.
    """
    games = games.where("season is not null and w_team_id is not null and l_team_id is not null").select("season", "w_team_id", "l_team_id")
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("w_team_id").alias("team_id"), F.lit(1).alias("won")),
        F.struct(F.col("l_team_id").alias("team_id"), F.lit(0).alias("won")))))
    teams = cut_lineage(sides.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_games"), F.sum("won").alias("n_wins")))
    n_chunks = (teams.groupBy("season").count().agg(F.max("count")).first()[0] or 0) // chunk_teams + 1
    chunks = cut_lineage(teams.withColumn("chunk", _chunk("team_id", n_chunks)).groupBy(*CHUNK).applyInPandas(
        _pack_teams, f"{STATE}, team_ids binary, n_wins binary"))
    pieces, places = _pieces(games, chunks, n_chunks, piece_games)
    state = chunks.drop("team_ids", "n_wins")
    while True:
        pulls = _pulls(pieces, places, state)
        changed = cut_lineage(state.groupBy(*CHUNK).cogroup(pulls.groupBy(*CHUNK)).applyInPandas(
            _change, f"{STATE}, change binary, {', '.join(f'{s} double' for s in SUMS)}"))
        factors, left = {}, 0.0
        for s in changed.groupBy("season").agg(*(F.sum(c).alias(c) for c in SUMS)).collect():
            along = s["rr"] / s["pq"] if s["pq"] > 0 else 0.0
            after = max(0.0, s["rr"] - 2 * along * s["rq"] + along * along * s["qq"])
            left = max(left, s["r2"] - 2 * along * s["r1"] + along * along * s["q2"])
            factors[s["season"]] = along, after / s["rr"] if s["rr"] > 0 else 0.0
        state = changed.drop(*SUMS).mapInPandas(_mover(factors), STATE)
        if sqrt(left) <= 2 * tolerance:
            break
    pieces.unpersist()
    return state.select(*CHUNK, "weight", "rating").join(chunks.select(*CHUNK, "team_ids", "n_wins"), CHUNK).mapInPandas(
        _team_rows, "season int, team_id bigint, n_games bigint, n_wins bigint, rating double, schedule double")


def _chunk(team_id: str, n_chunks: int):
    """The chunk of its season that a team is in."""
    return F.pmod(F.xxhash64(team_id), F.lit(n_chunks)).cast("int")


def _pieces(games: DataFrame, chunks: DataFrame, n_chunks: int, piece_games: int) -> tuple[DataFrame, DataFrame]:
    """The games packed by the chunks of both teams, stored for all steps, and which pieces a chunk has games in."""
    winner, loser = _chunk("w_team_id", n_chunks), _chunk("l_team_id", n_chunks)
    # Who won is in the teams' counts already, so the team of the lower chunk can come first.
    pairs = games.select("season", F.least(winner, loser).alias("low"), F.greatest(winner, loser).alias("high"),
                         F.when(winner <= loser, F.col("w_team_id")).otherwise(F.col("l_team_id")).alias("low_id"),
                         F.when(winner <= loser, F.col("l_team_id")).otherwise(F.col("w_team_id")).alias("high_id"))
    sizes = cut_lineage(pairs.groupBy("season", "low", "high").agg(F.ceil(F.count(F.lit(1)) / piece_games).cast("int").alias("parts")))
    # New columns by alias: both sides of the grouping below come from the same games.
    places = cut_lineage(sizes.select("season", F.col("low").alias("low"), F.col("high").alias("high"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
                         .select(*PIECE, F.explode(F.array_distinct(F.array("low", "high"))).alias("chunk")))
    # One row per pair of chunks, broadcast.
    dealt = pairs.join(F.broadcast(sizes), ["season", "low", "high"]).select(
        "season", "low", "high", F.pmod(F.monotonically_increasing_id(), "parts").cast("int").alias("part"), "low_id", "high_id")
    packed = dealt.groupBy(*PIECE).cogroup(_sent(chunks, places, "team_ids").groupBy(*PIECE)).applyInPandas(
        _pack_games, "season int, low int, high int, part int, low_at binary, high_at binary")
    # A step shuffles the pieces anew if they have fewer partitions than a shuffle makes, or are not stored yet.
    n_parts = max(int(games.sparkSession.conf.get("spark.sql.shuffle.partitions")), places.select(*PIECE).distinct().count())
    pieces = packed.repartition(n_parts, *PIECE).sortWithinPartitions(*PIECE).persist()
    pieces.count()
    return pieces, places


def _sent(chunks: DataFrame, places: DataFrame, column: str) -> DataFrame:
    """A chunk's array for every piece that has games of its teams."""
    return chunks.select(*CHUNK, column).join(F.broadcast(places), CHUNK).select(*PIECE, "chunk", column)


def _pulls(pieces: DataFrame, places: DataFrame, state: DataFrame) -> DataFrame:
    """For every piece and chunk in it, the sum of the opponents' steps over each team's games."""
    return pieces.groupBy(*PIECE).cogroup(_sent(state, places, "step").groupBy(*PIECE)).applyInPandas(
        _pull, "season int, chunk int, pull binary")


def _pack_teams(teams: pd.DataFrame) -> pd.DataFrame:
    """One chunk's teams by id. All start at 0.5, which leaves half of wins less losses as the residual."""
    teams = teams.sort_values("team_id")
    weight, residual = teams.n_games.to_numpy() + 2.0, teams.n_wins.to_numpy() - teams.n_games.to_numpy() / 2
    return pd.DataFrame([{
        "season": teams.season.iloc[0], "chunk": teams.chunk.iloc[0], "weight": weight.tobytes(), "rating": np.full(len(teams), 0.5).tobytes(),
        "residual": residual.tobytes(), "step": (residual / weight).tobytes(),
        "team_ids": teams.team_id.to_numpy(np.int64).tobytes(), "n_wins": teams.n_wins.to_numpy(np.int64).tobytes()}])


def _pack_games(key: tuple, games: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """One piece's games as the places of both teams in their chunks."""
    ids = {chunk: np.frombuffer(team_ids, np.int64) for chunk, team_ids in zip(chunks.chunk, chunks.team_ids)}
    places = (np.searchsorted(ids[chunk], games[side].to_numpy()).astype(np.int32) for chunk, side in ((key[1], "low_id"), (key[2], "high_id")))
    return pd.DataFrame([(*key, *(p.tobytes() for p in places))], columns=[*PIECE, "low_at", "high_at"])


def _pull(key: tuple, games: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """What one piece's games add to the pull on the teams of its two chunks, or twice on those of one."""
    season, low, high, _ = key
    steps = {chunk: np.frombuffer(step) for chunk, step in zip(chunks.chunk, chunks.step)}
    low_at, high_at = np.frombuffer(games.low_at[0], np.int32), np.frombuffer(games.high_at[0], np.int32)
    return pd.DataFrame([(season, low, np.bincount(low_at, steps[high][high_at], len(steps[low])).tobytes()),
                         (season, high, np.bincount(high_at, steps[low][low_at], len(steps[high])).tobytes())], columns=[*CHUNK, "pull"])


def _change(state: pd.DataFrame, pulls: pd.DataFrame) -> pd.DataFrame:
    """How the step changes one chunk's residuals, and the chunk's share of the sums that set the step's length."""
    w, r, p = (np.frombuffer(state[c][0]) for c in ("weight", "residual", "step"))
    q = w * p
    for pull in pulls.pull:
        q -= np.frombuffer(pull)
    sums = p @ q, r @ (r / w), r @ (q / w), q @ (q / w), r @ r, r @ q, q @ q
    return state.assign(change=[q.tobytes()], **dict(zip(SUMS, sums)))


def _mover(factors: dict[int, tuple[float, float]]):
    """Take the step in every chunk, as far as its season's factors say, and choose the next one."""
    def move(frames):
        for frame in frames:
            rows = []
            for season, chunk, *arrays in frame.itertuples(index=False):
                weight, rating, residual, step, change = map(np.frombuffer, arrays)
                along, again = factors[season]
                rest = residual - along * change
                rows.append((season, chunk, arrays[0], (rating + along * step).tobytes(), rest.tobytes(), (rest / weight + again * step).tobytes()))
            yield pd.DataFrame(rows, columns=list(frame.columns[:-1]))
    return move


def _team_rows(frames):
    """One row per team again, from the chunks' arrays."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            weight, rating, n_wins = np.frombuffer(row.weight), np.frombuffer(row.rating), np.frombuffer(row.n_wins, np.int64)
            n_games = weight - 2
            yield pd.DataFrame({
                "season": row.season, "team_id": np.frombuffer(row.team_ids, np.int64), "n_games": n_games.astype(np.int64), "n_wins": n_wins,
                "rating": rating, "schedule": (rating * weight - 1 - (n_wins - n_games / 2)) / n_games})
