"""Laws that hold on any input: conservation, agreement between operators, order independence,
and bracket invariants."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from courtside.operators import bracket as bk
from courtside.operators import features as ft
from courtside.operators import profile as pf
from courtside.operators import records as rc
from courtside.plans import brackets as pb
from courtside.sources.tables import Catalog


def test_wins_equal_losses_per_season(spark, odd):
    games = Catalog(spark, odd).regular_games
    per_season = rc.season_records(games).groupBy("season").agg(F.sum("n_wins").alias("w"), F.sum("n_losses").alias("l"))
    rows = games.groupBy("season").count().join(per_season, "season").collect()
    assert rows and all(r.w == r.l == r["count"] for r in rows)


def test_win_pct_agrees(spark, odd):
    games = Catalog(spark, odd).regular_games
    a = rc.season_records(games).select("season", "team_id", "win_pct")
    b = ft.season_stats(games).select("season", "team_id", F.col("win_pct").alias("pct2"))
    joined = a.join(b, ["season", "team_id"], "full")
    assert joined.where(F.col("win_pct").isNull() | F.col("pct2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("win_pct") - F.col("pct2")) > 1e-12).count() == 0


def test_repartitioning_changes_nothing(spark, odd):
    games = Catalog(spark, odd).regular_games
    shuffled = games.repartition(13, F.rand(seed=7)).orderBy(F.rand(seed=3))
    for op in (rc.season_records, ft.season_stats, pf.score_histograms):
        assert Counter(map(tuple, op(games).collect())) == Counter(map(tuple, op(shuffled).collect()))


def test_bracket_invariants(spark, sf001):
    labelled = pb.label_bracket(spark, sf001).cache()
    keys = bk.ENTRY_KEYS
    per = labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("slot").alias("slots"))
    assert per.count() > 0 and all(r.rows == 134 and r.slots == 67 for r in per.collect())
    winners = labelled.where("winner_id IS NOT NULL")
    bad = (winners.groupBy(*keys, "slot").agg(F.max(F.col("winner_id") == F.col("team_id")).alias("ok"))
           .where(~F.col("ok")))
    assert bad.count() == 0
    champs = labelled.where("slot = 'R6CH'").groupBy(*keys).agg(F.count_distinct("winner_id").alias("c"))
    assert all(r.c <= 1 for r in champs.collect())
    actual = pb.actual_bracket(spark, sf001)
    decided = actual.where("side = 'strong'").groupBy("league_id", "season").agg(F.count("winner_id").alias("w"))
    assert all(r.w == 67 for r in decided.collect())


def test_round_entrants_nest(spark, sf001):
    entrants = pb.round_entrants(spark, sf001)
    counts = {(r.round,): r.n for r in entrants.groupBy("entry_id", "league_id", "season", "round")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts.values()) <= {32, 16, 8, 4, 2, 1}
    later = entrants.alias("a").join(entrants.alias("b"), [
        F.col("a.entry_id") == F.col("b.entry_id"), F.col("a.league_id") == F.col("b.league_id"),
        F.col("a.season") == F.col("b.season"), F.col("a.round") == F.col("b.round") - 1,
        F.col("a.team_id") == F.col("b.team_id")], "right")
    assert later.where(F.col("b.team_id").isNotNull() & F.col("a.team_id").isNull()
                       & (F.col("b.round") > 2)).count() == 0
