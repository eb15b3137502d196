"""Streaming jobs: the result equals the batch answer, and a restart counts no file twice."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from courtside.operators import records as rc
from courtside.sources.tables import Catalog
from courtside.streaming import live


def test_records_stream_with_restart(spark, odd):
    games = Catalog(spark, odd).regular_games
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    early, late = games.where("season < 2015"), games.where("season >= 2015")
    early.repartition(3).write.mode("append").parquet(src)
    first = live.live_season_records(spark, src, work)
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, rc.season_records(early).collect()))
    late.repartition(3).write.mode("append").parquet(src)
    again = live.live_season_records(spark, src, work)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rc.season_records(games).collect()))
    assert os.path.isdir(os.path.join(work, "checkpoint"))


def _files(df, parts):
    src = tempfile.mkdtemp(prefix="stream-src-")
    df.repartition(parts).write.mode("append").parquet(src)
    return src


def test_team_stats_stream_equals_batch(spark, odd):
    from courtside.operators import features as ft
    games = Catalog(spark, odd).regular_games
    got = live.live_team_stats(spark, _files(games, 4), tempfile.mkdtemp(prefix="stream-work-"))
    assert got.columns == ft.season_stats(games).columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, ft.season_stats(games).collect()))


def test_a_batch_writes_only_what_it_changed(spark, odd):
    games = Catalog(spark, odd).regular_games.where("season is not null")
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    games.coalesce(1).write.mode("append").parquet(src)
    live.live_season_records(spark, src, work)
    one = games.where("w_team_id <> l_team_id").limit(1)
    one.write.mode("append").parquet(src)
    live.live_season_records(spark, src, work)
    sizes = [r["count"] for r in spark.read.parquet(f"{work}/changes").groupBy("batch").count().orderBy("batch").collect()]
    assert sizes[-1] == 2 and sizes[0] == rc.season_records(games).count()
