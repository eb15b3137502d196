"""Builders of small tables that the tests write by hand."""

from __future__ import annotations

from courtside.schemas import BOX_STATS, GAME_SCHEMA


def game_rows(spark, games):
    """Games from `(season, day, winner, w_score, loser, l_score, w_loc, w_box, l_box)` tuples.

    A box is `(fgm, fga, fgm3, fga3, ftm, fta)`; the other statistics are filled with fixed values.
    """
    rows = []
    for season, day, w, ws, l, ls, loc, wbox, lbox in games:
        extra = [5, 20, 10, 12, 4, 3, 15]
        rows.append((season, day, w, ws, l, ls, loc, 0, *wbox, *extra, *lbox, *extra))
    assert len(BOX_STATS) == 13
    return spark.createDataFrame(rows, GAME_SCHEMA)
