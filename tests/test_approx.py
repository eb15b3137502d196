"""Sketch-based summaries stay within their stated error of the exact answer."""

from __future__ import annotations

from courtside.operators import profile as pf
from courtside.sources.tables import Catalog


def _ranks_ok(values, value, q, n):
    below = sum(1 for v in values if v < value)
    upto = sum(1 for v in values if v <= value)
    target = q * n
    return below + 1 - 0.01 * n <= target <= upto + 0.01 * n


def test_quantiles_within_rank_error(spark, sf001):
    games = Catalog(spark, sf001).regular_games
    rows = games.select("w_score", "l_score").collect()
    measures = {"w_score": [r.w_score for r in rows], "l_score": [r.l_score for r in rows],
                "margin": [r.w_score - r.l_score for r in rows]}
    out = pf.approx_score_quantiles(games).collect()
    assert len(out) == 15
    for r in out:
        values = measures[r.measure]
        assert _ranks_ok(values, r.value, r.q, len(values)), r
    for m in measures:
        vals = [r.value for r in sorted((x for x in out if x.measure == m), key=lambda x: x.q)]
        assert vals == sorted(vals)


def test_distinct_teams_within_five_percent(spark, sf001):
    games = Catalog(spark, sf001).regular_games
    approx = {r.season: r.n_teams for r in pf.approx_distinct_teams(games).collect()}
    rows = games.select("season", "w_team_id", "l_team_id").collect()
    exact = {}
    for r in rows:
        exact.setdefault(r.season, set()).update([r.w_team_id, r.l_team_id])
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - len(t)) <= 0.05 * len(t) for s, t in exact.items())


def test_approx_profile_matches_exact_fields(spark, odd):
    games = Catalog(spark, odd).regular_games
    exact = {r.column_name: r for r in pf.profile_columns(games, "regular_games").collect()}
    approx = {r.column_name: r for r in pf.profile_columns(games, "regular_games", approximate=True).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.n_missing, a.min, a.max, a.min_len, a.max_len, a.n_empty, a.n_blank) == \
               (e.n_missing, e.min, e.max, e.min_len, e.max_len, e.n_empty, e.n_blank)
        if e.n_distinct is not None:
            assert abs(a.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct


def test_approx_profile_quartiles_within_rank_error(spark, sf001):
    games = Catalog(spark, sf001).regular_games
    approx = {r.column_name: r for r in pf.profile_columns(games, "regular_games", approximate=True).collect()}
    rows = games.select("w_score", "l_score", "w_stl").collect()
    for name in ("w_score", "l_score", "w_stl"):
        values = [r[name] for r in rows if r[name] is not None]
        for q, got in ((0.25, approx[name].p25), (0.5, approx[name].p50), (0.75, approx[name].p75)):
            assert _ranks_ok(values, got, q, len(values)), (name, q, got)
