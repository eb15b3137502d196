"""Batch lookups, upset picks, CSV round trips and restarts of staged jobs, on small made-up rows."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

from courtside.operators import bracket as bk
from courtside.plans import brackets as pb
from courtside.plans import predictions as pp
from courtside.plans import staged
from courtside.sources.csv_folder import read_csv_table, write_csv
from courtside.sources.tables import Catalog


def test_csv_keeps_quotes_commas_and_outer_spaces(spark):
    rows = [(1, 'St "X" Y, Z', 7, 2003, 2024), (2, " a ", 7, 2003, 2024), (3, "O'Hill & Co", None, 2003, 2024)]
    columns = "team_id bigint, team_name string, league_id bigint, first_d1_season int, last_d1_season int"
    path = f"{tempfile.mkdtemp(prefix='csv-')}/teams.csv"
    write_csv(spark.createDataFrame(rows, columns), path)
    assert sorted(map(tuple, read_csv_table(spark, path, "teams").collect())) == rows


def test_slot_answers_keep_their_requests(spark):
    labelled = spark.createDataFrame(
        [(1, 7, 2020, "R1W1", "W01", "St Ann's", "St Ann's"), (1, 7, 2020, "R1W1", "W16", "A&M 4", "St Ann's"), (1, 7, 2020, "R2W1", "R1W1", "St Ann's", None)],
        "entry_id bigint, league_id bigint, season int, slot string, seed string, team_name string, winner_name string")
    requests = spark.createDataFrame([("a", 1, 7, 2020, "R1_1", "W", None), ("b", 1, 7, 2020, None, "W", "16"), ("c", 1, 7, 2020, "R2_1", "W", None),
                                      ("d", 2, 7, 2020, "R1_1", "W", None)],
                                     "ask string, entry_id bigint, league_id bigint, season int, pattern string, region string, seed_part string")
    found = {(r.ask, r.raw_name, r.label) for r in bk.slot_answers(labelled, requests).collect()}
    assert found == {("a", "St Ann's", "StAnns"), ("b", "A&M 4", "AM4"), ("c", None, None)}


def test_upset_picks_count_games_won_as_picked(spark):
    side = "league_id bigint, season int, slot string, side string, seed string, team_id bigint, round int, winner_id bigint"
    rows = [(7, 2020, "R1W1", "strong", "W01", 1, 1, 4), (7, 2020, "R1W1", "weak", "W16", 4, 1, 4),
            (7, 2020, "R1W2", "strong", "W02", 2, 1, 3), (7, 2020, "R1W2", "weak", "W15", 3, 1, 3),
            (7, 2020, "R2W1", "strong", "R1W1", 4, 2, 3), (7, 2020, "R2W1", "weak", "R1W2", 3, 2, 3)]
    picked = spark.createDataFrame([(9, *r) for r in rows], f"entry_id bigint, {side}")
    seeds = spark.createDataFrame([(2020, "W01", 1, 7), (2020, "W02", 2, 7), (2020, "W15", 3, 7), (2020, "W16", 4, 7)],
                                  "season int, seed string, team_id bigint, league_id bigint")
    games = spark.createDataFrame([(2020, 4, 1), (2020, 2, 3)], "season int, w_team_id bigint, l_team_id bigint")
    found = bk.entry_upset_picks(picked, spark.createDataFrame(rows, side), seeds, games)
    assert sorted(map(tuple, found.collect())) == [(9, 1, 2, 1), (9, 2, 0, 0)]


def test_slot_jobs_read_the_labelled_bracket(spark, sf0001):
    labelled = pb.label_bracket(spark, sf0001).collect()
    keys = lambda r: (r.entry_id, r.league_id, r.season)
    winners = {(*keys(r), r.slot): r.winner_name for r in labelled}
    seeded = {(*keys(r), r.seed): r.team_name for r in labelled}
    plain = lambda name: name and re.sub("[ &]", "", name.replace("'", "", 1))
    answers = pb.batch_slot_lookup(spark, sf0001).collect()
    assert len(answers) == 31 * 4 * len({keys(r) for r in labelled})
    for r in answers:
        found = seeded.get((*keys(r), r.region + r.request)) if r.request[0] != "R" else winners.get((*keys(r), r.request.replace("_", r.region)))
        assert (r.raw_name, r.label) == (found, plain(found))
    first = min(map(keys, labelled))
    for arguments, name in (({}, winners[*first, "R1W2"]), ({"region": "X", "seed": "03"}, seeded[*first, "X03"])):
        assert [tuple(r) for r in pb.slot_lookup(spark, sf0001, *first, **arguments).collect()] == [(name, plain(name))]
    assert pb.slot_lookup(spark, sf0001).first().raw_name == winners[*first, "R1W2"]


def test_matchup_jobs_answer_by_both_names(spark, sf0001):
    picks = pp.pick_winners(spark, sf0001).collect()
    entry = min(r.entry_id for r in picks)
    some = next(r for r in picks if r.entry_id == entry and r.team_name_lower and r.team_name_higher)
    names = {some.team_name_lower, some.team_name_higher}
    want = {r.id for r in picks if r.entry_id == entry and r.team_name_lower in names and r.team_name_higher in names}
    for a, b in (sorted(names), sorted(names, reverse=True)):
        assert {r.id for r in pp.matchup_lookup(spark, sf0001, entry, a, b).collect()} == want
    assert pp.matchup_lookup(spark, sf0001).count() >= 1
    answers = pp.batch_matchup_lookup(spark, sf0001).collect()
    by_names = Counter((r.season, frozenset((r.team_name_lower, r.team_name_higher))) for r in picks if r.team_name_lower != r.team_name_higher)
    asked = {r.request_id for r in answers}
    assert len(asked) == Catalog(spark, sf0001).tourney_games.select("season", "w_team_id", "l_team_id").distinct().count()
    for request, n in Counter(r.request_id for r in answers if r.entry_id is not None).items():
        one = next(r for r in answers if r.request_id == request)
        assert n >= by_names[int(request.split("_")[0]), frozenset((one.team_a, one.team_b))]
