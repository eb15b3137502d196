"""Names matched by spelling, copied entries and feature importance, against plain versions.

All names and predictions are made up for these tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtside.operators import copies, names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_names_match_the_nearest_of_their_league(spark):
    rng = random.Random(2)
    spelled = ["", "a", "ab", "Ångström  Tech", "angstrom tech", "ANGSTROM TEK", "St. Mary's", "St Marys", None]
    spelled += ["".join(rng.choice("abc é") for _ in range(rng.randint(0, 9))) for _ in range(120)]
    teams = [(n, name, rng.choice([1, 2, None])) for n, name in enumerate(spelled)]
    asked = [(n, league, name) for n, (_, name, league) in enumerate(rng.sample(teams, 60))] + [(99, 1, "far from everything"), (98, 3, "a")]
    team_table = spark.createDataFrame(teams, "team_id bigint, team_name string, league_id bigint")
    found = names.match_names(spark.createDataFrame(asked, "request_id bigint, league_id bigint, written_name string"), team_table)
    want = set()
    for request, league, name in asked:
        near = [(edits(names.plain(name), names.plain(t)), i, t) for i, t, own in teams if own == league and t is not None] if name is not None else []
        least = min((d for d, *_ in near), default=9)
        answers = [(i, t, d) for d, i, t in near if d == least <= 2] or [(None, None, None)]
        want |= {(request, league, name, *answer) for answer in answers}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_pieces_of_names_are_not_broadcast(spark):
    """However small the names are, their pieces are joined by a shuffle."""
    team_table = spark.createDataFrame([(1, "Ash Hill", 1)], "team_id bigint, team_name string, league_id bigint")
    asked = spark.createDataFrame([(1, 1, "Ash Hil")], "request_id bigint, league_id bigint, written_name string")
    plan = names.match_names(asked, team_table)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_copied_entries_are_all_pairs_above_the_limit(spark):
    rng = random.Random(3)
    base = {f"2024_1_{n}": rng.choice([0.5, 0.25, 0.75]) for n in range(40)}
    entrants = {f"e{k}": {i: (p if rng.random() > k / 40 else rng.random()) for i, p in base.items() if rng.random() > k / 60} for k in range(16)}
    entrants |= {"ten": {f"x{n}": 0.5 for n in range(10)}, "seven": {f"x{n}": 0.5 for n in range(7)}, "alone": {"y": 0.5}}
    rows = [(e, i, p) for e, made in entrants.items() for i, p in made.items()]
    table = spark.createDataFrame(rows + rows[:50] + [("alone", "z", None), ("ten", "z", None)], "entrant string, id string, pred double")
    want = {}
    for a, x in entrants.items():
        for b, y in entrants.items():
            common = len(x.items() & y.items())
            if a < b and common / (len(x) + len(y) - common) >= 0.7:
                want[a, b] = (len(x), len(y), common)
    found = copies.copied_entries(table).collect()
    assert {(r.entrant_a, r.entrant_b): (r.n_a, r.n_b, r.n_common) for r in found} == want
    assert ("seven", "ten") in want and len(found) == len(want) > 10
