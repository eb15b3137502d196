"""Elimination brackets: many brackets resolved together, labelled, ordered and drawn as edges.

A bracket is identified by `keys` (an entry, league and season for predicted brackets; a league
and season for the actual one). All brackets are played in one job, each in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.keys import display_label, slot_round
from courtside.operators.features import seed_numbers

ENTRY_KEYS = ["entry_id", "league_id", "season"]
ACTUAL_KEYS = ["league_id", "season"]

# Display order of the regions, as region letter and region number.
REGION_ORDER = [("Y", 1), ("Z", 2), ("W", 3), ("X", 4)]

SIDES = [("strong", "strong_seed"), ("weak", "weak_seed")]


def prepare_slots(slots: DataFrame, seeds: DataFrame) -> DataFrame:
    """Two rows per slot, strong side and weak side, with the seeded team and the round.

    `team_id` is the team holding the side's seed label in the same league and season, NULL when
    the label names a slot or no seed.
    """
    sides = slots.select("league_id", "season", "slot", F.inline(F.array(
        *[F.struct(F.lit(side).alias("side"), F.col(col).alias("seed")) for side, col in SIDES])))
    holders = seeds.select("league_id", "season", "seed", "team_id")
    return (sides.join(holders, ["league_id", "season", "seed"], "left")
            .select("league_id", "season", "slot", "side", "seed", "team_id", slot_round("slot").alias("round")))


def _slot_rows(prepared: DataFrame) -> DataFrame:
    """One row per slot with both seeds and their seeded teams."""
    def side(name: str, col: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col(col)))

    return prepared.groupBy("league_id", "season", "slot").agg(
        F.max("round").alias("round"),
        side("strong", "seed").alias("strong_seed"), side("weak", "seed").alias("weak_seed"),
        side("strong", "team_id").alias("strong_team"), side("weak", "team_id").alias("weak_team"),
    )


def bracket_slots(prepared: DataFrame) -> DataFrame:
    """One row per league and season with `slots`, its at most 67 slots in round order."""
    return _slot_rows(prepared).groupBy("league_id", "season").agg(F.sort_array(F.collect_list(F.struct(
        "round", "slot", "strong_seed", "weak_seed", "strong_team", "weak_team"))).alias("slots"))


def bracket_picks(picks: DataFrame, seeds: DataFrame, pick_keys: list[str], value: str = "winner_id") -> DataFrame:
    """Picks of pairs of two different teams seeded in the same league and season, with that league and `value`.

    These are the only picks a bracket can use, at most one per pair of seeded teams, so the
    table is bounded by the bracket fields however many other pairs the picks hold.
    """
    seeded = seeds.select("league_id", "season", "team_id").distinct()
    lower = seeded.select("league_id", "season", F.col("team_id").alias("lower_id"))
    higher = seeded.select("league_id", "season", F.col("team_id").alias("higher_id"))
    return (picks.select(*pick_keys, "lower_id", "higher_id", value).where("lower_id <> higher_id")
            .join(lower, ["season", "lower_id"]).join(higher, ["league_id", "season", "higher_id"])
            .select(*pick_keys, "league_id", "lower_id", "higher_id", value))


def resolve(prepared: DataFrame, picks: DataFrame, keys: list[str]) -> DataFrame:
    """Play every bracket from the first round to the last; returns the side rows with teams and winners.

    `picks` hold one winner per pair of seeded teams and bracket (`keys`, which include `league_id`
    and `season`). A bracket has 67 slots and at most one pick per pair of its 68 teams, so both are
    gathered in its row once, and a fold over the slots in round order carries the winners so far. A
    slot's winner is the pick for its two teams, whichever is named first; with a team missing, no
    winner for the pair, or different ones in the two orders, the slot and every slot it feeds stay
    undecided.
    """
    slots = bracket_slots(prepared)
    pair = F.struct(F.least("lower_id", "higher_id").alias("lower_id"), F.greatest("lower_id", "higher_id").alias("higher_id"))
    decided = F.when(F.col("winner_id").isNotNull(), F.struct(pair.alias("pair"), "winner_id"))
    listed = picks.groupBy(*keys).agg(F.sort_array(F.collect_set(decided)).alias("listed"))

    def agreed(pick: Column, place: Column) -> Column:
        """Whether the sorted picks beside this one are of other pairs."""
        beside = [F.get("listed", place + step)["pair"] for step in (-1, 1)]
        return ~(pick["pair"].eqNullSafe(beside[0]) | pick["pair"].eqNullSafe(beside[1]))

    chosen = listed.select(*keys, F.map_from_entries(F.filter("listed", agreed)).alias("picks"))

    def team(winners: Column, slot: Column, side: str) -> Column:
        return F.coalesce(slot[f"{side}_team"], F.try_element_at(winners, slot[f"{side}_seed"]))

    def play(winners: Column, slot: Column) -> Column:
        teams = team(winners, slot, "strong"), team(winners, slot, "weak")
        met = F.struct(F.least(*teams).alias("lower_id"), F.greatest(*teams).alias("higher_id"))
        winner = F.when(teams[0] != teams[1], F.try_element_at("picks", met))
        return F.map_concat(winners, F.create_map(slot["slot"], winner))

    nobody = F.expr("cast(map() as map<string, bigint>)")
    played = chosen.join(slots, ["league_id", "season"]).select(*keys, "slots", F.aggregate("slots", nobody, play).alias("winners"))
    sides = F.flatten(F.transform("slots", lambda s: F.array(*(F.struct(
        s["slot"].alias("slot"), F.lit(side).alias("side"), s[f"{side}_seed"].alias("seed"), team(F.col("winners"), s, side).alias("team_id"),
        s["round"].alias("round"), F.try_element_at("winners", s["slot"]).alias("winner_id")) for side, _ in SIDES))))
    return played.select(*keys, F.inline(sides))


def resolve_bracket(prepared: DataFrame, picks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each entry's picks advanced through every league-season bracket it covers.

    A bracket is an entry, league and season with a pick for a pair of two teams seeded there.
    """
    return resolve(prepared, bracket_picks(picks, seeds, ["entry_id", "season"]), ENTRY_KEYS)


def actual_picks(tourney_games: DataFrame) -> DataFrame:
    """The played results as picks: the winner of each pair met in a season's tournament.

    If a season held more than one game for a pair and the winners differ, the pair has no winner.
    """
    lo = F.least("w_team_id", "l_team_id")
    hi = F.greatest("w_team_id", "l_team_id")
    return (tourney_games.groupBy("season", lo.alias("lower_id"), hi.alias("higher_id"))
            .agg(F.min("w_team_id").alias("_a"), F.max("w_team_id").alias("_b"))
            .select("season", "lower_id", "higher_id",
                    F.when(F.col("_a") == F.col("_b"), F.col("_a")).alias("winner_id")))


def actual_bracket(slots: DataFrame, seeds: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Each played tournament's bracket rebuilt from the actual results, slot by slot."""
    played_teams = tourney_games.select("season", F.inline(F.array(
        F.struct(F.col("w_team_id").alias("team_id")), F.struct(F.col("l_team_id").alias("team_id")))))
    brackets = (seeds.select("league_id", "season", "team_id")
                .join(played_teams.distinct(), ["season", "team_id"], "left_semi")
                .select(*ACTUAL_KEYS).distinct())
    picks = bracket_picks(actual_picks(tourney_games), seeds, ["season"]).join(brackets, ACTUAL_KEYS, "left_semi")
    return resolve(prepare_slots(slots, seeds), picks, ACTUAL_KEYS)


def region_order(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REGION_ORDER, "region string, region_num int")


def label_bracket(resolved: DataFrame, teams: DataFrame) -> DataFrame:
    """Team and winner names, the region letter (rounds 1-4) and the region's display number."""
    keys = [c for c in resolved.columns if c in ENTRY_KEYS]
    names = teams.select("team_id", "team_name")
    winners = names.select(F.col("team_id").alias("winner_id"), F.col("team_name").alias("winner_name"))
    region = F.when(F.col("round").between(1, 4), F.substring("slot", 3, 1))
    # Four rows, broadcast.
    order = F.broadcast(region_order(resolved.sparkSession))
    return (resolved.join(names, "team_id", "left").join(winners, "winner_id", "left")
            .withColumn("region", region)
            .join(order, "region", "left")
            .select(*keys, "slot", "side", "seed", "team_id", "round", "winner_id", "team_name", "winner_name",
                    "region", "region_num"))


def overall_seeds(labelled: DataFrame) -> DataFrame:
    """The round-1 field of each bracket ordered 1-64 by overall seed, snaking across regions."""
    keys = [c for c in labelled.columns if c in ENTRY_KEYS]
    s = F.substring("seed", 2, 2).try_cast("int")
    r = F.col("region_num")
    overall = F.when(s % 2 == 1, 4 * s - (4 - r)).otherwise(4 * s - (r - 1))
    return (labelled.where(F.col("round") == 1)
            .select(*keys, overall.cast("int").alias("overall_seed"), "seed", "region", "team_id", "team_name"))


def round_entrants(labelled: DataFrame, first_round: int = 2, last_round: int = 6) -> DataFrame:
    """Teams on the sides of each round's slots in bracket order, and the champion as the next round.

    Positions number the rows of one bracket and round by slot name, strong side first; each
    window partition is one round of one bracket, at most 64 rows.
    """
    keys = [c for c in labelled.columns if c in ENTRY_KEYS]
    side_order = F.when(F.col("side") == "strong", 0).otherwise(1)
    rows = labelled.where(F.col("round").between(first_round, last_round))
    w = Window.partitionBy(*keys, "round").orderBy(F.col("slot"), side_order)
    entrants = rows.select(*keys, "round", F.row_number().over(w).alias("position"), "team_id", "team_name")
    final = (labelled.where(F.col("round") == last_round)
             .groupBy(*keys).agg(F.max("winner_id").alias("team_id"), F.max("winner_name").alias("team_name"))
             .select(*keys, F.lit(last_round + 1).alias("round"), F.lit(1).alias("position"), "team_id", "team_name"))
    return entrants.unionByName(final).select(*keys, F.col("round").cast("int"), F.col("position").cast("int"),
                                              "team_id", "team_name")


def slot_answers(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with the name it asks for (`raw_name`) and its display label.

    `requests` hold a bracket's keys, `region`, and either `seed_part` or a slot `pattern`, besides
    whatever identifies them. With a seed the answer is the team at `region + seed_part`, else the
    winner of the slot that the pattern names once its first '_' is replaced by the region. Each
    name found gives one row, an undecided slot a NULL name, and a request without a match no row.
    """
    node = F.when(F.col("seed_part").isNotNull(), F.concat("region", "seed_part")).otherwise(
        F.regexp_replace("pattern", F.lit("^([^_]*)_"), F.concat(F.lit("$1"), "region")))
    rows = labelled.select(*ENTRY_KEYS, F.inline(F.array(
        F.struct(F.lit(True).alias("_seed"), F.col("seed").alias("_node"), F.col("team_name").alias("raw_name")),
        F.struct(F.lit(False).alias("_seed"), F.col("slot").alias("_node"), F.col("winner_name").alias("raw_name"))))).distinct()
    asked = requests.withColumn("_seed", F.col("seed_part").isNotNull()).withColumn("_node", node)
    return asked.join(rows, [*ENTRY_KEYS, "_seed", "_node"]).select(*requests.columns, "raw_name", display_label("raw_name").alias("label"))


def diagram_requests(labelled: DataFrame) -> DataFrame:
    """For each bracket and region, a request for every label of the region's diagram: 16 seeds and 15 slots."""
    slots = [f"R{r}_{n}" for r in range(1, 5) for n in range(1, 2 ** (4 - r) + 1)]
    seeds = [f"{n:02d}" for n in range(1, 17)]
    kinds = F.array(*(F.struct(F.lit(x).alias("request"), F.lit(x if x in seeds else None).cast("string").alias("seed_part"),
                               F.lit(x if x in slots else None).cast("string").alias("pattern")) for x in seeds + slots))
    regions = F.array(*(F.lit(r) for r, _ in sorted(REGION_ORDER)))
    return labelled.select(*ENTRY_KEYS).distinct().select(*ENTRY_KEYS, F.explode(regions).alias("region")).select("*", F.inline(kinds))


def entry_upset_picks(entry_resolved: DataFrame, actual_resolved: DataFrame, seeds: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Per entry and round, the upsets its brackets pick, and how many of those games were won so.

    Only brackets of played tournaments count. A pick is an upset when the slot's winner has a higher
    seed line than the team on the other side; a team's line is its lowest seed number of the season.
    """
    lines = seed_numbers(seeds).groupBy("season", "team_id").agg(F.min("seed_num").alias("line"))
    played = actual_resolved.select("league_id", "season").distinct()
    games = (entry_resolved.join(played, ["league_id", "season"], "left_semi").groupBy(*ENTRY_KEYS, "slot", "round")
             .agg(F.max("winner_id").alias("winner_id"), F.max(F.when(F.col("team_id") != F.col("winner_id"), F.col("team_id"))).alias("other_id")))
    won = tourney_games.select("season", F.col("w_team_id").alias("winner_id"), F.col("l_team_id").alias("other_id"), F.lit(1).alias("met")).distinct()
    lined = (games.join(lines.toDF("season", "winner_id", "winner_line"), ["season", "winner_id"], "left")
             .join(lines.toDF("season", "other_id", "other_line"), ["season", "other_id"], "left")
             .join(won, ["season", "winner_id", "other_id"], "left"))
    upset = F.col("winner_line") > F.col("other_line")
    return lined.groupBy("entry_id", "round").agg(F.count_if(upset).alias("n_upsets"), F.count_if(upset & F.col("met").isNotNull()).alias("n_happened"))


def bracket_graph(labelled: DataFrame) -> DataFrame:
    """One edge per bracket row: the side's seed or feeding slot points to the slot it plays in."""
    keys = [c for c in labelled.columns if c in ENTRY_KEYS]
    return labelled.select(*keys, F.col("seed").alias("from_node"), F.col("slot").alias("to_node"),
                           display_label("team_name").alias("from_label"),
                           display_label("winner_name").alias("to_label"), "region")


def bracket_pick_accuracy(entry_resolved: DataFrame, actual_resolved: DataFrame) -> DataFrame:
    """Per entry bracket and round: slots, slots picked and slots picked as they were actually won."""
    entry_slots = entry_resolved.where(F.col("side") == "strong").select(*ENTRY_KEYS, "slot", "round", "winner_id")
    actual_slots = actual_resolved.where(F.col("side") == "strong").select(
        "league_id", "season", "slot", F.col("winner_id").alias("actual_id"))
    played = actual_resolved.select("league_id", "season").distinct()
    return (entry_slots.join(played, ["league_id", "season"], "left_semi")
            .join(actual_slots, ["league_id", "season", "slot"], "left")
            .groupBy(*ENTRY_KEYS, "round").agg(
                F.count(F.lit(1)).alias("n_slots"),
                F.count("winner_id").alias("n_picked"),
                F.count_if(F.col("winner_id") == F.col("actual_id")).alias("n_correct"))
            .select(*ENTRY_KEYS, F.col("round").cast("int"), "n_slots", "n_picked", "n_correct"))


def champion_picks(labelled: DataFrame, final_slot: str = "R6CH") -> DataFrame:
    """Entries crowning each team per league and season; brackets with no champion form a NULL row."""
    champs = (labelled.where((F.col("slot") == final_slot) & (F.col("side") == "strong"))
              .select("entry_id", "league_id", "season", F.col("winner_id").alias("champion_id"),
                      F.col("winner_name").alias("champion_name")))
    return (champs.groupBy("league_id", "season", "champion_id")
            .agg(F.max("champion_name").alias("champion_name"), F.count(F.lit(1)).alias("n_entries")))


def _resolve_sql(picks_sql: str, brackets_sql: str, keys: list[str], pick_keys: list[str], rounds=range(7)) -> str:
    """Reference SQL for bracket resolution, one pair of CTEs per round."""
    k = ", ".join(f"s.{c}" for c in keys)

    def on(a: str, b: str, extra: list[str]) -> str:
        return " AND ".join([f"{a}.{c} = {b}.{c}" for c in keys] + extra)

    ctes = [
        f"bp AS ({picks_sql})",
        f"br AS ({brackets_sql})",
        "prep AS (SELECT sl.league_id, sl.season, sl.slot, "
        "CASE WHEN sl.slot LIKE 'R%' THEN TRY_CAST(substr(sl.slot, 2, 1) AS INTEGER) ELSE 0 END AS round, "
        "sl.strong_seed, sl.weak_seed, a.team_id AS strong_team, b.team_id AS weak_team FROM slots sl "
        "LEFT JOIN seeds a ON a.league_id = sl.league_id AND a.season = sl.season AND a.seed = sl.strong_seed "
        "LEFT JOIN seeds b ON b.league_id = sl.league_id AND b.season = sl.season AND b.seed = sl.weak_seed)",
        f"s0 AS (SELECT {', '.join('br.' + c for c in keys)}, prep.slot, prep.round, prep.strong_seed, prep.weak_seed, "
        "prep.strong_team, prep.weak_team, CAST(NULL AS BIGINT) AS winner_id FROM br JOIN prep "
        "ON prep.league_id = br.league_id AND prep.season = br.season)",
    ]
    for r in rounds:
        pk = " AND ".join(f"bp.{c} = s.{c}" for c in pick_keys)
        ctes.append(
            f"w{r} AS (SELECT {k}, s.slot, bp.winner_id FROM s{r} s JOIN bp ON {pk} "
            f"AND bp.lower_id = least(s.strong_team, s.weak_team) AND bp.higher_id = greatest(s.strong_team, s.weak_team) "
            f"WHERE s.round = {r} AND s.strong_team <> s.weak_team AND bp.winner_id IS NOT NULL)")
        ctes.append(
            f"s{r + 1} AS (SELECT {k}, s.slot, s.round, s.strong_seed, s.weak_seed, "
            f"coalesce(s.strong_team, ws.winner_id) AS strong_team, coalesce(s.weak_team, wk.winner_id) AS weak_team, "
            f"coalesce(s.winner_id, ww.winner_id) AS winner_id FROM s{r} s "
            f"LEFT JOIN w{r} ww ON {on('ww', 's', ['ww.slot = s.slot'])} "
            f"LEFT JOIN w{r} ws ON {on('ws', 's', ['ws.slot = s.strong_seed'])} "
            f"LEFT JOIN w{r} wk ON {on('wk', 's', ['wk.slot = s.weak_seed'])})")
    last = f"s{max(rounds) + 1}"
    cols = ", ".join(keys)
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT {cols}, slot, 'strong' AS side, strong_seed AS seed, strong_team AS team_id, round, winner_id FROM {last}"
            f"\nUNION ALL SELECT {cols}, slot, 'weak' AS side, weak_seed AS seed, weak_team AS team_id, round, winner_id FROM {last}")


def resolve_bracket_sql(pick_winners_sql: str) -> str:
    seeded = "(SELECT DISTINCT league_id, season, team_id FROM seeds)"
    picks = ("SELECT p.entry_id, p.season, sl.league_id, least(p.lower_id, p.higher_id) AS lower_id, greatest(p.lower_id, p.higher_id) AS higher_id, "
             f"CASE WHEN min(p.winner_id) = max(p.winner_id) THEN min(p.winner_id) END AS winner_id FROM ({pick_winners_sql}) p "
             f"JOIN {seeded} sl ON sl.season = p.season AND sl.team_id = p.lower_id "
             f"JOIN {seeded} sh ON sh.league_id = sl.league_id AND sh.season = p.season AND sh.team_id = p.higher_id "
             "WHERE p.lower_id <> p.higher_id GROUP BY 1, 2, 3, 4, 5")
    brackets = "SELECT DISTINCT entry_id, league_id, season FROM bp"
    return _resolve_sql(picks, brackets, ENTRY_KEYS, ["entry_id", "season"])


ACTUAL_BRACKET_SQL = _resolve_sql(
    "SELECT season, least(w_team_id, l_team_id) AS lower_id, greatest(w_team_id, l_team_id) AS higher_id, "
    "CASE WHEN min(w_team_id) = max(w_team_id) THEN min(w_team_id) END AS winner_id FROM tourney_games GROUP BY 1, 2, 3",
    "SELECT DISTINCT league_id, season FROM seeds s WHERE EXISTS (SELECT 1 FROM tourney_games g WHERE g.season = s.season "
    "AND (g.w_team_id = s.team_id OR g.l_team_id = s.team_id))",
    ACTUAL_KEYS, ["season"])

PREPARE_SLOTS_SQL = """
SELECT sl.league_id, sl.season, sl.slot, x.side, x.seed, sd.team_id,
       CASE WHEN sl.slot LIKE 'R%' THEN TRY_CAST(substr(sl.slot, 2, 1) AS INTEGER) ELSE 0 END AS round
FROM slots sl, (SELECT 'strong' AS side UNION ALL SELECT 'weak') s0,
     LATERAL (SELECT s0.side AS side, CASE WHEN s0.side = 'strong' THEN sl.strong_seed ELSE sl.weak_seed END AS seed) x
LEFT JOIN seeds sd ON sd.league_id = sl.league_id AND sd.season = sl.season AND sd.seed = x.seed
"""


def label_bracket_sql(resolved_sql: str, keys: list[str]) -> str:
    cols = ", ".join(f"r.{c}" for c in keys)
    return (f"SELECT {cols}, r.slot, r.side, r.seed, r.team_id, r.round, r.winner_id, t.team_name, w.team_name AS winner_name, "
            "CASE WHEN r.round BETWEEN 1 AND 4 THEN substr(r.slot, 3, 1) END AS region, "
            "CAST(CASE CASE WHEN r.round BETWEEN 1 AND 4 THEN substr(r.slot, 3, 1) END "
            "WHEN 'Y' THEN 1 WHEN 'Z' THEN 2 WHEN 'W' THEN 3 WHEN 'X' THEN 4 END AS INTEGER) AS region_num "
            f"FROM ({resolved_sql}) r LEFT JOIN teams t ON t.team_id = r.team_id LEFT JOIN teams w ON w.team_id = r.winner_id")


def overall_seeds_sql(labelled_sql: str) -> str:
    s = "TRY_CAST(substr(seed, 2, 2) AS INTEGER)"
    return (f"SELECT entry_id, league_id, season, CAST(CASE WHEN {s} % 2 = 1 THEN 4 * {s} - (4 - region_num) "
            f"ELSE 4 * {s} - (region_num - 1) END AS INTEGER) AS overall_seed, seed, region, team_id, team_name "
            f"FROM ({labelled_sql}) WHERE round = 1")


def round_entrants_sql(labelled_sql: str) -> str:
    return (f"WITH l AS ({labelled_sql}) "
            "SELECT entry_id, league_id, season, CAST(round AS INTEGER) AS round, CAST(row_number() OVER (PARTITION BY entry_id, "
            "league_id, season, round ORDER BY slot, CASE WHEN side = 'strong' THEN 0 ELSE 1 END) AS INTEGER) AS position, "
            "team_id, team_name FROM l WHERE round BETWEEN 2 AND 6 "
            "UNION ALL SELECT entry_id, league_id, season, 7, 1, max(winner_id), max(winner_name) FROM l WHERE round = 6 "
            "GROUP BY entry_id, league_id, season")


def bracket_graph_sql(labelled_sql: str) -> str:
    lab = "regexp_replace(regexp_replace({c}, '^([^'']*)''', '\\1'), '[ &]', '', 'g')"
    return (f"SELECT entry_id, league_id, season, seed AS from_node, slot AS to_node, {lab.format(c='team_name')} AS from_label, "
            f"{lab.format(c='winner_name')} AS to_label, region FROM ({labelled_sql})")


def champion_picks_sql(labelled_sql: str) -> str:
    return (f"SELECT league_id, season, winner_id AS champion_id, max(winner_name) AS champion_name, count(*) AS n_entries "
            f"FROM ({labelled_sql}) WHERE slot = 'R6CH' AND side = 'strong' GROUP BY league_id, season, winner_id")


def bracket_pick_accuracy_sql(entry_sql: str, actual_sql: str) -> str:
    return (f"WITH e AS ({entry_sql}), a AS ({actual_sql}) "
            "SELECT e.entry_id, e.league_id, e.season, CAST(e.round AS INTEGER) AS round, count(*) AS n_slots, "
            "count(e.winner_id) AS n_picked, count(*) FILTER (WHERE e.winner_id = a.winner_id) AS n_correct "
            "FROM e LEFT JOIN a ON a.league_id = e.league_id AND a.season = e.season AND a.slot = e.slot AND a.side = 'strong' "
            "WHERE e.side = 'strong' AND EXISTS (SELECT 1 FROM a a2 WHERE a2.league_id = e.league_id AND a2.season = e.season) "
            "GROUP BY 1, 2, 3, 4")


def seed_line_win_rates(tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """How often the better seed line wins, per pair of seed lines, over all played tournament games.

    A team's line in a season is its best (lowest) seed number. Games between two teams of the
    same line, or with a team without a seed, are left out. One row per `(better_line, worse_line)`
    with the games played and the share won by the better line.
    """
    lines = (seed_numbers(seeds).where(F.col("seed_num").isNotNull())
             .groupBy("season", "team_id").agg(F.min("seed_num").alias("line")))
    w = lines.select("season", F.col("team_id").alias("w_team_id"), F.col("line").alias("w_line"))
    lo = lines.select("season", F.col("team_id").alias("l_team_id"), F.col("line").alias("l_line"))
    games = (tourney_games.select("season", "w_team_id", "l_team_id")
             .join(w, ["season", "w_team_id"]).join(lo, ["season", "l_team_id"])
             .where(F.col("w_line") != F.col("l_line")))
    better = F.least("w_line", "l_line")
    return (games.groupBy(better.alias("better_line"), F.greatest("w_line", "l_line").alias("worse_line"))
            .agg(F.count(F.lit(1)).alias("n_games"),
                 F.count_if(F.col("w_line") < F.col("l_line")).alias("n_better_won"))
            .select(F.col("better_line").cast("int"), F.col("worse_line").cast("int"), "n_games", "n_better_won",
                    (F.col("n_better_won") / F.col("n_games")).alias("better_win_share")))


SEED_LINE_WIN_RATES_SQL = """
WITH sn AS (SELECT season, team_id,
                   min(CASE WHEN regexp_matches(regexp_replace(seed, '[^0-9.\\-]', '', 'g'), '^[+-]?[0-9]+$')
                            THEN TRY_CAST(regexp_replace(seed, '[^0-9.\\-]', '', 'g') AS INTEGER) END) AS line
            FROM seeds GROUP BY season, team_id),
g AS (SELECT w.line AS w_line, l.line AS l_line FROM tourney_games t
      JOIN sn w ON w.season = t.season AND w.team_id = t.w_team_id
      JOIN sn l ON l.season = t.season AND l.team_id = t.l_team_id
      WHERE w.line IS NOT NULL AND l.line IS NOT NULL AND w.line <> l.line)
SELECT CAST(least(w_line, l_line) AS INTEGER) AS better_line, CAST(greatest(w_line, l_line) AS INTEGER) AS worse_line,
       count(*) AS n_games, count(*) FILTER (WHERE w_line < l_line) AS n_better_won,
       (count(*) FILTER (WHERE w_line < l_line)) / count(*) AS better_win_share
FROM g GROUP BY 1, 2
"""


def upset_rates(actual_resolved: DataFrame, seeds: DataFrame) -> DataFrame:
    """Share of decided games won by the worse seed line, per league, season and round.

    Uses the actual bracket; a team's line is its lowest seed number in the season. Games between
    teams of the same line, or with a side whose line is unknown, are left out.
    """
    def side(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("team_id")))

    games = actual_resolved.groupBy("league_id", "season", "slot", "round").agg(
        side("strong").alias("a"), side("weak").alias("b"), F.max("winner_id").alias("winner_id"))
    lines = (seed_numbers(seeds).where(F.col("seed_num").isNotNull())
             .groupBy("season", "team_id").agg(F.min("seed_num").alias("line")))
    la = lines.select("season", F.col("team_id").alias("a"), F.col("line").alias("a_line"))
    lb = lines.select("season", F.col("team_id").alias("b"), F.col("line").alias("b_line"))
    decided = (games.where(F.col("winner_id").isNotNull())
               .join(la, ["season", "a"]).join(lb, ["season", "b"])
               .where(F.col("a_line") != F.col("b_line")))
    winner_line = F.when(F.col("winner_id") == F.col("a"), F.col("a_line")).otherwise(F.col("b_line"))
    upset = winner_line > F.least("a_line", "b_line")
    return (decided.groupBy("league_id", "season", "round")
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(upset).alias("n_upsets"))
            .select("league_id", "season", F.col("round").cast("int"), "n_games", "n_upsets",
                    (F.col("n_upsets") / F.col("n_games")).alias("upset_share")))


def upset_rates_sql(actual_sql: str) -> str:
    """Reference SQL for the upset share per league, season and round of the actual bracket."""
    return f"""
WITH a AS ({actual_sql}),
sn AS (SELECT season, team_id,
              min(CASE WHEN regexp_matches(regexp_replace(seed, '[^0-9.\\-]', '', 'g'), '^[+-]?[0-9]+$')
                       THEN TRY_CAST(regexp_replace(seed, '[^0-9.\\-]', '', 'g') AS INTEGER) END) AS line
       FROM seeds GROUP BY season, team_id),
g AS (SELECT league_id, season, slot, round, max(CASE WHEN side = 'strong' THEN team_id END) AS ta,
             max(CASE WHEN side = 'weak' THEN team_id END) AS tb, max(winner_id) AS winner_id
      FROM a GROUP BY 1, 2, 3, 4),
d AS (SELECT g.*, x.line AS a_line, y.line AS b_line FROM g
      JOIN sn x ON x.season = g.season AND x.team_id = g.ta
      JOIN sn y ON y.season = g.season AND y.team_id = g.tb
      WHERE g.winner_id IS NOT NULL AND x.line IS NOT NULL AND y.line IS NOT NULL AND x.line <> y.line)
SELECT league_id, season, CAST(round AS INTEGER) AS round, count(*) AS n_games,
       count(*) FILTER (WHERE CASE WHEN winner_id = ta THEN a_line ELSE b_line END > least(a_line, b_line)) AS n_upsets,
       (count(*) FILTER (WHERE CASE WHEN winner_id = ta THEN a_line ELSE b_line END > least(a_line, b_line))) / count(*)
           AS upset_share
FROM d GROUP BY 1, 2, 3
"""
