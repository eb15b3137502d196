"""Jobs over a folder of tables: prepared slots, resolved and labelled brackets, and bracket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import bracket as bk
from courtside.operators import odds as od
from courtside.operators import pools as po
from courtside.operators import winners as wn
from courtside.sources.tables import Catalog


def prepare_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot as a strong-side and a weak-side row with its seeded team and round."""
    cat = Catalog(spark, folder)
    return bk.prepare_slots(cat.slots, cat.seeds)


def resolve_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's predicted winners advanced through every bracket it covers."""
    cat = Catalog(spark, folder)
    picks = wn.pick_winners(cat.entries, cat.teams)
    return bk.resolve_bracket(bk.prepare_slots(cat.slots, cat.seeds), picks, cat.seeds)


def label_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved brackets with team names, winner names, region letter and region order."""
    cat = Catalog(spark, folder)
    return bk.label_bracket(resolve_bracket(spark, folder), cat.teams)


def overall_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each bracket's round-1 field by overall seed."""
    return bk.overall_seeds(label_bracket(spark, folder))


def round_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Teams reaching each round of every bracket in bracket order, and the champion."""
    return bk.round_entrants(label_bracket(spark, folder))


def bracket_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table of every bracket with display labels."""
    return bk.bracket_graph(label_bracket(spark, folder))


def champion_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Entries crowning each team champion, per league and season."""
    return bk.champion_picks(label_bracket(spark, folder))


def actual_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Each played tournament's bracket rebuilt from the actual results."""
    cat = Catalog(spark, folder)
    return bk.actual_bracket(cat.slots, cat.seeds, cat.tourney_games)


def bracket_pick_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Slots picked and picked correctly per entry bracket and round, against the actual bracket."""
    return bk.bracket_pick_accuracy(resolve_bracket(spark, folder), actual_bracket(spark, folder))


def slot_lookup(spark: SparkSession, folder: str, entry_id: int | None = None, league_id: int | None = None,
                season: int | None = None, pattern: str = "R1_2", region: str = "W",
                seed: str | None = None) -> DataFrame:
    """Display label of a slot's winner, or of the team at a region and seed, in one bracket.

    Only that bracket is resolved. Without an entry, the first bracket by entry, league and season is
    used.
    """
    cat = Catalog(spark, folder)
    entries = cat.entries if entry_id is None else cat.entries.where(F.col("entry_id") == entry_id)
    picks = bk.bracket_picks(wn.pick_winners(entries, cat.teams), cat.seeds, ["entry_id", "season"])
    if entry_id is None:
        first = picks.select(*bk.ENTRY_KEYS).orderBy(*bk.ENTRY_KEYS).first()
        if first:
            entry_id, league_id, season = first
    here = (F.col("league_id") == league_id) & (F.col("season") == season)
    slots = bk.prepare_slots(cat.slots.where(here), cat.seeds.where(here))
    resolved = bk.resolve(slots, picks.where(here & (F.col("entry_id") == entry_id)), bk.ENTRY_KEYS)
    request = spark.createDataFrame([(entry_id, league_id, season, pattern, region, seed)],
                                    "entry_id bigint, league_id bigint, season int, pattern string, region string, seed_part string")
    return bk.slot_answers(bk.label_bracket(resolved, cat.teams), request).select("raw_name", "label")


def batch_slot_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every label of every region's diagram, for all brackets at once, each with its request."""
    labelled = label_bracket(spark, folder)
    requests = bk.diagram_requests(labelled)
    keys = [*bk.ENTRY_KEYS, "region", "request"]
    found = bk.slot_answers(labelled, requests).groupBy(*keys).agg(F.max("raw_name").alias("raw_name"), F.max("label").alias("label"))
    return requests.select(*keys).join(found, keys, "left")


def entry_upset_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsets that each entry's brackets pick per round, and how many of them happened."""
    cat = Catalog(spark, folder)
    return bk.entry_upset_picks(resolve_bracket(spark, folder), actual_bracket(spark, folder), cat.seeds, cat.tourney_games)


def advancement_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Every seeded team's chance to reach and win each slot, by each entry's probabilities."""
    cat = Catalog(spark, folder)
    return od.advancement_odds(bk.prepare_slots(cat.slots, cat.seeds), wn.pick_winners(cat.entries, cat.teams), cat.seeds)


def best_pool_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """The picks with the highest expected score in a points pool, for every entry's brackets."""
    cat = Catalog(spark, folder)
    return od.best_pool_bracket(advancement_odds(spark, folder), bk.prepare_slots(cat.slots, cat.seeds))


def pool_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry's points, best possible total and rank in its pool after each round."""
    return po.pool_standings(resolve_bracket(spark, folder), actual_bracket(spark, folder))


def seed_line_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often the better seed line wins, per pair of seed lines, over all played tournament games."""
    cat = Catalog(spark, folder)
    return bk.seed_line_win_rates(cat.tourney_games, cat.seeds)


def upset_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of played tournament games won by the worse seed line, per league, season and round."""
    cat = Catalog(spark, folder)
    return bk.upset_rates(bk.actual_bracket(cat.slots, cat.seeds, cat.tourney_games), cat.seeds)
