"""Finding teams by names that another source spells differently."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def plain(name: str) -> str:
    """A name without accents, in lower case, with single spaces inside and none around it."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def plain_name(name: str) -> Column:
    """`plain` of a column; NULL stays NULL."""

    @F.arrow_udf("string")
    def compute(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else plain(n) for n in names.to_pylist()], pa.string())

    return compute(name)


def _pieces(names: DataFrame, name: str, count: int, slack: int) -> DataFrame:
    """Each name with its `piece`s: length of the whole, number and text, one row for each.

    A name of n characters is cut in `count` pieces. With `slack`, every piece is also read as if the
    name were up to so many characters longer or shorter, and up to so many places aside.
    """
    near = F.sequence(F.lit(-slack), F.lit(slack))
    start, end = (F.floor(F.col("_length") * n / count) for n in (F.col("_number"), F.col("_number") + 1))
    text = F.substring(name, (start + F.col("_shift") + 1).cast("int"), (end - start).cast("int"))
    return (names.where(F.col(name).isNotNull()).withColumn("_length", F.explode(F.transform(near, lambda more: F.length(name) + more)))
            .withColumn("_number", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).withColumn("_shift", F.explode(near))
            .where(start + F.col("_shift") >= 0).withColumn("piece", F.struct("_length", "_number", text.alias("text"))).drop("_length", "_number", "_shift"))


def match_names(requests: DataFrame, teams: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The teams of each request's league whose names are nearest to the written one.

    `requests` hold request_id, league_id and written_name. Distance counts inserted, deleted and
    replaced characters between plain names; ties all stay, and a request without a team within
    `max_distance` keeps a row of NULLs. A NULL league is a league of its own.

    Of a name cut in `max_distance` + 1 pieces, at least one survives that many changes, and is moved by
    as many places at most. So only teams that hold a piece at such a place are compared.
    """
    asked = requests.select("request_id", "league_id", plain_name("written_name").alias("asked"))
    known = teams.select(F.col("league_id").alias("_league"), "team_id", "team_name", plain_name("team_name").alias("known"))
    wanted, held = _pieces(asked, "asked", max_distance + 1, 0), _pieces(known, "known", max_distance + 1, max_distance)
    # The pieces take many times the room of the names, so they are shuffled and never gathered for a broadcast.
    near = wanted.join(held.hint("merge"), F.col("league_id").eqNullSafe(F.col("_league")) & (wanted["piece"] == held["piece"]))
    distance = F.levenshtein("asked", "known")
    found = near.select("request_id", "team_id", "team_name", distance.alias("distance")).where(F.col("distance") <= max_distance).distinct()
    least = found.groupBy("request_id").agg(F.min("distance").alias("distance"))
    return (requests.select("request_id", "league_id", "written_name").join(found.join(least, ["request_id", "distance"]), "request_id", "left")
            .select("request_id", "league_id", "written_name", "team_id", "team_name", "distance"))
