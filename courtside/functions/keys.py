"""Key and label expressions: pair ids, seed numbers, slot rounds and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A part of an id or a cleaned seed label counts as an integer only when it is all digits with an
# optional sign; anything else reads as NULL instead of failing the job.
_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space around a string."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_int(text, kind: str = "int") -> Column:
    """Read text as an integer of `kind`; NULL when it is not one or does not fit."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast(kind))


def pair_key(season, lower, higher) -> Column:
    """`<season>_<lower>_<higher>` in plain decimal; NULL when any part is NULL."""
    return F.concat(_col(season).cast("string"), F.lit("_"), _col(lower).cast("string"), F.lit("_"),
                    _col(higher).cast("string"))


def game_key(season, day, winner) -> Column:
    """`<season>_<day_num>_<w_team_id>`, the feed's label for one game."""
    return pair_key(season, day, winner)


def split_pair_key(id_col) -> dict[str, Column]:
    """Season, lower and higher id from the first three `_`-separated parts of a pair id."""
    parts = F.split(_col(id_col), "_")

    def part(i: int) -> Column:
        return strip_ws(F.try_element_at(parts, F.lit(i)))

    return {
        "season": parse_int(part(1), "int"),
        "lower_id": parse_int(part(2), "bigint"),
        "higher_id": parse_int(part(3), "bigint"),
    }


def seed_number(seed) -> Column:
    """The seed line: every character but digits, '.' and '-' removed, read as an integer."""
    kept = F.regexp_replace(_col(seed), r"[^0-9.\-]", "")
    return parse_int(kept, "int")


def slot_round(slot) -> Column:
    """The digit after a leading 'R', else 0 for a play-in slot."""
    slot = _col(slot)
    digit = F.substring(slot, 2, 1)
    return F.when(slot.startswith("R"), F.when(digit.rlike("^[0-9]$"), digit.cast("int"))).otherwise(F.lit(0))


def display_label(name) -> Column:
    """A name as a bracket label: the first apostrophe and every space and '&' removed."""
    first_quote_removed = F.regexp_replace(_col(name), r"^([^']*)'", "$1")
    return F.regexp_replace(first_quote_removed, r"[ &]", "")
