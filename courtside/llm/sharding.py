"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size. The shards take
turns, each claiming the first slot of its order that is still free, until the table is full. So
shares differ by one slot at most, and a change in the list of shards moves little else.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the number of its shard in `shards`, whose names must differ.

    `slots` must be prime, or a shard's steps would not reach every slot, and should be at least a
    hundred times the number of shards for even shares.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and a slot each")
    if slots < 3 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be an odd prime")
    wanted = [crc32(name.encode()) % slots for name in shards]
    steps = [crc32(name.encode(), 1) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot], wanted[shard] = shard, (slot + step) % slots
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard), with the shards' names."""
    numbers = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(numbers).alias("slot", "number")).select(
        "slot", F.get(names, F.col("number").cast("int")).alias("shard"))


def assign_shards(rows: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), spread: Sequence[str] = ("text",),
                  slots: int = TABLE_SLOTS) -> DataFrame:
    """Rows of the `keys`, with the `slot` and `shard` where each belongs.

    The slot is the keys' hash modulo the table's size, so equal keys meet on one shard. Rows whose
    keys are all null are no group: they are spread by the hash of the `spread` columns. The lookup
    table has `slots` rows whatever the input, and is broadcast. Every input row gives one row.
    """
    keyed = F.coalesce(*(rows[k] for k in keys)) if len(keys) == 1 else F.coalesce(*(rows[k].cast("string") for k in keys))
    value = F.when(keyed.isNull(), F.xxhash64(*(rows[c] for c in spread))).otherwise(F.xxhash64(*(rows[k] for k in keys)))
    placed = rows.select(*(rows[k] for k in keys), F.pmod(value, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot").select(*keys, "slot", "shard")
