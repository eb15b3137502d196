"""Distributed positions and running totals in a total order, without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage

_PID, _MID, _N, _OFF = "_pos_pid", "_pos_mid", "_pos_n", "_pos_off"


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add `name`, the row's 1-based position under `order`, which must be a total order.

    The rows are range-partitioned and sorted on `order`, so partition `i` holds the `i`-th slice.
    A row's position is its index inside its partition plus the sizes of all earlier partitions.
    Only the per-partition counts (one row per partition) meet in one task. The sorted slices are
    checkpointed to the shared checkpoint folder first, so the counts and the rows come from the
    same slices even when a partition is recomputed after an executor is lost.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = (
        df.repartitionByRange(int(n), *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    # Partition counts are bounded by the partition number, so this side is broadcast.
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    position = (F.col(_OFF) + local_index + 1).cast("int")
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .select(*[F.col(c) for c in df.columns], position.alias(name))
    )


def running_totals(df: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """Add `<column>_total`, each group's sum of a column up to and including the row, by `order`.

    Rows must differ in group and order. They are range-partitioned; a row's total is the running sum
    inside its partition plus the sums of the group's earlier partitions, of which there is one small
    row for each partition and group.
    """
    ranged = df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), group, order).withColumn(_PID, F.spark_partition_id())
    inside = Window.partitionBy(_PID, group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.select("*", *(F.sum(c).over(inside).alias(f"{c}_total") for c in columns)))
    before = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = local.groupBy(_PID, group).agg(*(F.sum(c).alias(c) for c in columns))
    offsets = sums.select(_PID, group, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in columns))
    return local.join(offsets, [_PID, group]).select(*df.columns, *((F.col(f"{c}_total") + F.col(f"_{c}_before")).alias(f"{c}_total") for c in columns))
