"""Size-checked broadcast, and slots for groups of very uneven size.

A side is broadcast only after its row count has been measured against a
bound; above the bound the join is left to the planner (sort-merge or
adaptive re-planning), so a lookup that grows never blows executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000

#: Parts into which the rows of a large group are dealt, so that it uses many tasks.
#: A power of two: the slot, taken by a bit mask, is then never NULL to Spark, which adds no filter for it,
#: and branches that read the same rows share their shuffle.
SLOTS = 16
SLOT = "_slot"
#: A group that is not among so many of the largest has less than this part of all rows: no more than a task takes anyway.
LARGE_GROUPS = 200


def large_groups(df: DataFrame, group: Column) -> list[str]:
    """The values of ``group`` with the most rows, which alone need slots."""
    sizes = df.groupBy(group.alias("_group")).count().where(F.col("_group").isNotNull())
    return [r[0] for r in sizes.orderBy(F.desc("count"), "_group").limit(LARGE_GROUPS).collect()]


def slot_of(group: str, large: list[str] | None, *member: Column) -> Column:
    """The slot of a row: by ``member`` in a large group, else 0.  Without ``large`` every
    group counts as large."""
    slot = F.xxhash64(*member).bitwiseAND(SLOTS - 1).cast("int")
    return slot if large is None else F.when(F.col(group).isin(large), slot).otherwise(0)


def all_slots(group: str, large: list[str] | None) -> Column:
    """Repeats a row under each slot that ``slot_of`` gives to rows of its group."""
    last = F.lit(SLOTS - 1)
    last = last if large is None else F.when(F.col(group).isin(large), last).otherwise(0)
    return F.explode(F.sequence(F.lit(0), last)).alias(SLOT)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def sorted_for_shuffle(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with each partition sorted, so that rows which are alike are compressed together
    when they are shuffled or written.

    Spark drops a sort that comes before a join or an aggregation, unless a condition that
    depends on the partition lies between them; this one is always true."""
    return df.sortWithinPartitions(*columns).where(F.spark_partition_id() >= 0)
