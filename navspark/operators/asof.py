"""As-of, running-total and carry-forward operators.

The plain SQL formulation of these is an inequality join followed by a
``max``, which Spark can only run as an equi-join on the entity with a
residual filter: quadratic in the dates of each entity.  Here each is one
or two windows over the entity's dated rows (linear after the sort), or an
expansion of validity ranges whose size equals the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.operators.sizing import SLOT, all_slots, slot_of


def carry_last(
    df: DataFrame, by: list[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add ``name`` = the last non-NULL ``value`` on or before each row, per ``by``
    ordered by ``order``.  Pass a struct as ``value`` to carry a NULL payload."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.last(value, ignorenulls=True).over(w))


def running_sum(df: DataFrame, by: list[str], order: str, value: Column, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over rows of the same ``by`` up to
    and including the current row (one row per order value assumed)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def number_dates(dates: DataFrame, by: list[str], date_col: str) -> DataFrame:
    """Number each entity's distinct dates 1..n in order, adding ``_idx`` and
    ``_last_idx``.  Input has one row per (by, date)."""
    w = Window.partitionBy(*by).orderBy(date_col)
    return dates.withColumn("_idx", F.row_number().over(w)).withColumn(
        "_last_idx", F.count(F.lit(1)).over(Window.partitionBy(*by))
    )


def carry_forward(
    calendar: DataFrame,
    observations: DataFrame,
    by: list[str],
    member: list[str],
    date_col: str,
    obs_date_col: str,
    asof_col: str,
    merge: list[Column] | None = None,
    large: list[str] | None = None,
) -> DataFrame:
    """Repeat each member's latest observation on every later calendar date.

    ``calendar`` has one row per (``by``, ``date_col``), must contain every
    observation date, and may have further columns, which each of its dates
    brings along; ``observations`` has one row per (``by``, ``member``,
    ``obs_date_col``) with payload columns, or several that the aggregates
    ``merge`` turn into one.  Output: one row per calendar date
    of the entity and member observed on or before it, with the payload of
    the latest observation and ``asof_col`` = the calendar date.

    Each observation is valid from its own date to the day before the
    member's next observation (or the entity's last date).  Observations are
    shuffled once, by entity and slot, and meet the entity's whole calendar
    there.  They are repeated after the join, so the output, by far the largest
    data here, is never shuffled.

    ``large`` has the entities that need several slots, by the first column of ``by``;
    without it all have them, and each calendar is repeated for every slot.  Observations
    that have their slot already, by ``member``, are not shuffled again."""
    extra = [c for c in calendar.columns if c not in by and c != date_col]
    key = [*by, SLOT]
    days = (
        calendar.groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(date_col, *extra))).alias("_days"))
        .select(*by, "_days", all_slots(by[0], large))
    )
    w = Window.partitionBy(*key, *member).orderBy(obs_date_col)
    obs = observations
    if SLOT not in obs.columns:
        obs = obs.withColumn(SLOT, slot_of(by[0], large, *member)).repartition(*key)
    if merge:
        obs = obs.groupBy(*key, *member, obs_date_col).agg(*merge)
    payload = [c for c in obs.columns if c not in key]
    obs = obs.withColumn("_next", F.lead(obs_date_col).over(w))
    dates = F.col(f"_days.{date_col}")
    first = F.array_position(dates, F.col(obs_date_col)).cast("int")
    end = F.coalesce(F.array_position(dates, F.col("_next")).cast("int"), F.size("_days") + 1)
    return (
        obs.join(days, key, "inner")
        .select(*by, *payload, F.explode(F.when(first > 0, F.slice("_days", first, end - first))).alias("_day"))
        .select(*by, *payload, F.col(f"_day.{date_col}").alias(asof_col), *(F.col(f"_day.{c}").alias(c) for c in extra))
    )


def fill_daily(
    df: DataFrame, by: list[str], date_col: str, end: Column | None = None
) -> DataFrame:
    """Repeat each row on every calendar day until the day before the next
    row of the same ``by`` (the last row stands alone, or runs through
    ``end`` when given; days after ``end`` are dropped)."""
    w = Window.partitionBy(*by).orderBy(date_col)
    nxt = F.date_sub(F.lead(date_col).over(w), 1)
    last = end if end is not None else F.col(date_col)
    out = df.withColumn("_until", F.coalesce(nxt, last))
    if end is not None:
        out = out.withColumn("_until", F.least(F.col("_until"), end)).where(F.col(date_col) <= end)
    return out.withColumn(date_col, F.explode(F.sequence(F.col(date_col), F.col("_until")))).drop("_until")
