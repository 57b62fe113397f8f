"""Keep-latest deduplication.

``keep_latest`` keeps the first row of each group under an ordering.  It is
a ``row_number() == 1`` filter, which Spark plans as a ``WindowGroupLimit``
on both sides of the shuffle: every map task keeps only its best row per
group before exchanging, so a group holding a large share of the rows does
not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form their own group): the first row
    under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of the keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def losers(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    version_cols: list[str],
    winner_prefix: str = "winning_",
) -> DataFrame:
    """Rows of each group other than its winner under ``order``.

    ``version_cols`` must be the columns that ``order`` ranks on, ending with
    a column that makes ties equal in every column of ``df``.  Exact copies
    of the winner are returned too (all but one).  The winner's
    ``version_cols`` are attached with ``winner_prefix``.

    Works by counting identical versions per group and comparing with the
    winner, so it needs two aggregations and a join but never puts a whole
    group into one task."""
    winners = keep_latest(df.select(*keys, *version_cols), keys, order).select(
        *keys, *[F.col(c).alias(winner_prefix + c) for c in version_cols]
    )
    other = [c for c in df.columns if c not in keys and c not in version_cols]
    counted = df.groupBy(*keys, *version_cols, *other).agg(F.count(F.lit(1)).alias("_copies"))
    joined = null_safe_join(counted, winners, keys)
    is_winner = None
    for c in version_cols:
        term = joined[c].eqNullSafe(joined[winner_prefix + c])
        is_winner = term if is_winner is None else is_winner & term
    copies = F.col("_copies") - F.when(is_winner, 1).otherwise(0)
    return (
        joined.withColumn("_n", copies)
        .where("_n > 0")
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .drop("_copies", "_n", "_i")
    )
