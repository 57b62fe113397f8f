"""A cheap first filter before a join of a large table with few keys.

Joining whole texts with a small part of their keys would send every text over
the network.  A bit table of fixed size, set at the hashes of the wanted keys, is
broadcast instead and drops most other rows where they are read.  When the keys
outgrow it, it lets more rows through, and the join that follows still decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def _marked(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, str]:
    """``rows`` with a further column, and its name: whether column ``on`` may occur in ``keys``."""
    # Longer names than those of all columns can't clash with them.
    mark = "_" * max(map(len, rows.columns))
    place, word, bits, possible = (f"{mark}{name}" for name in ("place", "word", "bits", "possible"))
    slot = F.pmod(F.xxhash64(on), F.lit(BITS))
    table = (
        keys.select(slot.alias(place))
        .groupBy(F.expr(f"{place} div 64").alias(word))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int({place} % 64))")).alias(bits))
    )
    marked = (
        rows.withColumn(place, slot)
        .withColumn(word, F.expr(f"{place} div 64"))
        .join(F.broadcast(table), word, "left")
        .withColumn(possible, F.expr(f"coalesce(getbit({bits}, int({place} % 64)) = 1, false)"))
        .drop(place, word, bits)
    )
    return marked, possible


def possible_matches(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``rows`` whose integer column ``on`` may occur in ``keys``."""
    marked, possible = _marked(rows, keys, on)
    return marked.where(possible).drop(possible)


def split_matches(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a match in ``keys``, and the others."""
    marked, possible = _marked(rows, keys, on)
    return marked.where(possible).drop(possible), marked.where(f"NOT {possible}").drop(possible)


def without(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``rows`` whose column ``on`` isn't in ``keys``."""
    possible, others = split_matches(rows, keys, on)
    return possible.join(keys.select(on).distinct(), on, "left_anti").select(*rows.columns).unionAll(others)
