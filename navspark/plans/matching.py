"""Misspelled fund names: the known fund that an unknown name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions.text import spacing_key

MAX_EDITS = 2


def _shortened(name: Column) -> Column:
    """Hashes of ``name`` with up to two characters left out.

    Two names within two edits of each other have such a form in common, so an
    equality join finds every pair without comparing all names."""

    def without(text: Column, at: Column) -> Column:
        # Leaving out the position behind the last character changes nothing.
        return F.concat(F.substring(text, F.lit(1), at), F.substring(text, at + 2, F.length(text)))

    def twice(at: Column) -> Column:
        once = without(name, at)
        return F.transform(F.sequence(at, F.greatest(at, F.length(name))), lambda then: F.xxhash64(without(once, then)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(name)), twice)))


def match_orphan_funds(orphans: DataFrame, stg_fund: DataFrame) -> DataFrame:
    """For each unknown fund name (``fund_name``, ``failures``) the nearest known one
    within two edits, letter case and white space aside.  Ties go to the name with
    more ledger rows, then to the smaller name."""
    known = (
        stg_fund.groupBy(F.col("fund_name").alias("known_fund"))
        .agg(F.count(F.lit(1)).alias("known_rows"))
        .withColumn("known_key", spacing_key("known_fund"))
    )
    unknown = orphans.withColumn("key", spacing_key("fund_name"))
    near = (
        unknown.select("key", F.explode(_shortened(F.col("key"))).alias("form"))
        .join(known.select("known_key", F.explode(_shortened(F.col("known_key"))).alias("form")), "form")
        .select("key", "known_key")
        .distinct()
        .withColumn("distance", F.levenshtein("key", "known_key").cast("bigint"))
        .where(F.col("distance") <= MAX_EDITS)
    )
    best = (
        near.join(known, "known_key")
        .groupBy("key", "distance")
        .agg(
            F.count(F.lit(1)).alias("n_candidates"),
            F.min(F.struct((-F.col("known_rows")).alias("fewer"), "known_fund")).getField("known_fund").alias("suggested_fund"),
        )
        .groupBy("key")
        .agg(F.min(F.struct("distance", "n_candidates", "suggested_fund")).alias("best"))
    )
    return unknown.join(best, "key", "left").select(
        "fund_name",
        F.col("failures").alias("company_rows"),
        "best.suggested_fund",
        "best.distance",
        F.coalesce("best.n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
    )
