"""The fund ledger over time: dated fund sizes, the rows behind each NAV, and every
NAV that was ever reported.

All three take ``ledger``: staged fund rows with ``extracted_at``, the time when the
row's extract was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.operators.asof import carry_forward, number_dates
from navspark.operators.dedup import keep_latest
from navspark.plans import nav, star


def fund_size_history(ledger: DataFrame) -> DataFrame:
    """Periods of constant fund size: ``valid_from`` to ``valid_to`` (exclusive, NULL
    for the current one).  On each date the newest extract's size counts, and the
    largest where that extract disagrees with itself."""
    newest = F.max(F.struct("extracted_at", "fund_size")).getField("fund_size")
    sizes = (
        ledger.where(F.col("fund_size").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("fund_name", F.col("transaction_date").alias("valid_from"))
        .agg(newest.alias("fund_size"))
    )
    by_date = Window.partitionBy("fund_name").orderBy("valid_from")
    return (
        sizes.withColumn("_before", F.lag("fund_size").over(by_date))
        .where(~F.col("fund_size").eqNullSafe(F.col("_before")))
        .select("fund_name", "fund_size", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"))
    )


def nav_lineage(ledger: DataFrame) -> DataFrame:
    """The ledger rows that make up each fund NAV: its anchor valuation, and the calls
    and distributions after it.  Of versions tied on index and amount, the row of the
    newest extract is named."""
    order = [
        *star.fund_event_order(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("source_filename").desc_nulls_last(),
    ]
    rows = keep_latest(
        ledger.where(F.col("transaction_date").isNotNull()).select(
            *star.FUND_EVENT_GRAIN, "transaction_index", "transaction_amount", "source_filename", "extracted_at"
        ),
        star.FUND_EVENT_GRAIN,
        order,
    ).drop("extracted_at")
    days = nav.fund_valuation_asof(rows).where(F.col("anchor_value").isNotNull()).drop("anchor_value")
    navs = days.withColumnRenamed("date", "nav_date")
    anchors = (
        rows.where(F.col("transaction_type") == "Valuation")
        .withColumn("anchor_date", F.col("transaction_date"))
        .join(navs, ["fund_name", "anchor_date"])
        .withColumn("role", F.lit("anchor"))
    )
    # A flow counts from its own date until the next valuation: the dates that share its anchor.
    flows = (
        rows.where(F.col("transaction_type").isin(*nav.FLOW_TYPES) & F.col("transaction_amount").isNotNull())
        .join(days.withColumnRenamed("date", "transaction_date"), ["fund_name", "transaction_date"])
        .where(F.col("transaction_date") > F.col("anchor_date"))
        .join(navs, ["fund_name", "anchor_date"])
        .where(F.col("nav_date") >= F.col("transaction_date"))
        .withColumn("role", F.lit("flow"))
    )
    return anchors.unionByName(flows).select(
        "fund_name",
        "nav_date",
        "role",
        "transaction_type",
        "transaction_date",
        "transaction_index",
        "transaction_amount",
        "source_filename",
    )


def nav_version_history(ledger: DataFrame) -> DataFrame:
    """Every value that the NAV of a fund and date has had, with the extract that
    brought it (``known_from``) and the one that ended it (``known_to``, NULL if current).

    A fund is rebuilt only as of the extracts that changed one of its events.  Each
    such rebuild is a fund of its own to the NAV rules, so all of them run in one pass."""
    grain = star.FUND_EVENT_GRAIN
    version = F.max(F.struct("transaction_index", "transaction_amount"))
    by_extract = Window.partitionBy(*grain).orderBy("extracted_at")
    so_far = by_extract.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = (
        ledger.where(F.col("transaction_date").isNotNull() & F.col("extracted_at").isNotNull())
        .groupBy(*grain, "extracted_at")
        .agg(version.alias("_new"))
        .withColumn("_version", F.max("_new").over(so_far))
        .withColumn("_before", F.lag("_version").over(by_extract))
        .where(~F.col("_version").eqNullSafe(F.col("_before")))
        .select(*grain, "extracted_at", F.col("_version.transaction_amount").alias("transaction_amount"))
    )
    moments = changes.select("fund_name", "extracted_at").distinct()
    known = carry_forward(
        moments, changes, ["fund_name"], ["transaction_date", "transaction_type"], "extracted_at", "extracted_at", "known_at"
    )
    rebuilt = nav.fund_nav(known.withColumn("fund_name", F.struct("fund_name", "known_at"))).select(
        "fund_name.fund_name", F.col("fund_name.known_at").alias("extracted_at"), "date", "nav"
    )
    numbered = number_dates(moments, ["fund_name"], "extracted_at").withColumn(
        "_next", F.lead("extracted_at").over(Window.partitionBy("fund_name").orderBy("extracted_at"))
    )
    by_moment = Window.partitionBy("fund_name", "date").orderBy("_idx")
    goes_on = (F.lag("_idx").over(by_moment) == F.col("_idx") - 1) & (F.lag("nav").over(by_moment) == F.col("nav"))
    return (
        rebuilt.join(numbered, ["fund_name", "extracted_at"])
        .withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(by_moment))
        .groupBy("fund_name", "date", "_run")
        .agg(
            F.min("extracted_at").alias("known_from"),
            F.max(F.struct("_idx", "_next")).getField("_next").alias("known_to"),
            F.first("nav").alias("nav"),
        )
        .select("fund_name", "date", "known_from", "known_to", "nav")
    )
