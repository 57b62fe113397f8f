"""Restatement audit: which staged rows lost, why company rows were dropped,
and how later extracts changed previously reported NAV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.functions.numeric import money
from navspark.operators.dedup import losers
from navspark.plans import star


def superseded_transactions(ledger: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Staged fund rows of known funds that lost to another version of the
    same (fund, date, type), exact copies of the winner included, with the
    winner's index and amount.  Among rows tied on index and amount, the
    one from the latest extract wins, by ``extracted_at`` and then by file name."""
    rows = ledger.join(star.known_fund_names(dim_fund), "fund_name", "left_semi").select(
        *star.FUND_EVENT_GRAIN, "transaction_index", "transaction_amount", "extracted_at", "source_filename"
    )
    order = [
        *star.fund_event_order(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("source_filename").desc_nulls_last(),
    ]
    lost = losers(
        rows,
        star.FUND_EVENT_GRAIN,
        order,
        ["transaction_index", "transaction_amount", "extracted_at", "source_filename"],
    ).withColumnRenamed("winning_transaction_index", "winning_index").withColumnRenamed(
        "winning_transaction_amount", "winning_amount"
    )
    return lost.select(
        "fund_name",
        "transaction_date",
        "transaction_type",
        "transaction_index",
        "transaction_amount",
        "source_filename",
        "winning_index",
        "winning_amount",
    )


def dropped_company_rows(stg_company: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Every staged company row by the first reason it misses the valuation
    fact: not_valuation, unknown_fund, unknown_company, superseded, or kept."""
    names = star.known_fund_names(dim_fund).withColumn("_known", F.lit(True))
    tagged = star.join_funds(stg_company, names, "left").withColumn(
        "reason",
        F.when(F.coalesce(F.col("transaction_type") != "Valuation", F.lit(True)), "not_valuation")
        .when(F.col("_known").isNull(), "unknown_fund")
        .when(F.col("company_id").isNull() | F.col("company_name").isNull(), "unknown_company"),
    )
    early = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    candidates = tagged.where(F.col("reason").isNull())
    competing = candidates.groupBy(*star.VALUATION_GRAIN).agg(F.count(F.lit(1)).alias("_n"))
    late = competing.agg(
        F.sum(F.col("_n") - 1).alias("superseded"), F.count(F.lit(1)).alias("kept")
    ).selectExpr("stack(2, 'superseded', superseded, 'kept', kept) as (reason, rows)")
    return early.unionByName(late.select("reason", F.col("rows").cast("bigint"))).where(
        F.col("rows").isNotNull() & (F.col("rows") > 0)
    )


def nav_restatement_impact(nav_then: DataFrame, nav_now: DataFrame) -> DataFrame:
    """Fund NAV keys whose value changed between two builds: revised, added
    (absent then) or removed (absent now)."""
    then = nav_then.select("fund_name", "date", F.col("nav").alias("nav_then"), F.lit(True).alias("_t"))
    now = nav_now.select("fund_name", "date", F.col("nav").alias("nav_now"), F.lit(True).alias("_n"))
    both = then.join(now, ["fund_name", "date"], "full_outer")
    status = (
        F.when(F.col("_t").isNull(), "added")
        .when(F.col("_n").isNull(), "removed")
        .when(~F.col("nav_then").eqNullSafe(F.col("nav_now")), "revised")
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "fund_name",
            "date",
            "nav_then",
            "nav_now",
            money(F.col("nav_now") - F.col("nav_then")).alias("change"),
            "status",
        )
    )
