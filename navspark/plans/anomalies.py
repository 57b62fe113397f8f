"""Valuation anomaly scoring against each company's own history.

Each dated valuation of the fact is compared with the previous valuation of
the same (fund, company): the log change is scored by a robust z-score
against the company's median log change and its median absolute deviation.
Restatements are surfaced from staging: a (fund, company, date) delivered
with several different amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.operators.sizing import SLOT

Z_THRESHOLD = 3.5
MAD_TO_SIGMA = 1.4826


def valuation_anomalies(
    fct_company_valuation: DataFrame, candidates: DataFrame, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Score every dated valuation; ``candidates`` are the staged rows that
    competed for the fact (to count restated amounts).  When both have the slot that
    ``star.join_funds`` gave them, neither is shuffled again."""
    dealt = [SLOT] if SLOT in fct_company_valuation.columns and SLOT in candidates.columns else []
    member = ["fund_name", *dealt, "company_id"]
    vals = fct_company_valuation.where(F.col("valuation_date").isNotNull()).select(
        *member, "company_name", "valuation_date", "valuation_amount"
    )
    w = Window.partitionBy(*member).orderBy("valuation_date")
    amount = F.col("valuation_amount").cast("double")
    prev = F.lag("valuation_amount").over(w)
    scored = vals.withColumn("prev_amount", prev).withColumn(
        "log_change",
        F.when(
            (amount > 0) & (F.col("prev_amount") > 0), F.log(amount / F.col("prev_amount").cast("double"))
        ),
    )
    history = Window.partitionBy(*member)
    scored = scored.withColumn("_median", F.percentile_approx("log_change", 0.5, 10_000).over(history))
    deviation = F.abs(F.col("log_change") - F.col("_median"))
    scored = scored.withColumn("_mad", F.percentile_approx(deviation, 0.5, 10_000).over(history))
    versions = (
        candidates.where(F.col("transaction_date").isNotNull())
        .groupBy(*member, F.col("transaction_date").alias("valuation_date"))
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("transaction_amount").alias("n_amounts"),
        )
    )
    z = (F.col("log_change") - F.col("_median")) / (F.lit(MAD_TO_SIGMA) * F.col("_mad"))
    out = scored.join(versions, [*member, "valuation_date"], "left").withColumn("robust_z", F.when(F.col("_mad") > 0, z))
    flags = F.array_compact(
        F.array(
            F.when(F.abs(F.col("robust_z")) > z_threshold, F.lit("jump")),
            F.when(F.col("n_amounts") > 1, F.lit("restated_amount")),
            F.when(F.col("valuation_amount") <= 0, F.lit("non_positive")),
            F.when(F.col("valuation_amount").isNull(), F.lit("missing_amount")),
        )
    )
    return out.select(
        "fund_name",
        "company_id",
        "company_name",
        "valuation_date",
        "valuation_amount",
        "prev_amount",
        "log_change",
        "robust_z",
        F.coalesce("n_versions", F.lit(0)).alias("n_versions"),
        F.coalesce("n_amounts", F.lit(0)).alias("n_amounts"),
        flags.alias("flags"),
        (F.size(flags) > 0).alias("is_anomaly"),
    )
