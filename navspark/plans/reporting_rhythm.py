"""Company valuations that never arrived, judged by each company's own reporting rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.plans.quality import START_DATE, today_col

#: Rhythms and their months, the shortest first.
RHYTHMS = {"month": 1, "quarter": 3, "half-year": 6, "year": 12}
IRREGULAR = "irregular"


def missing_company_reports(fct_company_valuation: DataFrame, min_share: float = 0.8, today=None) -> DataFrame:
    """One row per fund, company and period without a valuation, between its first and its last.

    A company's ``rhythm`` is the shortest one for which at least ``min_share`` of the periods
    have a valuation.  A company that keeps to none gives one row, ``irregular``, without a
    period.  Valuations without an amount, before the first date allowed or after ``today``
    don't count."""
    date = F.col("valuation_date")
    valued = fct_company_valuation.where(
        F.col("valuation_amount").isNotNull() & date.between(F.lit(START_DATE), today_col(today))
    )
    # At most one month per calendar month, so the sets stay small.
    months = valued.groupBy("fund_name", "company_id").agg(
        F.collect_set((F.year(date) * 12 + F.month(date) - 1).cast("int")).alias("_months")
    )
    periods = [
        F.struct(
            F.lit(name).alias("rhythm"),
            F.lit(size).alias("size"),
            F.expr(f"array_distinct(transform(_months, m -> CAST(m div {size} AS int)))").alias("held"),
        )
        for name, size in RHYTHMS.items()
    ]

    def share(p):
        return F.size(p["held"]) / (F.array_max(p["held"]) - F.array_min(p["held"]) + 1)

    fitting = F.filter(F.array(*periods), lambda p: share(p) >= min_share)
    rhythm = months.select("fund_name", "company_id", F.get(fitting, F.lit(0)).alias("_r"))
    held = F.col("_r.held")
    missing = F.array_except(F.sequence(F.array_min(held), F.array_max(held)), held)
    gaps = F.when(F.col("_r").isNull(), F.array(F.lit(None).cast("int"))).otherwise(missing)
    start = F.col("_period") * F.col("_r.size")
    return rhythm.select("*", F.explode(gaps).alias("_period")).select(
        "fund_name",
        "company_id",
        F.coalesce("_r.rhythm", F.lit(IRREGULAR)).alias("rhythm"),
        F.make_date(F.floor(start / 12).cast("int"), start % 12 + 1, F.lit(1)).alias("period_start"),
    )
