"""Quarterly investor report: how each fund's NAV moved, its multiples and its return."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from navspark.functions.numeric import money
from navspark.operators.asof import running_sum
from navspark.plans.nav import FLOW_TYPES
from navspark.plans.reports import quarter_end

LOWEST_RATE = -0.999
LARGEST_GROWTH = 700.0


def internal_rate(cash: np.ndarray, years: np.ndarray) -> float | None:
    """The annual rate nearest 0 at which ``cash``, grown over ``years``, sums to 0.

    Searches the logarithm of yearly growth for changes of sign, so a sum that only
    touches 0, or crosses it twice within half a percent, doesn't count."""
    cash, years = cash[cash != 0], years[cash != 0]
    if not (cash > 0).any() or not (cash < 0).any():
        return None

    def total(growth: np.ndarray) -> np.ndarray:
        # Scaled by the largest factor, which leaves the sign and never overflows.
        powers = np.outer(growth, years)
        return np.exp(powers - powers.max(axis=1, keepdims=True)) @ cash

    grid = np.concatenate([np.linspace(np.log1p(LOWEST_RATE), 3, 2_000), np.geomspace(3.01, LARGEST_GROWTH, 600)])
    signs = np.sign(total(grid))
    exact = grid[1:][signs[1:] == 0]
    at = np.flatnonzero(signs[:-1] * signs[1:] < 0)
    low, high, sign = grid[at], grid[at + 1], signs[at]
    for _ in range(60):
        middle = (low + high) / 2
        same = np.sign(total(middle)) == sign if len(at) else np.zeros(0, bool)
        low, high = np.where(same, middle, low), np.where(same, high, middle)
    rates = np.expm1(np.concatenate([exact, (low + high) / 2]))
    return float(rates[np.abs(rates).argmin()]) if len(rates) else None


@F.pandas_udf(DoubleType())
def _internal_rates(cash: pd.Series, years: pd.Series) -> pd.Series:
    return pd.Series(
        [None if c is None else internal_rate(np.asarray(c, float), np.asarray(y, float)) for c, y in zip(cash, years)],
        dtype="float64",
    )


def fund_quarterly_report(fct_fund_event: DataFrame, quarter_nav: DataFrame) -> DataFrame:
    """One row per fund and quarter-end: NAV bridge, unfunded commitment, distributed
    and total value to paid-in, and internal rate of return.

    The rate needs a fund's flows in one row; the fact holds at most one per day and type."""
    kind, amount = F.col("transaction_type"), F.col("transaction_amount")
    flows = fct_fund_event.where(
        kind.isin("Commitment", *FLOW_TYPES) & F.col("transaction_date").isNotNull() & (amount != 0)
    )
    sums = {"_called": "Call", "_distributed": "Distribution", "_committed": "Commitment"}
    per_quarter = flows.groupBy("fund_name", quarter_end("transaction_date").alias("quarter_end")).agg(
        *[F.sum(F.when(kind == name, amount)).alias(c) for c, name in sums.items()]
    )
    report = quarter_nav.select("fund_name", "quarter_end", F.col("nav").alias("closing_nav")).join(
        per_quarter, ["fund_name", "quarter_end"], "full_outer"
    )
    for c in sums:
        report = running_sum(report, ["fund_name"], "quarter_end", F.col(c), c)
        report = report.withColumn(c, money(F.coalesce(F.col(c), F.lit(0))))
    by_quarter = Window.partitionBy("fund_name").orderBy("quarter_end")

    def before(c: str):
        return F.coalesce(F.lag(c).over(by_quarter), F.lit(0))

    report = report.where(F.col("closing_nav").isNotNull()).select(
        "*",
        money(before("closing_nav")).alias("opening_nav"),
        money(F.col("_called") - before("_called")).alias("called"),
        money(F.col("_distributed") - before("_distributed")).alias("distributed"),
    )
    paid = flows.where(kind.isin(*FLOW_TYPES)).groupBy("fund_name").agg(
        F.collect_list(F.struct(F.col("transaction_date").alias("day"), (-amount.cast("double")).alias("cash"))).alias("_flows")
    )
    report = report.join(paid, "fund_name", "left").withColumn(
        "_flows", F.filter("_flows", lambda flow: flow["day"] <= F.col("quarter_end"))
    )
    age = F.transform("_flows", lambda flow: F.datediff("quarter_end", flow["day"]))
    closing = F.col("closing_nav").cast("double")
    cash = F.concat(F.transform("_flows", lambda flow: flow["cash"]), F.array(closing))
    years = F.concat(F.transform(age, lambda days: days / F.lit(365.0)), F.array(F.lit(0.0)))
    called, distributed = F.col("_called").cast("double"), F.col("_distributed").cast("double")
    return report.withColumn("irr", _internal_rates(F.when(F.array_max(age) >= 365, cash), years)).select(
        "fund_name",
        "quarter_end",
        "opening_nav",
        "called",
        "distributed",
        money(F.col("closing_nav") - F.col("opening_nav") - F.col("called") - F.col("distributed")).alias("gain"),
        "closing_nav",
        money(F.col("_committed") - F.col("_called")).alias("unfunded"),
        F.when(called > 0, (F.lit(0.0) - distributed) / called).alias("dpi"),
        F.when(called > 0, (closing - distributed) / called).alias("tvpi"),
        "irr",
    )
