"""Reports derived from the NAV marts and the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions.numeric import money
from navspark.operators.asof import fill_daily


def quarter_end(date_col) -> Column:
    """The calendar quarter-end on or after a date."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def quarter_end_nav(fund_nav: DataFrame) -> DataFrame:
    """Fund NAV at each calendar quarter-end from the fund's first NAV date
    through the quarter-end on or after its last, carried from the latest
    NAV date on or before the quarter-end."""
    span = fund_nav.groupBy("fund_name").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    quarters = span.select(
        "fund_name",
        F.explode(
            F.sequence(F.trunc("_first", "quarter"), F.trunc("_last", "quarter"), F.expr("interval 3 months"))
        ).alias("_qs"),
    ).select("fund_name", F.last_day(F.add_months("_qs", 2)).alias("date"), F.lit(1).alias("_is_qe"))
    navs = fund_nav.select(
        "fund_name", "date", F.lit(0).alias("_is_qe"), F.struct(F.col("date").alias("d"), F.col("nav").alias("v")).alias("_obs")
    )
    stacked = navs.unionByName(quarters.withColumn("_obs", F.lit(None).cast(navs.schema["_obs"].dataType)))
    w = (
        Window.partitionBy("fund_name")
        .orderBy("date", "_is_qe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = stacked.withColumn("_last", F.last("_obs", ignorenulls=True).over(w))
    return carried.where("_is_qe = 1").select(
        "fund_name",
        F.col("date").alias("quarter_end"),
        F.col("_last.d").alias("nav_date"),
        F.col("_last.v").alias("nav"),
    )


def nav_change_by_quarter(quarter_nav: DataFrame) -> DataFrame:
    """Quarter-on-quarter change of each fund's NAV."""
    w = Window.partitionBy("fund_name").orderBy("quarter_end")
    prev = F.lag("nav").over(w)
    out = quarter_nav.select("fund_name", "quarter_end", "nav", prev.alias("prev_nav"))
    change = money(F.col("nav") - F.col("prev_nav"))
    pct = F.when(F.col("prev_nav") != 0, F.col("change").cast("double") / F.col("prev_nav").cast("double"))
    return out.withColumn("change", change).withColumn("change_pct", pct)


def fund_nav_daily(fund_nav: DataFrame, end=None) -> DataFrame:
    """Fund NAV on every calendar day from the fund's first NAV date through
    its last (or through ``end`` when given)."""
    end_col = F.lit(end).cast("date") if end is not None else None
    return fill_daily(fund_nav.select("fund_name", "date", "nav"), ["fund_name"], "date", end_col)


def latest_company_valuation(fct_company_valuation: DataFrame) -> DataFrame:
    """Per fund and company: the latest valuation, its date, the first date
    and the number of dated valuations."""
    dated = fct_company_valuation.where(F.col("valuation_date").isNotNull())
    return dated.groupBy("fund_name", "company_id").agg(
        F.max_by("company_name", "valuation_date").alias("company_name"),
        F.max("valuation_date").alias("latest_date"),
        F.max_by("valuation_amount", "valuation_date").alias("latest_value"),
        F.min("valuation_date").alias("first_date"),
        F.count(F.lit(1)).alias("n_valuations"),
    )


def stale_company_valuations(
    fct_company_valuation: DataFrame, calendar: DataFrame, max_age_days: int = 183
) -> DataFrame:
    """Companies whose carried valuation at the fund's latest reporting date
    is more than ``max_age_days`` old.

    The carried valuation at the last reporting date is the company's latest
    valuation (every valuation date is a reporting date), so this needs one
    aggregation per side instead of the full carry-forward."""
    last_date = calendar.groupBy("fund_name").agg(F.max("date").alias("asof_date"))
    latest = (
        fct_company_valuation.where(F.col("valuation_date").isNotNull())
        .groupBy("fund_name", "company_id")
        .agg(F.max("valuation_date").alias("valuation_date"))
    )
    age = F.datediff("asof_date", "valuation_date").cast("bigint")
    return (
        latest.join(last_date, "fund_name", "inner")
        .withColumn("age_days", age)
        .where(F.col("age_days") > max_age_days)
        .select("fund_name", "company_id", "asof_date", "valuation_date", "age_days")
    )


def compare_nav_methods(ownership: DataFrame, allocation: DataFrame) -> DataFrame:
    """Company NAV under both methods side by side, matched on fund, company
    name and date; repeated rows on either side multiply.

    Allocation has rows only on the dates of valuations.  When ``ownership`` tells its
    ``valuation_date``, rows carried from earlier dates, by far the most, go before the join."""
    if "valuation_date" in ownership.columns:
        ownership = ownership.where(F.col("valuation_date") == F.col("nav_date"))
    own = ownership.select("fund_name", "company_name", "nav_date", F.col("company_nav").alias("nav_ownership"))
    alloc = allocation.select("fund_name", "company_name", "nav_date", F.col("company_nav").alias("nav_allocation"))
    diff = money(F.col("nav_allocation") - F.col("nav_ownership"))
    return (
        own.join(alloc, ["fund_name", "company_name", "nav_date"], "inner")
        .withColumn("difference", diff)
        .withColumn("differs", F.col("difference") != 0)
    )


def reconcile_nav(ownership: DataFrame, allocation: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Summed company NAV against fund NAV per fund and date, both methods.

    Allocation rounds its scale to 9 places, so it reconciles within
    |total valuation| x 5e-10 plus 5e-10 per company; ownership must match
    exactly."""
    alloc = allocation.groupBy("fund_name", "nav_date").agg(
        money(F.sum("company_nav")).alias("company_nav_sum"),
        F.first("fund_nav").alias("fund_nav"),
        (
            F.abs(F.first("total_company_valuation").cast("double")) * F.lit(5e-10)
            + F.lit(5e-10) * F.count(F.lit(1))
        ).alias("tolerance"),
    ).withColumn("method", F.lit("allocation"))
    own = (
        ownership.groupBy("fund_name", "nav_date")
        .agg(money(F.sum("company_nav")).alias("company_nav_sum"))
        .join(fund_nav.select("fund_name", F.col("date").alias("nav_date"), F.col("nav").alias("fund_nav")), ["fund_name", "nav_date"], "inner")
        .withColumn("tolerance", F.lit(0.0))
        .withColumn("method", F.lit("ownership"))
    )
    both = alloc.unionByName(own)
    gap = money(F.col("company_nav_sum") - F.col("fund_nav"))
    return both.withColumn("gap", gap).select(
        "fund_name",
        "nav_date",
        "method",
        "company_nav_sum",
        "fund_nav",
        "gap",
        "tolerance",
        (F.abs(F.col("gap").cast("double")) <= F.col("tolerance")).alias("reconciled"),
    )


def fund_cashflow_summary(dim_fund: DataFrame, fct_fund_event: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Per fund: committed, called and distributed totals, its size when it
    has exactly one, and its latest NAV."""
    t, amt = F.col("transaction_type"), F.col("transaction_amount")
    sizes = dim_fund.groupBy("fund_name").agg(
        F.count(F.lit(1)).alias("_n"), F.first("fund_size").alias("_size")
    ).select("fund_name", F.when(F.col("_n") == 1, F.col("_size")).alias("fund_size"))
    flows = fct_fund_event.groupBy("fund_name").agg(
        F.sum(F.when(t == "Commitment", amt)).alias("committed"),
        F.sum(F.when(t == "Call", amt)).alias("called"),
        F.sum(F.when(t == "Distribution", amt)).alias("distributed"),
    )
    latest = fund_nav.groupBy("fund_name").agg(
        F.max("date").alias("latest_nav_date"), F.max_by("nav", "date").alias("latest_nav")
    )
    out = sizes.join(flows, "fund_name", "left").join(latest, "fund_name", "left")
    for c in ("committed", "called", "distributed"):
        out = out.withColumn(c, money(F.coalesce(F.col(c), F.lit(0))))
    return out.select("fund_name", "fund_size", "committed", "called", "distributed", "latest_nav_date", "latest_nav")


def company_exposure_across_funds(allocation: DataFrame) -> DataFrame:
    """Per company: allocated NAV summed over the funds holding it, each at
    the fund's latest allocation date."""
    last = allocation.groupBy("fund_name").agg(F.max("nav_date").alias("nav_date"))
    rows = allocation.join(last, ["fund_name", "nav_date"], "left_semi")
    return rows.groupBy("company_id").agg(
        F.min("company_name").alias("company_name"),
        F.count_distinct("fund_name").alias("n_funds"),
        money(F.sum("company_nav")).alias("total_company_nav"),
        F.max("nav_date").alias("latest_nav_date"),
    ).select("company_id", "company_name", "n_funds", "total_company_nav", "latest_nav_date")


def most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: the most frequent non-NULL ``value``, ties to the smaller."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy(key).agg(F.max("_n").alias("_top"))
    return (
        counts.join(top, key)
        .where(F.col("_n") == F.col("_top"))
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )


def nav_by_sector_country(stg_fund: DataFrame, quarter_nav: DataFrame) -> DataFrame:
    """Quarter-end NAV totals by each fund's usual sector and country."""
    funds = quarter_nav.select("fund_name").distinct()
    sector = most_frequent(stg_fund, "fund_name", "sector")
    country = most_frequent(stg_fund, "fund_name", "country")
    attrs = funds.join(sector, "fund_name", "left").join(country, "fund_name", "left")
    return (
        quarter_nav.join(attrs, "fund_name", "left")
        .groupBy("quarter_end", "sector", "country")
        .agg(F.count(F.lit(1)).alias("n_funds"), money(F.sum("nav")).alias("total_nav"))
    )


def explain_nav_gap(allocated: DataFrame, owned: DataFrame) -> DataFrame:
    """Per fund and date, why company NAVs by ownership don't add up to the fund's NAV.

    ``allocated`` is the allocation mart and ``owned`` the ownership mart with dated sizes.
    Going from the one to the other, ``carried_effect`` takes out companies that weren't
    valued that day, ``share_effect`` replaces ownership by allocation for the others, and
    ``rounding_effect`` is what allocation itself leaves.  The effects add up exactly."""
    nav = F.coalesce("company_nav", F.lit(0)).cast("decimal(28,9)")
    # One digit less than the most possible: sums and differences then keep all nine places.
    exact, whole = "decimal(37,9)", "decimal(38,9)"
    shares = allocated.groupBy("fund_name", "nav_date").agg(
        F.sum(nav).cast(exact).alias("_allocated"), F.first("fund_nav").alias("fund_nav")
    )
    carried = F.col("valuation_date") < F.col("nav_date")
    sums = owned.groupBy("fund_name", "nav_date").agg(
        F.sum(F.when(carried, nav)).cast(exact).alias("_carried"), F.sum(F.when(~carried, nav)).cast(exact).alias("_fresh")
    )
    zero = F.lit(0).cast(exact)
    explained = shares.join(sums, ["fund_name", "nav_date"], "left").select(
        "fund_name",
        "nav_date",
        "fund_nav",
        "_allocated",
        F.coalesce("_carried", zero).alias("_carried"),
        F.coalesce("_fresh", zero).alias("_fresh"),
    )
    return explained.select(
        "fund_name",
        "nav_date",
        (F.col("_carried") + F.col("_fresh")).cast(whole).alias("ownership_nav"),
        (-F.col("_carried")).cast(whole).alias("carried_effect"),
        (F.col("_allocated") - F.col("_fresh")).cast(whole).alias("share_effect"),
        (F.col("fund_nav") - F.col("_allocated")).cast(whole).alias("rounding_effect"),
        "fund_nav",
    )
