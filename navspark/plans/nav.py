"""Net asset value marts.

* Fund NAV: on every fund event date, the latest valuation on or before it
  plus the calls and distributions dated after that valuation.
* Company NAV by ownership: each company's carried-forward valuation times
  the fund's commitments to date over its size.
* Company NAV by allocation: the fund's NAV spread over that day's company
  valuations in proportion to value.

All windows are partitioned by fund (or finer) over per-day aggregates, so
the raw ledger is reduced by partial aggregation before any window sorts.

Functions that carry valuations forward take ``large_funds``, the names of the funds
whose companies are dealt to several tasks (all funds without it).  By company id they
take valuations with the slot that ``star.join_funds`` gave them for the same
``large_funds``, and don't shuffle these again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.functions.numeric import money, money_times_ratio, rounded_ratio
from navspark.operators.asof import carry_forward, carry_last, running_sum
from navspark.operators.sizing import SLOT, all_slots
from navspark.sources.schemas import RATIO

FLOW_TYPES = ("Call", "Distribution")


def fund_days(fct_fund_event: DataFrame, flow_types=FLOW_TYPES) -> DataFrame:
    """One row per fund and non-NULL event date with the day's valuation
    (flag and amount) and the day's sums per flow type."""
    t, amt = F.col("transaction_type"), F.col("transaction_amount")
    is_val = t == "Valuation"
    is_flow = t.isin(*flow_types)
    return (
        fct_fund_event.where(F.col("transaction_date").isNotNull())
        .groupBy("fund_name", F.col("transaction_date").alias("date"))
        .agg(
            F.coalesce(F.max(is_val), F.lit(False)).alias("has_valuation"),
            F.max(F.when(is_val, amt)).alias("valuation_amount"),
            F.sum(F.when(is_flow, amt)).alias("flow_amount"),
            F.count_if(F.coalesce(is_flow, F.lit(False))).alias("flow_rows"),
            F.sum(F.when(t == "Commitment", amt)).alias("commitment_amount"),
            F.sum(F.when(t == "Call", amt)).alias("call_amount"),
            F.sum(F.when(t == "Distribution", amt)).alias("distribution_amount"),
        )
    )


def _with_anchor(days: DataFrame) -> DataFrame:
    anchor = F.when(
        F.col("has_valuation"),
        F.struct(F.col("date").alias("d"), F.col("valuation_amount").alias("v")),
    )
    return (
        carry_last(days, ["fund_name"], "date", anchor, "_anchor")
        .withColumn("anchor_date", F.col("_anchor.d"))
        .withColumn("anchor_value", F.col("_anchor.v"))
        .drop("_anchor")
    )


def fund_valuation_asof(fct_fund_event: DataFrame) -> DataFrame:
    """Per fund event date: the latest valuation date on or before it and
    its amount (NULL when there is none); rows without an anchor are kept."""
    return _with_anchor(fund_days(fct_fund_event)).select(
        "fund_name", "date", "anchor_date", "anchor_value"
    )


def _with_flows(days: DataFrame) -> DataFrame:
    """Add ``flows``/``n_flows`` since the anchor (anchor day excluded)."""
    anchored = _with_anchor(days).where(F.col("anchor_date").isNotNull())
    after = F.col("date") > F.col("anchor_date")
    anchored = running_sum(
        anchored, ["fund_name", "anchor_date"], "date", F.when(after, F.col("flow_amount")), "_flows"
    )
    anchored = running_sum(
        anchored, ["fund_name", "anchor_date"], "date", F.when(after, F.col("flow_rows")).otherwise(0), "_n"
    )
    return anchored.withColumn("flows", money(F.coalesce(F.col("_flows"), F.lit(0)))).withColumn(
        "n_flows", F.col("_n").cast("bigint")
    )


def flows_since_anchor(fct_fund_event: DataFrame) -> DataFrame:
    """Per fund event date with an anchor: the sum and count of calls and
    distributions dated after the anchor up to the date."""
    return _with_flows(fund_days(fct_fund_event)).select(
        "fund_name", "date", "anchor_date", "flows", "n_flows"
    )


def fund_nav_by_date(fct_fund_event: DataFrame, flow_types=FLOW_TYPES) -> DataFrame:
    """Anchor valuation plus flows since it on every event date with an anchor; ``counts``
    is false where the anchor's amount is NULL, so that there is no NAV."""
    return _with_flows(fund_days(fct_fund_event, flow_types)).select(
        "fund_name",
        "date",
        money(F.col("anchor_value") + F.col("flows")).alias("nav"),
        F.col("anchor_value").isNotNull().alias("counts"),
    )


def fund_nav(fct_fund_event: DataFrame, flow_types=FLOW_TYPES) -> DataFrame:
    """Fund NAV per fund and event date: anchor valuation plus flows since it.
    Dates without an anchor, or whose anchor amount is NULL, give no row."""
    return fund_nav_by_date(fct_fund_event, flow_types).where("counts").drop("counts")


def cumulative_commitments(fct_fund_event: DataFrame) -> DataFrame:
    """Per fund event date: commitments, calls and distributions to date."""
    days = fund_days(fct_fund_event)
    for src, name in (
        ("commitment_amount", "committed_to_date"),
        ("call_amount", "called_to_date"),
        ("distribution_amount", "distributed_to_date"),
    ):
        days = running_sum(days, ["fund_name"], "date", F.col(src), name).withColumn(
            name, money(F.coalesce(F.col(name), F.lit(0)))
        )
    return days.select("fund_name", "date", "committed_to_date", "called_to_date", "distributed_to_date")


def reporting_dates(fct_fund_event: DataFrame, fct_company_valuation: DataFrame) -> DataFrame:
    """Each fund's reporting calendar: distinct non-NULL dates of its events
    and of its company valuations, flagged by side."""
    events = fct_fund_event.where(F.col("transaction_date").isNotNull()).select(
        "fund_name", F.col("transaction_date").alias("date"), F.lit(True).alias("e"), F.lit(False).alias("v")
    )
    valuations = fct_company_valuation.where(F.col("valuation_date").isNotNull()).select(
        "fund_name", F.col("valuation_date").alias("date"), F.lit(False).alias("e"), F.lit(True).alias("v")
    )
    return (
        events.unionByName(valuations)
        .groupBy("fund_name", "date")
        .agg(F.max("e").alias("from_events"), F.max("v").alias("from_valuations"))
    )


def ownership_pct(
    fct_fund_event: DataFrame, fct_company_valuation: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Per fund reporting date and fund size: commitments to date and their
    share of the size (0 unless the size is above 0; not capped at 1)."""
    calendar = reporting_dates(fct_fund_event, fct_company_valuation).select("fund_name", "date")
    commits = (
        fct_fund_event.where((F.col("transaction_type") == "Commitment") & F.col("transaction_date").isNotNull())
        .groupBy("fund_name", F.col("transaction_date").alias("date"))
        .agg(F.sum("transaction_amount").alias("_c"))
    )
    totals = running_sum(
        calendar.join(commits, ["fund_name", "date"], "left"), ["fund_name"], "date", F.col("_c"), "_total"
    ).select("fund_name", F.col("date").alias("asof_date"), money(F.coalesce(F.col("_total"), F.lit(0))).alias("total_commitments"))
    sizes = dim_fund.select("fund_name", "fund_size")
    pct = F.when(F.col("fund_size") > 0, rounded_ratio(F.col("total_commitments"), F.col("fund_size"), 0)).otherwise(
        F.lit(0).cast(RATIO)
    )
    return totals.join(sizes, "fund_name", "inner").select(
        "fund_name", "asof_date", "fund_size", "total_commitments", pct.alias("ownership_pct")
    )


def company_valuation_asof(
    fct_fund_event: DataFrame, fct_company_valuation: DataFrame, large_funds: list[str] | None = None
) -> DataFrame:
    """Each company's latest valuation carried to every later reporting date
    of its fund, by company id."""
    calendar = reporting_dates(fct_fund_event, fct_company_valuation).select("fund_name", "date")
    obs = _valuations_by_id(fct_company_valuation).drop("company_name")
    carried = carry_forward(
        calendar, obs, ["fund_name"], ["company_id"], "date", "valuation_date", "asof_date", large=large_funds
    )
    return carried.select("fund_name", "company_id", "asof_date", "valuation_date", "company_valuation")


def _calendar_with_shares(own: DataFrame) -> DataFrame:
    """Per fund and reporting date, the ownership shares of all its sizes, as ``_shares``."""
    share = F.struct("fund_size", "ownership_pct")
    return own.groupBy("fund_name", F.col("asof_date").alias("date")).agg(F.collect_list(share).alias("_shares"))


def company_nav_by_ownership(
    fct_fund_event: DataFrame,
    fct_company_valuation: DataFrame,
    dim_fund: DataFrame,
    keep_valuation_date: bool = False,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Company NAV per fund, company name and reporting date: carried
    valuation times ownership share (one row per fund size).  With
    ``keep_valuation_date`` also ``valuation_date``, from which the valuation is carried."""
    valuations = fct_company_valuation.where(F.col("valuation_date").isNotNull()).select(
        "fund_name", "company_name", "valuation_date", "valuation_amount"
    )
    calendar = _calendar_with_shares(ownership_pct(fct_fund_event, fct_company_valuation, dim_fund))
    largest = F.max("valuation_amount").alias("company_valuation")
    carried = carry_forward(
        calendar,
        valuations,
        ["fund_name"],
        ["company_name"],
        "date",
        "valuation_date",
        "nav_date",
        merge=[largest],
        large=large_funds,
    )
    return carried.withColumn("ownership_pct", F.explode("_shares.ownership_pct")).select(
        "fund_name",
        "company_name",
        "nav_date",
        "company_valuation",
        "ownership_pct",
        money_times_ratio(F.col("company_valuation"), F.col("ownership_pct")).alias("company_nav"),
        *(["valuation_date"] if keep_valuation_date else []),
    )


def _valuations_by_id(fct_company_valuation: DataFrame) -> DataFrame:
    return fct_company_valuation.where(F.col("valuation_date").isNotNull()).select(
        "fund_name",
        "company_id",
        "company_name",
        "valuation_date",
        F.col("valuation_amount").alias("company_valuation"),
        *([SLOT] if SLOT in fct_company_valuation.columns else []),
    )


def company_nav_ownership_by_id(
    fct_fund_event: DataFrame,
    fct_company_valuation: DataFrame,
    dim_fund: DataFrame,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Ownership-method company NAV per company id: ids that share a name stay apart,
    and an id with several names is one company, under the name last valued."""
    calendar = _calendar_with_shares(ownership_pct(fct_fund_event, fct_company_valuation, dim_fund))
    obs = _valuations_by_id(fct_company_valuation)
    carried = carry_forward(
        calendar, obs, ["fund_name"], ["company_id"], "date", "valuation_date", "nav_date", large=large_funds
    )
    return carried.withColumn("_share", F.explode("_shares")).select(
        "fund_name",
        "company_id",
        "company_name",
        "nav_date",
        "_share.fund_size",
        "company_valuation",
        "_share.ownership_pct",
        money_times_ratio(F.col("company_valuation"), F.col("_share.ownership_pct")).alias("company_nav"),
    )


def dated_ownership(
    fct_fund_event: DataFrame, fct_company_valuation: DataFrame, size_history: DataFrame
) -> DataFrame:
    """Per fund reporting date: the fund size in force that day and the share of it
    committed to date (0 unless the size is above 0).

    ``size_history`` has fund_name, fund_size and valid_from of each period in which a
    fund kept its size; a period ends where the next one begins."""
    dates = reporting_dates(fct_fund_event, fct_company_valuation).select(
        "fund_name", "date", F.lit(None).cast("decimal(38,9)").alias("committed"), F.lit(None).cast("bigint").alias("size")
    )
    commitments = fct_fund_event.where(
        (F.col("transaction_type") == "Commitment") & F.col("transaction_date").isNotNull()
    ).select("fund_name", F.col("transaction_date").alias("date"), F.col("transaction_amount").alias("committed"), F.lit(None).alias("size"))
    sizes = size_history.select(
        "fund_name", F.col("valid_from").alias("date"), F.lit(None).alias("committed"), F.col("fund_size").alias("size")
    )
    # A size may come into force on a day that isn't a reporting date.
    days = (
        dates.withColumn("_reported", F.lit(True))
        .unionByName(commitments.withColumn("_reported", F.lit(False)))
        .unionByName(sizes.withColumn("_reported", F.lit(False)))
        .groupBy("fund_name", "date")
        .agg(F.max("_reported").alias("_reported"), F.sum("committed").alias("committed"), F.max("size").alias("size"))
    )
    days = carry_last(days, ["fund_name"], "date", F.col("size"), "fund_size")
    days = running_sum(days, ["fund_name"], "date", F.col("committed"), "_total").where("_reported")
    total = money(F.coalesce(F.col("_total"), F.lit(0)))
    share = F.when(F.col("fund_size") > 0, rounded_ratio(total, F.col("fund_size"), 0)).otherwise(F.lit(0).cast(RATIO))
    return days.select("fund_name", "date", "fund_size", share.alias("ownership_pct"))


def company_nav_dated_size(
    fct_fund_event: DataFrame,
    fct_company_valuation: DataFrame,
    size_history: DataFrame,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Ownership-method company NAV with one row per fund, company id and reporting date.

    A fund that changed its size has one ownership share on each date, from the size in
    force then, so a later change never alters an earlier NAV."""
    calendar = dated_ownership(fct_fund_event, fct_company_valuation, size_history)
    obs = _valuations_by_id(fct_company_valuation)
    carried = carry_forward(
        calendar, obs, ["fund_name"], ["company_id"], "date", "valuation_date", "nav_date", large=large_funds
    )
    return carried.select(
        "fund_name",
        "company_id",
        "company_name",
        "nav_date",
        "fund_size",
        "valuation_date",
        "company_valuation",
        "ownership_pct",
        money_times_ratio(F.col("company_valuation"), F.col("ownership_pct")).alias("company_nav"),
    )


def allocation_scale(fund_nav_df: DataFrame, fct_company_valuation: DataFrame) -> DataFrame:
    """Per fund and date in both the fund NAV and the valuations: fund NAV
    over the day's total valuation, rounded to 9 places.  Dates whose total
    is NULL or 0 are dropped; negative totals are kept."""
    totals = (
        fct_company_valuation.where(F.col("valuation_date").isNotNull())
        .groupBy("fund_name", F.col("valuation_date").alias("date"))
        .agg(
            money(F.sum("valuation_amount")).alias("total_company_valuation"),
            F.count(F.lit(1)).alias("n_companies"),
        )
        .where(F.col("total_company_valuation").isNotNull() & (F.col("total_company_valuation") != 0))
    )
    return totals.join(fund_nav_df.withColumnRenamed("nav", "fund_nav"), ["fund_name", "date"], "inner").select(
        "fund_name",
        "date",
        "fund_nav",
        "total_company_valuation",
        "n_companies",
        rounded_ratio(F.col("fund_nav"), F.col("total_company_valuation"), 9).alias("scale_pct"),
    )


def company_nav_by_allocation(
    fund_nav_df: DataFrame, fct_company_valuation: DataFrame, large_funds: list[str] | None = None
) -> DataFrame:
    """Company NAV per fund, company and valuation date: valuation times the
    day's allocation scale; nothing is carried from other dates.  Valuations that have
    their slot stay where they are, and meet all scales of their fund there."""
    scales = allocation_scale(fund_nav_df, fct_company_valuation).select(
        "fund_name", F.col("date").alias("nav_date"), "fund_nav", "total_company_valuation", "scale_pct"
    )
    dealt = [SLOT] if SLOT in fct_company_valuation.columns else []
    vals = fct_company_valuation.select(
        "fund_name",
        "company_id",
        "company_name",
        F.col("valuation_date").alias("nav_date"),
        F.col("valuation_amount").alias("company_valuation"),
        *dealt,
    )
    if dealt:
        scale = F.struct("fund_nav", "total_company_valuation", "scale_pct")
        by_date = F.map_from_entries(F.collect_list(F.struct("nav_date", scale))).alias("_scales")
        scales = scales.groupBy("fund_name").agg(by_date).select("*", all_slots("fund_name", large_funds))
        joined = vals.join(scales, ["fund_name", SLOT], "inner").withColumn("_scale", F.try_element_at("_scales", "nav_date"))
        joined = joined.where(F.col("_scale").isNotNull()).select(*vals.columns, "_scale.*")
    else:
        joined = vals.join(scales, ["fund_name", "nav_date"], "inner")
    return joined.select(
        "fund_name",
        "company_id",
        "company_name",
        "nav_date",
        "company_valuation",
        "fund_nav",
        "total_company_valuation",
        "scale_pct",
        money_times_ratio(F.col("company_valuation"), F.col("scale_pct")).alias("company_nav"),
    )
