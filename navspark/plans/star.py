"""Star schema: fund and company dimensions, the fund-company bridge, and
the two deduplicated facts.

Both facts keep the latest version of each grain.  A higher
``transaction_index`` wins (NULL lowest); ties go to the larger amount
(NULL lowest); the valuation fact then prefers the smaller company name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.operators.dedup import keep_latest
from navspark.operators.sizing import SLOT, all_slots, slot_of, sorted_for_shuffle

FUND_EVENT_GRAIN = ["fund_name", "transaction_date", "transaction_type"]
VALUATION_GRAIN = ["fund_name", "company_id", "transaction_date"]


def fund_event_order() -> list:
    """Version order of fund events: highest index, then larger amount (NULLs lowest)."""
    return [F.col("transaction_index").desc_nulls_last(), F.col("transaction_amount").desc_nulls_last()]


def valuation_order() -> list:
    """Version order of valuations: as fund events, then the smaller company name."""
    return [*fund_event_order(), F.col("company_name").asc_nulls_last()]


def fund_key(name_col="fund_name"):
    """Surrogate key of a fund: lower-case hex MD5 of the UTF-8 name."""
    return F.md5(F.col(name_col) if isinstance(name_col, str) else name_col)


def dim_fund(stg_fund: DataFrame) -> DataFrame:
    """Distinct (fund_name, fund_size) pairs with ``fund_sk``."""
    return (
        stg_fund.select("fund_name", "fund_size")
        .distinct()
        .select(fund_key().alias("fund_sk"), "fund_name", "fund_size")
    )


def dim_company(stg_company: DataFrame) -> DataFrame:
    """Distinct non-NULL (company_id, company_name) pairs, rows of any type."""
    return (
        stg_company.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .select("company_id", "company_name")
        .distinct()
    )


def known_fund_names(dim: DataFrame) -> DataFrame:
    return dim.select("fund_name").where(F.col("fund_name").isNotNull()).distinct()


def join_funds(
    rows: DataFrame,
    funds: DataFrame,
    how: str = "left_semi",
    keep_slot: bool = False,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Join company rows with ``funds``, which has one row per ``fund_name``.

    One fund may hold a large share of all rows, so each of ``large_funds`` (without
    them, every fund) is repeated under a few slots and its rows are dealt to the slots
    by company: a join on the name alone would send that fund to one task.  All rows of a fund and company id have the same
    slot; with ``keep_slot`` it stays, so that what follows needs no other shuffle.

    The repeated funds are never broadcast: Spark judges their size before they are
    repeated, and would build a table many times that size in the driver's memory."""
    company = F.coalesce(F.col("company_id").cast("string"), F.col("company_name"))
    slot = slot_of("fund_name", large_funds, company)
    # Neighbouring rows that are alike take a third of the space in a shuffle.
    dealt = sorted_for_shuffle(rows.withColumn(SLOT, slot), *VALUATION_GRAIN)
    joined = dealt.join(funds.select("*", all_slots("fund_name", large_funds)).hint("merge"), ["fund_name", SLOT], how)
    return joined if keep_slot else joined.drop(SLOT)


def _known_companies(
    stg_company: DataFrame,
    dim_fund_df: DataFrame,
    dim_company_df: DataFrame | None,
    keep_slot: bool = False,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Staged company rows whose fund and (id, name) are both known."""
    # dim_company holds exactly the non-NULL pairs of the same staged rows.
    rows = stg_company.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
    if dim_company_df is not None:
        rows = rows.join(dim_company_df.select("company_id", "company_name"), ["company_id", "company_name"], "left_semi")
    return join_funds(rows, known_fund_names(dim_fund_df), keep_slot=keep_slot, large_funds=large_funds)


def bridge_fund_company(
    stg_company: DataFrame,
    dim_fund_df: DataFrame,
    dim_company_df: DataFrame | None = None,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Distinct (fund_sk, company_id) pairs from staged company rows of any
    type whose fund and company are both known."""
    return (
        _known_companies(stg_company, dim_fund_df, dim_company_df, large_funds=large_funds)
        .select(fund_key().alias("fund_sk"), "company_id")
        .distinct()
    )


def fct_fund_event(stg_fund: DataFrame, dim_fund_df: DataFrame | None = None) -> DataFrame:
    """Latest version of each (fund, date, type) among staged rows of known funds."""
    rows = stg_fund.where(F.col("fund_name").isNotNull())
    if dim_fund_df is not None:
        rows = rows.join(known_fund_names(dim_fund_df), "fund_name", "left_semi")
    latest = keep_latest(
        rows.select(*FUND_EVENT_GRAIN, "transaction_index", "transaction_amount"),
        FUND_EVENT_GRAIN,
        fund_event_order(),
    )
    return latest.select(
        fund_key().alias("fund_sk"),
        "fund_name",
        "transaction_date",
        "transaction_type",
        "transaction_amount",
    )


def valuation_candidates(
    stg_company: DataFrame,
    dim_fund_df: DataFrame,
    dim_company_df: DataFrame | None = None,
    keep_slot: bool = False,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Staged rows that compete for the valuation fact: type exactly
    ``Valuation`` with a known fund and company."""
    return _known_companies(
        stg_company.where(F.col("transaction_type") == "Valuation"), dim_fund_df, dim_company_df, keep_slot, large_funds
    )


def fct_company_valuation(
    stg_company: DataFrame,
    dim_fund_df: DataFrame,
    dim_company_df: DataFrame | None = None,
    keep_slot: bool = False,
    large_funds: list[str] | None = None,
) -> DataFrame:
    """Latest valuation of each (fund, company, date) of known funds and companies.
    With ``keep_slot`` rows keep the slot by which ``join_funds`` dealt them."""
    rows = valuation_candidates(stg_company, dim_fund_df, dim_company_df, True, large_funds).select(
        *VALUATION_GRAIN, SLOT, "company_name", "transaction_index", "transaction_amount"
    )
    return latest_valuations(rows, keep_slot)


def latest_valuations(rows: DataFrame, keep_slot: bool = False) -> DataFrame:
    """Keep-latest over valuation candidates, shaped as the valuation fact.  Rows that
    ``join_funds`` left with their slot are not shuffled again."""
    grain = [*VALUATION_GRAIN, SLOT] if SLOT in rows.columns else VALUATION_GRAIN
    latest = keep_latest(rows, grain, valuation_order())
    return latest.select(
        fund_key().alias("fund_sk"),
        "fund_name",
        "company_id",
        "company_name",
        F.col("transaction_date").alias("valuation_date"),
        F.col("transaction_amount").alias("valuation_amount"),
        *([SLOT] if keep_slot else []),
    )
