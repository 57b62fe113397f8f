"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` plus
optional parameters and returns a DataFrame.

``data_dir`` holds ``fund_transactions``, ``company_transactions`` and
``country_aliases`` (and, for the generic jobs, the tables they name) as
``<name>.parquet``, or as folders of CSV extracts when the session sets
``navspark.input.format`` to ``csv``.  Jobs that publish a table write it under the output
folder (see ``navspark.sources.sinks.output_dir``), replacing it whole, and
return the stored copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.operators import checks
from navspark.operators.dedup import keep_latest
from navspark.plans import (
    anomalies,
    entities,
    history,
    investor_report,
    ledger,
    matching,
    monitoring,
    nav,
    quality,
    reporting_rhythm,
    reports,
    staging,
    star,
)
from navspark.plans.pipeline import FundPipeline
from navspark.sources.extracts import read_table
from navspark.sources.lines import parse_lines
from navspark.sources.schemas import FUND_BUSINESS_COLUMNS, RAW_FUND_SCHEMA
from navspark.sources.sinks import export_csv, join_path, output_dir, publish_view, write_table

# Stored table names.
STG_FUND = "stg_fund"
STG_COMPANY = "stg_company"
FUND_NAV = "fund_nav"
OWNERSHIP_MART = "company_nav_ownership"
ALLOCATION_MART = "company_nav_allocation"


def _store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    return write_table(df, join_path(output_dir(spark, out_dir), name))


# --- staging and star schema -------------------------------------------


def stage_fund_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and type the fund extract and store it as ``stg_fund``."""
    return _store(spark, FundPipeline(spark, data_dir).stg_fund, STG_FUND, out_dir)


def stage_company_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and type the company extract and store it as ``stg_company``."""
    return _store(spark, FundPipeline(spark, data_dir).stg_company, STG_COMPANY, out_dir)


def load_fund_extract_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the lines of fund extracts one by one.  Sound ones are stored as ``fund_line_ledger``
    and malformed ones as ``fund_line_quarantine``; returns both."""
    lines = read_table(spark, data_dir, "fund_extract_lines").where(F.coalesce(F.col("line_no") != 1, F.lit(True)))
    fields = [f for f in RAW_FUND_SCHEMA.fields if f.name in FUND_BUSINESS_COLUMNS]
    rows = parse_lines(lines.select("line_id", "extract_file", "line_no", "line"), fields)
    sound = _store(spark, rows.where("problem IS NULL").drop("problem", "malformed_line"), "fund_line_ledger", out_dir)
    malformed = _store(spark, rows.where("problem IS NOT NULL").drop(*FUND_BUSINESS_COLUMNS), "fund_line_quarantine", out_dir)
    return sound.unionByName(malformed, allowMissingColumns=True).select(*rows.columns)


def load_country_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the country lookup keyed by letters-only spelling; ``conflict``
    marks keys whose aliases name different countries."""
    return _store(spark, FundPipeline(spark, data_dir).lookup, "country_lookup", out_dir)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings that share a lookup key but name different countries."""
    return staging.lookup_conflicts(FundPipeline(spark, data_dir).aliases)


def build_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(FundPipeline(spark, data_dir).dim_fund, "dim_fund")


def build_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(FundPipeline(spark, data_dir).dim_company, "dim_company")


def build_bridge_fund_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(FundPipeline(spark, data_dir).bridge_fund_company, "bridge_fund_company")


def build_fct_fund_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(FundPipeline(spark, data_dir).fct_fund_event, "fct_fund_event")


def build_fct_company_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(FundPipeline(spark, data_dir).fct_company_valuation, "fct_company_valuation")


# --- NAV marts and their building blocks ---------------------------------


def fund_nav(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fund NAV per fund and event date, stored as ``fund_nav``."""
    return _store(spark, FundPipeline(spark, data_dir).fund_nav, FUND_NAV, out_dir)


def company_nav_by_ownership(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ownership-method company NAV, stored as ``company_nav_ownership``."""
    return _store(spark, FundPipeline(spark, data_dir).company_nav_by_ownership, OWNERSHIP_MART, out_dir)


def company_nav_by_allocation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Allocation-method company NAV, stored as ``company_nav_allocation``."""
    return _store(spark, FundPipeline(spark, data_dir).company_nav_by_allocation, ALLOCATION_MART, out_dir)


def fund_nav_with_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund NAV that counts commitments as flows too."""
    return nav.fund_nav(FundPipeline(spark, data_dir).fct_fund_event, (*nav.FLOW_TYPES, "Commitment"))


def company_nav_ownership_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership-method company NAV per company id and fund size."""
    p = FundPipeline(spark, data_dir)
    return nav.company_nav_ownership_by_id(p.fct_fund_event, p.dealt_valuations, p.dim_fund, p.large_funds)


def _dated_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, list[str]]:
    """Fund events, company valuations, the dated history of fund sizes and the large funds."""
    p = FundPipeline(spark, data_dir)
    return p.fct_fund_event, p.dealt_valuations, ledger.fund_size_history(p.dated_ledger), p.large_funds


def company_nav_dated_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership-method company NAV per company id, from the fund size in force on each date."""
    return nav.company_nav_dated_size(*_dated_facts(spark, data_dir))


def explain_nav_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What separates the sum of company NAVs by ownership from each fund's NAV."""
    events, valuations, sizes, large_funds = _dated_facts(spark, data_dir)
    allocated = nav.company_nav_by_allocation(nav.fund_nav(events), valuations, large_funds)
    return reports.explain_nav_gap(allocated, nav.company_nav_dated_size(events, valuations, sizes, large_funds))


def nav_marts_from_csv(spark: SparkSession, data_dir: str, up_to=None, out_dir: str | None = None) -> DataFrame:
    """Build and store the three NAV marts from CSV extracts in dated folders, leaving
    out folders dated after ``up_to``; returns the rows of all three.  Malformed records
    go to ``malformed_lines`` with the name of their file."""
    p = FundPipeline(spark, data_dir, fmt="csv", known_at=up_to)
    _store(spark, p.malformed, "malformed_lines", out_dir)
    marts = {
        FUND_NAV: p.fund_nav.withColumnRenamed("date", "nav_date"),
        OWNERSHIP_MART: p.company_nav_by_ownership.withColumnRenamed("company_nav", "nav"),
        ALLOCATION_MART: p.company_nav_by_allocation.withColumnRenamed("company_nav", "nav"),
    }
    rows = None
    for name, df in marts.items():
        stored = _store(spark, df, name, out_dir).withColumn("mart", F.lit(name))
        part = stored.select(
            "mart",
            "fund_name",
            (F.col("company_id") if "company_id" in df.columns else F.lit(None).cast("bigint")).alias("company_id"),
            (F.col("company_name") if "company_name" in df.columns else F.lit(None).cast("string")).alias("company_name"),
            "nav_date",
            "nav",
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def fund_valuation_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav.fund_valuation_asof(FundPipeline(spark, data_dir).fct_fund_event)


def flows_since_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav.flows_since_anchor(FundPipeline(spark, data_dir).fct_fund_event)


def cumulative_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav.cumulative_commitments(FundPipeline(spark, data_dir).fct_fund_event)


def reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return nav.reporting_dates(p.fct_fund_event, p.fct_company_valuation)


def ownership_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return nav.ownership_pct(p.fct_fund_event, p.fct_company_valuation, p.dim_fund)


def allocation_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return nav.allocation_scale(p.fund_nav, p.fct_company_valuation)


def company_valuation_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return nav.company_valuation_asof(p.fct_fund_event, p.dealt_valuations, p.large_funds)


# --- reports -------------------------------------------------------------


def latest_company_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_company_valuation(FundPipeline(spark, data_dir).fct_company_valuation)


def stale_company_valuations(spark: SparkSession, data_dir: str, max_age_days: int = 183) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    calendar = nav.reporting_dates(p.fct_fund_event, p.fct_company_valuation)
    return reports.stale_company_valuations(p.fct_company_valuation, calendar, max_age_days)


def missing_company_reports(spark: SparkSession, data_dir: str, min_share: float = 0.8, today=None) -> DataFrame:
    """Periods for which a company's valuation never arrived."""
    valuations = FundPipeline(spark, data_dir).fct_company_valuation
    return reporting_rhythm.missing_company_reports(valuations, min_share, today)


def quarter_end_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarter_end_nav(FundPipeline(spark, data_dir).fund_nav)


def nav_change_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nav_change_by_quarter(reports.quarter_end_nav(FundPipeline(spark, data_dir).fund_nav))


def fund_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly investor report: NAV bridge, unfunded commitment, multiples and return."""
    events = FundPipeline(spark, data_dir).fct_fund_event
    return investor_report.fund_quarterly_report(events, reports.quarter_end_nav(nav.fund_nav(events)))


def fund_nav_daily(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return reports.fund_nav_daily(FundPipeline(spark, data_dir).fund_nav, end)


def compare_nav_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir, materialize=True)
    ownership = nav.company_nav_by_ownership(
        p.fct_fund_event, p.fct_company_valuation, p.dim_fund, keep_valuation_date=True, large_funds=p.large_funds
    )
    return reports.compare_nav_methods(ownership, p.company_nav_by_allocation)


def reconcile_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir, materialize=True)
    return reports.reconcile_nav(p.company_nav_by_ownership, p.company_nav_by_allocation, p.fund_nav)


def fund_cashflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return reports.fund_cashflow_summary(p.dim_fund, p.fct_fund_event, p.fund_nav)


def company_exposure_across_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_exposure_across_funds(FundPipeline(spark, data_dir).company_nav_by_allocation)


def nav_by_sector_country(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return reports.nav_by_sector_country(p.stg_fund, reports.quarter_end_nav(p.fund_nav))


# --- restatement history -------------------------------------------------


def previous_extract_time(raw: DataFrame):
    """The extraction time of the second-newest extract (a scalar)."""
    times = raw.select("extracted_at").distinct().orderBy(F.col("extracted_at").desc()).limit(2).collect()
    return times[-1][0] if times else None


def fund_nav_as_known_at(spark: SparkSession, data_dir: str, known_at=None) -> DataFrame:
    """Fund NAV rebuilt from the fund extract rows taken at or before
    ``known_at`` (default: the time of the extract before the newest)."""
    if known_at is None:
        known_at = previous_extract_time(FundPipeline(spark, data_dir).raw_fund)
    return FundPipeline(spark, data_dir, known_at=known_at).fund_nav


def nav_restatement_impact(spark: SparkSession, data_dir: str, known_at=None) -> DataFrame:
    """How extracts after ``known_at`` changed previously reported fund NAV."""
    now = FundPipeline(spark, data_dir)
    if known_at is None:
        known_at = previous_extract_time(now.raw_fund)
    then = FundPipeline(spark, data_dir, known_at=known_at)
    return history.nav_restatement_impact(then.fund_nav, now.fund_nav)


def fund_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each fund had the same size."""
    return ledger.fund_size_history(FundPipeline(spark, data_dir).dated_ledger)


def nav_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract rows that make up each fund NAV."""
    return ledger.nav_lineage(FundPipeline(spark, data_dir).dated_ledger)


def nav_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each fund NAV has had, and from which extract until which."""
    return ledger.nav_version_history(FundPipeline(spark, data_dir).dated_ledger)


def superseded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return history.superseded_transactions(p.dated_ledger, p.dim_fund)


def dropped_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return history.dropped_company_rows(p.stg_company, p.dim_fund)


# --- data checks -----------------------------------------------------------


def check_not_null_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return quality.not_null_staging(p.stg_fund, p.stg_company)


def check_unique_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_dim_fund(FundPipeline(spark, data_dir).dim_fund)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_valuation_versions(FundPipeline(spark, data_dir).stg_company)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return quality.accepted_values(p.stg_fund, p.stg_company, p.fct_fund_event)


def check_orphan_company_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return quality.orphan_company_funds(p.stg_company, p.stg_fund)


def match_orphan_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known fund that each unknown fund name of the company extract most likely means."""
    p = FundPipeline(spark, data_dir)
    return matching.match_orphan_funds(quality.orphan_company_funds(p.stg_company, p.stg_fund), p.stg_fund)


def check_sign_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sign_by_type(FundPipeline(spark, data_dir).stg_fund)


def check_date_bounds(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return quality.date_bounds(p.stg_fund, p.stg_company, today)


def check_company_id_name_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.company_id_name_one_to_one(FundPipeline(spark, data_dir).stg_company)


def check_fund_name_size_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fund_name_size_one_to_one(FundPipeline(spark, data_dir).stg_fund)


def check_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return quality.positive_values(p.stg_fund, p.stg_company)


def failing_rows_quarantine(spark: SparkSession, data_dir: str, today=None, out_dir: str | None = None) -> DataFrame:
    """Store every staged row that breaks a row rule in ``quarantine``."""
    p = FundPipeline(spark, data_dir)
    return _store(spark, quality.quarantine(p.stg_fund, p.stg_company, today), "quarantine", out_dir)


def run_data_checks(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """All 62 declared checks over every layer, one row per check."""
    p = FundPipeline(spark, data_dir, materialize=True)
    return quality.run_data_checks(
        p.stg_fund,
        p.stg_company,
        p.dim_fund,
        p.dim_company,
        p.bridge_fund_company,
        p.fct_fund_event,
        p.fct_company_valuation,
        p.fund_nav,
        p.company_nav_by_ownership,
        p.company_nav_by_allocation,
        today,
    )


def data_check_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Failures of every data check as of each extract.  The history is kept under ``root``, by
    default a folder of its own for each ``data_dir``, and a new extract only adds to it."""
    from navspark.streaming.check_log import update_check_log

    p = FundPipeline(spark, data_dir)
    folder = hashlib.sha1(p.data_dir.encode()).hexdigest()
    root = root or join_path(output_dir(spark), "data_check_history", folder)
    return update_check_log(p.raw_fund, p.raw_company, p.aliases, root)


# --- extract monitoring ----------------------------------------------------


def _sources(p: FundPipeline) -> dict[str, DataFrame]:
    return {monitoring.FUND_SOURCE: p.raw_fund, monitoring.COMPANY_SOURCE: p.raw_company}


def check_freshness(spark: SparkSession, data_dir: str, as_of=None, max_age_days: int = 45) -> DataFrame:
    return monitoring.freshness(_sources(FundPipeline(spark, data_dir)), as_of, max_age_days)


def volume_drift(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return monitoring.volume_drift(_sources(FundPipeline(spark, data_dir)), threshold)


def late_arrivals(spark: SparkSession, data_dir: str, max_lag_days: int = 62) -> DataFrame:
    return monitoring.late_arrivals(_sources(FundPipeline(spark, data_dir)), max_lag_days)


def duplicate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.duplicate_rows(_sources(FundPipeline(spark, data_dir)))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return monitoring.lookup_coverage(p.raw_fund, p.raw_company, p.lookup)


def country_standardization_map(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return monitoring.country_standardization_map(p.raw_fund, p.raw_company, p.lookup)


def clean_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return monitoring.clean_category_values(p.raw_fund, p.raw_company)


def fund_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    return monitoring.fund_name_variants(p.raw_fund, p.raw_company)


def approx_distinct_companies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_distinct_companies_by_month(FundPipeline(spark, data_dir).raw_company)


def valuation_quantiles_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.valuation_quantiles_by_quarter(FundPipeline(spark, data_dir).fct_company_valuation)


def valuation_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    p = FundPipeline(spark, data_dir)
    candidates = star.valuation_candidates(p.stg_company, p.dim_fund, keep_slot=True, large_funds=p.large_funds)
    return anomalies.valuation_anomalies(p.dealt_valuations, candidates)


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.company_entities(FundPipeline(spark, data_dir).stg_company)


# --- generic operators on other tables -------------------------------------


def keep_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest row of each event id (keep-latest on ``events``)."""
    events = read_table(spark, data_dir, "events")
    order = [
        F.col("ts").desc_nulls_last(),
        F.col("value").desc_nulls_last(),
        F.col("props").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
    ]
    return keep_latest(events, ["event_id"], order).select("event_id", "ts", "user_id", "event_type", "value", "props")


def volume_drift_events(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Daily event volume with the change from the previous active day."""
    from pyspark.sql import Window

    daily = (
        read_table(spark, data_dir, "events")
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    # One row per active day: a small table, ordered in a single window.
    prev = F.lag("n_events").over(Window.orderBy("day"))
    change = F.col("n_events").cast("double") / F.col("prev_n").cast("double") - F.lit(1.0)
    return (
        daily.withColumn("prev_n", prev)
        .withColumn("change", change)
        .withColumn("drifted", F.coalesce(F.abs(F.col("change")) > threshold, F.lit(False)))
    )


def check_one_to_one_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part keys with several names and part names with several keys."""
    return checks.one_to_one(read_table(spark, data_dir, "part"), "p_partkey", "p_name")


# --- full rebuild and export -----------------------------------------------


def nightly_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, today=None) -> DataFrame:
    """Rebuild every stored table from the raw extracts in dependency order,
    then run all data checks and store their report.

    Each layer is stored whole and read back before the next one uses it, so
    later layers start from stored tables (no recomputation, short lineage)
    and a rerun after a stop replaces everything with the same content.
    Failing checks are reported, never raised.  Returns one row per table
    with its row count."""
    p = FundPipeline(spark, data_dir)

    def store(df: DataFrame, name: str, view: bool = False) -> DataFrame:
        stored = _store(spark, df, name, out_dir)
        return publish_view(stored, name) if view else stored

    stg_fund = store(p.stg_fund, STG_FUND)
    stg_company = store(p.stg_company, STG_COMPANY)
    dim_fund = store(star.dim_fund(stg_fund), "dim_fund", view=True)
    dim_company = store(star.dim_company(stg_company), "dim_company", view=True)
    large = p.large_funds
    bridge = store(star.bridge_fund_company(stg_company, dim_fund, large_funds=large), "bridge_fund_company", view=True)
    fct_fund = store(star.fct_fund_event(stg_fund, dim_fund), "fct_fund_event", view=True)
    fct_company = store(
        star.fct_company_valuation(stg_company, dim_fund, large_funds=large), "fct_company_valuation", view=True
    )
    fund_nav_df = store(nav.fund_nav(fct_fund), FUND_NAV)
    ownership = store(nav.company_nav_by_ownership(fct_fund, fct_company, dim_fund, large_funds=large), OWNERSHIP_MART)
    allocation = store(nav.company_nav_by_allocation(fund_nav_df, fct_company), ALLOCATION_MART)
    store(
        quality.run_data_checks(
            stg_fund, stg_company, dim_fund, dim_company, bridge, fct_fund, fct_company,
            fund_nav_df, ownership, allocation, today,
        ),
        "data_check_report",
    )
    tables = [
        (STG_FUND, stg_fund),
        (STG_COMPANY, stg_company),
        ("dim_fund", dim_fund),
        ("dim_company", dim_company),
        ("bridge_fund_company", bridge),
        ("fct_fund_event", fct_fund),
        ("fct_company_valuation", fct_company),
        (FUND_NAV, fund_nav_df),
        (OWNERSHIP_MART, ownership),
        (ALLOCATION_MART, allocation),
    ]
    counts = None
    for name, df in tables:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


MART_ORDER = {
    FUND_NAV: ["fund_name", "date"],
    OWNERSHIP_MART: ["fund_name", "nav_date", "company_name"],
    ALLOCATION_MART: ["fund_name", "nav_date", "company_id"],
}


def export_marts_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three NAV marts as sorted CSV with a header row under
    ``<output>/export/<mart>``; returns the data rows written per mart."""
    p = FundPipeline(spark, data_dir, materialize=True)
    marts = {
        FUND_NAV: p.fund_nav,
        OWNERSHIP_MART: p.company_nav_by_ownership,
        ALLOCATION_MART: p.company_nav_by_allocation,
    }
    root = join_path(output_dir(spark, out_dir), "export")
    rows = [(name, export_csv(df, join_path(root, name), MART_ORDER[name])) for name, df in marts.items()]
    return spark.createDataFrame(rows, "mart string, rows bigint")


# --- incremental load ------------------------------------------------------


def incremental_extract_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load both extracts file by file into upserted facts under ``root``
    (default ``<output>/incremental``); returns the stored fund event fact.
    Rerunning skips files already in the load log."""
    from navspark.streaming.incremental import incremental_load

    p = FundPipeline(spark, data_dir)
    root = root or join_path(output_dir(spark), "incremental")
    store = incremental_load(p.raw_fund, p.raw_company, p.aliases, root)
    return store.fund_fact()
