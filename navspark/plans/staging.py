"""Staging: clean and type both raw extracts and standardise country.

Nothing here changes the grain: fund staging drops only rows without a fund
name, company staging drops nothing, and duplicates are kept for the
deduplicating facts downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions.numeric import ceil_whole, to_money, whole_half_away
from navspark.functions.text import (
    blank_to_null,
    is_na_sentinel,
    letters_key,
    strip_ws,
    title_case,
)
from navspark.operators.sizing import bounded_broadcast

# The lookup is a curated table; beyond this many keys it is joined without broadcast.
LOOKUP_BROADCAST_ROWS = 50_000


def country_lookup(aliases: DataFrame) -> DataFrame:
    """One row per letters-only key of ``raw_value``: the common target
    country, or NULL with ``conflict`` when the key's aliases disagree.
    Empty keys are dropped."""
    keyed = aliases.select(letters_key("raw_value").alias("key_norm"), "country_standard")
    return (
        keyed.where(F.col("key_norm") != "")
        .groupBy("key_norm")
        .agg(
            F.count(F.lit(1)).alias("n_aliases"),
            F.count_distinct("country_standard").alias("_targets"),
            F.min("country_standard").alias("_target"),
        )
        .select(
            "key_norm",
            F.when(F.col("_targets") <= 1, F.col("_target")).alias("country_standard"),
            (F.col("_targets") > 1).alias("conflict"),
            "n_aliases",
        )
    )


def lookup_conflicts(aliases: DataFrame) -> DataFrame:
    """Every alias whose letters-only key names more than one country, with the
    number of countries that the key names."""
    keyed = aliases.select(letters_key("raw_value").alias("key_norm"), "raw_value", "country_standard")
    conflicts = (
        keyed.where(F.col("key_norm") != "")
        .groupBy("key_norm")
        .agg(F.count_distinct("country_standard").alias("n_countries"))
        .where("n_countries > 1")
    )
    return keyed.join(conflicts, "key_norm").select("key_norm", "raw_value", "country_standard", "n_countries")


def join_ready_lookup(aliases: DataFrame) -> DataFrame:
    """The usable part of the lookup (keys with one target) as ``(_key,
    country)``, broadcast when its size is within bounds.  Prepare it once
    when staging many batches."""
    usable = country_lookup(aliases).where(~F.col("conflict")).select(
        F.col("key_norm").alias("_key"), F.col("country_standard").alias("country")
    )
    return bounded_broadcast(usable, LOOKUP_BROADCAST_ROWS)


def _standardise_country(df: DataFrame, raw: Column, aliases: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Add ``country``: the lookup's standard country for ``raw``'s key, else NULL."""
    usable = lookup if lookup is not None else join_ready_lookup(aliases)
    return df.withColumn("_key", letters_key(raw)).join(usable, "_key", "left").drop("_key")


def _ingested_at(ingested_at: Column | None) -> Column:
    return ingested_at if ingested_at is not None else F.current_timestamp()


def _cleaned_categories(df: DataFrame, columns: list[str], scrub_na: bool) -> DataFrame:
    """Replace each stripped category column ``_<c>`` with its staged value
    ``<c>``: title-cased, '' as NULL, and (``scrub_na``) ``n/a`` as NULL.

    Written as stacked projections so that each expensive expression is
    evaluated once per row; the optimizer keeps projections apart when
    merging them would repeat such an expression."""
    titled = df.select(
        "*",
        *[title_case(F.col(f"_{c}")).alias(f"_{c}_t") for c in columns],
        *[(F.lower(F.col(f"_{c}")) == F.lit("n/a")).alias(f"_{c}_na") for c in columns if scrub_na],
    )
    out = []
    for c in columns:
        value = blank_to_null(F.col(f"_{c}_t"))
        if scrub_na:
            value = F.when(F.coalesce(F.col(f"_{c}_na"), F.lit(False)), F.lit(None).cast("string")).otherwise(value)
        out.append(value.alias(c))
    drop = [f"_{c}" for c in columns] + [f"_{c}_t" for c in columns] + ([f"_{c}_na" for c in columns] if scrub_na else [])
    return titled.select("*", *out).drop(*drop)


def stage_funds(
    raw: DataFrame,
    aliases: DataFrame | None,
    ingested_at: Column | None = None,
    lookup: DataFrame | None = None,
    extract_time: bool = False,
) -> DataFrame:
    """Typed, cleaned fund ledger rows (``stg_fund``); with ``extract_time`` also
    ``extracted_at``, when each row's extract was taken."""
    stripped = raw.select(
        strip_ws("fund_name").alias("fund_name"),
        whole_half_away("fund_size").alias("fund_size"),
        strip_ws("transaction_type").alias("_transaction_type"),
        ceil_whole("transaction_index").alias("transaction_index"),
        F.col("transaction_date"),
        to_money("transaction_amount").alias("transaction_amount"),
        strip_ws("sector").alias("_sector"),
        strip_ws("country").alias("_country"),
        strip_ws("region").alias("_region"),
        F.col("extract_file").alias("source_filename"),
        *([F.col("extracted_at")] if extract_time else []),
    ).where(F.col("fund_name").isNotNull())
    cleaned = _cleaned_categories(stripped, ["transaction_type", "sector", "region"], scrub_na=False)
    cleaned = cleaned.withColumn("_country_raw", blank_to_null(F.col("_country"))).drop("_country")
    staged = _standardise_country(cleaned, F.col("_country_raw"), aliases, lookup)
    kept = [*STG_FUND_COLUMNS[:-1], *(["extracted_at"] if extract_time else [])]
    return staged.select(*kept, _ingested_at(ingested_at).alias("ingested_at"))


def stage_companies(
    raw: DataFrame,
    aliases: DataFrame | None,
    ingested_at: Column | None = None,
    lookup: DataFrame | None = None,
    extract_time: bool = False,
) -> DataFrame:
    """Typed, cleaned company valuation rows (``stg_company``); ``n/a``
    sentinels in sector, country and region become NULL.  With ``extract_time``
    also ``extracted_at``, when each row's extract was taken."""
    stripped = raw.select(
        strip_ws("fund_name").alias("fund_name"),
        F.col("company_id"),
        strip_ws("company_name").alias("company_name"),
        strip_ws("transaction_type").alias("_transaction_type"),
        F.col("transaction_index"),
        F.col("transaction_date"),
        to_money("transaction_amount").alias("transaction_amount"),
        strip_ws("sector").alias("_sector"),
        strip_ws("country").alias("_country"),
        strip_ws("region").alias("_region"),
        F.col("extract_file").alias("source_filename"),
        *([F.col("extracted_at")] if extract_time else []),
    )
    cleaned = _cleaned_categories(stripped, ["transaction_type"], scrub_na=False)
    cleaned = _cleaned_categories(cleaned, ["sector", "region"], scrub_na=True)
    country = F.col("_country")
    cleaned = cleaned.withColumn(
        "_country_raw", F.when(~F.coalesce(F.lower(country) == F.lit("n/a"), F.lit(False)), country)
    ).drop("_country")
    staged = _standardise_country(cleaned, F.col("_country_raw"), aliases, lookup)
    kept = [*STG_COMPANY_COLUMNS[:-1], *(["extracted_at"] if extract_time else [])]
    return staged.select(*kept, _ingested_at(ingested_at).alias("ingested_at"))


STG_FUND_COLUMNS = [
    "fund_name",
    "fund_size",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
    "source_filename",
    "ingested_at",
]
STG_COMPANY_COLUMNS = [
    "fund_name",
    "company_id",
    "company_name",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
    "country",
    "region",
    "source_filename",
    "ingested_at",
]


def fund_country_value(raw_country) -> Column:
    """The country value fund staging looks up ('' becomes NULL)."""
    return blank_to_null(strip_ws(raw_country))


def company_country_value(raw_country) -> Column:
    """The country value company staging looks up (``n/a`` becomes NULL)."""
    return F.when(~is_na_sentinel(raw_country), strip_ws(raw_country))
