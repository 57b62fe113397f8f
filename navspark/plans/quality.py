"""Data-quality checks over every layer of the pipeline.

Row rules (not null, accepted values, positive, date bounds, sign by type)
are named predicates over staged rows.  They drive the per-check reports,
the quarantine of failing rows, the streaming monitor and the 62-check run,
where the row rules of each table are fused into one aggregation pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions.numeric import plain_number_text
from navspark.operators import checks

FUND_TYPES = ["Valuation", "Commitment", "Call", "Distribution"]
FUND_SECTORS = ["Venture Capital", "Private Equity"]
COMPANY_TYPES = ["Valuation"]
START_DATE = dt.date(2020, 1, 1)

FUND_REQUIRED = [
    "fund_name",
    "fund_size",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
    "sector",
]
COMPANY_REQUIRED = [
    "fund_name",
    "company_id",
    "company_name",
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
]


def today_col(today: dt.date | str | None) -> Column:
    return F.current_date() if today is None else F.lit(today).cast("date")


def sign_breaks(type_col="transaction_type", amount_col="transaction_amount") -> Column:
    """A Distribution must be below 0; a Valuation, Commitment or Call above 0."""
    t, a = F.col(type_col), F.col(amount_col)
    return a.isNotNull() & (
        ((t == "Distribution") & (a >= 0)) | (t.isin("Valuation", "Commitment", "Call") & (a <= 0))
    )


def _outside(col: str, accepted: list[str]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(accepted)


def _not_positive(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) <= 0)


def _date_rules(today) -> list[tuple[str, Column]]:
    d = F.col("transaction_date")
    return [
        ("date_before_start", d.isNotNull() & (d < F.lit(START_DATE))),
        ("date_after_today", d.isNotNull() & (d > today_col(today))),
    ]


def fund_row_rules(today=None) -> list[tuple[str, Column]]:
    """Named predicates that are true when a staged fund row breaks the rule."""
    return (
        [(f"missing_{c}", F.col(c).isNull()) for c in FUND_REQUIRED]
        + [
            ("type_not_accepted", _outside("transaction_type", FUND_TYPES)),
            ("sector_not_accepted", _outside("sector", FUND_SECTORS)),
            ("sign_by_type", sign_breaks()),
            ("size_not_positive", _not_positive("fund_size")),
            ("index_not_positive", _not_positive("transaction_index")),
        ]
        + _date_rules(today)
    )


def company_row_rules(today=None) -> list[tuple[str, Column]]:
    """Named predicates that are true when a staged company row breaks the rule."""
    return (
        [(f"missing_{c}", F.col(c).isNull()) for c in COMPANY_REQUIRED]
        + [
            ("type_not_accepted", _outside("transaction_type", COMPANY_TYPES)),
            ("index_not_positive", _not_positive("transaction_index")),
            ("amount_not_positive", _not_positive("transaction_amount")),
        ]
        + _date_rules(today)
    )


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules a row breaks."""
    return F.array_sort(F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules])))


# --- individual checks ----------------------------------------------------


def not_null_staging(stg_fund: DataFrame, stg_company: DataFrame) -> DataFrame:
    return checks.null_counts(stg_fund, FUND_REQUIRED, "stg_fund").unionByName(
        checks.null_counts(stg_company, COMPANY_REQUIRED, "stg_company")
    )


def unique_dim_fund(dim_fund: DataFrame) -> DataFrame:
    out = None
    for c in ("fund_sk", "fund_name"):
        rep = checks.repeated_values(dim_fund, c).select(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "occurrences"
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def unique_valuation_versions(stg_company: DataFrame) -> DataFrame:
    keys = ["fund_name", "company_id", "transaction_date", "transaction_index"]
    return checks.repeated_combinations(
        stg_company.where(F.col("transaction_type") == "Valuation"),
        keys,
        [F.count_distinct("transaction_amount").alias("distinct_amounts")],
    ).select(*keys, "occurrences", "distinct_amounts")


def accepted_values(stg_fund: DataFrame, stg_company: DataFrame, fct_fund_event: DataFrame) -> DataFrame:
    parts = [
        ("stg_fund", "transaction_type", stg_fund, FUND_TYPES),
        ("stg_fund", "sector", stg_fund, FUND_SECTORS),
        ("stg_company", "transaction_type", stg_company, COMPANY_TYPES),
        ("fct_fund_event", "transaction_type", fct_fund_event, FUND_TYPES),
    ]
    out = None
    for table, col, df, accepted in parts:
        bad = checks.values_outside(df, col, accepted).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "failures"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def orphan_company_funds(stg_company: DataFrame, stg_fund: DataFrame) -> DataFrame:
    # Counted before the join, so that a fund with many rows is one row there.
    counts = stg_company.groupBy("fund_name").agg(F.count(F.lit(1)).alias("failures"))
    return checks.orphans(counts, "fund_name", stg_fund, "fund_name")


def sign_by_type(stg_fund: DataFrame) -> DataFrame:
    return stg_fund.where(sign_breaks()).select(
        "fund_name",
        "transaction_type",
        "transaction_date",
        "transaction_index",
        "transaction_amount",
        "source_filename",
    )


def date_bounds(stg_fund: DataFrame, stg_company: DataFrame, today=None) -> DataFrame:
    def bounded(df: DataFrame, table: str) -> DataFrame:
        d = F.col("transaction_date")
        bound = F.when(d < F.lit(START_DATE), "before_start").when(d > today_col(today), "after_today")
        return df.select(
            F.lit(table).alias("table_name"), "fund_name", "transaction_date", "source_filename", bound.alias("bound")
        ).where(F.col("bound").isNotNull())

    return bounded(stg_fund, "stg_fund").unionByName(bounded(stg_company, "stg_company"))


def company_id_name_one_to_one(stg_company: DataFrame) -> DataFrame:
    return checks.one_to_one(stg_company, "company_id", "company_name")


def fund_name_size_one_to_one(stg_fund: DataFrame) -> DataFrame:
    return checks.one_to_one(stg_fund, "fund_name", "fund_size")


def positive_values(stg_fund: DataFrame, stg_company: DataFrame) -> DataFrame:
    parts = [
        ("fund_size_positive", stg_fund, "fund_size"),
        ("fund_index_positive", stg_fund, "transaction_index"),
        ("company_index_positive", stg_company, "transaction_index"),
        ("company_amount_positive", stg_company, "transaction_amount"),
    ]
    out = None
    for rule, df, col in parts:
        bad = df.where(_not_positive(col)).select(
            F.lit(rule).alias("rule"),
            "fund_name",
            "transaction_date",
            "source_filename",
            plain_number_text(F.col(col)).alias("value"),
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def quarantine(stg_fund: DataFrame, stg_company: DataFrame, today=None) -> DataFrame:
    """Every staged row breaking at least one row rule, with the sorted
    names of all the rules it breaks."""

    def tagged(df: DataFrame, table: str, rules, company_id: Column) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            "fund_name",
            company_id.alias("company_id"),
            "transaction_type",
            "transaction_index",
            "transaction_date",
            "transaction_amount",
            "source_filename",
            broken_rules(rules).alias("rules"),
        ).where(F.size("rules") > 0)

    return tagged(stg_fund, "stg_fund", fund_row_rules(today), F.lit(None).cast("bigint")).unionByName(
        tagged(stg_company, "stg_company", company_row_rules(today), F.col("company_id"))
    )


def rule_failures_by_file(stg: DataFrame, rules, source: str) -> DataFrame:
    """Failure counts per (source, extract file, rule); a row breaking two
    rules counts under both.  Zero counts are dropped."""
    per_file = stg.groupBy("source_filename").agg(
        *[F.count_if(pred).alias(name) for name, pred in rules]
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return (
        per_file.selectExpr("source_filename", f"stack({len(rules)}, {pairs}) as (rule, failures)")
        .where("failures > 0")
        .select(F.lit(source).alias("source"), F.col("source_filename").alias("extract_file"), "rule", F.col("failures").cast("bigint"))
    )


# --- the full check run ---------------------------------------------------


def _row_check_counts(df: DataFrame, table: str, specs: list[tuple[str, str, str, Column]]) -> DataFrame:
    """Fuse row-level checks of one table into one aggregation pass.
    ``specs``: (check_name, check_type, column_name, failing-row predicate)."""
    agg = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, _, pred) in enumerate(specs)])
    rows = ", ".join(
        f"'{name}', '{kind}', '{col}', c{i}" for i, (name, kind, col, _) in enumerate(specs)
    )
    return agg.selectExpr(f"stack({len(specs)}, {rows}) as (check_name, check_type, column_name, failures)").select(
        F.lit(table).alias("table_name"), "check_name", "check_type", "column_name", F.col("failures").cast("bigint")
    )


def _count_rows(df: DataFrame, table: str, name: str, kind: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check_name"),
        F.lit(kind).alias("check_type"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def _orphan_rows(child: DataFrame, column: str, parent: DataFrame, table: str, name: str) -> DataFrame:
    """Count the rows of ``child`` whose ``column`` isn't in ``parent``.

    They are counted by value before the join, so that no whole table is shuffled for it."""
    counts = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    failures = F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures")
    return checks.orphans(counts, column, parent, column).agg(failures).select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("check_name"),
        F.lit("relationships").alias("check_type"),
        F.lit(column).alias("column_name"),
        "failures",
    )


def _not_null_specs(table_cols: list[str]) -> list[tuple[str, str, str, Column]]:
    return [(f"not_null_{c}", "not_null", c, F.col(c).isNull()) for c in table_cols]


def run_data_checks(
    stg_fund: DataFrame,
    stg_company: DataFrame,
    dim_fund: DataFrame,
    dim_company: DataFrame,
    bridge: DataFrame,
    fct_fund_event: DataFrame,
    fct_company_valuation: DataFrame,
    fund_nav: DataFrame,
    ownership: DataFrame,
    allocation: DataFrame,
    today=None,
) -> DataFrame:
    """All 62 declared checks.  One row per check: table_name, check_name,
    check_type, column_name, failures (rows the check returns) and passed."""
    t = today_col(today)
    d = F.col("transaction_date")
    date_specs = [
        ("date_on_or_after_2020", "expression", "transaction_date", d.isNotNull() & (d < F.lit(START_DATE))),
        ("date_not_in_future", "expression", "transaction_date", d.isNotNull() & (d > t)),
    ]
    parts = [
        _row_check_counts(
            stg_company,
            "stg_company",
            _not_null_specs(COMPANY_REQUIRED)
            + [
                ("index_positive", "expression", "transaction_index", _not_positive("transaction_index")),
                ("amount_positive", "expression", "transaction_amount", _not_positive("transaction_amount")),
            ]
            + date_specs,
        ),
        _count_rows(
            checks.values_outside(stg_company, "transaction_type", COMPANY_TYPES),
            "stg_company", "accepted_transaction_type", "accepted_values", "transaction_type",
        ),
        _orphan_rows(stg_company, "fund_name", stg_fund, "stg_company", "fund_name_in_stg_fund"),
        _count_rows(
            checks.one_to_one(stg_company, "company_id", "company_name"),
            "stg_company", "company_id_name_one_to_one", "one_to_one", "company_id,company_name",
        ),
        _row_check_counts(
            stg_fund,
            "stg_fund",
            _not_null_specs(FUND_REQUIRED)
            + [
                ("size_positive", "expression", "fund_size", _not_positive("fund_size")),
                ("index_positive", "expression", "transaction_index", _not_positive("transaction_index")),
                ("sign_by_type", "expression", "transaction_amount", sign_breaks()),
            ]
            + date_specs,
        ),
        _count_rows(
            checks.values_outside(stg_fund, "transaction_type", FUND_TYPES),
            "stg_fund", "accepted_transaction_type", "accepted_values", "transaction_type",
        ),
        _count_rows(
            checks.values_outside(stg_fund, "sector", FUND_SECTORS),
            "stg_fund", "accepted_sector", "accepted_values", "sector",
        ),
        _count_rows(
            checks.one_to_one(stg_fund, "fund_name", "fund_size"),
            "stg_fund", "fund_name_size_one_to_one", "one_to_one", "fund_name,fund_size",
        ),
        _row_check_counts(dim_fund, "dim_fund", _not_null_specs(["fund_sk", "fund_name"])),
        _count_rows(checks.repeated_values(dim_fund, "fund_sk"), "dim_fund", "unique_fund_sk", "unique", "fund_sk"),
        _count_rows(checks.repeated_values(dim_fund, "fund_name"), "dim_fund", "unique_fund_name", "unique", "fund_name"),
        _row_check_counts(dim_company, "dim_company", _not_null_specs(["company_id", "company_name"])),
        _count_rows(
            checks.repeated_values(dim_company, "company_id"), "dim_company", "unique_company_id", "unique", "company_id"
        ),
        _count_rows(
            checks.repeated_combinations(bridge, ["fund_sk", "company_id"]),
            "bridge_fund_company", "unique_fund_company", "unique_combination", "fund_sk,company_id",
        ),
        _orphan_rows(bridge, "fund_sk", dim_fund, "bridge_fund_company", "fund_sk_in_dim_fund"),
        _orphan_rows(bridge, "company_id", dim_company, "bridge_fund_company", "company_id_in_dim_company"),
        _orphan_rows(fct_fund_event, "fund_sk", dim_fund, "fct_fund_event", "fund_sk_in_dim_fund"),
        _count_rows(
            checks.values_outside(fct_fund_event, "transaction_type", FUND_TYPES),
            "fct_fund_event", "accepted_transaction_type", "accepted_values", "transaction_type",
        ),
        _orphan_rows(fct_company_valuation, "fund_name", dim_fund, "fct_company_valuation", "fund_name_in_dim_fund"),
        _orphan_rows(fct_company_valuation, "company_id", dim_company, "fct_company_valuation", "company_id_in_dim_company"),
        _row_check_counts(fund_nav, "fund_nav", _not_null_specs(["fund_name", "date", "nav"])),
        _row_check_counts(
            ownership,
            "company_nav_ownership",
            _not_null_specs(["fund_name", "nav_date", "company_nav"])
            + [("company_nav_non_negative", "expression", "company_nav", F.col("company_nav") < 0)],
        ),
        _row_check_counts(
            allocation,
            "company_nav_allocation",
            _not_null_specs(
                [
                    "fund_name",
                    "company_id",
                    "company_name",
                    "nav_date",
                    "company_valuation",
                    "fund_nav",
                    "total_company_valuation",
                    "scale_pct",
                    "company_nav",
                ]
            )
            + [
                ("company_valuation_non_negative", "expression", "company_valuation", F.col("company_valuation") < 0),
                ("scale_pct_non_negative", "expression", "scale_pct", F.col("scale_pct") < 0),
                ("company_nav_non_negative", "expression", "company_nav", F.col("company_nav") < 0),
            ],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
