"""One small case per cleaning, deduplication and NAV rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from navspark.plans import nav, staging, star
from tests.builders import aliases, company_rows, d, fund_rows

F1 = "Fund One"


def _fund_nav(spark, rows):
    raw = fund_rows(spark, [(F1, 100.0, *r) for r in rows])
    stg = staging.stage_funds(raw, aliases(spark))
    return {(r.date.isoformat()): r.nav for r in nav.fund_nav(star.fct_fund_event(stg)).collect()}


def test_staging_cleans_fund_fields(spark):
    raw = fund_rows(
        spark,
        [
            ("  Fund One\t", 2.5, "  cALL ", 1.00000021, d("2021-01-31"), 10.0, " N/A ", "N.L.", "north-east asia"),
            ("Fund Two", float("nan"), "", float("nan"), d("2021-01-31"), 1e16, "private equity ", "congo", ""),
            (None, 1.0, "Call", 1.0, d("2021-01-31"), 1.0, "x", "x", "x"),
            ("  ", -2.5, "Valuation", 1.0, None, None, None, " germany", None),
        ],
    )
    rows = {r.fund_name: r for r in staging.stage_funds(raw, aliases(spark)).collect()}
    assert set(rows) == {"Fund One", "Fund Two", ""}
    one = rows["Fund One"]
    assert (one.fund_size, one.transaction_type, one.transaction_index) == (3, "Call", 2)
    assert (one.sector, one.country, one.region) == ("N/A", "Netherlands", "North-East Asia")
    two = rows["Fund Two"]
    assert two.fund_size is None and two.transaction_index is None and two.transaction_amount is None
    assert two.transaction_type is None and two.region is None
    assert two.sector == "Private Equity" and two.country is None  # 'congo' maps to two countries
    assert rows[""].fund_size == -3 and rows[""].country == "Germany"


def test_staging_scrubs_company_sentinels(spark):
    raw = company_rows(
        spark,
        [(" Fund One ", 7, " Acme ", "valuation", 1, d("2021-01-31"), 5.0, " N/A ", "n/a", "N/a"), (None, None, None, None, None, None, None)],
    )
    rows = staging.stage_companies(raw, aliases(spark)).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.fund_name == "Fund One"][0]
    assert (first.company_name, first.transaction_type, first.sector, first.country, first.region) == (
        "Acme", "Valuation", None, None, None
    )


def test_restatement_and_same_day_calls_keep_one_version(spark):
    navs = _fund_nav(
        spark,
        [
            ("Valuation", 1.0, d("2021-01-31"), 100.0),
            ("Valuation", 2.0, d("2021-01-31"), 90.0),
            ("Call", 1.0, d("2021-02-10"), 5.0),
            ("Call", 2.0, d("2021-02-10"), 7.0),
        ],
    )
    assert navs == {"2021-01-31": Decimal("90"), "2021-02-10": Decimal("97")}


def test_flow_on_anchor_day_is_not_added(spark):
    navs = _fund_nav(
        spark,
        [
            ("Valuation", 1.0, d("2021-01-31"), 100.0),
            ("Call", 1.0, d("2021-01-31"), 10.0),
            ("Call", 1.0, d("2021-02-28"), 5.0),
        ],
    )
    assert navs == {"2021-01-31": Decimal("100"), "2021-02-28": Decimal("105")}


def test_dates_before_first_valuation_and_commitment_only_dates(spark):
    navs = _fund_nav(
        spark,
        [
            ("Call", 1.0, d("2021-01-15"), 10.0),
            ("Valuation", 1.0, d("2021-01-31"), 100.0),
            ("Commitment", 1.0, d("2021-02-28"), 50.0),
        ],
    )
    assert navs == {"2021-01-31": Decimal("100"), "2021-02-28": Decimal("100")}


def test_null_anchor_amount_has_no_fallback(spark):
    navs = _fund_nav(
        spark,
        [
            ("Valuation", 1.0, d("2021-01-31"), 100.0),
            ("Valuation", 1.0, d("2021-02-28"), None),
            ("Call", 1.0, d("2021-03-15"), 5.0),
        ],
    )
    assert navs == {"2021-01-31": Decimal("100")}


def test_undated_valuation_never_anchors(spark):
    assert _fund_nav(spark, [("Valuation", 1.0, None, 100.0), ("Call", 1.0, d("2021-01-31"), 5.0)]) == {}


def test_wrong_sign_distribution_is_added_as_stored(spark):
    navs = _fund_nav(
        spark, [("Valuation", 1.0, d("2021-01-31"), 100.0), ("Distribution", 1.0, d("2021-02-10"), 10.0)]
    )
    assert navs["2021-02-10"] == Decimal("110")


def _ownership(spark, fund_sizes, commitment):
    funds = [(F1, s, "Commitment", 1.0, d("2021-01-31"), commitment) for s in fund_sizes] + [
        (F1, fund_sizes[0], "Valuation", 1.0, d("2021-01-31"), 100.0)
    ]
    stg = staging.stage_funds(fund_rows(spark, funds), aliases(spark))
    comp = staging.stage_companies(
        company_rows(spark, [(F1, 1, "Acme", "Valuation", 1, d("2021-01-31"), 40.0)]), aliases(spark)
    )
    dim = star.dim_fund(stg)
    return nav.company_nav_by_ownership(star.fct_fund_event(stg), star.fct_company_valuation(comp, dim), dim)


def test_bad_sizes_give_zero_ownership_and_over_commitment_is_not_capped(spark):
    rows = _ownership(spark, [0.0, -1.0, None], 50.0).collect()
    assert sorted(r.ownership_pct for r in rows) == [0, 0, 0]
    over = _ownership(spark, [100.0], 150.0).collect()
    assert [(r.ownership_pct, r.company_nav) for r in over] == [(Decimal("1.5"), Decimal("60"))]


def test_two_sizes_double_ownership_rows(spark):
    rows = _ownership(spark, [100.0, 200.0], 50.0).collect()
    assert sorted(r.ownership_pct for r in rows) == [Decimal("0.25"), Decimal("0.5")]


def test_stale_company_is_carried_by_ownership_but_not_allocated(spark):
    funds = fund_rows(
        spark,
        [
            (F1, 100.0, "Commitment", 1.0, d("2021-01-31"), 100.0),
            (F1, 100.0, "Valuation", 1.0, d("2021-01-31"), 10.0),
            (F1, 100.0, "Valuation", 1.0, d("2021-02-28"), 12.0),
        ],
    )
    comps = company_rows(
        spark,
        [
            (F1, 1, "X", "Valuation", 1, d("2021-01-31"), 4.0),
            (F1, 2, "Y", "Valuation", 1, d("2021-01-31"), 6.0),
            (F1, 2, "Y", "Valuation", 1, d("2021-02-28"), 8.0),
        ],
    )
    stg_f = staging.stage_funds(funds, aliases(spark))
    stg_c = staging.stage_companies(comps, aliases(spark))
    dim = star.dim_fund(stg_f)
    events, vals = star.fct_fund_event(stg_f), star.fct_company_valuation(stg_c, dim)
    own = nav.company_nav_by_ownership(events, vals, dim).where(F.col("nav_date") == d("2021-02-28")).collect()
    assert sorted((r.company_name, r.company_valuation) for r in own) == [("X", Decimal("4")), ("Y", Decimal("8"))]
    alloc = nav.company_nav_by_allocation(nav.fund_nav(events), vals).where(F.col("nav_date") == d("2021-02-28"))
    assert [(r.company_name, r.company_nav) for r in alloc.collect()] == [("Y", Decimal("12"))]


def test_zero_total_valuation_drops_the_date(spark):
    funds = fund_rows(spark, [(F1, 100.0, "Valuation", 1.0, d("2021-01-31"), 10.0)])
    comps = company_rows(
        spark,
        [(F1, 1, "X", "Valuation", 1, d("2021-01-31"), 5.0), (F1, 2, "Y", "Valuation", 1, d("2021-01-31"), -5.0)],
    )
    stg_f = staging.stage_funds(funds, aliases(spark))
    vals = star.fct_company_valuation(staging.stage_companies(comps, aliases(spark)), star.dim_fund(stg_f))
    assert nav.company_nav_by_allocation(nav.fund_nav(star.fct_fund_event(stg_f)), vals).count() == 0


def test_orphan_company_rows_stay_out_of_fact_and_bridge(spark):
    funds = fund_rows(spark, [(F1, 100.0, "Valuation", 1.0, d("2021-01-31"), 10.0)])
    comps = company_rows(
        spark,
        [(F1, 1, "X", "Valuation", 1, d("2021-01-31"), 5.0), ("Fund Onee", 2, "Y", "Valuation", 1, d("2021-01-31"), 6.0)],
    )
    stg_f = staging.stage_funds(funds, aliases(spark))
    stg_c = staging.stage_companies(comps, aliases(spark))
    dim = star.dim_fund(stg_f)
    assert star.dim_company(stg_c).count() == 2
    assert [r.company_id for r in star.fct_company_valuation(stg_c, dim).collect()] == [1]
    assert [r.company_id for r in star.bridge_fund_company(stg_c, dim).collect()] == [1]
