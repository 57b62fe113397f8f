"""The three NAV marts on a golden fixture with known results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from navspark.plans import nav, reports, staging, star
from tests.builders import d, golden_extracts


@pytest.fixture(scope="module")
def layers(spark):
    raw_fund, raw_company, aliases = golden_extracts(spark)
    stg_fund = staging.stage_funds(raw_fund, aliases)
    stg_company = staging.stage_companies(raw_company, aliases)
    dim_fund = star.dim_fund(stg_fund)
    events = star.fct_fund_event(stg_fund, dim_fund)
    valuations = star.fct_company_valuation(stg_company, dim_fund)
    fund_nav = nav.fund_nav(events)
    ownership = nav.company_nav_by_ownership(events, valuations, dim_fund)
    allocation = nav.company_nav_by_allocation(fund_nav, valuations)
    return dict(fund_nav=fund_nav, ownership=ownership, allocation=allocation)


def test_fund_nav(layers):
    rows = {(r.fund_name, r.date): r.nav for r in layers["fund_nav"].collect()}
    assert len(rows) == 16
    assert rows[("Birch Capital Partners", d("2021-07-15"))] == Decimal("10800000")
    assert rows[("Birch Capital Partners", d("2021-08-11"))] == Decimal("10500000")
    assert rows[("Cedar Ventures", d("2021-07-01"))] == Decimal("11000000")
    assert rows[("Alder Growth Fund", d("2021-06-30"))] == Decimal("70000000")
    assert rows[("Cedar Ventures", d("2021-12-31"))] == Decimal("13000000")


def test_ownership_mart(layers):
    rows = layers["ownership"].collect()
    counts = {}
    for r in rows:
        counts[r.fund_name] = counts.get(r.fund_name, 0) + 1
    assert counts == {"Alder Growth Fund": 8, "Birch Capital Partners": 49, "Cedar Ventures": 24}
    pct = {(r.fund_name, r.nav_date): r.ownership_pct for r in rows}
    assert pct[("Alder Growth Fund", d("2020-06-30"))] == 0
    assert pct[("Alder Growth Fund", d("2020-12-31"))] == 1
    assert pct[("Birch Capital Partners", d("2021-07-15"))] == Decimal("0.01")
    assert pct[("Cedar Ventures", d("2021-07-01"))] == Decimal("0.05")
    carried = {
        r.company_name: r.company_valuation
        for r in rows
        if r.fund_name == "Alder Growth Fund" and r.nav_date == d("2021-06-30")
    }
    assert carried == {"Holding 1": Decimal("5000000"), "Holding 2915": Decimal("45000000")}


def test_allocation_mart(layers):
    rows = layers["allocation"].collect()
    assert len(rows) == 59
    scale = {(r.fund_name, r.nav_date): r.scale_pct for r in rows}
    assert scale[("Cedar Ventures", d("2020-12-31"))] == Decimal("0.052083333")
    assert scale[("Cedar Ventures", d("2021-03-31"))] == Decimal("0.049107143")
    assert scale[("Birch Capital Partners", d("2021-06-30"))] == Decimal("0.01")
    nav_of = {(r.fund_name, r.company_id, r.nav_date): r.company_nav for r in rows}
    assert nav_of[("Cedar Ventures", 1, d("2020-12-31"))] == Decimal("260416.665")


def test_method_comparison_and_reconciliation(layers):
    cmp = reports.compare_nav_methods(layers["ownership"], layers["allocation"]).collect()
    assert len(cmp) == 59
    differing = {(r.fund_name, r.nav_date) for r in cmp if r.differs}
    assert sum(1 for r in cmp if r.differs) == 8
    assert differing == {("Cedar Ventures", d("2020-12-31")), ("Cedar Ventures", d("2021-03-31"))}
    rec = reports.reconcile_nav(layers["ownership"], layers["allocation"], layers["fund_nav"])
    gaps = {(r.method, r.nav_date): r.gap for r in rec.where(F.col("fund_name") == "Cedar Ventures").collect()}
    assert gaps[("allocation", d("2020-12-31"))] == Decimal("-0.064")
    assert gaps[("allocation", d("2021-03-31"))] == Decimal("0.032")
    assert gaps[("ownership", d("2020-12-31"))] == Decimal("-400000")
    assert gaps[("ownership", d("2021-03-31"))] == Decimal("200000")
    assert all(r.reconciled for r in rec.where(F.col("method") == "allocation").collect())
