"""Ledger history, investor report and fund name matching against hand-worked rows,
brute force and the laws that tie them to the fund NAV."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from navspark import jobs
from navspark.plans import history, investor_report, ledger, matching, nav, reporting_rhythm, reports, staging, star
from navspark.plans.pipeline import FundPipeline
from tests.builders import aliases, company_rows, d, fund_rows
from tests.compare import rows_of
from tests.conftest import data_dir

SMALL = "sf0.001"
PLACE = ("Private Equity", "Germany", "Europe")
MARCH = ("march.csv", dt.datetime(2022, 3, 1))
APRIL = ("april.csv", dt.datetime(2022, 4, 1))
MAY = ("may.csv", dt.datetime(2022, 5, 1))


def staged(spark, rows):
    return staging.stage_funds(fund_rows(spark, rows), aliases(spark), extract_time=True)


@pytest.fixture(scope="module")
def pipe(spark):
    return FundPipeline(spark, data_dir(SMALL))


def test_fund_size_history(spark):
    def row(size, date, extract):
        return ("Alder", size, "Call", 1.0, d(date) if date else None, 5.0, *PLACE, *extract)

    rows = [
        row(100.0, "2021-01-01", MARCH),
        row(200.0, "2021-02-01", MARCH),
        row(100.0, "2021-02-01", APRIL),  # The newer extract corrects the size.
        row(300.0, "2021-03-01", MARCH),
        row(250.0, "2021-03-01", MARCH),  # One extract disagrees with itself.
        row(None, "2021-04-01", MARCH),
        row(900.0, None, MARCH),
        row(100.0, "2021-05-01", MARCH),
    ]
    got = ledger.fund_size_history(staged(spark, rows)).collect()
    assert rows_of(got) == rows_of(
        [
            ("Alder", 100, d("2021-01-01"), d("2021-03-01")),
            ("Alder", 300, d("2021-03-01"), d("2021-05-01")),
            ("Alder", 100, d("2021-05-01"), None),
        ]
    )


def test_nav_versions_of_a_value_that_changes_and_returns(spark):
    def value(index, amount, extract):
        return ("Alder", 100.0, "Valuation", index, d("2021-12-31"), amount, *PLACE, *extract)

    rows = [value(1.0, 10.0, MARCH), value(2.0, 12.0, APRIL), value(3.0, 10.0, MAY)]
    got = ledger.nav_version_history(staged(spark, rows)).collect()
    date = d("2021-12-31")
    assert rows_of(got) == rows_of(
        [
            ("Alder", date, MARCH[1], APRIL[1], Decimal(10)),
            ("Alder", date, APRIL[1], MAY[1], Decimal(12)),
            ("Alder", date, MAY[1], None, Decimal(10)),
        ]
    )


def test_nav_versions_give_the_nav_known_at_any_time(spark, pipe):
    versions = jobs.nav_version_history(spark, data_dir(SMALL)).collect()
    times = sorted(r[0] for r in pipe.raw_fund.select("extracted_at").distinct().collect())
    for moment in (times[0], times[len(times) // 2], times[len(times) // 2] + dt.timedelta(days=3), times[-1]):
        standing = [
            (v.fund_name, v.date, v.nav)
            for v in versions
            if v.known_from <= moment and (v.known_to is None or v.known_to > moment)
        ]
        assert rows_of(standing) == rows_of(jobs.fund_nav_as_known_at(spark, data_dir(SMALL), moment).collect())


def test_nav_lineage_adds_up(spark, pipe):
    sums, anchors = defaultdict(Decimal), defaultdict(int)
    for r in jobs.nav_lineage(spark, data_dir(SMALL)).collect():
        sums[r.fund_name, r.nav_date] += r.transaction_amount
        anchors[r.fund_name, r.nav_date] += r.role == "anchor"
    assert dict(sums) == {(r.fund_name, r.date): r.nav for r in pipe.fund_nav.collect()}
    assert set(anchors.values()) == {1}


def test_nav_lineage_names_the_newest_of_equal_rows(spark):
    same = ("Alder", 100.0, "Valuation", 1.0, d("2021-12-31"), 10.0, *PLACE)
    got = ledger.nav_lineage(staged(spark, [(*same, *APRIL), (*same, *MAY), (*same, *MARCH)])).collect()
    assert [r.source_filename for r in got] == ["may.csv"]


def test_nav_with_commitments_adds_commitments_after_the_anchor(spark):
    rows = [
        ("Alder", 100.0, "Valuation", 1.0, d("2021-01-01"), 10.0),
        ("Alder", 100.0, "Commitment", 1.0, d("2021-01-01"), 50.0),
        ("Alder", 100.0, "Commitment", 1.0, d("2021-02-01"), 7.0),
        ("Alder", 100.0, "Call", 1.0, d("2021-03-01"), 1.0),
    ]
    events = star.fct_fund_event(staged(spark, rows))
    got = nav.fund_nav(events, (*nav.FLOW_TYPES, "Commitment")).collect()
    assert {r.date: r.nav for r in got} == {d("2021-01-01"): 10, d("2021-02-01"): 17, d("2021-03-01"): 18}


def test_company_nav_by_id_keeps_ids_apart(spark):
    funds = staged(spark, [("Alder", 100.0, "Commitment", 1.0, d("2021-01-01"), 50.0)])
    companies = company_rows(
        spark,
        [
            ("Alder", 1, "Acme", "Valuation", 1, d("2021-01-01"), 10.0),
            ("Alder", 2, "Acme", "Valuation", 1, d("2021-01-01"), 30.0),
            ("Alder", 1, "Acme AB", "Valuation", 1, d("2021-02-01"), 20.0),
        ],
    )
    dim = star.dim_fund(funds)
    fact = star.fct_company_valuation(staging.stage_companies(companies, aliases(spark)), dim)
    got = nav.company_nav_ownership_by_id(star.fct_fund_event(funds), fact, dim)
    half = Decimal("0.5")
    assert rows_of(got.collect()) == rows_of(
        [
            ("Alder", 1, "Acme", d("2021-01-01"), 100, Decimal(10), half, Decimal(5)),
            ("Alder", 2, "Acme", d("2021-01-01"), 100, Decimal(30), half, Decimal(15)),
            ("Alder", 1, "Acme AB", d("2021-02-01"), 100, Decimal(20), half, Decimal(10)),
            ("Alder", 2, "Acme", d("2021-02-01"), 100, Decimal(30), half, Decimal(15)),
        ]
    )


def test_quarterly_report(spark):
    rows = [
        ("Alder", 500.0, "Commitment", 1.0, d("2020-12-31"), 300.0),
        ("Alder", 500.0, "Call", 1.0, d("2020-12-31"), 100.0),
        ("Alder", 500.0, "Valuation", 1.0, d("2022-09-30"), 120.0),
        ("Alder", 500.0, "Distribution", 1.0, d("2022-12-31"), -21.0),
        ("Alder", 500.0, "Valuation", 1.0, d("2022-12-31"), 100.0),
    ]
    events = star.fct_fund_event(staged(spark, rows))
    report = investor_report.fund_quarterly_report(events, reports.quarter_end_nav(nav.fund_nav(events)))
    first, last = report.orderBy("quarter_end").collect()
    assert (first.opening_nav, first.called, first.distributed, first.gain, first.closing_nav) == (0, 100, 0, 20, 120)
    assert (last.opening_nav, last.called, last.distributed, last.gain, last.closing_nav) == (120, 0, -21, 1, 100)
    assert (last.unfunded, last.dpi, last.tvpi) == (200, 0.21, 1.21)
    assert last.irr == pytest.approx(0.1)


def test_internal_rate_takes_the_root_nearest_zero():
    # (x - 1.1)(x - 3) in yearly growth x: both 10% and 200% fit.
    assert investor_report.internal_rate(np.array([1, -4.1, 3.3]), np.array([2.0, 1.0, 0.0])) == pytest.approx(0.1)
    assert investor_report.internal_rate(np.array([-1.0, -2.0]), np.array([1.0, 0.0])) is None
    assert investor_report.internal_rate(np.array([-4.0, 1.0]), np.array([1.0, 0.0])) == pytest.approx(-0.75)


def test_lookup_conflicts(spark):
    got = staging.lookup_conflicts(aliases(spark)).collect()
    assert rows_of(got) == rows_of(
        [
            ("congo", "Congo", "Republic of the Congo", 2),
            ("congo", "CONGO ", "Democratic Republic of the Congo", 2),
        ]
    )


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_orphan_funds_match_brute_force(spark):
    known = {"Alder One": 1, "Alder Two": 3, "Alder  Twa": 3, "Birch": 2, "a": 1, "Éire Fund": 1}
    unknown = ["alder one", "Alder Tw", "ALDER TWOO X", "Brich", "Birchwood", "", "xyz", "Eire  fund", "Ald Two", "Alder Oneab", None]
    stg = spark.createDataFrame([(n,) for n, times in known.items() for _ in range(times)], "fund_name string")
    orphans = spark.createDataFrame([(n, 4) for n in unknown], "fund_name string, failures bigint")
    expected = []
    for name in unknown:
        found = []
        if name is not None:
            key = " ".join(name.lower().split())
            found = [(edits(key, " ".join(k.lower().split())), -n, k) for k, n in known.items()]
        found = [f for f in found if f[0] <= 2 and f[0] == min(found)[0]]
        best = min(found) if found else (None, None, None)
        expected.append((name, 4, best[2], best[0], len(found)))
    assert rows_of(matching.match_orphan_funds(orphans, stg).collect()) == rows_of(expected)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_times_do_not_depend_on_the_session_zone(spark, pipe, zone):
    moment = pipe.raw_fund.agg(F.max("extracted_at")).first()[0]
    usual = rows_of(jobs.fund_nav_as_known_at(spark, data_dir(SMALL), moment).collect())
    ages = rows_of(jobs.check_freshness(spark, data_dir(SMALL), moment + dt.timedelta(days=4)).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows_of(jobs.fund_nav_as_known_at(spark, data_dir(SMALL), moment).collect()) == usual
        assert rows_of(jobs.check_freshness(spark, data_dir(SMALL), moment + dt.timedelta(days=4)).collect()) == ages
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ownership_follows_the_fund_size_in_force(spark):
    """Alder grows from 100 to 200 on a day without reports; Birch never has a size above 0."""

    def fund(name, size, kind, date, amount):
        return (name, size, kind, 1.0, d(date), amount, *PLACE, *MARCH)

    funds = [
        fund("Alder", 100.0, "Commitment", "2021-01-01", 50.0),
        fund("Alder", None, "Valuation", "2021-03-31", 40.0),
        fund("Alder", 200.0, "Fee", "2021-05-15", 1.0),
        fund("Alder", None, "Commitment", "2021-06-30", 10.0),
        fund("Birch", 0.0, "Commitment", "2021-01-01", 5.0),
    ]
    companies = [
        ("Alder", 1, "Oak", "Valuation", 1, d("2021-03-31"), 1000.0),
        ("Alder", 1, "Oak Ltd", "Valuation", 1, d("2021-07-31"), 3000.0),
        ("Alder", 2, "Elm", "Valuation", 1, d("2021-06-30"), None),
        ("Birch", 1, "Oak", "Valuation", 1, d("2021-01-01"), 7.0),
    ]
    stg = staged(spark, funds)
    valuations = star.fct_company_valuation(staging.stage_companies(company_rows(spark, companies), aliases(spark)), star.dim_fund(stg))
    got = nav.company_nav_dated_size(star.fct_fund_event(stg), valuations, ledger.fund_size_history(stg)).collect()
    march, may, june, july = (d(f"2021-{day}") for day in ("03-31", "05-15", "06-30", "07-31"))
    assert rows_of(got) == rows_of(
        [
            ("Alder", 1, "Oak", march, 100, march, 1000, Decimal("0.5"), 500),
            ("Alder", 1, "Oak", may, 200, march, 1000, Decimal("0.25"), 250),
            ("Alder", 1, "Oak", june, 200, march, 1000, Decimal("0.3"), 300),
            ("Alder", 1, "Oak Ltd", july, 200, july, 3000, Decimal("0.3"), 900),
            ("Alder", 2, "Elm", june, 200, june, None, Decimal("0.3"), None),
            ("Alder", 2, "Elm", july, 200, june, None, Decimal("0.3"), None),
            ("Birch", 1, "Oak", d("2021-01-01"), 0, d("2021-01-01"), 7, 0, 0),
        ]
    )


def test_effects_add_up_to_the_nav_gap(spark):
    for row in jobs.explain_nav_gap(spark, data_dir(SMALL)).collect():
        assert row.ownership_nav + row.carried_effect + row.share_effect + row.rounding_effect == row.fund_nav


def test_winner_of_tied_versions_is_of_the_newest_extract(spark):
    """The newest extract's file name comes first in the alphabet."""
    tied = [("Alder", 5.0, "Call", 1.0, d("2021-01-01"), 2.0, *PLACE, *extract) for extract in (MARCH, APRIL)]
    stg = staged(spark, tied)
    lost = history.superseded_transactions(stg, star.dim_fund(stg)).collect()
    assert [(r.source_filename, r.winning_amount) for r in lost] == [(MARCH[0], 2)]


def test_missing_reports_follow_each_companys_rhythm(spark):
    quarters = [f"{y}-{m}-28" for y in (2021, 2022) for m in ("02", "05", "08", "11")]
    reported = {
        1: [q for q in quarters if q != "2021-08-28"],  # One quarter of eight is missing.
        2: quarters[:1],
        3: ["2021-01-05", "2021-01-20", "2023-06-01", "2029-01-01"],  # Months, quarters and years have gaps.
        4: [f"2021-{m:02}-01" for m in range(1, 11) if m != 4],
        5: ["2019-12-31", "2020-01-01", "2022-12-31"],
        6: ["2020-12-31", "2021-01-01", "2022-05-05"],  # A year each, and nothing is missing.
    }
    rows = [("Alder", i, "Oak", d(day), Decimal(1)) for i, days in reported.items() for day in days]
    rows.append(("Alder", 1, "Oak", d("2021-08-28"), None))
    df = spark.createDataFrame(rows, "fund_name string, company_id long, company_name string, valuation_date date, valuation_amount decimal(24,9)")
    got = reporting_rhythm.missing_company_reports(df, today=d("2026-01-01")).collect()
    assert rows_of(got) == rows_of(
        [
            ("Alder", 1, "quarter", d("2021-07-01")),
            ("Alder", 3, "irregular", None),
            ("Alder", 4, "month", d("2021-04-01")),
            ("Alder", 5, "irregular", None),
        ]
    )
