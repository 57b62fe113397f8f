"""Jobs whose result SQL cannot state compactly, checked against brute-force
Python over collected rows, round trips, laws, or each other."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from navspark import jobs
from navspark.plans import entities, history, nav, quality, reports, staging
from navspark.plans.pipeline import FundPipeline
from tests.builders import company_rows, d
from tests.compare import rows_of
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def pipe(spark):
    return FundPipeline(spark, data_dir(SMALL))


def test_superseded_rows_match_brute_force(spark, pipe):
    staged = pipe.stg_fund.collect()
    groups = defaultdict(list)
    for r in staged:
        groups[(r.fund_name, r.transaction_date, r.transaction_type)].append(r)

    def rank(r):
        idx = (r.transaction_index is not None, r.transaction_index or 0)
        amt = (r.transaction_amount is not None, r.transaction_amount or 0)
        return (idx, amt, r.source_filename or "")

    expected = Counter()
    for key, rows in groups.items():
        ordered = sorted(rows, key=rank, reverse=True)
        win = ordered[0]
        for r in ordered[1:]:
            expected[(*key, r.transaction_index, r.transaction_amount, r.source_filename, win.transaction_index, win.transaction_amount)] += 1
    got = jobs.superseded_transactions(spark, data_dir(SMALL)).collect()
    assert rows_of(got) == rows_of(list(expected.elements()))


def test_dropped_company_rows_account_for_every_row(spark, pipe):
    out = {r.reason: r.rows for r in jobs.dropped_company_rows(spark, data_dir(SMALL)).collect()}
    assert sum(out.values()) == pipe.stg_company.count()
    assert out["kept"] == pipe.fct_company_valuation.count()


def test_fund_nav_laws(spark, pipe):
    navs = {(r.fund_name, r.date): r.nav for r in pipe.fund_nav.collect()}
    vals = pipe.fct_fund_event.where("transaction_type = 'Valuation' AND transaction_amount IS NOT NULL").collect()
    for v in vals:
        if v.transaction_date is not None:
            assert navs[(v.fund_name, v.transaction_date)] == v.transaction_amount
    shuffled = FundPipeline(spark, data_dir(SMALL))
    shuffled.__dict__["raw_fund"] = pipe.raw_fund.repartition(7).orderBy(F.rand(3))
    assert rows_of(shuffled.fund_nav.collect()) == rows_of(pipe.fund_nav.collect())


def test_fund_nav_as_known_at(spark, pipe):
    latest = pipe.raw_fund.agg(F.max("extracted_at")).first()[0]
    assert rows_of(jobs.fund_nav_as_known_at(spark, data_dir(SMALL), latest).collect()) == rows_of(pipe.fund_nav.collect())
    cut = dt.datetime(2023, 6, 1)
    early = FundPipeline(spark, data_dir(SMALL))
    early.__dict__["raw_fund"] = pipe.raw_fund.where(F.col("extracted_at") <= F.lit(cut))
    assert rows_of(jobs.fund_nav_as_known_at(spark, data_dir(SMALL), cut).collect()) == rows_of(early.fund_nav.collect())


def test_restatement_impact_matches_two_builds(spark, pipe):
    cut = dt.datetime(2024, 1, 1)
    then = {(r.fund_name, r.date): r.nav for r in FundPipeline(spark, data_dir(SMALL), known_at=cut).fund_nav.collect()}
    now = {(r.fund_name, r.date): r.nav for r in pipe.fund_nav.collect()}
    expected = {}
    for k in set(then) | set(now):
        if k not in then:
            expected[k] = "added"
        elif k not in now:
            expected[k] = "removed"
        elif then[k] != now[k]:
            expected[k] = "revised"
    got = {(r.fund_name, r.date): r.status for r in jobs.nav_restatement_impact(spark, data_dir(SMALL), cut).collect()}
    assert got == expected


def test_fund_nav_daily_fills_every_day(spark, pipe):
    navs = sorted((r.fund_name, r.date, r.nav) for r in pipe.fund_nav.collect())
    expected = {}
    by_fund = defaultdict(list)
    for f, day, v in navs:
        by_fund[f].append((day, v))
    for f, items in by_fund.items():
        for (day, v), nxt in zip(items, items[1:] + [None]):
            end = nxt[0] - dt.timedelta(days=1) if nxt else day
            cur = day
            while cur <= end:
                expected[(f, cur)] = v
                cur += dt.timedelta(days=1)
    got = {(r.fund_name, r.date): r.nav for r in reports.fund_nav_daily(pipe.fund_nav).collect()}
    assert got == expected
    end = dt.date(2022, 6, 30)
    bounded = reports.fund_nav_daily(pipe.fund_nav, end).collect()
    assert all(r.date <= end for r in bounded)
    last_day = {f: items[-1][0] for f, items in by_fund.items()}
    for f, first in ((f, items[0][0]) for f, items in by_fund.items()):
        if first <= end and last_day[f] < end:
            assert any(r.fund_name == f and r.date == end for r in bounded)


def test_quarter_change_matches_previous_quarter(spark, pipe):
    q = reports.quarter_end_nav(pipe.fund_nav)
    rows = sorted(q.collect(), key=lambda r: (r.fund_name, r.quarter_end))
    prev = {}
    expected = {}
    for r in rows:
        p = prev.get(r.fund_name)
        expected[(r.fund_name, r.quarter_end)] = p
        prev[r.fund_name] = r.nav
    for r in reports.nav_change_by_quarter(q).collect():
        assert r.prev_nav == expected[(r.fund_name, r.quarter_end)]
        if r.prev_nav is None:
            assert r.change is None and r.change_pct is None
        else:
            assert r.change == r.nav - r.prev_nav
            if r.prev_nav != 0:
                assert math.isclose(r.change_pct, float(r.change) / float(r.prev_nav), rel_tol=1e-9)


def test_stale_valuations_agree_with_carry_forward(spark, pipe):
    asof = nav.company_valuation_asof(pipe.fct_fund_event, pipe.fct_company_valuation)
    last = asof.groupBy("fund_name").agg(F.max("asof_date").alias("asof_date"))
    cal_last = nav.reporting_dates(pipe.fct_fund_event, pipe.fct_company_valuation).groupBy("fund_name").agg(
        F.max("date").alias("asof_date")
    )
    expected = (
        asof.join(cal_last, ["fund_name", "asof_date"])
        .where(F.datediff("asof_date", "valuation_date") > 183)
        .select("fund_name", "company_id", "asof_date", "valuation_date", F.datediff("asof_date", "valuation_date").cast("bigint"))
    )
    assert last.count() > 0
    assert rows_of(jobs.stale_company_valuations(spark, data_dir(SMALL)).collect()) == rows_of(expected.collect())


def test_entity_resolution_matches_union_find(spark):
    rows = [
        ("F", 1, "Acme AB", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 2, "ACME, AB", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 2, "Beta Ltd", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 3, "beta ltd.", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 4, "Gamma", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 5, "Åland Oy", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 6, "aland oy", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", None, "Gamma", "Valuation", 1, d("2021-01-31"), 1.0),
        ("F", 7, None, "Valuation", 1, d("2021-01-31"), 1.0),
    ]
    stg = staging.stage_companies(company_rows(spark, rows), None, lookup=spark.createDataFrame([], "_key string, country string"))
    got = {r.company_id: (r.entity_id, r.n_ids, r.n_name_keys) for r in entities.company_entities(stg).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1), 5: (5, 1, 1), 6: (6, 1, 1)}


def test_entity_resolution_follows_long_chains(spark):
    ids = [(i, str(name)) for i in range(1, 151) for name in (i, i + 1)]
    names = spark.createDataFrame(ids, "company_id bigint, company_name string")
    got = entities.company_entities(names).select("entity_id", "n_ids", "n_name_keys").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 150, 151)]


def test_entity_resolution_on_odd_tables_matches_union_find(spark):
    p = FundPipeline(spark, data_dir("odd"))
    edges = entities.name_edges(p.stg_company).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for e in edges:
        by_key[e.name_key].append(e.company_id)
        find(e.company_id)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for i in list(parent):
        groups[find(i)].add(i)
    smallest = {i: min(g) for g in groups.values() for i in g}
    got = {r.company_id: r.entity_id for r in entities.company_entities(p.stg_company).collect()}
    assert got == smallest


def test_quarantine_agrees_with_individual_checks(spark, pipe):
    q = quality.quarantine(pipe.stg_fund, pipe.stg_company, dt.date(2026, 12, 31))
    rule_rows = Counter(rule for r in q.collect() for rule in r.rules)
    assert rule_rows["sign_by_type"] == quality.sign_by_type(pipe.stg_fund).count()
    bounds = Counter(r.bound for r in quality.date_bounds(pipe.stg_fund, pipe.stg_company, dt.date(2026, 12, 31)).collect())
    assert rule_rows["date_before_start"] == bounds["before_start"]
    assert rule_rows["date_after_today"] == bounds["after_today"]
    nulls = {(r.table_name, r.column_name): r.failures for r in quality.not_null_staging(pipe.stg_fund, pipe.stg_company).collect()}
    assert rule_rows["missing_company_id"] == nulls[("stg_company", "company_id")]
    assert rule_rows["missing_sector"] == nulls[("stg_fund", "sector")]
    assert all(r.rules == sorted(r.rules) and r.rules for r in q.collect())


def test_run_data_checks_counts_62_checks(spark, pipe):
    report = jobs.run_data_checks(spark, data_dir(SMALL), dt.date(2026, 12, 31)).collect()
    assert len(report) == 62
    assert len({(r.table_name, r.check_name) for r in report}) == 62
    by = {(r.table_name, r.check_name): r.failures for r in report}
    assert by[("stg_fund", "sign_by_type")] == quality.sign_by_type(pipe.stg_fund).count()
    assert by[("stg_company", "company_id_name_one_to_one")] == quality.company_id_name_one_to_one(pipe.stg_company).count()


def test_nightly_build_counts_match_single_jobs(spark, tmp_path):
    counts = {r.table_name: r.row_count for r in jobs.nightly_build(spark, data_dir(SMALL), str(tmp_path)).collect()}
    assert counts["fund_nav"] == jobs.fund_nav(spark, data_dir(SMALL), str(tmp_path / "single")).count()
    assert counts["company_nav_allocation"] == jobs.company_nav_by_allocation(spark, data_dir(SMALL), str(tmp_path / "single")).count()
    assert counts["stg_company"] == spark.read.parquet(str(tmp_path / "stg_company")).count()
    assert spark.read.parquet(str(tmp_path / "data_check_report")).count() == 62
    again = {r.table_name: r.row_count for r in jobs.nightly_build(spark, data_dir(SMALL), str(tmp_path)).collect()}
    assert again == counts


def test_export_round_trip(spark, pipe, tmp_path):
    out = {r.mart: r.rows for r in jobs.export_marts_csv(spark, data_dir(SMALL), str(tmp_path)).collect()}
    fund_csv = spark.read.option("header", True).csv(str(tmp_path / "export" / "fund_nav"))
    assert fund_csv.columns == ["fund_name", "date", "nav"]
    assert out["fund_nav"] == pipe.fund_nav.count() == fund_csv.count()
    back = {(r.fund_name, r.date, r.nav) for r in fund_csv.collect()}
    assert back == {(r.fund_name, r.date.isoformat(), str(r.nav)) for r in pipe.fund_nav.collect()}
    assert out["company_nav_ownership"] == pipe.company_nav_by_ownership.count()


def test_anomaly_scores_cover_every_dated_valuation(spark, pipe):
    scored = jobs.valuation_anomaly_detection(spark, data_dir(SMALL)).collect()
    dated = pipe.fct_company_valuation.where("valuation_date IS NOT NULL").count()
    assert len(scored) == dated
    assert len({(r.fund_name, r.company_id, r.valuation_date) for r in scored}) == dated
    for r in scored:
        assert r.is_anomaly == bool(r.flags)
        if r.log_change is None:
            assert r.robust_z is None
        if r.valuation_amount is not None and r.valuation_amount <= 0:
            assert "non_positive" in r.flags
        if r.robust_z is not None and abs(r.robust_z) > 3.5:
            assert "jump" in r.flags
        assert r.n_versions >= 1
