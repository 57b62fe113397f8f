"""Physical plans of the marts: no nested-loop or cartesian joins, no
Python evaluation, no window without a partition key, and pruned scans."""

from __future__ import annotations

import re

import pytest

from navspark import jobs
from navspark.plans import nav, reports, star
from navspark.plans.pipeline import FundPipeline
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipe(spark):
    return FundPipeline(spark, data_dir("sf0.001"))


MARTS = {
    "fund_nav": lambda p: p.fund_nav,
    "ownership": lambda p: p.company_nav_by_ownership,
    "allocation": lambda p: p.company_nav_by_allocation,
    "valuation_asof": lambda p: nav.company_valuation_asof(p.fct_fund_event, p.fct_company_valuation),
    "quarter_end_nav": lambda p: reports.quarter_end_nav(p.fund_nav),
    "reconcile": lambda p: reports.reconcile_nav(p.company_nav_by_ownership, p.company_nav_by_allocation, p.fund_nav),
}


@pytest.mark.parametrize("name", sorted(MARTS))
def test_mart_plan_has_no_slow_operators(pipe, name):
    plan = _plan(MARTS[name](pipe))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan uses {bad}"
    # Every window has a partition key: "Window [...], [keys], [order]" with non-empty keys.
    for keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert keys.strip(), f"{name} has a window without a partition key"


def test_scans_are_pruned_and_filtered(pipe):
    plan = _plan(pipe.fund_nav)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    assert "fund_size" not in " ".join(scan)  # fund NAV never reads the size column
    assert "IsNotNull(transaction_date)" in plan


@pytest.fixture
def large_table_plans(spark):
    """Plans as for tables too large to broadcast."""
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_carried_valuations_read_the_company_extract_once(spark, large_table_plans):
    plan = _plan(MARTS["valuation_asof"](FundPipeline(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"FileScan parquet \[[^\]]*company_id", plan)) == 1


def test_valuations_of_one_name_are_merged_without_a_shuffle_of_their_own(spark, large_table_plans):
    plan = _plan(FundPipeline(spark, data_dir("sf0.001")).company_nav_by_ownership)
    assert not re.search(r"Exchange hashpartitioning\([^)]*company_name", plan)


def test_comparison_joins_only_valuations_of_the_day(spark):
    plan = _plan(jobs.compare_nav_methods(spark, data_dir("sf0.001")))
    assert re.search(r"valuation_date#\d+ = nav_date#\d+|_day#\d+\.date = valuation_date#\d+|valuation_date#\d+ = _day#\d+\.date", plan)


def test_comparison_is_the_same_whether_or_not_valuation_dates_are_told(spark, pipe):
    parts = pipe.fct_fund_event, pipe.fct_company_valuation, pipe.dim_fund
    dated = nav.company_nav_by_ownership(*parts, keep_valuation_date=True)
    found, whole = (reports.compare_nav_methods(o, pipe.company_nav_by_allocation) for o in (dated, dated.drop("valuation_date")))
    assert whole.count() > 0
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()


def test_stored_layers_are_parquet(spark):
    layers = FundPipeline(spark, data_dir("sf0.001"), materialize=True)
    assert all(file.endswith(".parquet") for file in layers.stg_company.inputFiles())
    assert "FileScan parquet" in _plan(layers.fct_company_valuation)


def test_export_computes_each_layer_once(spark, tmp_path, monkeypatch):
    kept = []
    keep = FundPipeline._keep
    monkeypatch.setattr(FundPipeline, "_keep", lambda self, df: (kept.append(self.materialize), keep(self, df))[1])
    jobs.export_marts_csv(spark, data_dir("sf0.001"), str(tmp_path))
    assert kept and all(kept)


def test_funds_repeated_for_a_join_are_never_broadcast(spark, tmp_path):
    parts = FundPipeline(spark, data_dir("sf0.001"))
    parts.dim_fund.write.parquet(str(tmp_path / "dim_fund"))
    dim_fund = spark.read.parquet(str(tmp_path / "dim_fund"))
    rows = star.valuation_candidates(parts.stg_company, dim_fund)
    rows.collect()
    assert "SortMergeJoin [fund_name" in _plan(rows)
    assert not re.search(r"BroadcastHashJoin \[fund_name", _plan(rows))
