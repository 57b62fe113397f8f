"""The history of check failures equals the checks themselves, run on what was known at each time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from navspark import jobs
from navspark.plans.check_history import CHECKS
from navspark.plans.pipeline import FundPipeline
from navspark.streaming.check_log import update_check_log
from tests.compare import rows_of
from tests.conftest import data_dir


def _failures_then(spark, monkeypatch, folder, moment):
    """Each check by its own job over the extracts taken by ``moment``."""
    monkeypatch.setattr(jobs, "FundPipeline", lambda s, d: FundPipeline(s, d, known_at=moment))
    found = {}
    for name in CHECKS:
        today = {"today": moment.date()} if name == "check_date_bounds" else {}
        df = getattr(jobs, name)(spark, folder, **today)
        count = F.sum("failures") if "failures" in df.columns else F.count("*")
        found[name] = df.agg(F.coalesce(count, F.lit(0))).first()[0]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_checks_at_any_time(spark, monkeypatch, tmp_path, folder):
    path = data_dir(folder)
    rows = jobs.data_check_history(spark, path, str(tmp_path / "log")).collect()
    times = sorted({r.as_of for r in rows})
    assert len(rows) == len(times) * len(CHECKS)
    failures = {(r.check_name, r.as_of): r.failures for r in rows}
    for r in rows:
        at = times.index(r.as_of)
        assert r.change == (failures[r.check_name, r.as_of] - failures[r.check_name, times[at - 1]] if at else None)
    for moment in (times[0], times[len(times) // 2], times[-1]):
        then = _failures_then(spark, monkeypatch, path, moment)
        assert {name: failures[name, moment] for name in CHECKS} == then, moment


def test_extracts_may_arrive_one_after_another_and_late(spark, tmp_path):
    p = FundPipeline(spark, data_dir("sf0.001"))
    whole = rows_of(update_check_log(p.raw_fund, p.raw_company, p.aliases, str(tmp_path / "whole")).collect())
    year = F.year("extracted_at")
    kept = ""
    for years in ([2021, 2024, 2026], [2020, 2021, 2024, 2025, 2026], list(range(2000, 2100))):
        fund, company = (raw.where(year.isin(years)) for raw in (p.raw_fund, p.raw_company))
        kept = rows_of(update_check_log(fund, company, p.aliases, str(tmp_path / "parts")).collect())
    assert kept == whole
    # Nothing is left to read, and nothing changes.
    again = update_check_log(p.raw_fund.limit(0), p.raw_company.limit(0), p.aliases, str(tmp_path / "parts"))
    assert rows_of(again.collect()) == whole
