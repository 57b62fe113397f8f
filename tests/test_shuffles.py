"""Company rows are shuffled in order, so that those which are alike are compressed together."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from navspark.operators.asof import carry_forward
from navspark.operators.sizing import SLOT, large_groups, sorted_for_shuffle
from navspark.plans import anomalies, nav, star


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sort_before_a_join_stays(spark):
    rows = spark.range(6).select((F.col("id") % 3).alias("id"), F.col("id").alias("n"))
    joined = sorted_for_shuffle(rows, "id").join(spark.range(2).hint("merge"), "id")
    assert "Sort [id" in _plan(joined)
    assert sorted(tuple(r) for r in joined.collect()) == [(0, 0), (0, 3), (1, 1), (1, 4)]


def test_company_rows_are_sorted_before_they_meet_their_funds(spark):
    schema = "fund_name string, company_id bigint, company_name string, transaction_date date"
    rows = spark.createDataFrame([("Alder", 1, "Birch", None), ("Elm", 2, "Oak", None), (None, 3, "Fir", None)], schema)
    funds = spark.createDataFrame([("Alder",)], "fund_name string")
    joined = star.join_funds(rows, funds)
    assert "Sort [fund_name" in _plan(joined)
    assert [r.company_id for r in joined.collect()] == [1]


def test_only_large_funds_are_dealt_to_slots(spark):
    schema = "fund_name string, company_id bigint, company_name string, transaction_date date"
    rows = [("Alder", i, f"Company {i}", None) for i in range(40)] + [("Elm", i, f"Company {i}", None) for i in range(20)]
    rows = spark.createDataFrame(rows, schema)
    assert large_groups(rows, F.col("fund_name")) == ["Alder", "Elm"]
    funds = spark.createDataFrame([("Alder",), ("Elm",)], "fund_name string")
    dealt = star.join_funds(rows, funds, keep_slot=True, large_funds=["Alder"])
    slots = {r.fund_name: r for r in dealt.groupBy("fund_name").agg(F.count_distinct(SLOT).alias("n"), F.count(SLOT).alias("rows")).collect()}
    assert (slots["Alder"].n > 5, slots["Alder"].rows) == (True, 40)
    assert (slots["Elm"].n, slots["Elm"].rows) == (1, 20)


def test_dealt_valuations_are_carried_forward_without_another_shuffle(spark):
    schema = "fund_name string, company_id bigint, company_name string, transaction_date int"
    rows = spark.createDataFrame([("Alder", 1, "Birch", 1), ("Alder", 2, "Oak", 2), ("Elm", 2, "Oak", 2)], schema)
    funds = spark.createDataFrame([("Alder",), ("Elm",)], "fund_name string")
    calendar = spark.createDataFrame([(f, d) for f in ("Alder", "Elm") for d in (1, 2, 3)], "fund_name string, date int")
    dealt = star.join_funds(rows, funds, keep_slot=True, large_funds=["Alder"])
    how = (["fund_name"], ["company_id"], "date", "transaction_date", "asof")
    carried = carry_forward(calendar, dealt, *how, large=["Alder"])
    assert "REPARTITION" not in _physical(carried)
    got = sorted((r.fund_name, r.company_id, r.asof) for r in carried.collect())
    assert got == [("Alder", 1, 1), ("Alder", 1, 2), ("Alder", 1, 3), ("Alder", 2, 2), ("Alder", 2, 3), ("Elm", 2, 2), ("Elm", 2, 3)]
    plain = carry_forward(calendar, dealt.drop(SLOT), *how)
    assert sorted((r.fund_name, r.company_id, r.asof) for r in plain.collect()) == got


def _dealt_facts(spark):
    """Valuation candidates and the fact, both with their slots, of one large and one small fund."""
    schema = "fund_name string, company_id bigint, company_name string, transaction_type string, transaction_date date, transaction_index int, transaction_amount decimal(28,9)"
    days = [dt.date(2021, month, 1) for month in range(1, 7)]
    rows = [
        (fund, company, f"Company {company}", "Valuation", day, version, Decimal(100 + company * i * version))
        for fund, n in (("Alder", 9), ("Elm", 2))
        for company in range(n)
        for i, day in enumerate(days)
        for version in (1, 2)
    ]
    staged, funds = spark.createDataFrame(rows, schema), spark.createDataFrame([("Alder",), ("Elm",)], "fund_name string")
    how = {"keep_slot": True, "large_funds": ["Alder"]}
    return star.valuation_candidates(staged, funds, **how), star.fct_company_valuation(staged, funds, **how)


def test_allocation_leaves_dealt_valuations_in_place(spark):
    _, fact = _dealt_facts(spark)
    navs = fact.where("valuation_date > '2021-02-01'").groupBy("fund_name", F.col("valuation_date").alias("date")).agg(F.lit(5000).cast("decimal(28,9)").alias("nav"))
    dealt = nav.company_nav_by_allocation(navs, fact, ["Alder"])
    plain = nav.company_nav_by_allocation(navs, fact.drop(SLOT))
    assert dealt.columns == plain.columns
    assert sorted(dealt.collect()) == sorted(plain.collect())
    assert dealt.count() == 4 * 11
    assert "hashpartitioning(fund_name, nav_date" not in re.sub(r"#\d+", "", _physical(dealt))


def test_anomalies_score_dealt_valuations_without_shuffling_them_by_company(spark):
    candidates, fact = _dealt_facts(spark)
    dealt = anomalies.valuation_anomalies(fact, candidates)
    plain = anomalies.valuation_anomalies(fact.drop(SLOT), candidates.drop(SLOT))
    assert dealt.columns == plain.columns
    assert sorted(map(str, dealt.collect())) == sorted(map(str, plain.collect()))
    assert {(r.n_versions, r.n_amounts) for r in dealt.where("company_id > 0 AND valuation_date > '2021-01-01'").collect()} == {(2, 2)}
    assert "hashpartitioning(fund_name, company_id," not in re.sub(r"#\d+L?", "", _physical(dealt))
