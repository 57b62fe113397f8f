"""Streams and the incremental load end equal to the full rebuild, across a
stop and restart in the middle of the files."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from navspark.plans import quality
from navspark.plans.pipeline import FundPipeline
from navspark.streaming import incremental, keyed_nav, streams
from tests.compare import rows_of
from tests.conftest import data_dir

SMALL = "sf0.001"
CUT = dt.datetime(2024, 1, 1)


def _yearly(raw):
    """All rows of ``raw``, delivered in one extract a year instead of one a month."""
    year = F.date_format("extracted_at", "yyyy")
    return raw.withColumn("extract_file", F.concat(F.lit("extract_"), year, F.lit(".csv"))).withColumn(
        "extracted_at", F.concat(year, F.lit("-06-30")).cast("timestamp_ntz")
    )


def yearly_pipeline(spark):
    p = FundPipeline(spark, data_dir(SMALL))
    p.__dict__.update(raw_fund=_yearly(p.raw_fund), raw_company=_yearly(p.raw_company))
    return p


@pytest.fixture(scope="module")
def pipe(spark):
    return yearly_pipeline(spark)


def _land(df, landing, early: bool):
    part = df.where(F.col("extracted_at") < F.lit(CUT)) if early else df.where(F.col("extracted_at") >= F.lit(CUT))
    part.write.mode("append").partitionBy("extract_file").parquet(landing)


def test_company_valuation_stream_resumes_to_full_result(spark, pipe, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")
    _land(pipe.raw_company, landing, early=True)
    first = streams.stream_company_valuations(spark, landing, pipe.raw_fund, pipe.aliases, root)
    expected_first = FundPipeline(spark, data_dir(SMALL))
    expected_first.__dict__["raw_company"] = pipe.raw_company.where(F.col("extracted_at") < F.lit(CUT))
    assert rows_of(first.collect()) == rows_of(expected_first.fct_company_valuation.collect())
    _land(pipe.raw_company, landing, early=False)
    final = streams.stream_company_valuations(spark, landing, pipe.raw_fund, pipe.aliases, root)
    assert rows_of(final.collect()) == rows_of(pipe.fct_company_valuation.collect())


def test_fund_nav_stream_revises_past_dates(spark, pipe, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")
    _land(pipe.raw_fund, landing, early=True)
    streams.stream_fund_nav(spark, landing, pipe.aliases, root)
    _land(pipe.raw_fund, landing, early=False)
    final = streams.stream_fund_nav(spark, landing, pipe.aliases, root)
    assert rows_of(final.collect()) == rows_of(pipe.fund_nav.collect())


def test_fund_nav_stream_runs_without_python(pipe):
    """Its state takes no calls to Python, of which each fund would need several a file."""
    revisions = streams._navs_of_ledgers(streams._fund_ledgers(pipe.stg_fund))
    assert "Python" not in revisions._jdf.queryExecution().toString()
    assert rows_of(revisions.where("counts").drop("counts").collect()) == rows_of(pipe.fund_nav.collect())


def test_large_extract_files_are_dealt_to_all_tasks(spark, pipe, tmp_path):
    landing, parts = str(tmp_path / "landing"), []
    pipe.raw_fund.coalesce(1).write.parquet(landing)
    stream = streams._file_stream(spark, landing, pipe.raw_fund.schema)
    writer = stream.writeStream.foreachBatch(lambda batch, _: parts.append(batch.rdd.getNumPartitions()))
    streams._run(writer, str(tmp_path / "checkpoint"))
    assert parts == [spark.sparkContext.defaultParallelism]


def test_quality_stream_counts_match_batch(spark, pipe, tmp_path):
    fund_landing, company_landing = str(tmp_path / "lf"), str(tmp_path / "lc")
    root = str(tmp_path / "store")
    today = dt.date(2026, 6, 30)
    _land(pipe.raw_fund, fund_landing, early=True)
    _land(pipe.raw_company, company_landing, early=True)
    streams.stream_quality_monitor(spark, fund_landing, company_landing, pipe.aliases, root, today)
    _land(pipe.raw_fund, fund_landing, early=False)
    _land(pipe.raw_company, company_landing, early=False)
    final = streams.stream_quality_monitor(spark, fund_landing, company_landing, pipe.aliases, root, today)
    expected = quality.rule_failures_by_file(pipe.stg_fund, quality.fund_row_rules(today), "fund_transactions").unionByName(
        quality.rule_failures_by_file(pipe.stg_company, quality.company_row_rules(today), "company_transactions")
    )
    assert rows_of(final.select("source", "extract_file", "rule", "failures").collect()) == rows_of(expected.collect())


def test_incremental_load_resumes_and_reruns_idempotently(spark, pipe, tmp_path):
    root = str(tmp_path / "inc")
    early_fund = pipe.raw_fund.where(F.col("extracted_at") < F.lit(CUT))
    early_company = pipe.raw_company.where(F.col("extracted_at") < F.lit(CUT))
    partial = incremental.incremental_load(early_fund, early_company, pipe.aliases, root)
    expected = FundPipeline(spark, data_dir(SMALL))
    expected.__dict__["raw_fund"] = early_fund
    expected.__dict__["raw_company"] = early_company
    assert rows_of(partial.fund_fact().collect()) == rows_of(expected.fct_fund_event.collect())
    assert rows_of(partial.valuation_fact().collect()) == rows_of(expected.fct_company_valuation.collect())
    store = incremental.incremental_load(pipe.raw_fund, pipe.raw_company, pipe.aliases, root)
    assert rows_of(store.fund_fact().collect()) == rows_of(pipe.fct_fund_event.collect())
    assert rows_of(store.valuation_fact().collect()) == rows_of(pipe.fct_company_valuation.collect())
    logged = spark.read.parquet(store.load_log).count()
    again = incremental.incremental_load(pipe.raw_fund, pipe.raw_company, pipe.aliases, root)
    assert spark.read.parquet(again.load_log).count() == logged
    assert rows_of(again.fund_fact().collect()) == rows_of(pipe.fct_fund_event.collect())


def test_incremental_load_reads_each_extract_alone(spark, pipe):
    name = pipe.raw_company.agg(F.min("extract_file")).first()[0]
    files = [name, "extract_2024.csv"]
    stored = incremental.split_by_file(pipe.raw_company, incremental.COMPANY_SOURCE, files)
    one = stored.where(F.col("_part") == incremental.part_name(incremental.COMPANY_SOURCE, name)).drop("_part")
    assert rows_of(one.collect()) == rows_of(pipe.raw_company.where(F.col("extract_file") == name).collect())
    assert "PartitionFilters: [isnotnull(_part" in one._jdf.queryExecution().toString()


class _Kept:
    """A state variable of the stream, kept in memory; counts how often a month is read."""

    def __init__(self):
        self.rows, self.reads = {}, 0

    def exists(self):
        return () in self.rows

    def get(self):
        return self.rows[()]

    def update(self, value):
        self.rows[()] = value

    def containsKey(self, key):
        return key in self.rows

    def getValue(self, key):
        self.reads += 1
        return self.rows[key]

    def updateValue(self, key, value):
        self.rows[key] = value


def test_late_events_revise_only_what_they_change():
    """Events in random order and random batches give the NAVs of all events at once."""
    pick = random.Random(6)
    kinds = ["Valuation", "Call", "Distribution", "Commitment", None]
    events = [
        Row(
            transaction_date=dt.date(2020, 1, 1) + dt.timedelta(days=pick.randrange(900)),
            transaction_type=pick.choice(kinds),
            transaction_index=pick.choice([None, 1, 2]),
            transaction_amount=pick.choice([None, *map(Decimal, range(-9, 9)), Decimal(10) ** 14 * 9]),
        )
        for _ in range(400)
    ]
    latest = {}
    for e in events:
        event, version = (e.transaction_date, e.transaction_type), (e.transaction_index, e.transaction_amount)
        if keyed_nav.newer(version, latest.get(event)):
            latest[event] = version
    want = {date: (nav, counts) for date, nav, counts in keyed_nav.month_navs(latest, keyed_nav.OPENING)[0]}
    processor = keyed_nav.FundNavState()
    processor.calendar, processor.ledger = _Kept(), _Kept()
    got = {}
    while events:
        batch, events = events[:7], events[7:]
        got |= {r.date: (r.nav, r.counts) for r in processor.handleInputRows(("Alder",), iter(batch), None)}
    assert got == want
    processor.ledger.reads = 0
    valued = [d for d, k in latest if k == "Valuation"]
    late = Row(transaction_date=min(valued), transaction_type="Fee", transaction_index=1, transaction_amount=None)
    list(processor.handleInputRows(("Alder",), iter([late]), None))
    assert processor.ledger.reads <= 2
