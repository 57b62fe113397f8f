"""Structured Streaming over landed extract files.

Each extract lands as files in a folder (one sub-folder per extract file,
``extract_file=<name>``).  A file stream reads them in arrival order, one at a
time; every micro-batch adds a part to the state through ``foreachBatch``, and
stream progress lives in the checkpoint folder, so a restarted query resumes
after the last committed batch.  A replayed batch replaces its own part only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.plans import nav, quality, staging
from navspark.sources.schemas import RAW_COMPANY_SCHEMA, RAW_FUND_SCHEMA
from navspark.sources.sinks import join_path
from navspark.streaming import state
from navspark.streaming.keyed_nav import REVISION_SCHEMA


def _file_stream(spark: SparkSession, landing: str, schema) -> DataFrame:
    """One file a batch.  One task reads a file, however large, so its rows are dealt to all others."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    return files.repartition(spark.sparkContext.defaultParallelism)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stream_company_valuations(
    spark: SparkSession,
    company_landing: str,
    raw_fund: DataFrame,
    aliases: DataFrame,
    root: str,
) -> DataFrame:
    """Keep the valuation fact current from a stream of company extract files.

    ``raw_fund`` (read whole) decides which funds are known.  Returns the
    stored fact after all available files are processed."""
    root = root.rstrip("/")
    state_path = join_path(root, "valuation_state")
    lookup = staging.join_ready_lookup(aliases)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        stg = staging.stage_companies(batch, None, lookup=lookup)
        state.add_part(state.valuation_state_rows(stg), state_path, str(epoch_id))

    writer = _file_stream(spark, company_landing, RAW_COMPANY_SCHEMA).writeStream.foreachBatch(upsert)
    _run(writer, join_path(root, "_checkpoint"))
    known = staging.stage_funds(raw_fund, None, lookup=lookup).select("fund_name")
    stored = state.read_parts(spark, state_path, state.VALUATION_STATE_SCHEMA)
    return state.valuation_fact_from_state(stored, known)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Parts of the state per key.  Each one is opened for every file, and a fund's events are few, so
#: many parts would cost more than they save.
STATE_PARTITIONS = 8


@contextmanager
def _keyed_state(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Streams started meanwhile keep their state in so many RocksDB parts; a restart keeps their number."""
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _fund_ledgers(stg_fund: DataFrame) -> DataFrame:
    """The dated events of each fund, as one row with the array ``_events``."""
    event = F.struct(*(c for c in state.FUND_STATE_COLUMNS if c != "fund_name"))
    return stg_fund.where(F.col("transaction_date").isNotNull()).groupBy("fund_name").agg(F.collect_set(event).alias("_events"))


def _navs_of_ledgers(ledgers: DataFrame) -> DataFrame:
    """A revision of the NAV on every date of the funds in ``ledgers``."""
    # All that follows is by fund, so this shuffle is the only one.
    events = ledgers.repartition("fund_name").select("fund_name", F.inline("_events"))
    return nav.fund_nav_by_date(state.fund_fact_from_state(events))


def stream_fund_nav(
    spark: SparkSession,
    fund_landing: str,
    aliases: DataFrame,
    root: str,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Keep the fund NAV mart current from a stream of fund extract files.

    The stream keeps each fund's events as state.  Each batch adds the NAVs of the funds
    that it has events of as a revision of the mart, so a late restatement revises every
    date it affects.  The newest revision of a fund and date counts."""
    root = root.rstrip("/")
    mart_path = join_path(root, "fund_nav_revisions")
    lookup = staging.join_ready_lookup(aliases)
    events = staging.stage_funds(_file_stream(spark, fund_landing, RAW_FUND_SCHEMA), None, lookup=lookup)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        state.add_part(_navs_of_ledgers(batch), mart_path, str(epoch_id))

    with _keyed_state(spark, state_partitions):
        _run(_fund_ledgers(events).writeStream.outputMode("update").foreachBatch(publish), join_path(root, "_checkpoint"))
    stored = state.read_parts(spark, mart_path, REVISION_SCHEMA)
    newest = F.max_by(F.struct("nav", "counts"), F.col("part").cast("bigint"))
    return (
        stored.groupBy("fund_name", "date").agg(newest.alias("_newest")).where("_newest.counts").select("fund_name", "date", "_newest.nav")
    )


def stream_quality_monitor(
    spark: SparkSession,
    fund_landing: str,
    company_landing: str,
    aliases: DataFrame,
    root: str,
    today=None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Rule-failure counts per (source, extract file, rule) over streams of
    both extracts.  Counting is a streaming aggregation whose running totals
    live in the checkpoint's state store; each batch adds a whole report, and the newest counts."""
    root = root.rstrip("/")
    report_path = join_path(root, "rule_failures")
    lookup = staging.join_ready_lookup(aliases)

    def failures(stream: DataFrame, stage, rules, source: str) -> DataFrame:
        stg = stage(stream, None, lookup=lookup)
        return stg.select(
            F.lit(source).alias("source"),
            F.col("source_filename").alias("extract_file"),
            F.explode(quality.broken_rules(rules)).alias("rule"),
        )

    fund = failures(
        _file_stream(spark, fund_landing, RAW_FUND_SCHEMA),
        staging.stage_funds,
        quality.fund_row_rules(today),
        "fund_transactions",
    )
    company = failures(
        _file_stream(spark, company_landing, RAW_COMPANY_SCHEMA),
        staging.stage_companies,
        quality.company_row_rules(today),
        "company_transactions",
    )
    counts = fund.unionByName(company).groupBy("source", "extract_file", "rule").agg(F.count(F.lit(1)).alias("failures"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        state.add_part(batch, report_path, str(epoch_id))

    with _keyed_state(spark, state_partitions):
        _run(counts.writeStream.outputMode("complete").foreachBatch(publish), join_path(root, "_checkpoint"))
    reports = state.read_parts(
        spark, report_path, "source string, extract_file string, rule string, failures bigint"
    ).withColumn("part", F.col("part").cast("bigint"))
    newest = reports.agg(F.max("part").alias("part"))
    return reports.join(F.broadcast(newest), "part").drop("part")
