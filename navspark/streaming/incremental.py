"""File-by-file incremental load of both extracts.

Extract files are taken one at a time in order of extraction time.  Each file's
staged rows become a part of the fund-event or valuation state, and the file is then
recorded in a load log.  A rerun skips logged files.  A file interrupted before it was
logged is loaded again, and until then its part doesn't count.  After any file the
facts equal the full rebuild over the logged files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.plans import staging
from navspark.sources.sinks import join_path, work_dir
from navspark.streaming import state

FUND_SOURCE = "fund_transactions"
COMPANY_SOURCE = "company_transactions"
LOG_SCHEMA = "source string, extract_file string, extracted_at timestamp_ntz, rows bigint"


def part_name(source: str, extract_file: str) -> str:
    """The name under which an extract file's rows are stored."""
    return hashlib.sha1(f"{source}/{extract_file}".encode()).hexdigest()


class IncrementalStore:
    """State parts and load log of an incremental load under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fund_state = join_path(self.root, "fund_event_state")
        self.valuation_state = join_path(self.root, "valuation_state")
        self.load_log = join_path(self.root, "load_log")

    def loaded_files(self) -> DataFrame:
        """The load log; each entry is a part of its own."""
        return state.read_parts(self.spark, self.load_log, LOG_SCHEMA)

    def record(self, source: str, extract_file: str, extracted_at, rows: int) -> None:
        """Log a loaded file, from when on its part counts."""
        entry = self.spark.createDataFrame([(source, extract_file, extracted_at, rows)], LOG_SCHEMA)
        state.add_part(entry.coalesce(1), self.load_log, part_name(source, extract_file))

    def _logged(self, path: str, schema: str) -> DataFrame:
        return state.read_parts(self.spark, path, schema).join(self.loaded_files().select("part"), "part", "left_semi")

    def fund_fact(self) -> DataFrame:
        return state.fund_fact_from_state(self._logged(self.fund_state, state.FUND_STATE_SCHEMA))

    def valuation_fact(self) -> DataFrame:
        # Every staged fund row of a loaded file has its grain in the fund
        # state, so the state's fund names are the known funds.
        funds = self._logged(self.fund_state, state.FUND_STATE_SCHEMA)
        return state.valuation_fact_from_state(self._logged(self.valuation_state, state.VALUATION_STATE_SCHEMA), funds)


def pending_files(store: IncrementalStore, raw_fund: DataFrame, raw_company: DataFrame) -> list[tuple]:
    """(extracted_at, extract_file, source, rows) of each file that isn't logged, in load order."""

    def listing(raw: DataFrame, source: str) -> DataFrame:
        return raw.groupBy("extract_file").agg(
            F.max("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("rows")
        ).withColumn("source", F.lit(source))

    files = listing(raw_fund, FUND_SOURCE).unionByName(listing(raw_company, COMPANY_SOURCE))
    new = files.join(store.loaded_files(), ["source", "extract_file"], "left_anti")
    ordered = new.orderBy("extracted_at", "extract_file", "source").collect()
    return [(r["extracted_at"], r["extract_file"], r["source"], r["rows"]) for r in ordered]


#: Tasks that share a file's rows.
FILE_SLOTS = 8


def split_by_file(raw: DataFrame, source: str, files: list[str]) -> DataFrame:
    """The rows of ``files``, stored in a folder for each with its part name as ``_part``,
    so that loading a file reads its own rows only."""
    folder = join_path(work_dir(raw.sparkSession), f"extracts-{uuid.uuid4().hex}")
    part = F.sha1(F.concat(F.lit(f"{source}/"), "extract_file"))
    slot = F.pmod(F.xxhash64(*raw.columns), F.lit(FILE_SLOTS))
    rows = raw.where(F.col("extract_file").isin(files)).withColumn("_part", part)
    rows.repartition("_part", slot).write.partitionBy("_part").parquet(folder)
    return raw.sparkSession.read.schema(rows.schema).parquet(folder)


def load_file(store: IncrementalStore, source: str, extract_file: str, rows: DataFrame, lookup: DataFrame) -> None:
    """Store the raw rows of one extract file as a part of the state."""
    part = part_name(source, extract_file)
    if source == FUND_SOURCE:
        stg = staging.stage_funds(rows, None, lookup=lookup)
        state.add_part(state.fund_state_rows(stg), store.fund_state, part)
    else:
        stg = staging.stage_companies(rows, None, lookup=lookup)
        state.add_part(state.valuation_state_rows(stg), store.valuation_state, part)


def incremental_load(raw_fund: DataFrame, raw_company: DataFrame, aliases: DataFrame, root: str) -> IncrementalStore:
    """Load every extract file not yet in the load log, oldest first, one at a time."""
    store = IncrementalStore(raw_fund.sparkSession, root)
    lookup = staging.join_ready_lookup(aliases)
    pending = pending_files(store, raw_fund, raw_company)
    raw = {
        source: split_by_file(extract, source, [p[1] for p in pending if p[2] == source and p[1] is not None])
        for source, extract in ((FUND_SOURCE, raw_fund), (COMPANY_SOURCE, raw_company))
    }
    for extracted_at, extract_file, source, rows in pending:
        own = raw[source].where(F.col("_part") == part_name(source, extract_file)).drop("_part")
        load_file(store, source, extract_file, own, lookup)
        store.record(source, extract_file, extracted_at, rows)
    return store
