"""The history of data-check failures, kept current as extract files arrive.

Each run reads only files that it hasn't seen, adds their sightings as a part, and then adds the
history from the first of their extraction times on.  For each time the newest part counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.plans import check_history, staging
from navspark.sources.sinks import join_path
from navspark.streaming import state

FILE = "file"
HISTORY_SCHEMA = "check_name string, as_of timestamp_ntz, failures bigint, change bigint"


def _new_rows(raw: DataFrame, source: str, seen: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of files that ``seen`` doesn't list, and those files as sightings."""
    known = seen.where((F.col("kind") == FILE) & (F.col("name") == source)).select("item")
    files = raw.groupBy(F.col("extract_file").alias("item"), F.col("extracted_at").alias("at")).agg(F.count("*").alias("n"))
    new = files.join(known, "item", "left_anti").collect()
    rows = raw.where(F.col("extract_file").isin([f["item"] for f in new]))
    listed = [(FILE, source, f["item"], f["at"], f["n"]) for f in new]
    return rows, raw.sparkSession.createDataFrame(listed, check_history.SIGHTING_SCHEMA) if listed else None


def update_check_log(raw_fund: DataFrame, raw_company: DataFrame, aliases: DataFrame, root: str) -> DataFrame:
    """Take in all new extract files and return the whole history (``check_history``)."""
    spark = raw_fund.sparkSession
    sightings_path, history_path = join_path(root, "sightings"), join_path(root, "history")
    # A part counts once its history is stored; a part that an interrupted run left is replaced.
    history = state.read_parts(spark, history_path, HISTORY_SCHEMA)
    done = [int(r.part) for r in history.select("part").distinct().collect()]
    stored = state.read_parts(spark, sightings_path, check_history.SIGHTING_SCHEMA).where(F.col("part").cast("int").isin(done))
    (fund, fund_files), (company, company_files) = (
        _new_rows(raw, source, stored)
        for raw, source in ((raw_fund, "fund_transactions"), (raw_company, "company_transactions"))
    )
    files = [f for f in (fund_files, company_files) if f is not None]
    if files:
        part = max(done, default=-1) + 1
        lookup = staging.join_ready_lookup(aliases)
        new = check_history.sightings(
            staging.stage_funds(fund, None, lookup=lookup, extract_time=True),
            staging.stage_companies(company, None, lookup=lookup, extract_time=True),
        )
        for listed in files:
            new = new.unionByName(listed)
        state.add_part(new, sightings_path, str(part))
        seen = state.read_parts(spark, sightings_path, check_history.SIGHTING_SCHEMA).where(
            F.col("part").cast("int").isin([*done, part])
        )
        arrived = seen.where(F.col("kind") == FILE)
        since = arrived.where(F.col("part").cast("int") == part).agg(F.min("at")).first()[0]
        whole = check_history.check_history(seen.drop("part"), arrived.select("at"))
        state.add_part(whole.where(F.col("as_of") >= F.lit(since)), history_path, str(part))
        history = state.read_parts(spark, history_path, HISTORY_SCHEMA)
    newest = F.max_by(F.struct("failures", "change"), F.col("part").cast("int"))
    return history.groupBy("check_name", "as_of").agg(newest.alias("_n")).select("check_name", "as_of", "_n.failures", "_n.change")
