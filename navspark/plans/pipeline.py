"""The fund pipeline over a folder of tables.

``FundPipeline`` reads ``fund_transactions``, ``company_transactions`` and
``country_aliases`` from ``<data_dir>/<name>.parquet`` and exposes every
layer as a lazy DataFrame, built once per pipeline object.  Options:

* ``known_at`` keeps only extract rows taken at or before that time, to replay
  history as it was known;
* ``fmt`` is ``parquet`` or ``csv``; by default the session's
  ``navspark.input.format`` setting decides, else parquet.  CSV extracts lie in
  folders named ``<data_dir>/<name>``, below a folder per extraction date;
* ``ingested_at`` fixes the load time stamped on staged rows;
* ``materialize`` stores the staged tables, the facts and the fund NAV as
  parquet (in a fresh folder below the session's shared checkpoint folder) the
  first time they are used.  Jobs that read these layers from many branches of one plan set it,
  so each layer is computed once and lineage stays short.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.functions.text import strip_ws
from navspark.functions.times import naive_timestamp
from navspark.operators.sizing import large_groups
from navspark.plans import nav, staging, star
from navspark.sources.extracts import (
    read_company_extract,
    read_country_aliases,
    read_fund_extract,
    read_malformed,
)
from navspark.sources.schemas import RAW_COMPANY_SCHEMA, RAW_FUND_SCHEMA
from navspark.sources.sinks import join_path, work_dir

INPUT_FORMAT_CONF = "navspark.input.format"


class FundPipeline:
    """All layers of the pipeline for one set of extracts."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        known_at: dt.datetime | str | None = None,
        ingested_at: Column | None = None,
        fmt: str | None = None,
        materialize: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.known_at = known_at
        self.ingested_at = ingested_at
        self.fmt = fmt or spark.conf.get(INPUT_FORMAT_CONF, "parquet")
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        path = join_path(work_dir(self.spark), f"layer-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return join_path(self.data_dir, name + suffix)

    def _known(self, df: DataFrame) -> DataFrame:
        if self.known_at is None:
            return df
        return df.where(F.col("extracted_at") <= naive_timestamp(self.known_at))

    # raw inputs -------------------------------------------------------
    @cached_property
    def raw_fund(self) -> DataFrame:
        return self._known(read_fund_extract(self.spark, self._path("fund_transactions"), self.fmt))

    @cached_property
    def raw_company(self) -> DataFrame:
        return self._known(read_company_extract(self.spark, self._path("company_transactions"), self.fmt))

    @cached_property
    def aliases(self) -> DataFrame:
        return read_country_aliases(self.spark, self._path("country_aliases"), self.fmt)

    @cached_property
    def malformed(self) -> DataFrame:
        """Records of both CSV extracts that don't fit their schema, by ``source``."""
        extracts = {"fund_transactions": RAW_FUND_SCHEMA, "company_transactions": RAW_COMPANY_SCHEMA}
        fund, company = (
            self._known(read_malformed(self.spark, self._path(name), schema)).select(F.lit(name).alias("source"), "*")
            for name, schema in extracts.items()
        )
        return fund.unionByName(company)

    # staging ----------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return staging.country_lookup(self.aliases)

    @cached_property
    def stg_fund(self) -> DataFrame:
        return self._keep(staging.stage_funds(self.raw_fund, self.aliases, self.ingested_at))

    @cached_property
    def dated_ledger(self) -> DataFrame:
        """The staged fund rows with the time of their extract."""
        return self._keep(staging.stage_funds(self.raw_fund, self.aliases, self.ingested_at, extract_time=True))

    @cached_property
    def stg_company(self) -> DataFrame:
        return self._keep(staging.stage_companies(self.raw_company, self.aliases, self.ingested_at))

    @cached_property
    def large_funds(self) -> list[str]:
        """The funds with the most company rows, whose companies are dealt to several tasks."""
        return large_groups(self.raw_company, strip_ws("fund_name"))

    # star schema ------------------------------------------------------
    @cached_property
    def dim_fund(self) -> DataFrame:
        return star.dim_fund(self.stg_fund)

    @cached_property
    def dim_company(self) -> DataFrame:
        return star.dim_company(self.stg_company)

    @cached_property
    def bridge_fund_company(self) -> DataFrame:
        return star.bridge_fund_company(self.stg_company, self.dim_fund, large_funds=self.large_funds)

    @cached_property
    def fct_fund_event(self) -> DataFrame:
        return self._keep(star.fct_fund_event(self.stg_fund))

    @cached_property
    def fct_company_valuation(self) -> DataFrame:
        return self._keep(star.fct_company_valuation(self.stg_company, self.dim_fund, large_funds=self.large_funds))

    @cached_property
    def dealt_valuations(self) -> DataFrame:
        """The valuation fact as it is dealt to tasks, by fund and slot, to be carried
        forward without another shuffle.  A stored fact has lost that order."""
        if self.materialize:
            return self.fct_company_valuation
        return star.fct_company_valuation(self.stg_company, self.dim_fund, keep_slot=True, large_funds=self.large_funds)

    # marts ------------------------------------------------------------
    @cached_property
    def fund_nav(self) -> DataFrame:
        return self._keep(nav.fund_nav(self.fct_fund_event))

    @cached_property
    def company_nav_by_ownership(self) -> DataFrame:
        return nav.company_nav_by_ownership(
            self.fct_fund_event, self.fct_company_valuation, self.dim_fund, large_funds=self.large_funds
        )

    @cached_property
    def company_nav_by_allocation(self) -> DataFrame:
        return nav.company_nav_by_allocation(self.fund_nav, self.dealt_valuations, self.large_funds)
