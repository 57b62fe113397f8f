"""State kept as parts, of which none is ever changed.

Each extract file or stream batch adds one part: the latest versions among its own
rows, with the columns that rank versions.  The current facts are the latest versions
over all parts.  Adding a part deletes nothing, so a stop at any moment leaves the
earlier parts whole, and the interrupted part is written again under its own name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from navspark.operators.dedup import keep_latest
from navspark.plans import star
from navspark.sources.sinks import join_path

FUND_STATE_COLUMNS = [*star.FUND_EVENT_GRAIN, "transaction_index", "transaction_amount"]
VALUATION_STATE_COLUMNS = [*star.VALUATION_GRAIN, "company_name", "transaction_index", "transaction_amount"]
FUND_STATE_SCHEMA = (
    "fund_name string, transaction_date date, transaction_type string, "
    "transaction_index bigint, transaction_amount decimal(24,9)"
)
VALUATION_STATE_SCHEMA = (
    "fund_name string, company_id bigint, transaction_date date, company_name string, "
    "transaction_index bigint, transaction_amount decimal(24,9)"
)


def add_part(rows: DataFrame, path: str, part: str) -> None:
    """Store ``rows`` as one part; a part of that name that an interrupted run
    left behind is replaced."""
    rows.write.mode("overwrite").parquet(join_path(path, f"part={part}"))


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all parts and the name of their ``part``; empty before the first one."""
    try:
        return spark.read.schema(f"{schema}, part string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, part string")


def fund_state_rows(stg_fund: DataFrame) -> DataFrame:
    """The latest versions among staged fund rows, as a part of the fund state."""
    rows = stg_fund.where(F.col("fund_name").isNotNull()).select(*FUND_STATE_COLUMNS)
    return keep_latest(rows, star.FUND_EVENT_GRAIN, star.fund_event_order())


def valuation_state_rows(stg_company: DataFrame) -> DataFrame:
    """The latest versions among staged company rows that can ever reach the
    valuation fact (type ``Valuation`` with fund, id and name)."""
    rows = stg_company.where(
        (F.col("transaction_type") == "Valuation")
        & F.col("company_id").isNotNull()
        & F.col("company_name").isNotNull()
        & F.col("fund_name").isNotNull()
    )
    return keep_latest(rows.select(*VALUATION_STATE_COLUMNS), star.VALUATION_GRAIN, star.valuation_order())


def fund_fact_from_state(state: DataFrame) -> DataFrame:
    """The fund event fact over all parts of the fund state."""
    latest = keep_latest(state.select(*FUND_STATE_COLUMNS), star.FUND_EVENT_GRAIN, star.fund_event_order())
    return latest.select(
        star.fund_key().alias("fund_sk"),
        "fund_name",
        "transaction_date",
        "transaction_type",
        "transaction_amount",
    )


def valuation_fact_from_state(state: DataFrame, known_funds: DataFrame) -> DataFrame:
    """The valuation fact from valuation state, for funds known so far
    (``known_funds``: a frame with ``fund_name``)."""
    rows = star.join_funds(state, known_funds.select("fund_name").distinct(), keep_slot=True)
    return star.latest_valuations(rows.select(*VALUATION_STATE_COLUMNS, star.SLOT))
