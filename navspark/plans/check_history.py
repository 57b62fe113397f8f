"""How the failures of each data check rose and fell as extracts arrived.

Every extract is reduced once to sightings: how many rows broke a row rule, and which values stood
together, such as a company id and a name.  Sightings of different extracts add up, so the history
follows from them and no extract is read twice.  A failure that depends on several rows begins when
the row that completes it arrives, and may end, as when a company's missing fund turns up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.plans import quality

CHECKS = [
    "check_not_null_staging",
    "check_unique_dim_fund",
    "check_unique_combination",
    "check_accepted_values",
    "check_orphan_company_funds",
    "check_sign_by_type",
    "check_date_bounds",
    "check_company_id_name_one_to_one",
    "check_fund_name_size_one_to_one",
    "check_positive_values",
]

#: ``at``: when; ``n``: how often, or how many failures; ``kind`` tells what ``name`` and ``item`` are.
SIGHTING_SCHEMA = "kind string, name string, item string, at timestamp_ntz, n bigint"

#: Kinds whose name may have one item only: the check that fails from the second one on, and its failures.
_SINGLE = {
    "size of fund": ("check_unique_dim_fund", 2),
    "known size of fund": ("check_fund_name_size_one_to_one", 1),
    "fund of size": ("check_fund_name_size_one_to_one", 1),
    "name of company": ("check_company_id_name_one_to_one", 1),
    "company of name": ("check_company_id_name_one_to_one", 1),
}


def _number(*conditions: Column) -> Column:
    """How many of the conditions hold."""
    total = F.lit(0).cast("bigint")
    for condition in conditions:
        total += F.coalesce(condition, F.lit(False)).cast("bigint")
    return total


def _seen(kind: str, name: Column, item: Column | None = None, when: Column | None = None, n: Column | None = None, at: Column | None = None) -> Column:
    """A sighting, or NULL unless ``when`` holds."""
    sighting = F.struct(
        F.lit(kind).alias("kind"),
        name.cast("string").alias("name"),
        (F.lit(None) if item is None else item).cast("string").alias("item"),
        (F.col("extracted_at") if at is None else at).cast("timestamp_ntz").alias("at"),
        (F.lit(1) if n is None else n).cast("bigint").alias("n"),
    )
    return F.when(F.lit(True) if when is None else when, sighting)


def _failures(check: str, n: Column, at: Column | None = None) -> Column:
    return _seen("failures", F.lit(check), when=n != 0, n=n, at=at)


def _date_failures() -> list[Column]:
    """A date may lie before the first one allowed, or in the future until that day has come."""
    date = F.col("transaction_date")
    ahead = _number(date.cast("timestamp_ntz") > F.col("extracted_at")) * _number(date > F.col("extracted_at").cast("date"))
    return [
        _failures("check_date_bounds", _number(date < F.lit(quality.START_DATE)) + ahead),
        _failures("check_date_bounds", -ahead, at=date),
    ]


def _outside(column: str, accepted: list[str]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(accepted)


def _summed(rows: DataFrame, sightings: list[Column]) -> DataFrame:
    seen = rows.select(F.explode(F.array_compact(F.array(*sightings))).alias("_s")).select("_s.*")
    return seen.groupBy("kind", "name", "item", "at").agg(F.sum("n").alias("n"))


def sightings(stg_fund: DataFrame, stg_company: DataFrame) -> DataFrame:
    """What the checks need to know of staged rows that have ``extracted_at``."""
    fund, size, company, name = (F.col(c) for c in ("fund_name", "fund_size", "company_id", "company_name"))
    kind = F.col("transaction_type")
    funds = _summed(
        stg_fund,
        [
            _failures("check_not_null_staging", _number(*(F.col(c).isNull() for c in quality.FUND_REQUIRED))),
            _failures(
                "check_accepted_values",
                _number(_outside("transaction_type", quality.FUND_TYPES), _outside("sector", quality.FUND_SECTORS)),
            ),
            _failures("check_sign_by_type", _number(quality.sign_breaks())),
            _failures("check_positive_values", _number(size <= 0, F.col("transaction_index") <= 0)),
            *_date_failures(),
            _seen("fund", fund),
            _seen("size of fund", fund, size),
            _seen("known size of fund", fund, size, when=size.isNotNull()),
            _seen("fund of size", size, fund, when=size.isNotNull()),
            # Each fund, date and type is one event, which keeps its type whatever version counts.
            _seen(
                "odd event",
                F.to_json(F.struct("fund_name", "transaction_date", "transaction_type")),
                when=_outside("transaction_type", quality.FUND_TYPES),
            ),
        ],
    )
    both = company.isNotNull() & name.isNotNull()
    companies = _summed(
        stg_company,
        [
            _failures("check_not_null_staging", _number(*(F.col(c).isNull() for c in quality.COMPANY_REQUIRED))),
            _failures("check_accepted_values", _number(_outside("transaction_type", quality.COMPANY_TYPES))),
            _failures("check_positive_values", _number(F.col("transaction_index") <= 0, F.col("transaction_amount") <= 0)),
            *_date_failures(),
            _seen("fund of company row", fund, when=fund.isNotNull()),
            _seen("name of company", company, name, when=both),
            _seen("company of name", name, company, when=both),
            _seen(
                "version",
                F.to_json(F.struct("fund_name", "company_id", "transaction_date", "transaction_index")),
                when=kind == "Valuation",
            ),
        ],
    )
    return funds.unionByName(companies)


def _changes(seen: DataFrame) -> DataFrame:
    """By how much each check's failures change, and when."""
    fields = ["check_name", "at", "n"]

    def of(kind: str) -> DataFrame:
        return seen.where(F.col("kind") == kind)

    counted = of("failures").select(F.col("name").alias("check_name"), "at", "n")

    # The second item of a name breaks the rule.
    first = seen.where(F.col("kind").isin(*_SINGLE)).groupBy("kind", "name", "item").agg(F.min("at").alias("at"))
    place = F.row_number().over(Window.partitionBy("kind", "name").orderBy("at"))
    rule = F.create_map(*(F.lit(x) for k, (check, n) in _SINGLE.items() for x in (k, f"{check},{n}")))[F.col("kind")]
    several = (
        first.withColumn("_place", place)
        .where("_place = 2")
        .select(F.split_part(rule, F.lit(","), F.lit(1)).alias("check_name"), "at", F.split_part(rule, F.lit(","), F.lit(2)).cast("bigint").alias("n"))
    )

    so_far = Window.partitionBy("name").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_time = of("version").groupBy("name", "at").agg(F.sum("n").alias("n")).withColumn("_total", F.sum("n").over(so_far))
    repeated = per_time.where((F.col("_total") > 1) & (F.col("_total") - F.col("n") < 2)).select(
        F.lit("check_unique_combination").alias("check_name"), "at", F.lit(1).cast("bigint").alias("n")
    )

    events = of("odd event").groupBy("name").agg(F.min("at").alias("at"))
    odd = events.select(F.lit("check_accepted_values").alias("check_name"), "at", F.lit(1).cast("bigint").alias("n"))

    known = of("fund").groupBy("name").agg(F.min("at").alias("_known"))
    rows = of("fund of company row").groupBy("name", "at").agg(F.sum("n").alias("n"))
    orphans = rows.join(known, "name", "left").where(F.col("_known").isNull() | (F.col("at") < F.col("_known")))
    orphans = orphans.select(
        F.lit("check_orphan_company_funds").alias("check_name"),
        F.explode(F.array(F.struct("at", "n"), F.struct(F.col("_known").alias("at"), (-F.col("n")).alias("n")))).alias("_c"),
    ).select("check_name", "_c.at", "_c.n")
    whole = counted
    for part in (several, repeated, odd, orphans):
        whole = whole.unionByName(part.select(*fields))
    return whole.where(F.col("at").isNotNull())


def check_history(seen: DataFrame, times: DataFrame) -> DataFrame:
    """Failures of each check as of each time of ``times`` (``at``), and their change since the
    time before (NULL at the first)."""
    changes = _changes(seen).groupBy("check_name", "at").agg(F.sum("n").alias("n"))
    names = F.explode(F.array(*(F.lit(c) for c in CHECKS)))
    moments = times.distinct().select(names.alias("check_name"), "at", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("_asked"))
    in_order = Window.partitionBy("check_name").orderBy("at")
    return (
        changes.withColumn("_asked", F.lit(False))
        .unionByName(moments)
        .withColumn("failures", F.sum("n").over(in_order))
        .where("_asked")
        .select(
            "check_name",
            F.col("at").alias("as_of"),
            "failures",
            (F.col("failures") - F.lag("failures").over(in_order)).alias("change"),
        )
    )
