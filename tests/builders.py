"""Small raw extracts built in the tests.  Names are made up; the golden funds' company
ids and amounts are those of a worked example with known NAV results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from navspark.sources.schemas import COUNTRY_ALIAS_SCHEMA, RAW_COMPANY_SCHEMA, RAW_FUND_SCHEMA

EXTRACTED = dt.datetime(2022, 1, 5, 6, 0, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def fund_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (fund_name, fund_size, type, index, date, amount[, sector, country, region, file, extracted_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        r = r + ("Private Equity", "Germany", "Europe", "fund_extract_2022_01.csv", EXTRACTED)[len(r) - 6 :]
        full.append(r)
    return spark.createDataFrame(full, RAW_FUND_SCHEMA)


def company_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (fund_name, company_id, company_name, type, index, date, amount[, sector, country, region, file, extracted_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        r = r + ("Software", "Germany", "Europe", "company_extract_2022_01.csv", EXTRACTED)[len(r) - 7 :]
        full.append(r)
    return spark.createDataFrame(full, RAW_COMPANY_SCHEMA)


def aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            ("Germany", "Germany", "DE", "Europe"),
            ("germany ", "Germany", "DE", "Europe"),
            ("N.L.", "Netherlands", "NL", "Europe"),
            ("NL", "Netherlands", "NL", "Europe"),
            ("Congo", "Republic of the Congo", "CG", "Africa"),
            ("CONGO ", "Democratic Republic of the Congo", "CD", "Africa"),
            ("Éire", "Ireland", "IE", "Europe"),
        ],
        COUNTRY_ALIAS_SCHEMA,
    )


M = 1_000_000

# Company ids and amounts of a worked example with known NAV results, under made-up fund names.
GOLDEN_FUNDS = {
    "Alder Growth Fund": dict(
        size=50,
        commitment=50,
        valuations={"2020-12-31": 50, "2021-06-30": 70, "2021-12-31": 71},
        flows=[],
    ),
    "Birch Capital Partners": dict(
        size=1000,
        commitment=10,
        valuations={"2020-12-31": 8.5, "2021-03-31": 9, "2021-06-30": 9.8, "2021-09-30": 11, "2021-12-31": 12},
        flows=[("Call", "2021-07-15", 1), ("Distribution", "2021-08-11", -0.3)],
    ),
    "Cedar Ventures": dict(
        size=200,
        commitment=10,
        valuations={"2020-12-31": 10, "2021-03-31": 11, "2021-06-30": 12, "2021-09-30": 12, "2021-12-31": 13},
        flows=[("Distribution", "2021-07-01", -1)],
    ),
}

GOLDEN_DATES = ["2020-06-30", "2020-12-31", "2021-03-31", "2021-06-30", "2021-09-30", "2021-12-31"]
# (fund, company id) -> valuations in millions per date above; None means no row.
GOLDEN_COMPANIES = {
    ("Alder Growth Fund", 1): [4, 5, None, None, None, 4],
    ("Alder Growth Fund", 2915): [66, 45, None, None, None, 67],
    ("Birch Capital Partners", 1): [None, 20, 20, 35, 105, 105],
    ("Birch Capital Partners", 435): [None, 60, 65, 65, 80, 120],
    ("Birch Capital Partners", 716): [None, 70, 80, 110, 110, 110],
    ("Birch Capital Partners", 916): [None, 200, 200, 210, 220, 220],
    ("Birch Capital Partners", 1198): [None, 300, 320, 320, 320, 380],
    ("Birch Capital Partners", 2563): [None, 50, 60, 70, 90, 90],
    ("Birch Capital Partners", 4925): [None, 150, 155, 170, 175, 175],
    ("Cedar Ventures", 1): [None, 5, 5, 5, 5, 5],
    ("Cedar Ventures", 916): [None, 155, 180, 185, 190, 200],
    ("Cedar Ventures", 1234): [None, 15, 19, 20, 20, 25],
    ("Cedar Ventures", 4584): [None, 17, 20, 30, 25, 30],
}


def golden_extracts(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    funds = []
    for name, f in GOLDEN_FUNDS.items():
        size = float(f["size"] * M)
        funds.append((name, size, "Commitment", 1.0, d("2020-12-31"), float(f["commitment"] * M)))
        for date, amount in f["valuations"].items():
            funds.append((name, size, "Valuation", 1.0, d(date), float(amount * M)))
        for kind, date, amount in f["flows"]:
            funds.append((name, size, kind, 1.0, d(date), float(amount * M)))
    companies = []
    for (fund, cid), values in GOLDEN_COMPANIES.items():
        for date, v in zip(GOLDEN_DATES, values):
            if v is not None:
                companies.append((fund, cid, f"Holding {cid}", "Valuation", 1, d(date), float(v * M)))
    return fund_rows(spark, funds), company_rows(spark, companies), aliases(spark)
