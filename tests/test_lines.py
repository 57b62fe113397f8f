"""CSV lines and CSV extracts with malformed records.  All lines are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

from navspark import jobs
from navspark.plans.pipeline import FundPipeline
from navspark.sources.lines import parse_lines
from navspark.sources.schemas import FUND_BUSINESS_COLUMNS, RAW_FUND_SCHEMA
from tests.compare import rows_of
from tests.conftest import data_dir

FIELDS = RAW_FUND_SCHEMA.fields[:9]
REST = "Call,1,2021-03-31,-2.5,PE,DE,EU"


def test_each_line_is_judged_by_itself(spark):
    day = dt.date(2021, 3, 31)
    rest = ("Call", 1.0, day, -2.5, "PE", "DE", "EU")
    cases = {
        f"Alder,5,{REST}": ("Alder", 5.0, *rest),
        f'"Alder, ""A""",1.2E+07,{REST}': ('Alder, "A"', 1.2e7, *rest),
        f'"",,{REST}': ("", None, *rest),
        ",,,,,,,,": (None,) * 9,
        f'Al"der,5,{REST}': "quotes",
        f'"Alder,5,{REST}': "quotes",
        f'"Alder"x,5,{REST}': "quotes",
        f' "Alder",5,{REST}': "quotes",
        f"Alder,5,{REST},": "fields",
        "Alder": "fields",
        f'"a" b,{REST}': "quotes",
        f'Alder,"",{REST}': "value",
        f"Alder,#REF!,{REST}": "value",
        f"Alder,1e999,{REST}": "value",
        f"Alder,+5,{REST}": "value",
        f"Alder,.5,{REST}": "value",
        f"Alder,5 ,{REST}": "value",
        "Alder,5,Call,1,2021-02-30,1,a,b,c": "value",
        "Alder,5,Call,1,31/03/2021,1,a,b,c": "value",
        ",".join(FUND_BUSINESS_COLUMNS): "value",
        '"' + '""' * 20_000 + '",5,' + REST: ('"' * 20_000, 5.0, *rest),
        "," * 50_000: "fields",
        None: None,
        " \t ": None,
    }
    df = spark.createDataFrame(list(enumerate(cases)), "line_id long, line string")
    got = {r.line_id: r for r in parse_lines(df, FIELDS).collect()}
    for i, (line, want) in enumerate(cases.items()):
        if want is None:
            assert i not in got
        elif isinstance(want, str):
            assert tuple(got[i]) == (i, *(None,) * 9, want, line)
        else:
            assert tuple(got[i]) == (i, *want, None, None)


def _by_csv_module(line):
    """What Python's own reader makes of a line; only lines with sound quotes are given to it."""
    values = next(csv.reader([line], strict=True))
    if len(values) != 9:
        return "fields"
    for i in (1, 3, 5):
        if values[i] and not (re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", values[i]) and math.isfinite(float(values[i]))):
            return "value"
        values[i] = float(values[i]) if values[i] else None
    if values[4]:
        try:
            values[4] = dt.datetime.strptime(values[4], "%Y-%m-%d").date()
        except ValueError:
            return "value"
    return [v or None if isinstance(v, str) else v for v in values]


def test_lines_of_the_extracts_match_the_csv_module(spark):
    lines = {r.line_id: r for r in spark.read.parquet(f"{data_dir('sf0.01')}/fund_extract_lines.parquet").collect()}
    rows = jobs.load_fund_extract_lines(spark, data_dir("sf0.01")).collect()
    assert {r.line_id for r in rows} == {i for i, r in lines.items() if r.line_no != 1 and (r.line or "").strip()}
    assert {r.problem for r in rows} == {None, "quotes", "fields", "value"}
    for row in rows:
        line = lines[row.line_id].line
        if row.problem:
            assert row.malformed_line == line
        if row.problem != "quotes" and '""' not in line:
            values = [v or None if isinstance(v, str) else v for v in tuple(row)[3:12]]
            assert (row.problem or values) == _by_csv_module(line)


def test_csv_extracts_set_malformed_records_apart(spark, tmp_path):
    folder = tmp_path / "fund_transactions" / "20210430"
    folder.mkdir(parents=True)
    sound = [f"Alder,5,{REST}", f'"Two\nlines",6,{REST}']
    bad = [f"Alder,5 million,{REST}", "Alder,5", f"Alder,5,{REST},more"]
    (folder / "april.csv").write_text("\n".join([",".join(FUND_BUSINESS_COLUMNS), sound[0], *bad, sound[1]]) + "\n")
    other = tmp_path / "company_transactions" / "20210430"
    other.mkdir(parents=True)
    (other / "april.csv").write_text("header\nAlder\n")
    p = FundPipeline(spark, str(tmp_path), fmt="csv")
    assert rows_of(p.raw_fund.select("fund_name", "fund_size").collect()) == rows_of([("Alder", 5.0), ("Two\nlines", 6.0)])
    # The same rows are sound whichever columns are read.
    assert p.raw_fund.select("sector").count() == 2
    april = dt.datetime(2021, 4, 30)
    want = [("fund_transactions", "april.csv", april, line) for line in bad]
    assert rows_of(p.malformed.collect()) == rows_of([*want, ("company_transactions", "april.csv", april, "Alder")])
