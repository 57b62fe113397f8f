"""Exact decimal expressions against Python's Decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from navspark.functions.numeric import money_times_ratio, plain_number_text, rounded_ratio

NANO = Decimal("0.000000001")


def _cases():
    rng = random.Random(7)
    cases = [(11, 224), (5, 96), (-11, 224), (11, -224), (1, 2 * 10**9), (3, 2 * 10**9), (0, 5), (4999996, 10**16)]
    for _ in range(300):
        n = rng.randint(-10**14, 10**14) * rng.choice([1, 10, 100]) // 100
        d = rng.randint(1, 10**12) * rng.choice([1, -1])
        cases.append((n, d))
    return cases


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    cases = _cases()
    df = spark.createDataFrame([(str(Decimal(n) / 100), str(Decimal(d) / 100), d) for n, d in cases], "n string, d string, w long")
    out = df.select(
        rounded_ratio(F.col("n").cast("decimal(24,9)"), F.col("d").cast("decimal(24,9)"), 9).alias("money_ratio"),
        rounded_ratio(F.col("n").cast("decimal(24,9)"), F.col("w"), 0).alias("whole_ratio"),
    ).collect()
    for (n, d), row in zip(cases, out):
        exact = (Decimal(n) / Decimal(d)).quantize(NANO, rounding=ROUND_HALF_UP)
        assert row.money_ratio == exact, (n, d)
        whole = (Decimal(n) / 100 / Decimal(d)).quantize(NANO, rounding=ROUND_HALF_UP)
        if abs(whole) < Decimal(9e9):
            assert row.whole_ratio == whole, (n, d)


def test_products_and_plain_text(spark):
    row = spark.sql(
        "SELECT CAST(5000000 AS DECIMAL(24,9)) v, CAST(0.052083333 AS DECIMAL(19,9)) r, CAST(-1 AS DECIMAL(24,9)) m"
    ).select(
        money_times_ratio("v", "r").alias("p"),
        plain_number_text(F.col("m")).alias("t"),
        plain_number_text(F.lit(0).cast("decimal(24,9)")).alias("z"),
        plain_number_text(F.lit("0.500").cast("decimal(24,9)")).alias("h"),
    ).first()
    assert row.p == Decimal("260416.665")
    assert (row.t, row.z, row.h) == ("-1", "0", "0.5")
