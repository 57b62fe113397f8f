"""CSV extracts read with the declared schemas give the same NAV as parquet."""

from __future__ import annotations

from navspark.plans.pipeline import FundPipeline
from tests.compare import rows_of
from tests.conftest import data_dir


def test_csv_extracts_give_the_same_fund_nav(spark, tmp_path):
    parquet = FundPipeline(spark, data_dir("sf0.001"))
    for name, df in (("fund_transactions", parquet.raw_fund), ("country_aliases", parquet.aliases)):
        cols = [c for c in df.columns if c not in ("extract_file", "extracted_at")]
        df.select(*cols).write.option("header", True).csv(str(tmp_path / name))
    csv = FundPipeline(spark, str(tmp_path), fmt="csv")
    assert csv.raw_fund.count() == parquet.raw_fund.count()
    assert csv.raw_fund.where("extract_file IS NULL").count() == 0
    assert rows_of(csv.fund_nav.collect()) == rows_of(parquet.fund_nav.collect())
