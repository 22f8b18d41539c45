"""Quantiles from stored summaries stay within one percent in rank, and new sales touch only their months."""

import glob

from landledger.plans import price_summaries
from landledger.sources.tables import read_sales
from tests.support import data_dir

QUANTILES = [0.0, 0.1, 0.5, 0.9, 1.0]


def check(spark, folder, sales, first, last):
    prices = sales.where(f"price is not null and date_format(date_of_transfer, 'yyyy-MM') between '{first}' and '{last}'")
    held = {k: sorted(v["price"]) for k, v in prices.select("district", "price").toPandas().groupby("district", dropna=False)}
    held = {None if k != k else k: v for k, v in held.items()}
    got = price_summaries.quantiles_for_months(spark, folder, first, last, QUANTILES).collect()
    assert len(got) == len(QUANTILES) * len(held)
    for r in got:
        ranked, n = held[r["district"]], r["sales"]
        ranks = [i for i, p in enumerate(ranked, 1) if p == r["value"]]
        assert n == len(ranked) and min(abs(i - r["quantile"] * n) for i in ranks) <= 0.01 * n + 1


def test_quantiles_for_months(spark, tmp_path):
    folder, sales = str(tmp_path / "summaries"), read_sales(spark, data_dir("sf0.1"))
    sales = sales.selectExpr("price", "date_of_transfer", "if(county like 'GREATER%', 'all', district) as district")
    early = sales.where("date_of_transfer < '2025-01-01'")
    price_summaries.add_sales(early, folder)
    before = set(glob.glob(f"{folder}/*/*.parquet"))
    price_summaries.add_sales(sales.where("date_of_transfer >= '2025-01-01'"), folder)
    assert all("month=202" in p and p.split("month=")[1] >= "2025" for p in set(glob.glob(f"{folder}/*/*.parquet")) - before)
    check(spark, folder, sales, "2023-01", "2026-12")
    check(spark, folder, sales, "2024-12", "2025-01")
    check(spark, folder, sales, "2024-05", "2024-05")
