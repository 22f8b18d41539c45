"""Indexes, values and odd prices, on made-up courses and errors and on the test tables."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landledger.plans import market, valuation
from landledger.sources.tables import read_sales
from tests.support import data_dir
from tests.test_market_by_hand import sales


def home(house, price, year, month, **more):
    return {"postcode": "AB1 2CD", "paon": str(house), "price": price, "county": "X",
            "date_of_transfer": datetime.datetime(year, month, 3)} | more


def test_repeat_sales_recover_a_price_course(spark):
    course = {(2024, m): 100 * math.exp(0.03 * m + 0.1 * math.sin(m)) for m in range(1, 13)}
    rng, months = random.Random(1), sorted(course)
    rows = []
    for house in range(80):
        size = rng.randrange(10**7, 10**8)
        for y, m in rng.sample(months, rng.choice([1, 2, 3])):
            rows += [home(house, round(size * course[y, m]), y, m)] * rng.choice([1, 2])
    rows += [home("far", 10, 2030, 1), home("far", 20, 2030, 5), home("free", 0, 2024, 1), home("free", 9, 2024, 2)]
    got = {(r["year"], r["month"]): r for r in valuation.repeat_sales_index(sales(spark, *rows)).collect()}
    first = min(got)
    for month in months:
        assert got[month]["price_index"] == pytest.approx(100 * course[month] / course[first], rel=1e-6)
    assert got[2030, 1]["price_index"] is None and got[2030, 5]["pairs"] == 1
    assert valuation.repeat_sales_index(sales(spark, home(1, 5, 2024, 1))).count() == 0


def test_repeat_sales_are_the_least_squares_fit(spark):
    df = read_sales(spark, data_dir("sf0.1"))
    pairs = market.resale_price_changes(df).where("price > 0 and previous_price > 0").toPandas()
    start, end = (pairs[c].dt.year * 12 + pairs[c].dt.month - 1 for c in ("previous_date", "date_of_transfer"))
    pairs = pairs[start != end]
    months = sorted({*start[pairs.index], *end[pairs.index]})
    rows = np.zeros((len(pairs), len(months)))
    rows[range(len(pairs)), [months.index(m) for m in end[pairs.index]]] = 1
    rows[range(len(pairs)), [months.index(m) for m in start[pairs.index]]] = -1
    change = np.log(pairs["price"] / pairs["previous_price"]).to_numpy()
    levels = np.linalg.lstsq(rows, change, rcond=None)[0]
    got = valuation.repeat_sales_index(df).toPandas()
    assert (got["year"] * 12 + got["month"] - 1).tolist() == months and got["pairs"].sum() == 2 * len(pairs)
    known = got["price_index"].notna().to_numpy()
    assert known.sum() > 2 and np.allclose(got["price_index"][known], 100 * np.exp(levels - levels[0])[known])


def test_revaluation(spark):
    rows = [home(1, 100, 2024, 1, saon=" flat 2"), home(1, 90, 2024, 1, saon="FLAT2", county=None), home(2, 200, 2024, 2),
            home(3, 300, 2024, 4), home(4, 50, 2024, 2, county="Y", property_type="O"), home(5, 70, 2024, 1, county=None),
            home(3, 299, 2024, 4), home("", 1, 2024, 4)]
    df = sales(spark, *rows)
    index = {(r["county"], r["month"]): r["price_index"] for r in market.county_mix_adjusted_index(df).collect()}
    got = {r["paon"]: r for r in valuation.property_revaluation(df).collect()}
    assert set(got) == {"1", "2", "3", "4", "5"} and got["1"]["price"] == 100 and got["1"]["saon"] == "FLAT2"
    assert got["1"]["value_now"] == pytest.approx(100 * index["X", 4] / index["X", 1])
    assert got["3"]["value_now"] == 300 and got["3"]["value_month"] == "2024-04"
    assert (got["4"]["value_now"], got["4"]["value_month"]) == (None, None)  # no index for homes of type Other
    assert (got["5"]["value_now"], got["5"]["value_month"]) == (70, "2024-01")


def test_mispriced_sales(spark):
    df = read_sales(spark, data_dir("sf0.01"))
    found = valuation.mispriced_sales(df).toPandas()
    used = df.where("price > 0 and date_of_transfer is not null and property_type <> 'O'")
    plain = used.withColumn("m", F.median("price").over(market.Window.partitionBy("property_type")))
    assert len(found) == used.count()
    assert found["deviation"].abs().median() <= plain.select(F.median(F.abs(F.log(F.col("price") / F.col("m"))))).first()[0]
    # made-up typing errors: one price in a hundred ten times too large or too small
    chance = F.pmod(F.xxhash64("transaction_id"), F.lit(200))
    wrong = df.withColumn("price", F.when(chance == 0, F.col("price") * 10).when(chance == 1, F.ceil(F.col("price") / 10))
                          .otherwise(F.col("price")).cast("long"))
    after = valuation.mispriced_sales(wrong).toPandas()
    large = used.groupBy("district").count().where("count >= 15").select("district")
    planted = {r[0] for r in used.where(chance < 2).join(large, "district").select("transaction_id").collect()}
    assert after[after["transaction_id"].isin(planted)]["is_outlier"].mean() >= 0.95
    both = found.drop_duplicates("transaction_id").merge(after.drop_duplicates("transaction_id"), on="transaction_id")
    assert (both["expected_price_y"] / both["expected_price_x"] - 1).abs().median() < 0.03
    assert after["is_outlier"].mean() < 0.1
