"""Approximate statistics stay within their promised error against exact values."""

import math

import pandas as pd
import pytest

from landledger import jobs
from tests.support import data_dir

LABELS = {"D": "Detached", "S": "Semi-detached", "T": "Terraced", "F": "Flat/Maisonette", "O": "Other"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def sales(folder):
    return pd.read_parquet(f"{folder}/property_sales.parquet")


def _groups(frame, key):
    return {(None if pd.isna(k) else k): g for k, g in frame.groupby(key, dropna=False)}


def _rank_ok(values, v, target, slack):
    s = sorted(values)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    # some rank r of v in [lo, hi] must satisfy |r - target| <= slack
    return lo <= hi and (lo - slack <= target <= hi + slack)


def test_approx_district_median(spark, sales, folder):
    got = {r["district"]: r for r in jobs.approx_district_median(spark, folder).collect()}
    groups = _groups(sales, "district")
    assert set(got) == set(groups)
    for d, g in groups.items():
        prices = g.price.dropna().astype(int).tolist()
        assert got[d]["rows"] == len(g)
        if not prices:
            assert got[d]["approx_median"] is None
            continue
        n = len(prices)
        assert _rank_ok(prices, got[d]["approx_median"], n / 2, 0.01 * n + 1)


def test_approx_price_deciles(spark, sales, folder):
    labelled = sales.assign(label=sales.property_type.map(lambda c: LABELS.get(c, c)))
    got = {(r["property_type_label"], r["decile"]): r["value"]
           for r in jobs.approx_price_deciles_by_type(spark, folder).collect()}
    expected_keys = set()
    for label, g in _groups(labelled, "label").items():
        prices = g.price.dropna().astype(int).tolist()
        if not prices:
            continue
        n = len(prices)
        for d in range(1, 10):
            expected_keys.add((label, d))
            assert _rank_ok(prices, got[(label, d)], d * n / 10, 0.005 * n + 1)
    assert set(got) == expected_keys


def test_approx_distinct_postcodes(spark, sales, folder):
    got = {r["district"]: r for r in
           jobs.approx_distinct_postcodes_by_district(spark, folder).collect()}
    for d, g in _groups(sales, "district").items():
        exact = g.postcode.dropna().nunique()
        assert got[d]["rows"] == len(g)
        assert math.floor(exact * 0.95) <= got[d]["approx_postcodes"] <= math.ceil(exact * 1.05)
