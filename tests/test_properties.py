"""Addresses with made-up typing errors, against a comparison of all pairs."""

import random
import re

from landledger.plans.properties import _with_company, property_matching
from tests.test_market_by_hand import sales


def one_error(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 3 or re.search(r"\d", a + b):
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_properties_equal_those_of_all_pairs(spark):
    rng = random.Random(2)

    def typed(word):
        if rng.random() < 0.7:
            return word
        i = rng.randrange(len(word))
        return rng.choice([word[:i] + word[i + 1:], word[:i] + "X" + word[i:], word[:i] + "X" + word[i + 1:],
                           word[:i] + word[i + 1:i + 2] + word[i] + word[i + 2:]])
    streets, houses = ["HIGH STREET", "ÉGLISE ROW", "OAK LA", "MILL LANE 2"], ["12", "12A", "ROSE COTTAGE", "ROSES"]
    rows = [{"postcode": rng.choice(["ab1 2cd", "AB12CD ", "XY9 9ZZ"]), "paon": " ".join(map(typed, rng.choice(houses).split())),
             "saon": rng.choice([None, "", "FLAT 1"]), "street": ", ".join(map(typed, rng.choice(streets).split()))} for _ in range(250)]
    rows += [rows[0], {"postcode": "--", "paon": "1"}, {"postcode": "AB1 2CD", "paon": "-"}, {"postcode": None, "paon": "1"}]
    counts = {}
    for r in rows[:-3]:
        words = re.findall(r"[^\W_]+", " ".join(filter(None, (r["saon"], r["paon"], r["street"]))).upper())
        key = re.sub(r"\s", "", r["postcode"].upper()), " ".join(words)
        counts[key] = counts.get(key, 0) + 1
    keys = sorted(counts, key=lambda k: (k[0], k[1].encode()))
    root = {k: k for k in keys}

    def top(k):
        return k if root[k] == k else top(root[k])
    for i, a in enumerate(keys):
        for b in keys[:i]:
            ours, theirs = a[1].split(), b[1].split()
            if a[0] == b[0] and len(ours) == len(theirs) and all(map(one_error, ours, theirs)):
                low, high = sorted((top(a), top(b)), key=keys.index)
                root[high] = low
    got = {(r["postcode"], r["address"]): (r["property"], r["sales"]) for r in property_matching(sales(spark, *rows)).collect()}
    assert got == {k: (top(k)[1], n) for k, n in counts.items()}
    assert len({top(k) for k in keys}) < len(keys) * 0.8


def test_addresses_without_company_are_not_compared(spark):
    rows = [("A1", "x", ["1", None]), ("A1", "y", ["1", None]), ("A1", "z", ["2", None]), ("B1", "x", ["1", None]), ("A1", "v", ["1"])]
    listed = spark.createDataFrame(rows, "postcode string, address string, fixed array<string>")
    assert sorted(r["address"] for r in _with_company(listed).collect()) == ["x", "y"]
