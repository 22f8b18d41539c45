"""The distributed order-statistics operator against a sorted-list model."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landledger.operators.quantiles import exact_median, nearest_rank_quantiles, order_statistics


def nearest(values, q):
    s = sorted(values)
    return s[math.floor((len(s) - 1) * q + 0.5)]


def median(values):
    s = sorted(values)
    n = len(s)
    return (s[(n - 1) // 2] + s[n // 2]) / 2


def test_lower_quartile_of_small_ranges(spark):
    rows = [(n, v) for n in (3, 4, 6, 7) for v in range(1, n + 1)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r["g"]: r["q1"] for r in nearest_rank_quantiles(df, ["g"], "v", {"q1": 0.25}).collect()}
    assert got == {3: 2, 4: 2, 6: 2, 7: 3}


group = st.sampled_from(["a", "b", None])
value = st.one_of(st.none(), st.integers(-3, 3), st.integers(-10**9, 10**9))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(group, value), min_size=1, max_size=60), st.integers(1, 7))
def test_matches_sorted_list_model(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v long").repartition(parts)
    qs = {"p10": 0.1, "q1": 0.25, "q3": 0.75, "p99": 0.99}
    got = {r["g"]: r for r in nearest_rank_quantiles(df, ["g"], "v", qs).collect()}
    meds = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups) == set(meds)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for name, q in qs.items():
            assert got[g][name] == nearest(values, q)
        assert meds[g] == median(values)


def test_whole_table_and_weights(spark):
    # value-count rows: each row stands for ``c`` copies of ``v``
    rows = [(5, 3), (1, 1), (9, 2), (7, 0)]
    df = spark.createDataFrame(rows, "v long, c long")
    r = order_statistics(df, [], "v", {"lo": lambda n: n - n, "hi": lambda n: n - 1}, weight="c").first()
    assert (r["n"], r["lo"], r["hi"]) == (6, 1, 9)
    m = exact_median(df, [], "v", weight="c").first()
    assert m["median"] == 5.0
