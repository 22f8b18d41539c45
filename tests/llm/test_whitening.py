"""Whitening on small made-up vectors, against numpy and exact arithmetic."""

import math

import numpy as np

from landledger.llm.symmetric_eigen import leading_components
from landledger.llm.whitening import whiten


def test_components_equal_a_full_decomposition():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 7, 40):
        for spread in (rng.random(size), np.repeat(2.0, size), np.round(4 * rng.random(size)), np.zeros(size)):
            turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
            matrix = turn * spread @ turn.T
            matrix = (matrix + matrix.T) / 2
            values, vectors = leading_components(matrix, 12)
            assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], atol=1e-13)
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
            assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    good = [(rng.standard_normal(6) * [3, 2, 1, 1, .5, .2] + 5).astype(np.float32).tolist() for _ in range(200)]
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, 0) for i, v in enumerate([*good, good[0], *odd])] + [(None, good[1], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(5)
    got = whiten(vectors).toPandas()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in [*good, good[0], good[1]]]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    assert len(got) == 6 * n and set(got["n"]) == {n} and got["identity_error"].nunique() == 1
    assert got["identity_error"].max() < 1e-9 and abs(got.drop_duplicates("component")["explained"].sum() - 1) < 1e-9
    exact = {i: sum((n * c - s) ** 2 for c, s in zip(x[i], sums, strict=True)) for i in range(201)}
    known = got[got["vec_id"].notna()]
    assert {int(i): d for i, d in zip(known["vec_id"], known["deviation"], strict=True)} == exact
    values = known[known["vec_id"] < 201].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    centred = np.array(x[:201], float) - np.array(sums) / n
    whole = np.array(x, float) - np.array(sums) / n
    variances, basis = np.linalg.eigh(whole.T @ whole / n)
    assert np.allclose(np.abs(values), np.abs(centred @ basis[:, ::-1] / np.sqrt(variances[::-1])), atol=1e-8)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(same).count() == whiten(same.limit(0)).count() == whiten(same.selectExpr(
        "vec_id", "cast(null as array<float>) as embedding")).count() == 0
    assert whiten(same.union(spark.createDataFrame([(3, [1.0, 3.0])], same.schema))).count() == 3
