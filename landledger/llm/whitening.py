"""Embedding whitening: leading principal components, scaled to unit variance.

Entries are first put on a grid of whole numbers, so sums over any number of
vectors are exact. Tasks add up centred products of their own vectors, and
only matrices with one row per dimension travel. The components of the small
covariance matrix are then sent to all tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.symmetric_eigen import leading_components

COMPONENTS = 32
# Whole numbers stand for steps of 1/64 around zero.
GRID, OFFSET = 64, 1_000_000
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")
# Squares beyond this do not fit a long.
MOST_DEVIATION = 9.2e18


def grid_vectors(batch: pa.RecordBatch, size: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, whole-number vectors) of a batch (id, vector), one pair per length of vector, or only for ``size``.

    Vectors that are null or hold null or infinite entries or NaN are left out.
    """
    ids, vectors = batch.column(0), batch.column(1)
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths) if size is None else [size]:
        if length < 1:
            continue
        at = pa.array(np.flatnonzero(lengths == length))
        values = vectors.take(at).flatten().cast("double").fill_null(np.nan)
        entries = values.to_numpy(zero_copy_only=False).reshape(-1, length)
        good = np.isfinite(entries).all(axis=1)
        yield ids.take(at).filter(pa.array(good)), np.floor(GRID * entries[good]).astype(np.int64) + OFFSET


def vector_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum per dimension, over the most frequent length (the longer one in a tie)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in grid_vectors(batch):
                own = np.append(len(x), x.sum(axis=0))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + own
        yield pa.RecordBatch.from_pydict({"size": pa.array(list(totals), "int32"),
                                          "total": pa.array([t.tolist() for t in totals.values()], pa.list_(pa.int64()))})

    per_place = (vectors.mapInArrow(sums, "size int, total array<long>").select("size", F.posexplode("total").alias("at", "value"))
                 .groupBy("size", "at").agg(F.sum("value").alias("value")))
    # one number per dimension
    per_size = (per_place.groupBy("size").agg(F.max(F.when(F.col("at") == 0, F.col("value"))).alias("n"),
                                              F.sort_array(F.collect_list(F.struct("at", "value"))).alias("sums"))
                .where("n > 0").orderBy(F.desc("n"), F.desc("size")).first())
    if per_size is None:
        return 0, np.empty(0, np.int64)
    return per_size["n"], np.array([s["value"] for s in per_size["sums"]][1:], np.int64)


def centred_covariance(vectors: DataFrame, size: int, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``n``) of ``centre(x)`` over all grid vectors x of length ``size``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, x in grid_vectors(batch, size):
                centred = centre(x)
                total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), "int32"),
                                              "total": pa.array(total.tolist(), pa.list_(pa.float64()))})

    entries = (vectors.mapInArrow(products, "row int, total array<double>")
               .select("row", F.posexplode("total").alias("at", "value")).groupBy("row", "at").agg(F.sum("value").alias("value")))
    found = entries.toPandas()  # one number per pair of dimensions
    matrix = np.zeros((found["row"].max() + 1,) * 2)
    matrix[found["row"], found["at"]] = found["value"]
    return matrix / n


def whiten(embeddings: DataFrame, vector: str = "embedding", vector_id: str = "vec_id",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates: one row per vector of ``embeddings`` and leading component.

    Each entry c counts as x = floor(64 c) + 1000000. Columns: vec_id,
    component (from 1, by falling variance), n (vectors), deviation (exact
    squared distance of n x from the sum of all vectors; null beyond a long),
    whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened vectors is from the
    identity, at most).

    Vectors that are null or hold null, infinite or NaN entries are dropped,
    and so are vectors of another length than most. Components without
    variance are left out, so equal vectors give no rows. Repeated rows count
    each; other columns are ignored.
    """
    vectors = embeddings.select(F.col(vector_id).cast("long"), vector)
    n, sums = vector_sums(vectors)
    size = len(sums)
    if not n:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    whole, rest = sums // n, sums % n  # x - sums / n without losing digits
    covariance = centred_covariance(vectors, size, n, lambda x: (x - whole) - rest / n)
    variances, basis = leading_components(covariance, components)
    kept = variances > size * np.finfo(float).eps * max(variances[0], 0.0)
    if not kept.any():
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    explained, scaled = variances[kept] / covariance.trace(), basis[:, kept] / np.sqrt(variances[kept])
    sent = embeddings.sparkSession.sparkContext.broadcast(scaled)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - whole) - rest / n) @ sent.value

    k = len(explained)
    error = float(np.abs(centred_covariance(vectors, size, n, project) - np.eye(k)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in grid_vectors(batch, size):
                distance, each = n * (x - whole) - rest, pa.array(np.repeat(np.arange(len(x)), k))
                too_far = (distance.astype(float) ** 2).sum(axis=1) > MOST_DEVIATION
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.take(each),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * k, n)),
                    "deviation": pa.array((distance * distance).sum(axis=1), mask=too_far).take(each),
                    "whitened": pa.array(project(x).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(x) * k, error))})

    return vectors.mapInArrow(rows, WHITENED)
