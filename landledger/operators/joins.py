"""Joins on grouping keys, where a null key is a group like any other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import reliable_checkpoint

# Largest row count of a side that is broadcast after its size was measured.
BROADCAST_MAX_ROWS = 2_000_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null matching null (``<=>``), keeping the left keys.

    ``how`` is one of inner, left, left_semi and left_anti.
    """
    if not keys:
        raise ValueError("a join on grouping keys needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and mark it for broadcast if small.

    The row count is measured after a reliable checkpoint, so the count and
    the later join read the same data; above ``max_rows`` the table is
    returned unmarked and the planner picks a shuffle join.
    """
    stored = reliable_checkpoint(df)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids``, for few ids and a large table.

    Only 64-bit hashes of the ids are broadcast. They filter the table where it
    lies; the rows left are then matched by the key itself.
    """
    hashes = size_checked_broadcast(ids.select(F.xxhash64(key).alias("__hash")).distinct())
    near = rows.join(hashes, F.xxhash64(rows[key]) == hashes["__hash"], "left_semi")
    return near.join(ids.select(key), key, "left_semi")
