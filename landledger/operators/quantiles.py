"""Exact order statistics (medians, nearest-rank quantiles) per group.

Spark's ``percentile`` keeps a map of every distinct value of a group and
merges all partial maps of that group in one task. For a group holding a
large share of the register that task becomes the bottleneck. Instead:

1. count rows per (group, value): a partially aggregated shuffle keyed by
   group *and* value, so a hot group spreads over all reducers;
2. sum those counts per (group, value band), where bands are narrow
   logarithmic slices of the value range, and take running band offsets per
   group (a window over at most a few hundred bands per group);
3. find the band holding each wanted position, and run a cumulative count
   only inside those bands (window partitioned by group and band);
4. keep the value whose cumulative range covers each position.

No step holds a group's raw rows in one task; the largest unit of work is
the distinct values of one group within one band.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PositionFn = Callable[[Column], Column]

# Bands per doubling of the value; ~240 bands cover 1 to 1e9.
BANDS_PER_OCTAVE = 8


def value_band(v: Column) -> Column:
    """A band number that never decreases as ``v`` grows."""
    width = F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(float(BANDS_PER_OCTAVE))
    return (F.signum(v.cast("double")) * F.floor(width)).cast("int")


def nearest_rank(q: float) -> PositionFn:
    """0-based position floor((n - 1) * q + 0.5): the nearest-rank quantile."""
    return lambda n: F.floor((n - F.lit(1)) * F.lit(float(q)) + F.lit(0.5))


def lower_middle(n: Column) -> Column:
    return F.floor((n - F.lit(1)) / F.lit(2))


def upper_middle(n: Column) -> Column:
    return F.floor(n / F.lit(2))


def _group_key(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))


def _value_counts(df: DataFrame, keys: list[str], value: str | Column,
                  weight: str | Column | None) -> DataFrame:
    """Rows per (group, value) as columns _g, _v, _c; null values are kept as a value."""
    value_col = F.col(value) if isinstance(value, str) else value
    if weight is None:
        weight_col = F.lit(1).cast("long")
    else:
        weight_col = F.col(weight) if isinstance(weight, str) else weight
    base = df.select(_group_key(keys).alias("_g"), value_col.alias("_v"), weight_col.alias("_w"))
    return base.groupBy("_g", "_v").agg(F.sum("_w").alias("_c")).where(F.col("_c") > 0)


# Band of the null value: below every real band, and never a target.
_NULL_BAND = -(2 ** 31)


def _positions_from_counts(counts: DataFrame, positions: Mapping[str, PositionFn]) -> DataFrame:
    """Per group (_g): n and the value at each wanted position, from value counts.

    Null values stay in the counts under their own band and are left out
    only through window results. A plain ``IS NOT NULL`` filter would be
    pushed below the counting aggregate and make this input differ from the
    counts that feed the group totals, so the scan and shuffle could no
    longer be shared.
    """
    counts = counts.withColumn(
        "_b", F.coalesce(value_band(F.col("_v")), F.lit(_NULL_BAND)))
    real = F.col("_b") != _NULL_BAND
    # running count inside each (group, band) and the band's size
    band = Window.partitionBy("_g", "_b")
    upto = band.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(upto))
              .withColumn("_bc", F.sum("_c").over(band)))
    # band offsets per group: a few hundred bands at most
    per_group = Window.partitionBy("_g")
    before = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    size = F.when(real, F.col("_bc")).otherwise(F.lit(0))
    bands = (ranked.groupBy("_g", "_b").agg(F.max("_bc").alias("_bc"))
             .withColumn("_n", F.sum(size).over(per_group))
             .withColumn("_bstart", F.coalesce(F.sum(size).over(before), F.lit(0))))
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"), fn(F.col("_n")).cast("long").alias("pos"))
        for name, fn in positions.items()
    ])
    targets = (bands
               .withColumn("_tp", F.filter(wanted, lambda t: real & (t["pos"] >= F.col("_bstart"))
                                           & (t["pos"] < F.col("_bstart") + F.col("_bc"))))
               .where(F.size("_tp") > 0)
               .select("_g", "_b", "_bstart", "_n", "_tp"))
    # the value whose cumulative range covers each wanted position
    hits = ranked.join(targets, ["_g", "_b"])
    start = F.col("_bstart") + F.col("_cum") - F.col("_c")
    end = F.col("_bstart") + F.col("_cum")
    picked = hits.select(
        "_g", "_n", "_v",
        F.explode(F.filter("_tp", lambda t: (t["pos"] >= start) & (t["pos"] < end))).alias("_t"))
    return picked.groupBy("_g").agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_t.name") == name, F.col("_v"))).alias(name) for name in positions],
    )


def order_statistics(df: DataFrame, keys: list[str], value: str | Column,
                     positions: Mapping[str, PositionFn],
                     weight: str | Column | None = None) -> DataFrame:
    """Values at given 0-based positions of each group's sorted non-null values.

    Returns one row per group with at least one non-null value: the keys,
    ``n`` (the number of non-null values) and one column per position name.
    A position outside 0..n-1 gives null. With ``weight``, each input row
    stands for that many copies of its value (rows of a value-count table).

    The group travels as one struct column, whose null fields compare equal
    in joins and windows, so every step after the first two shuffles reuses
    their partitioning. Only the value counts and their re-partitioning by
    (group, band) move more than a few rows per group.
    """
    stats = _positions_from_counts(_value_counts(df, keys, value, weight), positions)
    return stats.select(*[F.col(f"_g.{k}").alias(k) for k in keys], "n", *positions)


def value_stats(df: DataFrame, keys: list[str], value: str | Column,
                positions: Mapping[str, PositionFn],
                weight: str | Column | None = None) -> DataFrame:
    """Per group: ``count`` (rows, null values included), ``n`` (non-null values),
    their exact ``total`` and the values at the wanted positions.

    Counts, sums and order statistics all come from one shuffled table of
    counts per (group, value), so the input is scanned and shuffled once.
    With ``weight``, each input row stands for that many rows.
    """
    counts = _value_counts(df, keys, value, weight)
    totals = counts.groupBy("_g").agg(
        F.sum("_c").alias("count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0)).alias("n"),
        F.sum(F.col("_v") * F.col("_c")).alias("total"),
    )
    stats = _positions_from_counts(counts, positions).drop("n")
    joined = totals.join(stats, "_g", "left")
    return joined.select(*[F.col(f"_g.{k}").alias(k) for k in keys], "count", "n", "total",
                         *positions)


def exact_median(df: DataFrame, keys: list[str], value: str | Column,
                 name: str = "median", weight: str | Column | None = None) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    stats = order_statistics(df, keys, value, {"_lo": lower_middle, "_hi": upper_middle}, weight)
    return stats.select(*keys, "n", ((F.col("_lo").cast("double") + F.col("_hi").cast("double"))
                                     / F.lit(2.0)).alias(name))


def nearest_rank_quantiles(df: DataFrame, keys: list[str], value: str | Column,
                           quantiles: Mapping[str, float]) -> DataFrame:
    """Nearest-rank quantiles per group, one column per name in ``quantiles``."""
    return order_statistics(df, keys, value,
                            {name: nearest_rank(q) for name, q in quantiles.items()})
