"""Grouped price statistics and ranked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numeric import div_half_away, exact_mean, half_even
from landledger.operators.quantiles import lower_middle, upper_middle, value_stats


def price_totals(df: DataFrame, keys: list[str], price: str = "price", weight: str | None = None) -> DataFrame:
    """Per group: ``count`` of rows (null prices included), ``n`` non-null prices,
    and their exact ``total``. One partially aggregated shuffle on the keys.
    With ``weight``, each row stands for that many rows."""
    if weight:
        known = F.when(F.col(price).isNotNull(), F.col(weight))
        return df.groupBy(*keys).agg(F.sum(weight).alias("count"), F.coalesce(F.sum(known), F.lit(0)).alias("n"),
                                     F.sum(F.col(price) * F.col(weight)).alias("total"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.count(price).alias("n"),
        F.sum(price).alias("total"),
    )


def mean_even(total: str = "total", n: str = "n", digits: int = 2) -> Column:
    """Mean rounded half to even (the report convention)."""
    return half_even(exact_mean(total, n), digits)


def mean_whole_half_away(total: str = "total", n: str = "n") -> Column:
    """Exact mean rounded to whole pounds with halves away from zero (the dashboard convention)."""
    return F.when(F.col(n) > 0, div_half_away(total, n))


def stats_with_median(df: DataFrame, keys: list[str], price: str = "price", weight: str | None = None) -> DataFrame:
    """Per group: count, n, exact total and the exact median of the non-null prices,
    all from one scan (see ``value_stats``). With ``weight``, each row stands for that many rows."""
    stats = value_stats(df, keys, price, {"_lo": lower_middle, "_hi": upper_middle}, weight)
    median = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)
    return stats.select(*keys, "count", "n", "total", median.alias("median"))


def order_column(c: str, descending: bool, nulls_first: bool) -> Column:
    col = F.col(c)
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def ranked(df: DataFrame, order: list[Column], k: int | None = None,
           rank_name: str = "rank") -> DataFrame:
    """Number rows 1.. in ``order`` (which must end in a unique tie-breaker),
    keeping the first ``k``. Used on small, already aggregated tables; with a
    limit Spark keeps only the top rows of each partition before combining."""
    w = Window.orderBy(*order)
    out = df.withColumn(rank_name, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_name) <= k)
    return out


def top_groups(groups: DataFrame, key: str, value: str, k: int, descending: bool,
               null_value_first: bool = True, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` groups by ``value`` with ties broken by ``key`` ascending, null first."""
    order = [order_column(value, descending, null_value_first), F.col(key).asc_nulls_first()]
    return ranked(groups, order, k, rank_name)
