"""The market report: fifteen results over the sale register.

Conventions of the report: every row counts (repeats, null prices and
unknown codes included); means and medians use non-null prices; means are
rounded half to even to 2 decimals; percentages are computed in doubles and
rounded half to even.

Each function takes the 16-column sale records and returns a small
DataFrame; nothing is collected. With ``weight``, the rows are counts of sales
(see ``landledger.plans.summary``): each stands for that many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.codes import property_type_label
from landledger.functions.numeric import half_even, ratio_pct, relative_change_pct
from landledger.functions.postcode import outward_code
from landledger.operators.groups import mean_even, price_totals, stats_with_median, top_groups
from landledger.operators.joins import join_on_keys, size_checked_broadcast
from landledger.operators.quantiles import exact_median, nearest_rank, order_statistics
from landledger.schema import LISTING_COLUMNS

# Minimum sales for a county, district or postcode area to be ranked.
MIN_COUNTY_SALES = 30
MIN_DISTRICT_SALES = 15
MIN_POSTCODE_AREA_SALES = 15
# Size of the ranked lists and listings.
COUNTY_LIST_SIZE = 10
DISTRICT_LIST_SIZE = 15
POSTCODE_LIST_SIZE = 15
SALES_LIST_SIZE = 20
# Sales at or below this price are nominal and left out of the cheapest listing.
NOMINAL_PRICE = 1000
# Tukey fence factor.
FENCE_FACTOR = 1.5


def _labelled(sales: DataFrame) -> DataFrame:
    return sales.withColumn("property_type_label", property_type_label("property_type"))


def core_stats(sales: DataFrame) -> DataFrame:
    """One row: count, transfer date range and price min, max, mean, median, std."""
    totals = sales.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("date_of_transfer").alias("date_min"),
        F.max("date_of_transfer").alias("date_max"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.count("price").alias("n"),
        F.sum("price").alias("total"),
        F.stddev_samp("price").alias("std"),
    )
    # the median is a one-row result, used as a scalar subquery
    median = exact_median(sales, [], "price", "price_median").select("price_median").scalar()
    return totals.select(
        "total_transactions", "date_min", "date_max", "price_min", "price_max",
        mean_even("total", "n", 2).alias("price_mean"),
        median.alias("price_median"),
        half_even("std", 2).alias("price_std"),
    )


def core_stats_of_counts(counts: DataFrame) -> DataFrame:
    """``core_stats`` from counts per price: columns price, count, date_min and date_max."""
    known, exact = F.when(F.col("price").isNotNull(), F.col("count")), F.col("price").cast("decimal(38,0)")
    totals = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_transactions"), F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"), F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.coalesce(F.sum(known), F.lit(0)).alias("n"), F.sum(F.col("price") * F.col("count")).alias("total"),
        F.sum((exact * exact * F.col("count")).cast("decimal(38,0)")).cast("double").alias("squares"))
    median = exact_median(counts, [], "price", "price_median", "count").select("price_median").scalar()
    spread = F.col("squares") - F.col("total").cast("double") * F.col("total").cast("double") / F.col("n")
    std = F.when(F.col("n") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (F.col("n") - 1)))
    return totals.select("total_transactions", "date_min", "date_max", "price_min", "price_max",
                         mean_even("total", "n", 2).alias("price_mean"), median.alias("price_median"),
                         half_even(std, 2).alias("price_std"))


def by_property_type(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count, mean and median price per property type code, most sales first."""
    stats = stats_with_median(sales, ["property_type"], weight=weight)
    return stats.select(
        "property_type",
        property_type_label("property_type").alias("property_type_label"),
        "count",
        mean_even().alias("avg_price"),
        F.col("median").alias("median_price"),
    ).orderBy(F.col("count").desc(), F.col("property_type").asc_nulls_first())


def ranked_means(sales: DataFrame, key: str, min_count: int, k: int,
                 descending: bool) -> DataFrame:
    """The ``k`` most (or least) expensive groups by rounded mean price."""
    return ranked_totals(price_totals(sales, [key]), key, min_count, k, descending)


def ranked_totals(totals: DataFrame, key: str, min_count: int, k: int, descending: bool) -> DataFrame:
    """The ``k`` most (or least) expensive groups with enough sales, from totals per ``key``.

    A null mean ranks first; ties go by the key ascending, null first.
    """
    groups = totals.where(F.col("count") >= min_count).select(key, "count", mean_even().alias("avg_price"))
    return top_groups(groups, key, "avg_price", k, descending).select(
        F.col("rank").cast("int"), key, "count", "avg_price")


def county_top(sales: DataFrame) -> DataFrame:
    return ranked_means(sales, "county", MIN_COUNTY_SALES, COUNTY_LIST_SIZE, True)


def county_bottom(sales: DataFrame) -> DataFrame:
    return ranked_means(sales, "county", MIN_COUNTY_SALES, COUNTY_LIST_SIZE, False)


def district_top(sales: DataFrame) -> DataFrame:
    return ranked_means(sales, "district", MIN_DISTRICT_SALES, DISTRICT_LIST_SIZE, True)


def district_bottom(sales: DataFrame) -> DataFrame:
    return ranked_means(sales, "district", MIN_DISTRICT_SALES, DISTRICT_LIST_SIZE, False)


def _with_area(sales: DataFrame) -> DataFrame:
    return sales.withColumn("postcode_area", outward_code("postcode"))


def postcode_top(sales: DataFrame) -> DataFrame:
    return ranked_means(_with_area(sales), "postcode_area", MIN_POSTCODE_AREA_SALES,
                        POSTCODE_LIST_SIZE, True)


def postcode_bottom(sales: DataFrame) -> DataFrame:
    return ranked_means(_with_area(sales), "postcode_area", MIN_POSTCODE_AREA_SALES,
                        POSTCODE_LIST_SIZE, False)


def tenure_summary(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and rounded mean price per raw tenure code."""
    return price_totals(sales, ["duration"], weight=weight).select(
        "duration", "count", mean_even().alias("avg_price"))


def leasehold_share(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Leasehold count and percent (half to even, 1 decimal) per property type label."""
    each = F.col(weight) if weight else F.lit(1).cast("long")
    counts = _labelled(sales).groupBy("property_type_label").agg(
        F.sum(each).alias("total"),
        F.sum(F.when(F.col("duration") == "L", each).otherwise(0)).alias("leasehold_count"),
    )
    return counts.select(
        "property_type_label", "total", "leasehold_count",
        half_even(ratio_pct("leasehold_count", "total"), 1).alias("leasehold_pct"),
    ).orderBy(F.col("leasehold_pct").desc_nulls_first(), F.col("property_type_label").asc_nulls_first())


def monthly_trend(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count, mean and median per month of year (years merged), with changes
    from the previous listed month computed from the rounded values."""
    by_month = sales.withColumn("month", F.month("date_of_transfer"))
    stats = stats_with_median(by_month, ["month"], weight=weight)
    # at most 13 aggregated rows reach this window
    prev = Window.orderBy(F.col("month").asc_nulls_first())
    rows = stats.select("month", "count", mean_even().alias("avg_price"),
                        F.col("median").alias("median_price"))
    return rows.select(
        F.col("month").cast("int"), "count", "avg_price", "median_price",
        half_even(relative_change_pct("avg_price", F.lag("avg_price").over(prev)), 2)
        .alias("avg_price_mom_pct_change"),
        half_even(relative_change_pct("median_price", F.lag("median_price").over(prev)), 2)
        .alias("median_price_mom_pct_change"),
    ).orderBy(F.col("month").asc_nulls_first())


def new_build_premium(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Rounded mean prices of new builds (Y) and existing stock (N) per label,
    and the premium in percent computed from the rounded means."""
    is_new = F.col("new_build") == "Y"
    is_old = F.col("new_build") == "N"
    each, priced = F.col(weight) if weight else F.lit(1).cast("long"), F.col("price").isNotNull()
    sums = _labelled(sales).groupBy("property_type_label").agg(
        F.sum(F.when(is_new, F.col("price") * each)).alias("total_new"),
        F.sum(F.when(is_new & priced, each).otherwise(0)).alias("n_new"),
        F.sum(F.when(is_old, F.col("price") * each)).alias("total_old"),
        F.sum(F.when(is_old & priced, each).otherwise(0)).alias("n_old"),
        F.sum(F.when(is_new, each).otherwise(0)).alias("new_build_count"),
        F.sum(F.when(is_old, each).otherwise(0)).alias("existing_count"),
    )
    means = sums.select(
        "property_type_label",
        mean_even("total_new", "n_new").alias("avg_price_new"),
        mean_even("total_old", "n_old").alias("avg_price_old"),
        "new_build_count", "existing_count",
    )
    return means.withColumn(
        "new_build_premium_pct",
        half_even(relative_change_pct("avg_price_new", "avg_price_old"), 1),
    ).orderBy(F.col("new_build_premium_pct").desc_nulls_first(),
              F.col("property_type_label").asc_nulls_first())


def _listing(sales: DataFrame, order: list, k: int) -> DataFrame:
    # ties beyond the transaction id fall back to the listed columns, so the
    # cut is the same under any partitioning
    tie_break = [F.col(c).asc_nulls_first() for c in LISTING_COLUMNS if c != "price"]
    rows = _labelled(sales).select("transaction_id", *LISTING_COLUMNS)
    w = Window.orderBy(*order, F.col("transaction_id").asc_nulls_first(), *tie_break)
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), *LISTING_COLUMNS))


def top_sales(sales: DataFrame, k: int = SALES_LIST_SIZE) -> DataFrame:
    """The ``k`` highest prices, null prices first, ties by transaction id."""
    return _listing(sales, [F.col("price").desc_nulls_first()], k)


def cheapest_sales(sales: DataFrame, k: int = SALES_LIST_SIZE,
                   floor_price: int = NOMINAL_PRICE) -> DataFrame:
    """The ``k`` lowest prices strictly above the nominal price."""
    return _listing(sales.where(F.col("price") > floor_price),
                    [F.col("price").asc()], k)


def label_fences(sales: DataFrame, key: str = "property_type_label",
                 weight: str | None = None) -> DataFrame:
    """Nearest-rank quartiles and Tukey fences of price per value of ``key``
    (rows weighted by ``weight`` when given, as in a value-count table)."""
    q = order_statistics(sales, [key], "price",
                         {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)}, weight)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        key, "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(FENCE_FACTOR) * iqr).alias("lower"),
        (F.col("q3") + F.lit(FENCE_FACTOR) * iqr).alias("upper"),
    )


def _outside(price: str = "price") -> F.Column:
    return (F.col(price) < F.col("lower")) | (F.col(price) > F.col("upper"))


def iqr_flags(sales: DataFrame) -> DataFrame:
    """Every sale with its property type's quartiles, fences and an outlier flag.

    The fence table has one row per label; it is broadcast once its size has
    been measured, so the sale rows are not shuffled for the join.
    """
    labelled = _labelled(sales)
    fences = size_checked_broadcast(label_fences(labelled))
    joined = join_on_keys(labelled.select("transaction_id", "price", "property_type_label"),
                          fences, ["property_type_label"], "left")
    return joined.select(
        "transaction_id", "price", "property_type_label",
        F.col("q1").cast("double"), F.col("q3").cast("double"),
        F.col("iqr").cast("double"), "lower", "upper",
        F.when(F.col("price").isNotNull() & F.col("q1").isNotNull(), _outside())
        .alias("is_outlier"),
    )


def outlier_rates(sales: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Fences per group and the count of sales outside them.

    Works on counts per (group, price) rather than on sale rows: the fences
    and the outlier count both come from that one table, so the sales are
    scanned once and the join with the fences is over distinct prices only.
    """
    counts = sales.groupBy(key, "price").agg(F.sum(weight or F.lit(1).cast("long")).alias("c"))
    fences = label_fences(counts, key, weight="c")
    joined = join_on_keys(counts, fences, [key], "left")
    return joined.groupBy(key).agg(
        F.first("q1", ignorenulls=True).alias("q1"),
        F.first("q3", ignorenulls=True).alias("q3"),
        F.sum("c").alias("total"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull() & _outside(), F.col("c"))),
                   F.lit(0)).alias("outlier_count"),
    )


def iqr_outlier_rates(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Share of Tukey-fence outliers within each property type label, most first."""
    rates = outlier_rates(_labelled(sales), "property_type_label", weight)
    return rates.select(
        "property_type_label", "total", "outlier_count",
        half_even(ratio_pct("outlier_count", "total"), 2).alias("outlier_pct"),
    ).orderBy(F.col("outlier_pct").desc_nulls_first(), F.col("property_type_label").asc_nulls_first())
