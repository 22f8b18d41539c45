"""Market analytics beyond the fixed report: finer groups, calendar periods,
rolling windows, per-group quantiles and rankings.

Unless stated, counts include every row (repeats and null prices), means and
medians use non-null prices and are left unrounded, and rows with a null
transfer date are left out of calendar-period groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.codes import property_type_label
from landledger.functions.numeric import exact_mean, ratio_pct, relative_change_pct
from landledger.functions.postcode import outward_code
from landledger.operators.groups import price_totals, stats_with_median
from landledger.operators.joins import join_on_keys
from landledger.operators.quantiles import lower_middle, nearest_rank, upper_middle, value_stats
from landledger.plans.report import outlier_rates

# Fixed price cap and bucket width of the per-type price distribution.
BUCKET_CAP = 1_200_000
BUCKET_WIDTH = 20_000
# Sales a district needs within a year to be ranked in it.
MIN_DISTRICT_YEAR_SALES = 15
# Months in a trailing window (the month itself and the 11 before it).
ROLLING_MONTHS = 12
# Highest-priced sales listed per county.
SALES_PER_COUNTY = 3
# What names a property.
ADDRESS = ["postcode", "paon", "saon"]
# Deciles and quartiles reported per county.
COUNTY_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def _labelled(sales: DataFrame) -> DataFrame:
    return sales.withColumn("property_type_label", property_type_label("property_type"))


def _dated(sales: DataFrame) -> DataFrame:
    """Rows with a transfer date, with its calendar year and month."""
    return (sales.where(F.col("date_of_transfer").isNotNull())
            .withColumn("year", F.year("date_of_transfer"))
            .withColumn("month", F.month("date_of_transfer")))


def _month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return year * F.lit(12) + month - F.lit(1)


def monthly_trend_by_year(sales: DataFrame) -> DataFrame:
    """Count, mean and median per calendar year-month, with the median's change
    from the immediately preceding calendar month (null if that month is absent)."""
    stats = stats_with_median(_dated(sales), ["year", "month"])
    idx = _month_index(F.col("year"), F.col("month"))
    # at most one row per calendar month reaches this window
    w = Window.orderBy("idx")
    rows = stats.withColumn("idx", idx)
    prev_ok = F.lag("idx").over(w) == F.col("idx") - 1
    return rows.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "count",
        exact_mean("total", "n").alias("avg_price"),
        F.col("median").alias("median_price"),
        F.when(prev_ok, relative_change_pct("median", F.lag("median").over(w)))
        .alias("median_change_pct"),
    ).orderBy("year", "month")


def district_monthly_median(sales: DataFrame) -> DataFrame:
    """Count and exact median price per district and calendar year-month."""
    stats = stats_with_median(_dated(sales), ["district", "year", "month"])
    return stats.select("district", F.col("year").cast("int"), F.col("month").cast("int"),
                        "count", F.col("median").alias("median_price"))


def county_type_summary(sales: DataFrame) -> DataFrame:
    """Count, mean and median price for every county and property type label pair."""
    stats = stats_with_median(_labelled(sales), ["county", "property_type_label"])
    return stats.select("county", "property_type_label", "count",
                        exact_mean("total", "n").alias("avg_price"),
                        F.col("median").alias("median_price"))


def district_new_build_premium(sales: DataFrame) -> DataFrame:
    """New-build versus existing mean prices and the premium, per district, unrounded."""
    is_new = F.col("new_build") == "Y"
    is_old = F.col("new_build") == "N"
    sums = sales.groupBy("district").agg(
        F.count_if(is_new).alias("new_count"),
        F.count_if(is_old).alias("existing_count"),
        F.sum(F.when(is_new, F.col("price"))).alias("s_new"),
        F.count(F.when(is_new, F.col("price"))).alias("n_new"),
        F.sum(F.when(is_old, F.col("price"))).alias("s_old"),
        F.count(F.when(is_old, F.col("price"))).alias("n_old"),
    )
    means = sums.select("district", "new_count", "existing_count",
                        exact_mean("s_new", "n_new").alias("mean_new"),
                        exact_mean("s_old", "n_old").alias("mean_existing"))
    return means.withColumn("premium_pct", relative_change_pct("mean_new", "mean_existing"))


def district_iqr_outliers(sales: DataFrame) -> DataFrame:
    """Per-district nearest-rank quartiles and the count and share of sales outside the fences."""
    rates = outlier_rates(sales, "district")
    return rates.select("district", F.col("q1").cast("long"), F.col("q3").cast("long"),
                        "total", "outlier_count",
                        ratio_pct("outlier_count", "total").alias("outlier_pct"))


def price_bucket_by_type(sales: DataFrame, cap: int = BUCKET_CAP,
                         width: int = BUCKET_WIDTH) -> DataFrame:
    """Sales per fixed-width price bucket up to the cap for every label, Other included."""
    kept = _labelled(sales).where(F.col("price") <= cap)
    bucket = F.col("price") - F.pmod(F.col("price"), F.lit(width))
    return (kept.groupBy("property_type_label", bucket.alias("price_bucket"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def county_yearly_change(sales: DataFrame) -> DataFrame:
    """Count and exact median per county and year, with the change from the county's previous year."""
    stats = stats_with_median(_dated(sales), ["county", "year"])
    # windows run over the aggregated county-years, a few per county
    w = Window.partitionBy("county").orderBy("year")
    prev_ok = F.lag("year").over(w) == F.col("year") - 1
    return stats.select(
        "county", F.col("year").cast("int"), "count", F.col("median").alias("median_price"),
        F.when(prev_ok, relative_change_pct("median", F.lag("median").over(w)))
        .alias("median_change_pct"),
    )


def top_sales_by_county(sales: DataFrame, k: int = SALES_PER_COUNTY) -> DataFrame:
    """The ``k`` highest-priced sales of each county, ties by transaction id.

    The rank filter lets Spark keep only the top rows of each county in every
    map task before the shuffle, so a large county sends k rows per task.
    """
    cols = ["transaction_id", "price", "date_of_transfer", "postcode", "district"]
    priced = sales.where(F.col("price").isNotNull()).select("county", *cols)
    tie_break = [F.col(c).asc_nulls_first() for c in ["date_of_transfer", "postcode", "district"]]
    w = Window.partitionBy("county").orderBy(F.col("price").desc(), F.col("transaction_id").asc(),
                                             *tie_break)
    return (priced.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("county", F.col("rank").cast("int"), *cols))


def price_quantiles_by_county(sales: DataFrame) -> DataFrame:
    """Exact nearest-rank deciles and quartiles of price per county."""
    positions = {name: nearest_rank(q) for name, q in COUNTY_QUANTILES.items()}
    stats = value_stats(sales, ["county"], "price", positions)
    return stats.select("county", "n", *COUNTY_QUANTILES)


def district_leasehold_share(sales: DataFrame) -> DataFrame:
    """Leasehold count and unrounded percent per district."""
    counts = sales.groupBy("district").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("duration") == "L").alias("leasehold_count"),
    )
    return counts.withColumn("leasehold_pct", ratio_pct("leasehold_count", "total"))


def rolling_12m_median_by_county(sales: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Trailing twelve-month sales and exact median price per county and month.

    Works on counts per (county, month, price): each count is added to the
    month itself and the following 11 months, then the median is taken from
    the summed counts. Only months in which the county has a sale are kept.
    """
    dated = _dated(sales).withColumn("idx", _month_index(F.col("year"), F.col("month")))
    counts = dated.groupBy("county", "idx", "price").agg(F.count(F.lit(1)).alias("c"))
    # months with a sale, taken from the counts; the filter on the summed rows
    # keeps this on the shared shuffle (a bare distinct is re-planned as a
    # second scan of the sales)
    active = (counts.groupBy("county", "idx").agg(F.sum("c").alias("_rows"))
              .where(F.col("_rows") > 0).select("county", "idx"))
    spread = (counts
              .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
              .select("county", (F.col("idx") + F.col("shift")).alias("idx"), "price", "c"))
    spread = join_on_keys(spread, active, ["county", "idx"], "left_semi")
    stats = value_stats(spread, ["county", "idx"], "price",
                        {"_lo": lower_middle, "_hi": upper_middle}, weight="c")
    median = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)
    return stats.select(
        "county",
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("int").alias("month"),
        F.col("count").alias("window_sales"), median.alias("window_median"),
    )


def district_rank_by_year(sales: DataFrame, min_count: int = MIN_DISTRICT_YEAR_SALES) -> DataFrame:
    """Rank districts by unrounded mean price within each year (ties share a rank).

    Only districts with ``min_count`` sales in the year take part; a null
    mean has a null rank and counts as lower than any value.
    """
    totals = price_totals(_dated(sales), ["year", "district"]).where(F.col("count") >= min_count)
    means = totals.select(F.col("year").cast("int"), "district", "count",
                          exact_mean("total", "n").alias("avg_price"))
    # windows over the aggregated districts of a year
    w = Window.partitionBy("year").orderBy(F.col("avg_price").desc_nulls_last())
    return means.withColumn(
        "price_rank", F.when(F.col("avg_price").isNotNull(), F.rank().over(w)).cast("int"))


def monthly_volume_by_type(sales: DataFrame) -> DataFrame:
    """Sales and new-build sales per calendar year-month and property type label."""
    return (_labelled(_dated(sales))
            .groupBy("year", "month", "property_type_label")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(F.col("new_build") == "Y").alias("new_build_count"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    "property_type_label", "count", "new_build_count"))


def county_price_index(sales: DataFrame) -> DataFrame:
    """Monthly median-price index per county: each month's exact median relative
    to the county's first month with a median, times 100 (unrounded)."""
    stats = stats_with_median(_dated(sales), ["county", "year", "month"])
    # windows over the aggregated months of a county
    whole = (Window.partitionBy("county").orderBy("year", "month")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    base = F.first("median", ignorenulls=True).over(whole)
    return stats.select(
        "county", F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("count").alias("sales"), F.col("median").alias("median_price"),
        F.when(base != 0, F.col("median") / base * F.lit(100.0)).alias("price_index"),
    )


def postcode_area_yearly_growth(sales: DataFrame, min_count: int = MIN_DISTRICT_YEAR_SALES) -> DataFrame:
    """Year-on-year change of the exact median price per outward postcode, for areas
    with at least ``min_count`` sales in both the year and the year before."""
    dated = _dated(sales).withColumn("postcode_area", outward_code("postcode"))
    stats = (stats_with_median(dated, ["postcode_area", "year"])
             .where(F.col("count") >= min_count))
    # windows over the aggregated years of an area
    w = Window.partitionBy("postcode_area").orderBy("year")
    prev_ok = F.lag("year").over(w) == F.col("year") - 1
    out = stats.select(
        "postcode_area", F.col("year").cast("int"), F.col("count").alias("sales"),
        F.col("median").alias("median_price"),
        F.when(prev_ok, F.lag("median").over(w)).alias("previous_median"),
        prev_ok.alias("_has_previous"),
    )
    return (out.where(F.col("_has_previous"))
            .withColumn("growth_pct", relative_change_pct("median_price", "previous_median"))
            .drop("_has_previous"))


def county_mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Monthly price index per county at the county's overall mix of property types.

    A month's level is what its medians cost against the medians of all
    months, both weighted by each type's share of all the county's sales. So
    selling more flats in a month does not move the index; only prices do.
    """
    used = _dated(sales).where(F.col("price").isNotNull() & F.col("date_of_transfer").isNotNull()
                               & F.col("property_type").isNotNull() & (F.col("property_type") != "O"))
    overall = stats_with_median(used, ["county", "property_type"]).select(
        "county", "property_type", F.col("count").alias("weight"), F.col("median").alias("usual"))
    months = join_on_keys(stats_with_median(used, ["county", "property_type", "year", "month"]), overall,
                          ["county", "property_type"])
    levels = months.groupBy("county", "year", "month").agg(
        F.sum("count").alias("sales"),
        F.try_divide(F.sum(F.col("weight") * F.col("median")), F.sum(F.col("weight") * F.col("usual"))).alias("level"))
    # a county has one row per month here
    first = F.first("level").over(Window.partitionBy("county").orderBy("year", "month"))
    return levels.select("county", F.col("year").cast("int"), F.col("month").cast("int"), "sales",
                         F.try_divide(F.col("level") * 100.0, first).alias("price_index"))


def located_sales(sales: DataFrame, *more: str) -> DataFrame:
    """Sales with a price, date and address; address parts in capitals without white space. Keeps columns ``more``."""
    def plain(c: str):
        return F.regexp_replace(F.upper(c), r"(?U)\s+", "")

    return (sales.select(plain("postcode").alias("postcode"), plain("paon").alias("paon"),
                         F.coalesce(plain("saon"), F.lit("")).alias("saon"), "date_of_transfer", "price", *more)
            .where("price is not null and date_of_transfer is not null and postcode <> '' and paon <> ''"))


def resale_price_changes(sales: DataFrame) -> DataFrame:
    """Each sale of a property that was sold before, with the change from the sale before it.

    A property is its postcode, house and flat in capitals without white
    space. Records of one property and date are one sale at the highest
    price, so repeated rows are no resales.
    """
    sold = located_sales(sales).groupBy(*ADDRESS, "date_of_transfer").agg(F.max("price").alias("price"))
    # a property has one row per date here
    before = Window.partitionBy(*ADDRESS).orderBy("date_of_transfer")
    return (sold.withColumn("previous_date", F.lag("date_of_transfer").over(before))
            .withColumn("previous_price", F.lag("price").over(before)).where("previous_date is not null")
            .select(*ADDRESS, "previous_date", "date_of_transfer", "previous_price", "price",
                    F.try_divide((F.col("price") - F.col("previous_price")).cast("double"),
                                 F.col("previous_price").cast("double")).alias("_change"))
            .withColumn("change_pct", F.col("_change") * 100.0).drop("_change"))
