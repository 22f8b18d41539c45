"""Chart-ready datasets: the tables behind each report chart.

Each dataset is already in bar order (a ``position`` column) and carries the
labels a chart needs, so a plotting tool only draws. With ``weight``, the rows
are counts of sales and each stands for that many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.codes import month_name, property_type_label, tenure_chart_label
from landledger.functions.numeric import exact_mean, thousands
from landledger.operators.groups import mean_even, price_totals, ranked, stats_with_median
from landledger.operators.quantiles import exact_median, nearest_rank, order_statistics
from landledger.plans import report

# Histogram bins and the quantile that caps the prices it shows.
HISTOGRAM_BINS = 60
HISTOGRAM_CAP_QUANTILE = 0.99


def property_type_bars(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Mean price per property type in ascending bar order, with an n=count label."""
    totals = price_totals(sales, ["property_type"], weight=weight).select(
        "property_type",
        property_type_label("property_type").alias("property_type_label"),
        "count",
        mean_even().alias("avg_price"),
    )
    out = ranked(totals, [F.col("avg_price").asc_nulls_first(),
                          F.col("property_type").asc_nulls_first()], rank_name="position")
    return out.select(
        F.col("position").cast("int"), "property_type", "property_type_label", "count",
        "avg_price", F.concat(F.lit("n="), thousands("count")).alias("count_label"),
    )


def _kept_price_counts(sales: DataFrame, weight: str | None = None) -> tuple[Column, DataFrame]:
    """The price cap (a scalar subquery) and the counts per kept price.

    One scan of the sales gives counts per (price, type kept); the cap is the
    nearest-rank quantile over all of them, and the histogram and its summary
    use the kept rows under the cap. Everything after the scan works on
    distinct prices only.
    """
    keep_type = F.coalesce(F.col("property_type") != "O", F.lit(False))
    counts = (sales.groupBy("price", keep_type.alias("kept_type"))
              .agg(F.sum(weight or F.lit(1).cast("long")).alias("c")))
    cap = (order_statistics(counts, [], "price", {"cap": nearest_rank(HISTOGRAM_CAP_QUANTILE)},
                            weight="c")
           .select("cap").scalar())
    kept = counts.where(F.col("kept_type") & (F.col("price") <= cap)).select("price", "c")
    return cap, kept


def price_histogram(spark: SparkSession, sales: DataFrame, bins: int = HISTOGRAM_BINS,
                    weight: str | None = None) -> DataFrame:
    """Equal-width bins over the kept prices; empty bins kept, last bin closed.

    Edge i is i * step + lo, with step = (hi - lo) / bins; the last edge is hi
    itself. The first guess from the scaled offset is corrected by one step against those
    edges, so a price on an edge lands where the edge formula says. The
    range is a one-row aggregate used as a scalar subquery, attached once as
    a column so the plan holds a single copy of it.
    """
    _, kept = _kept_price_counts(sales, weight)
    same = F.col("lo0") == F.col("hi0")
    bounds = kept.agg(F.min("price").alias("lo0"), F.max("price").alias("hi0")).select(F.struct(
        F.when(same, F.col("lo0") - F.lit(0.5)).otherwise(F.col("lo0").cast("double")).alias("lo"),
        F.when(same, F.col("hi0") + F.lit(0.5)).otherwise(F.col("hi0").cast("double")).alias("hi"),
    )).scalar()
    lo, hi = F.col("_r.lo"), F.col("_r.hi")

    def edge(i: Column) -> Column:
        return F.when(i == bins, hi).otherwise(i * ((hi - lo) / F.lit(float(bins))) + lo)

    x = F.col("x")
    guess = F.least(F.floor((x - lo) / (hi - lo) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    placed = (kept.select(F.col("price").cast("double").alias("x"), "c", bounds.alias("_r"))
              .withColumn("g", guess))
    fixed = (F.when(F.col("x") < edge(F.col("g")), F.col("g") - 1)
             .when((F.col("g") < bins - 1) & (F.col("x") >= edge(F.col("g") + 1)), F.col("g") + 1)
             .otherwise(F.col("g")))
    counts = placed.select(fixed.alias("bin"), "c").groupBy("bin").agg(F.sum("c").alias("count"))
    # the frame of all bins is joined with at most ``bins`` counted rows
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"), bounds.alias("_r"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def histogram_summary(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """The cap, the number of kept rows and their unrounded mean and median."""
    cap, kept = _kept_price_counts(sales, weight)
    totals = kept.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("kept_rows"),
                      F.sum(F.col("price") * F.col("c")).alias("total"))
    median = exact_median(kept, [], "price", "median", weight="c").select("median").scalar()
    return totals.select(cap.cast("long").alias("cap"), "kept_rows",
                         exact_mean("total", "kept_rows").alias("mean"), median.alias("median"))


def monthly_bars(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and median price per month of year with month names and £ labels."""
    by_month = sales.withColumn("month", F.month("date_of_transfer"))
    stats = stats_with_median(by_month, ["month"], weight=weight)
    label = F.when(F.col("median").isNotNull(),
                   F.concat(F.lit("£"), thousands(F.rint("median"))))
    return stats.select(
        F.col("month").cast("int"), month_name("month").alias("month_name"), "count",
        F.col("median").alias("median_price"), label.alias("median_label"),
    ).orderBy(F.col("month").asc_nulls_first())


def district_panels(sales: DataFrame) -> DataFrame:
    """Two panels of 15 districts: most expensive (bars ascending) and least (descending)."""
    return panels(report.district_top(sales), report.district_bottom(sales))


def panels(most: DataFrame, least: DataFrame) -> DataFrame:
    """The two panels from the ranked districts."""
    most = ranked(most.select("district", "avg_price"),
                  [F.col("avg_price").asc_nulls_first(), F.col("district").asc_nulls_first()],
                  rank_name="position").withColumn("panel", F.lit("most"))
    least = ranked(least.select("district", "avg_price"),
                   [F.col("avg_price").desc_nulls_first(), F.col("district").asc_nulls_first()],
                   rank_name="position").withColumn("panel", F.lit("least"))
    return most.unionByName(least).select(
        "panel", F.col("position").cast("int"), "district", "avg_price")


def tenure_bars(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and mean per raw tenure code, labelled Freehold for F and Leasehold otherwise."""
    return report.tenure_summary(sales, weight).select(
        "duration", tenure_chart_label("duration").alias("tenure_label"), "count", "avg_price")


def leasehold_bars(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Leasehold share per label in ascending bar order."""
    share = report.leasehold_share(sales, weight)
    out = ranked(share, [F.col("leasehold_pct").asc_nulls_first(),
                         F.col("property_type_label").asc_nulls_first()], rank_name="position")
    return out.select(F.col("position").cast("int"), "property_type_label", "total",
                      "leasehold_count", "leasehold_pct")


def premium_bars(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """New-build premium per label in ascending order, classed premium (>= 0) or discount."""
    premium = report.new_build_premium(sales, weight)
    out = ranked(premium, [F.col("new_build_premium_pct").asc_nulls_first(),
                           F.col("property_type_label").asc_nulls_first()], rank_name="position")
    return out.select(F.col("position").cast("int"), "property_type_label",
                      "new_build_premium_pct",
                      (F.col("new_build_premium_pct") >= 0).alias("is_premium"))
