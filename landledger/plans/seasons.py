"""Monthly sales freed of the seasons, and the months in which a market's level breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.joins import join_on_keys

# Months compared on either side of a possible break.
SPAN = 6
# A break must exceed this share of the level before it and so many standard deviations of a count.
LEAST_SHARE, LEAST_DEVIATIONS = 0.1, 3


def county_season_breaks(sales: DataFrame) -> DataFrame:
    """Sales per county and month with trend, season-free sales and breaks in their level.

    The trend is the mean of the 13 months around, the outer two at half
    weight. A month of the year has as factor the median of its sales / trend,
    scaled so that the twelve factors average one. A break is where the six
    months from here on differ most from the six before. The sales are counted
    once; everything else works on one row per county and month.
    """
    month = F.year("date_of_transfer") * 12 + F.month("date_of_transfer") - 1
    counts = sales.where("date_of_transfer is not null").groupBy("county", month.alias("idx")).agg(F.count("*").alias("sales"))
    span = counts.groupBy("county").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    every = span.select("county", F.explode(F.sequence("first", "last")).alias("idx"))
    months = join_on_keys(every, counts, ["county", "idx"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    # windows over the aggregated months of a county
    by_month = Window.partitionBy("county").orderBy("idx")
    inner = F.sum("sales").over(by_month.rowsBetween(-5, 5))
    trend = (inner + (F.lag("sales", 6).over(by_month) + F.lead("sales", 6).over(by_month)) / 2) / 12
    months = months.withColumn("trend", trend).withColumn("of_year", F.pmod("idx", F.lit(12)))
    usual = months.where("trend > 0").groupBy("county", "of_year").agg(F.median(F.col("sales") / F.col("trend")).alias("usual"))
    mean = usual.groupBy("county").agg(F.when(F.count("usual") == 12, F.avg("usual")).alias("mean"))
    factors = join_on_keys(usual, mean, ["county"]).select("county", "of_year", F.try_divide("usual", "mean").alias("factor"))
    found = join_on_keys(months, factors, ["county", "of_year"], "left").withColumn("adjusted", F.try_divide("sales", "factor"))

    def level(start: int, end: int):
        part = by_month.rowsBetween(start, end)
        return F.when(F.count("adjusted").over(part) == SPAN, F.sum("adjusted").over(part))

    found = found.withColumn("after", level(0, SPAN - 1)).withColumn("before", level(-SPAN, -1))
    found = found.withColumn("change", F.abs(F.col("after") - F.col("before")))
    large = F.col("change") > LEAST_SHARE * F.col("before") + LEAST_DEVIATIONS * F.sqrt(F.col("after") + F.col("before"))
    largest = F.col("change") >= F.max("change").over(by_month.rowsBetween(1 - SPAN, SPAN - 1))
    return found.select("county", F.floor(F.col("idx") / 12).cast("int").alias("year"), (F.col("of_year") + 1).cast("int").alias("month"),
                        "sales", "trend", "adjusted", F.coalesce(large & largest, F.lit(False)).alias("is_break"))
