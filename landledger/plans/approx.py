"""Approximate statistics for fast dashboards over the full register.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``),
whose rank error is at most n / accuracy; distinct counts use HyperLogLog++.
Both aggregate map-side into fixed-size sketches, so a group of any size
costs the same memory, and a hot group is combined from small sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.codes import property_type_label

# Sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY, ten times
# tighter than the 1% (median) and 0.5% (deciles) the results promise.
QUANTILE_ACCURACY = 2000
# Relative standard deviation of the distinct-count sketch; results promise 5%.
DISTINCT_RSD = 0.01


def approx_district_median(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and an approximate median price per district."""
    return sales.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
    )


def approx_price_deciles_by_type(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price deciles 1..9 per property type label; labels without prices are absent."""
    deciles = [d / 10 for d in range(1, 10)]
    per_label = (sales.withColumn("property_type_label", property_type_label("property_type"))
                 .groupBy("property_type_label")
                 .agg(F.percentile_approx("price", deciles, accuracy).alias("values")))
    return (per_label.where(F.col("values").isNotNull())
            .select("property_type_label", F.posexplode("values").alias("pos", "value"))
            .select("property_type_label", (F.col("pos") + 1).cast("int").alias("decile"),
                    F.col("value").cast("long")))


def approx_distinct_postcodes_by_district(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and approximate distinct non-null postcodes per district."""
    return sales.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("postcode", rsd).alias("approx_postcodes"),
    )
