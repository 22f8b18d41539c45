"""Price quantiles for any range of months, from stored summaries.

A summary (a KLL sketch) of a district's prices in one month takes a few
kilobytes however many sales there are. Summaries merge, so any range of
months and any quantile is answered from them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keeps ranks well within one percent; up to so many prices are kept exactly.
SKETCH_SIZE = 2000
_STORED = "district string, sales long, summary binary, month string"


def add_sales(sales: DataFrame, folder: str) -> None:
    """Summarise ``sales`` per district and month of transfer and add them to the summaries in ``folder``.

    Only the months of these sales get new files. Sales without price or date
    are left out. Pass each sale once: summaries cannot be taken back.
    """
    month = F.date_format("date_of_transfer", "yyyy-MM").alias("month")
    (sales.where("price is not null and date_of_transfer is not null").groupBy("district", month)
     .agg(F.count("*").alias("sales"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("summary"))
     .repartition("month").write.mode("append").partitionBy("month").parquet(folder))


def quantiles_for_months(spark: SparkSession, folder: str, first: str, last: str, quantiles: list[float]) -> DataFrame:
    """(district, quantile, sales, value) for the months ``first`` to ``last`` (yyyy-MM, both included)."""
    stored = spark.read.schema(_STORED).parquet(folder).where(F.col("month").between(first, last))
    merged = stored.groupBy("district").agg(F.sum("sales").alias("sales"), F.kll_merge_agg_bigint("summary").alias("summary"))
    answers = [F.struct(F.lit(float(q)).alias("quantile"), "sales",
                        F.kll_sketch_get_quantile_bigint("summary", F.lit(float(q))).alias("value")) for q in quantiles]
    return merged.select("district", F.inline(F.array(*answers)))
