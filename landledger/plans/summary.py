"""All report results and chart datasets from one pass over the sales.

Grouping sets count the sales by kind and price, by month and price, and sum
them up per county, district and outward postcode, all in the same scan.
Every result is then made from these much smaller counts. Only the listings
of single sales read the register again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.postcode import outward_code
from landledger.plans import charts, report
from landledger.session import reliable_checkpoint

# Columns that sales are counted by; each group is counted in the same scan.
KIND = ["property_type", "new_build", "duration", "price"]
MONTH = ["date_of_transfer", "price"]
PLACES = ["county", "district", "postcode_area"]


@dataclass
class SaleSummary:
    """Counts of sales; ``count`` says how many rows each row stands for.

    ``kinds`` has the columns of KIND with date_min and date_max, ``months``
    those of MONTH with the first day of each month, and ``places`` per column
    of PLACES the totals that ``price_totals`` gives.
    """

    sales: DataFrame
    kinds: DataFrame
    months: DataFrame
    places: dict[str, DataFrame]


def summarise(sales: DataFrame) -> SaleSummary:
    """Count ``sales`` once for all results."""
    rows = sales.select(
        "property_type", "new_build", "duration", "price", "county", "district", outward_code("postcode").alias("postcode_area"),
        F.date_trunc("month", "date_of_transfer").cast("timestamp_ntz").alias("date_of_transfer"),
        F.col("date_of_transfer").alias("date"), F.col("price").alias("paid"))
    columns = [*KIND, "date_of_transfer", *PLACES]
    sets = [KIND, MONTH, *[[place] for place in PLACES]]
    counted = rows.groupingSets([[F.col(c) for c in own] for own in sets], *columns).agg(
        F.grouping_id().alias("set"), F.count(F.lit(1)).alias("count"), F.count("paid").alias("n"), F.sum("paid").alias("total"),
        F.min("date").alias("date_min"), F.max("date").alias("date_max"))
    stored = reliable_checkpoint(counted)

    def of(own: list[str], *more: str) -> DataFrame:
        # grouping_id has a bit for each column that is not in the set, the first column's highest
        number = sum(1 << k for k, column in enumerate(reversed(columns)) if column not in own)
        return stored.where(F.col("set") == number).select(*own, "count", *more)

    return SaleSummary(sales, of(KIND, "date_min", "date_max"), of(MONTH),
                       {place: of([place], "n", "total") for place in PLACES})


def report_results(summary: SaleSummary) -> dict[str, DataFrame]:
    """The fifteen report results by name."""
    kinds, places = summary.kinds, summary.places

    def ranked(place: str, least: int, size: int, descending: bool) -> DataFrame:
        return report.ranked_totals(places[place], place, least, size, descending)

    county = ("county", report.MIN_COUNTY_SALES, report.COUNTY_LIST_SIZE)
    district = ("district", report.MIN_DISTRICT_SALES, report.DISTRICT_LIST_SIZE)
    area = ("postcode_area", report.MIN_POSTCODE_AREA_SALES, report.POSTCODE_LIST_SIZE)
    return {
        "core_stats": report.core_stats_of_counts(kinds),
        "by_property_type": report.by_property_type(kinds, "count"),
        "by_county_most_expensive": ranked(*county, True),
        "by_county_least_expensive": ranked(*county, False),
        "by_district_most_expensive": ranked(*district, True),
        "by_district_least_expensive": ranked(*district, False),
        "freehold_vs_leasehold_overall": report.tenure_summary(kinds, "count"),
        "leasehold_share_by_property_type": report.leasehold_share(kinds, "count"),
        "monthly_trend": report.monthly_trend(summary.months, "count"),
        "new_build_premium": report.new_build_premium(kinds, "count"),
        "most_expensive_sales": report.top_sales(summary.sales),
        "cheapest_sales": report.cheapest_sales(summary.sales),
        "iqr_outlier_counts_by_property_type": report.iqr_outlier_rates(kinds, "count"),
        "postcode_area_most_expensive": ranked(*area, True),
        "postcode_area_least_expensive": ranked(*area, False),
    }


def chart_datasets(spark: SparkSession, summary: SaleSummary, results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The chart datasets by name, from the same counts and results."""
    return {
        "property_type": charts.property_type_bars(summary.kinds, "count"),
        "histogram": charts.price_histogram(spark, summary.kinds, weight="count"),
        "histogram_summary": charts.histogram_summary(summary.kinds, "count"),
        "monthly": charts.monthly_bars(summary.months, "count"),
        "districts": charts.panels(results["by_district_most_expensive"], results["by_district_least_expensive"]),
        "tenure": charts.tenure_bars(summary.kinds, "count"),
        "leasehold_share": charts.leasehold_bars(summary.kinds, "count"),
        "premium": charts.premium_bars(summary.kinds, "count"),
    }
