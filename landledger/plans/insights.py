"""The report job and its exports.

``run_report`` counts the sales in one scan (see ``landledger.plans.summary``),
makes the fifteen report results from the counts, and writes:

* ``insights.json``: eleven sections of the report, nulls kept;
* ``insights_by_district.csv``: the most and least expensive districts;
* ``insights_postcode_area.csv``: the most and least expensive outward postcodes;
* ``insights_outliers.csv``: the most expensive and the cheapest sales;
* optionally ``charts/<name>``: the chart datasets as Parquet tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.plans import report
from landledger.plans.summary import chart_datasets, report_results, summarise
from landledger.session import run_concurrently
from landledger.sinks.exports import export_stacked, json_document, stack_sides, write_json_document

# Sections of the JSON summary, in document order, with the report result
# each holds and the order of its records.
JSON_SECTIONS = [
    "core_stats", "by_property_type", "by_county_most_expensive", "by_county_least_expensive",
    "freehold_vs_leasehold_overall", "leasehold_share_by_property_type", "monthly_trend",
    "new_build_premium", "iqr_outlier_counts_by_property_type", "postcode_area_most_expensive",
    "postcode_area_least_expensive",
]

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def district_extremes(sales: DataFrame) -> DataFrame:
    """Most and least expensive districts stacked: side, position, district, count, avg_price."""
    return stack_sides(report.district_top(sales), report.district_bottom(sales), ("most", "least"))


def postcode_extremes(sales: DataFrame) -> DataFrame:
    """Most and least expensive outward postcodes stacked."""
    return stack_sides(report.postcode_top(sales), report.postcode_bottom(sales), ("most", "least"))


def extreme_sales(sales: DataFrame) -> DataFrame:
    """The 20 most expensive sales and the 20 cheapest above the nominal price, stacked."""
    return stack_sides(report.top_sales(sales), report.cheapest_sales(sales), ("most", "cheapest"))


def export_district_extremes(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    return export_stacked(spark, district_extremes(sales), path)


def export_postcode_extremes(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    return export_stacked(spark, postcode_extremes(sales), path)


def export_extreme_sales(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    return export_stacked(spark, extreme_sales(sales), path)


def _core_stats_section(core: DataFrame) -> DataFrame:
    date_range = F.array(F.date_format("date_min", TIMESTAMP_TEXT),
                         F.date_format("date_max", TIMESTAMP_TEXT))
    return core.select("total_transactions", date_range.alias("date_range"), "price_min",
                       "price_max", "price_mean", "price_median", "price_std")


def insights_document(results: dict[str, DataFrame]) -> DataFrame:
    """The JSON summary as a one-row DataFrame (column ``document``)."""
    c = F.col
    orders = {
        "core_stats": [c("total_transactions")],
        "by_property_type": [c("count").desc(), c("property_type").asc_nulls_first()],
        "by_county_most_expensive": [c("_rank")],
        "by_county_least_expensive": [c("_rank")],
        "freehold_vs_leasehold_overall": [c("duration").asc_nulls_first()],
        "leasehold_share_by_property_type": [c("leasehold_pct").desc_nulls_first(),
                                             c("property_type_label").asc_nulls_first()],
        "monthly_trend": [c("month").asc_nulls_first()],
        "new_build_premium": [c("new_build_premium_pct").desc_nulls_first(),
                              c("property_type_label").asc_nulls_first()],
        "iqr_outlier_counts_by_property_type": [c("outlier_pct").desc_nulls_first(),
                                                c("property_type_label").asc_nulls_first()],
        "postcode_area_most_expensive": [c("_rank")],
        "postcode_area_least_expensive": [c("_rank")],
    }
    sections = {}
    for name in JSON_SECTIONS:
        df = _core_stats_section(results[name]) if name == "core_stats" else results[name]
        if "rank" in df.columns:
            df = df.withColumnRenamed("rank", "_rank")
        sections[name] = (df, orders[name])
    return json_document(sections, single_row=frozenset({"core_stats"}))


def write_insights_json(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write the JSON summary to ``path`` and return it read back as a JSON record."""
    write_json_document(spark, insights_document(report_results(summarise(sales))), path)
    return spark.read.option("multiLine", True).json(path)


def run_report(spark: SparkSession, sales: DataFrame, out_dir: str,
               with_charts: bool = True) -> DataFrame:
    """Compute every report result from ``sales`` and write all outputs under ``out_dir``.

    ``sales`` is read three times: for the counts that all results are made
    from, and for the two listings of single sales. The fifteen results are
    computed together and cached (they are small), then the outputs, which
    only read them, are written concurrently.
    Returns one row per written output: output name, path and row count.
    """
    out, summary = out_dir.rstrip("/"), summarise(sales)
    results = report_results(summary)
    for df in results.values():
        df.cache()

    def json_output() -> DataFrame:
        path = f"{out}/insights.json"
        write_json_document(spark, insights_document(results), path)
        doc = spark.read.option("multiLine", True).json(path)
        return doc.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("insights_json").alias("output"), F.lit(path).alias("path"), "rows")

    def csv_output(name: str, path: str, stacked: DataFrame):
        def write() -> DataFrame:
            back = export_stacked(spark, stacked, path)
            return back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        return write

    def chart_output(name: str, dataset: DataFrame):
        def write() -> DataFrame:
            path = f"{out}/charts/{name}"
            dataset.coalesce(1).write.mode("errorifexists").parquet(path)
            return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(f"chart_{name}").alias("output"), F.lit(path).alias("path"), "rows")
        return write

    tasks = [
        json_output,
        csv_output("district_csv", f"{out}/insights_by_district.csv", stack_sides(
            results["by_district_most_expensive"], results["by_district_least_expensive"], ("most", "least"))),
        csv_output("postcode_csv", f"{out}/insights_postcode_area.csv", stack_sides(
            results["postcode_area_most_expensive"], results["postcode_area_least_expensive"], ("most", "least"))),
        csv_output("outliers_csv", f"{out}/insights_outliers.csv", stack_sides(
            results["most_expensive_sales"], results["cheapest_sales"], ("most", "cheapest"))),
    ]
    if with_charts:
        tasks += [chart_output(name, dataset) for name, dataset in chart_datasets(spark, summary, results).items()]
    try:
        run_concurrently([df.count for df in results.values()])
        written = run_concurrently(tasks)
    finally:
        for df in results.values():
            df.unpersist()
    return reduce(DataFrame.unionByName, written)
