"""Runnable jobs: one function per named result, taking (spark, data_dir).

``data_dir`` is a folder of Parquet tables (see ``landledger.sources.tables``).
Each job reads what it needs and returns a DataFrame; jobs that write tables
or files put them under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.plans import (approx, changes, charts, dashboard, insights, market, price_summaries, properties, quality, releases,
                              report, seasons, valuation)
from landledger.schema import SALE_SCHEMA
from landledger.session import run_concurrently, work_path
from landledger.sinks import period_store
from landledger.sinks import register as register_sink
from landledger.sources.tables import read_change_files, read_change_lines, read_sales


# --- report results -------------------------------------------------------

def core_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-register count, date range and price statistics."""
    return report.core_stats(read_sales(spark, data_dir))


def by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median price per property type code."""
    return report.by_property_type(read_sales(spark, data_dir))


def county_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most expensive counties with at least 30 sales."""
    return report.county_top(read_sales(spark, data_dir))


def county_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 least expensive counties with at least 30 sales."""
    return report.county_bottom(read_sales(spark, data_dir))


def district_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most expensive districts with at least 15 sales."""
    return report.district_top(read_sales(spark, data_dir))


def district_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 least expensive districts with at least 15 sales."""
    return report.district_bottom(read_sales(spark, data_dir))


def postcode_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most expensive outward postcodes with at least 15 sales."""
    return report.postcode_top(read_sales(spark, data_dir))


def postcode_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 least expensive outward postcodes with at least 15 sales."""
    return report.postcode_bottom(read_sales(spark, data_dir))


def tenure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean price per raw tenure code."""
    return report.tenure_summary(read_sales(spark, data_dir))


def leasehold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leasehold share per property type label."""
    return report.leasehold_share(read_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median per month of year with month-on-month changes."""
    return report.monthly_trend(read_sales(spark, data_dir))


def new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-build versus existing-stock mean prices and premium per label."""
    return report.new_build_premium(read_sales(spark, data_dir))


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most expensive sales."""
    return report.top_sales(read_sales(spark, data_dir))


def cheapest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 cheapest sales above the nominal price."""
    return report.cheapest_sales(read_sales(spark, data_dir))


def iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its property type's Tukey fences and an outlier flag."""
    return report.iqr_flags(read_sales(spark, data_dir))


def iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Tukey-fence outliers per property type label."""
    return report.iqr_outlier_rates(read_sales(spark, data_dir))


# --- dashboard questions --------------------------------------------------

def dash_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and whole-pound mean price per property type label."""
    return dashboard.by_property_type(read_sales(spark, data_dir))


def dash_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per £20,000 bucket up to £1.2M, Other excluded."""
    return dashboard.price_distribution(read_sales(spark, data_dir))


def dash_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and median price per month of year."""
    return dashboard.monthly_trend(read_sales(spark, data_dir))


def dash_district_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most expensive districts, Other removed first."""
    return dashboard.district_top(read_sales(spark, data_dir))


def dash_district_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 least expensive districts, Other removed first."""
    return dashboard.district_bottom(read_sales(spark, data_dir))


def dash_freehold_leasehold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and whole-pound mean price per tenure."""
    return dashboard.freehold_leasehold(read_sales(spark, data_dir))


def dash_leasehold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leasehold share per label, rounded half away from zero."""
    return dashboard.leasehold_share(read_sales(spark, data_dir))


def dash_new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-pound new and existing means and the premium from exact means."""
    return dashboard.new_build_premium(read_sales(spark, data_dir))


def saved_questions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight questions as small catalog tables; rows per question."""
    folder = work_path(spark, "questions")
    return dashboard.publish_questions(spark, read_sales(spark, data_dir), folder)


def question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight questions and list what other sessions find of them."""
    saved_questions_publish(spark, data_dir)
    return dashboard.question_catalog(spark)


# --- chart datasets -------------------------------------------------------

def chart_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per property type in bar order with count labels."""
    return charts.property_type_bars(read_sales(spark, data_dir))


def chart_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin price histogram below the 99th percentile, Other excluded."""
    return charts.price_histogram(spark, read_sales(spark, data_dir))


def chart_histogram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The histogram's cap, kept rows, mean and median."""
    return charts.histogram_summary(read_sales(spark, data_dir))


def chart_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and median per month with month names and £ labels."""
    return charts.monthly_bars(read_sales(spark, data_dir))


def chart_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least expensive district panels in bar order."""
    return charts.district_panels(read_sales(spark, data_dir))


def chart_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per tenure code with chart labels."""
    return charts.tenure_bars(read_sales(spark, data_dir))


def chart_leasehold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leasehold share per label in bar order."""
    return charts.leasehold_bars(read_sales(spark, data_dir))


def chart_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-build premium per label in bar order, classed premium or discount."""
    return charts.premium_bars(read_sales(spark, data_dir))


# --- market analytics -----------------------------------------------

def monthly_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median per calendar year-month with the median's monthly change."""
    return market.monthly_trend_by_year(read_sales(spark, data_dir))


def district_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact median price per district and year-month."""
    return market.district_monthly_median(read_sales(spark, data_dir))


def county_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median for every county and property type label."""
    return market.county_type_summary(read_sales(spark, data_dir))


def district_new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-build versus existing means and premium per district."""
    return market.district_new_build_premium(read_sales(spark, data_dir))


def district_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district Tukey fences and outlier share."""
    return market.district_iqr_outliers(read_sales(spark, data_dir))


def price_bucket_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per £20,000 bucket up to £1.2M per property type label."""
    return market.price_bucket_by_type(read_sales(spark, data_dir))


def county_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and median per county and year with yearly change."""
    return market.county_yearly_change(read_sales(spark, data_dir))


def top_sales_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-priced sales in each county."""
    return market.top_sales_by_county(read_sales(spark, data_dir))


def price_quantiles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank deciles and quartiles per county."""
    return market.price_quantiles_by_county(read_sales(spark, data_dir))


def district_leasehold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leasehold count and share per district."""
    return market.district_leasehold_share(read_sales(spark, data_dir))


def rolling_12m_median_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month sales and median per county and month."""
    return market.rolling_12m_median_by_county(read_sales(spark, data_dir))


def district_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by mean price within each year."""
    return market.district_rank_by_year(read_sales(spark, data_dir))


def county_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median-price index per county against its first month."""
    return market.county_price_index(read_sales(spark, data_dir))


def county_mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per county at a fixed mix of property types."""
    return market.county_mix_adjusted_index(read_sales(spark, data_dir))


def resale_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change of each sale of a property that was sold before."""
    return market.resale_price_changes(read_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index from homes sold more than once."""
    return valuation.repeat_sales_index(read_sales(spark, data_dir))


def property_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property's last price moved along with its county's price index."""
    return valuation.property_revaluation(read_sales(spark, data_dir))


def mispriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced far from what their kind of home fetches in its place and month."""
    return valuation.mispriced_sales(read_sales(spark, data_dir))


def property_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped into properties despite typing errors."""
    return properties.property_matching(read_sales(spark, data_dir))


def county_season_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-free monthly sales per county and the months in which their level breaks."""
    return seasons.county_season_breaks(read_sales(spark, data_dir))


def district_quantiles_for_months(spark: SparkSession, data_dir: str, first: str = "2024-04", last: str = "2025-03",
                                  quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Price quantiles per district for a range of months, from stored summaries."""
    folder = work_path(spark, "price-summaries")
    price_summaries.add_sales(read_sales(spark, data_dir), folder)
    return price_summaries.quantiles_for_months(spark, folder, first, last, list(quantiles))


def postcode_area_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year median growth per outward postcode with enough sales in both years."""
    return market.postcode_area_yearly_growth(read_sales(spark, data_dir))


def monthly_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and new-build sales per property type label."""
    return market.monthly_volume_by_type(read_sales(spark, data_dir))



# --- data quality ---------------------------------------------------

def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring more than once, with distinct versions."""
    return quality.duplicate_transactions(read_sales(spark, data_dir))


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with exact repeated rows removed."""
    return quality.exact_duplicate_removal(read_sales(spark, data_dir))


def postcode_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per postcode quality class."""
    return quality.postcode_quality_profile(read_sales(spark, data_dir))


def code_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw value of each code column, known codes marked."""
    return quality.code_value_profile(read_sales(spark, data_dir))



# --- approximate statistics -----------------------------------------

def approx_district_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per district."""
    return approx.approx_district_median(read_sales(spark, data_dir))


def approx_price_deciles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles per property type label."""
    return approx.approx_price_deciles_by_type(read_sales(spark, data_dir))


def approx_distinct_postcodes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct postcodes per district."""
    return approx.approx_distinct_postcodes_by_district(read_sales(spark, data_dir))


# --- monthly change files -------------------------------------------------

def update_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted change-file lines as typed records; rejected ones go to a quarantine table."""
    lines = read_change_lines(spark, data_dir)
    changes.line_rejects(lines).write.parquet(work_path(spark, "rejected-lines"))
    return changes.parsed_records(lines)


def update_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected change-file lines with the reason."""
    return changes.line_rejects(read_change_lines(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced versus landed, skipped, accepted and rejected lines per delivery."""
    return changes.load_audit(read_change_lines(spark, data_dir), read_change_files(spark, data_dir))


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """New records by months between transfer and the change file's period."""
    return changes.late_record_profile(read_change_lines(spark, data_dir),
                                       read_change_files(spark, data_dir))


def monthly_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change files to the register as an upsert by transaction id.

    The merged rows are staged first and replace the register table only
    after the merge succeeded; rejected lines go to a quarantine table.
    Applying the same deliveries again leaves the table unchanged.
    """
    folder = work_path(spark, "merge")
    lines = read_change_lines(spark, data_dir)
    files = read_change_files(spark, data_dir)
    table = "sales_register_merged"

    def quarantine() -> None:
        changes.line_rejects(lines).write.mode("errorifexists").parquet(f"{folder}/quarantine")

    def merge() -> None:
        merged = changes.merge_monthly_changes(read_sales(spark, data_dir), lines, files)
        register_sink.replace_table(spark, merged, table, SALE_SCHEMA, folder, f"{folder}/register")

    # the quarantine and the merge read the same lines but are independent
    run_concurrently([quarantine, merge])
    return spark.table(table)


def register_as_of_period(spark: SparkSession, data_dir: str, period: str = "2025-12") -> DataFrame:
    """The register as it stood after the change files of ``period``."""
    return changes.register_as_of(read_sales(spark, data_dir), read_change_lines(spark, data_dir),
                                  read_change_files(spark, data_dir), period)


def register_period_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each period's change files added, replaced and deleted in the stored register."""
    folder = period_store.store_periods(read_sales(spark, data_dir), read_change_lines(spark, data_dir),
                                        read_change_files(spark, data_dir), work_path(spark, "periods"))
    applied = period_store.read_periods(spark, folder)
    return applied.where(F.col("period") != period_store.START).drop("buckets", "copies")


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale record and the periods in which it held."""
    folder = period_store.store_periods(read_sales(spark, data_dir), read_change_lines(spark, data_dir),
                                        read_change_files(spark, data_dir), work_path(spark, "periods"))
    return period_store.read_history(spark, folder)


def monthly_figure_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and median price per transfer month as they stood after each period's change files."""
    return releases.monthly_figure_vintages(read_sales(spark, data_dir), read_change_lines(spark, data_dir),
                                            read_change_files(spark, data_dir))


def monthly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change files, publish the questions anew and count the changed answers."""
    return releases.release_month(spark, read_sales(spark, data_dir), read_change_lines(spark, data_dir),
                                  read_change_files(spark, data_dir), "sales_register_released",
                                  work_path(spark, "release"))


# --- storing and exporting ------------------------------------------------

def register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the 18-column register table; the table read back."""
    folder = work_path(spark, "register")
    table = "sales_register"
    register_sink.refresh_register(spark, read_sales(spark, data_dir), table, folder,
                                   f"{folder}/table")
    return spark.table(table)


def lookup_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register stored partitioned by property type and sorted for lookups, read back."""
    path = work_path(spark, "lookup") + "/register"
    return register_sink.write_lookup_layout(spark, read_sales(spark, data_dir), path)


def district_extremes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least expensive districts as one CSV file, read back."""
    path = work_path(spark, "exports") + "/insights_by_district.csv"
    return insights.export_district_extremes(spark, read_sales(spark, data_dir), path)


def postcode_extremes_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least expensive outward postcodes as one CSV file, read back."""
    path = work_path(spark, "exports") + "/insights_postcode_area.csv"
    return insights.export_postcode_extremes(spark, read_sales(spark, data_dir), path)


def extreme_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most expensive and cheapest sales as one CSV file, read back."""
    path = work_path(spark, "exports") + "/insights_outliers.csv"
    return insights.export_extreme_sales(spark, read_sales(spark, data_dir), path)


def insights_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-section JSON summary, written and read back."""
    path = work_path(spark, "exports") + "/insights.json"
    return insights.write_insights_json(spark, read_sales(spark, data_dir), path)


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report job: every output written; one row per output."""
    out = work_path(spark, "report")
    return insights.run_report(spark, read_sales(spark, data_dir), out, with_charts=True)
