"""Results made from counts equal those made from the sales, and the sales are read three times."""

import pytest
from pyspark.sql import functions as F

from landledger.plans import charts, report
from landledger.plans.summary import chart_datasets, report_results, summarise
from landledger.sources.tables import read_sales
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_results_from_counts(spark, scale):
    sales = read_sales(spark, data_dir(scale))
    summary = summarise(sales)
    results = report_results(summary)
    direct = {
        "core_stats": report.core_stats, "by_property_type": report.by_property_type,
        "by_county_most_expensive": report.county_top, "by_county_least_expensive": report.county_bottom,
        "by_district_most_expensive": report.district_top, "by_district_least_expensive": report.district_bottom,
        "freehold_vs_leasehold_overall": report.tenure_summary, "leasehold_share_by_property_type": report.leasehold_share,
        "monthly_trend": report.monthly_trend, "new_build_premium": report.new_build_premium,
        "most_expensive_sales": report.top_sales, "cheapest_sales": report.cheapest_sales,
        "iqr_outlier_counts_by_property_type": report.iqr_outlier_rates,
        "postcode_area_most_expensive": report.postcode_top, "postcode_area_least_expensive": report.postcode_bottom}
    assert list(results) == list(direct)
    for name, result in results.items():
        expected = direct[name](sales)
        assert result.schema.simpleString() == expected.schema.simpleString()
        assert_same_rows(result.toPandas(), expected.toPandas())
    datasets = chart_datasets(spark, summary, results)
    assert_same_rows(datasets["histogram"].toPandas(), charts.price_histogram(spark, sales).toPandas())
    assert_same_rows(datasets["monthly"].toPandas(), charts.monthly_bars(sales).toPandas())
    assert_same_rows(datasets["premium"].toPandas(), charts.premium_bars(sales).toPandas())


def test_sales_are_read_three_times(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)
    rows = read_sales(spark, data_dir("sf0.001")).limit(50).coalesce(1)
    rows.write.parquet(str(tmp_path / "sales"))
    stored = spark.read.parquet(str(tmp_path / "sales"))

    @F.udf("boolean")
    def counted(_):
        reads.add(1)
        return True

    sales = stored.where(counted.asNondeterministic()("transaction_id"))
    summary = summarise(sales)
    for result in report_results(summary).values():
        result.collect()
    assert reads.value == 3 * 50


def test_price_on_a_histogram_edge(spark):
    prices = [*range(0, 1_000_001, 700), 1_000_001]
    rows = spark.createDataFrame([(p, "D") for p in prices], "price long, property_type string")
    bins = charts.price_histogram(spark, rows).collect()
    kept = sorted(prices)[:int((len(prices) - 1) * 0.99 + 0.5) + 1]
    step = (kept[-1] - kept[0]) / 60
    edges = [i * step + kept[0] for i in range(60)] + [float(kept[-1])]
    assert [(b["lower"], b["upper"]) for b in bins] == list(zip(edges, edges[1:]))
    assert [b["count"] for b in bins] == [sum(edges[i] <= p < edges[i + 1] or (i == 59 and p == edges[60]) for p in kept)
                                          for i in range(60)]
