"""Physical plans: built-in expressions only, pushed filters, partial top-k and
no single-partition window over sale rows."""

import pytest

from landledger import jobs
from tests.support import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = ["core_stats", "by_property_type", "district_top", "monthly_trend", "iqr_flags",
         "iqr_outlier_rates", "dash_price_distribution", "chart_histogram", "top_sales",
         "top_sales_by_county", "rolling_12m_median_by_county", "update_file_parse",
         "approx_district_median", "duplicate_transactions"]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.dash_price_distribution(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1]
    for predicate in ["IsNotNull(price)", "Not(EqualTo(property_type,O))", "LessThanOrEqual(price"]:
        assert predicate in pushed
    assert "ReadSchema: struct<price:bigint,property_type:string>" in plan


def test_listing_limits_each_partition_first(spark):
    df = jobs.top_sales(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the global listing becomes a per-partition top-k merged on the driver side
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "Exchange" not in plan.split("TakeOrderedAndProject")[1].split("FileScan")[0]
    county = jobs.top_sales_by_county(spark, data_dir("sf0.001"))
    county.collect()
    assert "WindowGroupLimit" in county._jdf.queryExecution().executedPlan().toString()


def test_fences_are_broadcast_to_the_sale_rows(spark):
    df = jobs.iqr_flags(spark, data_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_merge_filters_the_register_without_a_shuffle(spark):
    from landledger.plans import changes
    from landledger.sources.tables import read_change_files, read_change_lines, read_sales
    folder = data_dir("sf0.001")
    merged = changes.merge_monthly_changes(read_sales(spark, folder), read_change_lines(spark, folder),
                                           read_change_files(spark, folder))
    merged.collect()
    plan = plan_of(merged)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    register_scan = [line for line in plan.split("\n") if "FileScan parquet" in line
                     and "property_sales" in line]
    assert register_scan
    anti = plan.split("LeftAnti", 1)[1]
    assert "Exchange hashpartitioning(transaction_id" not in anti.split("BroadcastExchange")[0]


def test_grouped_medians_scan_the_register_once(spark):
    df = jobs.by_property_type(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    scans = [line for line in final.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1


def _single_partition_inputs(plan: str) -> list[str]:
    """Subtrees feeding an ``Exchange SinglePartition`` that reach a file scan
    without passing an aggregate, a top-k or another exchange."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if any(k in below for k in ("HashAggregate", "TakeOrderedAndProject", "Exchange",
                                        "QueryStage", "WindowGroupLimit")):
                break
            if "FileScan" in below or "Scan " in below:
                found.append(below.strip())
                break
    return found


def test_every_job_stays_distributed_and_in_the_jvm(spark):
    """No job sends raw rows to a single partition or evaluates Python."""
    from landledger import cli
    offenders = {}
    for name in cli.job_names():
        df = getattr(jobs, name)(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        raw = _single_partition_inputs(plan)
        if raw:
            offenders[name] = raw
        if "Python" in plan or "ArrowEval" in plan:
            offenders[name] = "python evaluation"
    assert offenders == {}
