"""What each monthly release of change files does to published figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.operators.joins import join_on_keys, size_checked_broadcast
from landledger.operators.quantiles import lower_middle, upper_middle, value_stats
from landledger.plans import changes, dashboard
from landledger.schema import SALE_SCHEMA
from landledger.session import reliable_checkpoint, run_concurrently
from landledger.sinks.register import point_tables_at


def _prices(rows: DataFrame, since: Column, until: Column, sign: int) -> DataFrame:
    """How many rows count (or, with sign -1, no longer count) per month and price from one period to another."""
    return (rows.where("date_of_transfer is not null")
            .groupBy(since.alias("since"), until.alias("until"), F.year("date_of_transfer").alias("year"),
                     F.month("date_of_transfer").alias("month"), "price").agg((sign * F.count("*")).alias("n")))


def monthly_figure_vintages(register: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Sales and exact median price per transfer month, as they stood after each period's change files.

    The register is not rebuilt for every period. Each record counts from the
    period that brought it until the next one that changed it, and the rows it
    replaced stop counting then. Only counts per month and price are repeated
    for the periods they hold in.
    """
    # one value per calendar month
    periods = [r["period"] for r in files.select("period").where("period is not null").distinct().collect()]
    record = F.max(F.struct("file_name", "line_no", "price", "date_of_transfer", "record_status")).alias("last")
    by_id = Window.partitionBy("transaction_id").orderBy("since")
    versions = reliable_checkpoint(
        changes.change_records(lines, files).groupBy("transaction_id", F.col("period").alias("since")).agg(record)
        .withColumn("until", F.lead("since").over(by_id)).select("transaction_id", "since", "until", "last.*"))
    first_changes = size_checked_broadcast(versions.groupBy("transaction_id").agg(F.min("since").alias("since")))
    always = F.lit(None).cast("string")
    counts = reduce(DataFrame.unionByName, [
        _prices(register, always, always, 1),
        _prices(register.join(first_changes, "transaction_id"), F.col("since"), always, -1),
        _prices(versions.where(F.col("record_status").isin("A", "C")), F.col("since"), F.col("until"), 1)])
    holds = F.filter(F.array(*map(F.lit, periods)).cast("array<string>"), lambda p: (
        F.coalesce(p >= F.col("since"), F.lit(True)) & F.coalesce(p < F.col("until"), F.lit(True))))
    figures = value_stats(counts.select(F.explode(holds).alias("period"), "year", "month", "price", "n"),
                          ["period", "year", "month"], "price", {"low": lower_middle, "high": upper_middle}, "n")
    return figures.select("period", "year", "month", F.col("count").alias("sales"),
                          ((F.col("low").cast("double") + F.col("high").cast("double")) / 2).alias("median_price"))


def release_month(spark: SparkSession, register: DataFrame, lines: DataFrame, files: DataFrame, table: str,
                  folder: str) -> DataFrame:
    """Apply the change files, publish the dashboard questions anew and report which answers changed.

    Everything is computed and written under ``folder`` first: rejected lines
    in ``quarantine``, the new register, and the new answers in ``questions``.
    Only then do ``table`` and the published questions switch over, all or
    none of them, so a run that fails leaves them as they were. The same
    deliveries give the same result.

    Returns question_id, row_count, changed_rows (rows of the new answer that
    the old one lacks) and dropped_rows (the other way round).
    """
    folder = folder.rstrip("/")
    merged = f"{folder}/register"
    run_concurrently([
        lambda: changes.line_rejects(lines).write.parquet(f"{folder}/quarantine"),
        lambda: changes.merge_monthly_changes(register, lines, files).write.parquet(merged)])
    before = dashboard.questions(register)
    after = dashboard.questions(spark.read.schema(SALE_SCHEMA).parquet(merged))

    def answer(question_id: str):
        def counted() -> tuple:
            old, new = reliable_checkpoint(before[question_id]), reliable_checkpoint(after[question_id])
            dashboard.with_display_names(question_id, new).coalesce(1).write.parquet(f"{folder}/questions/{question_id}")
            missing = [join_on_keys(a, b, a.columns, "left_anti").count() for a, b in ((new, old), (old, new))]
            return (question_id, new.count(), *missing)
        return counted

    compared = run_concurrently([answer(q) for q in after])
    point_tables_at(spark, {table: merged} | {dashboard.table_name(q): f"{folder}/questions/{q}" for q in after})
    for question_id in after:
        dashboard.describe_table(spark, question_id)
    return spark.createDataFrame(compared, "question_id string, row_count long, changed_rows long, dropped_rows long")
