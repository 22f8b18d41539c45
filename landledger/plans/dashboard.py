"""The eight dashboard questions and their publication.

Dashboard conventions differ from the report on purpose: means are rounded
to whole pounds with halves away from zero, percentages are exact quotients
rounded half away from zero, Other property types are removed before the
district minimum, and the price distribution uses a fixed cap and fixed
buckets. Exact values come from integer sums and counts, so no rounding
happens before the final one. With ``weight``, the rows given are counts of
sales and each stands for that many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.codes import property_type_label, tenure_name
from landledger.functions.numeric import EXACT, div_half_away
from landledger.operators.groups import mean_whole_half_away, price_totals, stats_with_median, top_groups
from landledger.session import run_concurrently
from landledger.sinks.register import replace_table

# Fixed cap and bucket width of the dashboard's price distribution.
DISTRIBUTION_CAP = 1_200_000
BUCKET_WIDTH = 20_000
MIN_DISTRICT_SALES = 15
DISTRICT_LIST_SIZE = 15

# Question ids, their display names and display column names.
QUESTIONS = {
    "by-property-type": ("Average Price by Property Type",
                         {"property_type_label": "Property Type", "count": "Count",
                          "avg_price": "Avg Price"}),
    "price-distribution": ("Price Distribution",
                           {"price_bucket": "Price Bucket", "transactions": "Transactions"}),
    "monthly-trend": ("Monthly Volume vs Median Price",
                      {"month": "Month", "transactions": "Transactions",
                       "median_price": "Median Price"}),
    "district-most-expensive": ("Most Expensive Districts",
                                {"district": "District", "avg_price": "Avg Price"}),
    "district-least-expensive": ("Least Expensive Districts",
                                 {"district": "District", "avg_price": "Avg Price"}),
    "freehold-leasehold": ("Freehold vs Leasehold",
                           {"tenure": "Tenure", "count": "Count", "avg_price": "Avg Price"}),
    "leasehold-share": ("Leasehold Share by Property Type",
                        {"property_type_label": "Property Type", "total": "Total",
                         "leasehold_count": "Leasehold Count", "leasehold_pct": "Leasehold %"}),
    "new-build-premium": ("New-Build Premium by Property Type",
                          {"property_type_label": "Property Type", "avg_new": "Avg New",
                           "avg_existing": "Avg Existing", "premium_pct": "Premium %"}),
}

DESCRIPTIONS = {
    "by-property-type": "Sales count and whole-pound mean price per property type.",
    "price-distribution": "Sales per £20,000 price bucket up to £1.2M, without Other property types.",
    "monthly-trend": "Sales count and median price per month of the year.",
    "district-most-expensive": "The 15 districts with the highest mean price, from 15 sales on.",
    "district-least-expensive": "The 15 districts with the lowest mean price, from 15 sales on.",
    "freehold-leasehold": "Sales count and whole-pound mean price per tenure.",
    "leasehold-share": "How many sales of each property type were leasehold.",
    "new-build-premium": "Mean price of new homes against existing ones per property type.",
}


def _labelled(sales: DataFrame) -> DataFrame:
    return sales.withColumn("property_type_label", property_type_label("property_type"))


def _without_other(sales: DataFrame) -> DataFrame:
    """Rows whose property type is present and not exactly O."""
    return sales.where(F.col("property_type").isNotNull() & (F.col("property_type") != "O"))


def _each(weight: str | None) -> Column:
    """How many sales a row stands for."""
    return F.col(weight) if weight else F.lit(1).cast("long")


def by_property_type(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and whole-pound mean price per label, cheapest first."""
    totals = price_totals(_labelled(sales), ["property_type_label"], weight=weight)
    return totals.select(
        "property_type_label", "count",
        mean_whole_half_away().alias("avg_price"),
    ).orderBy(F.col("avg_price").asc_nulls_last(), F.col("property_type_label").asc_nulls_first())


def price_distribution(sales: DataFrame, cap: int = DISTRIBUTION_CAP,
                       width: int = BUCKET_WIDTH, weight: str | None = None) -> DataFrame:
    """Sales per fixed-width price bucket up to the cap, Other excluded."""
    kept = _without_other(sales).where(F.col("price") <= cap)
    bucket = F.col("price") - F.pmod(F.col("price"), F.lit(width))
    return (kept.groupBy(bucket.alias("price_bucket"))
            .agg(F.sum(_each(weight)).alias("transactions"))
            .orderBy("price_bucket"))


def monthly_trend(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Sales and interpolated median price per month of year, years merged."""
    by_month = sales.withColumn("month", F.month("date_of_transfer"))
    stats = stats_with_median(by_month, ["month"], weight=weight)
    return stats.select(
        F.col("month").cast("int"), F.col("count").alias("transactions"),
        F.col("median").alias("median_price"),
    ).orderBy(F.col("month").asc_nulls_last())


def _district_means(sales: DataFrame, weight: str | None) -> DataFrame:
    totals = price_totals(_without_other(sales), ["district"], weight=weight)
    return (totals.where(F.col("count") >= MIN_DISTRICT_SALES)
            .select("district", mean_whole_half_away().alias("avg_price")))


def district_top(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """The 15 most expensive districts, Other removed before the minimum count."""
    ranked = top_groups(_district_means(sales, weight), "district", "avg_price", DISTRICT_LIST_SIZE,
                        descending=True, null_value_first=True)
    return ranked.select(F.col("rank").cast("int"), "district", "avg_price")


def district_bottom(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """The 15 least expensive districts; a null mean ranks last."""
    ranked = top_groups(_district_means(sales, weight), "district", "avg_price", DISTRICT_LIST_SIZE,
                        descending=False, null_value_first=False)
    return ranked.select(F.col("rank").cast("int"), "district", "avg_price")


def freehold_leasehold(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and whole-pound mean price per raw tenure code, named Freehold or Leasehold."""
    totals = price_totals(sales, ["duration"], weight=weight)
    return totals.select(
        tenure_name("duration").alias("tenure"), "count",
        mean_whole_half_away().alias("avg_price"),
    ).orderBy(F.col("tenure").asc_nulls_last())


def leasehold_share(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Leasehold count and exact percent rounded half away from zero to 1 decimal."""
    counts = _labelled(sales).groupBy("property_type_label").agg(
        F.sum(_each(weight)).alias("total"),
        F.sum(F.when(F.col("duration") == "L", _each(weight)).otherwise(0)).alias("leasehold_count"),
    )
    pct = div_half_away(F.col("leasehold_count") * F.lit(1000), F.col("total")) / F.lit(10.0)
    return counts.select(
        "property_type_label", "total", "leasehold_count", pct.alias("leasehold_pct"),
    ).orderBy(F.col("leasehold_pct").desc_nulls_first(), F.col("property_type_label").asc_nulls_first())


def new_build_premium(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Whole-pound means of new and existing homes and the premium from the exact means."""
    is_new = F.col("new_build") == "Y"
    is_old = F.col("new_build") == "N"
    priced = F.col("price").isNotNull()
    sums = _labelled(sales).groupBy("property_type_label").agg(
        F.sum(F.when(is_new, F.col("price") * _each(weight))).alias("s_new"),
        F.sum(F.when(is_new & priced, _each(weight)).otherwise(0)).alias("n_new"),
        F.sum(F.when(is_old, F.col("price") * _each(weight))).alias("s_old"),
        F.sum(F.when(is_old & priced, _each(weight)).otherwise(0)).alias("n_old"),
    )
    # 100 * (s_new/n_new - s_old/n_old) / (s_old/n_old), scaled by 10 for one decimal:
    # 1000 * (s_new*n_old - s_old*n_new) / (n_new*s_old), all in exact integers
    s_new, n_new = F.col("s_new").cast(EXACT), F.col("n_new").cast(EXACT)
    s_old, n_old = F.col("s_old").cast(EXACT), F.col("n_old").cast(EXACT)
    numerator = F.lit(1000).cast(EXACT) * (s_new * n_old - s_old * n_new)
    premium = F.when((F.col("n_new") > 0) & (F.col("n_old") > 0) & (F.col("s_old") != 0),
                     div_half_away(numerator, n_new * s_old) / F.lit(10.0))
    return sums.select(
        "property_type_label",
        mean_whole_half_away("s_new", "n_new").alias("avg_new"),
        mean_whole_half_away("s_old", "n_old").alias("avg_existing"),
        premium.alias("premium_pct"),
    ).orderBy(F.col("premium_pct").desc_nulls_last(), F.col("property_type_label").asc_nulls_first())


def questions(sales: DataFrame, weight: str | None = None, by_month: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight questions by id, with snake_case columns; ``by_month`` are the sales to take months from, if others."""
    return {
        "by-property-type": by_property_type(sales, weight),
        "price-distribution": price_distribution(sales, weight=weight),
        "monthly-trend": monthly_trend(by_month or sales, weight),
        "district-most-expensive": district_top(sales, weight),
        "district-least-expensive": district_bottom(sales, weight),
        "freehold-leasehold": freehold_leasehold(sales, weight),
        "leasehold-share": leasehold_share(sales, weight),
        "new-build-premium": new_build_premium(sales, weight),
    }


def listed_answers(answers: dict[str, DataFrame]) -> DataFrame:
    """All ``answers`` in one table: question_id, entry (what a row is about), measure and value."""
    def listed(question_id: str, answer: DataFrame) -> DataFrame:
        about = next(iter(QUESTIONS[question_id][1]))
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in answer.columns if c != about]
        return answer.select(F.lit(question_id).alias("question_id"), F.col(about).cast("string").alias("entry"),
                             F.inline(F.array(*measures)))

    return reduce(DataFrame.unionByName, [listed(q, answer) for q, answer in answers.items()])


def with_display_names(question_id: str, df: DataFrame) -> DataFrame:
    names = QUESTIONS[question_id][1]
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def table_name(question_id: str) -> str:
    """Catalog table of a published question (ids use hyphens)."""
    return "question_" + question_id.replace("-", "_")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_table(spark: SparkSession, question_id: str) -> None:
    """Give a question's table its title and description."""
    table = table_name(question_id)
    spark.sql(f"COMMENT ON TABLE {table} IS {_text(DESCRIPTIONS[question_id])}")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('title' = {_text(QUESTIONS[question_id][0])})")


def publish_questions(spark: SparkSession, sales: DataFrame, folder: str) -> DataFrame:
    """Answer the eight questions from ``sales`` and publish the answers."""
    return publish_answers(spark, questions(sales), folder)


def publish_answers(spark: SparkSession, answers: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store each question's answer as a small catalog table with title and description.

    Other sessions open the tables by name and need not scan the register.
    Publishing again switches each table to new files under ``folder``, so a
    failed run leaves the old answers in place. Returns question_id and
    row_count per question.
    """
    def publish(question_id: str, df: DataFrame):
        def write() -> DataFrame:
            table, shown = table_name(question_id), with_display_names(question_id, df).coalesce(1)
            replace_table(spark, shown, table, shown.schema, f"{folder.rstrip('/')}/{question_id}",
                          f"{folder.rstrip('/')}/{question_id}/first")
            describe_table(spark, question_id)
            return (spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(question_id).alias("question_id"), "row_count"))
        return write

    # the eight small writes are independent, so they run as concurrent jobs
    return reduce(DataFrame.unionByName, run_concurrently([publish(q, df) for q, df in answers.items()]))


def question_catalog(spark: SparkSession) -> DataFrame:
    """What a session finds of the published questions: names, texts, columns and row counts."""
    def found(question_id: str) -> DataFrame:
        table = table_name(question_id)
        rows = spark.table(table)
        title = spark.sql(f"SHOW TBLPROPERTIES {table} ('title')").first()["value"]
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(question_id).alias("question_id"), F.lit(title).alias("title"),
            F.lit(spark.catalog.getTable(table).description).alias("description"),
            F.array(*[F.lit(c) for c in rows.columns]).alias("column_names"), "row_count")

    return reduce(DataFrame.unionByName, [found(q) for q in QUESTIONS if spark.catalog.tableExists(table_name(q))])
