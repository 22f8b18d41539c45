"""What homes are worth: an index from homes sold twice, today's values, and prices out of line."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.joins import join_on_keys, size_checked_broadcast
from landledger.operators.quantiles import lower_middle, nearest_rank, order_statistics, upper_middle, value_stats
from landledger.plans.market import ADDRESS, county_mix_adjusted_index, located_sales, resale_price_changes
from landledger.plans.report import FENCE_FACTOR
from landledger.session import reliable_checkpoint

# What an expected price is made of, one factor for each value.
FACTORS = ["property_type", "duration", "district", "month"]
ROUNDS = 4
# A power of two, so that scaling is exact.
SCALE = 2.0 ** 20


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Monthly price index from homes sold more than once (first month: 100).

    The levels of all months are fitted to the price changes between sales by
    least squares. Spark adds up the changes for each pair of months; the
    equations that remain have one row per calendar month. Months that no
    chain of sales links with the first one have no index.
    """
    changed = resale_price_changes(sales).where("price > 0 and previous_price > 0").select(
        _month("previous_date").alias("start"), _month("date_of_transfer").alias("end"),
        F.log(F.col("price") / F.col("previous_price")).alias("change")).where("start <> end")
    # one row for each pair of calendar months
    pairs = changed.groupBy("start", "end").agg(F.count("*").alias("n"), F.sum("change").alias("change")).collect()
    months = sorted({m for p in pairs for m in (p["start"], p["end"])})
    place, size = {m: k for k, m in enumerate(months)}, len(months)
    equations, right = np.zeros((size, size)), np.zeros(size)
    for p in pairs:
        i, j = place[p["start"]], place[p["end"]]
        equations[[i, j], [i, j]] += p["n"]
        equations[[i, j], [j, i]] -= p["n"]
        right[[i, j]] += -p["change"], p["change"]
    linked, reached = {0} if size else set(), [0] if size else []
    while reached:
        found = set(np.flatnonzero(equations[reached.pop()]).tolist()) - linked
        linked |= found
        reached += found
    free, levels = sorted(linked - {0}), np.zeros(size)
    if free:
        levels[free] = np.linalg.solve(equations[np.ix_(free, free)], right[free])
    rows = [(m // 12, m % 12 + 1, int(equations[k, k]), float(100 * np.exp(levels[k])) if k in linked else None)
            for k, m in enumerate(months)]
    return sales.sparkSession.createDataFrame(rows, "year int, month int, pairs long, price_index double")


def property_revaluation(sales: DataFrame) -> DataFrame:
    """Each property's last sale with its value in the latest month of its county's price index.

    The price moves along with ``county_mix_adjusted_index``. Of several
    records of the last sale, the highest price counts.
    """
    nameless = F.count_if(F.col("county").isNull()) > 0
    last = (located_sales(sales, "county").groupBy(*ADDRESS, "date_of_transfer", "price")
            .agg(F.when(~nameless, F.min("county")).alias("county"))
            .groupBy(*ADDRESS).agg(F.max(F.struct("date_of_transfer", "price", "county")).alias("last"))
            .select(*ADDRESS, "last.county", "last.date_of_transfer", "last.price", _month("last.date_of_transfer").alias("idx")))
    index = reliable_checkpoint(county_mix_adjusted_index(sales).where("price_index is not null").select(
        "county", (F.col("year") * 12 + F.col("month") - 1).alias("idx"), "price_index"))
    latest = index.groupBy("county").agg(F.max(F.struct("idx", "price_index")).alias("now"))
    # at most one row per county and month
    valued = join_on_keys(join_on_keys(last, F.broadcast(index), ["county", "idx"], "left"), F.broadcast(latest), ["county"], "left")
    moved = F.when(F.col("idx") == F.col("now.idx"), F.col("price").cast("double")).otherwise(
        F.try_divide(F.col("price") * F.col("now.price_index"), F.col("price_index")))
    month = F.date_format(F.make_date(F.floor(F.col("now.idx") / 12).cast("int"), F.pmod("now.idx", F.lit(12)) + 1, F.lit(1)), "yyyy-MM")
    return valued.select(*ADDRESS, "county", "date_of_transfer", "price", month.alias("value_month"),
                         F.when(F.col("price_index") != 0, moved).alias("value_now"))


def expected_prices(sales: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Expected price per combination of FACTORS, from ``sales`` with these columns and a price above 0.

    A median polish: each factor in turn takes the median of what the others
    leave unexplained, so odd prices hardly matter. It works on the median of
    each combination, weighted by its sales. The number of combinations is
    bounded by districts and months, not by sales.
    """
    prices = value_stats(sales, FACTORS, "price", {"low": lower_middle, "high": upper_middle})
    cells = reliable_checkpoint(prices.select(
        *FACTORS, "count", F.log((F.col("low") + F.col("high")) / 2).alias("left"), F.lit(0.0).alias("fit")))
    for _ in range(rounds):
        for factor in FACTORS:
            usual = F.percentile("left", 0.5, F.col("count")).over(Window.partitionBy(factor))
            cells = cells.withColumn("usual", usual).select(*FACTORS, "count", (F.col("left") - F.col("usual")).alias("left"),
                                                            (F.col("fit") + F.col("usual")).alias("fit"))
        cells = reliable_checkpoint(cells)
    return cells.select(*FACTORS, F.exp("fit").alias("expected_price"))


def mispriced_sales(sales: DataFrame) -> DataFrame:
    """Each sale's price against what its type, tenure, district and month let expect; far ones are outliers.

    Far means outside the Tukey fences of all deviations. Sales without a
    price above 0, date or property type, and those of type Other, are left out.
    """
    used = sales.where("price > 0 and date_of_transfer is not null and property_type <> 'O'").select(
        "transaction_id", "price", *FACTORS[:3], _month("date_of_transfer").alias("month"))
    expected = size_checked_broadcast(expected_prices(used))
    found = join_on_keys(used, expected, FACTORS).withColumn("deviation", F.log(F.col("price") / F.col("expected_price")))
    scaled = order_statistics(found, [], F.col("deviation") * SCALE, {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)})
    # one row
    fences = reliable_checkpoint(scaled.select((F.col("q1") / SCALE).alias("q1"), (F.col("q3") / SCALE).alias("q3")))
    q1, q3 = (fences.select(c).scalar() for c in ("q1", "q3"))
    outside = (F.col("deviation") < q1 - FENCE_FACTOR * (q3 - q1)) | (F.col("deviation") > q3 + FENCE_FACTOR * (q3 - q1))
    return found.select("transaction_id", "price", "expected_price", "deviation", outside.alias("is_outlier"))
