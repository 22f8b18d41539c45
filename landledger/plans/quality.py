"""Data-quality profiles of the sale extract: repeated ids and rows, postcode
defects and code values.

Rows are compared on all 16 columns with null equal to null, which is how
Spark groups; text compares exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.codes import is_known_code
from landledger.functions.postcode import postcode_defect
from landledger.operators.joins import join_on_keys, size_checked_broadcast
from landledger.schema import CODE_COLUMNS, SALE_COLUMNS


def _repeated_ids(sales: DataFrame) -> DataFrame:
    """Ids in more than one row. They are few, so full rows are compared for them only."""
    counts = sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    return size_checked_broadcast(counts.where("n > 1").select("transaction_id"))


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Ids found in more than one row, with their number of distinct versions and price span.

    Rows with a repeated id are picked out first. Identical ones collapse in a
    partially aggregated shuffle, so a heavily repeated row shrinks in each
    map task; then the distinct versions are aggregated per id.
    """
    repeated = join_on_keys(sales, _repeated_ids(sales), ["transaction_id"], "left_semi")
    versions = repeated.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_id


def exact_duplicate_removal(sales: DataFrame) -> DataFrame:
    """One row per distinct record; versions of an id that differ are all kept.

    Rows whose id is unique pass through; only the others are shuffled.
    """
    rows, ids = sales.select(*SALE_COLUMNS), _repeated_ids(sales)
    unique = join_on_keys(rows, ids, ["transaction_id"], "left_anti")
    return unique.unionByName(join_on_keys(rows, ids, ["transaction_id"], "left_semi").dropDuplicates())


def postcode_quality_profile(sales: DataFrame) -> DataFrame:
    """Rows per postcode quality class (first defect that applies)."""
    return (sales.select(postcode_defect("postcode").alias("defect"))
            .groupBy("defect").agg(F.count(F.lit(1)).alias("rows")))


def code_value_profile(sales: DataFrame) -> DataFrame:
    """Rows per raw value of each code column, marking the known codes.

    The five columns are unpivoted in one scan and counted in one aggregate.
    """
    long_form = sales.select(*CODE_COLUMNS).unpivot(
        [], CODE_COLUMNS, "column_name", "value")
    counts = long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("known", is_known_code("column_name", "value"))
