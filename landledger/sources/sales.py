"""The sale register: typed extract rows plus the two derived columns.

The raw extract is a header-less CSV of 16 positional fields. Quoted empty
fields are empty strings and unquoted empty fields are null; every field is
read as text and the price and date are cast strictly, so a malformed value
fails the load instead of turning into a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.codes import property_type_label
from landledger.functions.postcode import outward_code
from landledger.schema import CODE_COLUMNS, PRICE_PATTERN, RAW_EXTRACT_SCHEMA, REGISTER_COLUMNS, SALE_COLUMNS

DATE_FORMAT = "yyyy-MM-dd HH:mm"


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw extract CSV files into the 16 typed sale columns.

    The read is lazy; a bad price, date, field count or over-long code raises
    when the rows are first computed (for example by a table write).
    """
    raw = (spark.read
           .schema(RAW_EXTRACT_SCHEMA)
           .option("header", "false")
           .option("quote", '"')
           .option("escape", '"')
           .option("nullValue", "\u0000")
           .option("mode", "FAILFAST")
           .option("multiLine", "false")
           # a pruned read would not count the fields of a line
           .option("columnPruning", "false")
           .csv(path))
    return type_extract(raw)


def type_extract(raw: DataFrame) -> DataFrame:
    """Cast the text fields of the extract, raising on malformed values."""
    price_text = F.nullif(F.col("price"), F.lit(""))
    date_text = F.nullif(F.col("date_of_transfer"), F.lit(""))
    checks = [
        F.when(price_text.isNotNull() & ~price_text.rlike(PRICE_PATTERN),
               F.raise_error(F.concat(F.lit("bad price: "), price_text))),
        F.when(date_text.isNotNull() & F.try_to_timestamp(date_text, F.lit(DATE_FORMAT)).isNull(),
               F.raise_error(F.concat(F.lit("bad date: "), date_text))),
    ]
    for c in CODE_COLUMNS:
        checks.append(F.when(F.length(c) > 1,
                             F.raise_error(F.concat(F.lit(f"bad {c}: "), F.col(c)))))
    typed = raw.select(
        *[
            (price_text.cast("long") if c == "price"
             else F.to_timestamp_ntz(date_text, F.lit(DATE_FORMAT)) if c == "date_of_transfer"
             else F.col(c)).alias(c)
            for c in SALE_COLUMNS
        ],
        F.coalesce(*checks, F.lit(None)).alias("_check"),
    )
    return typed.where(F.col("_check").isNull()).drop("_check")


def with_register_columns(sales: DataFrame) -> DataFrame:
    """Add ``postcode_area`` and ``property_type_label`` and put the 18 register columns in order."""
    return (sales
            .withColumn("postcode_area", outward_code("postcode"))
            .withColumn("property_type_label", property_type_label("property_type"))
            .select(*REGISTER_COLUMNS))

