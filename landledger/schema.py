"""Column layouts of the sale extract, the stored register and change files."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 positional fields of a sale record, in extract order.
SALE_COLUMNS = [
    "transaction_id", "price", "date_of_transfer", "postcode", "property_type",
    "new_build", "duration", "paon", "saon", "street", "locality", "town",
    "district", "county", "ppd_category", "record_status",
]

# The five single-character code fields.
CODE_COLUMNS = ["property_type", "new_build", "duration", "ppd_category", "record_status"]

# The stored register: the 16 fields plus two derived columns placed after
# the column they derive from.
REGISTER_COLUMNS = [
    "transaction_id", "price", "date_of_transfer", "postcode", "postcode_area",
    "property_type", "property_type_label", "new_build", "duration", "paon",
    "saon", "street", "locality", "town", "district", "county",
    "ppd_category", "record_status",
]

# Columns of a sale listing (most expensive / cheapest sales).
LISTING_COLUMNS = [
    "price", "date_of_transfer", "postcode", "property_type_label", "new_build",
    "duration", "town", "district", "county",
]

_TYPES = {"price": T.LongType(), "date_of_transfer": T.TimestampNTZType()}

SALE_SCHEMA = T.StructType([
    T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in SALE_COLUMNS
])

REGISTER_SCHEMA = T.StructType([
    T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in REGISTER_COLUMNS
])

# The raw extract is read with every field as text and typed afterwards.
RAW_EXTRACT_SCHEMA = T.StructType([
    T.StructField(c, T.StringType(), True) for c in SALE_COLUMNS
])

CHANGE_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
])

CHANGE_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("period", T.StringType(), False),
    T.StructField("published_at", T.TimestampNTZType(), False),
    T.StructField("declared_lines", T.LongType(), True),
    T.StructField("checksum", T.StringType(), False),
])

# A price in delivered text: a whole number of at most 18 digits.
PRICE_PATTERN = r"^[0-9]{1,18}\z"
