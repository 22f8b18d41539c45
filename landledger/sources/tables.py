"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``property_sales`` (the sale extract), ``change_file_lines`` (raw lines of
the monthly change files) and ``change_files`` (their delivery manifest).
Columns are selected by name, so the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.schema import CHANGE_FILE_SCHEMA, CHANGE_LINE_SCHEMA, SALE_COLUMNS

SALES = "property_sales"
CHANGE_LINES = "change_file_lines"
CHANGE_FILES = "change_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale records: the 16 extract columns in extract order."""
    return spark.read.parquet(table_path(data_dir, SALES)).select(*SALE_COLUMNS)


def read_change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (spark.read.parquet(table_path(data_dir, CHANGE_LINES))
            .select(*CHANGE_LINE_SCHEMA.fieldNames()))


def read_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return (spark.read.parquet(table_path(data_dir, CHANGE_FILES))
            .select(*CHANGE_FILE_SCHEMA.fieldNames()))
