"""Report exports: stacked CSV listings and the JSON summary document.

Results are tiny (tens of rows), so each export writes from one partition
into a folder made by this run and moves the single part file to its final
name. Quotes inside values are doubled, nulls are written as empty fields
and empty strings as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.sinks.files import move, remove_own, single_part_file

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
# Stands in for a quoted empty field while reading CSV back, so that empty
# strings and nulls stay distinct.
_EMPTY_MARK = "\u0001"


def write_single_csv(spark: SparkSession, df: DataFrame, path: str, order: list[Column]) -> str:
    """Write ``df`` in ``order`` as one CSV file with a header at ``path``."""
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (df.repartition(1).sortWithinPartitions(*order).write
     .option("header", True).option("escape", '"')
     .option("timestampNTZFormat", MINUTE_FORMAT)
     # text stays exact; by default the writer trims it
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(parts))
    try:
        move(spark, single_part_file(spark, parts, ".csv"), path)
    finally:
        remove_own(spark, parts)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema, keeping empty strings apart from nulls."""
    raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
           .option("emptyValue", _EMPTY_MARK).option("timestampNTZFormat", MINUTE_FORMAT)
           .csv(path))
    return raw.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])


def stack_sides(first: DataFrame, second: DataFrame, names: tuple[str, str],
                position: str = "rank") -> DataFrame:
    """Stack two ranked lists with ``side`` and ``position`` columns (first list first)."""
    a = first.withColumn("side", F.lit(names[0])).withColumn("_side", F.lit(0))
    b = second.withColumn("side", F.lit(names[1])).withColumn("_side", F.lit(1))
    cols = [c for c in first.columns if c != position]
    return a.unionByName(b).select(
        "side", F.col(position).cast("int").alias("position"), *cols, "_side")


def export_stacked(spark: SparkSession, stacked: DataFrame, path: str) -> DataFrame:
    """Write a stacked listing (first side, then second, each by position) and read it back."""
    out = stacked.drop("_side")
    write_single_csv(spark, stacked, path, [F.col("_side"), F.col("position")])
    return read_csv(spark, path, out.schema)


def json_document(sections: dict[str, tuple[DataFrame, list[Column]]],
                  single_row: frozenset[str] = frozenset()) -> DataFrame:
    """One row with column ``document``: a JSON object of the named sections, nulls kept.

    Each section is (result, order) and becomes a list of records in that
    order, or one record for names in ``single_row``. Sections are small
    results; each is numbered by a window over its few rows and gathered
    into one array by a single aggregate.
    """
    parts = []
    for name, (df, order) in sections.items():
        # columns named with a leading underscore order the records but are not written
        record = F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")])
        numbered = df.select(F.row_number().over(Window.orderBy(*order)).alias("_ord"),
                             record.alias("_r"))
        gathered = numbered.agg(F.sort_array(F.collect_list(F.struct("_ord", "_r"))).alias("_items"))
        items = F.transform(F.col("_items"), lambda x: x["_r"])
        value = F.element_at(items, 1) if name in single_row else items
        parts.append(gathered.select(value.alias(name)))
    # every part is one row: the first is the base, the others scalar subqueries
    names = list(sections)
    fields = F.struct(F.col(names[0]), *[p.select(n).scalar().alias(n)
                                         for n, p in zip(names[1:], parts[1:])])
    return parts[0].select(F.to_json(fields, {"ignoreNullFields": "false",
                                              "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
                           .alias("document"))


def write_json_document(spark: SparkSession, document: DataFrame, path: str) -> str:
    """Write the one-row document as a single JSON text file at ``path``."""
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    document.coalesce(1).write.text(parts)
    try:
        move(spark, single_part_file(spark, parts, ".txt"), path)
    finally:
        remove_own(spark, parts)
    return path
