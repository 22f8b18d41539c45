"""The dashboard's answers, kept current while change lines arrive.

The register is counted once, by kind, district and price and by month and
price. Each micro-batch then looks up only the records that are changed for
the first time. What they counted is taken off, what the governing changes
bring is added, and the eight questions are answered from the counts. The
register itself is never written or counted again.

Everything a micro-batch stores goes into its own partition, which a retry
replaces. Changes are taken from all lines stored so far, so neither arrival
order nor stops change the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landledger.operators.joins import rows_with_ids
from landledger.plans import dashboard
from landledger.plans.changes import CHANGE_STATUSES, governing_changes
from landledger.session import reliable_checkpoint
from landledger.sinks.files import exists
from landledger.streaming import change_stream as cs

KIND = ["property_type", "new_build", "duration", "district", "price"]
MONTH = ["date_of_transfer", "price"]
COUNTED = ["property_type", "new_build", "duration", "district", "date_of_transfer", "price"]
_REPLACED = ("transaction_id string, property_type string, new_build string, duration string, district string, "
             "date_of_transfer timestamp_ntz, price long, found boolean, batch_id long")
_ANSWERS = "question_id string, entry string, measure string, value double, batch_id long"


def _counts(sales: DataFrame, each: int | Column = 1) -> DataFrame:
    """Sales by KIND and, with ``by_month``, by MONTH, in one scan; every row counts ``each`` times."""
    month = F.date_trunc("month", "date_of_transfer").cast("timestamp_ntz").alias("date_of_transfer")
    rows = sales.select(*[month if c == "date_of_transfer" else c for c in COUNTED], F.lit(each).cast("long").alias("each"))
    return rows.groupingSets([[F.col(c) for c in KIND], [F.col(c) for c in MONTH]], *COUNTED).agg(
        (F.grouping("district") == 1).alias("by_month"), F.sum("each").alias("count"))


def _answers(counts: DataFrame) -> DataFrame:
    """The eight questions from signed counts."""
    held = reliable_checkpoint(counts.groupBy("by_month", *COUNTED).agg(F.sum("count").alias("count")).where("count > 0"))
    return dashboard.listed_answers(dashboard.questions(
        held.where("not by_month"), "count", by_month=held.where("by_month")))


def _replaced(spark: SparkSession, folder: str, before_batch: int) -> DataFrame:
    """The register's records that earlier micro-batches changed; ``found`` is false for ids it does not have."""
    path = f"{folder}/replaced"
    if not exists(spark, path):
        return spark.createDataFrame([], _REPLACED).drop(cs.BATCH_COLUMN)
    return spark.read.schema(_REPLACED).parquet(path).where(F.col(cs.BATCH_COLUMN) < before_batch).drop(cs.BATCH_COLUMN)


def start_dashboard(spark: SparkSession, lines: DataFrame, files: cs.Manifest, base: DataFrame, folder: str, checkpoint: str,
                    trigger_once: bool = True) -> StreamingQuery:
    """Answer the dashboard questions anew with each micro-batch of landed ``lines``.

    ``base`` is the register at the start; ``files`` reads the manifest as it
    stands. Rejected lines go to a quarantine table with their reason.
    """
    counted = f"{folder}/counts"
    if not exists(spark, f"{counted}/_SUCCESS"):
        _counts(base).write.mode("overwrite").parquet(counted)

    def write(batch: DataFrame, batch_id: int) -> None:
        cs.store_lines(batch, batch_id, folder)
        changes = cs.announced_records(spark, folder, files()).where(F.col("record_status").isin(CHANGE_STATUSES))
        governing = reliable_checkpoint(governing_changes(changes))
        known = reliable_checkpoint(_replaced(spark, folder, batch_id))
        new = reliable_checkpoint(governing.select("transaction_id").join(
            known.select("transaction_id").distinct(), "transaction_id", "left_anti"))
        found = reliable_checkpoint(rows_with_ids(base.select("transaction_id", *COUNTED), new, "transaction_id")
                                    .withColumn("found", F.lit(True)))
        missing = new.join(found, "transaction_id", "left_anti").select(
            "transaction_id", *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in COUNTED], F.lit(False).alias("found"))
        cs.write_batch(found.unionByName(missing), batch_id, f"{folder}/replaced")
        counts = (spark.read.parquet(counted).unionByName(_counts(known.where("found"), -1)).unionByName(_counts(found, -1))
                  .unionByName(_counts(governing.where("record_status <> 'D'"))))
        cs.write_batch(_answers(counts), batch_id, f"{folder}/answers")

    return cs.start(lines.writeStream.foreachBatch(write), checkpoint, trigger_once, "append")


def current_answers(spark: SparkSession, folder: str) -> DataFrame:
    """(question_id, entry, measure, value) as the last micro-batch left them, or of the first register."""
    if not exists(spark, f"{folder}/answers"):
        return _answers(spark.read.parquet(f"{folder}/counts"))
    return cs.read_latest(spark, f"{folder}/answers", _ANSWERS)
