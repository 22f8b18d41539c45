"""Monthly change files: parsing, auditing and applying them to the register.

Change lines carry a record status: ``A`` (new or re-sent record), ``C``
(changed record, replaces the record with that id) or ``D`` (deleted). For
each transaction id the governing change is the last one by (period,
file_name, line_no); a file delivered twice has the same name and lines, so
re-deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.joins import BROADCAST_MAX_ROWS, size_checked_broadcast
from landledger.schema import SALE_COLUMNS
from landledger.session import reliable_checkpoint
from landledger.sources.change_lines import ACCEPTED, REJECTED, SKIPPED, classify_lines

CHANGE_STATUSES = ["A", "C", "D"]


def parsed_records(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed records: file_id, line_no and the 16 fields."""
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    return (classified.where(F.col("status") == ACCEPTED)
            .select("file_id", "line_no", *SALE_COLUMNS))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: rejected lines, unchanged, with the first reason that applies."""
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    return (classified.where(F.col("status") == REJECTED)
            .select("file_id", "line_no", "line", "reason"))


def load_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivery: announced lines against landed, skipped, accepted and rejected lines.

    Lines are counted per file_id in one partially aggregated shuffle, then
    joined to the (small) manifest; deliveries that never landed get zeros.
    """
    classified = classify_lines(lines.select("file_id", "line_no", "line"))
    counts = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped_lines"),
        F.count_if(F.col("status") == ACCEPTED).alias("valid_records"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_lines"),
    )
    joined = files.select("file_id", "file_name", "period", "declared_lines").join(
        counts, "file_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "file_id", "file_name", "period", "declared_lines",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ["landed_lines", "skipped_lines", "valid_records", "rejected_lines"]],
    ).withColumn("declared_match", F.col("declared_lines") == F.col("landed_lines"))


def delivery_manifest(files: DataFrame) -> DataFrame:
    """file_id, file_name and period of each delivery, broadcast when its size allows.

    The manifest has one row per delivered file; it is materialised and
    counted first, so the lines are joined where they lie instead of being
    shuffled to meet it.
    """
    return size_checked_broadcast(files.select("file_id", "file_name", "period"))


def change_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted A, C and D records with the period and file name of their delivery.

    Lines of deliveries missing from the manifest are dropped.
    """
    records = parsed_records(lines).where(F.col("record_status").isin(CHANGE_STATUSES))
    return records.join(delivery_manifest(files), "file_id", "inner")


def governing_changes(changes: DataFrame) -> DataFrame:
    """The last change per transaction id by (period, file_name, line_no).

    A single aggregate: the maximum of a struct ordered by those keys picks
    the governing change, and map-side combining keeps a much-changed id
    cheap.
    """
    latest = F.max(F.struct("period", "file_name", "line_no", *SALE_COLUMNS)).alias("_last")
    return (changes.groupBy("transaction_id").agg(latest)
            .select(*[F.col(f"_last.{c}").alias(c) for c in SALE_COLUMNS]))


def apply_changes(register: DataFrame, governing: DataFrame,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Upsert by transaction id: ids with a governing change lose their rows;
    A and C changes add exactly one row; D changes add none.

    The governing changes are checkpointed and counted first: when there are
    few enough, their ids are broadcast and the register is filtered where it
    lies, without a shuffle; beyond the limit both sides shuffle on the id.
    """
    stored = reliable_checkpoint(governing.select(*SALE_COLUMNS))
    changed_ids = stored.select("transaction_id")
    if stored.count() <= max_broadcast_rows:
        changed_ids = F.broadcast(changed_ids)
    kept = register.select(*SALE_COLUMNS).join(changed_ids, "transaction_id", "left_anti")
    upserts = stored.where(F.col("record_status").isin("A", "C"))
    return kept.unionByName(upserts)


def merge_monthly_changes(register: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """The register after applying every accepted change of the deliveries."""
    return apply_changes(register, governing_changes(change_records(lines, files)))


def register_as_of(register: DataFrame, lines: DataFrame, files: DataFrame, period: str) -> DataFrame:
    """The register after the change files up to ``period`` (``yyyy-MM``, inclusive).

    Later files never matter, so the figures of a past month can be made again.
    """
    return merge_monthly_changes(register, lines, files.where(F.col("period") <= period))


def new_records_once(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted A records once per (file_name, line_no), so a re-delivered file counts once."""
    records = parsed_records(lines).where(F.col("record_status") == "A")
    joined = records.join(delivery_manifest(files), "file_id", "inner")
    return joined.dropDuplicates(["file_name", "line_no"])


def late_record_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count of new records by months between transfer and the change file's period."""
    records = new_records_once(lines, files)
    period_idx = (F.substring("period", 1, 4).try_cast("int") * 12
                  + F.substring("period", 6, 2).try_cast("int"))
    transfer_idx = F.year("date_of_transfer") * 12 + F.month("date_of_transfer")
    return (records.select((period_idx - transfer_idx).cast("int").alias("lag_months"))
            .groupBy("lag_months").agg(F.count(F.lit(1)).alias("records")))
