"""The sale register kept period by period, with every version a record has had.

Applying a period's changes writes the versions it starts and sets aside the
versions it ends; nothing stored before is written again. The register after a
period consists of all versions started up to then but those ended up to then.
Rows are stored where they lie: taking a register over moves none of them
between tasks and keeps its order, so it fills no more space than its source.

A period counts as applied when its row is in ``periods``, which is written
last. A run that fails before leaves the register of the period before, and
applying a period again changes nothing.

Folders: ``rows`` (versions by the period that started them), ``ended`` (by the period that ended them), ``periods``, ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators.joins import rows_with_ids, size_checked_broadcast
from landledger.plans.changes import change_records, line_rejects
from landledger.schema import SALE_COLUMNS, SALE_SCHEMA
from landledger.session import reliable_checkpoint, work_path
from landledger.sinks.files import exists

# Groups of ids, by hash, for which a period's row counts the versions written.
BUCKETS = 64
# Stands before every period (yyyy-MM): the register as it was taken over.
START = "0000-00"

_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_SCHEMA.fields)
_ROWS = f"{_FIELDS}, valid_from string, period string"
_CHANGES = f"{_FIELDS}, period string"
_ENDED = f"{_FIELDS}, valid_from string, valid_to string"
_PERIODS = ("period string, added long, replaced long, deleted long, unmatched_deletes long, register_rows long, "
            "buckets int, copies array<struct<bucket:int,rows:long>>")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int").alias("bucket")


def read_periods(spark: SparkSession, folder: str) -> DataFrame:
    """One row per applied period: what it added, replaced and deleted, and the register's rows after it."""
    return spark.read.schema(_PERIODS).parquet(f"{folder}/periods")


def _applied(spark: SparkSession, folder: str, period: str | None, name: str) -> DataFrame:
    """The applied periods up to ``period`` (by default all), as a small table with one column."""
    applied = read_periods(spark, folder).select(F.col("period").alias(name))
    return F.broadcast(applied if period is None else applied.where(F.col(name) <= period))


def _started(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """All versions that the periods up to ``period`` started."""
    return spark.read.schema(_ROWS).parquet(f"{folder}/rows").join(_applied(spark, folder, period, "period"), "period")


def _ended(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """All versions that the periods up to ``period`` ended."""
    if not exists(spark, f"{folder}/ended"):
        return spark.createDataFrame([], _ENDED)
    return spark.read.schema(_ENDED).parquet(f"{folder}/ended").join(_applied(spark, folder, period, "valid_to"), "valid_to")


def _still_held(started: DataFrame, ended: DataFrame) -> DataFrame:
    """The versions in ``started`` that began no earlier than their id's last end."""
    last = size_checked_broadcast(ended.groupBy(F.col("transaction_id").alias("id")).agg(F.max("valid_to").alias("last")))
    return started.join(last, (started["transaction_id"] == last["id"]) & (started["period"] < last["last"]), "left_anti")


def _current_rows(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    return _still_held(_started(spark, folder, period), _ended(spark, folder, period))


def read_register(spark: SparkSession, folder: str, period: str | None = None) -> DataFrame:
    """The register after ``period`` (yyyy-MM), by default after the last one applied."""
    return _current_rows(spark, folder, period).select(*SALE_COLUMNS)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every record: valid_from and valid_to (null: from the start, still valid) and its fields."""
    columns = ["valid_from", "valid_to", *SALE_COLUMNS]
    held = _current_rows(spark, folder).withColumn("valid_to", F.lit(None).cast("string")).select(columns)
    return held.unionByName(_ended(spark, folder).select(columns))


def _store(spark: SparkSession, rows: DataFrame, folder: str, period: str, buckets: int, rows_before: int,
           counts: dict[str, int]) -> None:
    """Write ``rows``, the versions that ``period`` starts, then the period's own row."""
    path = f"{folder}/rows/period={period}"
    # a failed attempt of the same period is replaced
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    written = spark.read.schema("transaction_id string").parquet(path).groupBy(_bucket(buckets)).agg(F.count("*").alias("rows"))
    copies = [(r["bucket"], r["rows"]) for r in written.collect()]  # one pair per bucket
    row = (period, *(counts.get(c, 0) for c in ("added", "replaced", "deleted", "unmatched_deletes")),
           rows_before + sum(n for _, n in copies), buckets, copies)
    spark.createDataFrame([row], _PERIODS).coalesce(1).write.mode("append").parquet(f"{folder}/periods")


def create_store(spark: SparkSession, register: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Take ``register`` over into a new store. ``buckets`` stays fixed."""
    rows = register.select(*SALE_COLUMNS, F.lit(None).cast("string").alias("valid_from"))
    _store(spark, rows, folder, START, buckets, 0, {})


def apply_period(spark: SparkSession, folder: str, changes: DataFrame, period: str, stored: bool = False) -> bool:
    """Apply the ``changes`` of ``period``: one record per transaction_id, of status A, C or D.

    ``changes`` is read several times; unless it lies in files (``stored``), it is copied first.
    Returns False, and changes nothing, if the period was applied before.
    Periods are applied in order; an earlier one than the last is refused.
    """
    # one row per period
    applied = {r["period"]: r for r in read_periods(spark, folder).select("period", "buckets", "register_rows").collect()}
    if period in applied:
        return False
    last = applied[max(applied)]
    if period < last["period"]:
        raise ValueError(f"period {period} is earlier than {last['period']}, which was applied already")
    changes = changes.select(*SALE_COLUMNS)
    if not stored:
        changes = reliable_checkpoint(changes)
    changed = changes.select("transaction_id", "record_status")
    started = rows_with_ids(_started(spark, folder), changed, "transaction_id")
    # all that the changed ids have had, less what ended before
    ending = reliable_checkpoint(_still_held(started, rows_with_ids(_ended(spark, folder), changed, "transaction_id")))
    known = F.col("known").isNotNull()
    deletes = F.col("record_status") == "D"
    counts = changed.join(ending.select("transaction_id").distinct().withColumn("known", F.lit(True)), "transaction_id", "left").agg(
        F.count_if(~deletes & ~known).alias("added"), F.count_if(~deletes & known).alias("replaced"),
        F.count_if(deletes & known).alias("deleted"), F.count_if(deletes & ~known).alias("unmatched_deletes")).first()
    ending.drop("period").write.mode("overwrite").parquet(f"{folder}/ended/valid_to={period}")
    new = changes.where("record_status <> 'D'").withColumn("valid_from", F.lit(period))
    _store(spark, new, folder, period, last["buckets"], last["register_rows"] - ending.count(), counts.asDict())
    return True


def changes_by_period(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The last change of each transaction_id in each period, by file_name and line_no."""
    last = F.max(F.struct("file_name", "line_no", *SALE_COLUMNS)).alias("last")
    return (change_records(lines, files).groupBy("period", "transaction_id").agg(last)
            .select("period", *[F.col(f"last.{c}").alias(c) for c in SALE_COLUMNS]))


def apply_periods(spark: SparkSession, folder: str, lines: DataFrame, files: DataFrame) -> None:
    """Apply the changes of every period in ``files`` that is not in the store yet, earliest first."""
    path = work_path(spark, "changes")
    changes_by_period(lines, files).write.option("compression", "zstd").partitionBy("period").parquet(path)
    changes = spark.read.schema(_CHANGES).parquet(path)
    # one value per calendar month
    for period in sorted(r["period"] for r in files.select("period").distinct().collect()):
        apply_period(spark, folder, changes.where(F.col("period") == period), period, stored=True)


def store_periods(register: DataFrame, lines: DataFrame, files: DataFrame, folder: str) -> str:
    """Take ``register`` over into a new store and apply all change files; rejected lines go to ``quarantine``."""
    spark = register.sparkSession
    line_rejects(lines).write.parquet(f"{folder}/quarantine")
    create_store(spark, register, folder)
    apply_periods(spark, folder, lines, files)
    return folder
