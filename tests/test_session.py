"""Session helpers: shared work folders and concurrent jobs."""

from pyspark.sql import functions as F

from landledger.session import checkpoint_root, reliable_checkpoint, run_concurrently, work_path


def test_work_paths_are_fresh_and_under_the_shared_folder(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_concurrent_jobs_return_in_order(spark):
    frames = [spark.range(n).agg(F.count(F.lit(1)).alias("n")) for n in (5, 1, 3, 0)]
    counts = run_concurrently([lambda df=df: df.first()["n"] for df in frames])
    assert counts == [5, 1, 3, 0]
    assert run_concurrently([]) == []


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(10).withColumn("twice", F.col("id") * 2)
    stored = reliable_checkpoint(df)
    assert stored.count() == 10
    assert "Range" not in stored._jdf.queryExecution().optimizedPlan().toString()
