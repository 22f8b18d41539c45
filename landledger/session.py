"""Spark session helpers and the shared work folder.

Jobs that write intermediate tables, checkpoints or streaming state put them
under the folder named by ``spark.checkpoint.dir`` (on a cluster a shared
file system path). Only when that setting is absent and Spark runs in local
mode does the library pick a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "landledger", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    ``master`` and ``shuffle_partitions`` are only applied when given, so a
    cluster submission keeps the values of its own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``setCheckpointDir``). When neither is set and the master is local, a
    fresh local folder is created and registered as the checkpoint folder;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a per-application subfolder; use its parent
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="landledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/landledger/{name}-{uuid.uuid4().hex[:12]}"



def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a cache, the copy survives the loss of the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: list, max_workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads at once.

    Small jobs use only a few tasks each; submitting them together keeps the
    executors busy instead of waiting on each job's scheduling in turn.
    Results come back in the order of ``tasks``.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda task: task(), tasks))
