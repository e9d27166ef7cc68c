"""Spark session settings and shared work folders.

Library code never invents a machine-local scratch folder: anything it must
materialise (lineage cuts, stream checkpoints, job outputs) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# aggregations from runtime sizes, coalesces small shuffle partitions and splits
# skewed join partitions (one receiving account can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` appends a unique sub-folder; the configured
    root is preferred so that job outputs land beside, not inside, it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach (for example an object-store prefix)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


_notes: list[list[str]] = []


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"
    for made in _notes:
        made.append(path)
    return path


@contextmanager
def noted_work_paths() -> Iterator[list[str]]:
    """A list that receives every folder handed out by :func:`work_path` inside the block."""
    made: list[str] = []
    _notes.append(made)
    try:
        yield made
    finally:
        _notes.remove(made)


def remove_work_paths(spark: SparkSession, made: list[str]) -> None:
    """Delete folders noted by :func:`noted_work_paths`, and clear the list."""
    for path in made:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    made.clear()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    The frame is persisted while it is checkpointed, so the checkpoint writes
    the cached blocks instead of computing the plan a second time; the cache is
    released afterwards. The result no longer depends on its lineage, so a lost
    executor only costs re-reading checkpoint files.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
