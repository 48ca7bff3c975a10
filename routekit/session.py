"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: exact timestamps without zone, AQE re-planning
# with skew splitting, and cleanup of checkpoint files that are no longer used.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "routekit", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings above applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored intermediate tables, stream checkpoints and exports that have no
    caller-given location go below it.  The session must name it; jobs never
    fall back to a machine-local folder.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not value:
        # A session may also name it through setCheckpointDir(), which adds a folder of its own below it.
        value = current
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    if current is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/routekit/{name}/{uuid.uuid4().hex}"


# Folders of the tables that store() wrote in this process and that are not released yet.
stored: list[str] = []


def store(df, name: str):
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but in a single job (an eager
    checkpoint computes its last stage twice, once to count and once to write),
    and the stored table is columnar: later readers that need a few columns or
    a filter get column pruning and pushed-down predicates on it.  A lost
    executor costs nothing once the table is written; the files live on the
    cluster's shared storage, not on any one machine.  What the executors
    shuffled for it is deleted at once, so a job of many steps needs the disk of
    one step beside its stored tables.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("error").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    stored.append(path)
    return spark.read.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this process."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``store`` wrote inside the block; the block must have used or written its results."""
    before = set(stored)
    try:
        yield
    finally:
        release_stored(spark, [path for path in stored if path not in before])


def release_stored(spark: SparkSession, paths: list[str], keep: DataFrame | None = None) -> None:
    """Delete tables that ``store`` wrote in this process, except those that ``keep`` reads.

    Call it once a job's result is written: frames that still read such tables fail afterwards.
    """
    read = keep.inputFiles() if keep is not None else []
    for path in [p for p in paths if p in stored and not any(p in file for file in read)]:
        delete_folder(spark, path)
        stored.remove(path)
