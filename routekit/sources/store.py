"""A stored table that changes by rows, with a commit log.

A commit writes a folder of its own and then logs it.  A *full* commit holds the
whole table.  A *change* holds rows, and the keys whose earlier rows they
replace; rows of other keys stay where they are.  An *append* only adds rows.
Readers start from the last full commit and leave out rows whose key a later
change names.  ``compact`` writes what readers see as a new full commit.

A job stopped before the log entry leaves a folder that no reader looks at, so a
half-written state is never visible, and a batch id already logged is skipped.
Only the public DataFrame reader and writer are used, so any storage Spark writes
to works.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from routekit.session import delete_folder

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
VERSION = "_version"
FULL, CHANGE, APPEND = "full", "change", "append"

# Commit folders written by this process that are not deleted yet, by table.
_written: dict[str, set[str]] = {}


class VersionedTable:
    """``keys`` are the columns that name the rows a change replaces; NULL is a key like any other."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] = (), cluster_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.cluster_by = cluster_by or keys

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _entries(self) -> list[T.Row]:
        """The whole log, one short row for each commit; fetched at once, as every look at it would be a job of its own."""
        return self.log().select("version", "batch_id", "folder", "kind").collect()

    def latest(self) -> int | None:
        return max((e.version for e in self._entries()), default=None)

    def applied(self, batch_id: str) -> bool:
        return any(e.batch_id == batch_id for e in self._entries())

    def exists(self) -> bool:
        return self.latest() is not None

    def _commits(self, version: int | None) -> list[T.Row]:
        """The full commit that readers of a version start from, and the changes since; compaction keeps them few."""
        log = [e for e in self._entries() if version is None or e.version <= version]
        start = max((e.version for e in log if e.kind == FULL), default=None)
        return sorted((e for e in log if start is not None and e.version >= start), key=lambda e: e.version)

    def read(self, version: int | None = None) -> DataFrame:
        commits = self._commits(version)
        if not commits:
            raise FileNotFoundError(f"no committed version in {self.path}")
        rows = self.spark.read.parquet(*[f"{self.path}/{c.folder}/rows" for c in commits])
        changes = [c for c in commits if c.kind == CHANGE]
        if not changes:
            return rows.drop(VERSION)
        replaced = (self.spark.read.parquet(*[f"{self.path}/{c.folder}/replaced" for c in changes])
                    .groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max(VERSION).alias("_until")))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        return rows.join(replaced, same & (F.col(VERSION) < F.col("_until")), "left_anti").drop(VERSION)

    def _log(self, version: int, batch_id: str | None, folder: str, kind: str) -> None:
        values = [version, batch_id, folder, kind, dt.datetime.now().isoformat(" ")]
        entry = self.spark.range(1, numPartitions=1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, LOG_SCHEMA)])
        entry.write.mode("append").parquet(f"{self.path}/_log")

    def _write(self, kind: str, rows: DataFrame, batch_id: str | None, replaced: DataFrame | None = None) -> int:
        current = self.latest()
        kind = FULL if current is None else kind
        version = 0 if current is None else current + 1
        folder = f"v{version}-{uuid.uuid4().hex}"
        _written.setdefault(self.path, set()).add(folder)
        out = rows.withColumn(VERSION, F.lit(version).cast("bigint"))
        if self.cluster_by:
            out = out.repartitionByRange(*self.cluster_by).sortWithinPartitions(*self.cluster_by)
        out.write.parquet(f"{self.path}/{folder}/rows")
        if kind == CHANGE:
            (replaced.select(*self.keys).distinct().withColumn(VERSION, F.lit(version).cast("bigint"))
             .write.parquet(f"{self.path}/{folder}/replaced"))
        self._log(version, batch_id, folder, kind)
        return version

    def commit(self, df: DataFrame, batch_id: str) -> int:
        """Make ``df`` the whole table; returns the version number."""
        return self.latest() if self.applied(batch_id) else self._write(FULL, df, batch_id)

    def append(self, rows: DataFrame, batch_id: str) -> int:
        """Add rows beside those of the same keys."""
        return self.latest() if self.applied(batch_id) else self._write(APPEND, rows, batch_id)

    def replace(self, keys: DataFrame, rows: DataFrame, batch_id: str) -> int:
        """Replace all rows of the given ``keys`` (a table with the key columns) by ``rows``, which hold no other keys.

        Keys without new rows leave the table, and new keys join it.  Only these
        rows and keys are written.
        """
        return self.latest() if self.applied(batch_id) else self._write(CHANGE, rows, batch_id, keys)

    def compact(self, after: int = 1) -> None:
        """Write the table as one full commit if at least ``after`` changes were made since the last one."""
        if len(self._commits(None)) > after:
            self._write(FULL, self.read(), None)

    def release(self) -> None:
        """Delete the commits this process wrote that readers of the latest version no longer need; earlier versions cannot be read afterwards."""
        needed = {c.folder for c in self._commits(None)}
        for folder in _written.get(self.path, set()) - needed:
            delete_folder(self.spark, f"{self.path}/{folder}")
            _written[self.path].remove(folder)
