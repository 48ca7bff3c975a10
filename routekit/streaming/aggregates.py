"""Streaming aggregations kept in a stored table.

Each micro-batch is aggregated by itself.  Its groups are merged with their
earlier rows in a VersionedTable and replace these, committed under the batch id
so a replay after a restart changes nothing.  Late rows count however late they
are: the table is the only state, so no group has to stay in the executors'
memory while the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routekit.functions.codes import trimmed
from routekit.session import scratch_tables, store
from routekit.sources.store import VersionedTable
from routekit.streaming import feeds

# Changes that a sink collects before it is written anew as a whole.
COMPACT_AFTER = 24


def _sum(new, old):
    return new + F.coalesce(old, F.lit(0))


# How a group's values in a batch and its earlier ones, NULL if there are none, become one.
MERGED = {"reads": _sum, "manifests": _sum, "first_at": F.least, "last_at": F.greatest, "scanned": F.greatest}


class UpsertSink:
    """Merge the groups (by ``keys``) that ``agg`` makes of each batch into a versioned table, once per batch id."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], agg: Callable[[DataFrame], DataFrame]):
        self.spark, self.keys, self.agg = spark, keys, agg
        self.table = VersionedTable(spark, path, keys=tuple(keys))

    def merged(self, arrived: DataFrame) -> DataFrame:
        """The groups of a batch together with what the table holds of them, and whether it holds any."""
        if not self.table.exists():
            return arrived.withColumn("_known", F.lit(False))
        earlier = self.table.read().select(*[F.col(c).alias(f"_{c}") for c in arrived.columns], F.lit(True).alias("_known"))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        return arrived.join(earlier, same, "left").select(
            *[c if c in self.keys else MERGED[c](F.col(c), F.col(f"_{c}")).alias(c) for c in arrived.columns], F.coalesce("_known", F.lit(False)).alias("_known"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.applied(str(batch_id)):
            return
        with scratch_tables(self.spark):
            groups = store(self.merged(self.agg(batch)), "updated_groups")
            # Few groups have earlier rows, so readers look for few replaced ones.
            self.table.replace(groups.where("_known"), groups.drop("_known"), str(batch_id))
        self.table.compact(COMPACT_AFTER)
        self.table.release()

    def result(self) -> DataFrame:
        return self.table.read()


def scan_consolidation(scans: DataFrame) -> DataFrame:
    """One row per (manifest, label): reads, first and last read, and whether any read counted."""
    return scans.groupBy("manifest_id", "label").agg(
        F.count(F.lit(1)).alias("reads"), F.min("scanned_at").alias("first_at"),
        F.max("scanned_at").alias("last_at"), F.max("scanned").alias("scanned"))


USER_HOUR = ["window_start", "activity", "user_id"]


def hourly_user_manifests(manifests: DataFrame, activities=("2", "25")) -> DataFrame:
    """Delivery and occurrence manifests per hour of opening and user: the rows kept while manifests arrive.

    Such a row stays as small as it is however many users an hour has.
    """
    m = manifests.select(trimmed("activity").alias("activity"), "opened_at", "user_id").where(
        F.col("activity").isin(*activities))
    g = m.groupBy(F.window("opened_at", "1 hour").alias("w"), "activity", "user_id").agg(F.count(F.lit(1)).alias("manifests"))
    return g.select(F.col("w.start").alias("window_start"), "activity", "user_id", "manifests")


def hourly_field_manifests(by_user: DataFrame) -> DataFrame:
    """Manifests and distinct users per hour and activity, from ``hourly_user_manifests``."""
    return by_user.groupBy("window_start", "activity").agg(
        F.sum("manifests").alias("manifests"), F.count("user_id").alias("users"))


def run_aggregate(spark: SparkSession, folder: str, name: str, agg, sink_path: str, keys: list[str],
                  checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
    stream = feeds.read_stream(spark, folder, name, files_per_batch)
    sink = UpsertSink(spark, sink_path, keys, agg)
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(), sink
