"""Ranking within groups that may be very large.

A window partitioned by a key sends each group to one task.  That is fine
while groups are bounded (one order, one driver-week), but a route or a day
can hold a large share of all rows.  ``rank_within`` numbers rows 1..n
within each key without ever gathering a group in one task, and
``top_k`` keeps the k best rows per group through a salted two-stage
selection.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routekit.session import store


def rank_within(df: DataFrame, key: str, order: list[Column], out: str = "seq") -> DataFrame:
    """Number rows 1..n within each ``key`` in ``order``; rows tying on every order column get consecutive numbers.

    The rows are range-partitioned on (key, order), so a large group spans
    several partitions, and sorted within each partition.  Each row's
    position inside its partition plus the number of rows of the same key in
    earlier partitions gives its number.  The sorted rows are stored first,
    which fixes the partition boundaries and positions for both uses and
    survives executor loss.
    """
    sort = [F.col(key).asc(), *order]
    # Range sampling and the write both read the input; keep it so it is computed once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    placed = store(
        kept.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "ranked",
    )
    kept.unpersist()
    spans = placed.groupBy("_pid", key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per (partition, key): a key spans at most as many rows here as there are partitions.
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        placed.join(spans, ["_pid", key])
        .withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_first", "_before")
    )


def next_row(df: DataFrame, key: str, rank: str, cols: list[str]) -> DataFrame:
    """Pair each row with the following one of its key: a self-join on (key, rank + 1).

    Hash-partitioning on both key and rank keeps large groups spread out.
    Columns of the next row get the prefix ``next_``.
    """
    nxt = df.select(F.col(key).alias("_k"), (F.col(rank) - 1).alias("_r"),
                    *[F.col(c).alias(f"next_{c}") for c in [rank, *cols]])
    return df.join(nxt, (df[key] == nxt["_k"]) & (df[rank] == nxt["_r"])).drop("_k", "_r")


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
          buckets: int = 16, tiebreak: str | None = None) -> DataFrame:
    """The k first rows per group in ``order``, numbered 1..k.

    Stage one keeps the k best of each (group, salt) slice, where the salt
    hashes ``tiebreak`` (or all columns); stage two ranks the at most
    k * buckets survivors per group.  No group is ever gathered whole.
    """
    salt_src = [F.col(tiebreak)] if tiebreak else [F.col(c) for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
