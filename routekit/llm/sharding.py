"""Dealing records out to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, stretched by the shard's weight,
and the highest number wins the record.  A shard's draws do not depend on the
other shards.  So when one is added, the only records that move are those it
wins, and when the last one is removed, only its own records move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routekit.llm.rows import ROW, unwrapped, wrapped
from routekit.session import store


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number, from 0, of the shard that wins a key; expected shares follow the weights.

    Only the key's text and the weights decide, so a number and its decimal text
    fall in the same shard.  NULL keys count as one key.  A shard of weight 0 stays
    empty beside others.
    """
    if not weights or min(weights) < 0:
        raise ValueError("at least one shard is needed, and no weight may be negative")
    text = key.cast("string")

    def draw(weight: Column, shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(text, shard), 12) + 0.5) / float(1 << 52)
        return F.struct((-weight / F.log(chance)).alias("draw"), (-shard).alias("before"))

    return -F.array_max(F.transform(F.lit([float(w) for w in weights]), draw))["before"]


def number_in_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """All records and columns as struct ``row``, beside ``shard`` and ``slot``, the record's place in its shard.

    Slots run from 0 without gaps, in the order in which the records were read.
    They are counted within each piece of the input, and the records of earlier
    pieces are added, so no shard is gathered in one task even if one key holds
    most of the records.  The records are stored first: pass only the columns
    that are needed.  An empty table gives no rows; repeated rows get a slot each.
    """
    placed = store(wrapped(records, shard=shard_of(F.col(f"`{key}`"), weights), at=F.monotonically_increasing_id()), "shards")
    placed = placed.withColumn("piece", F.shiftright("at", 33))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("at"))
    return (placed.withColumn("within", within).join(before, ["shard", "piece"])
            .select(ROW, "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def write_shards(records: DataFrame, key: str, weights: Sequence[float], folder: str) -> None:
    """Write the records as Parquet below ``folder``, a new one, with a subfolder ``shard=N`` for each shard that has any.

    Spark cuts large shards into several files and joins small pieces.  A column
    of the records that is itself called shard is refused, as its name is taken.
    """
    if "shard" in (c.lower() for c in records.columns):
        raise ValueError("the records already have a column 'shard'; rename it first")
    dealt = unwrapped(wrapped(records, to=shard_of(F.col(f"`{key}`"), weights)), F.col("to").alias("shard"))
    dealt.hint("rebalance", "shard").write.mode("error").partitionBy("shard").parquet(folder)
