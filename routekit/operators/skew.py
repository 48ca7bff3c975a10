"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When a single key, such
as a consolidation manifest that collects a tenth of all scans, holds a large
share of one side, that task becomes the whole stage.  ``salted_join`` spreads
the rows of such hot keys over several sub-keys and replicates only the
matching rows of the other (key-unique) side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float, min_rows: int) -> DataFrame:
    """Keys of ``df`` holding more than ``share`` of its rows and more than ``min_rows`` rows.

    At most ``1 / share`` keys can qualify, so the result has a proven size
    bound and is safe to broadcast.  Counting uses map-side partial
    aggregation, so the hot keys themselves never overload a task here.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(
        (F.col("_rows") > F.lit(share) * total) & (F.col("_rows") > F.lit(min_rows))
    ).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, buckets: int,
                salt_cols: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``key``), splitting hot keys into ``buckets`` parts.

    Rows of ``big`` whose key is in ``hot`` get a salt from a hash of
    ``salt_cols``; the ``small`` row of each hot key is replicated once per
    salt value.  Other keys keep salt 0 and join as usual.
    """
    flag = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets)).cast("int")
    left = (big.join(flag, key, "left")
            .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
            .drop("_hot"))
    right = (small.join(flag, key, "left")
             .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                            .otherwise(F.array(F.lit(0)))))
             .drop("_hot"))
    return left.join(right, [key, "_salt"], how).drop("_salt")
