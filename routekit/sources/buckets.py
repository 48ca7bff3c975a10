"""Tables stored in buckets of their join key, for reports that run many times on one extract.

A bucketed table is already dealt out by its key, so Spark joins and groups it by
that key, or by it and other columns, without moving its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routekit import schemas
from routekit.sources.tables import Inputs

SCANS_KEY = "label"


def store_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path``, a new folder, one sorted file a bucket, and enter it in the session's catalog as ``name``."""
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, name: str, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """Enter a table that another session stored in this session's catalog; ``key`` and ``buckets`` as it was written."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def bucket_scans(inputs: Inputs, name: str, path: str, buckets: int) -> Inputs:
    """The same inputs with the scans, by far the largest table, stored in buckets by label.

    Choose ``buckets`` so that one holds about as much as a task can sort in
    memory.  Every report over the returned inputs then joins scans to parcels in place.
    """
    return inputs.replace(scans=store_bucketed(inputs.scans, name, path, SCANS_KEY, buckets))


def with_bucketed_scans(inputs: Inputs, name: str, path: str, buckets: int) -> Inputs:
    """The inputs with the scans that ``bucket_scans`` stored in an earlier session."""
    spark = inputs.scans.sparkSession
    return inputs.replace(scans=open_bucketed(spark, name, path, schemas.SCANS, SCANS_KEY, buckets))
