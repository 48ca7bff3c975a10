"""Streaming readers for the tables that arrive continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routekit import schemas

STREAMED = ("manifests", "scans", "tickets")

# One envelope for rows of all streamed tables, so that a single query (one
# checkpoint, one micro-batch sequence) carries them together.
ENVELOPE = [(f.name, f.dataType) for name in STREAMED for f in schemas.ALL_INPUTS[name].fields]
_seen: dict = {}
for _n, _t in ENVELOPE:
    _seen.setdefault(_n, _t)
ENVELOPE = list(_seen.items())


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Files of table ``name`` arriving in ``folder``, read with its fixed schema."""
    reader = spark.readStream.schema(schemas.ALL_INPUTS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def envelope(df: DataFrame, name: str) -> DataFrame:
    cols = set(df.columns)
    return df.select(F.lit(name).alias("_table"),
                     *[(F.col(c) if c in cols else F.lit(None).cast(t)).alias(c) for c, t in ENVELOPE])


def unpack(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col("_table") == name).select(*[f.name for f in schemas.ALL_INPUTS[name].fields])
