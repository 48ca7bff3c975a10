"""Input tables, read with fixed schemas from files or from a database.

The six operational tables (hubs, shipment_orders, parcels, parcel_orders,
manifests, scans) come from one source and the customer-service tickets from
a second, separately configured one.  Both may be a folder of Parquet files
(one ``<table>.parquet`` per table) or a JDBC database.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routekit import schemas


@dataclass(frozen=True)
class JdbcSource:
    """A database reachable through Spark's JDBC reader.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    so that large tables are read by many tasks in parallel, each fetching
    one range of a numeric key.
    """

    url: str
    properties: dict
    partitioning: dict | None = None
    fetchsize: int = 10000
    tables: dict | None = None  # our name -> database table name


@dataclass(frozen=True)
class Inputs:
    """The seven input tables of a route report."""

    hubs: DataFrame
    shipment_orders: DataFrame
    parcels: DataFrame
    parcel_orders: DataFrame
    manifests: DataFrame
    scans: DataFrame
    tickets: DataFrame

    def replace(self, **frames: DataFrame) -> "Inputs":
        return replace(self, **frames)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str, schema: T.StructType) -> DataFrame:
    """Read one table through JDBC with a fixed schema, range-partitioned when configured."""
    table = (source.tables or {}).get(name, name)
    reader = (
        spark.read.format("jdbc")
        .option("url", source.url)
        .option("dbtable", table)
        .option("fetchsize", str(source.fetchsize))
        .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields))
    )
    for key, value in source.properties.items():
        reader = reader.option(key, value)
    part = (source.partitioning or {}).get(name)
    if part:
        column, lower, upper, partitions = part
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return _conform(reader.load(), schema)


def read_table(spark: SparkSession, source, name: str) -> DataFrame:
    """Read table ``name`` from a Parquet folder (str) or a JdbcSource, with its fixed schema."""
    schema = schemas.ALL_INPUTS[name]
    if isinstance(source, JdbcSource):
        return read_jdbc_table(spark, source, name, schema)
    path = f"{str(source).rstrip('/')}/{name}.parquet"
    return _conform(spark.read.schema(schema).parquet(path), schema)


def read_inputs(spark: SparkSession, operational, tickets=None) -> Inputs:
    """Read all seven inputs; ``tickets`` defaults to the operational source."""
    ticket_source = operational if tickets is None else tickets
    frames = {name: read_table(spark, operational, name) for name in schemas.OPERATIONAL}
    frames["tickets"] = read_table(spark, ticket_source, "tickets")
    return Inputs(**frames)
