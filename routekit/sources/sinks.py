"""Writers for reports and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet", cluster_by: tuple[str, ...] = (),
                partitions: int | None = None) -> None:
    """Write ``df`` to ``path``, replacing earlier output.

    With ``cluster_by`` the rows are range-partitioned and sorted on those
    columns, so each file holds a contiguous, sorted key range and readers
    can skip files by their min/max statistics.
    """
    out = df
    if cluster_by:
        out = (out.repartitionByRange(partitions, *cluster_by) if partitions
               else out.repartitionByRange(*cluster_by)).sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").format(fmt).save(path)


def write_timeline(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a timeline clustered by (route_id, seq).

    The output is never partitioned by route_date: start, end and return rows
    carry no route_date, so such a layout would split every route.
    """
    if fmt == "csv":
        write_csv(df, path, cluster_by=("route_id", "seq"))
    else:
        write_table(df, path, fmt, cluster_by=("route_id", "seq"))


CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    # Keep surrounding blanks: they are part of the values.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, cluster_by: tuple[str, ...] = ()) -> None:
    """CSV with a header and no row index; NULL is an empty unquoted field.

    Empty strings are written quoted so they read back as empty strings, not NULL.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


# Marks a quoted empty field while reading, so it is told apart from NULL (an unquoted empty field).
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by write_csv back with its schema: NULL stays NULL, '' stays ''."""
    raw = (spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).option("multiLine", "true").option("mode", "FAILFAST")
           .schema(schema).csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)
