"""Assembling and ordering the route timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.time import kind_rank
from routekit.operators.ranking import rank_within
from routekit.schemas import TIMELINE_COLUMNS
from routekit.sqlref import view


def _synthetic(df: DataFrame) -> DataFrame:
    """Start, end and return rows carry no route_date, origin_hub, validated, order or flag."""
    return df.select(
        F.lit(None).cast("date").alias("route_date"), F.lit(None).cast("string").alias("origin_hub"),
        "route_id", "route_user", F.lit(None).cast("int").alias("validated"), "manifest_id",
        F.lit(None).cast("bigint").alias("order_id"), "event_ts", "event_user", "lat", "lon",
        "event_type", "event_source", F.lit(None).cast("int").alias("rejected"),
    )


def timeline_rows(checked_events: DataFrame, boundaries: DataFrame, returns: DataFrame) -> DataFrame:
    """Union of user-checked field events and the synthetic rows of active routes (no seq yet)."""
    fields = checked_events.select(
        "route_date", "origin_hub", "route_id", "route_user", F.lit(1).alias("validated"), "manifest_id",
        "order_id", "event_ts", "event_user", "lat", "lon", "event_type", "event_source", "rejected",
    )
    return fields.unionByName(_synthetic(boundaries)).unionByName(_synthetic(returns))


def timeline_order() -> list:
    """Row order within a route: time (NULL last), kind, manifest, order, flag (NULL last).

    Kinds rank delivery, occurrence, start, end, return, so an event at the
    exact start time precedes the start row and the return row comes last.
    """
    return [
        F.col("event_ts").asc_nulls_last(), kind_rank("event_type").asc(),
        F.col("manifest_id").asc_nulls_last(), F.col("order_id").asc_nulls_last(),
        F.col("rejected").asc_nulls_last(),
    ]


def sequence_timeline(rows: DataFrame) -> DataFrame:
    """Number each route's rows from 1 in timeline order and fix the column order."""
    return rank_within(rows, "route_id", timeline_order()).select(*TIMELINE_COLUMNS)


ROUTE_TIMELINE_SQL = view("route_timeline", """
SELECT *, row_number() OVER (
         PARTITION BY route_id
         ORDER BY event_ts NULLS LAST,
                  CASE event_type WHEN '2' THEN 0 WHEN '25' THEN 1 WHEN 'inicio_35' THEN 2
                                  WHEN 'fim_35' THEN 3 ELSE 4 END,
                  manifest_id NULLS LAST, order_id NULLS LAST, rejected NULLS LAST) AS seq
FROM (
  SELECT route_date, origin_hub, route_id, route_user, 1 AS validated, manifest_id, order_id,
         event_ts, event_user, lat, lon, event_type, event_source, rejected
  FROM user_checked_field_events
  UNION ALL
  SELECT CAST(NULL AS DATE), CAST(NULL AS VARCHAR), route_id, route_user, CAST(NULL AS INTEGER),
         manifest_id, CAST(NULL AS BIGINT), event_ts, event_user, lat, lon, event_type, event_source,
         CAST(NULL AS INTEGER)
  FROM boundary_events WHERE route_id IN (SELECT route_id FROM active_routes)
  UNION ALL
  SELECT CAST(NULL AS DATE), CAST(NULL AS VARCHAR), route_id, route_user, CAST(NULL AS INTEGER),
         manifest_id, CAST(NULL AS BIGINT), event_ts, event_user, lat, lon, event_type, event_source,
         CAST(NULL AS INTEGER)
  FROM return_events
) rows
""", "user_checked_field_events", "boundary_events", "active_routes", "return_events")

ROUTE_TIMELINE_PERIOD_SQL = view("route_timeline_period", """
SELECT * FROM route_timeline
WHERE route_id IN (SELECT route_id FROM route_headers
                   WHERE route_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-10')
""", "route_timeline", "route_headers")

TIMELINE_EXPORT_SQL = view("timeline_export", """
SELECT * FROM route_timeline
""", "route_timeline")
