"""Label reads that reached the operational database late, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.operators.manifests import RECEIVED
from routekit.sqlref import view

# Regular scans have no time of receipt: they count as there before any route closed.
IN_TIME = "0001-01-01 00:00:00"


def all_reads(scans: DataFrame, late: DataFrame) -> DataFrame:
    """Regular scans and late reads as one table, with the time at which each was received.

    A route report over it gives the rows of the plain report over all reads,
    and each resolved row says since when it is known.
    """
    return (scans.withColumn(RECEIVED, F.lit(IN_TIME).cast("timestamp_ntz"))
            .unionByName(late.select(*scans.columns, RECEIVED)))


def late_scan_impact(plan) -> DataFrame:
    """Per closed route, its orders and events, and those known only since after its close.

    ``plan`` is a RoutePlan over ``all_reads``.  An order of a route is known
    since the first read of it on the route, an event since both the route's and
    the event's manifest have a read of the order.  So reads sent again, and late
    reads of something already known, count for nothing.
    """
    late = F.count(F.when(F.col(RECEIVED) > F.col("closed_at"), 1))
    orders = (plan.route_orders_wide.where(F.col("closed_at").isNotNull()).groupBy("route_id", "closed_at")
              .agg(F.count(F.lit(1)).alias("orders"), late.alias("late_orders")))
    events = (plan.user_checked_wide.select("route_id", "manifest_id", "order_id", RECEIVED).distinct()
              .join(orders.select("route_id", "closed_at"), "route_id")
              .groupBy("route_id").agg(F.count(F.lit(1)).alias("events"), late.alias("late_events")))
    return (orders.join(events, "route_id", "left")
            .select("route_id", "closed_at", "orders", "late_orders", F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("late_events", F.lit(0)).alias("late_events")))


# Named like the table it stands for: reports whose statements build on this view read the late reads too.
ALL_READS_SQL = view("scans", f"""
SELECT *, TIMESTAMP '{IN_TIME}' AS received_at FROM scans
UNION ALL SELECT manifest_id, label, scanned, scanned_at, received_at FROM late_scans
""")

KNOWN_SINCE_SQL = view("known_since", """
SELECT s.manifest_id, po.order_id, min(s.received_at) AS received_at
FROM scans s JOIN parcels p ON p.label = s.label JOIN parcel_orders po ON po.parcel_id = p.parcel_id
WHERE s.scanned = 1 GROUP BY s.manifest_id, po.order_id
""", "scans")

LATE_SCAN_IMPACT_SQL = view("late_scan_impact", """
SELECT o.*, coalesce(e.events, 0) AS events, coalesce(e.late_events, 0) AS late_events
FROM (
  SELECT r.route_id, r.closed_at, count(*) AS orders, count(*) FILTER (WHERE k.received_at > r.closed_at) AS late_orders
  FROM route_orders r JOIN known_since k ON k.manifest_id = r.route_id AND k.order_id = r.order_id
  WHERE r.closed_at IS NOT NULL GROUP BY r.route_id, r.closed_at) o
LEFT JOIN (
  SELECT u.route_id, count(*) AS events, count(*) FILTER (WHERE greatest(a.received_at, b.received_at) > h.closed_at) AS late_events
  FROM (SELECT DISTINCT route_id, manifest_id, order_id FROM user_checked_field_events) u
  JOIN known_since a ON a.manifest_id = u.route_id AND a.order_id = u.order_id
  JOIN known_since b ON b.manifest_id = u.manifest_id AND b.order_id = u.order_id
  JOIN route_headers h ON h.route_id = u.route_id
  GROUP BY u.route_id) e ON e.route_id = o.route_id
""", "scans", "known_since", "route_orders", "user_checked_field_events", "route_headers")
