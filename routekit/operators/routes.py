"""Assigning field events to routes, and the per-route pieces of the timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.time import kind_rank
from routekit.operators.manifests import RECEIVED, known_since
from routekit.operators.tickets import FIELD_EVENT_COLUMNS
from routekit.sqlref import view

ASSIGNMENT_COLUMNS = ["route_id", "route_user", "origin_hub", "route_date", *FIELD_EVENT_COLUMNS]


def assign_to_routes(events: DataFrame, route_orders_df: DataFrame) -> DataFrame:
    """Give each field event to every route that carried its order while it happened.

    An equi join on order_id with a closed-interval condition: both ends
    match, a NULL time or bound never does, and an event inside two routes'
    intervals is assigned to both (this is not an as-of join).  Keeping
    order_id as the equality key keeps the join a hash-partitioned one.
    Extra event columns (such as hub_id) are carried along.  Where both sides
    say since when they are known, an assignment is known since the later time.
    """
    r = route_orders_df.select(
        "route_id", "route_user", "origin_hub", F.col("order_id").alias("_order"),
        F.col("opened_at").alias("_open"), F.col("closed_at").alias("_close"),
        *[F.col(c).alias("_known") for c in known_since(route_orders_df)],
    )
    joined = events.join(
        r, (events["order_id"] == r["_order"]) & events["event_ts"].between(r["_open"], r["_close"])
    )
    if "_known" in r.columns:
        joined = joined.withColumn(RECEIVED, F.greatest(RECEIVED, "_known"))
    extra = [c for c in events.columns if c not in FIELD_EVENT_COLUMNS]
    return joined.select(
        "route_id", "route_user", "origin_hub", F.to_date("_open").alias("route_date"),
        *FIELD_EVENT_COLUMNS, *extra,
    )


HEADER_COLUMNS = ["route_id", "route_user", "origin_hub", "opened_at", "closed_at",
                  "lat", "lon", "close_lat", "close_lon", "route_date", "order_count"]


def route_headers(route_orders_df: DataFrame) -> DataFrame:
    """One header per route that carries an eligible order, with its distinct order count.

    Header columns are functionally dependent on route_id, so any_value is
    exact; grouping by route_id alone lets later route-keyed joins reuse this
    partitioning.
    """
    dep = ["route_user", "origin_hub", "opened_at", "closed_at", "lat", "lon", "close_lat", "close_lon"]
    return (
        route_orders_df.groupBy("route_id")
        .agg(*[F.any_value(c).alias(c) for c in dep], F.count_distinct("order_id").alias("order_count"))
        .select(*HEADER_COLUMNS[:-2], F.to_date("opened_at").alias("route_date"), "order_count")
    )


BOUNDARY_COLUMNS = ["route_id", "manifest_id", "route_user", "event_user", "event_ts",
                    "lat", "lon", "event_type", "event_source"]


def boundary_events(headers: DataFrame) -> DataFrame:
    """A start and an end row per route, from one pass over the headers."""
    start = F.struct(F.col("opened_at").alias("event_ts"), F.col("lat").alias("lat"), F.col("lon").alias("lon"),
                     F.lit("inicio_35").alias("event_type"), F.lit("inicio").alias("event_source"))
    end = F.struct(F.col("closed_at").alias("event_ts"), F.col("close_lat").alias("lat"),
                   F.col("close_lon").alias("lon"), F.lit("fim_35").alias("event_type"),
                   F.lit("validacao").alias("event_source"))
    return (
        headers.select("route_id", "route_user", F.inline(F.array(start, end)))
        .select("route_id", F.col("route_id").alias("manifest_id"), "route_user",
                F.col("route_user").alias("event_user"), "event_ts", "lat", "lon", "event_type", "event_source")
    )


def route_stats(assignments: DataFrame) -> DataFrame:
    """Per route with assignments: row counts by kind and the first event (the return pick).

    The pick is the least (kind, event_ts, manifest_id, order_id) and comes
    from a plain aggregate, so it combines map-side instead of sorting each
    route.
    """
    pick = F.struct(
        kind_rank("event_type").alias("kind"), F.col("event_ts"), F.col("manifest_id"),
        F.col("order_id"), F.col("hub_id"),
    )
    return assignments.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count(F.when(F.col("event_type") == "2", 1)).alias("deliveries"),
        F.count(F.when(F.col("event_type") == "25", 1)).alias("occurrences"),
        F.min(pick).alias("pick"),
    )


def route_event_counts(stats: DataFrame) -> DataFrame:
    return stats.select("route_id", "event_rows", "deliveries", "occurrences")


def active_routes(headers: DataFrame, stats: DataFrame) -> DataFrame:
    """Route headers that received at least one field event, before the user check."""
    return headers.join(stats.select("route_id"), "route_id", "left_semi").select(
        "route_id", "route_user", "origin_hub", "opened_at", "closed_at")


def routes_without_events(headers: DataFrame, stats: DataFrame) -> DataFrame:
    """Route headers with no field event in their interval, and why."""
    return headers.join(stats.select("route_id"), "route_id", "left_anti").select(
        "route_id", "route_user", "opened_at", "closed_at", "order_count",
        F.when(F.col("closed_at").isNull(), "not_closed").otherwise("no_event_in_interval").alias("reason"),
    )


def order_hub_positions(assignments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Position of the regional hub of every order with a field event on a route.

    The order's hub_id travels with the events, so only the hub dimension is
    joined; Spark broadcasts it when its statistics show it small.
    """
    orders = assignments.select("order_id", "hub_id").distinct()
    return orders.join(hubs.select("hub_id", "hub_lat", "hub_lon"), "hub_id", "left").select(
        "order_id", "hub_id", "hub_lat", "hub_lon")


RETURN_COLUMNS = BOUNDARY_COLUMNS


def return_events(headers_with_pick: DataFrame, hubs: DataFrame) -> DataFrame:
    """At most one return row per route, at the hub of the order of its first field event.

    The pick happens before hub positions are checked: when the picked
    order's hub lacks a coordinate, the route gets no return row.
    """
    h = hubs.select(F.col("hub_id").alias("_hub"), "hub_lat", "hub_lon")
    picked = headers_with_pick.select("route_id", "route_user", F.col("pick.manifest_id").alias("manifest_id"),
                                      F.col("pick.hub_id").alias("_pick_hub"))
    return (
        picked.join(h, picked["_pick_hub"] == h["_hub"])
        .where(F.col("hub_lat").isNotNull() & F.col("hub_lon").isNotNull())
        .select("route_id", "manifest_id", "route_user", F.col("route_user").alias("event_user"),
                F.lit(None).cast("timestamp_ntz").alias("event_ts"),
                F.col("hub_lat").alias("lat"), F.col("hub_lon").alias("lon"),
                F.lit("retorno_cdd").alias("event_type"), F.lit("retorno_cdd").alias("event_source"))
    )


def user_checked(assignments: DataFrame) -> DataFrame:
    """Events recorded by the route's own user: exact equality, and a NULL user on either side fails."""
    return assignments.where(F.col("event_user") == F.col("route_user"))


ROUTE_EVENT_ASSIGNMENTS_SQL = view("route_event_assignments", """
SELECT r.route_id, r.route_user, r.origin_hub, CAST(r.opened_at AS DATE) AS route_date,
       f.manifest_id, f.order_id, f.event_ts, f.event_user, f.lat, f.lon,
       f.event_type, f.event_source, f.rejected
FROM field_events f
JOIN route_orders r ON r.order_id = f.order_id AND f.event_ts BETWEEN r.opened_at AND r.closed_at
""", "field_events", "route_orders")

ROUTE_HEADERS_SQL = view("route_headers", """
SELECT route_id, route_user, origin_hub, opened_at, closed_at, lat, lon, close_lat, close_lon,
       CAST(opened_at AS DATE) AS route_date, count(DISTINCT order_id) AS order_count
FROM route_orders
GROUP BY route_id, route_user, origin_hub, opened_at, closed_at, lat, lon, close_lat, close_lon
""", "route_orders")

BOUNDARY_EVENTS_SQL = view("boundary_events", """
SELECT route_id, route_id AS manifest_id, route_user, route_user AS event_user, opened_at AS event_ts,
       lat, lon, 'inicio_35' AS event_type, 'inicio' AS event_source
FROM route_headers
UNION ALL
SELECT route_id, route_id, route_user, route_user, closed_at, close_lat, close_lon, 'fim_35', 'validacao'
FROM route_headers
""", "route_headers")

ROUTE_EVENT_COUNTS_SQL = view("route_event_counts", """
SELECT route_id, count(*) AS event_rows,
       count(*) FILTER (WHERE event_type = '2') AS deliveries,
       count(*) FILTER (WHERE event_type = '25') AS occurrences
FROM route_event_assignments GROUP BY route_id
""", "route_event_assignments")

ACTIVE_ROUTES_SQL = view("active_routes", """
SELECT route_id, route_user, origin_hub, opened_at, closed_at FROM route_headers
WHERE route_id IN (SELECT route_id FROM route_event_assignments)
""", "route_headers", "route_event_assignments")

ROUTES_WITHOUT_EVENTS_SQL = view("routes_without_events", """
SELECT route_id, route_user, opened_at, closed_at, order_count,
       CASE WHEN closed_at IS NULL THEN 'not_closed' ELSE 'no_event_in_interval' END AS reason
FROM route_headers
WHERE route_id NOT IN (SELECT route_id FROM route_event_assignments)
""", "route_headers", "route_event_assignments")

ORDER_HUB_POSITIONS_SQL = view("order_hub_positions", """
SELECT a.order_id, o.hub_id, h.hub_lat, h.hub_lon
FROM (SELECT DISTINCT order_id FROM route_event_assignments) a
JOIN shipment_orders o ON o.order_id = a.order_id
LEFT JOIN hubs h ON h.hub_id = o.hub_id
""", "route_event_assignments")

RETURN_PICKS_SQL = view("return_picks", """
SELECT route_id, route_user, manifest_id, order_id FROM (
  SELECT route_id, route_user, manifest_id, order_id,
         row_number() OVER (PARTITION BY route_id
                            ORDER BY CASE WHEN event_type = '2' THEN 0 ELSE 1 END, event_ts,
                                     manifest_id, order_id) AS rn
  FROM route_event_assignments
) p WHERE rn = 1
""", "route_event_assignments")

RETURN_EVENTS_SQL = view("return_events", """
SELECT p.route_id, p.manifest_id, p.route_user, p.route_user AS event_user,
       CAST(NULL AS TIMESTAMP) AS event_ts, h.hub_lat AS lat, h.hub_lon AS lon,
       'retorno_cdd' AS event_type, 'retorno_cdd' AS event_source
FROM return_picks p
JOIN order_hub_positions h ON h.order_id = p.order_id
WHERE h.hub_lat IS NOT NULL AND h.hub_lon IS NOT NULL
""", "return_picks", "order_hub_positions")

USER_CHECKED_FIELD_EVENTS_SQL = view("user_checked_field_events", """
SELECT * FROM route_event_assignments WHERE event_user = route_user
""", "route_event_assignments")
