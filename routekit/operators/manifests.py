"""From scanned labels to manifests and their orders.

No key links a delivery or an occurrence to a route.  The link is rebuilt
through orders: a manifest carries an order when one of the order's parcels
was scanned onto it.  ``resolve`` computes that manifest-order relation once,
with the manifest header attached, and the other operators select from it.

Where the scans say when each read was received, every row derived from them
says since when it is known: the earliest time that the reads it needs were there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.codes import trimmed
from routekit.sources.tables import Inputs
from routekit.sqlref import view

HEADER_COLUMNS = ["validated", "origin_hub", "opened_at", "closed_at", "user_id",
                  "lat", "lon", "close_lat", "close_lon"]


RECEIVED = "received_at"


def once(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct ``keys`` of the rows, with the earliest time of receipt where the rows have one."""
    if RECEIVED in rows.columns:
        return rows.groupBy(*keys).agg(F.min(RECEIVED).alias(RECEIVED))
    return rows.select(*keys).distinct()


def known_since(rows: DataFrame) -> list[str]:
    """The column of the time of receipt, where the rows have one."""
    return [RECEIVED] if RECEIVED in rows.columns else []


def scanned_labels(scans: DataFrame) -> DataFrame:
    """Distinct (manifest_id, label) actually read (scanned = 1).

    De-duplicating first collapses repeated reads map-side, before any join.
    """
    return once(scans.where(F.col("scanned") == 1), "manifest_id", "label")


def label_orders(parcels: DataFrame, parcel_orders: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct (label, order) over parcels linked to eligible orders, with order attributes."""
    return (
        parcels.select("parcel_id", "label")
        .join(parcel_orders.select("parcel_id", "order_id"), "parcel_id")
        .join(eligible.select("order_id", "hub_id", "confirmed"), "order_id")
        .select("label", "order_id", "hub_id", "confirmed")
        .distinct()
    )


def manifest_headers(manifests: DataFrame) -> DataFrame:
    """Manifest headers with the activity code trimmed."""
    return manifests.select("manifest_id", trimmed("activity").alias("activity"), *HEADER_COLUMNS)


def orders_scanned_onto(inputs: Inputs, chosen: DataFrame) -> DataFrame:
    """Distinct order_id of the parcels scanned onto the ``chosen`` manifests (a manifest_id column)."""
    labels = scanned_labels(inputs.scans.join(chosen, "manifest_id", "left_semi")).select("label").distinct()
    parcels = inputs.parcels.join(labels, "label", "left_semi").select("parcel_id")
    return inputs.parcel_orders.join(parcels, "parcel_id", "left_semi").select("order_id").distinct()


def order_pairs(inputs: Inputs, eligible: DataFrame) -> DataFrame:
    """One row per (manifest, eligible order) scanned onto it, with hub_id and confirmed of the order."""
    orders = label_orders(inputs.parcels, inputs.parcel_orders, eligible)
    return once(scanned_labels(inputs.scans).join(orders, "label"), "manifest_id", "order_id", "hub_id", "confirmed")


def resolve(inputs: Inputs, eligible: DataFrame) -> DataFrame:
    """One row per distinct (manifest, eligible order) scanned onto it, with the manifest header.

    Columns: manifest_id, order_id, hub_id and confirmed of the order, then
    the header (activity trimmed, validated, origin_hub, opened_at, closed_at,
    user_id, lat, lon, close_lat, close_lon).  Labels match exactly; repeated
    scans, repeated links and shared labels add no rows.

    Nothing that needs a partitioning follows the join on manifest_id, so Spark
    splits the rows of a consolidation manifest over several tasks as it runs.
    """
    return order_pairs(inputs, eligible).join(manifest_headers(inputs.manifests), "manifest_id")


def manifest_orders(resolved: DataFrame) -> DataFrame:
    """Distinct (manifest_id, order_id) with the manifest's trimmed activity and opening time."""
    return resolved.select("manifest_id", "order_id", "activity", "opened_at")


ROUTE_ORDER_COLUMNS = ["route_id", "order_id", "route_user", "origin_hub", "opened_at", "closed_at",
                       "lat", "lon", "close_lat", "close_lon"]


def route_orders_wide(resolved: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Route orders plus the order's hub_id, for internal reuse."""
    return (
        resolved.where((F.col("activity") == cfg.route_activity) & (F.col("validated") == 1))
        .select(F.col("manifest_id").alias("route_id"), "order_id",
                F.col("user_id").alias("route_user"), "origin_hub", "opened_at", "closed_at",
                "lat", "lon", "close_lat", "close_lon", "hub_id", *known_since(resolved))
    )


def route_orders(resolved: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """One row per validated route and eligible order it carries, with the route header unchanged."""
    return route_orders_wide(resolved, cfg).select(*ROUTE_ORDER_COLUMNS)


EVENT_COLUMNS = ["manifest_id", "order_id", "event_ts", "event_user", "lat", "lon"]


def _events(resolved: DataFrame, route_order_ids: DataFrame, activity: str, confirmed_only: bool) -> DataFrame:
    rows = resolved.where(F.col("activity") == activity)
    if confirmed_only:
        rows = rows.where(F.col("confirmed"))
    return (
        rows.join(route_order_ids, "order_id", "left_semi")
        .select("manifest_id", "order_id", F.col("opened_at").alias("event_ts"),
                F.col("user_id").alias("event_user"), "lat", "lon", "hub_id", *known_since(resolved))
    )


def route_order_ids(route_orders_df: DataFrame) -> DataFrame:
    """Distinct orders that ride some route (the semi-join key set)."""
    return route_orders_df.select("order_id").distinct()


def delivery_events(resolved: DataFrame, route_order_ids_df: DataFrame, cfg: RouteConfig = DEFAULT,
                    keep_hub: bool = False) -> DataFrame:
    """Delivery manifests of confirmed orders that ride some route; time is the manifest's opening."""
    df = _events(resolved, route_order_ids_df, cfg.delivery_activity, confirmed_only=True)
    return df if keep_hub else df.select(*EVENT_COLUMNS)


def occurrence_events(resolved: DataFrame, route_order_ids_df: DataFrame, cfg: RouteConfig = DEFAULT,
                      keep_hub: bool = False) -> DataFrame:
    """Occurrence (failed attempt) manifests of orders that ride some route; no confirmation needed."""
    df = _events(resolved, route_order_ids_df, cfg.occurrence_activity, confirmed_only=False)
    return df if keep_hub else df.select(*EVENT_COLUMNS)


MANIFEST_ORDERS_SQL = view("manifest_orders", """
SELECT DISTINCT s.manifest_id, po.order_id, trim(m.activity) AS activity, m.opened_at
FROM scans s
JOIN parcels p ON p.label = s.label
JOIN parcel_orders po ON po.parcel_id = p.parcel_id
JOIN eligible_orders e ON e.order_id = po.order_id
JOIN manifests m ON m.manifest_id = s.manifest_id
WHERE s.scanned = 1
""", "eligible_orders")

ROUTE_ORDERS_SQL = view("route_orders", """
SELECT mo.manifest_id AS route_id, mo.order_id, m.user_id AS route_user, m.origin_hub,
       m.opened_at, m.closed_at, m.lat, m.lon, m.close_lat, m.close_lon
FROM manifest_orders mo JOIN manifests m ON m.manifest_id = mo.manifest_id
WHERE mo.activity = '35' AND m.validated = 1
""", "manifest_orders")

DELIVERY_EVENTS_SQL = view("delivery_events", """
SELECT mo.manifest_id, mo.order_id, m.opened_at AS event_ts, m.user_id AS event_user, m.lat, m.lon
FROM manifest_orders mo
JOIN manifests m ON m.manifest_id = mo.manifest_id
JOIN eligible_orders e ON e.order_id = mo.order_id
WHERE mo.activity = '2' AND e.confirmed
  AND mo.order_id IN (SELECT order_id FROM route_orders)
""", "manifest_orders", "route_orders")

OCCURRENCE_EVENTS_SQL = view("occurrence_events", """
SELECT mo.manifest_id, mo.order_id, m.opened_at AS event_ts, m.user_id AS event_user, m.lat, m.lon
FROM manifest_orders mo
JOIN manifests m ON m.manifest_id = mo.manifest_id
WHERE mo.activity = '25'
  AND mo.order_id IN (SELECT order_id FROM route_orders)
""", "manifest_orders", "route_orders")
