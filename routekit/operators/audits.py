"""Data-quality audits of the raw extracts: labels, links, repeats and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.codes import trimmed
from routekit.functions.time import seconds_between
from routekit.operators.skew import hot_keys, salted_join
from routekit.sqlref import view


def orphan_scans(scans: DataFrame, parcels: DataFrame) -> DataFrame:
    """Scanned labels equal to no parcel label, with their spread; case_only when only case differs.

    Scans are aggregated per label first (map-side), so the joins see one row per label.
    """
    per_label = scans.groupBy("label").agg(
        F.count_distinct("manifest_id").alias("manifests"), F.count(F.lit(1)).alias("rows"),
        F.min("scanned_at").alias("first_at"))
    known = parcels.select("label").distinct()
    orphans = per_label.join(known, "label", "left_anti")
    upper = known.select(F.col("label").alias("_u"), F.lit(True).alias("case_only"))
    return (orphans.join(upper, F.upper(orphans["label"]) == upper["_u"], "left")
            .select("label", "manifests", "rows", "first_at",
                    F.coalesce("case_only", F.lit(False)).alias("case_only")))


def unscanned_route_parcels(manifests: DataFrame, scans: DataFrame, parcels: DataFrame,
                            cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Parcels listed on a route manifest whose every scan row there lacks scanned = 1."""
    per = scans.groupBy("manifest_id", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("scanned") == 1).alias("_read"))
    listed = per.where(~F.coalesce(F.col("_read"), F.lit(False))).drop("_read")
    routes = manifests.where(trimmed("activity") == cfg.route_activity).select("manifest_id")
    hot = hot_keys(scans.select("manifest_id"), "manifest_id", cfg.hot_key_share, cfg.hot_key_min_rows)
    on_routes = salted_join(listed, routes, "manifest_id", hot, cfg.salt_buckets, salt_cols=["label"])
    return (on_routes.join(parcels.select("parcel_id", "label"), "label")
            .select(F.col("manifest_id").alias("route_id"), "parcel_id", "label", "rows"))


def shared_labels(parcels: DataFrame, parcel_orders: DataFrame) -> DataFrame:
    """Labels printed on two or more parcels, with the orders behind them."""
    multi = (parcels.groupBy("label").agg(F.count(F.lit(1)).alias("parcels"),
                                          F.array_sort(F.collect_list("parcel_id")).alias("parcel_ids"))
             .where(F.col("parcels") >= 2))
    links = (parcels.join(multi.select("label"), "label", "left_semi")
             .join(parcel_orders, "parcel_id").groupBy("label").agg(F.count_distinct("order_id").alias("_o")))
    return (multi.join(links, "label", "left")
            .select("label", "parcels", "parcel_ids", F.coalesce("_o", F.lit(0)).alias("orders")))


def multi_order_parcels(parcels: DataFrame, parcel_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Parcels linked to two or more distinct orders."""
    links = parcel_orders.select("parcel_id", "order_id").distinct()
    known = orders.select("order_id", F.lit(1).alias("_k"))
    g = (links.join(known, "order_id", "left").groupBy("parcel_id")
         .agg(F.array_sort(F.collect_list("order_id")).alias("order_ids"),
              F.count("_k").alias("known_orders"))
         .where(F.size("order_ids") >= 2))
    return (g.join(parcels.select("parcel_id", "label"), "parcel_id", "left")
            .select("parcel_id", "label", "order_ids", "known_orders"))


def duplicate_scans(scans: DataFrame) -> DataFrame:
    """Manifest labels read more than once, with the time span and exact repeats."""
    g = scans.groupBy("manifest_id", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.min("scanned_at").alias("first_at"), F.max("scanned_at").alias("last_at"),
        F.count_distinct(F.struct("scanned_at", "scanned")).alias("_d"))
    return (g.where(F.col("rows") >= 2)
            .select("manifest_id", "label", "rows", "first_at", "last_at",
                    seconds_between("first_at", "last_at").alias("span_seconds"),
                    (F.col("rows") - F.col("_d")).alias("exact_repeats")))


def duplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Ticket rows that occur two or more times exactly (NULL equal to NULL)."""
    return (tickets.groupBy("order_id", "created_at", "rejected", "category")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def zero_position_events(manifests: DataFrame) -> DataFrame:
    """Route, delivery and occurrence manifests opened without a position or at (0, 0)."""
    act = trimmed("activity")
    problem = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "missing")
               .when((F.col("lat") == 0) & (F.col("lon") == 0), "zero"))
    return (manifests.where(act.isin("2", "25", "35"))
            .select("manifest_id", act.alias("activity"), "user_id", "opened_at", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def manifest_activity_daily(manifests: DataFrame, scans: DataFrame) -> DataFrame:
    """Per day and activity: manifests, issuing users and scan volumes.

    Scans are counted per manifest first, so the join with manifests sees
    one row per manifest however many scans one holds.
    """
    per_manifest = scans.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("_s"), F.count(F.when(F.col("scanned") == 1, 1)).alias("_r"))
    m = manifests.select("manifest_id", F.to_date("opened_at").alias("day"), trimmed("activity").alias("activity"),
                         "user_id").join(per_manifest, "manifest_id", "left")
    return m.groupBy("day", "activity").agg(
        F.count(F.lit(1)).alias("manifests"), F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("_s"), F.lit(0)).alias("scans"), F.coalesce(F.sum("_r"), F.lit(0)).alias("scanned"))


def hub_pickup_volumes(manifests: DataFrame, scans: DataFrame, manifest_orders: DataFrame,
                       cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Daily pickup manifests per origin hub, with the distinct orders and labels they collected."""
    from routekit.functions.codes import hub_norm

    p = (manifests.where(trimmed("activity") == cfg.pickup_activity)
         .select("manifest_id", hub_norm("origin_hub").alias("origin_hub"), F.to_date("opened_at").alias("day")))
    keys = ["origin_hub", "day"]
    pickups = p.select(*keys, F.lit("p").alias("_kind"))
    orders = (manifest_orders.where(F.col("activity") == cfg.pickup_activity).select("manifest_id", "order_id")
              .join(p, "manifest_id").select(*keys, "order_id").distinct().select(*keys, F.lit("o").alias("_kind")))
    read = scans.where(F.col("scanned") == 1).select("manifest_id", "label").distinct()
    hot = hot_keys(scans.select("manifest_id"), "manifest_id", cfg.hot_key_share, cfg.hot_key_min_rows)
    labels = (salted_join(read, p, "manifest_id", hot, cfg.salt_buckets, salt_cols=["label"])
              .select(*keys, "label").distinct().select(*keys, F.lit("l").alias("_kind")))
    # One grouped count over the tagged union: a NULL hub is a group like any other.
    return (pickups.unionByName(orders).unionByName(labels).groupBy(*keys).agg(
        F.count(F.when(F.col("_kind") == "p", 1)).alias("pickups"),
        F.count(F.when(F.col("_kind") == "o", 1)).alias("orders"),
        F.count(F.when(F.col("_kind") == "l", 1)).alias("labels")))


ORPHAN_SCANS_SQL = view("orphan_scans", """
SELECT s.label, count(DISTINCT s.manifest_id) AS manifests, count(*) AS rows, min(s.scanned_at) AS first_at,
       upper(s.label) IN (SELECT label FROM parcels) AS case_only
FROM scans s WHERE s.label NOT IN (SELECT label FROM parcels) GROUP BY s.label
""")

UNSCANNED_ROUTE_PARCELS_SQL = view("unscanned_route_parcels", """
SELECT s.manifest_id AS route_id, p.parcel_id, s.label, count(*) AS rows
FROM scans s JOIN manifests m ON m.manifest_id = s.manifest_id AND trim(m.activity) = '35'
JOIN parcels p ON p.label = s.label
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE s.scanned = 1) = 0
""")

SHARED_LABELS_SQL = view("shared_labels", """
SELECT p.label, count(DISTINCT p.parcel_id) AS parcels, list_sort(list(DISTINCT p.parcel_id)) AS parcel_ids,
       count(DISTINCT po.order_id) AS orders
FROM parcels p LEFT JOIN parcel_orders po ON po.parcel_id = p.parcel_id
GROUP BY p.label HAVING count(DISTINCT p.parcel_id) >= 2
""")

MULTI_ORDER_PARCELS_SQL = view("multi_order_parcels", """
SELECT l.parcel_id, p.label, list_sort(list(l.order_id)) AS order_ids,
       count(*) FILTER (WHERE l.order_id IN (SELECT order_id FROM shipment_orders)) AS known_orders
FROM (SELECT DISTINCT parcel_id, order_id FROM parcel_orders) l LEFT JOIN parcels p ON p.parcel_id = l.parcel_id
GROUP BY l.parcel_id, p.label HAVING count(*) >= 2
""")

DUPLICATE_SCANS_SQL = view("duplicate_scans", """
SELECT manifest_id, label, count(*) AS rows, min(scanned_at) AS first_at, max(scanned_at) AS last_at,
       date_diff('second', min(scanned_at), max(scanned_at)) AS span_seconds,
       count(*) - count(DISTINCT (scanned_at, scanned)) AS exact_repeats
FROM scans GROUP BY 1, 2 HAVING count(*) >= 2
""")

DUPLICATE_TICKETS_SQL = view("duplicate_tickets", """
SELECT order_id, created_at, rejected, category, count(*) AS copies FROM tickets
GROUP BY ALL HAVING count(*) >= 2
""")

ZERO_POSITION_EVENTS_SQL = view("zero_position_events", """
SELECT manifest_id, trim(activity) AS activity, user_id, opened_at,
       CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' ELSE 'zero' END AS problem
FROM manifests
WHERE trim(activity) IN ('2', '25', '35') AND (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0))
""")

MANIFEST_ACTIVITY_DAILY_SQL = view("manifest_activity_daily", """
SELECT CAST(m.opened_at AS DATE) AS day, trim(m.activity) AS activity, count(*) AS manifests,
       count(DISTINCT m.user_id) AS users, coalesce(sum(s.n), 0) AS scans, coalesce(sum(s.r), 0) AS scanned
FROM manifests m LEFT JOIN (SELECT manifest_id, count(*) AS n, count(*) FILTER (WHERE scanned = 1) AS r
                            FROM scans GROUP BY 1) s ON s.manifest_id = m.manifest_id
GROUP BY 1, 2
""")

HUB_PICKUP_VOLUMES_SQL = view("hub_pickup_volumes", """
WITH p AS (SELECT manifest_id, upper(trim(origin_hub)) AS origin_hub, CAST(opened_at AS DATE) AS day
           FROM manifests WHERE trim(activity) = '1')
SELECT p.origin_hub, p.day, count(*) AS pickups,
       coalesce((SELECT count(DISTINCT mo.order_id) FROM manifest_orders mo JOIN p p2 ON p2.manifest_id = mo.manifest_id
                 WHERE p2.origin_hub IS NOT DISTINCT FROM p.origin_hub AND p2.day = p.day), 0) AS orders,
       coalesce((SELECT count(DISTINCT s.label) FROM scans s JOIN p p3 ON p3.manifest_id = s.manifest_id
                 WHERE s.scanned = 1 AND p3.origin_hub IS NOT DISTINCT FROM p.origin_hub AND p3.day = p.day), 0) AS labels
FROM p GROUP BY p.origin_hub, p.day
""", "manifest_orders")
