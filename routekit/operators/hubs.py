"""Reports for regional hubs: orders waiting there, and deliveries made nearer to another hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.geo import EARTH_RADIUS_M, haversine_m, haversine_sql
from routekit.sqlref import view

PICKUP = "1"


def hub_backlog_daily(resolved: DataFrame, deliveries: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per regional hub and day, the orders picked up but not yet delivered, and how long they have waited.

    An order waits from the day of its first pickup until the day before its
    first delivery.  Days run to the last one on which any order was picked up
    or delivered.  ``attempted`` counts waiting orders with a failed attempt so
    far; ``median_days`` is the lower middle value for an even number.

    Orders that share all their dates are counted before they are spread over
    days, so the rows in between grow with the calendar and not with the orders.
    """
    entered = resolved.where(F.col("activity") == PICKUP).groupBy("hub_id", "order_id").agg(F.min(F.to_date("opened_at")).alias("entry"))
    left = deliveries.groupBy("order_id").agg(F.min(F.to_date("event_ts")).alias("exit"))
    tried = occurrences.groupBy("order_id").agg(F.min(F.to_date("event_ts")).alias("attempt"))
    groups = (entered.join(left, "order_id", "left").join(tried, "order_id", "left")
              .groupBy("hub_id", "entry", "exit", "attempt").agg(F.count(F.lit(1)).alias("orders")))
    last = groups.agg(F.greatest(F.max("entry"), F.max("exit")).alias("last"))
    until = F.coalesce(F.date_sub("exit", 1), "last")
    days = (groups.join(F.broadcast(last)).where(F.col("entry") <= until)
            .select("*", F.explode(F.sequence("entry", until)).alias("day")))
    by_age = days.groupBy("hub_id", "day", F.date_diff("day", "entry").cast("bigint").alias("age")).agg(
        F.sum("orders").alias("orders"), F.sum(F.when(F.col("attempt") <= F.col("day"), F.col("orders")).otherwise(0)).alias("attempted"))
    hub_day = Window.partitionBy("hub_id", "day")
    placed = by_age.select("*", F.sum("orders").over(hub_day).alias("waiting"),
                           F.sum("orders").over(hub_day.orderBy("age")).alias("up_to"))
    return placed.groupBy("hub_id", "day").agg(
        F.sum("orders").alias("waiting"), F.sum("attempted").alias("attempted"),
        F.min(F.when(2 * F.col("up_to") >= F.col("waiting"), F.col("age"))).alias("median_days"))


def nearer_hub_deliveries(deliveries: DataFrame, hubs: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Deliveries made nearer to another hub than to the order's own, per pair of hubs, and the metres between.

    Positions that are missing or exactly (0, 0), and hubs without a position,
    take no part; excluded hubs are never the nearest.  Each delivery searches
    one list of all hubs, which holds a few numbers for each building of the
    carrier.  Hubs farther north or south than the own one is away are passed
    over before any distance is worked out.
    """
    placed = hubs.where(F.col("hub_lat").isNotNull() & F.col("hub_lon").isNotNull()).select("hub_id", "hub_lat", "hub_lon")
    others = placed.where(~F.col("hub_id").isin(*cfg.excluded_hubs)).agg(
        F.collect_list(F.struct("hub_id", "hub_lat", "hub_lon")).alias("others"))
    events = deliveries.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    own = events.join(placed, "hub_id").withColumn("own_m", haversine_m(F.col("lat"), F.col("lon"), F.col("hub_lat"), F.col("hub_lon")))
    # A little wider than the own distance, so that rounding loses no hub.
    reach = F.degrees(F.col("own_m") / EARTH_RADIUS_M) + 1e-6
    near = F.filter("others", lambda h: F.abs(h["hub_lat"] - F.col("lat")) <= reach)
    nearest = F.array_min(F.transform(near, lambda h: F.struct(
        haversine_m(F.col("lat"), F.col("lon"), h["hub_lat"], h["hub_lon"]).alias("m"), h["hub_id"].alias("hub_id"))))
    found = own.join(F.broadcast(others)).select("hub_id", "own_m", nearest.alias("nearest")).where(F.col("nearest.m") < F.col("own_m"))
    return found.groupBy("hub_id", F.col("nearest.hub_id").alias("nearest_hub_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(F.col("own_m") - F.col("nearest.m")).alias("saved_m"))


HUB_BACKLOG_DAILY_SQL = view("hub_backlog_daily", """
SELECT hub_id, CAST(day AS DATE) AS day, count(*) AS waiting,
       count(CASE WHEN EXISTS (SELECT 1 FROM occurrence_events e WHERE e.order_id = w.order_id AND CAST(e.event_ts AS DATE) <= day) THEN 1 END) AS attempted,
       quantile_disc(date_diff('day', entry, CAST(day AS DATE)), 0.5) AS median_days
FROM (
  SELECT *, unnest(generate_series(entry, coalesce(exit - 1, last), INTERVAL 1 DAY)) AS day
  FROM (SELECT *, greatest(max(entry) OVER (), max(exit) OVER ()) AS last
        FROM (SELECT o.hub_id, m.order_id, min(CAST(m.opened_at AS DATE)) AS entry,
                     (SELECT min(CAST(d.event_ts AS DATE)) FROM delivery_events d WHERE d.order_id = m.order_id) AS exit
              FROM manifest_orders m JOIN eligible_orders o ON o.order_id = m.order_id
              WHERE m.activity = '1' GROUP BY ALL) e) l) w
GROUP BY 1, 2
""", "manifest_orders", "eligible_orders", "delivery_events", "occurrence_events")

NEARER_HUB_DELIVERIES_SQL = view("nearer_hub_deliveries", f"""
SELECT hub_id, nearest_hub_id, count(*) AS deliveries, sum(own_m - m) AS saved_m
FROM (
  SELECT d.manifest_id, d.order_id, o.hub_id, n.hub_id AS nearest_hub_id,
         {haversine_sql("d.lat", "d.lon", "own.hub_lat", "own.hub_lon")} AS own_m,
         {haversine_sql("d.lat", "d.lon", "n.hub_lat", "n.hub_lon")} AS m,
         row_number() OVER (PARTITION BY d.manifest_id, d.order_id ORDER BY m, n.hub_id) AS place
  FROM delivery_events d JOIN eligible_orders o ON o.order_id = d.order_id
  JOIN hubs own ON own.hub_id = o.hub_id AND own.hub_lat IS NOT NULL AND own.hub_lon IS NOT NULL
  JOIN hubs n ON n.hub_id <> 44 AND n.hub_lat IS NOT NULL AND n.hub_lon IS NOT NULL
  WHERE d.lat IS NOT NULL AND d.lon IS NOT NULL AND NOT (d.lat = 0 AND d.lon = 0)) t
WHERE place = 1 AND m < own_m GROUP BY 1, 2
""", "delivery_events", "eligible_orders")
