"""Per-route measures computed from the timeline.

Each returns one row per route (or per reported pair of rows), with NULL where
an input value is missing.  Measures that do not use ``seq`` also take the
timeline's rows before they are numbered, which saves the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.codes import hub_norm
from routekit.functions.geo import haversine_m, haversine_sql
from routekit.functions.time import seconds_between
from routekit.operators.ranking import next_row, rank_within, top_k
from routekit.session import store
from routekit.sqlref import view


def _at(kind: str, col: str):
    return F.max(F.when(F.col("event_type") == kind, F.col(col)))


def _kinds(timeline: DataFrame, *kinds: str) -> DataFrame:
    """The timeline rows of the given kinds, one of which every route has (start or end).

    Filtering before the aggregate lets the optimizer drop the union branches
    that cannot match, and pushes the kind filter into the scan of stored events.
    """
    return timeline.where(F.col("event_type").isin(*kinds))


def _routes(timeline: DataFrame) -> DataFrame:
    """The routes of a timeline, taken from their start rows (one per route)."""
    return _kinds(timeline, "inicio_35").select("route_id").distinct()


def gps_audit(timeline: DataFrame) -> DataFrame:
    """Distance between the position where a route was opened and where it was validated."""
    pos = _kinds(timeline, "inicio_35", "fim_35").groupBy("route_id").agg(
        _at("inicio_35", "lat").alias("start_lat"), _at("inicio_35", "lon").alias("start_lon"),
        _at("fim_35", "lat").alias("end_lat"), _at("fim_35", "lon").alias("end_lon"),
    )
    return pos.withColumn("distance_m", haversine_m(F.col("start_lat"), F.col("start_lon"),
                                                    F.col("end_lat"), F.col("end_lon")))


def route_sla(timeline: DataFrame) -> DataFrame:
    """Seconds from a route's start to its last delivery (negative when deliveries precede the start)."""
    t = _kinds(timeline, "inicio_35", "2").groupBy("route_id").agg(
        _at("inicio_35", "event_ts").alias("start_ts"), _at("2", "event_ts").alias("last_delivery_ts"))
    return t.withColumn("sla_seconds", seconds_between("start_ts", "last_delivery_ts"))


def billable_events(timeline: DataFrame) -> DataFrame:
    """Deliveries and surviving occurrences per route, each (manifest, order) counted once.

    De-duplicating before counting keeps ticket fan-out from double-billing
    and lets the count combine map-side.
    """
    events = (timeline.where(F.col("event_type").isin("2", "25"))
              .select("route_id", "event_type", "manifest_id", "order_id").distinct())
    counts = events.groupBy("route_id").agg(
        F.count(F.when(F.col("event_type") == "2", 1)).alias("deliveries"),
        F.count(F.when(F.col("event_type") == "25", 1)).alias("occurrences"))
    routes = _routes(timeline)
    return (routes.join(counts, "route_id", "left")
            .select("route_id", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
                    F.coalesce("occurrences", F.lit(0)).alias("occurrences"))
            .withColumn("billable", F.col("deliveries") + F.col("occurrences")))


def return_leg(timeline: DataFrame) -> DataFrame:
    """Distance from the validation position to the hub the route returns to."""
    pos = _kinds(timeline, "fim_35", "retorno_cdd").groupBy("route_id").agg(
        _at("fim_35", "lat").alias("end_lat"), _at("fim_35", "lon").alias("end_lon"),
        _at("retorno_cdd", "lat").alias("hub_lat"), _at("retorno_cdd", "lon").alias("hub_lon"))
    return pos.withColumn("distance_m", haversine_m(F.col("end_lat"), F.col("end_lon"),
                                                    F.col("hub_lat"), F.col("hub_lon")))


def hub_return_compliance(timeline: DataFrame, radius_m: float = 5000.0) -> DataFrame:
    """Whether each route with a return row was closed within ``radius_m`` of the hub it returns to; NULL without a position."""
    returning = _kinds(timeline, "retorno_cdd").select("route_id").distinct()
    return (return_leg(timeline).join(returning, "route_id", "left_semi")
            .select("route_id", "distance_m", (F.col("distance_m") <= radius_m).alias("within_radius")))


HUB_RETURN_COMPLIANCE_SQL = view("hub_return_compliance", """
SELECT route_id, distance_m, distance_m <= 5000 AS within_radius FROM return_leg
WHERE route_id IN (SELECT route_id FROM route_timeline WHERE event_type = 'retorno_cdd')
""", "return_leg", "route_timeline")


def billing_by_hub_month(billable: DataFrame, headers: DataFrame) -> DataFrame:
    """Billable counts per normalised origin hub and month of the route's opening."""
    h = headers.select("route_id", hub_norm("origin_hub").alias("origin_hub"),
                       F.trunc("opened_at", "month").alias("month"))
    return (billable.join(h, "route_id")
            .groupBy("origin_hub", "month")
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("deliveries").alias("deliveries"),
                 F.sum("occurrences").alias("occurrences"), F.sum("billable").alias("billable")))


def _located(timeline: DataFrame, need_ts: bool) -> DataFrame:
    cond = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if need_ts:
        cond = cond & F.col("event_ts").isNotNull()
    rows = timeline.where(cond).select("route_id", "seq", "lat", "lon", "event_ts")
    return rank_within(rows, "route_id", [F.col("seq").asc()], "_k")


def route_path_length(timeline: DataFrame) -> DataFrame:
    """Length of the path through a route's positioned rows in timeline order."""
    pts = _located(timeline, need_ts=False)
    legs = next_row(pts, "route_id", "_k", ["lat", "lon"]).select(
        "route_id", haversine_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon")).alias("_d"))
    per_route = legs.groupBy("route_id").agg(F.sum("_d").alias("_path"))
    points = pts.groupBy("route_id").agg(F.count(F.lit(1)).alias("points"))
    routes = _routes(timeline)
    return (routes.join(points, "route_id", "left").join(per_route, "route_id", "left")
            .select("route_id", F.coalesce("points", F.lit(0)).alias("points"),
                    F.coalesce("_path", F.lit(0.0)).alias("path_m")))


def gps_speed_anomalies(timeline: DataFrame, min_distance_m: float = 1000.0,
                        max_speed_kmh: float = 150.0) -> DataFrame:
    """Consecutive timed positions further apart than a vehicle could plausibly travel."""
    pts = _located(timeline, need_ts=True)
    pairs = next_row(pts, "route_id", "_k", ["lat", "lon", "event_ts", "seq"]).select(
        "route_id", F.col("seq").alias("from_seq"), F.col("next_seq").alias("to_seq"),
        haversine_m(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon")).alias("distance_m"),
        seconds_between("event_ts", "next_event_ts").alias("seconds"))
    pairs = pairs.withColumn(
        "speed_kmh", F.when(F.col("seconds") != 0, F.col("distance_m") / F.col("seconds") * 3.6))
    return pairs.where((F.col("distance_m") > min_distance_m)
                       & ((F.col("seconds") == 0) | (F.col("speed_kmh") > max_speed_kmh)))


def route_stop_gaps(timeline: DataFrame) -> DataFrame:
    """Longest idle time between consecutive timed rows of each route, and where it starts.

    The timeline orders rows without a time last, so a route's timed rows
    are exactly seq 1..m and consecutive timed rows are consecutive seq
    values: the pairs come from one join on (route_id, seq + 1), with no
    renumbering.
    """
    rows = store(timeline.select("route_id", "seq", "event_ts"), "numbered_rows")  # read four times
    timed = rows.where(F.col("event_ts").isNotNull())
    gaps = next_row(timed, "route_id", "seq", ["event_ts"]).select(
        "route_id", "seq", seconds_between("event_ts", "next_event_ts").alias("_gap"))
    best = gaps.groupBy("route_id").agg(F.max(F.struct(F.col("_gap"), (-F.col("seq")).alias("_neg"))).alias("_b"))
    counts = timed.groupBy("route_id").agg(F.count(F.lit(1)).alias("timed_rows"))
    routes = rows.select("route_id").distinct()
    return (routes.join(counts, "route_id", "left").join(best, "route_id", "left")
            .select("route_id", F.coalesce("timed_rows", F.lit(0)).alias("timed_rows"),
                    F.col("_b._gap").alias("max_gap_seconds"), (-F.col("_b._neg")).alias("gap_after_seq")))


def longest_return_legs_daily(legs: DataFrame, headers: DataFrame, k: int = 5) -> DataFrame:
    """The k routes per opening day with the longest return leg."""
    rows = (legs.where(F.col("distance_m").isNotNull())
            .join(headers.select("route_id", F.to_date("opened_at").alias("day")), "route_id")
            .select("day", "route_id", "distance_m"))
    best = top_k(rows, ["day"], [F.col("distance_m").desc(), F.col("route_id").asc()], k, tiebreak="route_id")
    return best.select("day", F.col("rank").cast("int").alias("rank"), "route_id", "distance_m")


def cross_hub_returns(active_headers: DataFrame, returns: DataFrame, hubs: DataFrame) -> DataFrame:
    """Routes whose return row points to a hub other than their own origin hub."""
    r = (active_headers.join(returns.select("route_id"), "route_id", "left_semi")
         .select("route_id", hub_norm("origin_hub").alias("origin_hub"),
                 F.col("pick.hub_id").alias("return_hub_id")))
    h = hubs.select(F.col("hub_id").alias("return_hub_id"), F.col("hub_code").alias("return_hub_code"))
    return (r.join(h, "return_hub_id")
            .where(F.col("origin_hub").isNotNull() & (F.col("origin_hub") != F.col("return_hub_code")))
            .select("route_id", "origin_hub", "return_hub_id", "return_hub_code"))


def _at_sql(kind: str, col: str) -> str:
    return f"max(CASE WHEN event_type = '{kind}' THEN {col} END)"


GPS_AUDIT_SQL = view("gps_audit", f"""
SELECT *, {haversine_sql('start_lat', 'start_lon', 'end_lat', 'end_lon')} AS distance_m FROM (
  SELECT route_id, {_at_sql('inicio_35', 'lat')} AS start_lat, {_at_sql('inicio_35', 'lon')} AS start_lon,
         {_at_sql('fim_35', 'lat')} AS end_lat, {_at_sql('fim_35', 'lon')} AS end_lon
  FROM route_timeline GROUP BY route_id) t
""", "route_timeline")

ROUTE_SLA_SQL = view("route_sla", f"""
SELECT *, date_diff('second', start_ts, last_delivery_ts) AS sla_seconds FROM (
  SELECT route_id, {_at_sql('inicio_35', 'event_ts')} AS start_ts, {_at_sql('2', 'event_ts')} AS last_delivery_ts
  FROM route_timeline GROUP BY route_id) t
""", "route_timeline")

BILLABLE_EVENTS_SQL = view("billable_events", """
SELECT route_id, deliveries, occurrences, deliveries + occurrences AS billable FROM (
  SELECT route_id,
         count(DISTINCT CASE WHEN event_type = '2' THEN manifest_id || '|' || order_id END) AS deliveries,
         count(DISTINCT CASE WHEN event_type = '25' THEN manifest_id || '|' || order_id END) AS occurrences
  FROM route_timeline GROUP BY route_id) t
""", "route_timeline")

RETURN_LEG_SQL = view("return_leg", f"""
SELECT *, {haversine_sql('end_lat', 'end_lon', 'hub_lat', 'hub_lon')} AS distance_m FROM (
  SELECT route_id, {_at_sql('fim_35', 'lat')} AS end_lat, {_at_sql('fim_35', 'lon')} AS end_lon,
         {_at_sql('retorno_cdd', 'lat')} AS hub_lat, {_at_sql('retorno_cdd', 'lon')} AS hub_lon
  FROM route_timeline GROUP BY route_id) t
""", "route_timeline")

BILLING_BY_HUB_MONTH_SQL = view("billing_by_hub_month", """
SELECT upper(trim(h.origin_hub)) AS origin_hub, CAST(date_trunc('month', h.opened_at) AS DATE) AS month,
       count(*) AS routes, sum(b.deliveries) AS deliveries, sum(b.occurrences) AS occurrences,
       sum(b.billable) AS billable
FROM billable_events b JOIN route_headers h ON h.route_id = b.route_id
GROUP BY 1, 2
""", "billable_events", "route_headers")

ROUTE_PATH_LENGTH_SQL = view("route_path_length", f"""
WITH p AS (
  SELECT route_id, seq, lat, lon,
         lead(lat) OVER (PARTITION BY route_id ORDER BY seq) AS nlat,
         lead(lon) OVER (PARTITION BY route_id ORDER BY seq) AS nlon
  FROM route_timeline WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT r.route_id, coalesce(count(p.seq), 0) AS points,
       coalesce(sum({haversine_sql('p.lat', 'p.lon', 'p.nlat', 'p.nlon')}), 0.0) AS path_m
FROM (SELECT DISTINCT route_id FROM route_timeline) r LEFT JOIN p ON p.route_id = r.route_id
GROUP BY r.route_id
""", "route_timeline")

GPS_SPEED_ANOMALIES_SQL = view("gps_speed_anomalies", f"""
WITH p AS (
  SELECT route_id, seq AS from_seq, lead(seq) OVER w AS to_seq, lat, lon, event_ts,
         lead(lat) OVER w AS nlat, lead(lon) OVER w AS nlon, lead(event_ts) OVER w AS nts
  FROM route_timeline WHERE lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY route_id ORDER BY seq)),
d AS (
  SELECT route_id, from_seq, to_seq, {haversine_sql('lat', 'lon', 'nlat', 'nlon')} AS distance_m,
         date_diff('second', event_ts, nts) AS seconds
  FROM p WHERE to_seq IS NOT NULL)
SELECT *, CASE WHEN seconds <> 0 THEN distance_m / seconds * 3.6 END AS speed_kmh FROM d
WHERE distance_m > 1000 AND (seconds = 0 OR distance_m / seconds * 3.6 > 150)
""", "route_timeline")

ROUTE_STOP_GAPS_SQL = view("route_stop_gaps", """
WITH t AS (
  SELECT route_id, seq, date_diff('second', event_ts, lead(event_ts) OVER (PARTITION BY route_id ORDER BY seq)) AS gap
  FROM route_timeline WHERE event_ts IS NOT NULL),
b AS (
  SELECT route_id, gap, seq, row_number() OVER (PARTITION BY route_id ORDER BY gap DESC, seq) AS rn
  FROM t WHERE gap IS NOT NULL)
SELECT r.route_id, (SELECT count(*) FROM t WHERE t.route_id = r.route_id) AS timed_rows,
       b.gap AS max_gap_seconds, b.seq AS gap_after_seq
FROM (SELECT DISTINCT route_id FROM route_timeline) r LEFT JOIN b ON b.route_id = r.route_id AND b.rn = 1
""", "route_timeline")

LONGEST_RETURN_LEGS_DAILY_SQL = view("longest_return_legs_daily", """
SELECT day, CAST(rank AS INTEGER) AS rank, route_id, distance_m FROM (
  SELECT CAST(h.opened_at AS DATE) AS day, l.route_id, l.distance_m,
         row_number() OVER (PARTITION BY CAST(h.opened_at AS DATE) ORDER BY l.distance_m DESC, l.route_id) AS rank
  FROM return_leg l JOIN route_headers h ON h.route_id = l.route_id
  WHERE l.distance_m IS NOT NULL) t
WHERE rank <= 5
""", "return_leg", "route_headers")

CROSS_HUB_RETURNS_SQL = view("cross_hub_returns", """
SELECT r.route_id, upper(trim(h.origin_hub)) AS origin_hub, o.hub_id AS return_hub_id, hb.hub_code AS return_hub_code
FROM return_events r
JOIN return_picks p ON p.route_id = r.route_id
JOIN route_headers h ON h.route_id = r.route_id
JOIN shipment_orders o ON o.order_id = p.order_id
JOIN hubs hb ON hb.hub_id = o.hub_id
WHERE upper(trim(h.origin_hub)) IS NOT NULL AND upper(trim(h.origin_hub)) <> hb.hub_code
""", "return_events", "return_picks", "route_headers")
