"""Operational analyses over field events, assignments and route headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routekit.functions.codes import hub_norm, norm, trimmed
from routekit.functions.time import seconds_between, week_start
from routekit.operators.ranking import top_k
from routekit.sqlref import view


def _distinct_events(df: DataFrame, keys: list[str], kind: str) -> DataFrame:
    return df.where(F.col("event_type") == kind).select(*keys, "manifest_id", "order_id").distinct()


def occurrence_rejection_summary(occurrences: DataFrame, days: DataFrame, events: DataFrame) -> DataFrame:
    """Per day: occurrences, those with a same-day ticket, with a rejection, dropped, and rows kept."""
    per_key = days.groupBy("order_id", "ticket_day").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("rejected") == 1, 1)).alias("_rej"))
    occ = occurrences.withColumn("ticket_day", F.to_date("event_ts")).join(per_key, ["order_id", "ticket_day"], "left")
    summary = occ.groupBy(F.col("ticket_day").alias("day")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("with_ticket"),
        F.count(F.when(F.col("_rej") > 0, 1)).alias("with_rejection"),
        F.count(F.when((F.col("_n") > 0) & (F.col("_rej") == F.col("_n")), 1)).alias("dropped"))
    kept = (events.where(F.col("event_type") == "25").groupBy(F.to_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("kept_rows")))
    return (summary.join(kept, "day", "left")
            .select("day", "occurrences", "with_ticket", "with_rejection", "dropped",
                    F.coalesce("kept_rows", F.lit(0)).alias("kept_rows")))


def ticket_outcomes_by_category(tickets: DataFrame) -> DataFrame:
    """Rejection rate of tickets per normalised reason category."""
    t = tickets.groupBy(norm("category").alias("category")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("rejected") == 1, 1)).alias("rejected"),
        F.count(F.when(F.col("rejected") == 0, 1)).alias("accepted"),
        F.count(F.when(F.col("rejected").isNull(), 1)).alias("unknown"))
    decided = F.col("rejected") + F.col("accepted")
    return t.withColumn("rejection_rate", F.when(decided > 0, F.col("rejected") / decided))


def late_tickets(tickets: DataFrame, route_orders: DataFrame) -> DataFrame:
    """Tickets registered after the last close of every route of their order."""
    last = (route_orders.where(F.col("closed_at").isNotNull()).groupBy("order_id")
            .agg(F.max("closed_at").alias("last_close")))
    t = tickets.join(last, "order_id").where(F.col("created_at") > F.col("last_close"))
    return (t.groupBy("order_id", "created_at", "last_close")
            .agg(F.coalesce(F.bool_or(F.col("rejected") == 1), F.lit(False)).alias("any_rejected"))
            .select("order_id", "created_at", "last_close",
                    F.timestamp_diff("DAY", F.col("last_close"), F.col("created_at")).alias("days_late"),
                    "any_rejected"))


def driver_daily_activity(checked: DataFrame) -> DataFrame:
    """Per driver and day: routes worked, distinct deliveries and occurrences, first and last event."""
    c = checked.withColumn("day", F.to_date("event_ts"))
    base = c.groupBy("event_user", "day").agg(
        F.count_distinct("route_id").alias("routes"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    ev = (c.select("event_user", "day", "event_type", "manifest_id", "order_id").distinct()
          .groupBy("event_user", "day").agg(
              F.count(F.when(F.col("event_type") == "2", 1)).alias("deliveries"),
              F.count(F.when(F.col("event_type") == "25", 1)).alias("occurrences")))
    return base.join(ev, ["event_user", "day"]).select(
        "event_user", "day", "routes", "deliveries", "occurrences", "first_ts", "last_ts")


def hub_daily_deliveries(events_wide: DataFrame) -> DataFrame:
    """Per order hub and day: distinct deliveries and distinct orders delivered."""
    d = _distinct_events(events_wide.withColumn("day", F.to_date("event_ts")), ["hub_id", "day"], "2")
    return d.groupBy("hub_id", "day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("order_id").alias("orders"))


def route_kpi_rollup(headers: DataFrame) -> DataFrame:
    """Route and order counts per origin hub and day, with hub subtotals and a grand total."""
    h = headers.select(hub_norm("origin_hub").alias("origin_hub"), "route_date", "closed_at", "order_count")
    r = h.rollup("origin_hub", "route_date").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("routes"),
        F.count("closed_at").alias("closed_routes"), F.sum("order_count").alias("orders"))
    level = F.when(F.col("_g") == 0, "hub_day").when(F.col("_g") == 1, "hub").otherwise("all")
    return r.select(level.alias("level"), "origin_hub", "route_date", "routes", "closed_routes", "orders")


def order_attempt_history(events: DataFrame) -> DataFrame:
    """Per order: distinct failed and delivery manifests, first of each, and delivery after failure."""
    h = events.groupBy("order_id").agg(
        F.count_distinct(F.when(F.col("event_type") == "25", F.col("manifest_id"))).alias("occurrences"),
        F.count_distinct(F.when(F.col("event_type") == "2", F.col("manifest_id"))).alias("deliveries"),
        F.min(F.when(F.col("event_type") == "25", F.col("event_ts"))).alias("first_occurrence_ts"),
        F.min(F.when(F.col("event_type") == "2", F.col("event_ts"))).alias("first_delivery_ts"))
    return h.withColumn("delivered_after_failure", F.col("first_delivery_ts") > F.col("first_occurrence_ts"))


def first_attempt_success(events_wide: DataFrame) -> DataFrame:
    """Share of orders whose first event is a delivery, per order hub and week of that event."""
    kind = F.when(F.col("event_type") == "2", 0).otherwise(1)
    first = events_wide.groupBy("order_id", "hub_id").agg(F.min(F.struct(F.col("event_ts"), kind.alias("k"))).alias("f"))
    g = first.groupBy("hub_id", week_start(F.col("f.event_ts")).alias("week")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("f.k") == 0, 1)).alias("first_attempt_delivered"))
    return g.withColumn("rate", F.col("first_attempt_delivered") / F.col("orders"))


def overlapping_user_routes(headers: DataFrame) -> DataFrame:
    """Pairs of closed routes of the same user whose intervals overlap.

    Routes are exploded into the calendar days they cover and joined on
    (user, day); each pair is kept only on the day its overlap starts.  Work
    per (user, day) is bounded by one driver's routes that day, never all
    pairs of a user's routes.
    """
    r = (headers.where(F.col("route_user").isNotNull() & F.col("closed_at").isNotNull())
         .select("route_id", "route_user", "opened_at", "closed_at",
                 F.explode(F.sequence(F.to_date("opened_at"), F.to_date("closed_at"))).alias("day")))
    a, b = r.alias("a"), r.alias("b")
    pairs = a.join(b, (F.col("a.route_user") == F.col("b.route_user")) & (F.col("a.day") == F.col("b.day"))
                   & (F.col("a.route_id") < F.col("b.route_id")))
    start = F.greatest("a.opened_at", "b.opened_at")
    end = F.least("a.closed_at", "b.closed_at")
    return (pairs.where((F.col("a.opened_at") <= F.col("b.closed_at")) & (F.col("b.opened_at") <= F.col("a.closed_at"))
                        & (F.col("a.day") == F.to_date(start)))
            .select(F.col("a.route_user").alias("route_user"), F.col("a.route_id").alias("route_a"),
                    F.col("b.route_id").alias("route_b"), seconds_between(start, end).alias("overlap_seconds")))


def top_drivers_weekly(checked: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most distinct deliveries per week."""
    d = _distinct_events(checked.withColumn("week", week_start("event_ts")), ["week", "event_user"], "2")
    counts = d.groupBy("week", "event_user").agg(F.count(F.lit(1)).alias("deliveries"))
    best = top_k(counts, ["week"], [F.col("deliveries").desc(), F.col("event_user").asc()], k, tiebreak="event_user")
    return best.select("week", F.col("rank").cast("int").alias("rank"), "event_user", "deliveries")


def _user_reason():
    ru, eu = F.col("route_user"), F.col("event_user")
    return (F.when(ru.isNull() | eu.isNull(), "null_user")
            .when(norm(ru) == norm(eu), "format_only").otherwise("other_user"))


def foreign_user_events(assignments: DataFrame) -> DataFrame:
    """Assigned events dropped by the exact user check, with the reason."""
    failed = assignments.where(~F.coalesce(F.col("event_user") == F.col("route_user"), F.lit(False)))
    return failed.select("route_id", "manifest_id", "order_id", "event_type", "event_ts", "route_user",
                         "event_user", _user_reason().alias("reason")).distinct()


def synthetic_only_routes(active: DataFrame, stats: DataFrame, checked: DataFrame, returns: DataFrame) -> DataFrame:
    """Active routes none of whose events passed the user check."""
    ret = returns.select("route_id", F.lit(True).alias("_r"))
    return (active.join(checked.select("route_id"), "route_id", "left_anti")
            .join(stats.select("route_id", "event_rows"), "route_id")
            .join(ret, "route_id", "left")
            .select("route_id", "route_user", "event_rows", F.coalesce("_r", F.lit(False)).alias("has_return")))


def events_on_multiple_routes(assignments: DataFrame) -> DataFrame:
    """Field events assigned to two or more routes, with those routes sorted."""
    g = assignments.groupBy("manifest_id", "order_id", "event_type").agg(
        F.min("event_ts").alias("event_ts"), F.array_sort(F.collect_set("route_id")).alias("routes"))
    return (g.withColumn("route_count", F.size("routes").cast("bigint")).where(F.col("route_count") >= 2)
            .select("manifest_id", "order_id", "event_type", "event_ts", "route_count", "routes"))


def unassigned_field_events(events: DataFrame, assignments: DataFrame, route_orders: DataFrame) -> DataFrame:
    """Field events inside no route interval, with how far they fell from the nearest closed route."""
    key = ["manifest_id", "order_id", "event_type"]
    lost = (events.select(*key, "event_ts", "event_user").distinct()
            .join(assignments.select(*key).distinct(), key, "left_anti"))
    r = route_orders.select("order_id", "route_id", "opened_at", "closed_at")
    j = lost.join(r, "order_id")
    dist = F.least(F.abs(seconds_between("event_ts", "opened_at")), F.abs(seconds_between("event_ts", "closed_at")))
    return j.groupBy(*key, "event_ts", "event_user").agg(
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct(F.when(F.col("closed_at").isNotNull(), F.col("route_id"))).alias("closed_routes"),
        F.min(F.when(F.col("closed_at").isNotNull(), dist)).alias("gap_seconds"),
    ).select(*key, "event_ts", "event_user", "routes", "closed_routes", "gap_seconds")


def user_route_match_rate(active: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per active route, how many assigned events its own user recorded."""
    ru, eu = F.col("route_user"), F.col("event_user")
    g = assignments.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count(F.when(eu == ru, 1)).alias("matched"),
        F.count(F.when((eu != ru) & (norm(eu) == norm(ru)), 1)).alias("format_only"))
    return (active.select("route_id").join(g, "route_id")
            .withColumn("rate", F.col("matched") / F.col("event_rows")))


def open_routes(manifests: DataFrame, route_orders: DataFrame, route_activity: str = "35") -> DataFrame:
    """Validated routes never closed, with their number of eligible orders."""
    m = manifests.where((trimmed("activity") == route_activity) & (F.col("validated") == 1) & F.col("closed_at").isNull())
    counts = route_orders.groupBy("route_id").agg(F.count_distinct("order_id").alias("_n"))
    return (m.select(F.col("manifest_id").alias("route_id"), F.col("user_id").alias("route_user"),
                     hub_norm("origin_hub").alias("origin_hub"), "opened_at")
            .join(counts, "route_id", "left")
            .select("route_id", "route_user", "origin_hub", "opened_at", F.coalesce("_n", F.lit(0)).alias("orders")))


def order_custody_chain(manifest_orders: DataFrame) -> DataFrame:
    """Per order, its manifests in time order (an order rides few manifests, so a window is safe)."""
    w = Window.partitionBy("order_id").orderBy(F.col("opened_at").asc_nulls_last(), F.col("manifest_id"))
    return manifest_orders.select("order_id", F.row_number().over(w).cast("bigint").alias("step"),
                                  "manifest_id", "activity", "opened_at")


def pickup_to_delivery_time(manifest_orders: DataFrame, deliveries: DataFrame, eligible: DataFrame,
                            pickup_activity: str = "1") -> DataFrame:
    """Per order: first hub pickup, first delivery and the lead time between them."""
    p = (manifest_orders.where(F.col("activity") == pickup_activity).groupBy("order_id")
         .agg(F.min("opened_at").alias("pickup_at")))
    d = deliveries.groupBy("order_id").agg(F.min("event_ts").alias("delivered_at"))
    return (p.join(d, "order_id").join(eligible.select("order_id", "hub_id"), "order_id")
            .select("order_id", "hub_id", "pickup_at", "delivered_at",
                    seconds_between("pickup_at", "delivered_at").alias("lead_seconds")))


def occurrence_categories_by_hub(occurrences_wide: DataFrame, tickets: DataFrame) -> DataFrame:
    """Same-day ticket reasons of failed attempts per order hub, with rejections."""
    t = tickets.where(F.col("created_at").isNotNull()).select(
        "order_id", F.to_date("created_at").alias("_day"), "rejected", F.lower(trimmed("category")).alias("_c"))
    t = t.withColumn("category", F.when(F.col("_c") != "", F.col("_c"))).drop("_c")
    o = occurrences_wide.select("manifest_id", "order_id", "hub_id", F.to_date("event_ts").alias("_day"))
    pairs = o.join(t, ["order_id", "_day"])
    return pairs.groupBy("hub_id", "category").agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("rejected") == 1, 1)).alias("rejected"),
        F.count_distinct("manifest_id", "order_id").alias("occurrences"))


OCCURRENCE_REJECTION_SUMMARY_SQL = view("occurrence_rejection_summary", """
WITH k AS (SELECT order_id, ticket_day, count(*) AS n, count(*) FILTER (WHERE rejected = 1) AS rej
           FROM ticket_days GROUP BY 1, 2),
o AS (SELECT CAST(o.event_ts AS DATE) AS day, k.n, k.rej FROM occurrence_events o
      LEFT JOIN k ON k.order_id = o.order_id AND k.ticket_day = CAST(o.event_ts AS DATE)),
s AS (SELECT day, count(*) AS occurrences, count(*) FILTER (WHERE n > 0) AS with_ticket,
             count(*) FILTER (WHERE rej > 0) AS with_rejection,
             count(*) FILTER (WHERE n > 0 AND rej = n) AS dropped FROM o GROUP BY day),
kr AS (SELECT CAST(event_ts AS DATE) AS day, count(*) AS kept_rows FROM field_events
       WHERE event_type = '25' GROUP BY 1)
SELECT s.*, coalesce(kr.kept_rows, 0) AS kept_rows FROM s LEFT JOIN kr ON kr.day = s.day
""", "ticket_days", "occurrence_events", "field_events")

TICKET_OUTCOMES_BY_CATEGORY_SQL = view("ticket_outcomes_by_category", """
SELECT *, CASE WHEN rejected + accepted > 0 THEN rejected / (rejected + accepted) END AS rejection_rate FROM (
  SELECT lower(trim(category)) AS category, count(*) AS tickets,
         count(*) FILTER (WHERE rejected = 1) AS rejected, count(*) FILTER (WHERE rejected = 0) AS accepted,
         count(*) FILTER (WHERE rejected IS NULL) AS unknown
  FROM tickets GROUP BY 1) t
""")

LATE_TICKETS_SQL = view("late_tickets", """
WITH l AS (SELECT order_id, max(closed_at) AS last_close FROM route_orders WHERE closed_at IS NOT NULL GROUP BY 1)
SELECT t.order_id, t.created_at, l.last_close,
       CAST(floor(epoch(t.created_at - l.last_close) / 86400) AS BIGINT) AS days_late,
       coalesce(bool_or(t.rejected = 1), false) AS any_rejected
FROM tickets t JOIN l ON l.order_id = t.order_id
WHERE t.created_at > l.last_close
GROUP BY t.order_id, t.created_at, l.last_close
""", "route_orders")

DRIVER_DAILY_ACTIVITY_SQL = view("driver_daily_activity", """
SELECT event_user, CAST(event_ts AS DATE) AS day, count(DISTINCT route_id) AS routes,
       count(DISTINCT CASE WHEN event_type = '2' THEN manifest_id || '|' || order_id END) AS deliveries,
       count(DISTINCT CASE WHEN event_type = '25' THEN manifest_id || '|' || order_id END) AS occurrences,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM user_checked_field_events GROUP BY 1, 2
""", "user_checked_field_events")

HUB_DAILY_DELIVERIES_SQL = view("hub_daily_deliveries", """
SELECT o.hub_id, CAST(f.event_ts AS DATE) AS day,
       count(DISTINCT f.manifest_id || '|' || f.order_id) AS deliveries, count(DISTINCT f.order_id) AS orders
FROM field_events f JOIN shipment_orders o ON o.order_id = f.order_id
WHERE f.event_type = '2' GROUP BY 1, 2
""", "field_events")

ROUTE_KPI_ROLLUP_SQL = view("route_kpi_rollup", """
SELECT CASE grouping(origin_hub, route_date) WHEN 0 THEN 'hub_day' WHEN 1 THEN 'hub' ELSE 'all' END AS level,
       origin_hub, route_date, count(*) AS routes, count(closed_at) AS closed_routes, sum(order_count) AS orders
FROM (SELECT upper(trim(origin_hub)) AS origin_hub, route_date, closed_at, order_count FROM route_headers) h
GROUP BY ROLLUP (origin_hub, route_date)
""", "route_headers")

ORDER_ATTEMPT_HISTORY_SQL = view("order_attempt_history", """
SELECT *, first_delivery_ts > first_occurrence_ts AS delivered_after_failure FROM (
  SELECT order_id,
         count(DISTINCT CASE WHEN event_type = '25' THEN manifest_id END) AS occurrences,
         count(DISTINCT CASE WHEN event_type = '2' THEN manifest_id END) AS deliveries,
         min(CASE WHEN event_type = '25' THEN event_ts END) AS first_occurrence_ts,
         min(CASE WHEN event_type = '2' THEN event_ts END) AS first_delivery_ts
  FROM field_events GROUP BY order_id) t
""", "field_events")

FIRST_ATTEMPT_SUCCESS_SQL = view("first_attempt_success", """
WITH f AS (
  SELECT order_id, event_ts, event_type,
         row_number() OVER (PARTITION BY order_id ORDER BY event_ts, CASE WHEN event_type = '2' THEN 0 ELSE 1 END) AS rn
  FROM field_events)
SELECT o.hub_id, CAST(date_trunc('week', f.event_ts) AS DATE) AS week, count(*) AS orders,
       count(*) FILTER (WHERE f.event_type = '2') AS first_attempt_delivered,
       count(*) FILTER (WHERE f.event_type = '2') / count(*) AS rate
FROM f JOIN shipment_orders o ON o.order_id = f.order_id WHERE f.rn = 1 GROUP BY 1, 2
""", "field_events")

OVERLAPPING_USER_ROUTES_SQL = view("overlapping_user_routes", """
SELECT a.route_user, a.route_id AS route_a, b.route_id AS route_b,
       date_diff('second', greatest(a.opened_at, b.opened_at), least(a.closed_at, b.closed_at)) AS overlap_seconds
FROM route_headers a JOIN route_headers b
  ON a.route_user = b.route_user AND a.route_id < b.route_id
 AND a.opened_at <= b.closed_at AND b.opened_at <= a.closed_at
WHERE a.closed_at IS NOT NULL AND b.closed_at IS NOT NULL
""", "route_headers")

TOP_DRIVERS_WEEKLY_SQL = view("top_drivers_weekly", """
SELECT week, CAST(rank AS INTEGER) AS rank, event_user, deliveries FROM (
  SELECT week, event_user, deliveries,
         row_number() OVER (PARTITION BY week ORDER BY deliveries DESC, event_user) AS rank
  FROM (SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week, event_user,
               count(DISTINCT manifest_id || '|' || order_id) AS deliveries
        FROM user_checked_field_events WHERE event_type = '2' GROUP BY 1, 2) c) t
WHERE rank <= 10
""", "user_checked_field_events")

FOREIGN_USER_EVENTS_SQL = view("foreign_user_events", """
SELECT DISTINCT route_id, manifest_id, order_id, event_type, event_ts, route_user, event_user,
       CASE WHEN route_user IS NULL OR event_user IS NULL THEN 'null_user'
            WHEN lower(trim(route_user)) = lower(trim(event_user)) THEN 'format_only'
            ELSE 'other_user' END AS reason
FROM route_event_assignments WHERE NOT coalesce(event_user = route_user, false)
""", "route_event_assignments")

SYNTHETIC_ONLY_ROUTES_SQL = view("synthetic_only_routes", """
SELECT a.route_id, a.route_user, c.event_rows, a.route_id IN (SELECT route_id FROM return_events) AS has_return
FROM active_routes a JOIN route_event_counts c ON c.route_id = a.route_id
WHERE a.route_id NOT IN (SELECT route_id FROM user_checked_field_events)
""", "active_routes", "route_event_counts", "user_checked_field_events", "return_events")

EVENTS_ON_MULTIPLE_ROUTES_SQL = view("events_on_multiple_routes", """
SELECT manifest_id, order_id, event_type, min(event_ts) AS event_ts, count(DISTINCT route_id) AS route_count,
       list_sort(list(DISTINCT route_id)) AS routes
FROM route_event_assignments GROUP BY 1, 2, 3 HAVING count(DISTINCT route_id) >= 2
""", "route_event_assignments")

UNASSIGNED_FIELD_EVENTS_SQL = view("unassigned_field_events", """
WITH lost AS (
  SELECT DISTINCT manifest_id, order_id, event_type, event_ts, event_user FROM field_events f
  WHERE NOT EXISTS (SELECT 1 FROM route_event_assignments a WHERE a.manifest_id = f.manifest_id
                    AND a.order_id = f.order_id AND a.event_type = f.event_type))
SELECT l.manifest_id, l.order_id, l.event_type, l.event_ts, l.event_user,
       count(DISTINCT r.route_id) AS routes,
       count(DISTINCT CASE WHEN r.closed_at IS NOT NULL THEN r.route_id END) AS closed_routes,
       min(CASE WHEN r.closed_at IS NOT NULL THEN least(abs(date_diff('second', l.event_ts, r.opened_at)),
                                                        abs(date_diff('second', l.event_ts, r.closed_at))) END) AS gap_seconds
FROM lost l JOIN route_orders r ON r.order_id = l.order_id
GROUP BY 1, 2, 3, 4, 5
""", "field_events", "route_event_assignments", "route_orders")

USER_ROUTE_MATCH_RATE_SQL = view("user_route_match_rate", """
SELECT a.route_id, count(*) AS event_rows,
       count(*) FILTER (WHERE e.event_user = e.route_user) AS matched,
       count(*) FILTER (WHERE e.event_user <> e.route_user
                        AND lower(trim(e.event_user)) = lower(trim(e.route_user))) AS format_only,
       count(*) FILTER (WHERE e.event_user = e.route_user) / count(*) AS rate
FROM active_routes a JOIN route_event_assignments e ON e.route_id = a.route_id GROUP BY a.route_id
""", "active_routes", "route_event_assignments")

OPEN_ROUTES_SQL = view("open_routes", """
SELECT m.manifest_id AS route_id, m.user_id AS route_user, upper(trim(m.origin_hub)) AS origin_hub, m.opened_at,
       (SELECT count(DISTINCT order_id) FROM route_orders r WHERE r.route_id = m.manifest_id) AS orders
FROM manifests m WHERE trim(m.activity) = '35' AND m.validated = 1 AND m.closed_at IS NULL
""", "route_orders")

ORDER_CUSTODY_CHAIN_SQL = view("order_custody_chain", """
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY opened_at NULLS LAST, manifest_id) AS step,
       manifest_id, activity, opened_at
FROM manifest_orders
""", "manifest_orders")

PICKUP_TO_DELIVERY_TIME_SQL = view("pickup_to_delivery_time", """
SELECT p.order_id, o.hub_id, p.pickup_at, d.delivered_at, date_diff('second', p.pickup_at, d.delivered_at) AS lead_seconds
FROM (SELECT order_id, min(opened_at) AS pickup_at FROM manifest_orders WHERE activity = '1' GROUP BY 1) p
JOIN (SELECT order_id, min(event_ts) AS delivered_at FROM delivery_events GROUP BY 1) d ON d.order_id = p.order_id
JOIN shipment_orders o ON o.order_id = p.order_id
""", "manifest_orders", "delivery_events")

OCCURRENCE_CATEGORIES_BY_HUB_SQL = view("occurrence_categories_by_hub", """
SELECT so.hub_id, CASE WHEN lower(trim(t.category)) <> '' THEN lower(trim(t.category)) END AS category,
       count(*) AS matches, count(*) FILTER (WHERE t.rejected = 1) AS rejected,
       count(DISTINCT o.manifest_id || '|' || o.order_id) AS occurrences
FROM occurrence_events o
JOIN tickets t ON t.order_id = o.order_id AND t.created_at IS NOT NULL AND CAST(t.created_at AS DATE) = CAST(o.event_ts AS DATE)
JOIN shipment_orders so ON so.order_id = o.order_id
GROUP BY 1, 2
""", "occurrence_events")


def delivery_confirmation_check(eligible: DataFrame, manifest_orders: DataFrame) -> DataFrame:
    """Confirmed orders against delivery manifests: matched, confirmed without a delivery, or delivered without confirmation."""
    delivered = (manifest_orders.where(F.col("activity") == "2").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("deliveries"), F.min("opened_at").alias("first_delivery_at")))
    both = eligible.join(delivered, "order_id", "left").where(F.col("confirmed") | F.col("deliveries").isNotNull())
    outcome = (F.when(~F.col("confirmed"), "not_confirmed").when(F.col("deliveries").isNull(), "no_delivery").otherwise("matched"))
    return both.select("order_id", "hub_id", "confirmed_at", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
                       "first_delivery_at", outcome.alias("outcome"))


DELIVERY_CONFIRMATION_CHECK_SQL = view("delivery_confirmation_check", """
SELECT e.order_id, any_value(e.hub_id) AS hub_id, any_value(e.confirmed_at) AS confirmed_at,
       count(m.manifest_id) AS deliveries, min(m.opened_at) AS first_delivery_at,
       CASE WHEN NOT any_value(e.confirmed) THEN 'not_confirmed' WHEN count(m.manifest_id) = 0 THEN 'no_delivery'
            ELSE 'matched' END AS outcome
FROM eligible_orders e LEFT JOIN manifest_orders m ON m.order_id = e.order_id AND m.activity = '2'
GROUP BY e.order_id HAVING any_value(e.confirmed) OR count(m.manifest_id) > 0
""", "eligible_orders", "manifest_orders")


def unaccounted_orders(route_orders: DataFrame, manifest_orders: DataFrame) -> DataFrame:
    """Orders of closed routes without a delivery or failed attempt during the route, and the next manifest they were on.

    An order meets all its manifests once, and one aggregate answers both questions.
    """
    seen = manifest_orders.select("order_id", "manifest_id", "activity", F.col("opened_at").alias("seen_at"))
    during = F.col("activity").isin("2", "25") & F.col("seen_at").between(F.col("opened_at"), F.col("closed_at"))
    later = F.when(F.col("seen_at") > F.col("closed_at"), F.struct("seen_at", "manifest_id", "activity"))
    found = (route_orders.where("closed_at IS NOT NULL").join(seen, "order_id", "left")
             .groupBy("route_id", "order_id", "route_user", "closed_at")
             .agg(F.max(F.coalesce(during, F.lit(False))).alias("accounted"), F.min(later).alias("next")))
    return found.where("NOT accounted").select(
        "route_id", "order_id", "route_user", "closed_at", F.col("next.manifest_id").alias("next_manifest_id"),
        F.col("next.activity").alias("next_activity"), F.col("next.seen_at").alias("next_opened_at"))


UNACCOUNTED_ORDERS_SQL = view("unaccounted_orders", """
SELECT r.route_id, r.order_id, r.route_user, r.closed_at, n.manifest_id AS next_manifest_id,
       n.activity AS next_activity, n.opened_at AS next_opened_at
FROM route_orders r
LEFT JOIN (SELECT r.route_id, m.*, row_number() OVER (PARTITION BY r.route_id, r.order_id ORDER BY m.opened_at, m.manifest_id) AS k
           FROM route_orders r JOIN manifest_orders m ON m.order_id = r.order_id AND m.opened_at > r.closed_at) n
  ON n.route_id = r.route_id AND n.order_id = r.order_id AND n.k = 1
WHERE r.closed_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM manifest_orders m WHERE m.order_id = r.order_id AND m.activity IN ('2', '25')
     AND m.opened_at BETWEEN r.opened_at AND r.closed_at)
""", "route_orders", "manifest_orders")
