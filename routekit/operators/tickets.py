"""Reconciling occurrences with customer-service tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.time import ntz_lit
from routekit.sqlref import view

FIELD_EVENT_COLUMNS = ["manifest_id", "order_id", "event_ts", "event_user", "lat", "lon",
                       "event_type", "event_source", "rejected"]


def ticket_days(tickets: DataFrame, occurrences: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Tickets of occurring orders within the ticket years: order, calendar day, rejected flag.

    The year limit is a plain half-open range on created_at, so file
    statistics can skip row groups.  Repeated ticket rows are kept.
    """
    return (
        tickets.where((F.col("created_at") >= ntz_lit(cfg.ticket_from)) & (F.col("created_at") < ntz_lit(cfg.ticket_until)))
        .join(occurrences.select("order_id").distinct(), "order_id", "left_semi")
        .select("order_id", F.to_date("created_at").alias("ticket_day"), "rejected")
    )


def reconcile_occurrences(occurrences: DataFrame, days: DataFrame) -> DataFrame:
    """Occurrences matched to same-day tickets of their order.

    An occurrence without a matching ticket is kept once with rejected NULL.
    With matches it is kept once per ticket whose flag is not 1 (NULL counts
    as not 1), so flags (1, 0, 0) give two rows and (1) gives none.  This is
    a left join and a null-safe filter, not an anti join.
    """
    matched = occurrences.withColumn("_day", F.to_date("event_ts")).join(
        days.withColumnRenamed("ticket_day", "_day"), ["order_id", "_day"], "left"
    )
    return (
        matched.where(~F.col("rejected").eqNullSafe(1))
        .drop("_day")
        .withColumn("event_type", F.lit("25"))
        .withColumn("event_source", F.lit("ocorrencia"))
    )


def field_events(deliveries: DataFrame, occurrences: DataFrame, days: DataFrame) -> DataFrame:
    """Deliveries (never rejected) plus the reconciled occurrences, multiplicity kept.

    Extra columns present on both inputs (such as the order's hub_id) are carried along.
    """
    extra = [c for c in deliveries.columns if c not in FIELD_EVENT_COLUMNS and c in occurrences.columns]
    dl = deliveries.select(
        "manifest_id", "order_id", "event_ts", "event_user", "lat", "lon",
        F.lit("2").alias("event_type"), F.lit("entrega").alias("event_source"),
        F.lit(None).cast("int").alias("rejected"), *extra,
    )
    occ = reconcile_occurrences(occurrences, days).select(*FIELD_EVENT_COLUMNS, *extra)
    return dl.unionByName(occ)


TICKET_DAYS_SQL = view("ticket_days", """
SELECT t.order_id, CAST(t.created_at AS DATE) AS ticket_day, t.rejected
FROM tickets t
WHERE t.order_id IN (SELECT order_id FROM occurrence_events)
  AND t.created_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND t.created_at < TIMESTAMP '2027-01-01 00:00:00'
""", "occurrence_events")

FIELD_EVENTS_SQL = view("field_events", """
SELECT manifest_id, order_id, event_ts, event_user, lat, lon,
       '2' AS event_type, 'entrega' AS event_source, CAST(NULL AS INTEGER) AS rejected
FROM delivery_events
UNION ALL
SELECT o.manifest_id, o.order_id, o.event_ts, o.event_user, o.lat, o.lon,
       '25', 'ocorrencia', td.rejected
FROM occurrence_events o
LEFT JOIN ticket_days td ON td.order_id = o.order_id AND td.ticket_day = CAST(o.event_ts AS DATE)
WHERE td.rejected IS DISTINCT FROM 1
""", "delivery_events", "occurrence_events", "ticket_days")
