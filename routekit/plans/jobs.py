"""Runnable jobs: each takes a session and the location of the input tables.

``source`` is a folder of Parquet tables or a JdbcSource; ``tickets`` names
the separate customer-service source when it differs.  Each job returns a
DataFrame; the writer jobs also store their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routekit.config import DEFAULT, REPORTING_PERIOD, RouteConfig
from routekit.plans.route_plan import RoutePlan
from routekit.sources.tables import read_inputs, read_table
from routekit.operators import analytics as AN
from routekit.operators import audits as AU
from routekit.operators import hubs as HU
from routekit.operators import ingest as IN
from routekit.operators import late_reads as LR
from routekit.operators import metrics as ME
from routekit.operators import stop_plan as SP


def plan(spark: SparkSession, source, tickets=None, cfg: RouteConfig = DEFAULT) -> RoutePlan:
    return RoutePlan(read_inputs(spark, source, tickets), cfg)


def eligible_orders(spark, source): return plan(spark, source).eligible_orders
def manifest_orders(spark, source): return plan(spark, source).manifest_orders
def route_orders(spark, source): return plan(spark, source).route_orders
def delivery_events(spark, source): return plan(spark, source).delivery_events
def occurrence_events(spark, source): return plan(spark, source).occurrence_events
def ticket_days(spark, source, tickets=None): return plan(spark, source, tickets).ticket_days
def field_events(spark, source, tickets=None): return plan(spark, source, tickets).field_events
def route_event_assignments(spark, source, tickets=None): return plan(spark, source, tickets).route_event_assignments
def route_headers(spark, source): return plan(spark, source).route_headers
def boundary_events(spark, source): return plan(spark, source).boundary_events
def route_event_counts(spark, source, tickets=None): return plan(spark, source, tickets).route_event_counts
def active_routes(spark, source, tickets=None): return plan(spark, source, tickets).active_routes
def routes_without_events(spark, source, tickets=None): return plan(spark, source, tickets).routes_without_events
def order_hub_positions(spark, source, tickets=None): return plan(spark, source, tickets).order_hub_positions
def return_events(spark, source, tickets=None): return plan(spark, source, tickets).return_events
def user_checked_field_events(spark, source, tickets=None): return plan(spark, source, tickets).user_checked_field_events


def route_timeline(spark: SparkSession, source, tickets=None, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """The flagship report: one ordered, geolocated timeline per route."""
    return plan(spark, source, tickets, cfg).timeline


def route_timeline_period(spark: SparkSession, source, tickets=None, start=None, end=None) -> DataFrame:
    """The timeline of routes opened within [start, end] (by opening date); default the reporting period."""
    start, end = (start, end) if start is not None else REPORTING_PERIOD
    return plan(spark, source, tickets, DEFAULT.with_period(start, end)).timeline


# -- per-route measures on the timeline ----------------------------------------


def gps_audit(spark, source, tickets=None): return ME.gps_audit(plan(spark, source, tickets).timeline_rows)
def route_sla(spark, source, tickets=None): return ME.route_sla(plan(spark, source, tickets).timeline_rows)
def billable_events(spark, source, tickets=None): return ME.billable_events(plan(spark, source, tickets).timeline_rows)
def return_leg(spark, source, tickets=None): return ME.return_leg(plan(spark, source, tickets).timeline_rows)
def route_path_length(spark, source, tickets=None): return ME.route_path_length(plan(spark, source, tickets).timeline)
def gps_speed_anomalies(spark, source, tickets=None): return ME.gps_speed_anomalies(plan(spark, source, tickets).timeline)
def route_stop_gaps(spark, source, tickets=None): return ME.route_stop_gaps(plan(spark, source, tickets).timeline)
def route_stop_plan(spark, source, tickets=None): return SP.route_stop_plan(plan(spark, source, tickets).timeline)


def billing_by_hub_month(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return ME.billing_by_hub_month(ME.billable_events(p.timeline_rows), p.route_headers)


def longest_return_legs_daily(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return ME.longest_return_legs_daily(ME.return_leg(p.timeline_rows), p.route_headers)


def cross_hub_returns(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return ME.cross_hub_returns(p.active_headers, p.return_events, p.inputs.hubs)


def hub_return_compliance(spark, source, tickets=None): return ME.hub_return_compliance(plan(spark, source, tickets).timeline_rows)


# -- analyses of events and routes ---------------------------------------------
def occurrence_rejection_summary(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.occurrence_rejection_summary(p.occurrence_events, p.ticket_days, p.field_events)


def ticket_outcomes_by_category(spark, source, tickets=None):
    return AN.ticket_outcomes_by_category(read_table(spark, tickets or source, "tickets"))


def late_tickets(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.late_tickets(p.inputs.tickets, p.route_orders)


def driver_daily_activity(spark, source, tickets=None): return AN.driver_daily_activity(plan(spark, source, tickets).user_checked_field_events)
def hub_daily_deliveries(spark, source, tickets=None): return AN.hub_daily_deliveries(plan(spark, source, tickets).field_events_wide)


def nearer_hub_deliveries(spark, source):
    p = plan(spark, source)
    return HU.nearer_hub_deliveries(p.deliveries_wide, p.inputs.hubs)


def hub_backlog_daily(spark, source):
    p = plan(spark, source)
    return HU.hub_backlog_daily(p.resolved, p.deliveries_wide, p.occurrences_wide)


def route_kpi_rollup(spark, source): return AN.route_kpi_rollup(plan(spark, source).route_headers)
def order_attempt_history(spark, source, tickets=None): return AN.order_attempt_history(plan(spark, source, tickets).field_events)
def first_attempt_success(spark, source, tickets=None): return AN.first_attempt_success(plan(spark, source, tickets).field_events_wide)
def overlapping_user_routes(spark, source): return AN.overlapping_user_routes(plan(spark, source).route_headers)
def top_drivers_weekly(spark, source, tickets=None): return AN.top_drivers_weekly(plan(spark, source, tickets).user_checked_field_events)
def foreign_user_events(spark, source, tickets=None): return AN.foreign_user_events(plan(spark, source, tickets).route_event_assignments)
def events_on_multiple_routes(spark, source, tickets=None): return AN.events_on_multiple_routes(plan(spark, source, tickets).route_event_assignments)
def order_custody_chain(spark, source): return AN.order_custody_chain(plan(spark, source).manifest_orders)


def synthetic_only_routes(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.synthetic_only_routes(p.active_routes, p.route_stats, p.user_checked_field_events, p.return_events)


def unassigned_field_events(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.unassigned_field_events(p.field_events, p.route_event_assignments, p.route_orders)


def user_route_match_rate(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.user_route_match_rate(p.active_routes, p.route_event_assignments)


def late_scan_impact(spark, source, tickets=None):
    """Per closed route, what the label reads received after its close add to its timeline."""
    i = read_inputs(spark, source, tickets)
    return LR.late_scan_impact(RoutePlan(i.replace(scans=LR.all_reads(i.scans, read_table(spark, source, "late_scans")))))


def open_routes(spark, source):
    p = plan(spark, source)
    return AN.open_routes(p.inputs.manifests, p.route_orders)


def pickup_to_delivery_time(spark, source):
    p = plan(spark, source)
    return AN.pickup_to_delivery_time(p.manifest_orders, p.delivery_events, p.eligible_orders)


def occurrence_categories_by_hub(spark, source, tickets=None):
    p = plan(spark, source, tickets)
    return AN.occurrence_categories_by_hub(p.occurrences_wide, p.inputs.tickets)


# -- data-quality audits ---------------------------------------------------------
def orphan_scans(spark, source):
    return AU.orphan_scans(read_table(spark, source, "scans"), read_table(spark, source, "parcels"))


def unscanned_route_parcels(spark, source):
    return AU.unscanned_route_parcels(read_table(spark, source, "manifests"), read_table(spark, source, "scans"),
                                      read_table(spark, source, "parcels"))


def shared_labels(spark, source):
    return AU.shared_labels(read_table(spark, source, "parcels"), read_table(spark, source, "parcel_orders"))


def multi_order_parcels(spark, source):
    return AU.multi_order_parcels(read_table(spark, source, "parcels"), read_table(spark, source, "parcel_orders"),
                                  read_table(spark, source, "shipment_orders"))


def duplicate_scans(spark, source): return AU.duplicate_scans(read_table(spark, source, "scans"))
def duplicate_tickets(spark, source, tickets=None): return AU.duplicate_tickets(read_table(spark, tickets or source, "tickets"))
def zero_position_events(spark, source): return AU.zero_position_events(read_table(spark, source, "manifests"))


def manifest_activity_daily(spark, source):
    return AU.manifest_activity_daily(read_table(spark, source, "manifests"), read_table(spark, source, "scans"))


def hub_pickup_volumes(spark, source):
    p = plan(spark, source)
    return AU.hub_pickup_volumes(p.inputs.manifests, p.inputs.scans, p.manifest_orders)


def delivery_confirmation_check(spark, source):
    p = plan(spark, source)
    return AN.delivery_confirmation_check(p.eligible_orders, p.manifest_orders)


def unaccounted_orders(spark, source):
    p = plan(spark, source)
    return AN.unaccounted_orders(p.route_orders, p.manifest_orders)


# -- ingestion -------------------------------------------------------------------
def ingest_manifests(spark, source): return IN.ingest_manifests(read_table(spark, source, "manifests"))
def ingest_shipment_orders(spark, source): return IN.ingest_shipment_orders(read_table(spark, source, "shipment_orders"))
def ingest_scans(spark, source): return IN.ingest_scans(read_table(spark, source, "scans"))
def ingest_tickets(spark, source, tickets=None):
    return IN.ingest_tickets(read_table(spark, tickets or source, "tickets"))


def ingest_parcel_links(spark, source):
    return IN.ingest_parcel_links(read_table(spark, source, "parcels"), read_table(spark, source, "parcel_orders"),
                                  read_table(spark, source, "shipment_orders"))


def quarantine_rows(spark, source, tickets=None):
    i = read_inputs(spark, source, tickets)
    return IN.quarantine_rows(i.hubs, i.manifests, i.scans, i.parcels, i.parcel_orders, i.shipment_orders, i.tickets)


# -- request lists and exports ---------------------------------------------------
def route_timeline_requested(spark: SparkSession, source, route_ids: DataFrame, tickets=None,
                             cfg: RouteConfig = DEFAULT) -> DataFrame:
    """The timeline of the listed routes only; each listed route's rows equal the full run's.

    ``route_ids`` is a DataFrame with a ``route_id`` column of any length;
    repeats and ids that are not routes are harmless.
    """
    return RoutePlan(read_inputs(spark, source, tickets), cfg, routes=route_ids).timeline


def timeline_export(spark: SparkSession, source, folder: str | None = None, tickets=None) -> DataFrame:
    """Write the timeline as CSV with a header into ``folder`` and return it read back.

    Files are clustered by (route_id, seq); the read-back row count is
    checked against the written one.
    """
    from routekit.schemas import TIMELINE
    from routekit.session import run_dir
    from routekit.sources.sinks import read_csv, write_csv

    out = folder or run_dir(spark, "timeline_export")
    tl = route_timeline(spark, source, tickets).checkpoint(eager=True)
    write_csv(tl, out, cluster_by=("route_id", "seq"))
    back = read_csv(spark, out, TIMELINE)
    written, read = tl.count(), back.count()
    if written != read:
        raise RuntimeError(f"export of {written} rows read back {read} rows from {out}")
    return back


def write_route_timeline(spark: SparkSession, source, path: str, tickets=None, fmt: str = "parquet") -> DataFrame:
    """Build the timeline and store it at ``path`` (replacing earlier output), clustered by route and seq."""
    from routekit.sources.sinks import write_timeline

    write_timeline(route_timeline(spark, source, tickets), path, fmt)
    return spark.read.parquet(path) if fmt == "parquet" else None


# -- graphs, sketches and learned views -------------------------------------------
def route_handoff_groups(spark, source):
    from routekit.operators.graph import route_handoff_groups as groups

    return groups(plan(spark, source).route_orders)


def approx_distinct_orders_hub_day(spark, source):
    from routekit.operators.approx import approx_distinct_orders_hub_day as approx

    p = plan(spark, source)
    return approx(p.inputs.scans, p.inputs.parcels, p.inputs.parcel_orders, p.eligible_orders)


def route_duration_quantiles(spark, source):
    from routekit.operators.approx import route_duration_quantiles as quantiles

    return quantiles(plan(spark, source).route_headers)


def delivery_hotspot_clusters(spark, source):
    from routekit.operators.models import delivery_hotspot_clusters as clusters

    return clusters(plan(spark, source).deliveries_wide)


def occurrence_rejection_model(spark, source, tickets=None):
    """The chance that each ticket of a failed attempt is rejected."""
    from routekit.operators.models import occurrence_rejection_model as fit

    p = plan(spark, source, tickets)
    return fit(p.occurrences_wide, p.inputs.tickets)
