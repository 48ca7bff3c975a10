"""The route report as one lazy plan over the seven inputs.

``RoutePlan`` builds each intermediate result once, as a DataFrame, and every
report derived from the same inputs reuses those objects.  Nothing is
collected; with ``cfg.materialize`` the two results that feed many branches
(the manifest-order relation and the route assignments) are stored as Parquet in
the folder the session names in spark.checkpoint.dir, which cuts their lineage so that
later stages and task retries never recompute the five-table join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.codes import trimmed
from routekit.operators import manifests as M
from routekit.operators import orders as O
from routekit.operators import routes as R
from routekit.operators import tickets as TK
from routekit.operators import timeline as TL
from routekit.sources.tables import Inputs


class RoutePlan:
    def __init__(self, inputs: Inputs, cfg: RouteConfig = DEFAULT, routes: DataFrame | None = None,
                 orders: DataFrame | None = None, resolved: DataFrame | None = None):
        """``routes`` (a DataFrame with a route_id column) limits the report to those routes.

        The listed routes (and those of the configured period) are picked first,
        then their orders, and only those orders enter the five-table join; a
        listed route's rows are the same as in a full run.
        """
        self.inputs = inputs
        self.cfg = cfg
        self.routes = routes
        # ``orders`` (an order_id column) limits the orders considered; callers pass
        # every order of the routes they report, so those routes' rows are unchanged.
        self.orders = orders
        # The manifest-order relation, where the caller already has it for all orders of the report.
        if resolved is not None:
            self.resolved = resolved

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.cfg.materialize:
            from routekit.session import store

            return store(df, name)
        return df

    # -- orders and manifests -------------------------------------------------
    @cached_property
    def eligible_orders(self) -> DataFrame:
        rows = O.eligible_orders(self.inputs.shipment_orders, self.cfg)
        if self.orders is not None:
            rows = rows.join(self.orders.select("order_id").distinct(), "order_id", "left_semi")
        return rows

    def _chosen(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows (with an opened_at column) of routes that the report is limited to; ``key`` names their id."""
        if self.cfg.period_start is not None:
            day = F.to_date("opened_at")
            rows = rows.where(day.between(F.lit(self.cfg.period_start), F.lit(self.cfg.period_end)))
        if self.routes is not None:
            rows = rows.join(self.routes.select(F.col("route_id").alias(key)).distinct(), key, "left_semi")
        return rows

    @cached_property
    def resolved(self) -> DataFrame:
        eligible = self.eligible_orders
        if self.routes is not None or self.cfg.period_start is not None:
            routes = self.inputs.manifests.where(
                (trimmed("activity") == self.cfg.route_activity) & (F.col("validated") == 1))
            carried = M.orders_scanned_onto(self.inputs, self._chosen(routes, "manifest_id").select("manifest_id"))
            eligible = eligible.join(carried, "order_id", "left_semi")
        return self._keep(M.resolve(self.inputs, eligible), "manifest_orders")

    @cached_property
    def manifest_orders(self) -> DataFrame:
        return M.manifest_orders(self.resolved)

    @cached_property
    def route_orders_wide(self) -> DataFrame:
        return self._chosen(M.route_orders_wide(self.resolved, self.cfg), "route_id")

    @cached_property
    def route_orders(self) -> DataFrame:
        return self.route_orders_wide.select(*M.ROUTE_ORDER_COLUMNS)

    @cached_property
    def route_order_ids(self) -> DataFrame:
        return M.route_order_ids(self.route_orders_wide)

    @cached_property
    def deliveries_wide(self) -> DataFrame:
        return M.delivery_events(self.resolved, self.route_order_ids, self.cfg, keep_hub=True)

    @cached_property
    def occurrences_wide(self) -> DataFrame:
        return M.occurrence_events(self.resolved, self.route_order_ids, self.cfg, keep_hub=True)

    @cached_property
    def delivery_events(self) -> DataFrame:
        return self.deliveries_wide.select(*M.EVENT_COLUMNS)

    @cached_property
    def occurrence_events(self) -> DataFrame:
        return self.occurrences_wide.select(*M.EVENT_COLUMNS)

    # -- tickets and field events -------------------------------------------
    @cached_property
    def ticket_days(self) -> DataFrame:
        return TK.ticket_days(self.inputs.tickets, self.occurrences_wide, self.cfg)

    @cached_property
    def field_events_wide(self) -> DataFrame:
        return TK.field_events(self.deliveries_wide, self.occurrences_wide, self.ticket_days)

    @cached_property
    def field_events(self) -> DataFrame:
        return self.field_events_wide.select(*TK.FIELD_EVENT_COLUMNS)

    # -- routes -------------------------------------------------------------
    @cached_property
    def assignments_wide(self) -> DataFrame:
        return self._keep(R.assign_to_routes(self.field_events_wide, self.route_orders_wide), "assignments")

    @cached_property
    def route_event_assignments(self) -> DataFrame:
        return self.assignments_wide.select(*R.ASSIGNMENT_COLUMNS)

    @cached_property
    def route_headers(self) -> DataFrame:
        return R.route_headers(self.route_orders)

    @cached_property
    def boundary_events(self) -> DataFrame:
        return R.boundary_events(self.route_headers)

    @cached_property
    def route_stats(self) -> DataFrame:
        return R.route_stats(self.assignments_wide)

    @cached_property
    def route_event_counts(self) -> DataFrame:
        return R.route_event_counts(self.route_stats)

    @cached_property
    def active_headers(self) -> DataFrame:
        """Headers of active routes with their return pick (a one-to-one join on route_id)."""
        return self.route_headers.join(self.route_stats.select("route_id", "pick"), "route_id")

    @cached_property
    def active_routes(self) -> DataFrame:
        return self.active_headers.select("route_id", "route_user", "origin_hub", "opened_at", "closed_at")

    @cached_property
    def routes_without_events(self) -> DataFrame:
        return R.routes_without_events(self.route_headers, self.route_stats)

    @cached_property
    def order_hub_positions(self) -> DataFrame:
        return R.order_hub_positions(self.assignments_wide, self.inputs.hubs)

    @cached_property
    def return_events(self) -> DataFrame:
        return R.return_events(self.active_headers, self.inputs.hubs)

    @cached_property
    def user_checked_wide(self) -> DataFrame:
        return R.user_checked(self.assignments_wide)

    @cached_property
    def user_checked_field_events(self) -> DataFrame:
        return self.user_checked_wide.select(*R.ASSIGNMENT_COLUMNS)

    # -- the timeline ---------------------------------------------------------
    @cached_property
    def timeline_rows(self) -> DataFrame:
        """The rows of the timeline before they are numbered, for reports that do not need their order."""
        return TL.timeline_rows(
            self.user_checked_wide,
            R.boundary_events(self.active_headers),
            self.return_events,
        )

    @cached_property
    def timeline(self) -> DataFrame:
        return TL.sequence_timeline(self.timeline_rows)
