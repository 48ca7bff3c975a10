"""Route reports maintained from streams of manifests, scans and tickets.

No raw scan is kept.  Each micro-batch turns its scans into (manifest, order)
pairs and adds them to a stored index, which leads from orders to the routes
that carry them.  So a batch is handled in ``foreachBatch`` like this:

1. its pairs, manifests and tickets are appended to the state;
2. the index gives the orders that they touch, and the routes carrying these;
3. the report rows of exactly those routes are computed from the pairs of their
   orders, and replace the earlier rows of the same routes in the sink.

Every table of the state logs its batches, so a batch repeated after a stop adds
nothing twice, wherever the stop was.  Late scans or tickets still change closed
routes, and the result after all rows equals the batch report over the full tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.functions.codes import trimmed
from routekit.operators import manifests as M
from routekit.plans.route_plan import RoutePlan
from routekit.session import scratch_tables, store
from routekit.sources.store import VersionedTable
from routekit.sources.tables import Inputs
from routekit.streaming import feeds
from routekit.streaming.aggregates import COMPACT_AFTER


class RouteReportStream:
    """Keeps ``report(plan)`` (rows keyed by route_id) current as streamed rows arrive.

    ``static`` holds the tables that do not arrive as streams: hubs, orders and parcels.
    """

    def __init__(self, spark: SparkSession, static: Inputs, state_dir: str,
                 report: Callable[[RoutePlan], DataFrame], cfg: RouteConfig = DEFAULT):
        self.spark, self.static, self.report, self.cfg = spark, static, report, cfg
        folder = state_dir.rstrip("/")
        self.labels = VersionedTable(spark, f"{folder}/label_orders")
        self.pairs = VersionedTable(spark, f"{folder}/pairs", cluster_by=("order_id",))
        self.manifests = VersionedTable(spark, f"{folder}/manifests", cluster_by=("manifest_id",))
        self.tickets = VersionedTable(spark, f"{folder}/tickets", cluster_by=("order_id",))
        self.sink = VersionedTable(spark, f"{folder}/sink", keys=("route_id",))

    def resolve_labels(self) -> None:
        """Store which labels stand for which orders, so no batch joins the static tables again; every start does it anew."""
        orders = M.label_orders(self.static.parcels, self.static.parcel_orders, RoutePlan(self.static, self.cfg).eligible_orders)
        self.labels.commit(orders, uuid.uuid4().hex)
        self.labels.release()

    def new_pairs(self, scans: DataFrame) -> DataFrame:
        """The manifest-order pairs of a batch of scans."""
        return M.once(M.scanned_labels(scans).join(self.labels.read(), "label"), "manifest_id", "order_id", "hub_id", "confirmed")

    def touched(self, pairs: DataFrame, manifests: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Routes carrying any of the orders, and the manifest-order relation that their report needs.

        That takes all orders of a closed route.  A route still open has no
        events yet: it comes with the given orders only, however many it carries.
        """
        carriers = pairs.join(orders, "order_id", "left_semi").select("manifest_id").distinct()
        routes = store(manifests.where((trimmed("activity") == self.cfg.route_activity) & (F.col("validated") == 1))
                       .join(carriers, "manifest_id", "left_semi").select(F.col("manifest_id").alias("route_id"), "closed_at"), "routes")
        closed = routes.where(F.col("closed_at").isNotNull()).select(F.col("route_id").alias("manifest_id"))
        needed = orders.unionByName(pairs.join(closed, "manifest_id", "left_semi").select("order_id")).distinct()
        relation = pairs.join(needed, "order_id", "left_semi").distinct().join(M.manifest_headers(manifests), "manifest_id")
        return routes.select("route_id"), store(relation, "manifest_orders")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        if self.sink.applied(bid):
            return
        with scratch_tables(self.spark):
            batch = store(batch, "arrived")
            scans, new_manifests, new_tickets = [feeds.unpack(batch, name) for name in ("scans", "manifests", "tickets")]
            new_pairs = store(self.new_pairs(scans), "new_pairs")
            self.pairs.append(new_pairs, bid)
            self.manifests.append(new_manifests, bid)
            self.tickets.append(new_tickets, bid)
            pairs, manifests, tickets = self.pairs.read(), self.manifests.read(), self.tickets.read()
            orders = (new_pairs.select("order_id").unionByName(new_tickets.select("order_id"))
                      .unionByName(pairs.join(new_manifests, "manifest_id", "left_semi").select("order_id")))
            routes, relation = self.touched(pairs, manifests, store(orders.distinct(), "orders"))
            plan = RoutePlan(self.static.replace(manifests=manifests, tickets=tickets), self.cfg, routes=routes, resolved=relation)
            self.sink.replace(routes, self.report(plan), bid)
        for table in (self.pairs, self.manifests, self.tickets, self.sink):
            table.compact(COMPACT_AFTER)
            table.release()

    def start(self, folders: dict[str, str], checkpoint: str, files_per_batch: int | None = 1,
              available_now: bool = True):
        self.resolve_labels()
        streams = [feeds.envelope(feeds.read_stream(self.spark, folders[n], n, files_per_batch), n)
                   for n in feeds.STREAMED]
        u = streams[0]
        for s in streams[1:]:
            u = u.unionByName(s)
        w = u.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def result(self) -> DataFrame:
        return self.sink.read()


def live_route_status(plan: RoutePlan) -> DataFrame:
    """Per route header: distinct deliveries and occurrences assigned, and the latest event time."""
    a = plan.route_event_assignments
    ev = (a.select("route_id", "event_type", "manifest_id", "order_id", "event_ts").distinct()
          .groupBy("route_id").agg(
              F.count_distinct(F.when(F.col("event_type") == "2", F.struct("manifest_id", "order_id"))).alias("deliveries"),
              F.count_distinct(F.when(F.col("event_type") == "25", F.struct("manifest_id", "order_id"))).alias("occurrences"),
              F.max("event_ts").alias("last_event_ts")))
    return (plan.route_headers.select("route_id").join(ev, "route_id", "left")
            .select("route_id", F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
                    F.coalesce("occurrences", F.lit(0)).alias("occurrences"), "last_event_ts"))


def timeline_report(plan: RoutePlan) -> DataFrame:
    return plan.timeline
