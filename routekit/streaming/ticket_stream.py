"""Occurrences reconciled against tickets that arrive as a stream.

Tickets do not decide which occurrences there are, so these are found and stored
once.  The sink starts from their reconciliation with the tickets known at start.
Each micro-batch of tickets names the orders it can change; their stored
occurrences are reconciled with all tickets so far and replace
the earlier rows of those orders, so a late ticket removes or re-flags an
occurrence already emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from routekit.config import DEFAULT, RouteConfig
from routekit.operators.tickets import FIELD_EVENT_COLUMNS, reconcile_occurrences, ticket_days
from routekit.plans.route_plan import RoutePlan
from routekit.session import scratch_tables, store
from routekit.sources.store import VersionedTable
from routekit.sources.tables import Inputs
from routekit.streaming import feeds
from routekit.streaming.aggregates import COMPACT_AFTER


def occurrence_rows(occurrences: DataFrame, tickets: DataFrame, cfg: RouteConfig) -> DataFrame:
    """The occurrences that the tickets leave, as rows of the field events."""
    return reconcile_occurrences(occurrences, ticket_days(tickets, occurrences, cfg)).select(*FIELD_EVENT_COLUMNS)


class TicketReconciliationStream:
    def __init__(self, spark: SparkSession, static: Inputs, state_dir: str, cfg: RouteConfig = DEFAULT):
        self.spark = spark
        self.static = static
        self.state_dir = state_dir.rstrip("/")
        self.cfg = cfg
        self.occurrences = VersionedTable(spark, f"{self.state_dir}/occurrences", cluster_by=("order_id",))
        self.sink = VersionedTable(spark, f"{self.state_dir}/sink", keys=("order_id",))

    def tickets(self) -> DataFrame:
        base = self.static.tickets
        try:
            arrived = self.spark.read.schema(base.schema).parquet(f"{self.state_dir}/raw").select(*base.columns)
            return base.unionByName(arrived)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return base

    def initialise(self) -> None:
        if not self.occurrences.exists():
            with scratch_tables(self.spark):
                self.occurrences.commit(RoutePlan(self.static, self.cfg).occurrence_events, "initial")
        if not self.sink.exists():
            self.sink.commit(occurrence_rows(self.occurrences.read(), self.tickets(), self.cfg), "initial")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        if self.sink.applied(bid):
            return
        rows = feeds.unpack(batch, "tickets")
        path = f"{self.state_dir}/raw/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        with scratch_tables(self.spark):
            orders = store(self.spark.read.parquet(path).select("order_id").distinct(), "orders")
            occurrences = store(self.occurrences.read().join(orders, "order_id", "left_semi"), "occurrences")
            self.sink.replace(orders, occurrence_rows(occurrences, self.tickets(), self.cfg), bid)
        self.sink.compact(COMPACT_AFTER)
        self.sink.release()

    def start(self, folder: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
        self.initialise()
        s = feeds.envelope(feeds.read_stream(self.spark, folder, "tickets", files_per_batch), "tickets")
        w = s.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def result(self) -> DataFrame:
        return self.sink.read()
