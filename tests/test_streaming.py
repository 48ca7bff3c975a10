"""Streams that stop in the middle of a batch and are started again give the batch result."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import compare
from routekit.plans import jobs
from routekit.plans.route_plan import RoutePlan
from routekit.sources.store import VersionedTable
from routekit.sources.tables import read_inputs, read_table
from routekit.streaming import aggregates, feeds, route_stream, ticket_stream


def files_of(spark, folder, name, out):
    read_table(spark, folder, name).repartition(3).write.parquet(f"{out}/{name}")
    return f"{out}/{name}"


@pytest.fixture
def stops(monkeypatch):
    """Lets the third write of a table's log fail once, as if the job were stopped there."""
    def arm(path):
        write, left = VersionedTable._log, [3]

        def stopping(self, *entry):
            if self.path == path:
                left[0] -= 1
                if not left[0]:
                    raise RuntimeError("stopped")
            write(self, *entry)

        monkeypatch.setattr(VersionedTable, "_log", stopping)
    return arm


def run_twice(start):
    """Run until the stop, then again from the same checkpoint."""
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()


@pytest.mark.parametrize("stopped", ["pairs", "tickets", "sink"])
def test_route_timeline(spark, data_dir, scratch, stops, stopped):
    folder = f"{data_dir}/sf0.001"
    folders = {n: files_of(spark, folder, n, f"{scratch}/in") for n in ("manifests", "scans", "tickets")}
    stops(f"{scratch}/state/{stopped}")
    stream = route_stream.RouteReportStream(spark, read_inputs(spark, folder), f"{scratch}/state", route_stream.timeline_report)
    run_twice(lambda: stream.start(folders, f"{scratch}/checkpoint"))
    want = jobs.route_timeline(spark, folder).toPandas()
    assert compare.diff(stream.result().toPandas()[want.columns], want) is None


def test_live_status(spark, data_dir, scratch, stops):
    folder = f"{data_dir}/sf0.001"
    folders = {n: files_of(spark, folder, n, f"{scratch}/in") for n in ("manifests", "scans", "tickets")}
    stops(f"{scratch}/state/manifests")
    inputs = read_inputs(spark, folder)
    stream = route_stream.RouteReportStream(spark, inputs, f"{scratch}/state", route_stream.live_route_status)
    run_twice(lambda: stream.start(folders, f"{scratch}/checkpoint"))
    want = route_stream.live_route_status(RoutePlan(inputs)).toPandas()
    assert compare.diff(stream.result().toPandas()[want.columns], want) is None


def test_hourly_field_events(spark, data_dir, scratch, stops):
    folder = f"{data_dir}/sf0.01"
    arriving = files_of(spark, folder, "manifests", f"{scratch}/in")
    stops(f"{scratch}/sink")
    start = lambda: aggregates.run_aggregate(spark, arriving, "manifests", aggregates.hourly_user_manifests, f"{scratch}/sink",
                                             aggregates.USER_HOUR, f"{scratch}/checkpoint")[0]
    run_twice(start)
    found = aggregates.hourly_field_manifests(VersionedTable(spark, f"{scratch}/sink", keys=tuple(aggregates.USER_HOUR)).read())
    want = (read_table(spark, folder, "manifests").withColumn("activity", F.trim("activity")).where("activity IN ('2', '25')")
            .groupBy(F.date_trunc("hour", "opened_at").alias("window_start"), "activity")
            .agg(F.count(F.lit(1)).alias("manifests"), F.count_distinct("user_id").alias("users")))
    assert compare.diff(found.toPandas(), want.toPandas()) is None


def test_ticket_reconciliation(spark, data_dir, scratch, stops):
    folder = f"{data_dir}/sf0.001"
    arriving = files_of(spark, folder, "tickets", f"{scratch}/in")
    stops(f"{scratch}/state/sink")
    inputs = read_inputs(spark, folder)
    stream = ticket_stream.TicketReconciliationStream(spark, inputs.replace(tickets=inputs.tickets.limit(0)), f"{scratch}/state")
    run_twice(lambda: stream.start(arriving, f"{scratch}/checkpoint"))
    want = jobs.field_events(spark, folder).where("event_type = '25'").toPandas()
    assert compare.diff(stream.result().toPandas()[want.columns], want) is None


def test_ticket_batches_do_not_look_for_occurrences_again(spark, data_dir, scratch):
    """The scans are taken away after the start; tickets still change the occurrences found before."""
    folder = f"{data_dir}/sf0.001"
    inputs = read_inputs(spark, folder)
    stream = ticket_stream.TicketReconciliationStream(spark, inputs.replace(tickets=inputs.tickets.limit(0)), f"{scratch}/state")
    stream.initialise()
    stream.static = stream.static.replace(scans=inputs.scans.limit(0))
    stream.process(feeds.envelope(inputs.tickets, "tickets"), 0)
    want = jobs.field_events(spark, folder).where("event_type = '25'").toPandas()
    assert len(want) and compare.diff(stream.result().toPandas()[want.columns], want) is None


def test_scan_batches_do_not_resolve_labels_again(spark, data_dir, scratch):
    """The parcels are taken away after the start; scans still find their orders."""
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    stream = route_stream.RouteReportStream(spark, inputs, f"{scratch}/state", route_stream.live_route_status)
    stream.resolve_labels()
    stream.static = inputs.replace(parcels=inputs.parcels.limit(0))
    for number, name in enumerate(feeds.STREAMED):
        stream.process(feeds.envelope(getattr(inputs, name), name), number)
    want = route_stream.live_route_status(RoutePlan(inputs)).toPandas()
    assert len(want) and compare.diff(stream.result().toPandas()[want.columns], want) is None
