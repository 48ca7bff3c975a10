"""Physical plans: filters reach the scan, no Cartesian products or Python UDFs."""

import pytest

import compare
from routekit.plans import jobs
from routekit.plans.route_plan import RoutePlan
from routekit.config import RouteConfig
from routekit.sources.buckets import bucket_scans, with_bucketed_scans
from routekit.sources.tables import read_inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_plan_has_no_cartesian_or_python(spark, data_dir):
    p = jobs.plan(spark, f"{data_dir}/sf0.001")
    for df in (p.route_event_assignments, p.field_events, p.manifest_orders, p.return_events):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_filters_are_pushed(spark, data_dir):
    df = jobs.plan(spark, f"{data_dir}/sf0.001").ticket_days
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_columns_are_pruned(spark, data_dir):
    text = plan_text(jobs.eligible_orders(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,order_type:string,status:string,hub_id:bigint,confirmed_at:string>" in text
    text = plan_text(jobs.zero_position_events(spark, f"{data_dir}/sf0.001"))
    assert "close_lat" not in text.split("ReadSchema")[1].split("\n")[0]


def test_order_relation_reads_scans_once(spark, data_dir):
    plan = RoutePlan(read_inputs(spark, f"{data_dir}/sf0.001"), RouteConfig(materialize=False))
    assert plan_text(plan.manifest_orders).count("scans.parquet") == 1


def test_measures_do_not_number_rows(spark, data_dir):
    for job in (jobs.gps_audit, jobs.route_sla, jobs.billable_events, jobs.return_leg):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "Window" not in text and "ranked" not in text


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are between tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bucketed_scans_are_not_moved(spark, data_dir, scratch, no_broadcast):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    stored = bucket_scans(inputs, "scans_here", f"{scratch}/scans", 8)
    opened = with_bucketed_scans(inputs, "scans_there", f"{scratch}/scans", 8)
    want = RoutePlan(inputs).manifest_orders.toPandas()
    for found in (stored, opened):
        relation = RoutePlan(found, RouteConfig(materialize=False)).manifest_orders
        text = plan_text(relation)
        assert "Bucketed: true" in text
        # Rows of scans first move as finished manifest-order pairs.
        scans = next(i for i, line in enumerate(text.split("\n")) if "Bucketed: true" in line)
        above = text.split("\n")[:scans]
        join = max(i for i, line in enumerate(above) if "SortMergeJoin [label" in line)
        assert not any("Exchange" in line for line in above[join:])
        assert compare.diff(relation.toPandas(), want) is None


def test_scans_with_known_labels_are_not_counted(spark, data_dir, no_broadcast):
    text = plan_text(jobs.quarantine_rows(spark, f"{data_dir}/sf0.001"))
    assert "keys=[manifest_id" not in text and text.count("scans.parquet") == 1
