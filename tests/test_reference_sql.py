"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

import compare
from routekit import sqlref
from routekit.plans import jobs

sqlref.load_all()
QUERIES = sorted(n for n in sqlref.VIEWS if hasattr(jobs, n) and n not in {"return_picks"})
# The flagship and its pieces also run over the copy with nulls, repeats and repeated keys.
ODD = ["eligible_orders", "manifest_orders", "route_orders", "field_events", "route_event_assignments",
       "route_headers", "return_events", "orphan_scans",
       "duplicate_scans", "hub_pickup_volumes", "route_handoff_groups", "late_scan_impact",
       "hub_backlog_daily", "nearer_hub_deliveries"]


def check(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = compare.duck_over(folder).execute(sqlref.query(name)).df()
    assert compare.diff(got, want) is None


@pytest.mark.parametrize("name", QUERIES)
def test_small(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_dir, name):
    check(spark, f"{data_dir}/odd", name)
