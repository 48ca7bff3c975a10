"""Late label reads, held against reports over only those reads that had arrived in time."""

import duckdb

from compare import TABLES
from routekit import sqlref
from routekit.operators.late_reads import all_reads, late_scan_impact
from routekit.plans import jobs
from routekit.plans.route_plan import RoutePlan
from routekit.sources.tables import read_inputs, read_table


def impact_by_leaving_reads_out(folder: str) -> dict:
    """For every closed route, count its orders and events with all reads, and without those late for this route."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    con.execute("ALTER TABLE scans RENAME TO regular")
    sqlref.load_all()
    routes = sqlref.compose("SELECT DISTINCT route_id, closed_at FROM route_orders WHERE closed_at IS NOT NULL", "route_orders")
    orders = sqlref.compose("SELECT count(*) FROM route_orders WHERE route_id = ?", "route_orders")
    events = sqlref.compose("SELECT count(DISTINCT (manifest_id, order_id)) FROM user_checked_field_events WHERE route_id = ?", "user_checked_field_events")

    def counts(route, until):
        con.execute("CREATE OR REPLACE TABLE scans AS SELECT * FROM regular UNION ALL SELECT manifest_id, label, scanned, scanned_at FROM late_scans"
                    + (f" WHERE received_at <= TIMESTAMP '{until}'" if until else ""))
        return [con.execute(sql, [route]).fetchone()[0] for sql in (orders, events)]

    counts(None, None)
    out = {}
    for route, closed in con.execute(routes).fetchall():
        (all_orders, all_events), (early_orders, early_events) = counts(route, None), counts(route, closed)
        out[route] = (closed, all_orders, all_orders - early_orders, all_events, all_events - early_events)
    return out


def test_impact_equals_leaving_late_reads_out(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.route_id: tuple(r)[1:] for r in jobs.late_scan_impact(spark, folder).collect()}
    want = impact_by_leaving_reads_out(folder)
    assert got == want
    assert sum(r[2] for r in want.values()) and sum(r[4] for r in want.values())


def test_reads_sent_again_change_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs, late = read_inputs(spark, folder), read_table(spark, folder, "late_scans")
    later = late.selectExpr("* EXCEPT (received_at)", "received_at + INTERVAL '30' DAY AS received_at")
    known = inputs.scans.selectExpr("0L AS read_id", "*", "TIMESTAMP_NTZ'2027-01-01 00:00:00' AS received_at")
    again = late.unionByName(later).unionByName(known)
    found = late_scan_impact(RoutePlan(inputs.replace(scans=all_reads(inputs.scans, again))))
    assert sorted(found.collect()) == sorted(jobs.late_scan_impact(spark, folder).collect())
