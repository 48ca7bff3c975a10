"""The route report on a hand-built scenario, and on variations of it."""

import datetime as dt

import pandas as pd
import pytest

import compare
import scenario
from routekit import schemas
from routekit.config import RouteConfig
from routekit.plans.route_plan import RoutePlan

# One lazy plan from the tables to the timeline, without stored intermediates.
LAZY = RouteConfig(materialize=False)


def requested(spark, inputs, cfg=RouteConfig(), ids=scenario.REQUESTED):
    routes = spark.createDataFrame([(i,) for i in ids], "route_id string")
    return RoutePlan(inputs, cfg, routes=routes).timeline


def expected_frame():
    return pd.DataFrame(scenario.EXPECTED, columns=schemas.TIMELINE_COLUMNS)


@pytest.mark.parametrize("cfg", [RouteConfig(), LAZY], ids=["stored", "lazy"])
def test_expected_rows(spark, cfg):
    got = requested(spark, scenario.build(spark), cfg).toPandas()
    assert compare.diff(got, expected_frame()) is None


def types_of(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_schema_is_fixed(spark):
    df = requested(spark, scenario.build(spark))
    assert types_of(df.schema) == types_of(schemas.TIMELINE)


def test_no_routes_requested_gives_typed_empty_result(spark):
    df = requested(spark, scenario.build(spark), ids=[])
    assert df.count() == 0 and types_of(df.schema) == types_of(schemas.TIMELINE)


def test_without_tickets(spark):
    got = requested(spark, scenario.build(spark, tickets=[])).toPandas()
    assert len(got) == 22
    r1 = got[got.route_id == "R1"]
    assert set(r1.order_id.dropna().astype(int)) == {1, 2, 3, 4, 5}
    assert (r1.order_id == 5).sum() == 1


def test_without_occurrence_manifests(spark):
    rows = [m for m in scenario.MANIFESTS if m[1] != "25"]
    got = requested(spark, scenario.build(spark, manifests=rows)).toPandas()
    assert len(got) == 14
    assert "R5" not in set(got.route_id)


def test_without_delivery_manifests(spark):
    rows = [m for m in scenario.MANIFESTS if m[1] != "2"]
    got = requested(spark, scenario.build(spark, manifests=rows)).toPandas()
    assert len(got) == 14
    assert not {"R3", "R8"} & set(got.route_id)
    assert (got.route_id == "R1").sum() == 6
    assert ((got.route_id == "R4") & (got.event_type == "retorno_cdd")).sum() == 1


def test_hub_position_completed(spark):
    hubs = [(3, "H3", "Hub three", -21.0, -44.0) if h[0] == 3 else h for h in scenario.HUBS]
    got = requested(spark, scenario.build(spark, hubs=hubs)).toPandas()
    assert len(got) == 23


def test_full_run_adds_unrequested_route(spark):
    got = RoutePlan(scenario.build(spark)).timeline.toPandas()
    assert set(got.route_id) == {"R1", "R3", "R4", "R5", "R8", "R9"}
    r9 = got[got.route_id == "R9"].sort_values("seq")
    assert list(r9.event_type) == ["inicio_35", "2", "fim_35", "retorno_cdd"]
    rest = got[got.route_id != "R9"]
    assert compare.diff(rest.reset_index(drop=True), expected_frame()) is None


def test_ticket_outside_years_rejects_nothing(spark):
    tickets = [(4, dt.datetime(2024, 1, 10, 7, 0), 1, "Avaria")] + [x for x in scenario.TICKETS if x[0] != 4]
    got = requested(spark, scenario.build(spark, tickets=tickets)).toPandas()
    assert ((got.order_id == 4) & (got.event_type == "25")).sum() == 1


def test_null_flag_ticket_keeps_occurrence(spark):
    tickets = [(4, scenario.t("07:00:00"), None, "Avaria")] + [x for x in scenario.TICKETS if x[0] != 4]
    got = requested(spark, scenario.build(spark, tickets=tickets)).toPandas()
    row = got[(got.order_id == 4) & (got.event_type == "25")]
    assert len(row) == 1 and row.rejected.isna().all()


def test_rejected_ticket_never_rejects_delivery(spark):
    tickets = scenario.TICKETS + [(2, scenario.t("18:00:00"), 1, "Avaria")]
    got = requested(spark, scenario.build(spark, tickets=tickets)).toPandas()
    assert ((got.order_id == 2) & (got.event_type == "2") & (got.route_id == "R1")).sum() == 1


def test_zero_date_and_bad_text_are_not_confirmed(spark):
    from routekit.operators.orders import eligible_orders

    rows = [(1, "normal", "ativo", 1, "0000-00-00 00:00:00"), (2, "normal", "ativo", 1, "2026-02-30 10:00:00"),
            (3, " NFDuplicada\t\r\n", "ativo", 1, "2026-01-10 10:00:00"), (4, None, "ativo", 1, None),
            (5, "normal", "Cancelado ", 1, None), (6, "normal", "ativo", None, None),
            (7, "normal", "ativo", 97, "2026-01-10 10:00:00.000000"), (8, "normal", "ativo", 1, "2026-01-10")]
    got = {r.order_id: (r.confirmed, r.confirmed_at) for r in
           eligible_orders(spark.createDataFrame(rows, schemas.SHIPMENT_ORDERS)).collect()}
    assert set(got) == {1, 2, 7, 8}
    assert got[1] == (False, None) and got[2] == (False, None) and got[8] == (False, None)
    assert got[7] == (True, dt.datetime(2026, 1, 10, 10, 0))


def test_only_orders_of_listed_routes_are_joined(spark):
    listed = spark.createDataFrame([("R4",)], "route_id string")
    plan = RoutePlan(scenario.build(spark), routes=listed)
    assert {r.order_id for r in plan.manifest_orders.collect()} == {14, 15}
