"""A small hand-built scenario covering each rule of the route report.

All ids, users, labels and positions are made up for the tests.  Times
without a date are on 2026-01-10.  Order n has parcel n labelled P<n>;
order 1 also has parcel 101.  Each manifest lists orders whose parcels were
scanned onto it (scanned = 0 where the number ends in '!').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from routekit import schemas
from routekit.sources.tables import Inputs

DAY = dt.date(2026, 1, 10)


def t(hms: str | None, day: dt.date = DAY):
    if hms is None:
        return None
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s)


HUBS = [(1, "H1", "Hub one", -23.5, -46.5), (2, "H2", "Hub two", -22.75, -43.25),
        (3, "H3", "Hub three", None, -44.0), (44, "H44", "Excluded hub", -20.0, -40.0)]

# order_id: (type, status, hub, confirmed)
ORDERS = {
    1: ("normal", "ativo", 2, True), 2: ("normal", "ativo", 1, True), 3: ("normal", "ativo", 1, False),
    4: ("normal", "ativo", 1, True), 5: ("normal", "ativo", 1, True), 6: ("nfduplicada", "ativo", 1, True),
    7: ("normal", "cancelado", 1, True), 8: ("normal", "nadacoletado", 1, True), 9: ("normal", "ativo", 44, True),
    10: ("normal", None, 1, True), 11: ("normal", "ativo", 1, True), 12: ("normal", "ativo", 1, True),
    13: ("normal", "ativo", 1, True), 14: ("normal", "ativo", 3, True), 15: ("normal", "ativo", 1, True),
    16: ("normal", "ativo", 1, True), 17: ("normal", "ativo", 1, True),
}

# manifest_id, activity, validated, origin, opened, closed, user, lat, lon, close_lat, close_lon, orders
MANIFESTS = [
    ("R1", "35", 1, "H1", "08:00:00", "18:00:00", "u1", -23.0, -46.0, -24.0, -46.0, "1 2 3 4 5 6 7 8 9 10 11!"),
    ("R2", "35", 1, "H1", "08:00:00", "18:00:00", "u2", -23.0, -46.0, -24.0, -46.0, "12"),
    ("R3", "35", 1, "H1", "08:00:00", "18:00:00", "u3", -23.0, -46.0, -24.0, -46.0, "13"),
    ("R4", "35", 1, "H1", "08:00:00", "18:00:00", "u4", -23.0, -46.0, -24.0, -46.0, "14 15"),
    ("R5", "35", 1, "H2", "09:30:00", "12:00:00", "u4", -23.0, -46.0, -23.0, -46.0, "15"),
    ("R6", "35", 0, "H1", "08:00:00", "18:00:00", "u6", -23.0, -46.0, -24.0, -46.0, "16"),
    ("R7", "35", 1, "H1", "08:00:00", None, "u6", -23.0, -46.0, None, None, "16"),
    ("R8", "35", 1, "H1", "08:00:00", "18:00:00", None, -23.0, -46.0, None, None, "17"),
    ("R9", "35", 1, "H1", "08:00:00", "18:00:00", "u1", -23.0, -46.0, -24.0, -46.0, "2"),
    ("D1", "2", 0, None, "08:00:00", None, "u1", -23.1, -46.1, None, None, "1"),
    ("D2", "2", 0, None, "18:00:00", None, "u1", -23.2, -46.2, None, None, "2"),
    ("D3", "2", 0, None, "10:00:00", None, "u1", -23.3, -46.3, None, None, "3 6 7 8 9 10 11"),
    ("D4", "2", 0, None, "18:00:01", None, "u2", -23.4, -46.4, None, None, "12"),
    ("D5", "2", 0, None, "09:00:00", None, "u9", -23.5, -46.4, None, None, "13"),
    ("D6", "2", 0, None, "10:00:00", None, "u4", -23.6, -46.6, None, None, "14"),
    ("D7", "2", 0, None, "10:00:00", None, "u6", -23.7, -46.7, None, None, "16"),
    ("D8", "2", 0, None, "10:00:00", None, None, -23.8, -46.8, None, None, "17"),
    ("O1", "25", 0, None, "11:00:00", None, "u1", -22.1, -45.1, None, None, "3 4 5"),
    ("O2", "25", 0, None, "09:45:00", None, "u4", -22.2, -45.2, None, None, "15"),
]

TICKETS = [(3, t("00:00:00", dt.date(2026, 1, 11)), 1, "Cliente ausente"), (4, t("07:00:00"), 1, "Avaria"),
           (5, t("12:00:00"), 1, "Avaria"), (5, t("13:00:00"), 0, "Avaria"), (5, t("14:00:00"), 0, "Avaria")]

N = None
# The rows the report must give for routes R1 to R8 (R9 is not requested).
EXPECTED = [
    (DAY, "H1", "R1", "u1", 1, "D1", 1, t("08:00:00"), "u1", -23.1, -46.1, "2", "entrega", N, 1),
    (N, N, "R1", "u1", N, "R1", N, t("08:00:00"), "u1", -23.0, -46.0, "inicio_35", "inicio", N, 2),
    (DAY, "H1", "R1", "u1", 1, "O1", 3, t("11:00:00"), "u1", -22.1, -45.1, "25", "ocorrencia", N, 3),
    (DAY, "H1", "R1", "u1", 1, "O1", 5, t("11:00:00"), "u1", -22.1, -45.1, "25", "ocorrencia", 0, 4),
    (DAY, "H1", "R1", "u1", 1, "O1", 5, t("11:00:00"), "u1", -22.1, -45.1, "25", "ocorrencia", 0, 5),
    (DAY, "H1", "R1", "u1", 1, "D2", 2, t("18:00:00"), "u1", -23.2, -46.2, "2", "entrega", N, 6),
    (N, N, "R1", "u1", N, "R1", N, t("18:00:00"), "u1", -24.0, -46.0, "fim_35", "validacao", N, 7),
    (N, N, "R1", "u1", N, "D1", N, N, "u1", -22.75, -43.25, "retorno_cdd", "retorno_cdd", N, 8),
    (N, N, "R3", "u3", N, "R3", N, t("08:00:00"), "u3", -23.0, -46.0, "inicio_35", "inicio", N, 1),
    (N, N, "R3", "u3", N, "R3", N, t("18:00:00"), "u3", -24.0, -46.0, "fim_35", "validacao", N, 2),
    (N, N, "R3", "u3", N, "D5", N, N, "u3", -23.5, -46.5, "retorno_cdd", "retorno_cdd", N, 3),
    (N, N, "R4", "u4", N, "R4", N, t("08:00:00"), "u4", -23.0, -46.0, "inicio_35", "inicio", N, 1),
    (DAY, "H1", "R4", "u4", 1, "O2", 15, t("09:45:00"), "u4", -22.2, -45.2, "25", "ocorrencia", N, 2),
    (DAY, "H1", "R4", "u4", 1, "D6", 14, t("10:00:00"), "u4", -23.6, -46.6, "2", "entrega", N, 3),
    (N, N, "R4", "u4", N, "R4", N, t("18:00:00"), "u4", -24.0, -46.0, "fim_35", "validacao", N, 4),
    (N, N, "R5", "u4", N, "R5", N, t("09:30:00"), "u4", -23.0, -46.0, "inicio_35", "inicio", N, 1),
    (DAY, "H2", "R5", "u4", 1, "O2", 15, t("09:45:00"), "u4", -22.2, -45.2, "25", "ocorrencia", N, 2),
    (N, N, "R5", "u4", N, "R5", N, t("12:00:00"), "u4", -23.0, -46.0, "fim_35", "validacao", N, 3),
    (N, N, "R5", "u4", N, "O2", N, N, "u4", -23.5, -46.5, "retorno_cdd", "retorno_cdd", N, 4),
    (N, N, "R8", N, N, "R8", N, t("08:00:00"), N, -23.0, -46.0, "inicio_35", "inicio", N, 1),
    (N, N, "R8", N, N, "R8", N, t("18:00:00"), N, None, None, "fim_35", "validacao", N, 2),
    (N, N, "R8", N, N, "D8", N, N, N, -23.5, -46.5, "retorno_cdd", "retorno_cdd", N, 3),
]
REQUESTED = ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8"]


def parcels_of(order: int) -> list[int]:
    return [order, 101] if order == 1 else [order]


def build(spark: SparkSession, manifests=MANIFESTS, tickets=TICKETS, hubs=HUBS) -> Inputs:
    orders = [(k, v[0], v[1], v[2], "2026-01-10 20:00:00" if v[3] else None) for k, v in ORDERS.items()]
    parcels = [(p, f"P{p}") for k in ORDERS for p in parcels_of(k)]
    links = [(p, k) for k in ORDERS for p in parcels_of(k)]
    header_rows, scan_rows = [], []
    for (mid, act, val, origin, opened, closed, user, lat, lon, clat, clon, listed) in manifests:
        header_rows.append((mid, act, val, origin, t(opened), t(closed), user, lat, lon, clat, clon))
        for item in listed.split():
            read = 0 if item.endswith("!") else 1
            for p in parcels_of(int(item.rstrip("!"))):
                scan_rows.append((mid, f"P{p}", read, t(opened)))
    mk = spark.createDataFrame
    return Inputs(
        hubs=mk(hubs, schemas.HUBS), shipment_orders=mk(orders, schemas.SHIPMENT_ORDERS),
        parcels=mk(parcels, schemas.PARCELS), parcel_orders=mk(links, schemas.PARCEL_ORDERS),
        manifests=mk(header_rows, schemas.MANIFESTS), scans=mk(scan_rows, schemas.SCANS),
        tickets=mk(tickets, schemas.TICKETS))
