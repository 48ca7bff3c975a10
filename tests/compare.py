"""Order-insensitive comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["hubs", "shipment_orders", "parcels", "parcel_orders", "manifests", "scans", "tickets", "late_scans"]


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date().isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v if isinstance(v, str) else (int(v) if float(v).is_integer() else float(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(a: pd.DataFrame, b: pd.DataFrame, limit: int = 5) -> str | None:
    """None when both hold the same columns and the same multiset of rows, else a short report."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows(a), rows(b)
    if ra == rb:
        return None
    from collections import Counter

    ca, cb = Counter(ra), Counter(rb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows differ ({len(ra)} vs {len(rb)}); only left: {only_a}; only right: {only_b}"


def duck_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
