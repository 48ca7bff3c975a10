"""Time arithmetic and event ordering."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def week_start(c) -> Column:
    """The Monday on or before the date of c."""
    return F.date_trunc("week", c).cast("date")


# Rank of each timeline row kind within one timestamp: deliveries first, then
# occurrences, then the route's start, end and return rows.
KINDS = {"2": 0, "25": 1, "inicio_35": 2, "fim_35": 3, "retorno_cdd": 4}


def kind_rank(event_type) -> Column:
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, rank in KINDS.items():
        expr = F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank))
    return expr


def ntz_lit(value) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
