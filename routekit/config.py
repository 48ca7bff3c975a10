"""Job parameters, kept in one immutable object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RouteConfig:
    """Codes and limits that decide which rows enter a route report.

    Defaults follow the operational conventions of the source system:
    activity '35' is a route, '2' a delivery, '25' an occurrence (failed
    attempt) and '1' a hub pickup.
    """

    route_activity: str = "35"
    delivery_activity: str = "2"
    occurrence_activity: str = "25"
    pickup_activity: str = "1"
    # Order types and statuses that never enter a report (compared trimmed, lower case).
    excluded_order_types: tuple[str, ...] = ("nfduplicada",)
    excluded_statuses: tuple[str, ...] = ("cancelado", "nadacoletado")
    # Regional hubs whose orders never enter a report.
    excluded_hubs: tuple[int, ...] = (44,)
    # Tickets count when created_at lies in [ticket_from, ticket_until).
    ticket_from: dt.datetime = dt.datetime(2025, 1, 1)
    ticket_until: dt.datetime = dt.datetime(2027, 1, 1)
    # Optional inclusive filter on the route's opening date.
    period_start: dt.date | None = None
    period_end: dt.date | None = None
    # Keys holding more than this share of a join side are salted.
    hot_key_share: float = 1e-4
    # Keys with fewer rows than this never need splitting: one task handles them.
    hot_key_min_rows: int = 100_000
    salt_buckets: int = 32
    # Store the intermediates that feed several branches (the manifest-order
    # relation and the route assignments), so each is computed once per job.
    materialize: bool = True
    extra: dict = field(default_factory=dict, compare=False)

    def with_period(self, start: dt.date, end: dt.date) -> "RouteConfig":
        from dataclasses import replace

        return replace(self, period_start=start, period_end=end)


# The reporting period the route reports were first produced for.
REPORTING_PERIOD = (dt.date(2025, 12, 1), dt.date(2026, 2, 10))

DEFAULT = RouteConfig()
