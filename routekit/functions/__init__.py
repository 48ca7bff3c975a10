"""Column expressions shared by the operators (all built-in, JVM-side)."""

from routekit.functions.codes import norm, code, hub_norm, hub_code, parse_datetime_text, DATETIME_TEXT
from routekit.functions.geo import haversine_m, EARTH_RADIUS_M
from routekit.functions.time import seconds_between, week_start, kind_rank

__all__ = [
    "norm", "code", "hub_norm", "hub_code", "parse_datetime_text", "DATETIME_TEXT",
    "haversine_m", "EARTH_RADIUS_M", "seconds_between", "week_start", "kind_rank",
]
