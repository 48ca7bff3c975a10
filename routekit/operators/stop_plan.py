"""A shorter order for the stops of each route than the one driven."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.geo import EARTH_RADIUS_M

# A part of the loop is turned round only if that saves more than this.
LEAST_GAIN_M = 0.5


def _metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Haversine distances between positions in radians, (latitude, longitude) in the last axis."""
    half = np.sin((b - a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]))


def loop_length(loop: np.ndarray) -> float:
    return float(_metres(loop, np.roll(loop, -1, axis=0)).sum())


def shorten(loop: np.ndarray) -> np.ndarray:
    """The order in which to visit the positions of a closed loop, the first of which stays first.

    Parts of the loop are turned round while that shortens it.  One edge at a
    time is compared with all later ones, so memory grows with the stops only.
    """
    order, shorter = np.arange(len(loop)), True
    while shorter:
        shorter = False
        for i in range(len(loop) - 1):
            here = loop[order]
            after = np.roll(here, -1, axis=0)
            ends, next_ends = here[i + 1:], after[i + 1:]
            gain = _metres(here[i], here[i + 1]) + _metres(ends, next_ends) - _metres(here[i], ends) - _metres(here[i + 1], next_ends)
            best = int(gain.argmax())
            if gain[best] > LEAST_GAIN_M:
                order[i + 1:i + best + 2] = order[i + 1:i + best + 2][::-1]
                shorter = True
    return order


def route_stop_plan(timeline: DataFrame) -> DataFrame:
    """Per route with a return row and at least one stop: the loop driven, and a shorter one.

    A stop is a manifest with a position among the route's field events.  The
    loop begins and ends at the hub the route returns to.  The plan starts from
    the order driven, so it is never longer; no part of it can be turned round
    to save a metre.  One row holds the stops of one route, which are those a
    single vehicle makes between leaving a hub and returning.
    """
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    stop = F.col("event_type").isin("2", "25") & placed
    back = F.col("event_type") == "retorno_cdd"
    # One row per manifest before the lists are built: a manifest with many orders is one stop.
    stops = timeline.where(stop | back).groupBy("route_id", back.alias("back"), "manifest_id").agg(
        F.min(F.struct("seq", "lat", "lon")).alias("at"))
    routes = stops.groupBy("route_id").agg(
        F.max(F.when(F.col("back"), F.struct("at.lat", "at.lon"))).alias("hub"),
        F.array_sort(F.collect_list(F.when(~F.col("back"), F.struct("at.seq", "manifest_id", "at.lat", "at.lon")))).alias("stops"),
    ).where(F.col("hub").isNotNull() & (F.size("stops") > 0)).select(
        "route_id", F.col("stops.manifest_id").alias("names"),
        F.concat(F.array("hub.lat"), F.col("stops.lat")).alias("lat"), F.concat(F.array("hub.lon"), F.col("stops.lon")).alias("lon"))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for route, names, lat, lon in batch.itertuples(index=False):
                loop = np.radians(np.column_stack([lat, lon]).astype(float))
                order = shorten(loop)
                rows.append((route, len(names), loop_length(loop), [names[k - 1] for k in order[1:]], loop_length(loop[order])))
            yield pd.DataFrame(rows, columns=["route_id", "stops", "driven_m", "plan", "planned_m"])

    return routes.mapInPandas(plan, "route_id string, stops bigint, driven_m double, plan array<string>, planned_m double")
