"""Shorter loops through the stops of a route."""

from itertools import permutations

import numpy as np

from routekit.operators.stop_plan import loop_length, route_stop_plan, shorten
from routekit.plans import jobs


def test_no_part_can_be_turned_round():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 8, 40):
        loop = np.radians(rng.uniform([-24, -47], [-23, -46], (n, 2)))
        order = shorten(loop)
        assert order[0] == 0 and sorted(order) == list(range(n))
        length = loop_length(loop[order])
        assert length <= loop_length(loop) + 1e-6
        for a in range(1, n):
            for b in range(a + 2, n + 1):
                other = np.r_[order[:a], order[a:b][::-1], order[b:]]
                assert loop_length(loop[other]) >= length - 1


def test_stops_on_a_circle_are_visited_around_it(spark):
    """Made-up routes: one with a return and a manifest of two orders, one without a return, one without stops."""
    angle = {"a": 1, "b": 4, "c": 2, "d": 5, "e": 3}
    at = {k: (float(np.sin(v)) / 10, float(np.cos(v)) / 10) for k, v in angle.items()}
    rows = [("r", i, "2", m, *at[m]) for i, m in enumerate("abacde", 1)]
    rows += [("r", 7, "25", "lost", 0.0, 0.0), ("r", 8, "2", "none", None, 1.0), ("r", 9, "retorno_cdd", "a", 0.0, 0.1)]
    rows += [("open", 1, "2", "a", *at["a"]), ("idle", 1, "retorno_cdd", "x", 0.0, 0.1)]
    found = route_stop_plan(spark.createDataFrame(
        rows, "route_id string, seq int, event_type string, manifest_id string, lat double, lon double")).collect()
    assert [(r.route_id, r.stops) for r in found] == [("r", 5)]
    length = lambda names: loop_length(np.radians([(0.0, 0.1), *(at[k] for k in names)]))
    assert abs(found[0].driven_m - length("abcde")) < 1e-6
    assert abs(found[0].planned_m - min(map(length, permutations("abcde")))) < 1


def test_every_returning_route_has_a_plan(spark, data_dir):
    found = jobs.route_stop_plan(spark, f"{data_dir}/sf0.001").toPandas()
    assert len(found) and found.route_id.is_unique
    assert (found.planned_m <= found.driven_m + 1e-6).all()
    assert all(len(set(p)) == len(p) == n for p, n in zip(found.plan, found.stops))
