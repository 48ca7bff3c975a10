"""Composed plans: the route report and the jobs built on it."""

from routekit.plans.route_plan import RoutePlan

__all__ = ["RoutePlan"]
