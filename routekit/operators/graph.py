"""Connected groups of routes that share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.config import DEFAULT, RouteConfig
from routekit.operators.components import connected_components
from routekit.operators.skew import hot_keys, salted_join
from routekit.sqlref import view


def route_handoff_groups(route_orders: DataFrame, cfg: RouteConfig = DEFAULT) -> DataFrame:
    """Connected components of the route graph, where routes sharing an order are linked.

    Every route of an order is linked to the least of them, which joins the
    same routes as linking all pairs would, with one link per row.  A group is
    named by its least route; a route that shares no order is a group of one.
    """
    rides = route_orders.select("route_id", "order_id").distinct()
    first = rides.groupBy("order_id").agg(F.min("route_id").alias("first_route"))
    groups = connected_components(rides.join(first, "order_id"), "route_id", "first_route")
    labels = (rides.select("route_id").distinct().join(groups, F.col("route_id") == F.col("node"), "left")
              .select("route_id", F.coalesce("component", "route_id").alias("label")).checkpoint(eager=True))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    big = hot_keys(labels.select("label"), "label", cfg.hot_key_share, cfg.hot_key_min_rows)
    return (salted_join(labels, sizes, "label", big, cfg.salt_buckets, salt_cols=["route_id"])
            .select("route_id", F.col("label").alias("group_id"), "group_size"))


ROUTE_HANDOFF_GROUPS_SQL = view("route_handoff_groups", """
WITH RECURSIVE e AS (SELECT DISTINCT route_id, order_id FROM route_orders),
links AS (SELECT DISTINCT a.route_id AS src, b.route_id AS dst FROM e a JOIN e b ON a.order_id = b.order_id),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
g AS (SELECT src AS route_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT route_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
""", "route_orders")
