"""Approximate aggregates for dashboards: sketch-based, combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.codes import hub_norm
from routekit.functions.time import seconds_between
from routekit.operators.manifests import label_orders
from routekit.sqlref import view


def approx_distinct_orders_hub_day(scans: DataFrame, parcels: DataFrame, parcel_orders: DataFrame,
                                   eligible: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Distinct eligible orders scanned per order hub and scan day, from HyperLogLog sketches.

    Sketches combine map-side, so no group needs a distinct shuffle.  With
    2**14 registers the error stays near one percent, and small groups are exact.
    """
    read = scans.where(F.col("scanned") == 1).select("label", F.to_date("scanned_at").alias("day")).distinct()
    lo = label_orders(parcels, parcel_orders, eligible).select("label", "order_id", "hub_id")
    return (read.join(lo, "label").groupBy("hub_id", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_registers)).alias("orders")))


def route_duration_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin hub: closed routes and approximate p50, p90 and p99 of route duration in seconds.

    percentile_approx keeps a bounded sketch per group; its rank error is at
    most routes / accuracy, so groups of fewer than ``accuracy`` routes are exact.
    """
    d = headers.where(F.col("closed_at").isNotNull()).select(
        hub_norm("origin_hub").alias("origin_hub"), seconds_between("opened_at", "closed_at").alias("_s"))
    q = d.groupBy("origin_hub").agg(
        F.count(F.lit(1)).alias("routes"),
        F.percentile_approx("_s", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("origin_hub", "routes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


ROUTE_DURATION_QUANTILES_SQL = view("route_duration_quantiles", """
WITH d AS (
  SELECT upper(trim(origin_hub)) AS origin_hub, date_diff('second', opened_at, closed_at) AS s
  FROM route_headers WHERE closed_at IS NOT NULL),
r AS (
  SELECT origin_hub, s, row_number() OVER (PARTITION BY origin_hub ORDER BY s) AS rk,
         count(*) OVER (PARTITION BY origin_hub) AS n FROM d)
SELECT origin_hub, any_value(n) AS routes,
       max(CASE WHEN rk = greatest(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN s END) AS p50,
       max(CASE WHEN rk = greatest(1, CAST(ceil(0.9 * n) AS BIGINT)) THEN s END) AS p90,
       max(CASE WHEN rk = greatest(1, CAST(ceil(0.99 * n) AS BIGINT)) THEN s END) AS p99
FROM r GROUP BY origin_hub
""", "route_headers")
