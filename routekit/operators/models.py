"""Learned views of the field events: delivery service areas and rejection risk."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.functions.codes import trimmed
from routekit.functions.geo import haversine_m
from routekit.operators.ranking import top_k
from routekit.session import store


def delivery_points(deliveries_wide: DataFrame) -> DataFrame:
    """Distinct delivery positions with a usable GPS fix, keyed by manifest and order, with the order's hub."""
    return (deliveries_wide.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                                  & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
            .select("hub_id", "manifest_id", "order_id", "lat", "lon").distinct())


def _nearest(positions: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Attach each position's nearest centre: cluster (its number, from 1), center_lat and center_lon; positions of hubs without centres are left out.

    ``centers`` has a (lat, lon) row for each cluster of a hub, NaN where it has none.
    """
    hubs = np.array(sorted(centers), dtype=np.int64)
    lat, lon = np.stack([centers[h] for h in hubs.tolist()] or [np.empty((0, 2))]).transpose(2, 1, 0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(hubs) else ():
            hub = batch.column("hub_id").to_numpy()
            at = np.minimum(np.searchsorted(hubs, hub), len(hubs) - 1)
            known = hubs[at] == hub
            batch, at = batch.filter(pa.array(known)), at[known]
            own_lat, own_lon = [batch.column(c).to_numpy() for c in ("lat", "lon")]
            distance = (lat[:, at] - own_lat) ** 2 + ((lon[:, at] - own_lon) * np.cos(np.radians(own_lat))) ** 2
            nearest = np.where(np.isnan(distance), np.inf, distance).argmin(axis=0)
            yield (batch.append_column("cluster", pa.array((nearest + 1).astype(np.int32)))
                   .append_column("center_lat", pa.array(lat[nearest, at])).append_column("center_lon", pa.array(lon[nearest, at])))

    return positions.mapInArrow(work, "hub_id bigint, lat double, lon double, n bigint, cluster int, center_lat double, center_lon double")


SETTLED_DEGREES = 1e-6
# A centre whose deliveries stay the same moves by less than this, as sums are rounded differently.
ROUNDED_DEGREES = 1e-10


def _moved_to(positions: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The means of the positions nearest to each centre, as the next centres."""
    means = _nearest(positions, centers).groupBy("hub_id", "cluster").agg(*[F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in ("lat", "lon")])
    found = {hub: np.full_like(old, np.nan) for hub, old in centers.items()}
    for hub, cluster, *mean in means.collect():
        found[hub][cluster - 1] = mean
    return found


def delivery_hotspot_clusters(deliveries_wide: DataFrame, k: int = 6) -> DataFrame:
    """Per order hub, k-means clusters of delivery positions as service areas.

    Lloyd's algorithm: start from the k points of each hub
    with the smallest hash of (manifest, order) (deterministic), then
    alternate nearest-centre assignment and per-cluster averaging until no
    centre moves by more than about a decimetre.  Deliveries at one position are a
    single row with their number, and a hub is left alone once all its deliveries
    stay in their clusters.  Points are never gathered per hub; only the centres, k for
    each hub, pass between the rounds.  Returns one row per (hub_id, cluster) with the centre, the
    number of deliveries and their mean and maximum distance to the centre.
    """
    pts = store(delivery_points(deliveries_wide).where(F.col("hub_id").isNotNull()), "delivery_points")
    positions = store(pts.groupBy(F.col("hub_id").cast("bigint").alias("hub_id"), "lat", "lon").agg(F.count(F.lit(1)).alias("n")), "positions")
    seeded = pts.withColumn("_h", F.xxhash64("manifest_id", "order_id"))
    seeds = top_k(seeded, ["hub_id"], [F.col("_h").asc(), F.col("manifest_id"), F.col("order_id")], k, rank_col="cluster", tiebreak="manifest_id")
    centers: dict[int, np.ndarray] = {}
    for hub, cluster, lat, lon in seeds.select("hub_id", "cluster", "lat", "lon").collect():
        centers.setdefault(hub, np.full((k, 2), np.nan))[cluster - 1] = lat, lon
    moving, settled = centers, not centers
    while not settled:
        found = _moved_to(positions, moving)
        moves = {hub: np.nanmax(np.abs(new - moving[hub]), initial=0.0) for hub, new in found.items()}
        centers = centers | found
        moving = {hub: found[hub] for hub, move in moves.items() if move > ROUNDED_DEGREES}
        settled = max(moves.values()) <= SETTLED_DEGREES
    d = _nearest(positions, centers).withColumn(
        "_d", haversine_m(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon")))
    return d.groupBy(F.col("hub_id").cast(pts.schema["hub_id"].dataType).alias("hub_id"), "cluster", "center_lat", "center_lon").agg(
        F.sum("n").alias("deliveries"), (F.sum(F.col("_d") * F.col("n")) / F.sum("n")).alias("mean_distance_m"), F.max("_d").alias("max_distance_m"))


FOLDS = 5


def rejection_pairs(occurrences_wide: DataFrame, tickets: DataFrame) -> DataFrame:
    """Occurrence-ticket pairs on the same day with their features; ``rejected`` is NULL where the ticket is undecided.

    All pairs of an order share a fold, so repeated tickets never stand on both sides of a fit.
    """
    t = tickets.where(F.col("created_at").isNotNull()).select(
        "order_id", F.to_date("created_at").alias("_day"), "rejected", "created_at",
        F.coalesce(F.lower(trimmed("category")), F.lit("unknown")).alias("category"))
    o = occurrences_wide.select("manifest_id", "order_id", "hub_id", "event_ts", "event_user", "lat", "lon",
                                F.to_date("event_ts").alias("_day"))
    return (o.join(t, ["order_id", "_day"]).drop("_day")
            .withColumn("hour", F.hour("event_ts").cast("string"))
            .withColumn("weekday", F.dayofweek("event_ts").cast("string"))
            .withColumn("delay_hours", (F.unix_timestamp("created_at") - F.unix_timestamp("event_ts")) / 3600.0)
            .withColumn("gps_ok", (F.col("lat").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))).cast("double"))
            .withColumn("hub", F.col("hub_id").cast("string"))
            .withColumn("driver", F.coalesce(trimmed("event_user"), F.lit("unknown")))
            .withColumn("label", F.col("rejected").cast("double"))
            .withColumn("fold", F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).cast("int")))


def occurrence_rejection_model(occurrences_wide: DataFrame, tickets: DataFrame) -> DataFrame:
    """The chance that the ticket of a failed attempt is rejected, for every occurrence-ticket pair, decided or not.

    A logistic regression on ticket category, order hub, driver, hour and weekday
    of the attempt, ticket delay and GPS quality.  It is fitted once for each fold,
    on the decided pairs of the other folds, and scores the pairs of its own: no
    pair is scored by a model that knows its order's outcome.  Categories are hashed, so no list
    of drivers is gathered.  Where the other folds hold no decided pair,
    ``p_rejected`` and ``predicted`` are NULL.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    pairs = store(rejection_pairs(occurrences_wide, tickets), "rejection_pairs")
    decided = pairs.where(F.col("label").isNotNull())
    sizes = {r.fold: r["count"] for r in decided.groupBy("fold").count().collect()}
    hashed = FeatureHasher(inputCols=["category", "hub", "driver", "hour", "weekday", "delay_hours", "gps_ok"], outputCol="features",
                           numFeatures=1 << 16)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    known = ["manifest_id", "order_id", "created_at", "category", "hub_id", "event_user", "rejected"]
    scored = []
    for fold in range(FOLDS):
        own = pairs.where(F.col("fold") == fold)
        if sum(sizes.values()) == sizes.get(fold, 0):
            scored.append(own.select(*known, F.lit(None).cast("double").alias("p_rejected"), F.lit(None).cast("int").alias("predicted")))
            continue
        model = Pipeline(stages=[hashed, regression]).fit(decided.where(F.col("fold") != fold))
        scored.append(model.transform(own).select(*known, vector_to_array("probability")[1].alias("p_rejected"),
                                                  F.col("prediction").cast("int").alias("predicted")))
    return reduce(DataFrame.unionByName, scored)
