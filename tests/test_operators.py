"""Operators checked against brute-force versions on small made-up data."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routekit.operators.ranking import next_row, rank_within, top_k
from routekit.operators.skew import hot_keys, salted_join


def test_rank_within_matches_window_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}", rnd.randrange(50), rnd.choice([None, 1, 2]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(7)
    order = [F.col("t").asc(), F.col("v").asc_nulls_last()]
    got = rank_within(df, "k", order, "rn").toPandas()
    # Rows tying on every order column are identical, so compare the multiset per (k, rn).
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).toPandas()
    key = ["k", "rn", "t", "v"]
    assert got[key].sort_values(["k", "rn"]).astype(str).values.tolist() == \
        want[key].sort_values(["k", "rn"]).astype(str).values.tolist()


@pytest.fixture
def small_partitions(spark):
    """Without Spark's joining of small partitions, which would put all rows of a test into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_manifest_is_numbered_by_several_tasks(spark, small_partitions):
    """Made-up events: most rows of the route come from one manifest, so they share one time."""
    from routekit import schemas
    from routekit.operators.timeline import sequence_timeline
    from routekit.session import stored

    at = dt.datetime(2026, 1, 10, 9)
    rows = [(None, None, "R1", "u", 1, "big", i, at, "u", None, None, "2", "entrega", None, 0) for i in range(4000)]
    rows += [(None, None, f"R{i % 5}", "u", 1, f"m{i}", i, at + dt.timedelta(minutes=i - 50), "u", None, None, "25", "ocorrencia", 0, 0) for i in range(100)]
    found = sequence_timeline(spark.createDataFrame(rows, schemas.TIMELINE).drop("seq").repartition(3)).toPandas()
    for _, route in found.groupby("route_id"):
        route = route.sort_values("seq")
        assert route.seq.tolist() == list(range(1, len(route) + 1))
        assert route[["event_ts", "event_type", "order_id"]].apply(tuple, axis=1).is_monotonic_increasing
    parts = spark.read.parquet(stored[-1]).where("manifest_id = 'big'").groupBy("_pid").count().toPandas()
    assert parts["count"].max() < 2500


def test_next_row_pairs_consecutive_rows(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("a", 3, 35), ("b", 1, 5)], "k string, r int, x int")
    got = sorted((r.k, r.r, r.next_x) for r in next_row(df, "k", "r", ["x"]).collect())
    assert got == [("a", 1, 20), ("a", 2, 35)]


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["g1", "g2", "g3"]), f"id{i}", rnd.randrange(30)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id string, score int")
    got = top_k(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 5, buckets=8, tiebreak="id").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "score"]).sort_values(["g", "score", "id"], ascending=[True, False, True])
    want = pdf.groupby("g").head(5)
    assert sorted(zip(got.g, got.id)) == sorted(zip(want.g, want.id))
    assert sorted(got["rank"]) == sorted([1, 2, 3, 4, 5] * 3)


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(400)] + [(f"k{i % 7}", i) for i in range(100)],
                                "key string, v int")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"S{i}") for i in range(7)], "key string, s string")
    hot = hot_keys(big, "key", 0.1, 10)
    assert [r.key for r in hot.collect()] == ["hot"]
    got = salted_join(big, small, "key", hot, 8, salt_cols=["v"]).toPandas()
    want = big.join(small, "key").toPandas()
    assert sorted(map(tuple, got[["key", "v", "s"]].values)) == sorted(map(tuple, want[["key", "v", "s"]].values))


def test_handoff_groups_match_union_find(spark):
    from routekit.operators.graph import route_handoff_groups

    rnd = random.Random(11)
    edges = sorted({(f"r{rnd.randrange(60):02d}", rnd.randrange(80)) for _ in range(90)})
    df = spark.createDataFrame(edges, "route_id string, order_id bigint")
    got = {r.route_id: (r.group_id, r.group_size) for r in route_handoff_groups(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for r, o in edges:
        find(r)
        if o in by_order:
            a, b = find(r), find(by_order[o])
            parent[max(a, b)] = min(a, b)
        else:
            by_order[o] = r
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    want = {r: (min(m), len(m)) for m in groups.values() for r in m}
    assert got == want


def test_hotspot_clusters_match_numpy_lloyd(spark):
    from routekit.operators.models import delivery_hotspot_clusters

    rnd = random.Random(5)
    rows = []
    for h in (1, 2):
        for i in range(120):
            cx, cy = rnd.choice([(-23.0, -46.0), (-23.3, -46.4), (-22.8, -46.9)])
            rows.append((h, f"M{h}_{i}", i, cx + rnd.gauss(0, 0.02), cy + rnd.gauss(0, 0.02)))
    df = spark.createDataFrame(rows, "hub_id long, manifest_id string, order_id long, lat double, lon double")
    got = delivery_hotspot_clusters(df, k=3).toPandas()
    seeds = (df.withColumn("_h", F.xxhash64("manifest_id", "order_id")).toPandas())
    for h in (1, 2):
        pts = seeds[seeds.hub_id == h].sort_values(["_h", "manifest_id", "order_id"])
        c = pts[["lat", "lon"]].values[:3].copy()
        xy = pts[["lat", "lon"]].values
        for _ in range(100):
            scale = np.cos(np.radians(xy[:, 0]))[:, None]
            d = (c[None, :, 0] - xy[:, None, 0]) ** 2 + ((c[None, :, 1] - xy[:, None, 1]) * scale) ** 2
            lab = d.argmin(axis=1)
            c = np.array([xy[lab == j].mean(axis=0) for j in range(3)])
        mine = got[got.hub_id == h].sort_values("center_lat")[["center_lat", "center_lon"]].values
        ref = c[np.argsort(c[:, 0])]
        assert np.allclose(mine, ref, atol=1e-5)
        assert got[got.hub_id == h].deliveries.sum() == 120


def test_hotspot_clusters_assign_each_position_once_until_its_hub_settles(spark, monkeypatch):
    from routekit.operators import models

    rnd = random.Random(6)
    # Hub 1 delivers at two places only, hub 2 all over a town; five orders at every position.
    places = [(1, -23.0, -46.0), (1, -23.3, -46.4)] + [(2, rnd.uniform(-23, -22), rnd.uniform(-47, -46)) for _ in range(60)]
    rows = [(h, f"M{i}", 5 * i + j, lat, lon) for i, (h, lat, lon) in enumerate(places) for j in range(5)]
    df = spark.createDataFrame(rows, "hub_id long, manifest_id string, order_id long, lat double, lon double")
    seen, nearest = [], models._nearest
    monkeypatch.setattr(models, "_nearest", lambda positions, centers: seen.append((positions.count(), set(centers))) or nearest(positions, centers))
    got = models.delivery_hotspot_clusters(df, k=2).toPandas()
    assert {n for n, _ in seen} == {len(places)}
    *rounds, last = [hubs for _, hubs in seen]
    assert rounds[0] == last == {1, 2} and rounds[-1] == {2}
    assert got.groupby("hub_id").deliveries.sum().to_dict() == {1: 10, 2: 300}


def test_hotspot_clusters_of_no_deliveries(spark):
    from routekit.operators.models import delivery_hotspot_clusters

    nowhere = spark.createDataFrame([(1, "M1", 1, 0.0, 0.0)], "hub_id long, manifest_id string, order_id long, lat double, lon double")
    assert delivery_hotspot_clusters(nowhere).count() == 0


def test_approx_distinct_within_tolerance(spark, data_dir):
    from compare import duck_over
    from routekit.plans import jobs

    folder = f"{data_dir}/sf0.01"
    got = jobs.approx_distinct_orders_hub_day(spark, folder).toPandas()
    sql = """
    WITH e AS (SELECT order_id, hub_id FROM shipment_orders
               WHERE lower(trim(order_type)) <> 'nfduplicada' AND lower(trim(status)) NOT IN ('cancelado', 'nadacoletado')
                 AND hub_id <> 44)
    SELECT e.hub_id, CAST(s.scanned_at AS DATE) AS day, count(DISTINCT e.order_id) AS orders
    FROM scans s JOIN parcels p ON p.label = s.label JOIN parcel_orders po ON po.parcel_id = p.parcel_id
    JOIN e ON e.order_id = po.order_id WHERE s.scanned = 1 GROUP BY 1, 2"""
    want = duck_over(folder).execute(sql).df()
    got["day"] = pd.to_datetime(got["day"])
    want["day"] = pd.to_datetime(want["day"])
    m = got.merge(want, on=["hub_id", "day"], how="outer", suffixes=("_a", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m.orders_a - m.orders_e).abs() <= 0.05 * m.orders_e).all()


def rejection_rows(n, reject):
    """Made-up attempts with a ticket each; one in ten is undecided."""
    draw = random.Random(4)
    at = dt.datetime(2026, 1, 10, 9)
    occurrences, tickets = [], []
    for i in range(n):
        driver, category = f"d{draw.randrange(30)}", draw.choice(["Avaria", " avaria", "Ausente", None])
        occurrences.append((f"m{i}", i, draw.randrange(5), at, driver, 1.0, 1.0))
        tickets.append((i, at + dt.timedelta(hours=2), None if i % 10 == 0 else int(reject(driver, category)), category))
    return occurrences, tickets


def rejection_scores(spark, occurrences, tickets):
    from routekit.operators.models import occurrence_rejection_model
    from routekit.schemas import TICKETS

    table = spark.createDataFrame(occurrences, "manifest_id string, order_id bigint, hub_id bigint, event_ts timestamp_ntz, event_user string, lat double, lon double")
    return occurrence_rejection_model(table, spark.createDataFrame(tickets, TICKETS)).toPandas()


def test_rejection_model_finds_a_known_pattern(spark):
    """Damage claims of even drivers are rejected, and no others."""
    pattern = lambda driver, category: (category or "").strip().lower() == "avaria" and int(driver[1:]) % 2 == 0
    occurrences, tickets = rejection_rows(3000, pattern)
    got = rejection_scores(spark, occurrences, tickets)
    assert sorted(got.order_id) == list(range(3000)) and got.rejected.isna().sum() == 300
    want = {i: pattern(o[4], t[3]) for i, (o, t) in enumerate(zip(occurrences, tickets))}
    truth = got.order_id.map(want)
    for part in (got.rejected.isna(), got.rejected.notna()):
        ranks = got.p_rejected[part].rank()
        wins = truth[part]
        auc = (ranks[wins].sum() - wins.sum() * (wins.sum() + 1) / 2) / (wins.sum() * (~wins).sum())
        assert auc > 0.9


def test_rejection_model_without_decisions(spark):
    occurrences, tickets = rejection_rows(1, lambda *_: True)
    assert rejection_scores(spark, occurrences, tickets).p_rejected.isna().all()
    assert len(rejection_scores(spark, [], [])) == 0
