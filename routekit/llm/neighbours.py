"""Approximate nearest neighbours by Euclidean distance, with multi-probe p-stable hashing.

A hash projects a vector on a random normal direction and cuts the line into
slots of equal width, so near vectors often share a slot.  Several hashes
together name a bucket of a table, and there are a few tables.  A query visits
its own bucket and those beside it, in the order in which they are most likely
to hold a neighbour: a slot border close to the query's projection is crossed
before a distant one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routekit.llm.rows import whole_groups
from routekit.session import store

# Sides of one comparison: larger buckets are compared in pieces of this size.
ROWS, QUERIES = 20_000, 2_000


@dataclass(frozen=True)
class Search:
    tables: int = 4
    probes: int = 24
    max_hashes: int = 16
    # Vectors drawn to fit the hashes, and queries tried on them.
    sample: int = 8_000
    trials: int = 200
    recall: float = 0.97  # aimed at on the sample
    seed: int = 5


def perturbations(hashes: int, probes: int) -> np.ndarray:
    """The likeliest sets of moves, best first, as 0/1 rows over the 2 * hashes moves ranked by their border's distance.

    Ranks r and 2 * hashes - 1 - r are the two directions of one hash, so no
    set holds both.  A set's cost is the expected sum of squared distances.
    """
    m = hashes
    rank = np.arange(1, 2 * m + 1)
    near = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
    back = 2 * m + 1 - rank
    cost = np.where(rank <= m, near, 1 - back / (m + 1) + back * (back + 1) / (4 * (m + 1) * (m + 2)))
    found = [np.zeros(2 * m, dtype=np.int64)]
    heap = [(cost[0], (0,))] if m else []
    while heap and len(found) < probes:
        total, moves = heapq.heappop(heap)
        if all(2 * m - 1 - r not in moves for r in moves):
            row = np.zeros(2 * m, dtype=np.int64)
            row[list(moves)] = 1
            found.append(row)
        last = moves[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*moves[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*moves, last + 1)))
    return np.array(found)


@dataclass(frozen=True)
class Hashes:
    """Directions (tables, hashes, dimensions), offsets and slot width of all tables."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    mixers: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, dimensions: int, hashes: int, width: float, plan: Search) -> "Hashes":
        rng = np.random.default_rng(plan.seed)
        shape = (plan.tables if hashes else 1, hashes)
        return cls(rng.normal(size=(*shape, dimensions)), rng.random(shape), width,
                   rng.integers(1, 1 << 62, size=shape, dtype=np.int64) | 1, perturbations(hashes, plan.probes))

    def _slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table].T / self.width + self.offsets[table]

    def _names(self, slots: np.ndarray, table: int) -> np.ndarray:
        return (slots.astype(np.int64) * self.mixers[table]).sum(axis=-1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector (row) in each table (column)."""
        return np.stack([self._names(np.floor(self._slots(vectors, t)), t) for t in range(len(self.offsets))], axis=1)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets each vector visits, by table, likeliest first."""
        out = []
        for t in range(len(self.offsets)):
            exact = self._slots(vectors, t)
            slots = np.floor(exact)
            into = exact - slots
            order = np.argsort(np.concatenate([into, 1 - into], axis=1), axis=1)  # moves down, then moves up
            hashes = into.shape[1]
            steps = np.where(order < hashes, -1, 1)
            own = self._names(slots, t)
            change = steps * self.mixers[t][order % hashes] if hashes else np.zeros_like(order)
            out.append(own[:, None] + change @ self.moves.T)
        return np.stack(out, axis=1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The k nearest rows of each query but itself, as (query position, row position, distance); ties to smaller ids.

    A matrix product finds those that may be among them; their distances are then computed exactly.
    """
    rough = (queries**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1) - 2 * queries @ rows.T
    rough[query_ids[:, None] == row_ids] = np.inf
    if len(rows) > k:
        slack = 1e-9 * ((queries**2).sum(axis=1) + (rows**2).sum(axis=1).max())
        near = rough <= (np.partition(rough, k - 1, axis=1)[:, k - 1] + slack)[:, None]
    else:
        near = np.isfinite(rough)
    near &= np.isfinite(rough)
    q, r = np.nonzero(near)
    exact = np.concatenate([np.sqrt(((queries[q[i:i + 100_000]] - rows[r[i:i + 100_000]])**2).sum(axis=1))
                            for i in range(0, len(q), 100_000)] or [np.empty(0)])
    order = np.lexsort((row_ids[r], exact, q))
    q, r, exact = q[order], r[order], exact[order]
    first = np.searchsorted(q, q)
    best = np.arange(len(q)) - first < k
    return q[best], r[best], exact[best]


def fit(sample: np.ndarray, k: int, plan: Search) -> Hashes:
    """The most hashes, and so the smallest buckets, that still find nearly all neighbours within the sample."""
    dimensions = sample.shape[1] if sample.size else 0
    tried = sample[:plan.trials]
    ids = np.arange(len(sample))
    q, r, distance = nearest(tried, ids[:len(tried)], sample, ids, k) if len(sample) else (ids, ids, np.empty(0))
    width = 4 * float(np.median(distance)) if len(distance) and np.median(distance) > 0 else 1.0
    for hashes in range(plan.max_hashes, 0, -1):
        made = Hashes.of(dimensions, hashes, width, plan)
        if len(q) and np.mean((made.probes(tried)[q] == made.buckets(sample)[r][:, :, None]).any(axis=(1, 2))) >= plan.recall:
            return made
    return Hashes.of(dimensions, 0, width, plan)  # one bucket: every query meets every row


def usable(vector: str) -> str:
    return f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists({vector}, x -> x <> 0)"


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", plan: Search = Search()) -> DataFrame:
    """The k nearest other vectors found for each row that meets the SQL condition ``is_query``.

    Returns (query_id, rank from 1, vec_id, score), the Euclidean distance in
    double precision; ties go to the smaller id.  Vectors that are NULL, zero
    or hold NULL or non-finite numbers take no part, nor do rows with a NULL id
    or with another length than the first of the sample.  The hashes are fitted
    on a sample of bounded size; every row is indexed.  Rows that repeat an id count
    as one vector in several places, of which the nearest counts.

    Buckets are compared in pieces of bounded size, so one that holds a third
    of all rows becomes many tasks.  A query that meets fewer than k others in
    its buckets, as one far from all rows does, is compared with all rows in
    the same pieces.
    """
    rows = (vectors.where(f"`{id_column}` IS NOT NULL AND {usable(f'`{vector_column}`')}")
            .select(F.col(f"`{id_column}`").cast("bigint").alias("vec_id"), F.col(f"`{vector_column}`").cast("array<double>").alias("v"),
                    F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")))
    drawn = rows.select("v").orderBy(F.xxhash64("vec_id", F.lit(plan.seed)), "vec_id").limit(plan.sample).collect()
    dimensions = len(drawn[0].v) if drawn else 0
    sample = [r.v for r in drawn if len(r.v) == dimensions]
    hashes = fit(np.array(sample, dtype=float).reshape(len(sample), dimensions), k, plan)
    shared = vectors.sparkSession.sparkContext.broadcast(hashes)
    schema = "bucket bigint, tab int, asks boolean, id bigint, v array<float>"
    single = vectors.schema[vector_column].dataType.elementType.simpleString() == "float"
    schema = schema if single else schema.replace("float", "double")
    kind = pa.float32() if single else pa.float64()

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                values, ids = matrix(part.column("v")), part.column("vec_id").to_numpy()
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                own = shared.value.buckets(values)
                visited = shared.value.probes(values[asks])
                tables = own.shape[1]
                for side, at, buckets in ((False, np.arange(len(ids)), own[:, :, None]), (True, np.flatnonzero(asks), visited)):
                    each = buckets.shape[1] * buckets.shape[2]
                    which = np.repeat(at, each)
                    if not len(which):
                        continue
                    flat = pa.array(values[which].ravel(), kind)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(buckets.ravel()), pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), buckets.shape[2]), len(at))),
                        pa.array(np.full(len(which), side)), pa.array(ids[which]),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(which) + 1, dtype=np.int32) * values.shape[1]), flat)],
                        names=["bucket", "tab", "asks", "id", "v"])

    placed = store(rows.where(F.size("v") == dimensions).mapInArrow(place, schema), "buckets")
    group = ["tab", "bucket", "piece", "ask_piece"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, group):
            asks = part.column("asks").to_numpy(zero_copy_only=False)
            ids, values = part.column("id").to_numpy(), matrix(part.column("v"))
            for start in range(0, int(asks.sum()), 200):
                at = np.flatnonzero(asks)[start:start + 200]
                q, r, distance = nearest(values[at], ids[at], values[~asks], ids[~asks], k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at][q]), pa.array(ids[~asks][r]), pa.array(distance)],
                                                 names=["query_id", "vec_id", "score"])

    def meet(placed: DataFrame) -> DataFrame:
        """The k nearest rows of each query in each bucket."""
        sizes = (placed.groupBy("tab", "bucket").agg(F.count_if(~F.col("asks")).alias("n"), F.count_if("asks").alias("n_asks"))
                 .where("n > 0 AND n_asks > 0")
                 .select("tab", "bucket", F.ceil(F.col("n") / ROWS).cast("int").alias("pieces"), F.ceil(F.col("n_asks") / QUERIES).cast("int").alias("ask_pieces")))
        own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        met = placed.join(sizes, ["tab", "bucket"])
        columns = [*group, "asks", "id", "v"]
        pairs = (met.where("asks").withColumn("ask_piece", own("ask_pieces")).withColumn("piece", every("pieces")).select(columns)
                 .unionByName(met.where("NOT asks").withColumn("piece", own("pieces")).withColumn("ask_piece", every("ask_pieces")).select(columns)))
        return (pairs.repartition(*group).sortWithinPartitions(*group)
                .mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
                .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))

    found = store(meet(placed), "neighbours")
    one = rows.where(F.size("v") == dimensions).select(F.lit(0).cast("bigint").alias("bucket"), F.lit(0).alias("tab"), "asks", F.col("vec_id").alias("id"),
                                                       F.col("v").cast(placed.schema["v"].dataType).alias("v"))
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = store(one.where("asks").join(enough, F.col("id") == F.col("query_id"), "left_anti"), "short_queries")
    if not short.isEmpty():
        found = (found.join(short.select("id").distinct(), F.col("query_id") == F.col("id"), "left_anti")
                 .unionByName(meet(short.unionByName(one.withColumn("asks", F.lit(False))))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
