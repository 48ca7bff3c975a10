"""Packing a corpus into training batches with little padding.

Texts are cut into sequences of at most a model's context.  A histogram of
all lengths fixes the best bucket borders by dynamic programming, and batches
with a fixed budget of tokens form inside each bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routekit.llm.byte_tokens import token_counts
from routekit.llm.rows import chunks
from routekit.session import store


def best_borders(counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket borders (longest length of each) that need the least padding; ``counts[n]`` sequences have n tokens.

    With cost(i, j) as the padding of lengths i+1 to j in one bucket, the best
    split of lengths up to j into b buckets extends a best one into b - 1.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    n = np.r_[0, np.cumsum(counts[lengths])].astype(float)
    tokens = np.r_[0, np.cumsum(counts[lengths] * lengths)].astype(float)
    size = len(lengths)
    padding = np.where(np.arange(size + 1)[:, None] < np.arange(1, size + 1),
                       lengths * (n[1:] - n[:, None]) - (tokens[1:] - tokens[:, None]), np.inf)
    best = padding[0]
    cuts = []
    for _ in range(1, min(buckets, size)):
        total = np.r_[np.inf, best][:, None] + padding
        total[0] = np.inf
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    borders, j = [size - 1], size - 1
    for cut in reversed(cuts):
        j = int(cut[j]) - 1
        if j < 0:
            break
        borders.append(j)
    return lengths[sorted(set(borders))].tolist()


def sequences(documents: DataFrame, rank_file: str, context: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, start, n_tokens, block, place): spans of at most ``context`` tokens, numbered by length within a task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counts(rank_file)
        block = TaskContext.get().partitionId()
        before: Counter = Counter()
        for batch in chunks(batches):
            names, starts, lengths, places = [], [], [], []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                total = counter.count(text or "") + 1  # one more ends the text
                for start in range(0, total, context):
                    n = min(context, total - start)
                    names.append(name)
                    starts.append(start)
                    lengths.append(n)
                    places.append(before[n])
                    before[n] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, batch.column("doc_id").type), pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()),
                 pa.array([block] * len(names), pa.int32()), pa.array(places, pa.int64())],
                names=["doc_id", "start", "n_tokens", "block", "place"])

    rows = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, start bigint, n_tokens int, block int, place bigint")


def pack(documents: DataFrame, rank_file: str, context: int = 2048, buckets: int = 16, batch_tokens: int = 65_536,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every token of every text in a batch: (doc_id, start, n_tokens, bucket, batch, slot).

    A row is a sequence: ``n_tokens`` tokens of the text from ``start``, the end
    token included.  ``rank_file`` is a byte-level BPE vocabulary as ranks.  ``bucket`` is the length it is padded to, and a batch holds
    ``batch_tokens // bucket`` sequences of one bucket, in ``slot`` 0, 1 and so
    on; only the last batch of a bucket may hold fewer.  NULL and empty texts
    have the end token only.  Repeated rows and ids are packed one by one.

    Sequences get their place by counting: those of smaller length, those of
    earlier tasks and those before them in their task.  So no bucket is
    gathered or sorted anywhere.
    """
    if batch_tokens < context:
        raise ValueError("a batch must hold at least one sequence of full length")
    spark = documents.sparkSession
    found = store(sequences(documents, rank_file, context, id_column, text_column), "sequences")
    counts = found.groupBy("n_tokens", "block").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(context + 1, dtype=np.int64)
    for r in counts.groupBy("n_tokens").agg(F.sum("n").alias("n")).collect():  # one row a length
        histogram[r.n_tokens] = r.n
    borders = best_borders(histogram, buckets)
    places = []
    for low, high in zip([0, *borders], borders):
        shorter = 0
        for n in range(low + 1, high + 1):
            places.append((n, high, shorter))
            shorter += int(histogram[n])
    by_length = spark.createDataFrame(places, "n_tokens int, bucket int, shorter bigint")
    earlier = Window.partitionBy("n_tokens").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .join(F.broadcast(by_length), "n_tokens")  # at most one row for each length up to the context
               .select("n_tokens", "block", "bucket", (F.col("shorter") + F.col("earlier")).alias("first")))
    place, size = F.col("first") + F.col("place"), F.floor(F.lit(batch_tokens) / F.col("bucket"))
    return (found.join(offsets, ["n_tokens", "block"])
            .select("doc_id", "start", "n_tokens", "bucket", F.floor(place / size).alias("batch"), (place % size).cast("int").alias("slot")))
