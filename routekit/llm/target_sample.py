"""A sample of documents that follows the word use of a set of target texts.

Runs of one to three words are counted in hashed buckets, over the whole corpus
and over the target texts.  The log ratio of a bucket's two frequencies is its
gain, and a document's weight is the sum of the gains of its word runs.  Random
noise, fixed by the document's id, is added to the weights, and the documents with
the highest sums are drawn: a sample without replacement by importance weight.

The lowest sum that is still drawn is found without sorting the corpus.  In each
round every partition names the median of the keys that remain in it.  The median
of those medians, each weighted by the keys behind it, has at least a quarter of
the remaining keys on either side, so that much is settled by one more count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.llm.rows import chunks
from routekit.llm.words import word_blocks
from routekit.operators.ranking import rank_within
from routekit.session import store


@dataclass(frozen=True)
class Draw:
    percent: int = 5
    min_words: int = 20
    buckets: int = 10_000
    seed: int = 42


# A-Z in lower case, and a blank for every ASCII character that is no letter or digit.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def run_buckets(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a text: the number of words, and the buckets of the runs of one to three words that end in the block.

    A run's hash is continued from that of the run without its last word.
    """
    before, one, two = 0, [], []  # words so far, 2 at most, and the hashes of the last word and the last two
    for words in word_blocks((text or b"").translate(WORD_BYTES)):
        if not words:
            continue
        further = [b" " + w for w in words]
        alone = list(map(crc32, words))
        pairs = list(map(crc32, further[max(0, 1 - before):], one + alone))
        triples = list(map(crc32, further[max(0, 2 - before):], two + pairs))
        before, one, two = min(2, before + len(words)), alone[-1:], (two + pairs)[-1:]
        yield len(words), np.array(alone + pairs + triples, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, column: str, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall in each bucket; one row a bucket reaches the driver."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in chunks(batches):
            for text in batch.column("text").to_pylist():
                for _, found in run_buckets(text, buckets):
                    counts += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int64()), "n": pa.array(counts[at], pa.int64())})

    counted = texts.select(F.col(f"`{column}`").cast("binary").alias("text")).mapInArrow(work, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's frequency in the target to that in the corpus, rounded down; one is added to every count."""
    every, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (every + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


LAST = (1 << 63) - 1
Key = tuple[int, int]


def _median(first: np.ndarray, second: np.ndarray) -> Key:
    """The lower median of pairs."""
    if not len(first):
        return 0, 0
    at = (len(first) - 1) // 2
    middle = np.partition(first, at)[at]
    ties = second[first == middle]
    at -= int((first < middle).sum())
    return int(middle), int(np.partition(ties, at)[at])


def kth_key(keys: DataFrame, k: int) -> Key:
    """The k-th smallest (first, second) pair of bigint columns without NULL, counting repeated pairs; k is from 1 to the number of rows.

    A partition sends the driver one row a round, whatever it holds.
    """

    def settle(low: Key, pivot: Key, high: Key):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = [np.zeros((2, 0), dtype=np.int64)]
            for batch in batches:
                a, b = (batch.column(i).to_numpy() for i in (0, 1))
                inside = ((a > low[0]) | (a == low[0]) & (b > low[1])) & ((a < high[0]) | (a == high[0]) & (b < high[1]))
                pairs.append(np.array([a[inside], b[inside]]))
            a, b = np.concatenate(pairs, axis=1)
            under, over = (a < pivot[0]) | (a == pivot[0]) & (b < pivot[1]), (a > pivot[0]) | (a == pivot[0]) & (b > pivot[1])
            numbers = [int(under.sum()), len(a) - int(under.sum()) - int(over.sum()), int(over.sum()), *_median(a[under], b[under]), *_median(a[over], b[over])]
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()) for n in numbers], names=list("nemabcd"))

        return np.array(keys.where(F.col("first").between(low[0], high[0])).select("first", "second")
                        .mapInArrow(work, ", ".join(f"{c} bigint" for c in "nemabcd")).collect(), dtype=np.int64).reshape(-1, 7)

    low, pivot, high = (-LAST - 1, -LAST - 1), (-LAST - 1, -LAST), (LAST, LAST)
    while True:
        found = settle(low, pivot, high)
        under, equal = int(found[:, 0].sum()), int(found[:, 1].sum())
        if under < k <= under + equal:
            return pivot
        if k <= under:
            high, sizes, medians = pivot, found[:, 0], found[:, 3:5]
        else:
            low, sizes, medians, k = pivot, found[:, 2], found[:, 5:7], k - under - equal
        if not sizes.sum():
            return high  # only keys equal to the upper end are left
        order = np.lexsort((medians[:, 1], medians[:, 0]))
        half = np.searchsorted(np.cumsum(sizes[order]), (int(sizes.sum()) + 1) // 2)
        pivot = tuple(map(int, medians[order][half]))


def draw_like(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: list[str] | None = None,
              size: Draw = Draw()) -> DataFrame:
    """Weigh every document by its likeness to the ``target`` texts and draw a share of them.

    Returns the columns ``carry`` (all by default) as struct ``row``, beside
    n_features (word runs), weight, score (weight plus noise) and rank: 1, 2, 3 ...
    for the drawn documents from the highest score, ties to the smaller id, and
    NULL for the others.  Drawn are ``percent`` of the documents with at least
    ``min_words`` words, rounded down.  Words are letters, digits and all
    characters beyond ASCII.

    NULL and empty texts have weight 0.  Documents with a NULL id share one noise
    and come last among ties; repeated rows take part each for itself.  Without
    target texts, documents of common words weigh less.  ``target`` has the text
    column too.
    """
    gains = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(documents, text_column, size.buckets), bucket_counts(target, text_column, size.buckets)))

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for part in chunks([pa.RecordBatch.from_arrays([batch], names=["text"])]):
                for text in part.column("text").to_pylist():
                    blocks = [(n, len(runs), int(gains.value[runs].sum())) for n, runs in run_buckets(text, size.buckets)]
                    found.append([sum(column) for column in zip(*blocks)] or [0, 0, 0])
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in np.array(found, dtype=np.int64).reshape(-1, 3).T],
                                             names=["n_words", "n_features", "weight"])

    key = F.col(f"`{id_column}`").cast("bigint")
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{size.seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    carried = F.struct(*[F.col(f"`{c}`") for c in carry or documents.columns])
    weighed = store(documents.select(carried.alias("row"), F.coalesce(key, F.lit(LAST)).alias("second"), weigh(F.col(f"`{text_column}`").cast("binary")).alias("w"),
                                     F.floor(-1000 * F.log(-F.log(chance))).alias("noise"))
                    .select("row", "second", "w.*", (-F.col("w.weight") - F.col("noise")).alias("first")), "target_weights")
    able = F.col("n_words") >= size.min_words
    drawn = weighed.where(able).count() * size.percent // 100
    columns = ["row", "n_features", "weight", (-F.col("first")).alias("score")]
    if not drawn:
        return weighed.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    first, second = kth_key(weighed.where(able), drawn)
    wins = able & ((F.col("first") < first) | (F.col("first") == first) & (F.col("second") <= second))
    ranked = rank_within(weighed.where(wins).withColumn("all", F.lit(0)), "all", [F.col("first"), F.col("second")], "rank")
    # Repeated rows can tie with the last drawn one; those beyond the share are not drawn.
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(weighed.where(~wins).select(*columns, F.lit(None).cast("bigint").alias("rank"))))
