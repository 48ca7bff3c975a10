"""Quality classification by importance resampling.

Two generative models over hashed words and word pairs are counted, one over
raw text and one over good text.  The ratio of a text's probabilities under
them is its importance weight.  A sample without replacement, drawn by these
weights, then follows the good texts.

Both models learn from the same labelled documents: all of them stand for the
raw text.  So a language or source that happens to be rare among the labels is
as rare in both, and does not count as a sign of quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.llm.rows import ROW, chunks, unwrapped, wrapped
from routekit.session import store


BAD, GOOD = 1, 2


@dataclass(frozen=True)
class Resampling:
    slots: int = 1 << 18
    # Labelled texts to learn from, chosen by a hash of their id.
    examples: int = 100_000
    # Expected counts below this say little: the ratio of such a slot stays near one.
    prior: float = 20.0
    seed: int = 11
    remembered_words: int = 200_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = crc32(word)
        return found


class Slots:
    """Slots of the words and word pairs of texts, with A-Z in lower case and ASCII white space between words."""

    def __init__(self, size: Resampling):
        self.size, self.hashes = size, _Hashes()

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All slots of the texts one after the other, and where each text starts."""
        if len(self.hashes) > self.size.remembered_words:
            self.hashes.clear()
        words, counts = [], []
        for text in texts:
            found = text.lower().split() if text else []
            words.extend(map(self.hashes.__getitem__, found))
            counts.append(len(found))
        one = np.array(words, dtype=np.uint64)
        pair = (one * np.uint64(0x9E3779B1) + np.roll(one, -1)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)
        if not len(one):
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        ends = np.cumsum(counts, dtype=np.int64)
        both = np.empty(2 * len(one), dtype=np.int64)
        both[::2], both[1::2] = one % np.uint64(self.size.slots), pair % np.uint64(self.size.slots)
        last = ends[np.array(counts, dtype=np.int64) > 0] - 1
        both[2 * last + 1] = both[2 * last]  # the last word has no pair and counts once more instead
        return both, 2 * np.r_[0, ends[:-1]].astype(np.int64)


@dataclass(frozen=True)
class Examples:
    """Labelled ids in ascending order, each BAD or GOOD."""

    ids: np.ndarray
    labels: np.ndarray

    def of(self, ids: pa.Array) -> np.ndarray:
        """The label of each id; 0 where there is none."""
        if not len(self.ids):
            return np.zeros(len(ids), dtype=np.int64)
        wanted = ids.fill_null(-1 << 63).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(self.ids, wanted), len(self.ids) - 1)
        return np.where(self.ids[at] == wanted, self.labels[at], 0)


def slot_ratios(texts: DataFrame, examples: Broadcast, size: Resampling) -> np.ndarray:
    """Log of each slot's probability in good text over that in raw text; ``texts`` has columns id and text.

    A text to be scored must not have taught the models, so one occurrence is
    left out: row 0 is for texts without a label, row 1 for bad and row 2 for
    good ones.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size.slots), dtype=np.int64)
        slots = Slots(size)
        for batch in chunks(batches):
            labels = examples.value.of(batch.column("id"))
            found, starts = slots.of(batch.column("text").filter(pa.array(labels > 0)).to_pylist())
            counts[0] += np.bincount(found, minlength=size.slots)
            good = np.repeat(labels[labels > 0] == GOOD, np.diff(np.r_[starts, len(found)]))
            counts[1] += np.bincount(found[good], minlength=size.slots)
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"slot": pa.array(at, pa.int64()), "n": pa.array(counts[0][at], pa.int64()),
                                          "n_good": pa.array(counts[1][at], pa.int64())})

    found = (texts.mapInArrow(work, "slot bigint, n bigint, n_good bigint")
             .groupBy("slot").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toPandas())  # a row a slot at most
    n, good = np.zeros(size.slots), np.zeros(size.slots)
    n[found["slot"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=float)
    good[found["slot"].to_numpy(dtype=np.int64)] = found["n_good"].to_numpy(dtype=float)
    share = good.sum() / max(n.sum(), 1.0)
    return np.log((np.maximum([good, good, good - 1], 0) + size.prior) / (np.maximum([n, n - 1, n - 1], 0) * share + size.prior))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, exactly, by counting in ever narrower bins; only the counts reach the driver."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / 1000
        if low + width == low:
            break
        inside = values.where(F.col(column).between(low, high))
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = (inside.groupBy(at.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("at")).collect())
        for b in bins:
            if above + b.n >= k:
                break
            above += b.n
        low, high = b.low, b.high
    return low


def weigh(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          size: Resampling = Resampling()) -> DataFrame:
    """Every document with ``log_weight``, its log importance weight, and ``kept``.

    Returns all columns as struct ``row`` beside those two.  ``labels`` holds
    (doc_id, quality), 1 for good.  The sample is drawn by Gumbel top-k: each
    log weight gets random noise, fixed by the document's id and text, and
    the largest k are kept, with ties at the border.  k is the sum of the
    weights cut at one: the number of documents that look at least as likely
    among good ones, as texts unlike them hardly count.  NULL and empty texts
    have weight one.  Without known good documents all weights are one and all
    documents are kept.
    """
    known = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size.examples).toPandas().sort_values("doc_id"))
    session = documents.sparkSession.sparkContext
    examples = session.broadcast(Examples(known["doc_id"].to_numpy(dtype=np.int64), np.where(known["quality"] == 1, GOOD, BAD)))
    key, text = F.col(f"`{id_column}`").cast("bigint"), F.col(f"`{text_column}`")
    shared = session.broadcast(slot_ratios(documents.select(key.alias("id"), text.cast("binary").alias("text")), examples, size))

    @F.arrow_udf("double")
    def log_weight(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        slots = Slots(size)
        for ids, texts in parts:
            sums = []
            for part in chunks([pa.RecordBatch.from_arrays([ids, texts], names=["id", "text"])]):
                found, starts = slots.of(part.column("text").to_pylist())
                label = np.repeat(examples.value.of(part.column("id")), np.diff(np.r_[starts, len(found)]))
                total = np.r_[0.0, np.cumsum(shared.value[label, found])]
                sums.append(total[np.r_[starts[1:], len(found)]] - total[starts])
            yield pa.array(np.concatenate(sums) if sums else [], pa.float64())

    chance = (F.pmod(F.xxhash64(F.lit(size.seed), key, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = store(wrapped(documents, log_weight=log_weight(key, text.cast("binary")), noise=-F.log(-F.log(chance))), "weights")
    weighed = weighed.withColumn("rank_key", F.col("log_weight") + F.col("noise"))
    looks_good = weighed.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0]
    if looks_good is None:
        return weighed.select(ROW, "log_weight", F.lit(True).alias("kept"))
    limit = kth_largest(weighed, "rank_key", max(1, round(looks_good)))
    return weighed.select(ROW, "log_weight", (F.col("rank_key") >= limit).alias("kept"))


def resample(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that ``weigh`` keeps, with their own columns only."""
    return unwrapped(weigh(documents, labels, **options).where("kept"))
