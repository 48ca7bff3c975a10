"""URL filtering: explicit rules first, then two character language models for what no rule decides.

The URLs that rules accept or block are examples of good and bad ones.  A
variable-order Markov model is counted over each kind: the chance of a
character is taken from the longest context seen before, smoothed with shorter
ones.  A URL's score is the difference of its log-likelihoods per character,
and the limit is set so that few accepted URLs kept aside would be blocked, and
never above zero, where both kinds are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routekit.session import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, then a slash and perhaps a path; it also covers all subdomains."""

    allow: bool
    site: str

    def fits(self) -> Column:
        host, slash, path = self.site.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


@dataclass(frozen=True)
class UrlModel:
    order: int = 5
    slots: int = 1 << 16  # counts of one context length share so many slots, so a model's size is fixed
    prior: float = 2.0  # weight of the shorter context, in characters seen
    false_blocks: float = 0.01  # share of accepted URLs that the limit may block


def url_parts(url: str) -> list[Column]:
    """Host and path; both empty for NULL and for text without ``://``."""
    text = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return [F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER).alias("host"),
            F.regexp_extract(text, pattern, 2).alias("path")]


def _grams(urls: list[bytes], model: UrlModel) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the 1 to order + 1 characters up to each position, and where each URL starts.

    Every URL stands behind ``order`` zero bytes and ends with one, which is scored as its end.
    """
    pad = bytes(model.order)
    data = np.frombuffer(b"".join(pad + u + b"\0" for u in urls), dtype=np.uint8).astype(np.uint64)
    starts = np.cumsum([0] + [len(u) + model.order + 1 for u in urls])[:-1]
    slots = np.empty((model.order + 1, len(data)), dtype=np.int64)
    gram = np.zeros(len(data), dtype=np.uint64)
    for k in range(model.order + 1):
        moved = np.zeros_like(data)
        moved[k:] = data[:len(data) - k]
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + moved + np.uint64(1)
        slots[k] = ((gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) % np.uint64(model.slots)
    return slots, starts


def _count(urls: DataFrame, model: UrlModel) -> np.ndarray:
    """Counts by kind (0 blocked, 1 accepted), context length and slot; URLs have columns url, allow."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, model.order + 1, model.slots), dtype=np.int64)
        for batch in batches:
            kinds = np.array(batch.column("allow").to_pylist(), dtype=bool)
            texts = batch.column("url").to_pylist()
            for kind in (0, 1):
                chosen = [t for t, k in zip(texts, kinds) if k == kind]
                if chosen:
                    for k, row in enumerate(_grams(chosen, model)[0]):
                        found[kind, k] += np.bincount(row, minlength=model.slots)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(at, pa.int64()), "n": pa.array(found.ravel()[at], pa.int64())})

    # At most one row for each slot of the two models reaches the driver.
    counts = urls.mapInArrow(work, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(2 * (model.order + 1) * model.slots)
    out[counts["slot"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=float)
    return out.reshape(2, model.order + 1, model.slots)


def log_ratios(urls: list[bytes], counts: np.ndarray, model: UrlModel) -> np.ndarray:
    """Log-likelihood as accepted minus that as blocked, per character, of each URL."""
    slots, starts = _grams(urls, model)
    logs = []
    for kind in counts:
        p = np.full(slots.shape[1], 1 / 256)
        for k in range(model.order + 1):
            seen = kind[k][slots[k]]
            before = np.roll(kind[k - 1][slots[k - 1]], 1) if k else np.full(len(p), kind[0].sum())
            p = (np.minimum(seen, before) + model.prior * p) / (before + model.prior)
        logs.append(np.log(p))
    ends = np.r_[starts[1:], slots.shape[1]]
    total = np.r_[0.0, np.cumsum(logs[1] - logs[0])]
    return (total[ends] - total[starts + model.order]) / (ends - starts - model.order)


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
               model: UrlModel = UrlModel()) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every page.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits,
    else the models'.  ``score`` is NULL where a rule decides.  Pages with an
    empty host and path, such as those with a NULL URL, say nothing and are
    blocked.  If the rules accept or block no URL at all, there is nothing to
    compare with, and all others are allowed.  Rows with repeated ids are
    judged one by one.
    """
    longest_first = sorted(rules, key=lambda r: -len(r.site))
    parts = pages.select(F.col(f"`{id_column}`").alias("page_id"), *url_parts(url_column))
    chosen = F.coalesce(*[F.when(r.fits(), F.lit(r.site)) for r in longest_first], F.lit(None).cast("string"))
    ruled = store(parts.withColumn("rule", chosen), "url_rules")
    allow = F.col("rule").isin([r.site for r in rules if r.allow])
    text = F.concat("host", "path").cast("binary").alias("url")
    examples = ruled.where("rule IS NOT NULL").select(text, allow.alias("allow"))
    aside = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = _count(examples.where(~aside), model)
    trained = bool(counts[0].any() and counts[1].any())
    shared = pages.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return pa.array(log_ratios(urls.to_pylist(), shared.value, model) if len(urls) else [], pa.float64())

    limit = None
    if trained:
        limit = (examples.where(aside & F.col("allow")).select(score("url").alias("s"))
                 .agg(F.percentile_approx("s", model.false_blocks, 10_000)).first()[0])
    open_rows = ruled.where("rule IS NULL").withColumn("score", score(text) if trained else F.lit(None).cast("double"))
    passes = F.col("score") >= min(limit, 0.0) if limit is not None else F.lit(True)
    passes = passes & (F.concat("host", "path") != "")
    verdict = lambda ok: F.when(ok, F.lit("allow")).otherwise(F.lit("block")).alias("verdict")
    columns = ["page_id", "host", "path", "rule"]
    return (ruled.where("rule IS NOT NULL").select(*columns, verdict(allow), F.lit(None).cast("double").alias("score"))
            .unionByName(open_rows.select(*columns, verdict(passes), "score")))
