"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits, seen as eight bytes at fixed positions.  Two
fingerprints that differ in at most d bits differ in at most d bytes, so at
least 8 - d bytes are equal at their positions.  An inverted index by byte
position therefore meets every close pair.  Single bytes would give lists as
long as a 256th of the corpus, so the index holds combinations of positions,
chosen such that every possible set of equal bytes contains one of them.
Pairs met there are counted by equal bytes; those with fewer than 8 - d are
dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from routekit.llm.rows import chunks, unwrapped, wrapped
from routekit.operators.components import connected_components
from routekit.session import store

BYTES = 8
SEED = 42
# Fingerprints of one index list compared in one piece; longer lists are compared piece by piece.
PIECE = 20_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's shingles: a bit is 1 if it is set in over half of their hashes.

    Words are separated by ASCII white space, with A-Z in lower case.  Repeated
    shingles count each time.  A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(shingle_words, len(words))
    spans = map(slice, starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which every set of 8 - max_bits positions contains at least one.

    Greedy cover with sets one position smaller than needed, which keeps the
    index small and its lists short.
    """
    equal = BYTES - max_bits
    if not 1 <= equal <= BYTES:
        raise ValueError("max_bits must be between 0 and 7")
    size = max(1, equal - 1)
    open_sets = {frozenset(c) for c in combinations(range(BYTES), equal)}
    chosen = []
    while open_sets:
        best = max(combinations(range(BYTES), size), key=lambda c: sum(set(c) <= s for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= s}
    return chosen


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect exactly what lies within max_bits of each other, directly or through others.

    Starts from one fingerprint, takes all those close to it off the list,
    and goes on from them.  A group of n copies gives n - 1 links, not n * n.
    """
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    rest = prints
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            seen, front = front[0], front[1:]
            apart = rest ^ seen
            # Count filter: enough bytes must be equal before bits are compared.
            equal = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1) >= BYTES - max_bits
            near = equal & (np.bitwise_count(apart) <= max_bits)
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), seen))
                right.append(found)
                front = np.r_[front, found]
                rest = rest[~near]
    return left, right


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within ``max_bits`` of each other.

    ``prints`` has one bigint column ``fingerprint`` without repeats.  Not
    every close pair is listed, but every one is connected through listed
    pairs.  A list of the index is compared in pieces of bounded size, each
    pair of pieces apart, so no task holds a long list whole.
    """
    sets = position_sets(max_bits)
    masks = [sum(0xFF << (8 * p) for p in s) for s in sets]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("slot", "bytes"))
    shared = entries.groupBy("slot", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int")
    placed = (entries.join(shared, ["slot", "bytes"])
              .withColumn("own", own)
              .select("slot", "bytes", "fingerprint",
                      F.explode(F.transform(F.sequence(F.lit(0), pieces - 1), lambda other: F.struct(
                          F.least(F.col("own"), other).alias("p"), F.greatest(F.col("own"), other).alias("q")))).alias("pair")))
    grouped = (placed.select("slot", "bytes", "pair.p", "pair.q", "fingerprint")
               .repartition("slot", "bytes", "p", "q").sortWithinPartitions("slot", "bytes", "p", "q"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(values)]
            left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for start, end in zip(cuts, cuts[1:]):
                a, b = _forest(values[start:end], max_bits)
                left += a
                right += b
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], schema=schema)

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("slot", "bytes", "p", "q")], axis=1)
            values = batch.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
            if held:
                keys, values = np.concatenate([held[0], keys]), np.concatenate([held[1], values])
            if not len(values):
                continue
            # The last group may go on in the next batch.
            last = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            if last:
                yield links(keys[:last], values[:last])
            held = keys[last:], values[last:]
        if held:
            yield links(*held)

    return grouped.mapInArrow(work, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; a group is everything reachable over links, named by its least
    id.  ``fingerprint`` has 16 hexadecimal digits.  NULL and empty texts have
    fingerprint zero, and are linked like any other.  Rows with a NULL id take
    part and never name a group unless all its ids are NULL.

    Equal fingerprints are merged before any comparison, so copies cost
    nothing there, however many there are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    prints = store(rows.mapInArrow(work, f"doc_id {kind}, fingerprint bigint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    # A group's name is the least id over all its fingerprints.
    placed = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One document of each group of ``near_duplicates``: that with the least id, NULL last, of equal ids that with the least text hash.

    Rows that repeat both id and text count as one document, of which one row stays.
    """
    key = F.xxhash64(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    rows = documents.select(key.alias("key"), F.col(f"`{text_column}`").alias("text"), F.col(f"`{id_column}`").alias("doc_id"))
    found = near_duplicates(rows, shingle_words, max_bits, "key")
    ids = documents.select(key.alias("doc_id"), F.col(f"`{id_column}`").alias("id"))
    best = (found.join(ids, "doc_id").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("doc_id").alias("key"))).alias("best"))
            .select("best.key"))
    kept = wrapped(documents, key=key).join(best, "key", "left_semi")
    return unwrapped(kept.dropDuplicates(["key"]))
