"""What each of several document filters adds, for every order in which they could run.

A document is described by its mask: one bit for each filter that it fails.
Documents are first counted by part of the corpus and mask, which leaves at most
32 cells a part.  Each cell then walks through all orders of the filters at once:
a fold along an order knows at every step which filters ran before, and so
whether the cell's documents are still there.  Sums over the cells of a part are
the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from routekit.llm.rows import chunks
from routekit.llm.words import word_blocks
from routekit.session import store

# The filters, in the order of their bits: under 200 words; under half of the words
# distinct; over 3 % of the characters in A-Z; holds one of #$%&*|; repeats the text
# of a document with a smaller id.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
REPEAT = 1 << FILTERS.index("E")


def _word_counts(text: bytes) -> tuple[int, int]:
    """All words of a text and its distinct ones."""
    words, distinct = 0, set()
    for block in word_blocks(text):
        words += len(block)
        distinct.update(block)
    return words, len(distinct)


@F.arrow_udf(IntegerType())
def text_mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The bits of the filters that look at a text alone, A to D; NULL counts as empty."""
    for batch in batches:
        masks = [np.zeros(0, dtype=np.int32)]
        for part in chunks([pa.RecordBatch.from_arrays([batch], names=["text"])]):
            texts = pc.fill_null(part.column("text"), "")
            raw = texts.cast(pa.binary()).to_pylist()
            words, distinct = np.array([_word_counts(t) for t in raw], dtype=np.int64).T
            capitals = np.array([len(t) - len(t.translate(None, CAPITALS)) for t in raw], dtype=np.int64)
            symbols = np.array([len(t) > len(t.translate(None, SYMBOLS)) for t in raw])
            length = pc.utf8_length(texts).to_numpy().astype(np.int64)
            failed = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * length, symbols]
            masks.append(sum(f.astype(np.int32) << i for i, f in enumerate(failed)))
        yield pa.array(np.concatenate(masks), pa.int32())


def mask_cells(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """Documents counted by (part, mask), with those labelled good and toxic among them."""
    text, key = F.coalesce(F.col(f"`{text_column}`"), F.lit("")), F.col(f"`{id_column}`").cast("bigint")
    seen = store(documents.select(key.alias("doc_id"), F.coalesce(F.col(f"`{part_column}`").cast("string"), F.lit("")).alias("part"),
                                  F.sha2(text, 256).alias("digest"), text_mask(text).alias("mask")), "filter_masks")
    # Joined on digest and id together, so that a text with many copies stays spread out.
    first = seen.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    repeats = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), REPEAT).otherwise(0)
    return (seen.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .groupBy("part", F.col("mask").bitwiseOR(repeats).alias("mask"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _along_order(order: Column) -> Column:
    """What a cell with columns mask, n, good and toxic counts for at each step of one order, an array of filter bits."""
    def step(state: Column, bit: Column) -> Column:
        there = F.col("mask").bitwiseAND(state["ran"]) == 0
        fails = F.col("mask").bitwiseAND(bit) != 0
        counted = {"kept": (there & ~fails, "n"), "removed": (there & fails, "n"), "redundant": (~there & fails, "n"),
                   "unique_fails": (F.col("mask") == bit, "n"), "good_lost": (there & fails, "good"), "toxic_lost": (there & fails, "toxic")}
        now = F.struct(bit.alias("bit"), *[F.when(c, F.col(n)).otherwise(F.lit(0)).cast("bigint").alias(m) for m, (c, n) in counted.items()])
        return F.struct(state["ran"].bitwiseOR(bit).alias("ran"), F.concat(state["steps"], F.array(now)).alias("steps"))

    steps = F.array().cast(f"array<struct<bit int, {', '.join(f'{m} bigint' for m in MEASURES)}>>")
    return F.aggregate(order, F.struct(F.lit(0).alias("ran"), steps.alias("steps")), step, lambda state: state["steps"])


def _added(left: Column, right: Column) -> Column:
    """Two results of the same orders and steps, added place by place."""
    return F.zip_with(left, right, lambda a, b: F.struct(a["bit"].alias("bit"), *[(a[m] + b[m]).alias(m) for m in MEASURES]))


def audit_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang") -> DataFrame:
    """One row per part of the corpus, order of the filters and step: what the filter at that step does there.

    Columns: part, filter_order, step (from 1) and numbers of documents: kept
    (after the step), removed (by it), redundant (they fail it, but were removed
    before), unique_fails (they fail no other filter), good_lost and toxic_lost
    (removed, and labelled so), and shapley: what the step's filter removes in all
    120 orders together, which divided by 120 is its fair share of the removals.

    A repeated text fails E in every document but those with the smallest id that
    has it, whatever other filters do to them; a document without an id neither
    repeats others nor is repeated.  NULL texts count as empty, NULL parts as ''.
    ``labels`` has doc_id, quality and toxic (1: good, 1: toxic); of several rows
    for an id, one with a 1 is enough.  An empty table has no parts and no rows.
    """
    orders = F.lit([[1 << FILTERS.index(f) for f in order] for order in ORDERS])
    cells = mask_cells(documents, labels, id_column, text_column, part_column)
    walked = cells.select("part", F.flatten(F.transform(orders, _along_order)).alias("steps"))
    total = (walked.groupBy("part").agg(F.collect_list("steps").alias("all"))  # one entry a mask, 32 at most
             .select("part", F.aggregate(F.slice("all", 2, 32), F.col("all")[0], _added).alias("steps")))
    removed = F.aggregate(F.filter("steps", lambda s: s["bit"] == F.col("s.bit")), F.lit(0).cast("bigint"), lambda n, s: n + s["removed"])
    return (total.select("part", "steps", F.posexplode("steps").alias("at", "s"))
            .select("part", F.lit(ORDERS)[F.expr(f"int(at div {len(FILTERS)})")].alias("filter_order"), (F.col("at") % len(FILTERS) + 1).alias("step"),
                    *[F.col(f"s.{m}") for m in MEASURES], removed.alias("shapley")))
