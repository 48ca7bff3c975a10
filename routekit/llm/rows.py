"""Helpers shared by the corpus operators: whole rows carried beside working columns, and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def wrapped(table: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``table`` inside one struct ``row``, beside the given working columns.

    An operator can then add columns of any name without meeting one the
    caller already has.
    """
    return table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias(ROW),
                        *[c.alias(name) for name, c in columns.items()])


def unwrapped(table: DataFrame, *more: Column) -> DataFrame:
    """The original columns again, followed by ``more``."""
    return table.select(f"{ROW}.*", *more)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where the texts reach about ``max_bytes``, so that memory follows bytes, not rows.

    A text is never cut: one longer than that makes a batch of its own or ends one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut a stream sorted by ``keys`` into one batch for each group, also where a group reaches over several batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        cuts = [0, *changes.tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_batches(held)
