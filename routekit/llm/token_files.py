"""A corpus as binary token files: one id array per shard, document borders as Elias-Fano sequences.

A shard file holds, in this order:

* the ids of its documents one after the other, little-endian, two bytes each
  if the vocabulary allows it, else four;
* the ends of the documents in that array, and their document ids, each an
  Elias-Fano sequence;
* a footer of fixed size with the lengths of these parts.

A training job maps the array into memory and finds document i between
``ends.select(i - 1)`` and ``ends.select(i)``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routekit.llm.byte_tokens import byte_tokens
from routekit.llm.elias_fano import EliasFano
from routekit.llm.rows import chunks
from routekit.session import store

FOOTER = "<4sHHQQQq"
MAGIC = b"TOKS"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class Shard:
    """Reads one shard file; only the borders are held in memory."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        magic, self.width, version, n_ids, n_ends, n_names, self.base = struct.unpack(
            FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC or version != 1:
            raise ValueError(f"{path} is not a token file")
        at = n_ids * self.width
        self.ends = EliasFano.from_bytes(self.file.read_at(n_ends, at))
        self.names = EliasFano.from_bytes(self.file.read_at(n_names, at + n_ends))

    def __len__(self) -> int:
        return self.ends.n

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids between two positions of the array."""
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), dtype=f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def doc_ids(self) -> list[int | None]:
        """Document ids in file order; 0 in the file stands for NULL."""
        return [self.base + int(v) - 1 if v else None for v in self.names.values().tolist()]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write them below ``folder`` in ascending order of document id.

    Returns one row per shard: (path, first_id, n_docs, n_tokens, start), where
    ``start`` counts the ids in all shards before it.  Documents are dealt by
    ranges of their id, so shards follow each other; rows with a NULL id come
    first, repeated ids stay together, a NULL text has the end id only.  Each
    attempt of a task writes a file of its own, and only files named in the
    result count, so a lost executor leaves no half-written shard in use.
    ``folder`` is on storage that all executors reach.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens(tokenizer_file)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        names: list[int | None] = []
        lengths: list[int] = []
        path = f"{folder}/{uuid.uuid4().hex}.tok"
        out = None
        for batch in chunks(batches):
            if out is None:
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name)
            names += batch.column("id").to_pylist()
            for ids in encoder.encode_batch([t or "" for t in batch.column("text").to_pylist()]):
                array = np.frombuffer(ids + end, dtype="<u4")
                lengths.append(len(array))
                out.write(array.astype(f"<u{width}").tobytes())
        if out is None:
            return
        base = next((x for x in names if x is not None), 0)
        ends = np.cumsum(lengths)
        borders = EliasFano.of(ends).to_bytes()
        labels = EliasFano.of(np.array([0 if x is None else x - base + 1 for x in names], dtype=np.uint64)).to_bytes()
        out.write(borders + labels + struct.pack(FOOTER, MAGIC, width, 1, int(ends[-1]), len(borders), len(labels), base))
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([names[0]], pa.int64()),
                                          "n_docs": [len(names)], "n_tokens": [int(ends[-1])]})

    ordered = (documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    # The manifest is stored first: it fixes which files count.  It has one row per shard.
    shards = store(ordered.mapInArrow(work, "path string, first_id bigint, n_docs bigint, n_tokens bigint"), "token_shards")
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, max_ids: int = 4 << 20) -> DataFrame:
    """One row per document of the shards: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it.  The checksum covers
    the ids as little-endian unsigned 32-bit integers.  A task reads about
    ``max_ids`` ids at a time.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                ends = shard.ends.values().astype(np.int64)
                starts = np.r_[0, ends[:-1]]
                names = shard.doc_ids()
                block = ends // max_ids
                cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(ends)]
                for a, b in zip(cuts, cuts[1:]):
                    ids = shard.ids(int(starts[a]), int(ends[b - 1])).astype("<u4")
                    crc = [zlib.crc32(ids[s:e]) for s, e in zip((starts[a:b] - starts[a]).tolist(), (ends[a:b] - starts[a]).tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(names[a:b], pa.int64()), "start": pa.array(starts[a:b] + offset, pa.int64()),
                        "n_tokens": pa.array(ends[a:b] - starts[a:b], pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    files = shards.select("path", "start").repartition("path")
    return files.mapInArrow(work, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
