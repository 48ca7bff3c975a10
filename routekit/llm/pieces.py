"""Encoding texts with a SentencePiece BPE model, as merge rounds over numpy arrays, and decoding them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from routekit.llm.rows import chunks

SPACE = "\u2581"
NONE = np.iinfo(np.int64).max
# Words a task remembers; beyond that it forgets those not in use, so memory stays bounded.
REMEMBERED_WORDS = 300_000


class MergeTable:
    """The merges a SentencePiece BPE model allows, as sorted arrays.

    A symbol is a piece id, an id beyond them for a character that only occurs
    inside pieces, or a negative number for a character unknown to the model.
    """

    def __init__(self, model_file: str):
        sp = SentencePieceProcessor(model_file=model_file)
        size = sp.vocab_size()
        normal = {sp.id_to_piece(i): i for i in range(size)
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal):
            raise ValueError("pieces that reach over a space or a line end are not supported")
        symbols = dict(normal)
        for c in sorted(set("".join(normal))):
            symbols.setdefault(c, size + len(symbols))
        self.span = max(symbols.values(), default=0) + 1
        # A better score merges first.
        order = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in normal.values()}, reverse=True))}
        rank = {p: order[sp.get_score(i)] for p, i in normal.items()}
        alone = set()
        merges = {}
        for piece, i in normal.items():
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                for part in (left, right):
                    if part in rank and rank[part] >= rank[piece]:
                        alone.add(part)
                if left in symbols and right in symbols:
                    merges[symbols[left] * self.span + symbols[right]] = (rank[piece], i)
        keys = np.array(sorted(merges), dtype=np.int64)
        self.keys = keys
        self.ranks = np.array([merges[k][0] for k in keys.tolist()], dtype=np.int64)
        self.merged = np.array([merges[k][1] for k in keys.tolist()], dtype=np.int64)
        # Merging such a piece may open a merge that comes before its other occurrences.
        self.one_at_a_time = np.zeros(self.span, dtype=bool)
        self.one_at_a_time[[normal[p] for p in alone]] = True
        self.of_char = -1 - np.arange(0x110000, dtype=np.int64)
        for text, i in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = i
        self.size = size
        self.char_of = {i: t for t, i in symbols.items() if i >= size}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def _unknown(self, symbol: int) -> list[int]:
        text = chr(-1 - symbol) if symbol < 0 else self.char_of[symbol]
        return [self.byte_ids[b] for b in text.encode("utf-8", "replace")]

    def _merges(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols at ``at`` with the next ones; the rank is NONE where that can't be."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        inside = (after > at) & (word[at] == word[after]) & (left >= 0) & (right >= 0)
        key = np.where(inside, left * self.span + right, -1)
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.ranks[found], NONE), self.merged[found]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as 32-bit integers.

        All words are merged at the same time.  In each round every word finds
        the best-ranked pair of neighbours it holds and merges it, leftmost
        first; words without a mergeable pair leave the arrays.  Only pairs
        beside a merge are looked up anew.
        """
        out = [b""] * len(words)
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, merged = self._merges(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            done = best == NONE
            ended = np.repeat(done, lengths)
            if done.any():
                self._collect(out, symbols[ended], word[ended])
            hits = np.flatnonzero((rank == np.repeat(best, lengths)) & ~ended)
            if len(hits):
                fresh = np.r_[True, np.diff(hits) > 1]
                run = np.maximum.accumulate(np.where(fresh, hits, 0))
                first = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
                hits = hits[((hits - run) % 2 == 0) & (first | ~self.one_at_a_time[merged[hits]])]
                symbols[hits] = merged[hits]
            keep = ~ended
            keep[hits + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[hits] = changed[hits - 1] = True
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            at = np.flatnonzero(changed[keep])
            rank[at], merged[at] = self._merges(symbols, word, at)
        return out

    def _collect(self, out: list, symbols: np.ndarray, word: np.ndarray) -> None:
        cuts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        known = np.logical_and.reduceat((symbols >= 0) & (symbols < self.size), cuts).tolist()
        ids, words, cuts = symbols.astype(np.int32).tobytes(), word[cuts].tolist(), cuts.tolist()
        for start, end, w, plain in zip(cuts, [*cuts[1:], len(symbols)], words, known):
            if plain:
                out[w] = ids[4 * start:4 * end]
            else:
                parts = ([s] if 0 <= s < self.size else self._unknown(s) for s in symbols[start:end].tolist())
                out[w] = np.array(list(chain.from_iterable(parts)), dtype=np.int32).tobytes()


class PieceEncoder:
    """Encodes whole texts, remembering the ids of words met before."""

    # The spaces before a word belong to it; no piece reaches over the other borders.
    WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __init__(self, model_file: str):
        self.table = MergeTable(model_file)
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text; the empty text has none."""
        split = [self.WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        used = set(chain.from_iterable(split))
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in used.intersection(self.known)}
        new = list(used.difference(self.known))
        self.known.update(zip(new, self.table.encode(new)))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32).tolist()


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> tuple[PieceEncoder, SentencePieceProcessor]:
    return PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file)


def piece_round_trip(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode every text, end it with the model's end id, and decode the ids again.

    Returns, per document, (id, ids, decoded).  The ids equal those of the
    sentencepiece library for models that keep texts as they are and add a
    leading space.  A NULL text counts as empty and has the end id only; ids
    may be NULL or repeated.  ``model_file`` must exist on every executor.
    Each task holds one batch of about 4 MB of text.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return _apply(documents, model_file, id_column, text_column, f"id {kind}, ids array<int>, decoded string",
                  lambda ids, decoded: (pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())))


class _Decimal(dict):
    """Ids as decimal text, each written once; there are no more of them than pieces."""

    def __missing__(self, number: int) -> str:
        self[number] = str(number)
        return self[number]


def piece_digests(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The same round trip, of which only digests leave the task.

    Returns (id, n_tokens, ids_sha256 of the ids in decimal with single
    spaces, decoded_sha256 of the decoded text), for comparing two runs or
    two libraries without moving the ids of the whole corpus.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    decimal = _Decimal()

    def digests(ids: list[list[int]], decoded: list[str]):
        return (pa.array([len(x) for x in ids], pa.int64()),
                pa.array([sha256(" ".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids]),
                pa.array([sha256(x.encode()).hexdigest() for x in decoded]))

    return _apply(documents, model_file, id_column, text_column,
                  f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def _apply(documents: DataFrame, model_file: str, id_column: str, text_column: str, schema: str, columns) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _encoder(model_file)
        end = library.eos_id()
        for batch in chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = list(encoder.encode_batch(texts))
            for x in ids:
                x.append(end)
            decoded = [library.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns(ids, decoded)], names=names)

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(work, schema)
