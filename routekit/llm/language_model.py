"""A log-bilinear language model with word classes, trained with noise-contrastive estimation.

The six words before a position predict the one there.  Each of them has a
vector, and their sum, weighted by distance, is compared with a vector of every
class of words and then with one of every word of that class.  With as many
classes as words in each, a normalised probability takes two short rows of a
matrix product instead of one as long as the vocabulary.

The number of words with vectors of their own grows with the cube root of the
corpus.  The vectors start from places drawn evenly from it, and then every task
goes on with all places of its texts.  All other words
share entries by their first letters, which separates languages and kinds of
text well; within such an entry a word has its share of the entry's count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.llm.rows import chunks
from routekit.session import store


@dataclass(frozen=True)
class ModelSize:
    # Words with vectors of their own, for each unit of the cube root of all training tokens.
    words: float = 8.0
    # Entries that all other words share.
    shared: int = 256
    # Places in the corpus that the vectors start from, for each entry; after that they learn from all places.
    places: int = 128
    context: int = 6
    dimensions: int = 24
    noise: int = 10
    passes: int = 6
    # A small corpus is passed more often, until it has given so many updates.
    updates: int = 200
    batch: int = 4096
    rate: float = 0.01
    # The same two for the pass over all places.
    pass_batch: int = 16384
    pass_rate: float = 0.002
    # A word with a larger share than one in this many of all tokens is looked up in memory; so at most this many are.
    looked_up: int = 1 << 20
    # Distinct words a task counts before it hands the counts on.
    counted_words: int = 300_000

    def side(self, tokens: int) -> int:
        """Number of classes, and of entries in each."""
        return int(np.ceil(np.sqrt(self.words * np.cbrt(tokens) + self.shared + 1)))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case; only ASCII white space separates words."""
    return text.lower().split() if text else []


def _shared_entry(word: bytes, size: ModelSize) -> int:
    return crc32(word[:3]) % size.shared


def count_words(texts: DataFrame, size: ModelSize) -> DataFrame:
    """(word, shared, n) over all texts, counted per task before anything is shuffled."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = list(counts)
            return pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.binary()),
                "shared": pa.array([_shared_entry(w, size) for w in words], pa.int32()),
                "n": pa.array(counts.values(), pa.int64())})

        for batch in chunks(batches):
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > size.counted_words:
                yield rows()
                counts.clear()
        if counts:
            yield rows()

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(work, "word binary, shared int, n bigint")
            .groupBy("word", "shared").agg(F.sum("n").alias("n")))


END = b" "  # stands for the end of a text; no word holds white space


def _token_places(texts: list[list[bytes]], context: int) -> np.ndarray:
    """Places of all tokens in a row of texts, each with ``context`` ends before it and one after it; the last is a token too."""
    lengths = np.array([len(words) + context + 1 for words in texts])
    token = np.ones(lengths.sum(), dtype=bool)
    token[((np.cumsum(lengths) - lengths)[:, None] + np.arange(context)).ravel()] = False
    return np.flatnonzero(token)


class _Codes(dict):
    """Entry and count of a word in one number; words without an entry of their own are worked out once and remembered for a while."""

    def __init__(self, frequent: list[bytes], lookup: dict[bytes, int], entries: int, size: ModelSize):
        self.lookup, self.entries, self.size = lookup, entries, size
        self.first_shared = entries - size.shared - 1
        self.frequent = {w: lookup.get(w, 0) * entries + i for i, w in enumerate(frequent)} | {END: entries - 1}
        super().__init__(self.frequent)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.lookup.get(word, 0) * self.entries + self.first_shared + _shared_entry(word, self.size)
        return found

    def forget(self) -> None:
        """Drop the remembered words once they are many."""
        if len(self) > self.size.counted_words:
            self.clear()
            self.update(self.frequent)

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' entries in one row, the counts of their words, and the places of all tokens in that row.

        Before each text stand as many ends as a context has words, and one more follows it.
        """
        self.forget()
        end, before = self.entries - 1, self.size.context
        line: list[int] = []
        for words in texts:
            line.extend([end] * before)
            line.extend(map(self.__getitem__, words))
            line.append(end)
        counts, entries = np.divmod(np.array(line, dtype=np.int64), self.entries)
        return entries, counts, _token_places(texts, before)

    def windows(self, texts: list[list[bytes]], first: int, stride: int) -> np.ndarray:
        """One row for every ``stride``-th token from ``first`` on: its entry, then those before it, the nearest first.

        Only words in these rows are looked up.
        """
        self.forget()
        context, line = self.size.context, []
        for words in texts:
            line.extend([END] * context)
            line.extend(words)
            line.append(END)
        near = _token_places(texts, context)[first::stride, None] - np.arange(context + 1)
        return np.array([self[line[i]] for i in near.ravel().tolist()], dtype=np.int64).reshape(near.shape) % self.entries


def draw_places(texts: DataFrame, frequent: list[bytes], entries: int, stride: int, size: ModelSize) -> np.ndarray:
    """The windows of every ``stride``-th token of all texts, counted on within each task."""
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, next_place = _Codes(known.value, {}, entries, size), stride // 2
        for batch in chunks(batches):
            found = [words_of(t) for t in batch.column("text").to_pylist()]
            drawn, tokens = codes.windows(found, next_place, stride).astype("<i4"), sum(map(len, found)) + len(found)
            next_place = (next_place - tokens) % stride if next_place < tokens else next_place - tokens
            yield pa.RecordBatch.from_pydict({"windows": pa.array([drawn.tobytes()], pa.binary())})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(work, "windows binary").collect()
    return np.frombuffer(b"".join(r.windows for r in found), dtype="<i4").reshape(-1, size.context + 1)


def _blocks(n: int, rows: int = 1024) -> Iterator[slice]:
    """Parts of ``n`` rows whose scores over all classes stay in the processor's cache."""
    return (slice(start, start + rows) for start in range(0, n, rows))


def _groups(classes: np.ndarray, side: int) -> Iterator[tuple[int, slice]]:
    """The part of each class in a sorted array of classes."""
    cuts = np.searchsorted(classes, np.arange(side + 1))
    return ((c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts)))


@dataclass
class Model:
    """Vectors of words before a place and their weights by distance; vectors and biases of classes and of the words in them."""

    before: np.ndarray    # entry, dimension
    distance: np.ndarray  # distance, dimension
    groups: np.ndarray    # class, dimension
    group_bias: np.ndarray
    words: np.ndarray     # class, word, dimension
    word_bias: np.ndarray

    def values(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def expected(self, near: np.ndarray, gap: int = 1) -> np.ndarray:
        """The sum of the vectors before each place, weighted by distance, given the vectors of a row of entries.

        It starts with the first place that has all its context before it.  ``gap`` is how far apart neighbours stand.
        """
        first, end = len(self.distance) * gap, len(near)
        return sum(near[first - j * gap:end - j * gap] * weights for j, weights in enumerate(self.distance, 1))

    def log10(self, line: np.ndarray, places: np.ndarray, block: int = 1 << 15) -> np.ndarray:
        """Log10 probability of the entries at the given places after those before them."""
        side, context = len(self.groups), len(self.distance)
        # A bias is one more component, which meets a one.
        groups = np.vstack([self.groups.T, self.group_bias])
        words = np.concatenate([self.words.transpose(0, 2, 1), self.word_bias[:, None, :]], axis=1)
        found = np.empty(len(places), dtype=np.float32)
        for start in range(0, len(places), block):
            part = places[start:start + block]
            first = part[0] - context
            order = np.argsort((line[part] // side).astype(np.uint16), kind="stable")
            part = part[order]
            expected = np.ones((len(part), self.groups.shape[1] + 1), dtype=np.float32)
            near = np.take(self.before, line[first:part.max() + 1], axis=0)
            expected[:, :-1] = self.expected(near)[part - part.min()]
            group, word = np.divmod(line[part], side)
            total = np.concatenate([_log_share(expected[rows] @ groups, group[rows]) for rows in _blocks(len(part))])
            for c, rows in _groups(group, side):
                total[rows] += _log_share(expected[rows] @ words[c], word[rows])
            found[start + order] = total
        return found / np.float32(np.log(10))


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen column's share in each row, once all scores are exponentiated; 80 is the highest that counts."""
    if scores.max() > 80:
        np.minimum(scores, 80, out=scores)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], dtype=scores.dtype))


def _contrast(expected: np.ndarray, vectors: np.ndarray, bias: np.ndarray, noise: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slope of the loss by every score, for telling the chosen column from expected draws of noise."""
    slope = expected @ vectors.T
    slope += bias - np.log(noise)
    np.negative(slope, out=slope)
    np.exp(slope, out=slope)
    slope += 1.0
    np.divide(noise, slope, out=slope)
    rows = np.arange(len(chosen))
    slope[rows, chosen] += slope[rows, chosen] / noise[chosen] - 1.0
    return slope


class _Learner:
    """Teaches a model by Adam steps.

    Noise-contrastive estimation teaches the scores to tell the entry that
    followed from ``noise`` ones drawn by their frequency.  The expected loss
    over all such draws takes the place of drawn samples.
    """

    def __init__(self, model: Model, share: np.ndarray, size: ModelSize):
        self.model, self.taken = model, 0
        self.group_noise = size.noise * share.sum(axis=1).astype(np.float32)
        self.word_noise = size.noise * (share / share.sum(axis=1, keepdims=True)).astype(np.float32)
        self.moments = [(np.zeros_like(v), np.zeros_like(v)) for v in model.values()]

    def step(self, line: np.ndarray, places: np.ndarray, rate: float, gap: int = 1) -> None:
        """Learn from the given places of a row of entries, which starts with the context of the first; ``gap`` is how far apart neighbours stand."""
        model, side, d = self.model, len(self.model.groups), self.model.groups.shape[1]
        values, first, end = model.values(), len(self.model.distance) * gap, len(line)
        places = places[np.argsort((line[places] // side).astype(np.uint16), kind="stable")]
        near = np.take(model.before, line, axis=0)
        expected, (group, word) = model.expected(near, gap)[places - first], np.divmod(line[places], side)
        slope = _contrast(expected, model.groups, model.group_bias, self.group_noise, group)
        back = slope @ model.groups
        slopes = [np.zeros_like(v) for v in values]
        slopes[2], slopes[3] = slope.T @ expected, slope.sum(axis=0)
        for c, rows in _groups(group, side):
            slope = _contrast(expected[rows], model.words[c], model.word_bias[c], self.word_noise[c], word[rows])
            back[rows] += slope @ model.words[c]
            slopes[4][c], slopes[5][c] = slope.T @ expected[rows], slope.sum(axis=0)
        # A vector gets its share from each of the places after it.
        after, behind = np.zeros((end - first, d), dtype=np.float32), np.zeros_like(near)
        after[places - first] = back
        for j, weights in enumerate(model.distance, 1):
            behind[first - j * gap:end - j * gap] += after * weights
            slopes[1][j - 1] = np.einsum("nd,nd->d", after, near[first - j * gap:end - j * gap])
        entries = line.astype(np.int64)
        for k, column in enumerate(behind.T.astype(np.float64, order="C")):
            slopes[0][:, k] = np.bincount(entries, column, side * side)
        self.taken += 1
        for value, slope, (m, v) in zip(values, slopes, self.moments):
            slope /= len(places)
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9**self.taken)) / (np.sqrt(v / (1 - 0.99**self.taken)) + 1e-5)


def _shares(counts: np.ndarray) -> np.ndarray:
    """The share of every entry in the corpus, by class and word."""
    side = int(np.sqrt(len(counts)))
    return ((counts + 0.5) / (counts + 0.5).sum()).reshape(side, side)


def train(examples: np.ndarray, counts: np.ndarray, size: ModelSize, seed: int = 7) -> Model:
    """Fit a model to windows of entries, given how often every entry stands in the corpus."""
    share, d = _shares(counts), size.dimensions
    side = len(share)
    rng = np.random.default_rng(seed)
    model = Model(*(v.astype(np.float32) for v in (
        rng.normal(0, 0.1, (side * side, d)), np.full((size.context, d), 1.0), rng.normal(0, 0.1, (side, d)), np.log(share.sum(axis=1)),
        rng.normal(0, 0.1, (side, side, d)), np.log(share / share.sum(axis=1, keepdims=True)))))
    learner = _Learner(model, share, size)
    steps = max(size.passes * -(-len(examples) // size.batch), size.updates) if len(examples) else 0
    order = np.empty(0, dtype=np.int64)
    for step in range(1, steps + 1):
        if not len(order):
            order = rng.permutation(len(examples))
        part, order = examples[order[:size.batch]], order[size.batch:]
        # All windows side by side: first the entries that stand farthest before a place, last those at the places.
        line, places = part.T[::-1].ravel(), np.arange(part.size - len(part), part.size)
        learner.step(line, places, size.rate * min(1.0, 2.0 * (1.0 - step / (steps + 1))), gap=len(part))
    return model


def learn_all(texts: DataFrame, frequent: list[bytes], counts: np.ndarray, model: Model, size: ModelSize) -> Model:
    """The model after it has learnt from every place of all texts.

    Each task goes on from the given model with its own texts.  The results are
    averaged, weighted by the places behind them.
    """
    known = texts.sparkSession.sparkContext.broadcast((frequent, counts, model))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, start = known.value
        own = Model(*(v.copy() for v in start.values()))
        codes, learner, learnt = _Codes(frequent, {}, len(counts), size), _Learner(own, _shares(counts), size), 0
        for batch in chunks(batches):
            line, _, places = codes.read([words_of(t) for t in batch.column("text").to_pylist()])
            for first in range(0, len(places), size.pass_batch):
                part = places[first:first + size.pass_batch]
                begin = part[0] - size.context
                learner.step(line[begin:part[-1] + 1], part - begin, size.pass_rate)
            learnt += len(places)
        if learnt:
            change = np.concatenate([(v - w).ravel() for v, w in zip(own.values(), start.values())]) * np.float32(learnt)
            yield pa.RecordBatch.from_pydict({"learnt": pa.array([learnt], pa.int64()), "change": pa.array([change.tobytes()], pa.binary())})

    def added(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        return a[0] + b[0], a[1] + b[1]

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(work, "learnt bigint, change binary")
    nothing = (0, np.zeros(sum(v.size for v in model.values()), dtype=np.float32))
    learnt, change = found.rdd.map(lambda r: (r.learnt, np.frombuffer(r.change, dtype=np.float32))).treeAggregate(nothing, added, added, depth=3)
    ends = np.cumsum([v.size for v in model.values()])[:-1]
    return Model(*(v + part.reshape(v.shape) / np.float32(max(learnt, 1)) for v, part in zip(model.values(), np.split(change, ends))))


def score_texts(documents: DataFrame, learns: str, id_column: str = "doc_id", text_column: str = "text",
                size: ModelSize = ModelSize()) -> DataFrame:
    """Train on the documents for which the SQL condition ``learns`` holds, and score all of them.

    Returns per document (doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score).  ``base_score`` is the log10 probability of the text
    under single-word counts with one added to each, ``score`` that of the
    model.  Every text ends with one more token.  A NULL or empty text has
    only that; a NULL condition counts as held out.  Rows with a repeated or
    NULL id are scored one by one.

    Every word of the corpus is counted.  Words frequent enough to hold a
    fixed share of all tokens are looked up in each task; their number is
    bounded.  The rarer rest is joined by word, where no single word can weigh much.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                            F.coalesce(~F.expr(learns), F.lit(True)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = store(count_words(training, size), "word_counts")
    texts = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary = words + texts, distinct + (1 if texts else 0)

    entries = size.side(tokens) ** 2
    first_shared = entries - size.shared - 1
    top = counts.orderBy(F.desc("n"), "word").limit(first_shared).collect()
    frequent = [bytes(r.word) for r in top]
    totals = np.zeros(entries)
    totals[:len(top)] = [r.n for r in top]
    totals[-1] = texts
    # Within a shared entry, a word has its own count plus one.
    within = np.zeros(entries)
    if len(top) == first_shared:
        last = top[-1]
        rare = counts.where((F.col("n") < last.n) | ((F.col("n") == last.n) & (F.col("word") > F.lit(last.word))))
        for r in rare.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
            totals[first_shared + r.shared] = r.n
            within[first_shared + r.shared] = np.log10(r.n + r.words + 1)
    stride = max(1, tokens // (size.places * entries))
    start = train(draw_places(training, frequent, entries, stride, size), totals, size)
    model = learn_all(training, frequent, totals, start, size)

    often = counts.where(F.col("n") * size.looked_up > tokens).select("word", "n").toPandas()
    lookup = dict(zip(frequent, [r.n for r in top])) | dict(zip(map(bytes, often["word"]), often["n"].tolist()))
    shared = spark.sparkContext.broadcast((frequent, lookup, model, within))
    base_total = float(np.log10(tokens + vocabulary + 1))
    end_gain = float(np.log10(texts + 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, lookup, model, within = shared.value
        codes = _Codes(frequent, lookup, entries, size)
        for batch in chunks(batches):
            found = [words_of(t) for t in batch.column("text").to_pylist()]
            line, n, places = codes.read(found)
            target, n = line[places], n[places]
            lengths = np.array([len(words) + 1 for words in found])
            starts = np.cumsum(lengths) - lengths
            gain = np.log10(n + 1.0)
            chance = model.log10(line, places) - within[target]
            chance += np.where((target >= first_shared) & (target < entries - 1), gain, 0.0)
            out: dict[str, list] = {k: [] for k in kinds}
            columns = zip(
                batch.column("key").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), lengths.tolist(),
                (np.add.reduceat(n > 0, starts, dtype=np.int64) + (1 if texts else 0)).tolist(),
                (np.add.reduceat(gain, starts) + end_gain - base_total * lengths).tolist(), np.add.reduceat(chance, starts).tolist())
            unknown = n == 0
            for words, start, (key, *values) in zip(found, starts.tolist(), columns):
                missed = Counter(words[i] for i in np.flatnonzero(unknown[start:start + len(words)]).tolist())
                # The row of the text itself carries a word that no text can hold, so these rows spread evenly.
                out["word"] += [b" %d" % key, *missed]
                out["times"] += [0, *missed.values()]
                out["key"] += [key] * (len(missed) + 1)
                for column, value in zip(("doc_id", "held_out", "n_tokens", "n_known", "base", "model"), values):
                    out[column] += [value, *[None] * len(missed)]
            yield pa.RecordBatch.from_pydict({k: pa.array(v, kinds[k]) for k, v in out.items()})

    kinds = {"key": pa.int64(), "word": pa.binary(), "times": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(),
             "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "model": pa.float64()}
    scored = rows.withColumn("key", F.monotonically_increasing_id()).mapInArrow(
        work, "key bigint, word binary, times bigint, doc_id bigint, held_out boolean, n_tokens bigint, "
              "n_known bigint, base double, model double")
    seldom = counts.where(F.col("n") * size.looked_up <= tokens).select("word", "n")
    joined = scored.join(seldom, "word", "left")
    gain = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0))
    first = {k: F.max(k) for k in ("doc_id", "held_out", "n_tokens")}
    return joined.groupBy("key").agg(
        *[v.alias(k) for k, v in first.items()],
        (F.max("n_known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.max("base") + gain).alias("base_score"), (F.max("model") + gain).alias("score")).drop("key")
