"""Rule-based quality filtering with cutoffs that provably spare good documents.

Counts taken from a text give a few signals, such as the share of symbols; a
document is rejected where a signal exceeds its cutoff.  Cutoffs are not set by
hand.  Per stratum (such as a language), candidates run from loose to tight.
Documents known to be good test each one: an exact binomial test must rule out
that it rejects more good documents than allowed.  The first candidate that
fails ends the sequence, so it needs no correction; the number of sequences is
corrected for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routekit.llm.rows import ROW, unwrapped, wrapped
from routekit.session import store

BLANKS = "\\x20\\x09-\\x0D"
WORDS = f"split(regexp_replace(text, r'^[{BLANKS}]+|[{BLANKS}]+$', ''), r'[{BLANKS}]+')"

# Words inside three-word windows that occur twice or more.  Windows are hashed and sorted with their positions in
# the low bits, so equal ones become neighbours; full hashes are compared, and overlapping windows count words once.
# ``transform(array(x), name -> ...)[0]`` computes x once and names it.
REPEATED_WORDS = """
CASE WHEN size(w) < 3 THEN 0L ELSE
transform(array(transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))), h ->
transform(array(length(bin(size(h)))), bits ->
transform(array(sort_array(transform(h, (x, i) -> shiftleft(x, bits) | i))), k ->
aggregate(
  sort_array(transform(
    filter(transform(k, (x, j) -> struct(x AS x, j AS j)), e ->
      (e.j > 0 AND shiftright(e.x, bits) = shiftright(k[greatest(e.j - 1, 0)], bits)
        AND h[int(e.x & (shiftleft(1L, bits) - 1))] = h[int(k[greatest(e.j - 1, 0)] & (shiftleft(1L, bits) - 1))])
      OR (e.j < size(k) - 1 AND shiftright(e.x, bits) = shiftright(k[least(e.j + 1, size(k) - 1)], bits)
        AND h[int(e.x & (shiftleft(1L, bits) - 1))] = h[int(k[least(e.j + 1, size(k) - 1)] & (shiftleft(1L, bits) - 1))])),
    e -> e.x & (shiftleft(1L, bits) - 1))),
  struct(0L AS n, -3L AS last),
  (s, p) -> struct(s.n + least(3L, p - s.last) AS n, p AS last),
  s -> s.n))[0])[0])[0] END"""

BROADCAST_STRATA = 10_000
JUST_BELOW = 1 - 1e-13  # times a signal's value: less than it, but above the next smaller ratio of two counts
LINES = f"filter(split(text, '\\n'), l -> l RLIKE r'[^{BLANKS}]')"


@dataclass(frozen=True)
class Guarantee:
    """At most ``false_rejection`` of a stratum's good documents are rejected by all signals together, with this confidence."""

    false_rejection: float = 0.02
    confidence: float = 0.95
    # Shares of all documents that the candidate cutoffs reject, from loose to tight.
    shares: tuple[float, ...] = (0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.045, 0.06, 0.08, 0.1, 0.12, 0.14, 0.16, 0.2, 0.25,
                                 *(n / 100 for n in range(30, 100, 2)), 0.99, 0.995, 0.999)


SIGNALS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "lines": "n_dup_lines / greatest(n_words, 1)",
    "length": "word_chars / greatest(n_words, 1)",
}


def text_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns as struct ``row``, and counts of each whole text.

    n_words; word_chars (characters in words); n_symbols (``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words in three-word windows that occur twice or more).
    Only ASCII white space separates words.  A NULL text counts as empty.
    """
    rows = wrapped(documents, text=F.coalesce(F.col(f"`{text_column}`"), F.lit("")))
    counted = rows.select(ROW, F.expr(f"""transform(array({WORDS}), w -> struct(
        CASE WHEN w[0] = '' THEN 0L ELSE bigint(size(w)) END AS n_words, {REPEATED_WORDS} AS n_repeat_words))[0]""").alias("w"),
        F.expr(f"bigint(length(regexp_replace(text, r'[{BLANKS}]+', '')))").alias("word_chars"),
        F.expr("bigint(length(regexp_replace(text, '[^#*$%&|<>]+', '')))").alias("n_symbols"),
        F.expr(f"transform(array({LINES}), l -> bigint(size(l) - size(array_distinct(l))))[0]").alias("n_dup_lines"))
    return counted.select(ROW, "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than half of the words repeat: rejected whatever the labels say."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def certified_cutoffs(counts: DataFrame, guarantee: Guarantee = Guarantee()) -> DataFrame:
    """(stratum, signal, cutoff): the best certified cutoff of each signal; none where no candidate passes.

    ``counts`` has columns stratum, good (boolean, NULL where unknown) and one
    per signal.  Each candidate value is tried twice: rejecting what exceeds
    it, then also what equals it, as many copies of one text may share a value.
    Of the certified cutoffs the one that tells known bad from known good
    documents best is taken, the loosest of equal ones.
    """
    signals = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS]))
    long = counts.select("stratum", "good", signals.alias("s")).select("stratum", "good", "s.*")
    candidates = long.groupBy("stratum", "signal").agg(
        F.percentile_approx("value", [1 - s for s in guarantee.shares], 10_000).alias("cutoffs"))
    candidates = candidates.withColumn("cutoffs", F.expr(f"sort_array(flatten(transform(cutoffs, c -> array(c, c * {JUST_BELOW}D))), false)"))
    passed = (long.where("good IS NOT NULL").join(candidates, ["stratum", "signal"])
              .select("stratum", "signal", "good", F.expr("size(filter(cutoffs, c -> value > c))").alias("over"))
              .groupBy("stratum", "signal", "over")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    # A document over n cutoffs is rejected by the tightest n of them.
    levels = 2 * len(guarantee.shares)
    by_level = (passed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
                .groupBy("stratum", "signal", "level").agg(
                    F.sum("good").alias("n"), F.sum("bad").alias("n_bad"),
                    F.sum(F.expr(f"if(over >= {levels} - level, good, 0)")).alias("lost"),
                    F.sum(F.expr(f"if(over >= {levels} - level, bad, 0)")).alias("caught")))
    risk = guarantee.false_rejection / len(SIGNALS)
    # Chance of so few losses if the true risk were as high as allowed: a binomial sum over logarithms.
    chance = F.expr(f"""CASE WHEN n = 0 OR lost >= {risk} * n THEN 1D ELSE aggregate(
        sequence(0L, lost), struct(n * ln(1 - {risk}) AS t, 0D AS total),
        (s, i) -> struct(s.t + ln((n - i) / (i + 1)) + ln({risk} / (1 - {risk})) AS t, s.total + exp(s.t) AS total),
        s -> s.total) END""")
    sequences = by_level.select("stratum", "signal").distinct().agg(F.count(F.lit(1)).alias("sequences"))
    tested = by_level.withColumn("chance", chance).crossJoin(sequences)  # one row
    so_far = Window.partitionBy("stratum", "signal").orderBy("level")
    certified = (tested.withColumn("worst", F.max("chance").over(so_far))
                 .where(F.col("worst") * F.col("sequences") <= 1 - guarantee.confidence))
    gain = F.expr("caught / greatest(n_bad, 1) - lost / n")
    best = certified.groupBy("stratum", "signal").agg(F.max(F.struct(gain.alias("gain"), (-F.col("level")).alias("level"))).alias("best"))
    return (best.where("best.gain > 0").join(candidates, ["stratum", "signal"])
            .select("stratum", "signal", F.expr("cutoffs[-best.level]").alias("cutoff")))


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
          text_column: str = "text", guarantee: Guarantee = Guarantee()) -> DataFrame:
    """Every document with its text counts, ``base_failed`` and ``kept``.

    Returns all columns as struct ``row`` beside those.  ``labels`` holds
    (doc_id, quality), 1 for good and 0 for bad; documents without a label,
    with a NULL one or with a NULL id are judged but certify nothing.  NULL is
    a stratum of its own.  A stratum with too few labels keeps all that pass
    the base rules, as nothing can be certified there.
    """
    counted = store(text_counts(documents, text_column), "text_counts")
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg((F.min("quality") == 1).alias("good")))
    values = counted.select(
        F.coalesce(F.col(f"{ROW}.`{stratum}`").cast("string"), F.lit("")).alias("stratum"),
        F.col(f"{ROW}.`{id_column}`").alias("doc_id"), *[F.expr(e).alias(s) for s, e in SIGNALS.items()],
        base_failed().alias("failed")).where("NOT failed")
    cutoffs = certified_cutoffs(values.join(known, "doc_id", "left"), guarantee)
    limits = cutoffs.groupBy("stratum").agg(
        *[F.max(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"max_{s}") for s in SIGNALS])
    limits = store(limits, "limits")
    # A few strata fit into every task, so documents need not move; more are joined like any table.
    small = F.broadcast(limits) if limits.count() <= BROADCAST_STRATA else limits
    judged = counted.withColumn("stratum", F.coalesce(F.col(f"{ROW}.`{stratum}`").cast("string"), F.lit(""))).join(small, "stratum", "left")
    over = " OR ".join(f"coalesce({e} > max_{s}, false)" for s, e in SIGNALS.items())
    return judged.select(ROW, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed().alias("base_failed"), (~base_failed() & ~F.expr(over)).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns only."""
    return unwrapped(judge(documents, labels, **options).where("kept"))
