"""Removing lines that repeat across a corpus, exactly or with a few characters changed.

If two lines differ in at most d edits and one is cut into d + 1 segments, some
segment stands unchanged in the other, moved by no more places than there are
segments before it.  So lines are indexed by their segments, and every line
looks up the parts of itself where a segment of an equally long or slightly
shorter line could stand.  Lines that meet there are compared by edit distance.

Segments are laid out by a length that many lines share, the next lower one of a
scale with four steps to each doubling.  A line then meets all lengths of a step
with the same few lookups; the characters beyond the last segment only count
when lines are compared.

Many lines may share a segment, as copies of a text with other words changed
do.  So before their texts are fetched, lines must also agree in length and in
which letters occur an odd number of times: one edit changes the length by one
at most, and that of two letters.

The longer a line, the more edits it may differ by.  Of two lines, the shorter
decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routekit.llm.rows import ROW, wrapped
from routekit.operators.components import connected_components
from routekit.session import store


def allowed(length: str, edits: int | None) -> str:
    """The edits within which a line of this length repeats, as SQL: ``edits``, or else 1 below 64 characters and one more each time the length doubles."""
    return f"length(bin({length} div 32))" if edits is None else str(edits)


def step(length: str) -> str:
    """The length by which a line of this length is cut, as SQL: its three highest binary digits, then zeros."""
    zeros = f"greatest(length(bin({length})) - 3, 0)"
    return f"shiftleft(shiftright({length}, {zeros}), {zeros})"


# For each number of edits up to that of the longest text that Spark can hold: the
# segments, and how far beside its place each is looked up.  If i edits lie before the first
# segment that is met, at most the others lie behind it, which bounds moves to the left.
MOST_EDITS = 27
PROBES = [[[i, move] for i in range(e + 1) for move in range(-min(i, e - i), i + 1)] for e in range(MOST_EDITS + 1)]
SEGMENTS = [[[i, 0] for i in range(e + 1)] for e in range(MOST_EDITS + 1)]


def keys(lines: DataFrame, grids: str, places: list) -> DataFrame:
    """(key, tag) for the segments of each line at the given places; ``grids`` is SQL for an array of (size, e), the lengths to cut by and their edits."""
    # Four bytes a character: a part in the middle is then found without reading the characters before it.
    return (lines.select("tag", F.encode("line", "UTF-32").alias("code"), F.expr(f"inline({grids})"))
            .select("tag", "code", "size", F.expr("size div (e + 1)").alias("width"), F.explode(F.lit(places)[F.col("e")]).alias("at"))
            .select(F.expr("xxhash64(size, at[0], substring(code, 4 * (at[0] * width + at[1]) + 1, 4 * width))").alias("key"), "tag"))


PLACES = 10**12  # lines a document may have; the place of a line is doc_id * PLACES + its number


def _lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc, line_no, place, line) for all lines that are not blank."""
    rows = documents.select(F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(-1)).alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return (rows.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(r"line RLIKE r'\S'")
            .withColumn("place", F.expr(f"CAST(doc_id AS DECIMAL(19,0)) * {PLACES} + line_no").cast("decimal(38,0)")))


LETTERS = "etaoinsr"
# The lowest bits of a tag: the allowed edits, the length without its higher digits, then one for each letter.
EDITS = (1 << 5) - 1
LENGTH_AT, LENGTHS = 5, (1 << 10) - 1
PARITY_AT, PARITY = 15, (1 << len(LETTERS)) - 1
HASH_AT = PARITY_AT + len(LETTERS)


def described(lines: DataFrame, edits: int | None = None) -> DataFrame:
    """Adds length, h and g, two hashes that stand for the line, and tag: a part of h beside the allowed edits, the length and the letters that occur an odd number of times."""
    odd = " | ".join(f"shiftleft((octet_length(line) - octet_length(replace(line, '{c}', ''))) & 1, {PARITY_AT + i})" for i, c in enumerate(LETTERS))
    return (lines.withColumns({"length": F.length("line"), "h": F.xxhash64("line"), "g": F.xxhash64(F.lit(1), "line")})
            .withColumn("tag", F.expr(f"shiftleft(shiftright(h, {HASH_AT}), {HASH_AT}) | {odd} | shiftleft(length & {LENGTHS}, {LENGTH_AT}) | {allowed('length', edits)}")))


def close_lines(lines: DataFrame, edits: int | None = None) -> DataFrame:
    """Pairs (later, earlier) of the places of different lines within the edits ``allowed`` for the shorter one; ``lines`` comes from ``described``."""
    own = f"array(struct({step('length')} AS size, {allowed('length', edits)} AS e))"
    shorter = "(length - less)"
    all_steps = f"""array_distinct(transform(filter(sequence(0, least({allowed('length', edits)}, length)), less -> less <= {allowed(shorter, edits)}),
        less -> struct({step(shorter)} AS size, {allowed(shorter, edits)} AS e)))"""
    least = f"greatest(length - {allowed('length', edits)}, 0)"
    near = f"CASE WHEN {step(least)} = {step('length')} THEN {own} ELSE {all_steps} END"  # few lines are near the border of a step
    lines = lines.select("tag", "line", "length", "place")
    index = keys(lines, own, SEGMENTS)
    probe = keys(lines, near, PROBES).withColumnRenamed("tag", "other")
    # The looked up line is the shorter one, so its edits count, and so much longer the other may be.
    alike = f"""tag <> other AND bit_count((tag ^ other) & {PARITY << PARITY_AT}L) <= 2 * (tag & {EDITS}L)
        AND (shiftright(other, {LENGTH_AT}) - shiftright(tag, {LENGTH_AT})) & {LENGTHS}L <= tag & {EDITS}L"""
    fewest = f"int(least(a & {EDITS}L, b & {EDITS}L))"
    met = store(probe.join(index, "key").where(alike)
                .select(F.greatest("tag", "other").alias("a"), F.least("tag", "other").alias("b")).distinct(), "lines_met")
    text = [lines.select(F.col("tag").alias(c), F.col("place").alias(f"{c}_place"), F.col("line").alias(f"{c}_line")) for c in ("a", "b")]
    both = met.join(text[0], "a").join(text[1], "b").where(f"levenshtein(a_line, b_line, {fewest}) >= 0")
    return both.select(F.greatest("a_place", "b_place").alias("later"), F.least("a_place", "b_place").alias("earlier"))


def repeated_lines(documents: DataFrame, edits: int | None = None, min_chars: int = 16, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every line that shares its class with another: (doc, doc_id, line_no, class_doc, class_line, n_links, kept).

    Lines that are equal or within ``edits`` edits (by default more for longer
    lines, see ``allowed``) are linked; a class is
    everything reachable over links, named by the document and number of its
    first line, which alone is kept.  ``n_links`` counts the different texts
    within those edits of the line.  In lines under ``min_chars`` characters one
    edit makes another word, so they repeat only exactly.  Blank lines divide
    the text and take no part.  Documents come in order of their id, those
    with a NULL id (-1 in the result) as one before those from 0; rows that
    repeat an id count as one document, so a line in the same place of them is
    no repeat.  ``doc`` tells rows with the same id and different texts apart.
    """
    found = _lines(documents, id_column, text_column)
    distinct = store(described(found.groupBy("line").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n")), edits), "lines")
    links = store(close_lines(distinct.where(F.col("length") >= min_chars), edits), "line_links")
    degree = (links.select(F.explode(F.array("later", "earlier")).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n_links")))
    groups = connected_components(links, "later", "earlier").join(degree, F.col("node") == F.col("place")).drop("place")
    classes = (distinct.select("place", "n", "h", "g").join(groups, F.col("place") == F.col("node"), "left")
               .where("n > 1 OR node IS NOT NULL")
               .select("h", "g", F.coalesce("component", "place").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (found.select("doc", "doc_id", "line_no", "place", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")).join(classes, ["h", "g"])
            .select("doc", "doc_id", "line_no", F.expr(f"bigint(floor(class / {PLACES}))").alias("class_doc"),
                    F.expr(f"int(pmod(class, {PLACES}))").alias("class_line"), "n_links", (F.col("place") == F.col("class")).alias("kept")))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents with one line of each class of ``repeated_lines`` left in the corpus.

    All rows and columns stay; only texts change.  A text of which every line
    repeats becomes empty, and a NULL text stays NULL.
    """
    gone = (repeated_lines(documents, id_column=id_column, text_column=text_column, **options).where("NOT kept")
            .groupBy("doc").agg(F.collect_set("line_no").alias("gone")))  # lines of one document
    doc = F.xxhash64(F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(-1)), F.col(f"`{text_column}`"))
    joined = wrapped(documents, doc=doc, text=F.col(f"`{text_column}`")).join(gone, "doc", "left")
    left = F.expr("""CASE WHEN gone IS NULL THEN text ELSE transform(array(split(text, '\n')), l ->
        array_join(transform(array_except(sequence(0, size(l) - 1), gone), i -> l[i]), '\n'))[0] END""")
    kept = joined.withColumn("text", left)
    return kept.select(*[F.col("text").alias(c) if c == text_column else F.col(f"{ROW}.`{c}`") for c in documents.columns])
