"""Nearest neighbours, repeated lines and near duplicates, each against plain Python."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from routekit.llm import line_dedup, neighbours, simhash


def true_neighbours(vectors, asks, k):
    out = {}
    for i in asks:
        distance = {j: float(np.sqrt(((vectors[i].astype(float) - v.astype(float))**2).sum())) for j, v in vectors.items() if j != i}
        out[i] = sorted(distance.items(), key=lambda x: (x[1], x[0]))[:k]
    return out


@pytest.mark.parametrize("copies", [0, 700])
def test_neighbours_recall(spark, copies):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    points = centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    points[:copies] = points[0]
    vectors = {i: p.astype(np.float32) for i, p in enumerate(points)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, "vec_id % 50 = 0").collect()
    want = true_neighbours(vectors, range(0, 3000, 50), 10)
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sum(len({j for j, _ in want[i]} & {j for j, _ in got.get(i, [])}) for i in want) >= 0.9 * 10 * len(want)
    for i, near in got.items():
        assert near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(abs(s - np.linalg.norm(vectors[i].astype(float) - vectors[j].astype(float))) < 1e-12 for j, s in near)
    if copies:
        assert [j for j, _ in got[50]] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_far_query_meets_all_rows(spark):
    """Two queries lie far from everything else; one id stands in two rows."""
    rng = np.random.default_rng(2)
    vectors = {i: v.astype(np.float32) for i, v in enumerate(rng.normal(size=(2000, 8)))}
    vectors[0], vectors[100] = vectors[0] + np.float32(5000), vectors[100] * np.float32(900)
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(7, [9e3] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in sorted(neighbours.nearest_neighbours(table, "vec_id % 100 = 0").collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert all(len(set(near)) == 10 for near in got.values()) and len(got) == 20
    want = true_neighbours(vectors, [0, 100], 10)
    assert got[100] == [j for j, _ in want[100]]
    repeated = float(np.linalg.norm(vectors[0].astype(float) - 9e3))
    assert got[0] == [j for j, _ in sorted({**dict(true_neighbours(vectors, [0], 2000)[0]), 7: min(repeated, dict(true_neighbours(vectors, [0], 2000)[0])[7])}.items(),
                                           key=lambda x: (x[1], x[0]))[:10]]


def test_neighbours_on_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.nearest_neighbours(table, "true").collect())
    assert got == [(0, 1, 1, 0.0), (0, 2, 7, 2.0), (1, 1, 0, 0.0), (1, 2, 7, 2.0), (7, 1, 0, 2.0), (7, 2, 1, 2.0)]
    assert neighbours.nearest_neighbours(table.limit(0), "true").count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(draw, text, edits):
    out = list(text)
    for _ in range(edits):
        at = draw.randrange(len(out) + 1)
        kind = draw.randrange(3)
        if kind == 0 or at == len(out):
            out.insert(at, draw.choice("abé"))
        elif kind == 1:
            out.pop(at)
        else:
            out[at] = draw.choice("abé")
    return "".join(out)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_close_lines_equal_all_pairs(spark, edits):
    draw = random.Random(edits)
    base = ["".join(draw.choice("abé\U0001f600") for _ in range(draw.randint(12, 20))) for _ in range(15)]
    lines = sorted({edited(draw, draw.choice(base), draw.randint(0, 4)) for _ in range(150)})
    table = line_dedup.described(spark.createDataFrame(list(enumerate(lines)), "place bigint, line string"), edits)
    got = [(r.earlier, r.later) for r in line_dedup.close_lines(table, edits).collect()]
    want = [(i, j) for j in range(len(lines)) for i in range(j) if edit_distance(lines[i], lines[j]) <= edits]
    assert sorted(got) == sorted(want)


def test_longer_lines_may_differ_by_more_edits(spark):
    """Made-up lines around the lengths at which one more edit is allowed."""
    draw = random.Random(8)
    base = ["".join(draw.choice("abcdé ") for _ in range(n)) for n in (30, 62, 64, 66, 127, 128, 130, 200, 257)]
    lines = sorted({edited(draw, text, n) for text in base for n in (0, 1, 2, 3, 4, 5)})
    table = line_dedup.described(spark.createDataFrame(list(enumerate(lines)), "place bigint, line string"))
    got = [(r.earlier, r.later) for r in line_dedup.close_lines(table).collect()]
    limit = lambda a, b: 1 + sum(min(len(a), len(b)) >= n for n in (64, 128, 256))
    want = [(i, j) for j in range(len(lines)) for i in range(j) if edit_distance(lines[i], lines[j]) <= limit(lines[i], lines[j])]
    assert sorted(got) == sorted(want)


def test_repeated_lines_leave_the_corpus_once(spark):
    line, other = "this line stands in several documents", "nothing like it is found elsewhere"
    rows = [(3, f"{line}\n{other}\nshort", 0), (1, f"first\n{line}!\n\n", 1), (2, line, 2), (2, line, 3), (None, None, 4), (4, "", 5), (5, f"{line}\n{line}", 6)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, place int")
    kept = {r.place: r.text for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert kept == {0: f"{other}\nshort", 1: f"first\n{line}!\n\n", 2: "", 3: "", 4: None, 5: "", 6: ""}
    found = line_dedup.repeated_lines(documents).collect()
    assert {(r.class_doc, r.class_line) for r in found} == {(1, 1)}
    assert {r.n_links for r in found} == {1}


def test_short_lines_repeat_exactly(spark):
    documents = spark.createDataFrame([(1, "Menu\n\nHome\n "), (2, "Menu\n\nHomes\n "), (3, "}\nMenu\n}")], "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert kept == {1: "Menu\n\nHome\n ", 2: "\nHomes\n ", 3: "}"}


def test_line_dedup_on_odd_rows(odd_documents):
    kept = line_dedup.drop_repeated_lines(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_documents.collect()))
    assert line_dedup.drop_repeated_lines(odd_documents.limit(0)).count() == 0


def fingerprint_by_hand(text, k):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(9)
    base = [[f"w{draw.randint(0, 500)}" for _ in range(draw.randint(1, 120))] for _ in range(40)]
    texts = [None, "", "  "]
    for _ in range(400):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = f"W{draw.randint(0, 500)}"
        texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [fingerprint_by_hand(t, 4) for t in texts]
    group = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents, 4, 4).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(documents, 4, 4).collect())
    assert kept == sorted(set(group))


def test_near_duplicates_on_odd_rows(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents, 4, 4)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 2, 5, 6, 7} <= set(ids) and 3 not in ids
    assert simhash.near_duplicates(odd_documents.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("max_bits", range(8))
def test_position_sets_meet_every_close_pair(max_bits):
    from itertools import combinations

    sets = simhash.position_sets(max_bits)
    assert all(any(set(s) <= set(equal) for s in sets) for equal in combinations(range(8), 8 - max_bits))
