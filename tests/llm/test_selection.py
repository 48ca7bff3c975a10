"""Sharding, the audit of filter orders and sampling after target texts, each against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from routekit.llm import filter_audit, sharding, target_sample
from routekit.llm.words import word_blocks
from routekit.session import run_dir


@pytest.mark.parametrize("block", [1, 3, 10, 1000])
def test_blocks_hold_all_words(block):
    text = b" a bb\tccc\n\x0b dddd" + b"e" * 50 + b" f "
    assert sum(word_blocks(text, block), []) == text.split()
    assert list(word_blocks(b"", block)) == []


def test_shards_follow_weights_and_move_few_keys(spark):
    weights = [1.0, 2.0, 0.0, 4.0]
    keys = spark.range(20_000)
    found = keys.select("id", sharding.shard_of(keys.id, weights).alias("now"), sharding.shard_of(keys.id.cast("string"), [*weights, 1.0]).alias("grown")).collect()
    assert all(r.grown in (r.now, 4) for r in found)
    sizes = Counter(r.now for r in found)
    assert sizes[2] == 0 and all(abs(sizes[i] / 20_000 - w / 7) < 0.015 for i, w in enumerate(weights))
    assert abs(sum(r.grown == 4 for r in found) / 20_000 - 1 / 8) < 0.015


def test_slots_have_no_gaps(spark):
    """A third of the made-up rows share a key."""
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id AS shard", "1 AS slot").repartition(7)
    found = sharding.number_in_shards(rows, "key", [1.0] * 5).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len({r.row.shard for r in found}) == 3000 and len({r.shard for r in found if r.row.key is None}) == 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_in_shards(rows.limit(0), "key", [1.0]).count() == 0


def test_written_shards_hold_all_records(spark, odd_documents):
    folder = run_dir(spark, "tests")
    sharding.write_shards(odd_documents, "doc_id", [1.0] * 3, folder)
    back = spark.read.parquet(folder)
    assert sorted(map(str, back.select(*[f"`{c}`" for c in odd_documents.columns]).collect())) == sorted(map(str, odd_documents.collect()))
    wrong = back.where(sharding.shard_of(back.doc_id, [1.0] * 3) != back.shard)
    assert wrong.count() == 0
    with pytest.raises(ValueError):
        sharding.write_shards(back, "doc_id", [1.0], folder)


def audited_by_hand(documents, labels):
    """(part, order, step) -> measures, by running the filters in every order over all documents."""
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None}

    def failed(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), i is not None and i > first[text]]
        return {f for f, t in zip("ABCDE", tests) if t}

    rows = [(part or "", i, failed(i, text or "")) for i, text, part in documents]
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[2]]
                redundant = sum(f in r[2] for r in gone)
                left = [r for r in left if f not in r[2]]
                gone += removed
                shapley[part, f] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, sum(r[0] == part and r[2] == {f} for r in rows),
                                          sum(r[1] in good for r in removed), sum(r[1] in toxic for r in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_running_every_order(spark):
    """Made-up texts that fail all combinations of the filters, some of them in many copies."""
    draw = random.Random(4)
    documents = [(None, "A b #", "en"), (None, "A b #", "en"), (3, None, None), (4, "", ""), (5, " \n", "en"), (5, "x", "en"), (5, "x", "en")]
    for i in range(400):
        words = [draw.choice(["w%d" % draw.randint(0, 3000 if i % 2 else 20), "É"]) for _ in range(draw.choice([20, 199, 200, 260]))]
        text = " ".join(words) + draw.choice(["", "", "#", "|"]) + "Q" * draw.choice([0, 0, 100])
        documents += [(draw.randint(0, 900), text, draw.choice(["en", "de"])) for _ in range(draw.choice([1, 1, 1, 5]))]
    labels = [(draw.randint(0, 900), draw.choice([0, 1, None]), draw.choice([0, 1, None])) for _ in range(700)] + [(None, 1, 1)]
    table = spark.createDataFrame(documents, "doc_id bigint, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(table, known).collect()}
    assert got == audited_by_hand(documents, labels)


def test_audit_on_odd_rows(spark, odd_documents):
    known = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(odd_documents, known).collect()
    assert len(found) == 600 * 5 and all(r.kept + r.removed <= 9 for r in found)
    assert filter_audit.audit_filters(odd_documents.limit(0), known).count() == 0


def runs_by_hand(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("block", [1, 5, 17, 1 << 20])
def test_runs_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(target_sample, "word_blocks", lambda text: word_blocks(text, block))
    for text in [None, "", "One", "one TWO", "a-b_c é9É x\U0001f600 \x7fZ", "to be or not to be, that's it"]:
        blocks = list(target_sample.run_buckets(text.encode() if text else None, 997))
        words, runs = runs_by_hand(text)
        assert sum(n for n, _ in blocks) == words
        assert sorted(b for _, found in blocks for b in found.tolist()) == sorted(r % 997 for r in runs)


def drawn_by_hand(documents, target, buckets=10_000):
    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(r % buckets for r in runs_by_hand(text)[1])
    for text in target:
        wanted.update(r % buckets for r in runs_by_hand(text)[1])
    every, all_wanted = sum(corpus.values()), sum(wanted.values())
    out, able = [], []
    for at, (i, text) in enumerate(documents):
        words, runs = runs_by_hand(text)
        weight = sum(math.floor(1000 * math.log((wanted[r % buckets] + 1) * (every + buckets) / ((corpus[r % buckets] + 1) * (all_wanted + buckets)))) for r in runs)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(runs), weight, score, None])
        if words >= 20:
            able.append((-score, math.inf if i is None else i, at))
    for rank, (_, _, at) in enumerate(sorted(able)[:len(able) * 5 // 100], 1):
        out[at][4] = rank
    return sorted(map(str, out))


def test_draw_equals_plain_python(spark):
    """Made-up texts: some use the words of the target, one of them stands in many rows."""
    draw = random.Random(6)
    target = [" ".join(draw.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(30)) for _ in range(10)]
    documents = [(None, target[0]), (None, target[0]), (1, None), (2, ""), (2, "two rows")]
    documents += [(i, " ".join(draw.choice(["Alpha", "beta", "w1", "w2", f"W{draw.randint(0, 99)}"]) for _ in range(draw.randint(0, 60)))) for i in range(10, 700)]
    documents += [(5, target[1])] * 60  # ties reach over the border of the share
    table = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(5)
    found = target_sample.draw_like(table, spark.createDataFrame([(t,) for t in target], "text string"), carry=["doc_id"])
    got = sorted(str([r.row.doc_id, r.n_features, r.weight, r.score, r["rank"]]) for r in found.collect())
    assert got == drawn_by_hand(documents, target)


@pytest.mark.parametrize("k", [1, 2, 400, 999, 1000])
def test_kth_key_is_exact(spark, k):
    draw = random.Random(k)
    pairs = [(draw.choice([draw.randint(-5, 5), 7, -(1 << 40)]), draw.choice([draw.randint(-3, 3), (1 << 63) - 1])) for _ in range(1000)]
    keys = spark.createDataFrame(pairs, "first bigint, second bigint").repartition(6)
    assert target_sample.kth_key(keys, k) == sorted(pairs)[k - 1]


def test_draw_on_odd_rows(spark, odd_documents):
    found = target_sample.draw_like(odd_documents, odd_documents.limit(0)).collect()
    assert len(found) == odd_documents.count() and all(r["rank"] is None for r in found)
    assert all(r.weight == 0 for r in found if not (r.row.text or "").strip())
    assert target_sample.draw_like(odd_documents.limit(0), odd_documents).count() == 0
