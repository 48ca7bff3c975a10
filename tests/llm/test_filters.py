"""Quality rules, importance resampling and URL verdicts."""

import math
import random
import re
from collections import Counter

import pytest

from routekit.llm import importance, quality_rules, url_filter


def counted_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_text_counts_equal_plain_python(spark, odd_documents):
    draw = random.Random(3)
    texts = [r.text for r in odd_documents.collect()]
    texts += ["".join(draw.choice(["a", "b", "a b", " ", "\n", "\t", "#é", "\u2003"]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in quality_rules.text_counts(rows).collect():
        assert tuple(r)[1:] == counted_by_hand(texts[r.row.i]), texts[r.row.i][:80]


def binomial_tail(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))


def test_certified_cutoffs_spare_good_documents(spark):
    """Made-up signal values: bad documents score high, except in a stratum where both kinds look alike."""
    draw = random.Random(1)
    rows = []
    for stratum, separate in (("clear", True), ("mixed", False), ("small", True)):
        for _ in range(3000 if stratum != "small" else 100):
            good = draw.random() < 0.9
            rows.append((stratum, good, draw.random() + (0 if good or not separate else 5), 0.0, 0.0, 0.0))
    table = spark.createDataFrame(rows, "stratum string, good boolean, symbols double, repeats double, lines double, length double")
    guarantee = quality_rules.Guarantee()
    found = {(r.stratum, r.signal): r.cutoff for r in quality_rules.certified_cutoffs(table, guarantee).collect()}
    assert ("clear", "symbols") in found and not any(s == "small" for s, _ in found)
    for (stratum, signal), cutoff in found.items():
        assert signal == "symbols"
        good = [r[2] for r in rows if r[0] == stratum and r[1]]
        lost = sum(v > cutoff for v in good)
        assert binomial_tail(lost, len(good), guarantee.false_rejection / 4) <= 0.05 / 12
    caught = [r[2] > found["clear", "symbols"] for r in rows if r[0] == "clear" and not r[1]]
    assert sum(caught) > 0.7 * len(caught)


@pytest.mark.parametrize("copies", [True, False])
def test_cutoffs_reach_junk_that_is_a_large_part(spark, copies):
    """Made-up signal values: 45 % of the documents are junk, either copies of one text or all different."""
    draw = random.Random(6)
    rows = [("en", False, 5.0 if copies else 5 + draw.random(), 0.0, 0.0, 0.0) if i % 20 < 9 else ("en", True, draw.random(), 0.0, 0.0, 0.0) for i in range(6000)]
    table = spark.createDataFrame(rows, "stratum string, good boolean, symbols double, repeats double, lines double, length double")
    (found,) = quality_rules.certified_cutoffs(table).collect()
    junk = [r[2] > found.cutoff for r in rows if not r[1]]
    assert sum(junk) >= (1 if copies else 0.95) * len(junk)
    assert not any(r[2] > found.cutoff for r in rows if r[1])


def test_quality_rules_on_odd_rows(odd_documents, labels):
    judged = quality_rules.judge(odd_documents, labels).collect()
    assert len(judged) == odd_documents.count()
    assert not any(r.kept for r in judged)  # all are too short or repeat themselves
    kept = quality_rules.keep_good(odd_documents.limit(0), labels)
    assert kept.columns == odd_documents.columns and kept.count() == 0


def quality_corpus(draw, n):
    """Made-up texts: good ones use one set of words, bad ones mostly another."""
    rows = []
    for i in range(n):
        good = draw.random() < 0.8
        words = [f"w{int(draw.expovariate(0.05))}" if good or draw.random() < 0.3 else f"junk{draw.randint(0, 50)}" for _ in range(draw.randint(5, 200))]
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_resampling_follows_good_documents(spark):
    rows = quality_corpus(random.Random(2), 1500)
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    known = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3 == 0], "doc_id bigint, quality int")
    kept = {r.doc_id for r in importance.resample(documents, known).collect()}
    held_out = [r for r in rows if r[0] % 3]
    good = [i in kept for i, _, q in held_out if q]
    bad = [i in kept for i, _, q in held_out if not q]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_resampling_on_odd_rows(odd_documents, labels):
    weighed = importance.weigh(odd_documents, labels).collect()
    assert len(weighed) == odd_documents.count()
    assert all(r.log_weight == 0 for r in weighed if not (r.row.text or "").strip())
    assert all(r.kept for r in importance.weigh(odd_documents, labels.limit(0)).collect())
    empty = importance.resample(odd_documents.limit(0), labels)
    assert empty.columns == odd_documents.columns and empty.count() == 0


@pytest.mark.parametrize("k", [1, 3, 500, 997, 1000])
def test_kth_largest_is_exact(spark, k):
    draw = random.Random(k)
    values = [draw.choice([0.5, draw.gauss(0, 1), -1e9, 1e-9 * draw.random()]) for _ in range(1000)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert importance.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


RULES = [url_filter.Rule(False, "bad.org/"), url_filter.Rule(True, "bad.org/good/"), url_filter.Rule(True, "fine.net/")]


def test_longest_site_rule_wins(spark):
    urls = ["http://bad.org/x", "https://www.BAD.org/good/1?q#f", "http://notbad.org/", "http://fine.net", "fine.net/", None, "x\n://a.fine.net/é#", "://bad.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got[0] == ("bad.org", "/x", "bad.org/", "block")
    assert got[1] == ("www.bad.org", "/good/1", "bad.org/good/", "allow")
    assert got[2][2] is None
    assert got[3][:3] == ("fine.net", "", None)
    assert got[4] == ("", "", None, "block") and got[5] == ("", "", None, "block")
    assert got[6] == ("a.fine.net", "/é", "fine.net/", "allow")
    assert got[7][3] == "block"
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_url_models_judge_by_likeness(spark):
    """Made-up URLs: those no rule decides are of the same two kinds as those rules decide."""
    draw = random.Random(5)
    words = {True: ["news", "science", "library", "garden"], False: ["casino", "xxx", "pills", "winbig"]}
    rows = []
    for i in range(4000):
        good = draw.random() < 0.5
        site = draw.choice([("fine.net" if good else "bad.org"), "other.com"])
        rows.append((i, f"http://{site}/{'-'.join(draw.choices(words[good], k=3))}/{draw.randint(0, 999)}", good))
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id int, url string")
    verdicts = {r.page_id: r.verdict == "allow" for r in url_filter.judge_urls(pages, RULES).where("rule IS NULL").collect()}
    assert sum(verdicts[i] == good for i, _, good in rows if i in verdicts) > 0.95 * len(verdicts)
