"""Tokenizing, token files, packing and the language model."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from routekit.llm import language_model, packing, pieces, token_files
from routekit.llm.byte_tokens import TokenCounts
from routekit.llm.elias_fano import EliasFano
from routekit.session import run_dir

SAMPLES = ["", " ", "Hello  world", "naïve café,\tdon't — ½ \U0001f600\n\n  x", "aaaa" * 50, "\u2581 \u2581x", "1234567890 3.14", "ЁЖ 漢字 \u0301"]


def random_texts(n=300):
    draw = random.Random(7)
    parts = ["the ", "tion", " ing", "ß", "é", ".", ",", "\n", "  ", "\t", "A", "zz", "0", "\U0001f600", "'s", "\u2003", "und", "-"]
    return SAMPLES + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(n)]


def test_pieces_equal_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizers}/piece_bpe_32k.model"
    library, texts = SentencePieceProcessor(model_file=model), random_texts()
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id int, text string")
    for r in pieces.piece_round_trip(rows, model).collect():
        ids = library.encode([*texts, ""][r.id], add_eos=True)
        assert r.ids == ids and r.decoded == library.decode(ids)


def test_token_files_round_trip(spark, tokenizers):
    from tokenizers import Tokenizer

    name = f"{tokenizers}/byte_bpe_50k.json"
    library, texts = Tokenizer.from_file(name), [*random_texts(), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    shards = token_files.write_token_files(rows, run_dir(spark, "tests"), name, 2)
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(found, texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = token_files.Shard(shards.orderBy("start").first().path)
    assert first.document(2).tolist() == [*library.encode(texts[2], add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 1 << 40], list(range(0, 90_000, 7))])
def test_elias_fano(values):
    held = EliasFano.from_bytes(EliasFano.of(np.array(values, dtype=np.uint64)).to_bytes())
    assert held.values().tolist() == values
    assert all(held.select(i) == values[i] for i in range(0, len(values), 997))


def test_tokenizing_odd_rows(spark, odd_documents, tokenizers):
    assert pieces.piece_digests(odd_documents, f"{tokenizers}/piece_bpe_32k.model").count() == odd_documents.count()
    for documents in (odd_documents, odd_documents.limit(0)):
        shards = token_files.write_token_files(documents, run_dir(spark, "tests"), f"{tokenizers}/byte_bpe_50k.json", 2)
        assert token_files.read_token_files(shards).count() == documents.count()


def padding(counts, borders):
    return sum(int(c) * (min(b for b in borders if b >= n) - n) for n, c in enumerate(counts) if c)


def test_borders_need_least_padding():
    from itertools import combinations

    draw = random.Random(1)
    for _ in range(40):
        counts = np.array([0] + [draw.choice([0, 0, 1, 5, 50]) for _ in range(9)])
        lengths = np.flatnonzero(counts).tolist()
        for buckets in (1, 2, 3, 20):
            borders = packing.best_borders(counts, buckets)
            assert len(borders) <= buckets
            if lengths:
                tried = [(*c, lengths[-1]) for k in range(min(buckets, len(lengths))) for c in combinations(lengths[:-1], k)]
                assert padding(counts, borders) == min(padding(counts, t) for t in tried)


def test_token_counts_equal_the_library(tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    counter = TokenCounts(f"{tokenizers}/byte_bpe_50k.tiktoken")
    long = ["a" + " " * 60_000 + "b", "\n" * 49_990 + "x", "x" + "\t" * 60_000, " " * 60_000 + "\n\u2003y " + " " * 2_000 + "z"]
    for text in [*random_texts(), *long]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert counter.count(" " * 2_000_000 + "x") == counter.count(" " * 1_999_999) + counter.count(" x")


def test_every_token_is_packed_once(spark, odd_documents, tokenizers):
    name = f"{tokenizers}/byte_bpe_50k.tiktoken"
    packed = packing.pack(odd_documents, name, context=64, buckets=4, batch_tokens=256).collect()
    places = {(r.bucket, r.batch, r.slot) for r in packed}
    assert len(places) == len(packed)
    assert all(r.n_tokens <= r.bucket and r.slot < 256 // r.bucket for r in packed)
    for bucket in {r.bucket for r in packed}:  # full but for the last batch
        mine = [r.batch * (256 // bucket) + r.slot for r in packed if r.bucket == bucket]
        assert sorted(mine) == list(range(len(mine)))
    spans = sorted((r.start, r.n_tokens) for r in packed if r.doc_id == 6)
    assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
    assert [r.n_tokens for r in packed if r.doc_id == 2] == [1]
    assert packing.pack(odd_documents.limit(0), name).count() == 0


def test_language_model_learns_word_order(spark):
    """Made-up sentences in which each word allows only a few next ones."""
    draw = random.Random(8)
    rows = []
    for i in range(600):
        word, line = draw.randrange(50), []
        for _ in range(draw.randint(5, 60)):
            word = (word * 7 + draw.choice([1, 2, 3])) % 50
            line.append(f"W{word}")
        rows.append((i, " ".join(line)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = language_model.score_texts(documents, "doc_id % 5 <> 0").where("held_out").collect()
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)


def test_drawn_windows_look_up_no_other_words():
    size = language_model.ModelSize(context=2, shared=4)
    texts = [[b"a", b"b", b"c", b"d"], [], [b"e", b"a"]]
    codes = language_model._Codes([b"a", b"b"], {}, 9, size)
    row, _, places = codes.read(texts)
    codes = language_model._Codes([b"a", b"b"], {}, 9, size)
    # The second token and the fifth after it: b in the first text, e in the last.
    drawn = codes.windows(texts, 1, 5)
    assert drawn.tolist() == [row[[p, p - 1, p - 2]].tolist() for p in places[1::5]] == [[1, 0, 8], [codes[b"e"], 8, 8]]
    assert b"c" not in codes and b"d" not in codes


def test_language_model_on_odd_rows(odd_documents):
    import math

    found = language_model.score_texts(odd_documents, "doc_id <> 7").collect()
    assert len(found) == odd_documents.count()
    assert all(r.held_out for r in found if r.doc_id in (None, 7))
    empty = next(r for r in found if r.doc_id == 2)
    assert (empty.n_tokens, empty.n_known) == (1, 1)
    training = [(r.text or "").lower().split() for r in odd_documents.where("doc_id <> 7").collect()]
    tokens, vocabulary = sum(len(t) + 1 for t in training), len({w for t in training for w in t}) + 1
    assert empty.train_tokens == tokens
    assert math.isclose(empty.base_score, math.log10((len(training) + 1) / (tokens + vocabulary + 1)))
    assert language_model.score_texts(odd_documents.limit(0), "true").count() == 0


def test_next_word_probabilities_sum_to_one():
    size = language_model.ModelSize(updates=50)
    counts = np.random.default_rng(1).poisson(20.0, 49).astype(float)
    drawn = np.random.default_rng(2).integers(0, 49, (1000, size.context + 1))
    model = language_model.train(drawn, counts, size)
    for before in drawn[:5, 1:]:
        windows = np.column_stack([np.tile(before[::-1], (49, 1)), np.arange(49)])
        assert np.isclose((10.0 ** model.log10(windows.ravel(), np.arange(size.context, windows.size, size.context + 1))).sum(), 1, atol=1e-4)


def test_model_learns_from_all_places(spark):
    """Made-up texts in which one word follows the other; the first vectors see hardly any of them."""
    documents = spark.createDataFrame([(i, "left right " * 400) for i in range(200)], "doc_id bigint, text string")
    size = language_model.ModelSize(places=1, updates=1, passes=1, pass_batch=1024, pass_rate=0.05)
    found = language_model.score_texts(documents, "doc_id % 5 <> 0", size=size).where("held_out").collect()
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)


def test_word_counts_of_scored_texts(spark):
    """Counts and the plain score against a direct calculation, with words that few or no training texts hold."""
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(draw.randint(0, 80))) for _ in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    # A low limit on words looked up in memory, so that both ways of finding a count are used.
    found = language_model.score_texts(documents, "doc_id % 4 <> 0", size=language_model.ModelSize(looked_up=100)).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*t.split(), None])
    total = sum(counts.values())
    assert len(found) == len(texts)
    for row in found:
        tokens = [*texts[row.doc_id].split(), None]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 4 == 0, len(tokens), total)
        assert row.n_known == sum(w in counts for w in tokens)
        assert np.isclose(row.base_score, sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert np.isfinite(row.score) and row.score < 0
