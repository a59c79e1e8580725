"""Text likelihoods against direct counting, and the codes of the trie."""

import math
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablero.llm import ngram_trie, text_likelihood


@pytest.mark.parametrize("top", [0, 5, 1000, 2**40, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 7, 70_000])
def test_monotone_code_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top, n, np.uint64, endpoint=True))
    out = tempfile.TemporaryFile()
    ngram_trie.write_monotone(out, values)
    out.seek(0)
    data = np.frombuffer(out.read(), np.uint8)
    back, end = ngram_trie.read_monotone(data, 0)
    assert np.array_equal(back, values) and end == len(data)


@pytest.mark.parametrize("top", [0, 5, 1000, 2**40, 2**64 - 1])
def test_search_in_monotone_code(top):
    rng = np.random.default_rng(4)
    values = np.sort(rng.integers(0, top, 5000, np.uint64, endpoint=True))
    out = tempfile.TemporaryFile()
    ngram_trie.write_monotone(out, values)
    out.seek(0)
    coded = ngram_trie.Monotone(np.frombuffer(out.read(), np.uint8), 0)
    wanted = np.concatenate((values, rng.integers(0, 2**64 - 1, 500, np.uint64, endpoint=True), values + np.uint64(1)))
    assert np.array_equal(coded.successor(wanted), np.searchsorted(values, wanted))
    assert np.array_equal(coded.successor(wanted, 1000, 3000), np.clip(np.searchsorted(values, wanted), 1000, 3000))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "SHARD_TOKENS", 500)
    rng = random.Random(1)
    words = ["a", "É", "é", "b\xa0b", "The", "the"] + [f"w{i}" for i in range(60)]
    texts = {i: " \n".join(rng.choices(words, k=rng.randint(0, 40))) for i in range(80)}
    texts[90], texts[91], texts[92] = None, "", "never seen"
    fold = {i: i + 32 for i in range(65, 91)}
    tokens = {d: [w.decode() for w in (t or "").translate(fold).encode().split()] + [None] for d, t in texts.items()}
    train = [d for d in texts if d % 3 and d != 92]
    count = Counter(w for d in train for w in tokens[d])
    pairs = Counter(p for d in train for p in zip([0, *tokens[d]], tokens[d]))
    total, types = sum(count.values()), len(count)
    after = Counter(c for d in train for c in [0, *tokens[d][:-1]])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = text_likelihood.text_likelihood(frame, (F.col("doc_id") % 3 != 0) & (F.col("doc_id") != 92), prior=50.0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        one = lambda w: (count[w] + 1) / (total + types + 1)
        # Words never seen in training share one context of their own kind.
        two = [(pairs[c, w] + 50 * one(w)) / (after[c] + 50) for c, w in zip([0, *own], own)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(one(w)) for w in own), abs=1e-9)
        assert r.score == pytest.approx(sum(map(math.log10, two)), abs=1e-3 * len(own))


def test_no_training_texts(spark):
    frame = spark.createDataFrame([(1, "one two"), (None, None)], "doc_id long, text string")
    rows = text_likelihood.text_likelihood(frame, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3] and all(r.score < 1e-9 for r in rows)
    assert text_likelihood.text_likelihood(frame.where("doc_id > 5"), F.lit(True)).count() == 0


def test_words_beyond_the_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "SHARD_TOKENS", 20_000)
    words = [f"w{i}" for i in range((1 << 16) + 3000)]
    texts = [(1, " ".join(words)), (2, " ".join(words[::2])), (3, " ".join(words[1::2] + ["new", "new"]))]
    count = Counter(words + words[::2])
    total, types = len(words) + len(words[::2]) + 2, len(words) + 1
    pairs = Counter(p for t in (words, words[::2]) for p in zip([None, *t], [*t, None]))
    count[None] = 2  # the end of a text, which is also what its first word comes after
    rows = text_likelihood.text_likelihood(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 3).collect()
    for r, (_, text) in zip(sorted(rows), texts):
        own = text.split()
        base = math.fsum(math.log10((count[w] + 1) / (total + types + 1)) for w in own) + math.log10(3 / (total + types + 1))
        assert (r.n_tokens, r.n_known) == (len(own) + 1, sum(w in count for w in own) + 1)
        assert r.base_score == pytest.approx(base, rel=1e-10)  # a double's rounding over 70,000 terms
        score = math.fsum(math.log10((pairs[c, w] + 2000 * (count[w] + 1) / (total + types + 1)) / (count[c] + 2000))
                          for c, w in zip([None, *own], [*own, None]))
        assert r.score == pytest.approx(score, abs=1e-3 * len(own))


def test_pair_in_every_text_is_spread(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "SHARD_TOKENS", 500)
    frame = spark.createDataFrame([(i, f"common pair w{i}") for i in range(2000)], "doc_id long, text string")
    grouped, group_by = [], type(frame).groupBy
    monkeypatch.setattr(type(frame), "groupBy", lambda self, *by: grouped.append(self) or group_by(self, *by))
    scores = text_likelihood.text_likelihood(frame, F.lit(True), prior=50.0)
    sent = next(f for f in grouped if "entries" in f.columns)
    sizes = [r[1] for r in group_by(sent, "shard").agg(F.sum(F.length("entries"))).collect()]
    assert max(sizes) < 1000 * 16  # bytes of an entry
    one, rare = 2001 / (8000 + 2003 + 1), 2 / (8000 + 2003 + 1)
    expected = math.log10((2000 + 50 * one) / 2050) * 2 + math.log10((1 + 50 * rare) / 2050) + math.log10((1 + 50 * one) / 51)
    assert all(r.score == pytest.approx(expected, abs=4e-3) for r in scores.collect())
