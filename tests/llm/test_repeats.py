"""Repeated passages, lines and near-duplicates against brute-force versions."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from tablero.llm import repeated_lines, repeated_passages, simhash_groups


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, repeats inside a text, copies, odd white space and nulls."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)] + ["A", "the"]
    pool = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(12)]
    out = {}
    for i in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(3)]
        parts += rng.sample(pool, rng.randint(0, 2))
        rng.shuffle(parts)
        out[i * 3] = rng.choice(["\n", " \t", "\n\n"]).join(parts)
    out[500], out[501], out[502] = None, "", "   \x1c "
    out[503] = "same " * 90
    out[504] = out[0]
    out[505] = "same " * 30 + "end"
    return out


@pytest.fixture(scope="module")
def frame(spark, texts):
    return spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, n_lines string").repartition(3)


def test_repeated_passages(frame, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PASSAGES_PER_PHRASE", 3)
    seen, expected = set(), {}
    for doc in sorted(texts):
        words = (texts[doc] or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                gone.update(range(i, i + 20))
            seen.add(key)
        expected[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    rows = repeated_passages.without_repeated_passages(frame).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert any(n for _, n, _ in expected.values())


def test_passage_in_every_text_needs_no_single_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PASSAGES_PER_PHRASE", 50)
    shared = " ".join(f"s{i}" for i in range(24))
    frame = spark.createDataFrame([(i, f"a{i} b{i} {shared} c{i} d{i}") for i in range(400)], "doc_id long, text string")
    dealt, located = [], repeated_passages._located
    monkeypatch.setattr(repeated_passages, "_located", lambda passages, window: dealt.append(passages) or located(passages, window))
    rows = repeated_passages.without_repeated_passages(frame).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: 24 if i else 0 for i in range(400)}
    assert all(r["count"] <= 50 for r in dealt[0].groupBy("shard").count().collect())


def test_repeated_lines(frame, texts):
    fold = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(fold)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rows = {r.doc_id: r for r in repeated_lines.without_repeated_lines(frame).collect()}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        assert (rows[doc].n_lines, rows[doc].n_dropped, rows[doc].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_whole_texts(frame, texts):
    rows = simhash_groups.near_duplicate_groups(frame).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == {d: _fingerprint(t) for d, t in texts.items()}


def test_links_within_two_bits(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(25)]
    bits = {}
    for i in range(300):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 4)):
            value ^= 1 << rng.randrange(64)
        bits.setdefault(value, i)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for v, i in bits.items()]
    links = simhash_groups._links_within(spark.createDataFrame(rows, "fingerprint long, id long"), 2)
    found = {r.node: r.component for r in simhash_groups.connected_components(links).collect()}
    label = {i: i for i in bits.values()}
    while True:
        pairs = [(i, j) for a, i in bits.items() for b, j in bits.items() if (a ^ b).bit_count() <= 2 and label[j] < label[i]]
        if not pairs:
            break
        for i, j in pairs:
            label[i] = min(label[i], label[j])
    assert {i: found.get(i, i) for i in label} == label


def test_empty_table(frame):
    none = frame.where("doc_id < 0")
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert repeated_lines.without_repeated_lines(none).count() == 0
    assert simhash_groups.near_duplicate_groups(none).count() == 0


def test_repeated_and_null_ids(spark):
    line = "a line that is long enough to count as one"
    rows = [(1, line), (1, line), (2, line), (3, "other\n" + line), (None, line)]
    out = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, hashlib.md5(r.text.encode()).hexdigest() != hashlib.md5(b"").hexdigest()) for r in out.collect()) == [
        (0, True), (1, False), (1, False), (2, False), (3, True)]
