"""Vectors, secrets, packing, benchmark leaks, revisits and quality rules on small made-up rows."""

import datetime
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablero.llm import benchmark_leaks, near_vectors, packing, quality_rules, reports, revisits, secret_scan
from tablero.sources.tables import read_table


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART_ROWS", 20)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    rows = [(i, [float(v) for v in np.float32(centres[i % 12] + rng.standard_normal(16) * rng.choice([0.05, 0.25]))]) for i in range(240)]
    rows += [(1000 + i, rows[3][1]) for i in range(30)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    out = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    sound = [(i, np.float64(v)) for i, v in rows if i < 2000]
    x = np.stack([v for _, v in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    expected = {i: int(links[k].sum()) - 1 for k, (i, _) in enumerate(sound)}
    found = {i: out[i].n_links for i in expected}
    assert all(found[i] <= n for i, n in expected.items()) and sum(found.values()) >= 0.99 * sum(expected.values())
    assert all(out[i].n_links == 0 and out[i].component_id == i for i in range(2000, 2005))


def test_secrets(spark):
    mixed = "Zx9" + "aB3dE5" * 5
    parts = ['token = "abc12345"', "PASSWORD:x", "api_key='k=v/12345'", "AKIA" + "Z9" * 10, "AKIAX", "deadbeef" * 4, "abc", "é😀", mixed, 'secret: "' + "0a" * 16 + '"']
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(parts, k=rng.randint(0, 9))) for i in range(60)} | {98: "", 99: None}
    patterns = [(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 6),
                (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    frame = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in texts.items()], "doc_id long, text string, source string")
    for r in secret_scan.document_secrets(frame).collect():
        spans = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(patterns) for m in re.finditer(p, texts[r.doc_id] or "") if ok(m))
        assert [tuple(s) for s in r.base] == spans
        assert sum(s.kind == 3 for s in r.spans) >= (texts[r.doc_id] or "").split().count(mixed)
    shared = frame.withColumn("source", F.col("doc_id").cast("string"))
    assert not any(s.kind == 3 for r in secret_scan.document_secrets(shared).collect() for s in r.spans)


def test_secrets_are_counted_by_kind(spark, tmp_dir):
    # Made-up credentials.
    texts = ["secret=abcdef " * 3 + "AKIA" + "Z9" * 8, "ab" * 12 + " " + "cd" * 12, None]
    spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = reports.secrets_in_documents(spark, tmp_dir).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(3, 1, 0), (0, 0, 2), (0, 0, 0)]
    assert [r.base_sha256 for r in rows] == [hashlib.sha256(s.encode()).hexdigest() for s in (
        "assign:0:13,assign:14:27,assign:28:41,access:42:62", "hex:0:24,hex:25:49", "")]


def test_long_text_full_of_secrets(spark):
    # Made-up hexadecimal strings.
    text = " ".join(f"{i:032x}" for i in range(60_000))
    frame = spark.createDataFrame([(1, text, "a"), (1, text + " ", "b"), (None, "", None)], "doc_id long, text string, source string")
    started = time.monotonic()
    rows = secret_scan.document_secrets(frame).collect()
    assert sorted(len(r.base) for r in rows) == [0, 60_000, 60_000] and time.monotonic() - started < 20
    assert all(s.start == 33 * i and s.end == s.start + 32 for r in rows for i, s in enumerate(r.base))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(["word", "Éa", "12 ", "\n", "it's", "😀", "<|endoftext|>", "　x", "a\x85b"], k=rng.choice([0, 5, 300, 3000]))) for i in range(60)}
    texts[70] = None
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    rows = packing.packed_pieces(frame, **reports.default_vocabulary(), open_windows=4).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for doc, text in texts.items():
        pieces = sorted(docs[doc], key=lambda r: r.start)
        ids = [i for p in pieces for i in p.ids]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in sequences.values():
        ends = np.cumsum([0, *(p.length for p in sorted(pieces, key=lambda r: r.offset))])
        assert sorted(p.offset for p in pieces) == ends[:-1].tolist() and ends[-1] <= 1024


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    items = {i: rng.choices(words, k=rng.randint(20, 50)) for i in range(20)}
    docs, expected = {}, set()
    for i in range(80):
        text = rng.choices(words, k=rng.randint(0, 300))
        if i % 2:
            item = list(items[i % 20])
            if i % 4 == 1:
                item[0] = "edited"
            at = rng.randint(0, len(text))
            text[at:at] = item
            expected.add((i, i % 20))
        docs[i] = " ".join(text)
    docs[100], docs[101] = None, "short"
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(v).upper()) for k, v in items.items()] + [(50, None), (51, "w1 w2")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(frame, bench).collect()} == expected
    assert benchmark_leaks.benchmark_leaks(frame.where("doc_id < 0"), bench).count() == 0


def test_revisits(spark):
    at = lambda h: datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=h)
    rows = [(1, "response", "HTTP://A.org:80/x#f", at(0), 200, {"ETag": '"1"', "Server": "s"}, "one"),
            (2, "response", "http://a.org/x", at(30), 200, {"ETag": '"2"'}, "two"), (3, "response", "http://a.org/x", at(31), 500, {}, "error"),
            (4, "revisit", "http://a.org/x", at(29), 304, {"etag": 'W/"1"', "server": "t", "date": "d"}, None),
            (5, "revisit", "http://a.org/x", at(60), 304, {"etag": '"2"'}, None), (6, "revisit", "http://a.org/x", at(61), 304, {"etag": '"1"'}, None),
            (7, "revisit", "http://a.org/x", at(0), 304, {}, None), (8, "revisit", None, at(9), 304, None, None), (9, "revisit", "http://a.org/x", at(62), 304, None, None),
            (10, "response", "http://b.org", at(1), 200, {"Vary": "a", "vary": "b", "Set-Cookie": "x=1", "set-cookie": "y=2"}, "three"),
            (11, "revisit", "http://b.org/", at(2), 304, {"Date": "d", "date": "e"}, None),
            (12, "response", "http://c.org", at(1), 200, None, "four"), (13, "revisit", "http://c.org", at(2), 304, {"Date": "d"}, None)]
    frame = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, payload string")
    out = {r.record_id: r for r in revisits.resolved_revisits(frame).collect()}
    assert {i: (r.outcome, r.payload) for i, r in out.items()} == {
        4: ("resolved", "one"), 5: ("resolved", "two"), 6: ("changed", None), 7: ("missing", None), 8: ("missing", None), 9: ("resolved", "two"),
        11: ("resolved", "three"), 13: ("resolved", "four")}
    assert out[4].headers == {"etag": 'W/"1"', "server": "s", "date": "d"}
    assert out[11].headers == {"vary": "a, b", "set-cookie": "x=1, y=2", "date": "d, e"}
    assert out[13].headers == {"date": "d"} and out[6].headers is None
    assert revisits.resolved_revisits(frame.limit(0)).count() == 0


def test_quality_rules_on_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents").withColumn("quality", F.lit(5)), read_table(spark, sf001, "labels")
    model = quality_rules.quality_model(docs, labels.where("doc_id % 4 > 0"))
    scores = docs.select("doc_id", model.score(quality_rules.text_statistics(docs["text"])).alias("score"))
    rows = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(quality_rules.text_statistics(F.col("text")))).collect())
