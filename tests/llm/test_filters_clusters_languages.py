"""Filter interactions, centroid clusters and languages against brute force and held-out documents."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablero.llm import centroid_clusters, filter_audit, language_id, reports, vantage_tree
from tablero.sources.tables import read_table


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {k for k, failed in tests.items() if failed}


def test_filter_interactions_match_filtering_in_every_order(spark):
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(150)] + ["É\x0b", "&", "ABC", "\n", "\x1c"]
    docs = [(i, " ".join(rng.choices(pool[:rng.choice([3, 150, 155])], k=rng.choice([0, 90, 130]))), rng.choice(["x", "y", None]), 7) for i in range(90)]
    docs += [(100 + i, docs[i][1], "y", 7) for i in range(0, 60, 2)] + [(200, None, "", 7), (201, None, "x", 7), (202, "", None, 7)]
    docs += [docs[5], docs[5], (None, docs[4][1], "x", 7), (None, docs[4][1], "x", 7), (300, "A" * 200_000, "long", 7)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    marked = {k: tuple(any(row[0] == k and row[j] == 1 for row in labels) for j in (1, 2)) for k, *_ in labels if k is not None}
    least = {}
    for i, text, *_ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    rows = [(part or "", _failed(text or "") | ({"E"} if i is not None and i > least[text or ""] else set()), *marked.get(i, (False, False)))
            for i, text, part, _ in docs]
    expected = {}
    for part in {r[0] for r in rows}:
        removed_at = Counter()
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = [r for r in rows if r[0] == part and name in r[1]]
                removed_at[name] += len(gone)
                expected[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in failing),
                                                        sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(removed_at[name])
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    out = filter_audit.filter_interactions(frame, marks)
    assert {tuple(r)[:3]: list(r)[3:] for r in out.collect()} == expected
    assert filter_audit.filter_interactions(frame.limit(0), marks).count() == 0


def test_shares_of_other_numbers_of_filters():
    rng = random.Random(1)
    for n in (1, 2, 4):
        removed = [0] + [rng.randint(0, 50) for _ in range(2 ** n - 1)]
        shares = filter_audit.shapley_values(removed)
        for i in range(n):
            gains = [removed[sum(1 << j for j in order[:order.index(i) + 1])] - removed[sum(1 << j for j in order[:order.index(i)])]
                     for order in permutations(range(n))]
            assert shares[i] * math.factorial(n) == sum(gains)


@pytest.mark.parametrize("points,size,spread", [(1, 3, 4), (8, 64, 300), (90, 2, 6), (40, 5, 1 << 30)])
def test_nearest_points_and_ties(points, size, spread):
    rng = np.random.default_rng(points)
    centres, rows = rng.integers(-spread, spread, (points, size)), rng.integers(-spread, spread, (700, size))
    centres[points // 2] = centres[0]
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(r, c)) for c in centres] for r in rows]
    nearest, distance = vantage_tree.VantageTree(centres).nearest(rows)
    assert nearest.tolist() == [d.index(min(d)) for d in exact]
    assert distance.tolist() == [min(*d, 2 ** 63 - 1) for d in exact]


def test_clusters(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in np.float32(rng.standard_normal(64) * 0.1 + i % 5)], 1) for i in range(300)]
    rows += [(7, rows[7][1], 1), (400, rows[9][1], 1), (None, rows[3][1], 1)]
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 63, 1), (503, [0.0] * 63 + [None], 1), (504, [float("nan")] * 64, 1), (505, [float("-inf")] * 64, 1), (506, [1e30] * 64, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(3)
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows]
    key = lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(kept, key=key)[:8]]
    apart = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(10):
        groups = {}
        for _, v in kept:
            groups.setdefault(apart(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, *apart(v)) for i, v in kept]
    inertia = Counter()
    for _, d, k in found:
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = [(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found]
    out = centroid_clusters.centroid_clusters(frame)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)
    empty = centroid_clusters.centroid_clusters(frame.where("vec_id > 450"))
    assert empty.columns == out.columns and empty.count() == 0
    assert centroid_clusters.centroid_clusters(frame.where("vec_id < 3")).count() == 3


def test_grams_of_long_texts(monkeypatch):
    text = "Ärger 12 über\tdie  große Straße; 🙂 " * 9 + "İ?"
    whole = language_id.text_grams(text)
    letters = re.sub(r"[\W\d]+", " ", " " + text)
    assert whole[1].sum() == len(letters.replace(" ", "")) + len(letters) - 1 + len(letters) - 2
    for part in (1, 2, 7):
        monkeypatch.setattr(language_id, "_PART", part)
        assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.text_grams(text)))


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = reports.detected_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang]) > 0.97


def test_languages_of_odd_texts(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "der Hund lief über die Straße", "en" if i % 2 else "de", 1.0) for i in range(40)]
    rows += [(50, None, "en", 1.0), (51, "12 !", "de", 1.0), (None, "", None, 1.0), (53, "the mat " * 200_000, None, 1.0), (53, "Die STRASSE", None, 1.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.language_model(frame)
    found = frame.where("doc_id >= 50 or doc_id is null").select(model.language(F.col("text")).alias("f")).collect()
    assert [r.f.lang_pred for r in found] == ["und", "und", "und", "en", "de"]
    untaught = language_id.language_model(frame.limit(0))
    assert {r.f.lang_pred for r in frame.select(untaught.language(F.col("text")).alias("f")).collect()} == {"und"}
