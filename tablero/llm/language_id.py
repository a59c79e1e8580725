"""Language identification by character n-grams.

Runs of one to three letters are counted in hash buckets, weighted by how few documents hold
them, and scored by a multinomial logistic regression. It is fitted online with per-weight steps
(follow the regularised leader), and most weights stay zero. A temperature, chosen on documents
that the fit has not seen, turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged
from tablero.llm.words import mix, slices

BUCKETS = 1 << 15
#: The language given to texts that have no letter.
UNDETERMINED = "und"
#: Texts are read in parts of this many characters.
_PART = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point a hash of its lower-case letter, or 0 if it is none."""
    points = np.zeros(0x110000, np.uint64)
    for i in range(0x110000):
        char = chr(i)
        if char.isalpha():
            points[i] = ord(char.lower()[0])
    return np.where(points > 0, mix(points) | np.uint64(1), np.uint64(0))


def text_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's letter n-grams, in order, and how often each occurs.

    Case is ignored, and everything between two words counts as one gap. A text without a
    letter has no n-grams.
    """
    counts, tail, times = np.zeros(1, np.int64), np.zeros(1, np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for start in range(0, len(text), _PART):
        codes = _letters()[np.frombuffer(text[start:start + _PART].encode("utf-32-le", "surrogatepass"), np.uint32)]
        kept = codes != 0
        kept[1:] |= codes[:-1] != 0
        kept[0] |= tail[-1] != 0
        codes, old = np.concatenate((tail, codes[kept])), len(tail)
        pairs = codes[:-1] * times + codes[1:]
        triples = pairs[:-1] * times + codes[2:]
        letters = codes[old:]
        grams = mix(np.concatenate((letters[letters != 0], pairs[old - 1:], triples[max(old - 2, 0):])))
        counts = counts + np.bincount((grams >> np.uint64(49)).view(np.int64), minlength=BUCKETS)
        tail = codes[-2:]
    if len(tail) == 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _weighted(found: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * rarity[found]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def gram_rarity(texts: DataFrame) -> np.ndarray:
    """The weight of every bucket, from the number of ``texts`` that hold it.

    Every task combines its texts, so the driver gets at most one number per bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held[text_grams(text.as_py() or "")[0]] += 1
                held[BUCKETS] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(held[used])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    held = np.zeros(BUCKETS + 1)
    for r in rows.collect():
        held[r.bucket] = r.n
    return np.log((1 + held[BUCKETS]) / (1 + held[:BUCKETS])) + 1


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def leader_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, rate: float = 1.0,
                   lasso: float = 0.02, ridge: float = 0.01) -> np.ndarray:
    """Fit weights (bucket, class) to rows of buckets, their values and a class, in this order.

    After each row every weight is the minimiser of all gradients so far plus the penalties
    ``lasso`` (on its size) and ``ridge`` (on its square), so weights of weak n-grams are exactly 0.
    """
    pull, energy = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((1 + np.sqrt(energy[at])) / rate + ridge))

    for _ in range(passes):
        for found, values, label in rows:
            w = weights(found)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            more = energy[found] + gradient ** 2
            pull[found] += gradient - (np.sqrt(more) - np.sqrt(energy[found])) / rate * w
            energy[found] = more
    return weights(slice(None))


def calibrated_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which ``labels`` are most likely, between 1/20 and 20.

    One label more than given is taken to be wrong, so that no finite sample makes scores certain.
    """
    if not len(labels):
        return 1.0
    wrong = 1 / (len(labels) + 1)

    def loss(temperature: float) -> float:
        logs = np.log(np.maximum(_softmax(scores / temperature), 1e-300))
        return -float((1 - wrong) * logs[np.arange(len(labels)), labels].mean() + wrong * logs.mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


@dataclass(frozen=True)
class LanguageModel:
    """Learnt languages with the weights of every n-gram bucket."""

    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def language(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score``, the probability of that language.

        A text that is null or has no letter is ``und`` with score 0, and so is every text if no
        language was learnt.
        """

        def run(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for text in texts:
                found, counts = text_grams(text.as_py() or "")
                if not len(found) or not self.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                likely = _softmax(_weighted(found, counts, self.rarity) @ self.weights[found] / self.temperature)
                names.append(self.languages[int(likely.argmax())])
                scores.append(float(likely.max()))
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

        return F.arrow_udf(run, "lang_pred string, score double")(text.cast("string"))


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of the doc_id and text length.

    Each language is thinned by its own share, so nothing is ranked or sorted.
    """
    sizes = docs.groupBy("lang").agg(F.count("*").alias("of"))
    place = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
    return docs.join(F.broadcast(sizes), "lang").where(place * F.col("of") < per_language)


def language_model(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn the languages of ``doc_id, text, lang``; rows without a text, letter or lang are left out.

    N-gram frequencies come from all rows, the weights from about ``per_language`` documents of
    each language: every fifth calibrates the probabilities and the others are fitted. Their
    n-grams, not their texts, go to one task. Memory grows with the number of languages.
    """
    known = docs.where("lang is not null and text is not null").select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rarity = gram_rarity(known)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams = [text_grams(t.as_py()) for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["lang"], part["place"], pa.array([g[0] for g in grams], pa.list_(pa.int32())),
                     pa.array([_weighted(*g, rarity) for g in grams], pa.list_(pa.float64()))], names=["lang", "place", "found", "values"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("lang", "ascending")])
        languages = sorted(set(table["lang"].to_pylist()))
        rows = [(f.values.to_numpy(), v.values.to_numpy(), languages.index(lang.as_py()))
                for lang, f, v in zip(table["lang"], table["found"], table["values"])]
        weights = leader_weights([r for i, r in enumerate(rows) if i % 5], len(languages))
        unseen = rows[::5]
        temperature = calibrated_temperature(np.array([v @ weights[f] for f, v, _ in unseen]), np.array([y for *_, y in unseen]))
        return pa.table({"lang": languages, "weights": pa.array(list(weights.T), pa.list_(pa.float64())),
                         "temperature": [temperature] * len(languages)})

    sample = _sample(known, per_language).select("lang", "text", F.xxhash64("doc_id", "lang").alias("place"))
    rows = staged(sample.mapInArrow(features, "lang string, place long, found array<int>, values array<double>")).where(F.size("found") > 0)
    fitted = sorted(rows.groupBy().applyInArrow(fit, "lang string, weights array<double>, temperature double").collect())
    weights = np.array([r.weights for r in fitted], np.float32).reshape(len(fitted), BUCKETS).T
    return LanguageModel(tuple(r.lang for r in fitted), rarity, np.ascontiguousarray(weights), fitted[0].temperature if fitted else 1.0)
