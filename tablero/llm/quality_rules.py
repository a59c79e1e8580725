"""A quality classifier made of a few readable rules over text statistics.

Shallow trees are fitted on labelled documents, every path from a root is taken as a rule (a
conjunction of thresholds), and a lasso logistic regression keeps the rules that matter. The
result is a Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged
from tablero.llm.words import hashed_words

#: Shares are per byte of the text.
_CLASSES = {
    "symbols": "#$%&*+<=>@\\^_`{}~", "bars": "|", "exclamations": "!", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789", "stops": ".?;:", "commas": ",", "breaks": "\n",
}
STATISTICS = ["length", *_CLASSES, "word_length", "new_words", "repeats"]


def _statistics(texts: pa.Array) -> pa.Array:
    half = len(texts) // 2
    if half and (pc.sum(pc.binary_length(texts)).as_py() or 0) > 4 << 20:
        return pa.concat_arrays([_statistics(texts[:half]), _statistics(texts[half:])])
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    columns = {"length": np.log1p(sizes)}
    counts = np.zeros((n, len(_CLASSES)))
    of = np.full(256, len(_CLASSES), np.int64)
    for k, chars in enumerate(_CLASSES.values()):
        of[list(chars.encode())] = k
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8)
        seen = np.bincount(data, minlength=256)
        counts[i] = np.bincount(of, weights=seen, minlength=len(_CLASSES) + 1)[:-1]
    for k, name in enumerate(_CLASSES):
        columns[name] = counts[:, k] / np.maximum(sizes, 1)
    text_no, hashes = hashed_words(texts)
    words = np.bincount(text_no, minlength=n)
    order = np.lexsort((hashes, text_no))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text_no[order][1:] != text_no[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_no[1:] == text_no[:-1])
    columns["word_length"] = sizes / np.maximum(words, 1)
    columns["new_words"] = np.bincount(text_no[order], weights=new, minlength=n) / np.maximum(words, 1)
    columns["repeats"] = np.bincount(text_no, weights=again, minlength=n) / np.maximum(words, 1)
    return pa.StructArray.from_arrays([pa.array(columns[s], pa.float64()) for s in STATISTICS], names=STATISTICS)


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` over a whole text; a null text counts as empty."""
    return F.arrow_udf(_statistics, ", ".join(f"{s} double" for s in STATISTICS))(text.cast("string"))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, is greater, threshold) conditions."""

    intercept: float
    rules: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, as an expression over a struct of statistics."""
        total = reduce(lambda a, b: a + b, [F.when(_holds(rule, statistics), w).otherwise(0.0)
                                            for rule, w in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[tuple[str, bool, float], ...], statistics: Column) -> Column:
    return reduce(lambda a, b: a & b, [statistics[s] > t if above else statistics[s] <= t for s, above, t in rule])


def tree_rules(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root in the printed form of a tree model, as a conjunctive rule."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4])))]
            bounds: dict[tuple[str, bool], float] = {}
            for _, (name, above, at) in path:
                known = bounds.get((name, above), at)
                bounds[name, above] = max(at, known) if above else min(at, known)
            rules.add(tuple((name, above, at) for (name, above), at in sorted(bounds.items())))
    return rules


def fit_quality_rules(labelled: DataFrame, max_rows: int = 20_000, trees: int = 24, depth: int = 3,
                      penalty: float = 1e-3, seed: int = 7) -> RuleModel:
    """Fit rules on ``statistics`` (see ``text_statistics``) and ``quality`` (1: good).

    At most ``max_rows`` rows are used, chosen by a hash of their statistics; rows without a
    label are left out. With fewer than two labels among them the model is a constant.
    """
    rows = staged(labelled.where("quality in (0, 1)").select(
        F.col("quality").cast("double").alias("label"), "statistics",
        array_to_vector(F.array(*[F.col("statistics")[s] for s in STATISTICS])).alias("features"),
    ).orderBy(F.xxhash64("statistics")).limit(max_rows))
    count, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not good or good == count:
        share = (float(good or 0) + 1) / (count + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    on = rows.select("label", array_to_vector(F.array(
        *[_holds(rule, F.col("statistics")).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(staged(on))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleModel:
    """Fit rules on the documents that ``labels`` (``doc_id, quality``) marks."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", text_statistics(F.col("text")).alias("statistics"))
    return fit_quality_rules(rows, max_rows)
