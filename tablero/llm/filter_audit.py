"""How much each document filter removes, and how that depends on the order of the filters.

A filter removes a document that fails it, unless an earlier filter removed it already. For
every coalition (set of filters) the documents that fail any of its filters are counted once.
What a filter removes at some place of an order is then the difference between two coalitions,
and its fair share over all orders is the solution of a small least-squares problem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A: few words, B: repetitive, C: many capitals, D: holds symbols of markup, E: copy of another text.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails: the sum of 1, 2, 4 and 8 for them."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size, capitals = F.char_length(text), F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    conditions = [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
                  100 * (size - capitals).cast("long") > 10 * size.cast("long"), text.rlike(r"[#$%&*|]")]
    return sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count documents by the set of filters that they fail.

    Returns ``part, fails`` (the bits of the failed filters, A being 1), ``n, good, toxic``: all
    documents, those labelled ``quality`` 1 and those labelled ``toxic`` 1. A null text is empty
    and a null part is the empty string. A document is a copy if another row holds the same text
    under a smaller doc_id; rows without a doc_id are never copies, nor make others copies. Of
    several labels of one doc_id the largest count. Texts are compared by their SHA-256, and
    equal rows are combined before every shuffle, so a text that very many documents share needs
    no task of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       text_failures(text).alias("fails")).groupBy("doc_id", "part", "digest", "fails").agg(F.count("*").alias("n"))
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = rows.join(marked, rows["doc_id"] == marked["labelled"], "left").fillna(0, ["good", "toxic"]).groupBy(
        "digest", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnumbered"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("least"))
    first = texts.groupBy(F.col("digest").alias("same")).agg(F.min("least.doc_id").alias("first_id"))
    originals = F.col("unnumbered") + F.when(F.col("least.doc_id") == F.col("first_id"), F.col("least.n")).otherwise(0)
    split = texts.join(first, texts["digest"] == first["same"]).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("fails"), originals.alias("n")),
        F.struct((F.col("fails") + _COPY).alias("fails"), (F.col("n") - originals).alias("n")))))
    return split.where("n > 0").groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def coalition_removals(counts: DataFrame, n_filters: int = len(FILTERS)) -> DataFrame:
    """What every coalition of filters removes together.

    Returns ``part, coalition`` (the bits of its filters), ``removed, good, toxic, documents``;
    one row for each of the 2 ** n_filters coalitions of each part.
    """
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    return counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** n_filters - 1)))).groupBy("part", "coalition").agg(
        *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(name) for c, name in (("n", "removed"), ("good", "good"), ("toxic", "toxic"))],
        F.sum("n").alias("documents"))


def _solved(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solve a regular linear system, given with its right-hand side as last column."""
    n = len(matrix)
    for i in range(n):
        pivot = next(r for r in range(i, n) if matrix[r][i])
        matrix[i], matrix[pivot] = matrix[pivot], matrix[i]
        matrix[i] = [x / matrix[i][i] for x in matrix[i]]
        for r in range(n):
            if r != i and matrix[r][i]:
                matrix[r] = [x - matrix[r][i] * y for x, y in zip(matrix[r], matrix[i])]
    return [row[-1] for row in matrix]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's mean removal over all orders, from what every coalition removes.

    The values are those whose sums over coalitions come closest to ``removed`` in weighted
    squares, while all of them together add up to what all filters remove. Computed in exact
    fractions.
    """
    n = len(removed).bit_length() - 1
    normal = [[Fraction(0)] * n + [Fraction(1), Fraction(0)] for _ in range(n)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            for j in members:
                normal[i][j] += weight
            normal[i][-1] += weight * (removed[coalition] - removed[0])
    efficiency = [Fraction(1)] * n + [Fraction(0), Fraction(removed[-1] - removed[0])]
    return _solved([*normal, efficiency])[:n]


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order of the filters.

    Takes ``doc_id, text`` and the ``part`` column of documents, and ``doc_id, quality, toxic``
    of labels; see ``failure_counts`` for nulls and repeated rows. Returns, for each part, order
    and step, the documents ``kept`` after the step, ``removed`` in it, ``redundant`` (failing
    the step's filter, but removed before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed in the step, by label) and ``shapley`` (what the
    filter removes, summed over all orders). Without documents there are no rows.
    """
    everything, orders = 2 ** len(FILTERS) - 1, ["".join(p) for p in permutations(FILTERS)]
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def steps(part: str, coalitions: list[dict[str, int]]) -> Iterator[tuple]:
        removed, good, toxic = ([c[k] for c in coalitions] for k in ("removed", "good", "toxic"))
        shares = [int(v * len(orders)) for v in shapley_values(removed)]
        for order in orders:
            before = 0
            for step, name in enumerate(order, 1):
                i = FILTERS.index(name)
                after = before | 1 << i
                gone = removed[after] - removed[before]
                yield (part, order, step, coalitions[0]["documents"] - removed[after], gone, removed[1 << i] - gone,
                       removed[everything] - removed[everything ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i])
                before = after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps(**row)), types)], names=names)

    types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
    coalitions = coalition_removals(failure_counts(docs, labels, part)).groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("coalition", "removed", "good", "toxic", "documents"))).alias("coalitions"))
    return coalitions.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[3:]))
