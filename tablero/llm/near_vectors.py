"""Near-duplicate embeddings: random hyperplanes find candidates, exact cosines decide.

Each of several tables files a vector under the signs of its products with random planes.
Vectors that share a bucket in some table are compared exactly; a pair counts in the first
table where it meets. Equal vectors are combined beforehand, so copies cost one comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.components import connected_components, union
from tablero.llm.staging import staged

#: Buckets with more vectors are compared in parts of about this size, each pair of parts in a task.
PART_ROWS = 4096
_GROUP = ["table", "bucket", "part_a", "part_b"]


def tables_for(n_vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Number of planes per table, growing with the data, and of tables for the wanted recall."""
    planes = min(60, max(8, math.ceil(math.log2(max(n_vectors, 1) / 32))))
    agree = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def _filed(classes: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """One row per vector and table: its bucket there, and all its buckets as ``signs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
                normals = np.random.default_rng([seed, int(size)]).standard_normal((size, tables * planes))
                signs = ((x @ normals > 0).reshape(-1, tables, planes) * weights).sum(axis=2)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, signs.size + 1, tables), pa.int32()), pa.array(signs.ravel()))
                yield pa.RecordBatch.from_arrays([part["id"], part["n"], part["vector"], lists], names=["id", "n", "vector", "signs"])

    kind = classes.schema["vector"].dataType.simpleString()
    filed = classes.select("id", "n", "vector").mapInArrow(run, f"id long, n long, vector {kind}, signs array<long>")
    return filed.select("*", F.posexplode("signs").alias("table", "sign")).withColumn(
        "bucket", F.struct("sign", F.size("vector").alias("size"))).drop("sign")


def _compared(filed: DataFrame, min_cosine: float) -> DataFrame:
    """For each vector of a bucket: ``links`` counted there and the least id linked to it there."""

    def pairs(table: int, a: np.ndarray, b: np.ndarray, unit: np.ndarray, signs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(a), 1024):
            i, j = np.nonzero(unit[a[at:at + 1024]] @ unit[b].T >= min_cosine)
            i, j = a[at + i], b[j]
            ahead = i != j
            if a is b:
                ahead = i < j
            i, j = i[ahead], j[ahead]
            first = ~(signs[i, :table] == signs[j, :table]).any(axis=1)
            yield i[first], j[first]

    def one(key: tuple, rows: pa.Table) -> pa.Table:
        table, part_a, part_b = key[0].as_py(), key[2].as_py(), key[3].as_py()
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
        x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        signs = np.stack(rows["signs"].to_numpy())
        unit = x / np.abs(x).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        part = rows["part"].to_numpy()
        a = np.flatnonzero(part == part_a)
        b = a if part_a == part_b else np.flatnonzero(part == part_b)
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in pairs(table, a, b, unit, signs):
            np.add.at(links, i, n[j])
            np.add.at(links, j, n[i])
            parent = union(parent, i, j)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, parent, ids)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "least": least[parent][some]})

    sizes = filed.groupBy("table", "bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / PART_ROWS).cast("int")
    dealt = filed.join(sizes, ["table", "bucket"]).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")}).select(
        *_GROUP, "part", "id", "n", "vector", "signs").groupBy(*_GROUP).applyInArrow(one, "id long, links long, least long")


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.999, seed: int = 11) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them by their links.

    Takes ``vec_id, embedding`` (an array of numbers; other columns are ignored) and returns
    one row per input row: ``vec_id, n_links`` (other vectors linked to it), ``component_id``
    (least vec_id reachable) and ``kept`` (whether it is that one). Every reported link is
    exact; ``recall`` is the share of links expected at the threshold itself, closer vectors are
    found more surely. Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    sound = rows.where("vec_id is not null and exists(vector, x -> x <> 0) and "
                       "forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    classes = staged(sound.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")))
    planes, tables = tables_for(classes.count(), min_cosine, recall)
    found = staged(_compared(_filed(classes, planes, tables, seed), min_cosine))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    labelled = classes.join(groups, classes["id"] == groups["node"], "left").join(
        links, classes["id"] == links["linked"], "left").select(
        "h1", "h2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    every = rows.select("vec_id", "h1", "h2").join(labelled, ["h1", "h2"], "left")
    alone = F.col("component_id").isNull() | F.col("vec_id").isNull()
    return every.select(
        "vec_id", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
