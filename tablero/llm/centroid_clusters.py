"""Reproducible k-means clusters of embeddings, computed in whole numbers.

Each round searches the nearest centroid of every vector in a vantage-point tree. Sums of whole
numbers are exact in any order, so the clusters don't depend on how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged
from tablero.llm.vantage_tree import VantageTree


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def whole_vectors(vectors: DataFrame, size: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale``, rounded down.

    Vectors of another size and those with a null or non-finite component are left out. So are
    those with a component that doesn't fit 32 bits, since their distances wouldn't fit 64.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) * scale < float(2**31 - 1), F.lit(False)))
    return vectors.where((F.size(x) == size) & sound).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 after ``seed``; a null id counts as empty."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(key, "vector").limit(k).select("vector").collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean, rounded down, of the vectors nearest to each centroid; one without vectors stays.

    Every task sends one sum per centroid, and the driver gets one number per centroid and component.
    """
    spark, size = vectors.sparkSession, centroids.shape[1]
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _matrix(batch, size)
            nearest, _ = tree.value.nearest(rows)
            order = np.argsort(nearest, kind="stable")
            found, starts = np.unique(nearest[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(rows[order], starts, axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"])

    sums = vectors.select("vector").mapInArrow(run, "cluster int, n long, sums array<long>").select(
        "cluster", "n", F.posexplode("sums").alias("place", "total")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    tree.unpersist()
    moved = centroids.copy()
    for r in sums:
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = tree.value.nearest(_matrix(batch, centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> DataFrame:
    """Cluster ``vec_id, embedding`` around ``k`` centroids.

    Returns one row per vector (see ``whole_vectors`` for those left out): ``vec_id, cluster,
    distance`` (squared, to the cluster's centroid), ``cluster_inertia`` and ``inertia`` (summed
    over the cluster and over all; null beyond 64 bits) and ``centroid_sha256`` (of the
    centroid's components as text). Of equally near centroids the one with the smallest number
    wins. Repeated rows count each time. With fewer than ``k`` vectors there are as many
    centroids as vectors, and an empty table gives no rows.
    """
    rows = staged(whole_vectors(vectors, size))
    centroids = first_centroids(rows, k, seed)
    results = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        nothing = rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return nothing.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in results.split(", ")])
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids)
    assigned = staged(_assigned(rows, centroids))
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fitting = lambda n: n if n < 2**63 else None
    about = [(c, fitting(n), fitting(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, n in sums.items()]
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, " + results)
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *[c.split()[0] for c in results.split(", ")])
