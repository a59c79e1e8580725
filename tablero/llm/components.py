"""Connected components of very large graphs, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]`` for every i; each root is its set's least index."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the least id around each node.

    With ``larger`` every node hands its least neighbour to the neighbours above it,
    otherwise to itself and the neighbours below it.
    """
    if larger:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    around = edges.join(least, "a")
    if larger:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = around.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with its component's least id.

    Returns ``node, component``. Nodes without a link to another node are not listed, and
    edges with a null end are ignored. Each pass only aggregates and joins on node ids, so a
    node with very many links is combined before the shuffle, and each pass is written to
    the shared checkpoint folder.
    """
    edges = staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        edges = staged(_stars(_stars(edges, larger=True), larger=False))
