"""Groups of near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints are cut into blocks;
two fingerprints within the allowed distance differ in few blocks, so they agree on all the
others and meet under at least one choice of blocks. What meets is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.components import connected_components, union
from tablero.llm.staging import staged

#: Blocks beyond those that may differ. Four shared blocks of six leave at most 22 free bits.
SHARED_BLOCKS = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[size:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """For each choice of blocks that may differ, the bits of the other blocks."""
    blocks = np.array_split(np.arange(64), SHARED_BLOCKS + max_bits)
    return [(1 << 64) - 1 - sum(1 << int(bit) for block in free for bit in block)
            for free in combinations(blocks, max_bits)]


def _verified_links(choice: np.ndarray, shared: np.ndarray, bits: np.ndarray, ids: np.ndarray,
                    flips: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Link rows of each block bucket whose fingerprints are within the allowed distance.

    Every fingerprint looks up each value within the distance instead of every other row,
    so the work grows with the bucket, not with its square. Returns a forest of links.
    """
    same = (choice[1:] == choice[:-1]) & (shared[1:] == shared[:-1])
    company = np.append(same, False) | np.append(False, same)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for c in np.unique(choice[company]):
        rows = np.flatnonzero(company & (choice == c))
        rows = rows[np.argsort(bits[rows], kind="stable")]
        values, names = bits[rows], ids[rows]
        parent = np.arange(len(rows))
        for flip in flips[c]:
            near = values ^ flip
            at = np.minimum(np.searchsorted(values, near), len(values) - 1)
            hit = np.flatnonzero((values[at] == near) & (near > values))
            if len(hit):
                parent = union(parent, hit, at[hit])
        least = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(least, parent, names)
        linked = names != least[parent]
        links.append((names[linked], least[parent][linked]))
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def _links_within(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` joining all ids whose distinct fingerprints differ in up to ``max_bits`` bits."""
    masks = _block_masks(max_bits)
    flips = []
    for mask in masks:
        free = [1 << i for i in range(64) if not mask >> i & 1]
        flips.append(np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(free, n)], np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        names = ["choice", "shared", "fingerprint", "id"]

        def out(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _verified_links(columns[0], columns[1], columns[2].view(np.uint64), columns[3], flips)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            new = [batch[n].to_numpy(zero_copy_only=False) for n in names]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if not len(held[0]):
                continue
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            start = len(last) - int(last.sum())
            if start:
                yield out([x[:start] for x in held])
                held = [x[start:] for x in held]
        if held is not None and len(held[0]):
            yield out(held)

    keys = F.array(*[F.struct(F.lit(i).alias("choice"),
                              F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("shared"))
                     for i, m in enumerate(masks)])
    return (prints.select("fingerprint", "id", F.inline(keys))
            .repartition("choice", "shared").sortWithinPartitions("choice", "shared")
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``doc_id, text`` (other columns are ignored) and returns, per input row,
    ``doc_id, fingerprint, component_id``: the least doc_id of its group, itself included.
    Null and empty texts have fingerprint zero and group like any other; a row without
    doc_id gets a fingerprint but no group. Equal fingerprints are combined before the
    search, so exact copies cost one row however many there are.
    """
    prints = staged(fingerprints(docs, shingle_words))
    classes = staged(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(_links_within(classes, max_bits))
    labelled = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "fingerprint", "left").select(
        "doc_id", "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
