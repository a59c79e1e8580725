"""Packing of tokenised documents into fixed-length training sequences.

Each task keeps a fixed number of open sequences. A document's full lengths are sent out as
they are; its remainder goes into the open sequence that it fills best. When none has room,
the fullest is sent out and a new one opened. At the end of the task the open sequences are
merged, cutting pieces where one sequence ends and the next begins.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies of this family.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Document, start in it, ids, and the number of ids of the document.
Piece = tuple[int | None, int, np.ndarray, int]


def byte_bpe(ranks_file: str, special_tokens: dict[str, int]) -> Callable[[str], np.ndarray]:
    """A tokeniser from a byte-level BPE rank file; ``special_tokens`` in a text become their ids."""
    import tiktoken

    lines = Path(ranks_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)

    def encode(text: str) -> np.ndarray:
        return coding.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    return encode


class OpenWindows:
    """At most ``limit`` sequences with room left, filled best-fit."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit = length, limit
        self.windows: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece of at most ``length`` ids; yields sequences that are done."""
        size = len(piece[2])
        if size == self.length:
            yield [piece]
            return
        fits = [(self.length - used - size, i) for i, (used, _) in enumerate(self.windows)
                if used + size <= self.length]
        if fits:
            room, i = min(fits)
            used, pieces = self.windows[i]
            pieces.append(piece)
            self.windows[i] = (used + size, pieces)
            if not room:
                yield self.windows.pop(i)[1]
            return
        if len(self.windows) == self.limit:
            yield self.windows.pop(max(range(self.limit), key=lambda i: self.windows[i][0]))[1]
        self.windows.append((size, [piece]))

    def merge(self) -> Iterator[list[Piece]]:
        """Join what is left into full sequences and one last shorter one."""
        room, merged = self.length, []
        for _, pieces in self.windows:
            for doc, start, ids, total in pieces:
                while len(ids):
                    merged.append((doc, start, ids[:room], total))
                    start, room, ids = start + len(ids[:room]), room - len(ids[:room]), ids[room:]
                    if not room:
                        yield merged
                        room, merged = self.length, []
        if merged:
            yield merged
        self.windows = []


def packed_pieces(docs: DataFrame, ranks_file: str, length: int = 1024, open_windows: int = 32,
                  end_id: int = 0, with_ids: bool = True, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Pack every document's tokens, closed by ``end_id``, into sequences of ``length``.

    Returns one row per piece: ``doc_id, start`` (ids of the document before it), ``length,
    ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens, sequence_id, offset`` and, if
    ``with_ids``, the ``ids``. A null text counts as empty and yields the end id alone; a null
    doc_id is kept. Every id lies in exactly one piece, pieces follow each other in a sequence
    without a gap, and at most one sequence of a task closes with unused room beyond what
    best-fit leaves. ``ranks_file`` must be readable on every executor. ``special_tokens`` found
    in a text take their own ids; without them every text is plain text.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [f.split()[0] for f in schema.split(", ")] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = byte_bpe(ranks_file, special_tokens or {}), OpenWindows(length, open_windows)
        next_id = TaskContext.get().partitionId() << 33

        def rows(done: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out: list[tuple] = []
            for pieces in done:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, next_id, offset))
                    offset += len(ids)
                next_id += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            if with_ids:
                flat = [ids for pieces in done for _, _, ids, _ in pieces]
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, flat)]), pa.int32()),
                    pa.array(np.concatenate(flat).astype(np.int32))))
            return pa.RecordBatch.from_arrays(columns, names=names)

        done: list[list[Piece]] = []
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(ids), length):
                    done += windows.add((doc, start, ids[start:start + length], len(ids)))
                if len(done) >= 2000:
                    yield rows(done)
                    done = []
        done += windows.merge()
        if done:
            yield rows(done)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, schema + ", ids array<int>" * with_ids)
