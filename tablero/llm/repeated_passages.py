"""Removal of passages that appeared earlier in the corpus.

Every window of words is filed under one short phrase inside it, chosen by the words alone, so
equal windows meet under equal phrases. Windows in a row with the same phrase form a passage.
Phrases that occur once are done. A passage repeated word for word is settled by its hash; for
passages that share their phrase but differ around it, Aho-Corasick automata built per shard of
phrases locate every window of theirs that occurs in more than one. Where very many passages
share a phrase, their windows are settled one by one by hash, so that no task needs them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged
from tablero.llm.words import hashed_words, mix, slices

#: Passages compiled into one automaton at a time (more if a single phrase has more).
PASSAGES_PER_AUTOMATON = 5000
#: The windows of phrases with more different passages than this are compared by hash.
PASSAGES_PER_PHRASE = 2000
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_ROW = ["doc_id", "version", "start", "windows"]


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words of each range."""
    powers = np.cumprod(np.full(len(hashes) + 1, _STEP, np.uint64))
    inverse = np.cumprod(np.full(len(hashes) + 1, _BACK, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _passages(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Every passage: its phrase's hash, its own hash, and where its first window starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                text_no, hashes = hashed_words(batch["text"])
                if len(hashes) < window:
                    continue
                at = np.arange(len(hashes) - phrase + 1)
                phrases = _run_hashes(hashes, at, at + phrase)
                choice = np.lib.stride_tricks.sliding_window_view(phrases, window - phrase + 1).argmin(axis=1)
                first = np.flatnonzero(text_no[:len(choice)] == text_no[window - 1:])
                if not len(first):
                    continue
                chosen = first + choice[first]
                new = np.ones(len(first), bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (first[1:] != first[:-1] + 1)
                begins = np.flatnonzero(new)
                counts = np.diff(np.append(begins, len(first)))
                starts = first[begins]
                doc_start = np.searchsorted(text_no, np.arange(batch.num_rows))
                rows = text_no[starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(phrases[chosen[begins]].view(np.int64)),
                    pa.array(_run_hashes(hashes, starts, starts + counts + window - 1).view(np.int64)),
                    batch["doc_id"].take(pa.array(rows)), batch["version"].take(pa.array(rows)),
                    pa.array((starts - doc_start[rows]).astype(np.int32)), pa.array(counts.astype(np.int32)),
                ], names=["phrase", "passage", *_ROW])

    return docs.mapInArrow(run, "phrase long, passage long, doc_id long, version int, start int, windows int")


def _cut_out(docs: DataFrame, window: int) -> DataFrame:
    """The words of the passages listed in ``wanted``, and the shard key they are compared under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                out: list[tuple] = []
                for doc, version, text, wanted in zip(*(batch[c] for c in ("doc_id", "version", "text", "wanted"))):
                    words = text.as_py().encode().split()
                    for w in wanted.as_py():
                        start, end = w["start"], w["start"] + w["windows"]
                        out.append((w["phrase"], doc.as_py(), version.as_py(), start, end - start, b" ".join(words[start:end + window - 1])))
                if out:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["shard", *_ROW, "words"])

    return docs.mapInArrow(run, "shard long, doc_id long, version int, start int, windows int, words binary")


def _single_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the passages listed in ``wanted``: a 128-bit hash of its words, and its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                out: list[tuple] = []
                for doc, version, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text", "wanted"))):
                    words = text.encode().split()
                    for w in wanted:
                        for s in range(w["start"], w["start"] + w["windows"]):
                            out.append((xxhash.xxh3_128_digest(b" ".join(words[s:s + window])), doc, version, s, 1))
                if out:
                    kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["hash", *_ROW])

    return docs.mapInArrow(run, "hash binary, doc_id long, version int, start int, windows int")


def _later_windows(windows: DataFrame) -> DataFrame:
    """The places of all windows but the earliest of each hash."""
    windows = staged(windows)
    # Read back as a table, so that the join of a very common window can be split.
    firsts = staged(windows.groupBy("hash").agg(F.min(F.struct(*_ROW)).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return windows.join(firsts, "hash").where(F.struct(*_ROW) != F.col("first")).select(*_ROW)


def repeated_windows(passages: list[tuple[int, int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Windows that an earlier place has too, as ``doc_id, version, first, last + 1`` window start.

    ``passages`` are ``doc_id, version, start, windows, words``. Each different word becomes one
    letter, so the automaton matches whole words only.
    """
    letters: dict[bytes, str] = {}
    coded, automaton = [], ahocorasick.Automaton()
    for passage in sorted(passages):
        doc, version, start, windows, words = passage
        # Letters skip the code points of surrogates.
        text = "".join([letters.setdefault(w, chr(n + 1 if (n := len(letters)) < 0xD000 else n + 0x1000)) for w in words.split(b" ")])
        coded.append((doc, version, start, text))
        for i in range(windows):
            if (pattern := text[i:i + window]) not in automaton:
                automaton.add_word(pattern, (doc, version, start + i))
    if not coded:
        return
    automaton.make_automaton()
    for doc, version, start, text in coded:
        begin = end = None
        for last, first in automaton.iter(text):
            at = start + last - window + 1
            if first == (doc, version, at):
                continue
            if end != at:
                if end is not None:
                    yield doc, version, begin, end
                begin = at
            end = at + 1
        if end is not None:
            yield doc, version, begin, end


def _located(passages: DataFrame, window: int) -> DataFrame:
    """Ranges of repeated windows among passages that share a shard key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last_shard = None

        def out() -> pa.RecordBatch:
            rows = [(d, v, a, b - a) for d, v, a, b in repeated_windows(held, window)] or [[], [], [], []]
            columns = zip(*rows) if rows[0] else rows
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(
                columns, [pa.int64(), pa.int32(), pa.int32(), pa.int32()])], names=_ROW)

        for batch in batches:
            for shard, *passage in zip(*(batch[c].to_pylist() for c in ["shard", *_ROW, "words"])):
                if shard != last_shard and len(held) >= PASSAGES_PER_AUTOMATON:
                    yield out()
                    held = []
                last_shard = shard
                held.append(tuple(passage))
        if held:
            yield out()

    return passages.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        run, "doc_id long, version int, start int, windows int")


def without_repeated_passages(docs: DataFrame, window: int = 20, phrase: int = 8) -> DataFrame:
    """Remove every word of a ``window``-word sequence that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier word. Takes ``doc_id,
    text`` (other columns are ignored) and returns one row per input row: ``doc_id, n_words,
    n_removed, text``, the kept words joined by single spaces. Windows are judged on the input,
    not on what is left. A null text has no words; a row without doc_id keeps all its words and
    makes no other text lose any; rows that repeat both doc_id and text count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.withColumn("version", F.hash("text"))
    found = _passages(keyed.where("doc_id is not null"), window, phrase)
    # Tables joined by phrase are read back first, so that the join of a very common phrase can be split.
    recurring = staged(found.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase"))
    places = staged(found.join(recurring, "phrase"))
    firsts = staged(places.groupBy("phrase", "passage").agg(F.min(F.struct(*_ROW)).alias("first"), F.count("*").alias("n")))
    copies = places.join(firsts.where("n > 1"), ["phrase", "passage"]).where(
        F.struct("doc_id", "version", "start") != F.struct("first.doc_id", "first.version", "first.start")).select(*_ROW)
    mixed = staged(firsts.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select(
        "phrase", (F.col("n") > PASSAGES_PER_PHRASE).alias("many")))
    listed = staged(firsts.join(mixed, "phrase"))

    def texts_with(passages: DataFrame) -> DataFrame:
        wanted = passages.groupBy(F.col("first.doc_id").alias("in_doc"), F.col("first.version").alias("in_version")).agg(
            F.collect_list(F.struct("phrase", "first.start", "first.windows")).alias("wanted"))
        return keyed.join(wanted, (F.col("doc_id") == F.col("in_doc")) & (F.col("version") == F.col("in_version"))).select(
            "doc_id", "version", "text", "wanted")

    located = _located(_cut_out(texts_with(listed.where("not many")), window), window)
    later = _later_windows(_single_windows(texts_with(listed.where("many")), window))
    gone = copies.unionAll(located).unionAll(later).groupBy(F.col("doc_id").alias("in_doc"), F.col("version").alias("in_version")).agg(
        F.collect_set(F.struct("start", "windows")).alias("gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                n_words, n_removed, kept = [], [], []
                for text, ranges in zip(batch["text"], batch["gone"]):
                    words = text.as_py().encode().split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    for r in ranges.as_py() or ():
                        edges[r["start"]] += 1
                        edges[r["start"] + r["windows"] + window - 1] -= 1
                    stay = np.cumsum(edges[:-1]) == 0
                    n_words.append(len(words))
                    n_removed.append(len(words) - int(stay.sum()))
                    kept.append(b" ".join([w for w, s in zip(words, stay) if s]).decode())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                                  pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    marked = keyed.join(staged(gone), (F.col("doc_id") == F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left")
    return marked.select("doc_id", "text", "gone").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
