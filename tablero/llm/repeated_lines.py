"""Removal of lines that many documents share, by keep bitmaps instead of text.

Only 128-bit hashes of lines are shuffled. They are range-partitioned by hash and document,
so a line found in very many documents spreads over several partitions, and sorted by
document and position inside each. What comes back per document is a compressed bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.staging import staged

SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() is much faster than translate() and equal to it on plain ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of each document to drop because other documents hold them too.

    A line counts by its key (see ``line_key``). Keys of at least ``min_chars`` characters
    found in at least ``min_docs`` documents stay only in the largest doc_id that has them,
    there at every position. Returns one row per document with something to drop:
    ``doc_id, text_hash, keep, n_dropped``; ``keep`` lists ``word`` (line number divided by 64)
    and ``bits`` (1: keep) for the 64-line stretches that lose a line; all others stay whole.
    ``text_hash`` is ``xxhash64(text)`` and tells repeated doc_ids apart. Rows without doc_id
    keep all their lines and count for no other document.
    """
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"),
    ).select("doc_id", "text_hash", "line_no", line_key(F.col("line")).alias("key")).where(
        F.char_length("key") >= min_chars
    ).select("doc_id", "text_hash", "line_no", F.xxhash64("key").alias("h1"),
             F.xxhash64(F.lit(1), "key").alias("h2"))
    ranged = (staged(lines).repartitionByRange("h1", "h2", "doc_id")
              .sortWithinPartitions("h1", "h2", "doc_id", "line_no"))
    holders = ranged.groupBy("h1", "h2", "doc_id").agg(
        F.collect_list(F.struct("text_hash", "line_no")).alias("places"))
    # Read back as a table, so that Spark may broadcast it by its size or split a hot line's join.
    shared = staged(holders.groupBy("h1", "h2").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs))
    dropped = holders.join(shared, ["h1", "h2"]).where("doc_id <> keeper").select("doc_id", F.inline("places"))
    words = dropped.groupBy("doc_id", "text_hash", F.expr("line_no div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(line_no % 64 as int)))").alias("gone"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct(F.col("word").cast("int").alias("word"),
                                             F.bitwise_not("gone").alias("bits")))).alias("keep"),
        F.sum(F.bit_count("gone").cast("long")).alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` reduced to the kept lines, plus ``n_lines`` and ``n_dropped``.

    Every input row is returned with all its columns; a null text becomes empty. If ``docs``
    has columns named ``n_lines`` or ``n_dropped`` already, the new ones replace them.
    """
    bitmaps = line_keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_bitmap_doc"), F.col("text_hash").alias("_bitmap_text"), "n_dropped",
        F.map_from_entries("keep").alias("_sparse"), F.element_at("keep", -1)["word"].alias("_last"))
    bitmaps = bitmaps.select(
        "_bitmap_doc", "_bitmap_text", F.col("n_dropped").alias("_n_dropped"),
        F.transform(F.sequence(F.lit(0), "_last"),
                    lambda w: F.coalesce(F.element_at("_sparse", w), F.lit(-1).cast("long"))).alias("_bits"))
    joined = docs.join(bitmaps, (docs["doc_id"].cast("long") == F.col("_bitmap_doc"))
                       & (F.xxhash64(docs["text"]) == F.col("_bitmap_text")), "left")
    lines = split_lines(docs["text"])
    kept = F.filter(lines, lambda line, i: F.getbit(
        F.coalesce(F.get("_bits", F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), i % 64) == 1)
    text = F.when(F.col("_bits").isNull(), F.coalesce(docs["text"].cast("string"), F.lit(""))).otherwise(
        F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
