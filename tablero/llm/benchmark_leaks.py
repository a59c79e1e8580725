"""Search of a corpus for passages of benchmark items, with edits allowed.

Windows as long as an item are compared with it. A window similar enough to an item shares
word shingles with it, so windows are placed where a document holds a shingle of the benchmark,
aligned as the item has it. Their SimHash fingerprints are looked up in a multi-index of
Hamming blocks, and what is found is verified by the exact similarity of weighted shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.repeated_lines import SPACES
from tablero.llm.staging import computed_once, staged

#: Fingerprints are cut into eight blocks of eight bits. If two differ in at most 23 bits, one
#: block differs in at most two, so looking up each block with up to two flips finds every pair.
BLOCKS, BLOCK_FLIPS = 8, 2
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
_FLIPS = sorted(sum(1 << i for i in c) for n in range(BLOCK_FLIPS + 1) for c in combinations(range(8), n))


def _with_shingles(df: DataFrame, size: int) -> DataFrame:
    """Add ``n_words`` and ``shingles``, a hash per run of ``size`` lower-cased words."""
    hashed = computed_once(df, words=F.transform(
        F.split(F.btrim(F.lower("text"), F.lit(SPACES)), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    return hashed.where(F.size("words") >= size).withColumn("n_words", F.size("words")).withColumn(
        "shingles", F.transform(F.sequence(F.lit(0), F.col("n_words") - size),
                                lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(size)]))).drop("words")


def _fingerprint(shingles: str) -> Column:
    """SimHash of an array of shingle hashes; a shingle weighs as often as it occurs."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
        2 * aggregate({shingles}, 0, (n, h) -> n + getbit(h, b)) > size({shingles}), shiftleft(1L, b), 0L))""")


def _block(bits: str, no: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.col(bits), (8 * no).cast("int")).bitwiseAND(F.lit(255))


def _similarity() -> Column:
    """Weighted Jaccard similarity of the arrays ``shingles`` and ``item_shingles``."""
    shared = F.expr("""aggregate(array_intersect(shingles, item_shingles), 0, (n, h) -> n + least(
        size(filter(shingles, x -> x = h)), size(filter(item_shingles, x -> x = h))))""")
    return shared / (F.size("shingles") + F.size("item_shingles") - shared)


def _marks(items: DataFrame, bits: int) -> DataFrame:
    """One row with a bitmap (an array of longs) in which two bits stand for each shingle."""
    places = items.select(F.explode("shingles").alias("h")).select(F.explode(F.array(*_places(F.col("h"), bits))).alias("p"))
    words = places.groupBy(F.shiftright("p", 6).cast("int").alias("w")).agg(
        F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("bits"))
    every = items.sparkSession.range(1 << bits >> 6).join(words, F.col("id") == F.col("w"), "left")
    return every.agg(F.transform(
        F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))),
        lambda x: x["bits"]).alias("marks"))


def _places(h: Column, bits: int) -> list[Column]:
    mask = F.lit((1 << bits) - 1)
    return [h.bitwiseAND(mask), F.shiftrightunsigned(h, 32).bitwiseAND(mask)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                    min_similarity: float = 0.8, slack: int = 2) -> DataFrame:
    """Documents that hold a benchmark item or a close variant of it.

    Takes ``docs`` (``doc_id, text``) and ``benchmark`` (``item_id, text``) and returns
    ``doc_id, item_id, similarity, start_word``: for each document and item the most similar
    window of at least ``min_similarity``, the first of equal ones. ``slack`` also tries windows
    that begin up to so many words earlier or later, for passages with words added or lost.
    Items and documents of fewer than ``shingle_words`` words, null texts and null ids match
    nothing; equal items are all reported.
    """
    items = staged(_with_shingles(benchmark.select("item_id", "text").where("item_id is not null").distinct(), shingle_words)
                   .select("item_id", F.col("n_words").alias("item_words"), F.col("shingles").alias("item_shingles"),
                           _fingerprint("shingles").alias("item_bits")))
    total = items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    bits = max(12, (64 * total).bit_length())
    marks = _marks(items.select(F.col("item_shingles").alias("shingles")), bits).scalar()

    def marked(h: Column) -> Column:
        a, b = (F.getbit(F.get("marks", F.shiftrightunsigned(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int"))
                for p in _places(h, bits))
        return (a == 1) & (b == 1)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = _with_shingles(texts, shingle_words).select(
        "doc_id", "n_words", "shingles", F.xxhash64("text").alias("text_hash"), marks.alias("marks"))
    found = staged(computed_once(hashed, hits=F.filter(
        F.transform("shingles", lambda h, i: F.when(marked(h), i)), lambda i: i.isNotNull())
    ).where(F.size("hits") > 0).drop("marks").dropDuplicates(["doc_id", "text_hash"]))
    places = found.select("doc_id", "text_hash", "n_words", "shingles", F.explode("hits").alias("at")).select(
        "doc_id", "text_hash", "n_words", "at", F.get("shingles", F.col("at")).alias("shingle"))
    index = items.select("item_words", F.posexplode("item_shingles").alias("item_at", "shingle")).distinct()
    starts = places.join(index, "shingle").select(
        "doc_id", "text_hash", "item_words",
        F.explode(F.sequence(F.col("at") - F.col("item_at") - slack, F.col("at") - F.col("item_at") + slack)).alias("start"),
        "n_words",
    ).select("doc_id", "text_hash", "item_words",
             F.greatest(F.lit(0), F.least("start", F.col("n_words") - F.col("item_words"))).alias("start")).distinct()
    windows = staged(starts.join(found.select("doc_id", "text_hash", "shingles"), ["doc_id", "text_hash"]).select(
        "doc_id", "item_words", "start",
        F.slice("shingles", F.col("start") + 1, F.col("item_words") - shingle_words + 1).alias("shingles"),
    ).withColumn("bits", _fingerprint("shingles")))
    near = items.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")).select(
        "*", F.explode(F.lit(_FLIPS)).alias("flip")).select(
        "*", _block("item_bits", F.col("block")).bitwiseXOR(F.col("flip")).alias("value"))
    pairs = windows.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")).select(
        "*", _block("bits", F.col("block")).alias("value")).join(near, ["item_words", "block", "value"]).where(
        F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    # A pair that meets in several blocks is verified in the first of them only.
    first = F.array_position(F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.bit_count(
        _block("bits", b).bitwiseXOR(_block("item_bits", b))) <= BLOCK_FLIPS), True) - 1
    return pairs.where(first == F.col("block")).withColumn("similarity", _similarity()).where(
        F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start_word"))
