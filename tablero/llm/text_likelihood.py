"""Likelihood of whole texts under a word model learnt from the corpus itself.

Tokens are sent to shards by word, in compact blocks. Each shard builds the part of an n-gram
trie for its words from the training texts and scores the tokens of all texts with it; sums per
text are then added up. A word's context is the word before it, whichever that is. How often a
context occurs is how often that word does, so its share of the score is found with the word's.
What depends on frequent words alone is summed before the shuffle, so that a shard hands back
only six bytes for each text that has one of its words. Word pairs so frequent that one shard
would hold a large part of all texts are counted first and scored before the shuffle too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.ngram_trie import NgramTrie
from tablero.llm.staging import staged
from tablero.llm.words import hashed_words, mix, slices

#: Ends every text, and is the context of its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Words counted ahead of the shuffle. Results are the same for any number below 65,535.
FREQUENT_WORDS = (1 << 16) - 2
#: Tokens that one shard holds, about.
SHARD_TOKENS = 1_500_000
#: What shards are sent. A context is the number of a frequent word, or else its hash follows.
_ENTRY = np.dtype([("word", "<u8"), ("code", "<u2"), ("text", "<u2"), ("count", "<u4")])
_END_CODE, _HASH_FOLLOWS = 0, 1
#: What a shard adds to a text's score, and to its other sums for words that aren't frequent.
#: Single precision is finer than the steps in which the trie keeps probabilities.
_SHARE = np.dtype([("text", "<u2"), ("score", "<f4")])
_RARE = np.dtype([("text", "<u2"), ("known", "<u4"), ("base", "<f8")])


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts with an end after each text, and the text each belongs to."""
    text_no, words = hashed_words(text, lower=True)
    of_text = np.repeat(np.arange(len(text)), np.bincount(text_no, minlength=len(text)) + 1)
    tokens = np.full(len(of_text), END)
    tokens[np.arange(len(words)) + text_no] = words
    return tokens, of_text


def _counted(values: np.ndarray, learn: np.ndarray, name: str) -> pa.RecordBatch:
    """How often each value occurs, in all texts and where ``learn`` is true."""
    values, number = np.unique(values, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values.view(np.int64)), pa.array(np.bincount(number, minlength=len(values))),
         pa.array(np.bincount(number[learn], minlength=len(values)))], names=[name, "n", "learnt"])


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                text_no, words = hashed_words(batch["text"], lower=True)
                yield _counted(words, batch["training"].to_numpy(zero_copy_only=False)[text_no], "word")

    return texts.select("text", "training").mapInArrow(run, "word long, n long, learnt long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))


def _pair_counts(texts: DataFrame, words: np.ndarray, pairs: np.ndarray | None = None, share: float = 0.0) -> DataFrame:
    """Counts of ``word number * len(words) + context number`` for pairs among some sorted words.

    Only of ``pairs`` if given, and only from blocks of texts in which a pair has at least that
    ``share`` of the tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                tokens, of_text = _tokens(batch["text"])
                at, hit = _found(tokens, words)
                both = np.flatnonzero(hit & np.roll(hit, 1))
                pair = at[both] * len(words) + at[both - 1]
                if pairs is not None:
                    wanted = _found(pair, pairs)[1]
                    both, pair = both[wanted], pair[wanted]
                counts = _counted(pair, batch["training"].to_numpy(zero_copy_only=False)[of_text[both]], "pair")
                yield counts.filter(pc.greater_equal(counts["n"], share * len(tokens)))

    return texts.select("text", "training").mapInArrow(run, "pair long, n long, learnt long").groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("learnt").alias("learnt"))


def _entries(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct word, context and text of some texts with its count, sorted."""
    word, of_text = _tokens(text)
    context = np.roll(word, 1)  # the last token is an end
    order = np.lexsort((of_text, context, word))
    word, context, of_text = word[order], context[order], of_text[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1]) | (of_text[1:] != of_text[:-1])
    first = np.flatnonzero(new)
    return word[first], context[first], of_text[first], np.diff(np.append(first, len(word)))


def text_likelihood(docs: DataFrame, training: Column, prior: float = 2000.0) -> DataFrame:
    """Score every text by the words of those for which ``training`` (over ``docs``) is true.

    Tokens are the lower-cased (A-Z) words and one end per text. Returns one row per input row:
    ``doc_id, n_tokens, n_known`` (tokens that training texts have), ``train_tokens`` and two
    log10 probabilities: ``base_score`` (add-one unigrams) and ``score``, in which a word's
    frequency after its context is smoothed with ``prior`` tokens' worth of its overall one.
    Null texts are empty and have only their end. Every task is sent the counts of the most
    frequent words and word pairs, at most 131,072 of
    each, which only saves work.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    counts = staged(_word_counts(texts))
    n_all, n_words, distinct = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("n"), F.col("learnt"), (F.col("learnt") > 0).cast("long"))]).first()
    n_texts, n_training = texts.agg(F.count("*"), F.coalesce(F.sum(F.col("training").cast("long")), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    frequent, often = top["word"].to_numpy().view(np.uint64)[order], top["learnt"].to_numpy()[order]
    tokens, types = n_words + n_training, distinct + (n_training > 0)
    shards = 1 + int((n_all + n_texts) // SHARD_TOKENS)
    # A pair is no more frequent than its words.
    least = max(SHARD_TOKENS // 100, (n_all + n_texts) // (1 << 16), 1)
    hot_words = np.sort(np.append(frequent[top["n"].to_numpy()[order] >= least], END))
    # Blocks where a pair has under half that share of the tokens hold under half of ``least``.
    likely = _pair_counts(texts, hot_words, share=least / 2 / max(n_all + n_texts, 1)).where(F.col("n") >= least / 2)
    hot = _pair_counts(texts, hot_words, np.sort(likely.select("pair").toArrow()["pair"].to_numpy())).orderBy("pair").toArrow()
    hot_pairs, hot_counts = hot["pair"].to_numpy(), hot["learnt"].to_numpy()

    def unigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent (or the end), and the training counts of those."""
        count = np.zeros(len(words))
        at, known = _found(words, frequent)
        count[known] = often[at[known]]
        count[words == END] = n_training
        return known | (words == END), count

    def base_log(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (tokens + types + 1))

    def pair_log(together: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Of a word after a context, but for the division by what ``context_log`` gives."""
        return np.log10(together + prior * 10 ** base)

    def context_log(count: np.ndarray) -> np.ndarray:
        return np.log10(count + prior)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 36
        for whole in batches:
            for batch in slices(whole, "text"):
                # Training texts come first, so their number tells them from the others.
                learn = batch["training"].to_numpy(zero_copy_only=False)
                batch = batch.take(pa.array(np.argsort(~learn, kind="stable")))
                word, context, text, times = _entries(batch["text"])
                known, count = unigrams(word)
                base = base_log(count)
                (at, hit), (before, also) = _found(word, hot_words), _found(context, hot_words)
                at, settled = _found(at * len(hot_words) + before, hot_pairs)
                settled &= hit & also
                score = np.where(known, -context_log(count), 0.0)  # each word is a context once
                score[settled] += pair_log(hot_counts[at[settled]], base[settled])
                total = lambda values: np.bincount(text, weights=times * values, minlength=batch.num_rows)
                sums = np.stack([total(1.0), total(known & (count > 0)), total(np.where(known, base, 0.0)), total(score)])
                word, context, text, times, known = (x[~settled] for x in (word, context, text, times, known))
                entries = np.empty(len(word), _ENTRY)
                at, hit = _found(context, frequent)
                entries["word"], entries["text"], entries["count"] = word, text, times
                entries["code"] = np.where(context == END, _END_CODE, np.where(hit, at + 2, _HASH_FOLLOWS))
                # Frequent words are split over shards by context; their counts are known.
                shard = (mix(word ^ np.where(known, mix(context), np.uint64(0))) % np.uint64(shards)).astype(np.int64)
                by_shard = np.argsort(shard, kind="stable")
                bounds = np.searchsorted(shard[by_shard], np.arange(shards + 1))
                rows = []
                for s in np.flatnonzero(np.diff(bounds)) if len(entries) else [group % shards]:
                    own = by_shard[bounds[s]:bounds[s + 1]]
                    part = entries[own]
                    # One shard hands on the ids and sums of the group's texts for all of them.
                    about = (None, None) if rows else (batch["doc_id"].to_pylist(), sums.tobytes())
                    rows.append((s, group, *about, int(learn.sum()),
                                 b"".join(np.ascontiguousarray(part[f]).tobytes() for f in _ENTRY.names),
                                 context[own][part["code"] == _HASH_FOLLOWS].tobytes()))
                group += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), k) for c, k in zip(zip(*rows), [
                        pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), pa.binary(), pa.binary()])],
                    names=["shard", "group", "ids", "sums", "training", "entries", "contexts"])

    def scored(key: tuple, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, parts, learnt, contexts = [], [], [], []
        hashes = np.concatenate((np.array([END, 0], np.uint64), frequent))
        for batch in blocks:
            for i in range(batch.num_rows):
                data = batch["entries"][i].as_buffer()
                part, at = np.empty(data.size // _ENTRY.itemsize, _ENTRY), 0
                for name in _ENTRY.names:
                    part[name] = np.frombuffer(data, _ENTRY[name], len(part), at)
                    at += len(part) * _ENTRY[name].itemsize
                parts.append(part)
                context = hashes[part["code"]]
                context[part["code"] == _HASH_FOLLOWS] = np.frombuffer(batch["contexts"][i].as_py(), np.uint64)
                contexts.append(context)
                learnt.append(part["count"] * (part["text"] < batch["training"][i].as_py()))
                about.append([batch[c][i].as_py() for c in ("group", "ids", "sums")])
        bounds = np.cumsum([0, *map(len, parts)])
        entries, learnt = np.concatenate(parts), np.concatenate(learnt)
        contexts, of_context = np.unique(np.concatenate(contexts), return_inverse=True)
        del parts, part, context
        words, number = np.unique(entries["word"], return_inverse=True)
        known, count = unigrams(words)
        count = np.where(known, count, np.bincount(number, weights=learnt, minlength=len(words)))
        base = base_log(count)
        pair, of_pair = np.unique(number * len(contexts) + of_context, return_inverse=True)
        together = np.bincount(of_pair, weights=learnt, minlength=len(pair))
        word, context = np.divmod(pair, max(len(contexts), 1))
        seen = together > 0
        trie = NgramTrie(words, base, contexts, pair[seen], pair_log(together[seen], base[word[seen]]))
        model = trie.log_probabilities(words[word], contexts[context], np.log10(prior))
        model -= np.where(known, 0.0, context_log(count))[word]

        def summed(kind: np.dtype, rows: np.ndarray, **values: np.ndarray) -> bytes:
            texts, at = np.unique(entries["text"][rows], return_inverse=True)
            out = np.empty(len(texts), kind)
            out["text"] = texts
            for name, value in values.items():
                out[name] = np.bincount(at, weights=entries["count"][rows] * value, minlength=len(texts))
            return out.tobytes()

        shares, rare = [], []
        for a, b in zip(bounds, bounds[1:]):
            rows = np.arange(a, b)
            shares.append(summed(_SHARE, rows, score=model[of_pair[rows]]))
            rows = rows[~known[number[rows]]]
            rare.append(summed(_RARE, rows, known=count[number[rows]] > 0, base=base[number[rows]]))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(list(c), k) for c, k in zip(zip(*about), [pa.int64(), pa.list_(pa.int64()), pa.binary()])),
             pa.array(shares, pa.binary()), pa.array(rare, pa.binary())], names=["group", "ids", "sums", "shares", "rare"])

    def added(key: tuple, parts: pa.Table) -> pa.Table:
        ids = next(x for x in parts["ids"].to_pylist() if x is not None)
        n_tokens, n_known, base, score = np.frombuffer(next(x for x in parts["sums"].to_pylist() if x is not None)).reshape(4, -1).copy()
        for share, rare in zip(parts["shares"].to_pylist(), parts["rare"].to_pylist()):
            share, rare = np.frombuffer(share, _SHARE), np.frombuffer(rare, _RARE)
            score[share["text"]] += share["score"]  # a text occurs once in each part
            n_known[rare["text"]] += rare["known"]
            base[rare["text"]] += rare["base"]
        return pa.table([pa.array(ids, pa.int64()), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)),
                         pa.array(base), pa.array(score)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    blocks = texts.mapInArrow(
        dealt, "shard int, group long, ids array<long>, sums binary, training int, entries binary, contexts binary")
    shares = blocks.groupBy("shard").applyInArrow(
        scored, "group long, ids array<long>, sums binary, shares binary, rare binary")
    return shares.groupBy("group").applyInArrow(
        added, "doc_id long, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
