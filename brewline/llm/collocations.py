"""Finds phrases of two or three words that stand together much more often than their parts would by chance.

1. Every word of a text points to the suffix that starts there, cut to three words of the same piece (pieces end at
   punctuation and line breaks). A task merges equal suffixes before it sends them.
2. Suffixes go to the task of their two leading words, so that every count of a phrase is complete there. Each task
   sorts its pointers by multikey quicksort: it parts them by one word at a time into smaller, equal and larger ones, and
   the size of an equal part is the count of its phrase. Parts with too few occurrences are abandoned unsorted.
3. The frequent phrases, few beside the text, are joined with the counts of their parts and scored.

Until step 3, words are known by 64-bit hashes of word and language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.bytetext import BASE, LOWER, Words, mixed, slices, words_of
from brewline.llm.staging import stage

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
GAPS = BREAKS.copy()
GAPS[[*b" \t"]] = True

#: Suffixes that a task gathers before it merges equal ones.
MERGE_ROWS = 1 << 20
#: Parts of so many pointers are not divided any further.
SMALL = 1 << 14

#: First, second and third word of each suffix (0: none), and how often it occurs.
Suffixes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def split(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray]]:
    """Text and language hash to words: first row, lower-case bytes, the words, and their ids, which are never 0."""
    langs = batch.column(1).to_numpy().view(np.uint64)
    for at, data, offsets in slices(batch.column(0)):
        data = LOWER[data]
        words = words_of(data, offsets, GAPS)
        yield at, data, words, np.maximum(mixed(words.hash ^ langs[at + words.row]), np.uint64(1))


def count_words(texts: DataFrame) -> DataFrame:
    """``(text, lang_hash, lang)`` to the words of each language: id, lang, word and how often it occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, words, ids in split(batch):
                held, first, times = np.unique(ids, return_index=True, return_counts=True)
                text = data.tobytes()
                spelled = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), batch.column(2).take(pa.array(at + words.row[first])),
                                                  pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(times)], ["id", "lang", "word", "times"])

    counted = texts.mapInArrow(run, "id long, lang string, word string, times long")
    return counted.groupBy("id", "lang", "word").agg(F.sum("times").alias("times"))


def merged(parts: list[Suffixes]) -> Suffixes:
    """Each different suffix once, with its occurrences added up. Empties ``parts``, which would take their memory twice."""
    first, second, third, times = [np.concatenate(c) for c in zip(*parts, strict=True)]
    parts.clear()
    if not len(first):
        return first, second, third, times
    key = mixed(mixed(first * np.uint64(BASE) + second) * np.uint64(BASE) + third)
    order = np.argsort(key)
    key = key[order]
    lead = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    one = order[lead]
    return first[one], second[one], third[one], np.add.reduceat(times[order], lead)


def suffixes(texts: DataFrame) -> DataFrame:
    """Suffixes of at least two words, merged within each task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Suffixes] = []

        def flush() -> pa.RecordBatch:
            first, second, third, times = merged(held)
            return pa.RecordBatch.from_arrays([*[pa.array(w.view(np.int64)) for w in (first, second, third)], pa.array(times)], ["first", "second", "third", "times"])

        for batch in batches:
            for _, data, words, ids in split(batch):
                piece = np.cumsum(BREAKS[data])[words.start] if len(ids) else ids
                goes_on = np.zeros(len(ids) + 1, bool)  # the next word belongs to the same piece
                goes_on[: max(len(ids) - 1, 0)] = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
                ids = np.append(ids, np.zeros(2, np.uint64))
                at = np.flatnonzero(goes_on)
                held.append((ids[at], ids[at + 1], np.where(goes_on[at + 1], ids[at + 2], np.uint64(0)), np.ones(len(at), np.int64)))
                if sum(len(h[0]) for h in held) > MERGE_ROWS:
                    yield flush()
        if held:
            yield flush()

    return texts.mapInArrow(run, "first long, second long, third long, times long")


def frequent(words: list[np.ndarray], times: np.ndarray, least: int) -> np.ndarray:
    """Phrases of two words or more with at least ``least`` occurrences: a pointer to one, its words, its count."""
    found, parts = [np.zeros((3, 0), np.int64)], [(np.arange(len(times)), 0)]

    def add(pointers: np.ndarray, depth: int, counts: np.ndarray) -> None:
        kept = (counts >= least) & (words[depth][pointers] > 0)
        found.append(np.array([pointers[kept], np.full(kept.sum(), depth + 1), counts[kept]]))

    while parts:
        at, depth = parts.pop()
        if times[at].sum() < least:
            continue
        if len(at) > SMALL:
            word = words[depth][at]
            pivot = word[len(word) // 2]
            equal = at[word == pivot]
            parts += [(at[word < pivot], depth), (at[word > pivot], depth)]
            if depth:
                add(equal[:1], depth, times[equal].sum(keepdims=True))
            if depth + 1 < len(words):
                parts.append((equal, depth + 1))
            continue
        # a small part is sorted at once, by all the words that are left
        at = at[np.lexsort([words[d][at] for d in reversed(range(depth, len(words)))])]
        new = np.zeros(len(at), bool)
        new[0] = True
        for d in range(depth, len(words)):
            word = words[d][at]
            new[1:] |= word[1:] != word[:-1]
            if d:
                lead = np.flatnonzero(new)
                add(at[lead], d, np.add.reduceat(times[at], lead))
    return np.concatenate(found, axis=1)


def frequent_phrases(routed: DataFrame, least: int) -> DataFrame:
    """Sorts the suffixes of each partition, which holds all with the same two leading words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Suffixes] = []
        for batch in batches:
            held.append((*[batch.column(i).to_numpy().view(np.uint64) for i in range(3)], batch.column(3).to_numpy()))
            if sum(len(h[0]) for h in held[1:]) > max(MERGE_ROWS, len(held[0][0])):
                held[:] = [merged(held)]
        if not held:
            return
        *words, times = merged(held)
        pointers, length, counts = frequent(words, times, least)
        columns = [w[pointers] for w in words]
        columns[2] = np.where(length > 2, columns[2], np.uint64(0))
        yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(counts)], ["first", "second", "third", "times"])

    return routed.mapInArrow(run, "first long, second long, third long, times long")


def cut(place: int, left: str, right: str) -> Column:
    """The score of a phrase cut after ``place`` words. Its products have up to 38 digits, so they are decimals."""
    wide = lambda c: f"cast({c} as decimal(15,0))"
    score = F.expr(f"{wide('times')} * {wide('times')} * 1000000 div ({wide(left)} * {wide(right)})")
    return F.struct(score.alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, cover_percent: int = 50, per_language: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, ``a`` (its count), ``l``, ``r``, ``n`` and score.

    A phrase of ``a`` occurrences cut into parts of ``l`` and ``r`` scores ``1000000 * a * a / (l * r)``, rounded down;
    the cut with the lowest score counts. ``n`` is the number of words of the language. Phrases with fewer than
    ``least`` occurrences do not count, nor do those that stand in one longer phrase ``cover_percent`` of the time.
    A-Z count as lower case. A null language is ``und``, a null text is empty, repeated rows count as often as they
    occur, and other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(lang).alias("lang_hash"), lang.alias("lang"))
    words = stage(count_words(texts), "words", free_shuffles=True)
    phrases = stage(frequent_phrases(suffixes(texts.select("text", "lang_hash")).repartition("first", "second"), least), "phrases", free_shuffles=True)

    known = words.where(F.col("times") >= least)
    word = lambda place: known.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("times").alias(f"{place}_times"))
    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third <> 0")
    inside = triples.select("first", "second", "times").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "times"))
    longest = inside.groupBy("first", "second").agg(F.max("times").alias("longer"))
    free = pairs.join(longest, ["first", "second"], "left").where(
        F.coalesce(100 * F.col("longer") < cover_percent * F.col("times"), F.lit(True)))
    scored_pairs = free.join(word("first"), "first").join(word("second"), "second").select(
        "first", "times", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), cut(1, "first_times", "second_times").alias("cut"))

    heads = pairs.withColumnRenamed("times", "head_times")
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("times").alias("tail_times"))
    parts = triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
    scored_triples = parts.join(word("first"), "first").join(word("second"), "second").join(word("third"), "third").select(
        "first", "times", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
        F.least(cut(1, "first_times", "tail_times"), cut(2, "head_times", "third_times")).alias("cut"))

    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    scored = scored_pairs.unionByName(scored_triples).join(known.select(F.col("id").alias("first"), "lang"), "first")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("times"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("times").alias("a"), "cut.l", "cut.r", "n", "cut.score")
