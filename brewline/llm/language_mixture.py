"""Languages of a document, as proportions of a mixture.

Letter n-grams of the labelled documents say how likely a word is in each language. A document is a mixture:
expectation-maximisation finds the shares of the languages that make its words most likely. The weakest language
is then dropped for as long as that costs less likelihood than one more parameter is worth (BIC), so a few
foreign names add no language, and a translated page keeps both of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.bytetext import slices, words_of

#: Hash buckets of letter trigrams, and rounds of expectation-maximisation.
BUCKETS, ROUNDS = 1 << 15, 8
UNKNOWN = "und"

LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram around each byte. Texts are parted by the caller, who drops what spans two."""
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    return ((padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:]) * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def parted(column: pa.Array, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of lower-case letters, a space at the end of each row."""
    closed = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")), *pa.array(["", " "], pa.large_string()))
    for _, data, offsets in slices(closed, limit):
        yield LETTERS[data], offsets


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``(lang, text)`` and the log probability of each bucket in each: a table of fixed width."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for data, _ in parted(texts, 1 << 20):
                    inside = trigrams(data)[data != 32]
                    totals[lang] = totals.get(lang, 0) + np.bincount(inside, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "seen"])

    counts = docs.mapInArrow(count, "lang string, bucket long, seen long").groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).toArrow()
    langs = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((BUCKETS, len(langs)), 0.5)
    number = {lang: i for i, lang in enumerate(langs)}
    table[counts.column("bucket").to_numpy(), [number[x] for x in counts.column("lang").to_pylist()]] += counts.column("seen").to_numpy()
    return langs, np.log(table / table.sum(axis=0))


def mixtures(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Share of each language in each row, zero for those not selected; rows without a word have none."""
    rows, langs = len(offsets) - 1, table.shape[1]
    shares = np.zeros((rows, langs))
    words = words_of(data, offsets)
    if not len(words.row):
        return shares
    sums = np.zeros((len(data) + 1, langs))
    np.cumsum(table[trigrams(data)], axis=0, out=sums[1:])
    log = sums[words.end] - sums[words.start]
    likely = np.exp(log - log.max(axis=1, keepdims=True))
    full, first, number = np.unique(words.row, return_index=True, return_inverse=True)
    n = np.diff(np.append(first, len(words.row)))[:, None]
    share = np.full((len(full), langs), 1 / langs)

    def improve(share: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            part = likely * share[number]
            part /= part.sum(axis=1, keepdims=True) + 1e-300
            share = np.add.reduceat(part, first, axis=0) / n
        return share

    def fitness(share: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log((likely * share[number]).sum(axis=1) + 1e-300), first)

    share = improve(share)
    best = fitness(share)
    at = np.arange(len(full))
    for _ in range(langs - 1):
        weakest = np.where(share > 0, share, np.inf).argmin(axis=1)
        fewer = share.copy()
        fewer[at, weakest] = 0
        left = fewer.sum(axis=1, keepdims=True)
        fewer = improve(fewer / np.where(left > 0, left, 1))
        now = fitness(fewer)
        drop = (left[:, 0] > 0) & (best - now < 0.5 * np.log(n[:, 0] + 1))
        if not drop.any():
            break
        share[drop], best[drop] = fewer[drop], now[drop]
    shares[full] = share
    return shares


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Id, ``lang_pred`` (the largest share), ``score`` (that share) and ``languages`` (all selected, largest first).

    Learns from the rows that ``learn_from`` marks and that have a language. Null texts and texts without a letter
    are ``und`` with score 0 and no languages, and so is everything if no row has a language. Every row is judged alone,
    repeated ones too, and other columns are ignored.
    """
    langs, table = learn(docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [mixtures(data, offsets, table) for data, offsets in parted(batch.column(1), max(1 << 16, (1 << 21) // max(1, len(langs))))] if langs else []
            share = np.concatenate(shares) if shares else np.zeros((len(batch), 1))
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            share[~lettered] = 0
            top, score = share.argmax(axis=1), share.max(axis=1)
            names = [langs[i] if s > 0 else UNKNOWN for i, s in zip(top, score, strict=True)]
            chosen = [[langs[i] for i in np.argsort(-row, kind="stable") if row[i] > 0] for row in share]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(chosen, pa.list_(pa.string()))],
                                             ["id", "lang_pred", "score", "languages"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, lang_pred string, score double, languages array<string>").withColumnRenamed("id", id_col)
