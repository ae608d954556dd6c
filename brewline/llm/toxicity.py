"""Toxicity by logistic regression over hashed words, word pairs and skip-pairs, fitted by FTRL-proximal.

Each coordinate has a learning rate of its own, so rare words learn fast, and the L1 penalty keeps the weight
of every term at exactly zero that does not earn one. What is left is a few hundred weights, small enough for
every task whatever the corpus. A term counts once per document, so one insult in a long text weighs as much as
in a short one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.llm.bytetext import BASE, LOWER, mixed, slices, words_of
from brewline.llm.samples import labelled_sample

#: Hash buckets of terms, words that a pair may skip, and labelled documents used for training.
BUCKET_BITS, SKIPS, TRAINING_ROWS = 20, 1, 8000
#: FTRL-proximal: learning rate, its softening, penalties, passes over the sample.
ALPHA, BETA, L1, L2, EPOCHS = 2.0, 1.0, 20.0, 0.0, 6
THRESHOLD = 0.7

# letters, digits and the bytes of non-ASCII characters make words; everything else parts them
WORDS = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER], np.uint8)


def terms(data: np.ndarray, offsets: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of every row, end to end, and each row's offsets in them; only ``used`` ones if given."""
    words = words_of(WORDS[data], offsets)
    found, row = [words.hash >> np.uint64(64 - BUCKET_BITS)], [words.row]
    for gap in range(1, SKIPS + 2):
        pairs = mixed(words.hash[:-gap] * np.uint64(BASE) + words.hash[gap:] + np.uint64(gap)) >> np.uint64(64 - BUCKET_BITS)
        same = words.row[gap:] == words.row[:-gap]
        found.append(pairs[same])
        row.append(words.row[gap:][same])
    found, row = np.concatenate(found), np.concatenate(row)
    if used is not None:
        kept = used[found]
        found, row = found[kept], row[kept]
    keys = np.unique(row.astype(np.uint64) << np.uint64(BUCKET_BITS) | found)
    cuts = np.arange(len(offsets), dtype=np.uint64) << np.uint64(BUCKET_BITS)
    return (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64), np.searchsorted(keys, cuts)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all buckets and, last, of the constant term. Both labels count alike, however rare one is."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rows = [np.append(r, size) for r in rows]
    rarity = max(1.0, (len(labels) - labels.sum()) / labels.sum())
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            slope *= rarity if labels[i] else 1.0
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weights(slice(None))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, the probability of label 1; learned from ``labels`` (id, label).

    Labels without a document, NULL labels and ids with labels of both kinds teach nothing. Null and empty texts
    have no term and score by the constant. Without any positive label every score is 0. An input column called
    ``toxicity`` is replaced.
    """
    sample = labelled_sample(docs, labels, label, TRAINING_ROWS, id_col, text_col)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in slices(batch.column(0)):
                buckets, cuts = terms(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array([buckets[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                                                  batch.column(1).slice(at, len(offsets) - 1).cast(pa.int32())], ["terms", "label"])

    known = sample.select("text", F.col("label").cast("int")).mapInArrow(read, "terms binary, label int").toArrow()
    truth = known.column("label").to_numpy()
    weights = fit([np.frombuffer(x.as_py(), "<i4") for x in known.column("terms")], truth) if truth.any() else np.append(np.zeros(1 << BUCKET_BITS), -np.inf)
    used, constant = np.flatnonzero(weights[:-1]), weights[-1]
    values = weights[used]

    @F.arrow_udf(T.DoubleType())
    def probability(texts: pa.Array) -> pa.Array:
        held = np.zeros((1 << BUCKET_BITS) + 1)
        held[used] = values
        scores = []
        for _, data, offsets in slices(texts):
            buckets, cuts = terms(data, offsets, held != 0)
            sums = np.append(0, np.cumsum(held[buckets]))
            with np.errstate(over="ignore"):
                scores.append(1 / (1 + np.exp(-(sums[cuts[1:]] - sums[cuts[:-1]] + constant))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn("toxicity", probability(F.col(text_col)))
