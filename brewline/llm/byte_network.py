"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over every byte of a text. Overlapping chunks cover the whole text, and each keeps the
strongest response of every filter (max-pooling). The mean of the chunks' responses passes one hidden layer and
becomes a probability. Boilerplate, junk characters and endless repetition show in which filters respond, and in
how few of them do. It needs no word list, tokenizer or language.

The network is fitted on a bounded sample of labelled documents; its few thousand numbers then go to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.bytetext import slices
from brewline.llm.samples import labelled_sample

#: Bytes that a filter sees, numbers that stand for a byte, filters, hidden units.
WIDTH, CODES, FILTERS, HIDDEN = 6, 4, 32, 16
#: Half a chunk in bytes; a chunk starts at every half.
HALF = 256
#: Labelled documents used for training, chunks of each in one pass, documents in a step, and steps.
TRAINING_ROWS, TRAINING_CHUNKS, BATCH, STEPS = 5000, 6, 24, 1000


def highest(response: np.ndarray) -> np.ndarray:
    """Maximum over the second axis, whose length is a power of two, by halving it (far faster than ``max``)."""
    while (n := response.shape[1] // 2):
        response = np.maximum(response[:, :n], response[:, n:])
    return response[:, 0]


class ByteNetwork:
    """Parameters, forward pass over whole texts, and training."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"codes": draw(256, CODES, scale=1), "filters": draw(WIDTH * CODES, FILTERS, scale=0.3), "floor": np.zeros(FILTERS, np.float32),
                  "hidden": draw(FILTERS, HIDDEN, scale=0.2), "lift": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN, scale=0.2), "bias": np.zeros(1, np.float32)}

    def respond(self, pieces: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of each piece, a row of bytes and the ``WIDTH - 1`` after them."""
        codes = np.take(self.p["codes"], np.append(pieces.reshape(-1), np.zeros(WIDTH - 1, np.uint8)), axis=0).reshape(-1)
        seen = np.lib.stride_tricks.as_strided(codes, (pieces.size, WIDTH * CODES), (4 * CODES, 4))
        response = np.ascontiguousarray(seen) @ self.p["filters"]
        return response.reshape(*pieces.shape, FILTERS)[:, : 1 - WIDTH]

    def probability(self, means: np.ndarray) -> np.ndarray:
        p = self.p
        return 1 / (1 + np.exp(-(np.tanh(means @ p["hidden"] + p["lift"]) @ p["out"] + p["bias"])))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row. Zero bytes part the rows, so none sees its neighbour."""
        sizes, rows = np.diff(offsets), len(offsets) - 1
        halves = np.maximum(-(-sizes // HALF), 1)
        row = np.repeat(np.arange(rows), halves)
        first = np.cumsum(halves) - halves
        begin = offsets[row] + (np.arange(len(row)) - first[row]) * HALF
        padded = np.append(data, np.zeros(HALF + WIDTH, np.uint8))
        places = np.arange(HALF + WIDTH - 1)
        pooled = np.zeros((len(row), FILTERS), np.float32)
        for at in range(0, len(row), 64):  # so few that their responses stay in the cache
            where = begin[at: at + 64, None] + places
            pieces = np.where(where < offsets[row[at: at + 64] + 1, None], padded[np.minimum(where, len(padded) - 1)], 0)
            pooled[at: at + 64] = highest(self.respond(pieces))
        pooled = np.maximum(pooled + self.p["floor"], 0)
        chunks = pooled.copy()
        chunks[:-1] = np.where((row[1:] == row[:-1])[:, None], np.maximum(pooled[:-1], pooled[1:]), pooled[:-1])
        last = first + halves - 1
        chunks[last[halves > 1]] = 0  # the last half is already in the chunk before it
        return self.probability(np.add.reduceat(chunks, first, axis=0) / np.maximum(halves - 1, 1)[:, None])

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each chunk, and its place."""
        response = self.respond(chunks).reshape(len(chunks), 16, -1, FILTERS)
        parts = highest(response.reshape(-1, response.shape[2], FILTERS)).reshape(len(chunks), 16, FILTERS)
        part = parts.argmax(axis=1)
        chunk, filter_ = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        inside = response[chunk, part, :, filter_].argmax(axis=2)
        return parts.max(axis=1) + self.p["floor"], part * response.shape[2] + inside

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 5) -> ByteNetwork:
        """Trains by Adam on the log loss. Max-pooling passes the error to one place per chunk and filter."""
        rng = np.random.default_rng(seed)
        size = 2 * HALF + WIDTH - 1

        def cut(text: bytes, turn: int) -> list[np.ndarray]:
            """Evenly spread chunks; each pass moves on to the ones behind, until all of the text has been seen."""
            n = max(1, -(-len(text) // HALF) - 1)
            picked = (np.linspace(0, n, min(n, TRAINING_CHUNKS), endpoint=False).astype(int) + turn) % n
            return [np.frombuffer(text[i * HALF: (i + 2) * HALF].ljust(size, b"\0"), np.uint8) for i in picked]

        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        p = self.p
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-STEPS * BATCH // len(texts)))])
        for step in range(1, STEPS + 1):
            some = order[(step - 1) * BATCH: step * BATCH]
            held = [cut(texts[i], (step - 1) * BATCH // len(texts)) for i in some]
            chunks = np.array([c for chunks in held for c in chunks])
            row = np.repeat(np.arange(len(some)), [*map(len, held)])
            share = 1 / np.bincount(row)[row][:, None]
            best, spot = self.strongest(chunks)
            means = np.zeros((len(some), FILTERS), np.float32)
            np.add.at(means, row, np.maximum(best, 0) * share)
            inner = np.tanh(means @ p["hidden"] + p["lift"])
            wrong = ((1 / (1 + np.exp(-(inner @ p["out"] + p["bias"])))) - labels[some]) / len(some)
            back = wrong[:, None] * p["out"] * (1 - inner**2)
            to_best = (back @ p["hidden"].T)[row] * share * (best > 0)
            seen = chunks[np.arange(len(chunks))[:, None, None], spot[:, :, None] + np.arange(WIDTH)]
            codes = p["codes"][seen].reshape(len(chunks), FILTERS, -1)
            to_seen = (to_best[:, :, None] * p["filters"].T).reshape(-1, CODES)
            to_codes = np.stack([np.bincount(seen.ravel(), to_seen[:, k], 256) for k in range(CODES)], axis=1)
            slopes = {"codes": to_codes, "filters": np.einsum("cf,cfw->wf", to_best, codes), "floor": to_best.sum(0), "hidden": means.T @ back,
                      "lift": back.sum(0), "out": inner.T @ wrong, "bias": wrong.sum(keepdims=True)}
            rate = 0.01 * (1 - step / (STEPS + 1))
            for k, slope in slopes.items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p[k] = (p[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        return self


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score``, the probability of label 1, for every document; learned from ``labels`` (id, label).

    Labels without a document, NULL labels and ids with labels of both kinds teach nothing. Null texts score
    as empty ones. Without both kinds of label every score is 0.5. Rows are scored one by one. Other columns are
    ignored.
    """
    sample = labelled_sample(docs, labels, label, TRAINING_ROWS, id_col, text_col).toArrow()
    known = sample.column("label").to_numpy().astype(np.float32)
    network = ByteNetwork()
    if 0 < known.sum() < len(known):
        network.fit([t.encode() for t in sample.column("text").to_pylist()], known)
    else:
        network.p["out"][:] = 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data, offsets) for _, data, offsets in slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores).astype(float) if scores else np.zeros(0))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
