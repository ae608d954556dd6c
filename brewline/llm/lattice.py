"""Language-model score of documents: a word's probability sums over all its subword segmentations.

A published subword vocabulary gives the pieces. Its scores (merge ranks) are the first estimate of
their probabilities, by Zipf's law; expectation-maximisation over the distinct words of the training
documents refines them. Words seen in training also have one arc that spans them whole. The share of
the arcs over pieces is the Good-Turing estimate of unseen words: words seen once per word read.

White space always separates pieces, so a document's marginal probability is the product of its words'
marginals. Each distinct word is therefore scored once, not once per occurrence. Documents pass Spark
once: every task numbers its words and keeps each document as those numbers.

Null and empty texts have no words, only the end of the text. Rows are scored one by one, so repeated
rows repeat their scores. Without training rows the published scores alone count. Other columns of the
input are ignored.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.bytetext import BASE, BYTE_CODES, mixed
from brewline.llm.staging import stage

#: Words and text bytes after which a task starts a new dictionary.
DICTIONARY_WORDS, DICTIONARY_BYTES = 300_000, 24_000_000
ROUNDS = 2


class Pieces:
    """Subword pieces with log probabilities, looked up by hash for many byte ranges at once."""

    def __init__(self, pieces: list[bytes], log_weights: np.ndarray) -> None:
        self.pieces, self.log_weights = pieces, log_weights
        self.lengths = set(map(len, pieces))
        keys = np.array([self.key(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.first = np.searchsorted(self.keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))

    @staticmethod
    def key(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * BASE + int(BYTE_CODES[b])) % 2**64
        return int(mixed(np.array([h], np.uint64))[0])

    @classmethod
    def published(cls, model_file: str) -> Pieces:
        """Pieces of a sentencepiece model. Every single byte is a piece too, so each word has a segmentation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ranks = {bytes([b]): float(model.get_piece_size()) for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in piece[1:]:
                    ranks[piece] = min(ranks.get(piece, np.inf), -model.get_score(i))
        weights = 1 / (3 + np.array(list(ranks.values())))
        return cls(list(ranks), np.log(weights / weights.sum()))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        keys = mixed(hashes)
        top = (keys >> np.uint64(44)).astype(np.int64)
        at, end = self.first[top], self.first[top + 1]
        found = np.full(keys.shape, -1)
        while (open_ := at < end).any():
            hit = open_ & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys)
            found[hit] = self.order[at[hit]]
            at = np.where(hit, end, at + 1)
        return found

    def arcs(self, words: np.ndarray) -> list[np.ndarray]:
        """For each length from 1 to that of the longest piece found, the piece that starts at each position of each row (words of one length)."""
        codes = BYTE_CODES[words]
        h, found = codes, [self.find(codes)]
        for n in range(2, min(max(self.lengths), words.shape[1]) + 1):
            h = h[:, :-1] * np.uint64(BASE) + codes[:, n - 1:]
            found.append(self.find(h) if n in self.lengths else np.full(h.shape, -1))
        while len(found) > 1 and found[-1].max() < 0:  # few words hold the longest pieces
            found.pop()
        return found

    def forward(self, arcs: list[np.ndarray], length: int) -> np.ndarray:
        """Log of the summed probability of all segmentations of each prefix."""
        weights = np.append(self.log_weights, -np.inf)
        total = np.full((length + 1, len(arcs[0])), -np.inf)
        total[0] = 0
        for end in range(1, length + 1):
            ways = np.stack([total[end - n] + weights[arcs[n - 1][:, end - n]] for n in range(1, min(end, len(arcs)) + 1)])
            total[end] = np.logaddexp.reduce(ways, axis=0)
        return total

    def expected(self, arcs: list[np.ndarray], length: int) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability, summed over the words."""
        weights = np.append(self.log_weights, -np.inf)
        before = self.forward(arcs, length)
        after = np.full_like(before, -np.inf)
        after[length] = 0
        used = np.zeros(len(self.pieces) + 1)
        for start in range(length - 1, -1, -1):
            spans = range(1, min(length - start, len(arcs)) + 1)
            ids = np.stack([arcs[n - 1][:, start] for n in spans])
            ways = weights[ids] + after[start + 1: start + 1 + len(ids)]
            after[start] = np.logaddexp.reduce(ways, axis=0)
            share = np.exp(ways + before[start] - before[length])
            used += np.bincount(ids.ravel() % len(used), share.ravel(), len(used))
        return used[:-1]


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words with a leading space, as byte matrices of one length each, with their positions in the list."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(words) else []:
        step = max(1, 400_000 // int(lengths[group[0]] + 1))
        for at in range(0, len(group), step):
            some = group[at: at + step]
            yield some, np.frombuffer(b"".join(b" " + words[i] for i in some), np.uint8).reshape(len(some), -1)


def read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns (id, learn, text) rows into documents as word numbers, and the dictionary with training counts."""
    numbers: dict[bytes, int] = {}
    ids, learn, held, size = [], [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        chunk, n = random.SystemRandom().getrandbits(63), len(numbers)
        counts = np.zeros(n, np.int64)
        for tokens in (t for t, known in zip(held, learn, strict=True) if known):
            counts += np.bincount(tokens, minlength=n) if len(tokens) > n // 8 else 0
            if len(tokens) <= n // 8:
                np.add.at(counts, tokens, 1)
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.binary(), pa.int64()]
        names = ["chunk", "id", "learn", "tokens", "number", "word", "seen"]
        blank = lambda k, m: pa.nulls(m, k)
        m = len(ids)
        yield pa.RecordBatch.from_arrays([pa.array([chunk] * m, kinds[0]), pa.array(ids, kinds[1]), pa.array(learn, kinds[2]), pa.array([t.tobytes() for t in held], kinds[3]), *(blank(k, m) for k in kinds[4:])], names)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, chunk)), *(blank(k, n) for k in kinds[1:4]), pa.array(np.arange(n, dtype=np.int32)), pa.array(list(numbers), kinds[5]), pa.array(counts)], names)

    for batch in batches:
        for key, known, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2), strict=True):
            words = (text.as_py() or "").encode().lower().split()
            held.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint32, len(words)))
            ids.append(key)
            learn.append(bool(known))
            size += 4 * len(words)
            if len(numbers) > DICTIONARY_WORDS or size > DICTIONARY_BYTES:
                yield from flush()
                numbers.clear()
                ids, learn, held, size = [], [], [], 0
    if ids:
        yield from flush()


def refine(counts: DataFrame, pieces: Pieces) -> Pieces:
    """One round of expectation-maximisation over the distinct training words.

    Only one number per piece reaches the driver, whatever the size of the corpus.
    """
    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(pieces.pieces))
        for batch in batches:
            for _, words in by_length(batch.column(0).to_pylist()):
                used += pieces.expected(pieces.arcs(words), words.shape[1])
        kept = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(used[kept])], ["piece", "used"])

    rows = counts.where("seen > 0").select("word").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
    used = np.full(len(pieces.pieces), 0.01)
    used[rows.column("piece").to_numpy()] += rows.column("used").to_numpy()
    return Pieces(pieces.pieces, np.log(used / used.sum()))


def score_documents(docs: DataFrame, model_file: str, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document; ``learn`` marks the rows to learn from.

    Returns the id, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts) and ``score`` (log10
    marginal probability under the lattice).
    """
    read = stage(docs.select(F.col(id_col).cast("long"), F.coalesce(learn, F.lit(False)), F.col(text_col)).mapInArrow(
        read_documents, "chunk long, id long, learn boolean, tokens binary, number int, word binary, seen long"), "lattice-read")
    entries = read.where("word is not null")
    counts = stage(entries.groupBy("word").agg(F.sum("seen").alias("seen")), "lattice-counts")
    total, distinct, once = counts.agg(F.sum("seen"), F.count_if(F.col("seen") > 0), F.count_if(F.col("seen") == 1)).first()
    ends = read.where("tokens is not null and learn").count()
    read_words, kinds = total or 0, distinct + (ends > 0)
    pieces = Pieces.published(model_file)
    for _ in range(ROUNDS if read_words else 0):
        pieces = refine(counts, pieces)
    n = read_words + ends
    floor = np.log10(n + 0.5 * (kinds + 1))
    unseen = (once + 1) / (read_words + 1) if read_words > once else 1.0
    end_share = (ends + 0.5) / (n + 1)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, lattice = batch.column(1).to_numpy(), np.zeros(len(batch))
            for at, words in by_length(batch.column(0).to_pylist()):
                lattice[at] = pieces.forward(pieces.arcs(words), words.shape[1])[-1]
            with np.errstate(divide="ignore"):
                whole = np.log(seen / max(read_words, 1)) + np.log(max(1 - unseen, 0))
            log10 = (np.logaddexp(whole, lattice + np.log(unseen)) + np.log(1 - end_share)) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(log10)], ["word", "seen", "weight"])

    weights = counts.mapInArrow(weigh, "word binary, seen long, weight double")
    scored = entries.select("chunk", "number", "word").join(weights, "word")

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = right.num_rows
        at = right.column("number").to_numpy()
        seen, weight = np.zeros(rows), np.zeros(rows)
        seen[at], weight[at] = right.column("seen").to_numpy(), right.column("weight").to_numpy()
        base = np.log10(seen + 0.5) - floor
        sums = [(len(t), int((seen[t] > 0).sum()), base[t].sum(), weight[t].sum()) for t in (np.frombuffer(x.as_py(), np.uint32) for x in left.column("tokens"))]
        counted = np.array(sums, float).reshape(-1, 4)
        return pa.table({"id": left.column("id"), "learn": left.column("learn"),
                         "n_tokens": counted[:, 0].astype(np.int64) + 1, "n_known": counted[:, 1].astype(np.int64) + (ends > 0),
                         "base_score": counted[:, 2] + np.log10(ends + 0.5) - floor, "score": counted[:, 3] + np.log10(end_share)})

    return (read.where("tokens is not null").select("chunk", "id", "learn", "tokens").groupBy("chunk")
            .cogroup(scored.select(F.col("chunk").alias("of_chunk"), "number", "seen", "weight").groupBy("of_chunk"))
            .applyInArrow(add_up, "id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_col), "learn", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"))


def piece_model(folder: str | None = None) -> str:
    """The published piece vocabulary in a tokenizer folder (``TOKENIZER_DIR`` by default)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
