"""Removes passages that stand earlier in the corpus: every byte inside a ``width``-byte string that also starts earlier.

A text of n bytes has about n such strings, far too many to sort or send. So they are settled in two steps:

1. Neighbouring strings form a segment as long as they share the same least hash among their shorter substrings. These
   cuts depend on the content alone, so a repeated passage is cut alike wherever it stands. Segments whose least hash
   occurs nowhere else hold nothing that repeats. Of equal segments, all but the earliest repeat as a whole. A segment
   that holds its least hash several times, such as a long run of one character, may repeat itself: it is cut in two.
2. What is left are the earliest segments that share their least hash with different ones, as at the ends of a
   repeated passage. Only their strings are compared one by one.

Both steps sort hashes with their places, which Spark does on disk where memory is short, and compare neighbours. A task
keeps one row in mind, so a passage that stands in a third of all documents takes no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.bytetext import range_hashes, slices
from brewline.llm.staging import stage

#: Length of the substrings whose least hash marks a segment. Longer ones repeat less often by chance, shorter ones
#: make longer segments.
GRAM = 40

#: Two hashes that tell whether two rows are equal, the document, the place within it, and the number of strings.
ROWS = "least long, content long, id long, at long, count long"
#: A place is the first byte of a string, below this many bits, and above them a few bits of the text's hash. These tell
#: texts apart that share an id.
START_BITS = 40


def segments(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cuts the starts of all ``width``-byte strings into segments: first start, row, number of starts, least hash, content hash."""
    gram = min(GRAM, width)
    n = len(data) - width + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at, span = np.arange(len(data) - gram + 1), width - gram + 1
    grams = range_hashes(data, at, at + gram)
    least, have = grams, 1
    while have < span:
        step = min(have, span - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    new[(offsets[1:] - width + 1).clip(0, n - 1)] = True  # the last strings of a text reach over its end
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, n))
    # a string can only stand twice in a segment that holds its least hash twice; its last string then becomes a segment too
    long = count > 1
    first, last = start[long], start[long] + count[long] - 1
    added = np.append(0, np.cumsum(grams[span - 1:] == least))
    found = (np.lib.stride_tricks.sliding_window_view(grams, span)[first] == least[first, None]).sum(axis=1) + added[last + 1] - added[first + 1]
    new[last[found > 1]] = True
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, n))
    inside = start + width <= offsets[row[start] + 1]
    start, count = start[inside], count[inside]
    return start, row[start], count, least[start], range_hashes(data, start, start + count - 1 + width)


def segment_table(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, data, offsets in slices(batch.column(2)):
                start, row, count, least, content = segments(data, offsets, width)
                columns = least.view(np.int64), content.view(np.int64), ids[at + row], twins[at + row] + start - offsets[row], count
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["least", "content", "id", "at", "count"])

    return texts.mapInArrow(run, ROWS)


def string_table(texts: DataFrame, width: int) -> DataFrame:
    """Every string of the segments ``runs`` of each text, by hashes of its two halves."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, twin, text, runs in zip(*batch.columns, strict=True):
                first, count = (runs.values.field(f).to_numpy() for f in ("start", "count"))
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                data = np.frombuffer(text.as_buffer(), np.uint8)
                halves = [range_hashes(data, start + a, start + b).view(np.int64) for a, b in ((0, width // 2), (width // 2, width))]
                columns = *halves, np.full(len(start), key.as_py()), twin.as_py() + start, np.ones(len(start), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["least", "content", "id", "at", "count"])

    return texts.mapInArrow(run, ROWS)


def compared(rows: DataFrame, *route: str) -> DataFrame:
    """Rows that equal an earlier one (``repeats``), and the first of those that share only ``least`` with others."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(columns: np.ndarray, repeats: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(columns.shape[1], repeats))], ["id", "at", "count", "repeats"])

        last = None
        waiting = np.zeros((5, 0), np.int64)  # the last row without an equal before it: the next one tells whether it shares ``least``
        for batch in batches:
            if not len(batch):
                continue
            held = np.array([c.to_numpy() for c in batch.columns])
            before = np.concatenate([held[:, :1] if last is None else last, held[:, :-1]], axis=1)
            alike = np.logical_and.accumulate(held[:4] == before[:4])
            if last is None:
                alike[:, 0] = False
            last = held[:, -1:]
            yield made(held[2:, alike[1] & ~alike[3]], True)  # a row that is there twice is no repetition
            first = np.concatenate([waiting, np.concatenate([held[:1], held[2:], alike[:1]])[:, ~alike[1]]], axis=1)
            shared = (first[4, :-1] > 0) | (first[0, :-1] == first[0, 1:])
            yield made(first[1:4, :-1][:, shared], False)
            waiting = first[:, -1:]
        yield made(waiting[1:4, waiting[4] > 0], False)

    ordered = rows.repartition(*route).sortWithinPartitions("least", "content", "id", "at")
    return ordered.mapInArrow(run, "id long, at long, count long, repeats boolean")


def runs_by_text(rows: DataFrame) -> DataFrame:
    start = F.col("at").bitwiseAND((1 << START_BITS) - 1)
    return rows.groupBy("id", (F.col("at") - start).alias("twin")).agg(F.collect_list(F.struct(start.alias("start"), "count")).alias("runs"))


def without_runs(texts: DataFrame, width: int) -> DataFrame:
    """Takes the bytes of the strings that start in ``runs`` out of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                covered = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    first, count = (runs.values.field(f).to_numpy() for f in ("start", "count"))
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + count - 1 + width, -1)
                gone = np.cumsum(covered) > 0
                rows.append((key, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), data[~gone[:-1]].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes).

    Earlier means a smaller id, or the same document and an earlier start. Documents without an id come last. Different
    texts under one id are ordered by a hash; equal rows count as one document and all get its result. A null text is
    an empty one. Cuts may fall inside a character, so ``kept`` is binary. Other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    twin = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), START_BITS + 1), START_BITS)
    texts = texts.select("doc", F.coalesce("doc", F.lit(2**63 - 1)).alias("id"), twin.alias("twin"), "text")
    found = stage(compared(segment_table(texts.select("id", "twin", "text"), width), "least"), "segments", free_shuffles=True)
    open_ = texts.join(runs_by_text(found.where("not repeats")), ["id", "twin"]).select("id", "twin", "text", "runs")
    strings = stage(compared(string_table(open_, width), "least", "content").where("repeats"), "strings", free_shuffles=True)
    runs = runs_by_text(found.where("repeats").unionByName(strings))
    held = texts.join(runs, ["id", "twin"], "left").select("doc", "text", "runs")
    return without_runs(held, width).withColumnRenamed("id", id_col)
