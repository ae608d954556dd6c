"""Fill-in-the-middle training texts: each text is cut in three, and the middle part moves to the end.

A unit is a run of the letters A-Z and a-z, or any other single character; texts are cut only between units. The
bytes of a text are read eight at a time as one 64-bit number. A few operations mark the last byte of every unit in
all eight at once, and counting the marks of a number finds the n-th unit without a look at single characters.

The parts are joined as ``<P>``prefix``<S>``suffix``<M>``middle ("psm") or ``<S>``suffix``<P>``prefix``<M>``middle
("spm"). Some texts stay "plain": a fixed share, empty ones, and those that hold one of the marks themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.bytetext import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def each(byte: int) -> np.uint64:
    """The byte in all eight places of a 64-bit number."""
    return np.uint64(byte * 0x0101010101010101)


def letters(words: np.ndarray) -> np.ndarray:
    """Marks (top bits) of the bytes A-Z and a-z."""
    low = (words | each(0x20)) & each(0x7F)
    return (low + each(0x80 - ord("a"))) & ~(low + each(0x7F - ord("z"))) & ~words & each(0x80)


def continuing(words: np.ndarray) -> np.ndarray:
    """Marks of the bytes that continue a character."""
    return words & ~(words << np.uint64(1)) & each(0x80)


def following(marks: np.ndarray) -> np.ndarray:
    """Marks of the bytes whose next byte is marked."""
    after = marks >> np.uint64(8)
    after[:-1] |= marks[1:] << np.uint64(56)
    return after


class Marks:
    """Marked bytes, with the number of marks before each 64-bit word."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many bytes before each position are marked."""
        below = (np.uint64(1) << (8 * (at % 8)).astype(np.uint64)) - np.uint64(1)
        return self.before[at // 8] + np.bitwise_count(self.marks[at // 8] & below)

    def after(self, nth: np.ndarray) -> np.ndarray:
        """The position behind the n-th marked byte, from 1."""
        word = np.searchsorted(self.before, nth) - 1
        held, skip = self.marks[word], nth - self.before[word] - 1
        for done in range(7):
            held = np.where(skip > done, held & (held - np.uint64(1)), held)  # takes away the lowest mark
        return 8 * word + np.bitwise_count(held ^ (held - np.uint64(1))) // 8


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """The last bytes of all units, and the first bytes of all characters, of texts that stand end to end."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    letter, goes_on = letters(words), continuing(words)
    last = ~following(goes_on) & ~(letter & following(letter)) & each(0x80)
    ends = last.view(np.uint8)
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80  # a unit never reaches into the next text
    ends[len(data):] = 0
    return Marks(last), Marks(~goes_on & each(0x80))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_units``, ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars``, ``output``.

    ``plain_percent`` of all texts stay plain, and ``spm_percent`` of the others become spm. Cuts and form depend on
    ``seed`` and the id alone, so a rerun gives the same rows, and rows with equal ids are cut by the same numbers.
    A null text counts as empty, and a null id as an empty one. The character counts are NULL for plain texts.
    Other input columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [batch.column(i).to_numpy() for i in range(2, 6)]
            for at, data, offsets in slices(batch.column(1)):
                rows = len(offsets) - 1
                first, second, plain, form = (d[at: at + rows] for d in draws)
                ends, characters = units(data, offsets)
                until = ends.count(offsets)
                n = np.diff(until)
                a, b = np.sort([first % (n + 1), second % (n + 1)], axis=0)
                cuts = [np.where(k > 0, ends.after(np.maximum(until[:-1] + k, 1)), offsets[:-1]) for k in (a, b)]
                chars = [characters.count(c) for c in (offsets[:-1], *cuts)]
                text, forms, made = data.tobytes(), [], []
                for i in range(rows):
                    start, left, right, end = int(offsets[i]), int(cuts[0][i]), int(cuts[1][i]), int(offsets[i + 1])
                    whole = text[start:end]
                    if not whole or plain[i] % 100 >= 100 - plain_percent or any(m.encode() in whole for m in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        made.append(whole)
                        continue
                    parts = [PREFIX.encode() + text[start:left], SUFFIX.encode() + text[right:end], MIDDLE.encode() + text[left:right]]
                    forms.append("spm" if form[i] % 100 < spm_percent else "psm")
                    made.append(b"".join([parts[1], parts[0], parts[2]] if forms[-1] == "spm" else parts))
                moved = pa.array([f != "plain" for f in forms], pa.bool_())
                counts = [pa.compute.if_else(moved, pa.array(y - x, pa.int64()), None) for x, y in zip(chars[:-1], chars[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, rows), pa.array(n, pa.int64()), pa.array(forms, pa.string()), *counts,
                                                  pa.array(made, pa.binary()).cast(pa.string())], ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *draws).mapInArrow(
        run, "id long, n_units long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    second = F.when(form == "psm", F.locate(SUFFIX, output)).otherwise(F.locate(PREFIX, output))
    third, size = F.locate(MIDDLE, output), len(MIDDLE)
    one, two = output.substr(F.lit(size + 1), second - size - 1), output.substr(second + size, third - second - size)
    middle = output.substr(third + size, F.char_length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
