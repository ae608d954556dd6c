"""Packs tokenised documents into fixed-length training sequences with almost no padding.

Which lengths go together depends only on how many pieces have each length, a table of at most
``capacity`` numbers. The plan is made on that table: for the longest length left, look up one, two or
three lengths that fill its gap exactly, as often as the counts allow; what no exact combination takes goes
best-fit into the fullest sequence with room. Every entry of the plan uses up a length, so the plan has few
entries for any corpus. Spark then numbers the pieces of each length and gives the n-th piece the n-th place
that the plan has for its length.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a task remembers, and ways in which the numbering of a length is split between tasks.
REMEMBERED_WORDS, SALTS = 600_000, 512


#: Places inside a word of a text, with its punctuation, where the byte-level tokenizer always starts a new unit.
CUTS = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?\n])|(?<=[.,;:!?])(?=\n)|(?<=\S\n)(?=\S)")


#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary: visible ones for themselves, the others from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}
#: How the byte-level tokenizer parts a text before it merges bytes.
UNITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class WordTokenizer:
    """Token ids of texts, remembering those of words already seen.

    The byte-level tokenizer always starts a new unit at a space before a visible character, so the parts of a
    text cut there can be tokenised one by one and joined. New parts are cut further at punctuation, since most of
    their words are known.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {bytes(BYTE_OF[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.merger = Encoding("words", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={})  # the same ids for single words, much faster
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        parts = text.split(" ")
        if "" in parts or any(p[0].isspace() for p in parts) or any(token in text for token in self.special):
            return self.ids([text])[0]  # runs of white space are units that reach over a cut
        parts = [parts[0], *[" " + p for p in parts[1:]]]
        found = [*map(self.known.get, parts)]
        if None in found:
            if len(self.known) > REMEMBERED_WORDS:  # the words that were seen first are the frequent ones
                self.known = dict(itertools.islice(self.known.items(), REMEMBERED_WORDS // 2))
            known = self.known
            cut = {i: CUTS.split(parts[i]) for i, ids in enumerate(found) if ids is None}
            new = list({w for words in cut.values() for w in words if w not in known})
            known.update((w, np.array(self.merger.encode_ordinary(w), "<u4").tobytes()) for w in new)
            for i, words in cut.items():
                found[i] = b"".join([known[w] for w in words])
                if len(words) == 2:
                    known[parts[i]] = found[i]
        return b"".join(found)

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.cache
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each finds the words of those before it.

    Spark already runs a task per core, so the tokenizer's own threads would only get in their way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document and the end id after them, cut only where they exceed ``capacity``.

    Returns id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). All pieces of a document but the first are full. A null or empty text
    is the end id alone.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for key, text in zip(batch.column(0).slice(at, 500).to_pylist(), batch.column(1).slice(at, 500).to_pylist(), strict=True):
                    ids = tokenizer.encode(text or "") + end if text else end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(key, i, a, b - a, ids[4 * a: 4 * b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(run, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def plan(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for ``counts[l]`` pieces of each length l: ``(how many alike, [(length, pieces of it), ...])``.

    ``len(counts) - 1`` is the capacity.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    made: list[tuple[int, list[tuple[int, int]]]] = []
    loose: list[tuple[int, list[tuple[int, int]]]] = []

    def take(lengths: list[int]) -> bool:
        need = {n: lengths.count(n) for n in lengths}
        times = min(left[n] // k for n, k in need.items())
        if times <= 0:
            return False
        for n, k in need.items():
            left[n] -= times * k
        made.append((int(times), list(need.items())))
        return True

    def pair(total: int, floor: int = 0) -> list[int] | None:
        """Two lengths left that add up to ``total``, the most plentiful ones."""
        low = np.arange(1, total // 2 + 1)
        ways = np.minimum(left[low], left[total - low])
        if total % 2 == 0 and total:
            ways[-1] = left[total // 2] // 2
        return [int(low[best]), int(total - low[best])] if len(ways) and ways[best := int(np.argmax(ways))] > floor else None

    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            gap = capacity - longest
            if gap == 0:
                take([longest])
                continue
            left[longest] -= 1  # set aside, so that the complements do not count it
            found = [gap] if left[gap] else pair(gap)
            if not found:
                for third in range(gap - 2, 0, -1):
                    if left[third]:
                        left[third] -= 1
                        rest = pair(gap - third)
                        left[third] += 1
                        if rest:
                            found = [third, *rest]
                            break
            left[longest] += 1
            if not found or not take([longest, *found]):
                loose.append((int(left[longest]), [(longest, 1)]))
                left[longest] = 0

    # best fit for the rest, longest first: open sequences by the room that they have
    room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for times, [(length, _)] in loose:
        while times:
            fit = next((r for r in range(length, capacity) if room.get(r)), None)
            if fit is None:
                each = capacity // length
                whole, rest = divmod(times, each)
                for n, k in ((whole, each), (1, rest)):
                    if n and k:
                        room.setdefault(capacity - k * length, []).append((n, [(length, k)]))
                break
            n, held = room[fit].pop()
            each = min(fit // length, max(1, times // n))
            used = min(n, times // each)
            room.setdefault(fit - each * length, []).append((used, [*held, (length, each)]))
            if n > used:
                room[fit].append((n - used, held))
            times -= used * each
    return made + [entry for entries in room.values() for entry in entries]


def places(made: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> dict[int, np.ndarray]:
    """For each length, its places in the plan in order: first piece number, sequence, pieces a sequence, offset."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    next_piece, sequence = np.zeros(capacity + 1, np.int64), 0
    for times, parts in made:
        offset = 0
        for length, each in parts:
            found.setdefault(length, []).append((int(next_piece[length]), sequence, each, offset))
            next_piece[length] += times * each
            offset += length * each
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of a given ``length`` (1 to ``capacity``).

    Read from a stored table: the pieces are read three times. Every other column stays, whatever its name;
    equal rows are interchangeable. The pieces of one length are numbered in ``SALTS`` groups at once, so a
    length that a third of all pieces have does not meet in one task.
    """
    payload = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    salted = pieces.select(row.alias("row"), F.col("length"), F.pmod(F.xxhash64(row), F.lit(SALTS)).cast("int").alias("salt"))
    sizes = salted.groupBy("length", "salt").count().toArrow()  # at most capacity x SALTS numbers
    counts = np.zeros((capacity + 1, SALTS), np.int64)
    counts[sizes.column("length").to_numpy(), sizes.column("salt").to_numpy()] = sizes.column("count").to_numpy()
    before = np.cumsum(counts, axis=1) - counts
    at = places(plan(counts.sum(axis=1)), capacity)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, salt, number = (batch.column(i).to_numpy() for i in (1, 2, 3))
            number = number - 1 + before[length, salt]
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for n in np.unique(length):
                mine = length == n
                spot = at[int(n)][np.searchsorted(at[int(n)][:, 0], number[mine], "right") - 1]
                turn = number[mine] - spot[:, 0]
                sequence[mine], offset[mine] = spot[:, 1] + turn // spot[:, 2], spot[:, 3] + turn % spot[:, 2] * n
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    numbered = salted.selectExpr("row", "length", "salt", "row_number() over (partition by length, salt order by xxhash64(row)) as number")
    kind = salted.schema["row"].dataType.simpleString()
    return numbered.mapInArrow(place, f"row {kind}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in a tokenizer folder (``TOKENIZER_DIR`` by default)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
