"""Fingerprints of texts that survive insertions, deletions and shifts.

A gear hash over the last 16 bytes decides where a text is cut, so a cut depends on the words around it and
not on its position: an edit changes the chunks that it touches and no others. Cuts are normalised: rare
before a chunk reaches its usual size and frequent after it, which keeps sizes close together. The
fingerprint is the set of the chunks' digests with their lengths. Two fingerprints compare by containment:
the bytes in shared chunks over the bytes of the smaller text's chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.llm.bytetext import BYTE_CODES, range_hashes, slices

#: Chunk sizes in bytes. The window of the gear hash is the smallest chunk, so it never leaves its chunk.
SMALLEST, USUAL, LARGEST = 16, 32, 128
GEAR = (BYTE_CODES >> np.uint64(31)).astype(np.uint32)
ENTRY = 10  # characters of one chunk: eight of its digest, two of its length


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every chunk of the rows in ``data``."""
    h = GEAR[data]
    for shift in (1, 2, 4, 8):
        h = h + np.concatenate([np.zeros(shift, np.uint32), h[:-shift] << np.uint32(shift)])[: len(h)]
    far = len(data) + LARGEST + 1
    places = np.arange(1, len(data) + 1)

    def next_cut(bits: int) -> np.ndarray:
        """For each position, the first place at or after it where the leading bits are zero."""
        at = np.full(far + 1, far)
        at[1: len(data) + 1] = np.where(h >> np.uint32(32 - bits) == 0, places, far)
        return np.minimum.accumulate(at[::-1])[::-1]

    rare, frequent = next_cut(6), next_cut(4)
    row = np.flatnonzero(np.diff(offsets))
    at, stop = offsets[row], offsets[row + 1]
    found = []
    while len(row):
        early, late = rare[np.minimum(at + SMALLEST, far)], frequent[np.minimum(at + USUAL, far)]
        to = np.minimum(np.where(early < at + USUAL, early, np.minimum(late, at + LARGEST)), stop)
        found.append((at, to, row))
        more = to < stop
        at, stop, row = to[more], stop[more], row[more]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; null and empty texts have the empty one."""
    out = []
    for _, data, offsets in slices(texts):
        start, end, row = cut(data, offsets)
        digests = range_hashes(data, start, end) & np.uint64(0xFFFFFFFF00) | (end - start).astype(np.uint64)
        order = np.lexsort((digests, row))
        digests, row = digests[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])
        digests, row = digests[new], row[new]
        hexed = digests.astype(">u8").tobytes().hex()
        entries = "".join([hexed[i + 16 - ENTRY: i + 16] for i in range(0, len(hexed), 16)])
        bounds = ENTRY * np.searchsorted(row, np.arange(len(offsets)))
        out += [entries[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def containment(left: pa.Array, right: pa.Array) -> pa.Array:
    """Likeness of two fingerprints from 0 to 1. Two empty ones are alike; one empty is like no other."""
    def weight(entries: set[str]) -> int:
        return sum([int(e[-2:], 16) for e in entries])

    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        if a == b:
            out.append(1.0)
            continue
        x, y = ({s[i: i + ENTRY] for i in range(0, len(s), ENTRY)} for s in (a or "", b or ""))
        shared = x & y
        out.append(weight(shared) / min(weight(x), weight(y)) if shared else 0.0)
    return pa.array(out, pa.float64())
