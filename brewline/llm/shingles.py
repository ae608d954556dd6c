"""Word-shingle sets of documents and their one-permutation min-hash signatures."""

from __future__ import annotations

import hashlib

import numpy as np

from brewline.llm.bytetext import BASE, LOWER, mixed, words_of

#: Bins of a signature, and bins in one band. Two sets of similarity 0.8 share no band once in
#: (1 - 0.8 ** 4) ** 40, about 7e-10.
BINS, BAND = 160, 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, end to end, and each row's offsets in them.

    A-Z count as lower case. A row of fewer than ``width`` words has all of them as its one shingle; a
    row without words has none.
    """
    rows = len(offsets) - 1
    words = words_of(LOWER[data], offsets)
    first = words.per_row(rows)
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(rows), count)
    begin = np.cumsum(count) - count
    at = np.arange(len(row)) - begin[row] + first[row]
    span = np.minimum(n, width)[row]
    h = span.astype(np.uint64)
    padded = np.append(words.hash, np.zeros(width, np.uint64))
    for k in range(width):
        h = np.where(k < span, mixed(h * np.uint64(BASE) + padded[at + k]), h)
    order = np.lexsort((h, row)) if rows > 1 else np.argsort(h)
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[new], np.searchsorted(row[new], np.arange(rows + 1))


def bands(sets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Band values of every non-empty set: a row per set, a 64-bit column per band.

    One hash function serves all bins: a hash's leading part says its bin, and a bin keeps its smallest
    hash. An empty bin probes other bins in an order of its own, equal for all sets, and borrows from the
    first that holds a hash (optimal densification), so that even small sets agree in each bin with a
    probability equal to their similarity.
    """
    rows = len(cuts) - 1
    row = np.repeat(np.arange(rows), np.diff(cuts))
    bin_ = ((sets >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
    slot = row * BINS + bin_
    lead = np.ones(len(sets), bool)
    lead[1:] = slot[1:] != slot[:-1]
    own = np.zeros(rows * BINS, np.uint64)
    full = np.zeros(rows * BINS, bool)
    own[slot[lead]], full[slot[lead]] = sets[lead], True
    values, todo = own.copy(), np.flatnonzero(~full)
    probe = 0
    while len(todo):
        probe += 1
        mine = todo % BINS
        donor = todo - mine + (mixed((mine + BINS * probe).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        got = full[donor]
        values[todo[got]] = own[donor[got]]
        todo = todo[~got]
    values = mixed(values.reshape(rows, BINS // BAND, BAND))
    out = np.broadcast_to(np.arange(BINS // BAND, dtype=np.uint64), (rows, BINS // BAND)).copy()
    for k in range(BAND):
        out = mixed(out * np.uint64(BASE) + values[:, :, k])
    return out


def digest(hashes: np.ndarray) -> bytes:
    """Equal for equal sets only (128 bits)."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
