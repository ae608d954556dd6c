import math

import numpy as np
from pyspark.sql import functions as F

from brewline.llm import lattice
from tests.llm.conftest import prose


def test_forward_sums_all_segmentations():
    parts = {b" a": 0.2, b"b": 0.1, b" ab": 0.05, b"a": 0.15, b" ": 0.3, b"ab": 0.2}
    pieces = lattice.Pieces(list(parts), np.log(list(parts.values())))

    def brute(word: bytes) -> float:
        return sum((p * brute(word[len(k):]) for k, p in parts.items() if word.startswith(k)), 0.0) if word else 1.0

    for word in (b"ab", b"aab", b"b", b"abab"):
        (_, rows), = lattice.by_length([word])
        arcs = pieces.arcs(rows)
        assert math.isclose(pieces.forward(arcs, rows.shape[1])[-1][0], math.log(brute(b" " + word)))
        used = pieces.expected(arcs, rows.shape[1])
        assert math.isclose(sum(n * len(k) for n, k in zip(used, parts, strict=True)), len(word) + 1)


def test_long_pieces_of_the_vocabulary_take_part():
    pieces = lattice.Pieces.published(lattice.piece_model())
    longest = max(pieces.pieces, key=len)
    assert len(longest) > 16 and longest.startswith(b" ")
    (_, rows), = lattice.by_length([longest[1:]])
    assert pieces.arcs(rows)[-1][0, 0] == pieces.pieces.index(longest)


def test_scores_and_counts(make, odd_rows):
    rows = [*odd_rows, (7, "Kalo unheard-of mi")]
    got = {r.doc_id: r for r in lattice.score_documents(make(rows), lattice.piece_model(), F.col("doc_id") != 7).collect()}
    learned = [w for i, t in rows if i != 7 for w in [*(t or "").encode().lower().split(), None]]
    assert len(got) == 7 and got[7].train_tokens == len(learned)
    for i in (1, 2, 7):
        words = [*(dict(rows)[i] or "").encode().lower().split(), None]
        base = sum(math.log10((learned.count(w) + 0.5) / (len(learned) + 0.5 * (len(set(learned)) + 1))) for w in words)
        assert got[i].n_tokens == len(words) and got[i].n_known == sum(w in learned for w in words)
        assert math.isclose(got[i].base_score, base)
    assert all(-math.inf < r.score < 0 for r in got.values())


def test_nothing_to_learn_from(make):
    row, = lattice.score_documents(make([(1, prose(1, 5))]), lattice.piece_model(), F.lit(False)).collect()
    assert row.train_tokens == 0 and row.n_known == 0 and row.score < 0
    assert lattice.score_documents(make([]), lattice.piece_model(), F.lit(True)).collect() == []
