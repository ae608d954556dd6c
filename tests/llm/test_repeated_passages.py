import random

from brewline.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import prose


def by_hand(rows, width: int) -> dict:
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            part = data[i: i + width]
            if part in seen:
                gone[i: i + width] = [True] * width
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_equals_search_by_hand(make):
    """Invented texts that share passages of all lengths around the limit, copies, and endless repetitions."""
    rng, rows = random.Random(3), []
    pool = [prose(i, 60) for i in range(8)]
    for key in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(pool)
            at = rng.randrange(len(passage) - 20)
            parts += [passage[at: at + rng.randint(20, 200)], prose(rng.randrange(10**6), rng.randint(0, 12))]
        rows.append((key, " é ".join(parts)))
    rows += [(200, rows[5][1]), (201, rows[5][1]), (202, "ab" * 300), (203, "x" * 700), (204, "ab" * 90 + "x" * 150), (205, None), (206, ""), (207, "short")]
    rng.shuffle(rows)
    want = by_hand(rows, 100)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(make(rows)).collect()}
    assert got == want and sum(w[1] > 0 for w in want.values()) > 50


def test_texts_that_repeat_only_themselves(make):
    """Invented texts of one short pattern each, alone and in two equal copies, between texts without repeats."""
    rows = [(i, prose(i, 40)[:period] * (600 // period) + "." * (i % 3)) for i, period in enumerate([1, 2, 7, 39, 40, 41, 60, 61, 62, 99, 100, 101, 250])]
    rows += [(20, "y" * 120), (21, prose(21)), (22, "z" * 101), (23, "z" * 101), (24, prose(24))]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(make(rows).coalesce(1)).collect()}
    assert got == by_hand(rows, 100)


def test_odd_rows(make, odd_rows):
    got = remove_repeated_passages(make([*odd_rows, (None, prose(6)), (6, prose(7))])).collect()
    removed = sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in got)
    size = {i: len((t or "").encode()) for i, t in odd_rows}
    assert removed == sorted([(1, 0, 0), (2, 0, 0), (3, size[3], 0), (4, size[4], 0), (5, 50_000, 49_999), (6, size[6], 0), (6, size[6], 0),
                              (6, len(prose(7)), 0), (99, size[6], size[6])])
    assert remove_repeated_passages(make([])).collect() == []
