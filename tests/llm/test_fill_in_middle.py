import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewline.llm.fill_in_middle import fill_in_middle, restored, units

TEXTS = ["one two, three", "é", "aé b", "x", "<S> already", "under_score 12", "日本 abc", "tail é", "abcdefgh", "abcdefghi", "\u0000nul", "a<", "<P", "[@`{z Z"]


def cut_by_hand(key: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    draws = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i: 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = draws[3] % 100 < 20
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_cuts_by_hand_and_can_be_undone(make, odd_rows):
    rows = [*odd_rows, *[(100 + i, TEXTS[i % len(TEXTS)]) for i in range(300)]]
    made = fill_in_middle(make(rows))
    got = made.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = dict(rows)
    for r in got:
        assert tuple(r)[1:6] == cut_by_hand(r.doc_id, texts[r.doc_id] or "")
        assert r.restored == (texts[r.doc_id] or "")


def test_missing_ids_and_no_documents(make):
    assert fill_in_middle(make([(None, "some text here")])).first().n_units == 5
    assert fill_in_middle(make([])).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZz@[`{ é日\n\x00\x7f"), max_size=20), min_size=1, max_size=6))
def test_every_unit_end_is_marked(texts):
    held = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, held)])
    ends, _ = units(np.frombuffer(b"".join(held), np.uint8), offsets)
    want = [offsets[i] + len(t[: m.end()].encode()) for i, t in enumerate(texts) for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", t, re.DOTALL)]
    assert ends.after(np.arange(1, len(want) + 1)).tolist() == want
    assert ends.count(offsets).tolist() == [sum(w <= o for w in want) for o in offsets]
