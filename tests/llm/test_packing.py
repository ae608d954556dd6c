from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.llm import packing
from brewline.llm.staging import stage
from tests.llm.conftest import prose


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_plan_places_every_piece_once_within_capacity(lengths):
    counts = np.bincount(lengths, minlength=65)
    made = packing.plan(counts)
    used = np.zeros(65, int)
    for times, parts in made:
        assert times > 0 and sum(n * k for n, k in parts) <= 64
        for n, k in parts:
            used[n] += times * k
    assert used.tolist() == counts.tolist()


def test_exact_combinations_are_found():
    lengths = [40, 24, 30, 20, 14, 25, 19, 11, 9]  # a pair, a triple and a quadruple of 64
    assert sum(n for n, _ in packing.plan(np.bincount(lengths, minlength=65))) == 3


def test_round_trip(make, odd_rows):
    from tokenizers import Tokenizer

    file = packing.byte_tokenizer()
    packed = packing.pack(stage(packing.tokenized_pieces(make(odd_rows), file, capacity=256), "test"), capacity=256).collect()
    texts, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        texts[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and len(r.ids) == 4 * r.length
            at += r.length
        assert at <= 256
    tokenizer = Tokenizer.from_file(file)
    for key, text in dict(odd_rows).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        pieces = sorted(texts[key], key=lambda r: (r.piece, r.sequence_id))
        assert b"".join(bytes(r.ids) for r in pieces[:: 2 if key == 6 else 1]) == ids
        assert all(r.length == 256 for r in pieces if r.piece > 0)


def test_remembered_words_give_the_same_ids():
    tokenizer = packing.WordTokenizer(packing.byte_tokenizer())
    for text in ["a b  c", " lead", "trail ", "x\n y \n\nz", "it's 12 €5 a\u00a0b \u3000 c", prose(1), prose(1),
                 "end.\nNext, word\n\nx ². a²\nb y,\n z;! q_.r 1.2,3 e\u0301. f\n\u0301g h\r\ni.\n", "end. word, word\nNext ,\nNext", "a <|endoftext|> b", "naïve 日本語 x", "it'll we've I'm"]:
        assert tokenizer.encode(text) == tokenizer.ids([text])[0]


def test_no_documents(make):
    assert packing.pack(packing.tokenized_pieces(make([]), packing.byte_tokenizer())).collect() == []




@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1²_'.,!\n\r é\u0301\u00a0"), max_size=12))
def test_words_cut_at_punctuation_give_the_same_ids(text):
    tokenizer = packing.word_tokenizer(packing.byte_tokenizer())
    assert tokenizer.encode(text) == tokenizer.ids([text])[0]
