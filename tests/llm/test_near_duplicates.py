import random

from brewline.llm.components import connected_components
from brewline.llm.near_duplicates import near_duplicates
from tests.llm.conftest import prose


def shingles(text: str, n: int) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_brute_force(make):
    rows = []
    for base in range(6):
        words = prose(base).split()
        for copy in range(5):  # each copy changes a few words more than the one before
            rows.append((10 * base + copy, " ".join(f"new{copy}" if i % 40 < copy else w for i, w in enumerate(words))))
    rows += [(100, "two words"), (101, "two words"), (102, "one"), (103, "")]
    got = near_duplicates(make(rows), words=2).collect()
    want = brute_force(rows, 2, 80)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(dict(rows)[r.doc_id], 2)) for r in got)


def test_copies_that_only_a_few_members_of_a_large_group_link_to(make):
    """Most copies differ in 3 words from the original; those that differ in 5 are linked only to the closest ones."""
    rng, words, rows = random.Random(5), prose(77, 121).split(), []
    for copy, changes in enumerate([3] * 40 + [1] * 2 + [5] * 6):
        changed = set(rng.sample(range(1, 120, 2), changes))
        rows.append((copy, " ".join(f"new{copy}x{i}" if i in changed else w for i, w in enumerate(words))))
    got = {r.doc_id: r.component_id for r in near_duplicates(make(rows), words=2).collect()}
    assert got == brute_force(rows, 2, 80)


def test_pairs_in_a_large_family_that_shares_a_template(make):
    """Invented documents of 100 words: 87 are the template's, 2 are shared with the one near copy, 11 are their own."""
    template, rows = [f"common{i}" for i in range(87)], []
    for i in range(3000):
        rows.append((i, " ".join([*template, *[f"pair{i // 2}x{k}" for k in range(2)], *[f"own{i}x{k}" for k in range(11)]])))
    got = {r.doc_id: r.component_id for r in near_duplicates(make(rows), words=1).collect()}
    assert got == {i: i - i % 2 for i in range(3000)}


def test_odd_rows(make, odd_rows):
    got = near_duplicates(make([*odd_rows, (None, prose(9)), (7, "X" * 50_000)])).collect()
    assert len(got) == len(odd_rows) + 2
    groups = {r.doc_id: r.component_id for r in got}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, None: None, 7: 5}
    assert near_duplicates(make([])).collect() == []


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}
