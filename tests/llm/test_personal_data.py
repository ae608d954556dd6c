"""Personal data in these texts is made up for the test."""

import re

from brewline.llm.personal_data import KINDS, agree, find_personal_data, masked

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return all(int(p) < 256 for p in value.split(".")) if kind == "ip" else kind != "phone" or 10 <= len(digits) <= 15


def plain(text: str) -> list[tuple]:
    return sorted((m.start(), rank, m.end(), kind) for rank, kind in enumerate(KINDS) for m in re.finditer(RULES[kind], text) if valid(kind, m.group()))


def test_fixed_kinds_follow_their_rules(make, odd_rows):
    texts = ["é a.b@c.de_x@y.org", "at 1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 123-4567 +44 20 7946 0958 1",
             "\ue000 me@here.com \ue000", "@@ + 1 a@b", "0001.002.03.4", "9" * 5000, "1 2 " * 4000, "+1" * 3000, "a@b.c" * 50]
    rows = [*odd_rows, *[(10 + i, t) for i, t in enumerate(texts)]]
    got = find_personal_data(make(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.fixed_spans] == plain(r.text or "")


def test_secrets_are_added_and_masked(make):
    secret = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    rows = [(i, f'see token = "{secret[i % 20:]}{secret[:i % 20]}" or mail me{i}@here.com, but not abcdefghijk{i}') for i in range(40)]
    found = find_personal_data(make(rows))
    texts = {r[0] for r in found.select(masked(found.text, found.personal_spans)).collect()}
    assert texts == {f'see token = "<secret>" or mail <email>, but not abcdefghijk{i}' for i in range(40)}


def test_short_passwords_behind_their_name(make):
    rows = [(1, "password: hunter2"), (2, "PWD='correct-horse' ok"), (3, "no token here, secret garden"), (4, "x" * 60 + "1 end")] + [(i, f"plain {i}") for i in range(10, 30)]
    found = find_personal_data(make(rows))
    texts = {r[0]: r[1] for r in found.select("doc_id", masked(found.text, found.personal_spans)).collect()}
    assert texts[1] == "password: <password>" and texts[2] == "PWD='<password>' ok" and texts[3] == rows[2][1]


def test_agreement_of_votes():
    chance = agree({(True, True, True, True): 50, (False, False, False, False): 50, (True, True, False, True): 5})
    assert chance[True, True, True, True] > 0.9 > 0.1 > chance[False, False, False, False] and chance[True, True, False, True] > 0.5


def test_no_documents(make):
    assert find_personal_data(make([])).collect() == []
