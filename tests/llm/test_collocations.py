import random
import re
from collections import Counter, defaultdict

from brewline.llm.collocations import collocations


def by_hand(rows, least: int, per_language: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = defaultdict(int)
        for p in phrases:
            if len(p) == 3:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], f[p]), max(longer[p[1:]], f[p])
        scored = []
        for p in phrases:
            if 100 * longer[p] < 50 * f[p] or len(p) == 3:
                score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:per_language])]
    return sorted(out)


def test_equals_count_by_hand(spark):
    """Invented texts of few words, so that phrases repeat, with fixed phrases among them."""
    rng, rows = random.Random(4), []
    vocabulary = ["the", "The", "Éa", "éa", "of", "it's", "x", "new", "york", "city", "日本"] + [f"w{i}" for i in range(40)]
    for _ in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        for fixed in (["New", "York", "City"], ["red", "tape"], ["tape", "worm"]):
            if rng.random() < 0.2:
                words[len(words) // 2: len(words) // 2] = fixed
        rows.append(("".join(w + rng.choice([" ", " ", " ", " \t", ", ", ".", "\n", " "]) for w in words), rng.choice(["en", "en", "fr", None, "und"])))
    rows += [(None, "en"), ("", None), ("one " * 5000, "fr"), ("x" * 50_000, "en")]
    docs = spark.createDataFrame([(t, lang, "other", 3) for t, lang in rows], "text string, lang string, word string, times int")
    got = sorted(tuple(r) for r in collocations(docs, least=3, per_language=60).collect())
    assert got == by_hand(rows, 3, 60) and len(got) > 100


def test_no_documents(make):
    assert collocations(make([])).collect() == []
