"""Small documents that each corpus test builds: invented words, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int = 120) -> str:
    """Invented text, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "an", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture()
def odd_rows():
    """Null, empty and blank texts, a very long one, one endless word, and a repeated row."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 30_000)), (5, "x" * 50_000), (6, prose(6)), (6, prose(6))]


@pytest.fixture()
def make(spark):
    """Documents from (doc_id, text), with columns whose names the operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, t, "other", 1, 2.0, "en", "a") for i, t in rows],
                                     "doc_id long, text string, id string, copy int, score double, lang string, source string")
    return build
