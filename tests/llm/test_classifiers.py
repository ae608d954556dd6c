"""Accuracy on held-out rows that the test makes up, and odd rows."""

from pyspark.sql import functions as F

from brewline.llm import byte_network
from brewline.llm.byte_network import score_quality
from brewline.llm.language_mixture import identify_languages
from brewline.llm.toxicity import THRESHOLD, score_toxicity
from tests.llm.conftest import prose


def test_toxicity_finds_the_telling_word(spark, make):
    texts = [(i, prose(i, 60) + (" dreck, " if i % 4 == 0 else " ") + prose(-i, 60)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, 1), (1, None)], "doc_id long, toxic int")
    got = score_toxicity(make([*texts, (500, None), (501, "")]), labels)
    assert got.columns[:7] == make([]).columns
    scores = {r.doc_id: r.toxicity for r in got.collect()}
    held_out = [(scores[i] >= THRESHOLD) == (i % 4 == 0) for i in range(200, 400)]
    assert sum(held_out) >= 198 and scores[500] == scores[501] < THRESHOLD


def test_quality_separates_symbols_from_prose(spark, make, odd_rows, monkeypatch):
    monkeypatch.setattr(byte_network, "STEPS", 150)
    junk = lambda i: " ".join(w + "%%%" for w in prose(i).split())
    texts = [(i + 100, junk(i) if i % 2 else prose(i)) for i in range(300)]
    labels = spark.createDataFrame([(i + 100, int(i % 2 == 0)) for i in range(200)], "doc_id long, quality int")
    rows = score_quality(make([*texts, *odd_rows]), labels).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 300 + len(odd_rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i + 100] >= 0.5) == (i % 2 == 0) for i in range(200, 300)) >= 97


def test_classifiers_without_labels(spark, make):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(make([(1, "a b")]), none).first().score == 0.5
    assert score_toxicity(make([(1, "a b")]), none).first().toxicity == 0
    assert score_quality(make([]), none).collect() == score_toxicity(make([]), none).collect() == []


def test_languages_and_their_mixture(spark):
    english, german = "the house and the garden were there with the weather ", "das haus und der garten waren schön wegen der sonne "
    rows = [(i, english * 5 if i % 2 else german * 5, "en" if i % 2 else "de") for i in range(20)]
    rows += [(100, english, None), (101, german.upper(), None), (102, english * 3 + german * 2, None), (103, None, None), (104, "12 %", "en"), (105, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 100).collect()}
    assert (got[100].lang_pred, got[101].lang_pred) == ("en", "de") and got[100].languages == ["en"]
    assert got[102].languages == ["en", "de"] and 0.5 < got[102].score < 0.7
    assert {got[i].lang_pred for i in (103, 104, 105)} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
