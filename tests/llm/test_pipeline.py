"""The stages of the corpus pipeline on a few documents; personal data in them is made up for the test."""

import os

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import prose


@pytest.fixture()
def documents(spark):
    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return build


def test_near_copies_with_missing_and_shared_ids(spark, documents):
    text = prose(1)
    rows = [(1, text, "a"), (2, text + " end", "a"), (3, prose(3), "a"), (3, prose(4), "a"), (3, prose(4), "a"), (None, prose(5), "a"), (None, prose(5), "a"),
            (None, prose(6), "a"), (7, None, "a"), (8, "", None)]
    kept = pipeline.drop_near_copies(spark, documents(rows), "")
    assert kept.columns == list(pipeline.COLUMNS)
    want = [(1, text), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (7, None), (8, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    assert pipeline.drop_near_copies(spark, documents([]), "").collect() == []


def test_personal_data_is_masked_and_lengths_follow(spark, documents):
    row = pipeline.mask_personal_data(spark, documents([(1, "write to me@here.com now", "a")]), "").first()
    assert (row.text, row.n_chars) == ("write to <email> now", len("write to <email> now"))


def test_the_whole_run(spark, documents, scratch_dir):
    """Toxic documents and copies go, all others are packed whole."""
    rows = [(i, prose(i, 60) + (" dreck, " if i % 4 == 0 else " ") + prose(-i, 60), "ab"[i % 2]) for i in range(300)]
    rows += [(1000 + i, rows[4 * i + 1][1], "a") for i in range(20)]
    documents(rows).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    packed = pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in packed}
    assert not any(i % 4 == 0 and i < 1000 for i in ids) and max(ids) < 300 and len(ids) > 100
    assert all(len(r.ids) == 4 * r.length for r in packed)
