import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from brewline.llm.chunk_fingerprints import containment, fingerprint
from brewline.llm.mixing import mix_sources, poisson_steps
from brewline.llm.vector_search import nearest
from tests.llm.conftest import prose


def test_fingerprints_survive_shifts(make):
    text = prose(3, 800)
    rows = [(1, text), (2, "a few new words in front " + text), (3, prose(4, 800)), (4, text), (5, None), (6, ""), (7, text[: len(text) // 2])]
    marks = {r.doc_id: r.mark for r in make(rows).select("doc_id", fingerprint("text").alias("mark")).collect()}
    assert marks[1] == marks[4] and marks[5] == marks[6] == ""
    pairs = make([]).sparkSession.createDataFrame([(marks[a], marks[b]) for a, b in ((1, 2), (1, 3), (1, 7), (5, 6), (1, 5))], "a string, b string")
    shifted, other, half, empty, one_empty = [r[0] for r in pairs.select(containment("a", "b")).collect()]
    assert shifted > 0.97 and half > 0.97 and other < 0.1 and empty == 1 and one_empty == 0


def test_poisson_steps_are_the_distribution():
    assert np.allclose(poisson_steps(2.0)[:3], [math.exp(-2), 3 * math.exp(-2), 5 * math.exp(-2)]) and poisson_steps(0.0) == [1.0]


def test_sources_reach_their_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(20_000)] + [(-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5}).cache()
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"} and all(abs(n - 10_000) < 500 for n in sizes.values())
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert sorted(mix_sources(docs).collect(), key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert mix_sources(docs.where("false")).collect() == []


def test_large_rates_and_columns_with_the_names_of_helpers(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "big") for i in range(50_000)] + [(-1, "rare", "tiny")], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "1 as copies", "2 as steps", "3 as of_source", "4 as parts", "5 as row")
    mixed = mix_sources(docs, {"big": 0.2, "tiny": 0.8})
    assert mixed.columns == [*docs.columns, "copy"]
    rare = [r.copy for r in mixed.where("source = 'tiny'").select("copy").collect()]
    assert sorted(rare) == list(range(1, len(rare) + 1)) and abs(len(rare) - 40_000) < 1000


def test_copies_per_document_follow_the_distribution(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "b" if i % 4 else "a") for i in range(40_000)], "doc_id long, text string, source string")
    copies = Counter(Counter(r.doc_id for r in mix_sources(docs, {"a": 0.5, "b": 0.5}).select("doc_id").where("source = 'a'").collect()).values())
    for k in range(1, 6):  # documents of source a appear twice on average
        assert abs(copies[k] - 10_000 * math.exp(-2) * 2**k / math.factorial(k)) < 200


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(3000)]
    vectors[7] = (7, None)
    vectors[8] = (8, [*vectors[9][1][:7], None])
    vectors[100] = (100, [*vectors[9][1][:7], float("nan")])
    vectors[11], vectors[200] = (11, [3e5, *vectors[11][1][1:]]), (200, [*vectors[9][1][:7], -1e6])
    vectors += [(4000, [1.0, 2.0]), (4001, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = nearest(df, df.where("vec_id % 100 = 0")).collect()
    held = {i: np.array([*map(int, np.floor(1024 * np.array(v)))], object) for i, v in vectors if v and len(v) == 8 and None not in v and np.isfinite(v).all()}
    want = [(q, rank, i, s) for q in held if q % 100 == 0
            for rank, (s, i) in enumerate(sorted(((int(held[q] @ v), i) for i, v in held.items() if i != q), key=lambda x: (-x[0], x[1]))[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
