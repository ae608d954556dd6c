"""The remaining generic operators on small rows built here, NULLs and repeats included."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brewline.functions import array_length, parse_date_strict
from brewline.operators import dedup, integrity, profile, shape
from brewline.storage import LayerStore

AT = dt.datetime(2025, 1, 2, 3, 4, 5)


def _store(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return LayerStore(spark, os.path.join(scratch, "tables"),
                      {"bronze": f"b_{tag}", "silver": f"s_{tag}", "gold": f"g_{tag}"})


def test_lineage_and_stamps(spark):
    df = spark.createDataFrame([("a", "f1"), ("b", "f2")], "v string, source_file string")
    out = shape.add_lineage(df, "b1", AT, "source_file").collect()
    assert {(r._source_file, r._ingest_timestamp, r._batch_id) for r in out} == {("f1", AT, "b1"), ("f2", AT, "b1")}
    grid = shape.add_lineage(df, None, AT, "book.xlsx")
    assert "_batch_id" not in grid.columns and {r._source_file for r in grid.collect()} == {"book.xlsx"}
    stamped = shape.stamp_transform(shape.add_lineage(df, "old", AT, "source_file"), "new", AT)
    assert {r._batch_id for r in stamped.collect()} == {"new"} and "_transform_timestamp" in stamped.columns


def test_positional_names_conform_and_split(spark):
    df = spark.createDataFrame([(1, "F2"), (2, "G2"), (3, "S1"), (4, None)], "n int, t string")
    assert shape.positional_names(df).columns == ["col_00", "col_01"]
    conf = shape.conform(df, {"kind": "t", "number": F.col("n") * 10})
    assert conf.columns == ["kind", "number"] and conf.first().number == 10
    parts = shape.split_by_value(df, "t", {"invoices": "F2", "credits": "G2"})
    assert [parts[k].count() for k in ("invoices", "credits", "other")] == [1, 1, 2]


def test_rows_where_preview_and_numeric_order(spark):
    df = spark.createDataFrame([("000000000000000010",), ("9",), ("000000000000000002",), (None,)], "k string")
    assert len(shape.rows_where(df, F.col("k").isNotNull(), ["k"]).collect()) == 3
    ordered = [r.k for r in shape.preview(df, 3, [shape.numeric_text_order("k")]).collect()]
    assert ordered == ["000000000000000002", "9", "000000000000000010"]


def test_metric_report_and_number_rows(spark):
    one = spark.createDataFrame([(5, 7)], "a long, b long")
    assert sorted(tuple(r) for r in shape.metric_report(one, ["a", "b"]).collect()) == [("a", 5), ("b", 7)]
    rows = spark.createDataFrame([("w1", 3), ("w1", 1), ("w2", 9)], "f string, pos int")
    got = sorted(tuple(r) for r in dedup.number_rows(rows, "f", "pos").collect())
    assert got == [("w1", 1, 1), ("w1", 3, 2), ("w2", 9, 1)]


def test_value_counts_histogram_and_duplicates(spark):
    df = spark.createDataFrame([("d1", "1"), ("d1", "2"), ("d2", "1"), ("d2", "1"), (None, "3")], "doc string, line string")
    many = {(r.column_name, r.value): r.row_count for r in profile.value_counts_many(df, ["doc", "line"]).collect()}
    assert many[("doc", None)] == 1 and many[("line", "1")] == 3
    hist = {r.size: r.n for r in profile.group_size_histogram(df, "doc", "size", "n").collect()}
    assert hist == {2: 2, 1: 1}
    keys = {(r.doc, r.line): r.versions for r in profile.duplicate_keys(df, ["doc", "line"]).collect()}
    assert keys == {("d2", "1"): 2}
    summary = {r.basis: (r.total_rows, r.unique_count, r.surplus_rows)
               for r in profile.duplicate_summary(df, ["doc", "line"]).collect()}
    assert summary == {"row": (5, 4, 1), "key": (5, 3, 2)}
    versions = profile.duplicate_rows(df, "doc")
    assert sorted((r.doc, r.version_count) for r in versions.collect()) == [("d1", 2)] * 2 + [("d2", 2)] * 2


def test_membership_reports(spark):
    dim = spark.createDataFrame([("p1", "Beer"), ("p2", "Water"), ("p2", "Water"), ("p3", None)], "pid string, cat string")
    fact = spark.createDataFrame([("p1", Decimal("2.00")), ("p1", None), ("p9", Decimal("1.00")), (None, Decimal("5.00"))],
                                 "mid string, v decimal(15,2)")
    assert sorted(r.pid for r in integrity.used_members(dim, fact, "pid", "mid").collect()) == ["p1"]
    assert sorted(r.pid for r in integrity.unused_members(dim, fact, "pid", "mid").collect()) == ["p2", "p2", "p3"]
    status = dict(tuple(r) for r in integrity.match_status(dim, fact, "pid", "mid").collect())
    assert status == {"p1": "HAS SALES", "p2": "NO SALES", "p3": "NO SALES"}
    cov = integrity.key_coverage(dim, fact, "pid", "mid").first()
    assert tuple(cov) == (3, 1, 2, 2, 1)
    roll = {r.pid: (r.n, r.total) for r in integrity.dimension_rollup(
        dim, fact, "pid", "mid", {"n": F.count(F.lit(1)), "total": F.sum("v")}).collect()}
    assert roll == {"p1": (2, Decimal("2.00")), "p2": (0, Decimal("0.00")), "p3": (0, Decimal("0.00"))}


def test_orphans_top_k_and_reconciliation(spark):
    fact = spark.createDataFrame([("c1", Decimal("1.00")), ("c2", Decimal("2.00")), ("c2", Decimal("3.00")),
                                  ("c3", Decimal("4.00")), ("c3", None), (None, Decimal("9.00")), ("ok", Decimal("1.00"))],
                                 "customer_id string, net_value decimal(15,2)")
    dim = spark.createDataFrame([("ok",), ("UNKNOWN",)], "outlet_id string")
    s = integrity.orphan_summary(fact, dim, "customer_id", "outlet_id", "net_value").first()
    assert (s.orphan_rows, s.orphan_customers, s.orphan_net_value, s.orphan_pct) == (6, 3, Decimal("19.00"), Decimal("85.71"))
    top = [tuple(r) for r in integrity.top_orphans(fact, dim, "customer_id", "outlet_id", "net_value", 2).collect()]
    assert top == [(1, "c2", 2, Decimal("5.00")), (2, "c3", 2, Decimal("4.00"))]
    docs = spark.createDataFrame([("o1", "9001"), ("o2", None), ("o3", ""), ("o4", "9002"), ("o5", "9001")],
                                 "orderId string, sapBillingDoc string")
    inv = spark.createDataFrame([("9001",), ("9001",)], "billing_doc string")
    r = integrity.reconcile_documents(docs, inv, "sapBillingDoc", "billing_doc").first()
    assert tuple(r) == (5, 2, 3, 2, 1)


def test_audits_and_summaries(spark):
    df = spark.createDataFrame([("b1", dt.date(2024, 1, 1), None, "x"), ("b1", dt.date(2024, 1, 2), "", None)],
                               "batch string, day date, opt string, bad string")
    a = profile.load_audit(df, "batch", "day", {"opt_rows": "opt"}, "bad").first()
    assert tuple(a) == (2, 1, 2, 1, 1)
    t = profile.control_totals(spark.createDataFrame([("d", 2), ("d", 3), ("e", None)], "k string, v int"),
                               {"total": "v"}, {"keys": "k"}).first()
    assert (t.rows, t.keys, t.total) == (3, 2, 5)
    docs = spark.createDataFrame([("s1", "2024-01", [1, 2], "b"), ("s1", "2024-01", None, "b"), ("s2", "2024-02", [], "b")],
                                 "st string, m string, obs array<int>, batch string")
    n = profile.nested_summary(docs, "st", "m", "obs", "batch").first()
    assert tuple(n) == (3, 2, 2, 2, 1)
    assert [r[0] for r in docs.select(array_length("obs")).collect()] == [2, None, 0]
    layers = profile.layer_summary({"t1": docs.agg(F.count(F.lit(1)).alias("row_count")),
                                    "t2": docs.agg(F.count(F.lit(1)).alias("row_count"),
                                                   F.count_distinct("st").alias("distinct_keys"))})
    assert sorted(tuple(r) for r in layers.collect()) == [("t1", 3, None), ("t2", 3, 2)]


def test_strict_date_stops_on_bad_text(spark):
    df = spark.createDataFrame([("01/02/2024",), ("31/02/2024",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_date_strict("d", "dd/MM/yyyy")).collect()


def test_store_append_widen_and_self_replace(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    first = spark.createDataFrame([("a",)], "v string")
    store.append_evolving(first, "bronze", "t")
    second = spark.createDataFrame([("b", "new")], "v string, extra string")
    store.append_evolving(second, "bronze", "t")
    rows = sorted(tuple(r) for r in store.read("bronze", "t").collect())
    assert rows == [("a", None), ("b", "new")]
    current = store.read("bronze", "t")
    store.overwrite(current.filter(F.col("v") == "b"), "bronze", "t")
    assert [tuple(r) for r in store.read("bronze", "t").collect()] == [("b", "new")]
    store.append(spark.createDataFrame([("c", None)], "v string, extra string"), "bronze", "t")
    assert store.read("bronze", "t").count() == 2


def test_duplicate_rows_can_show_the_first_keys_only(spark):
    df = spark.createDataFrame([("k3", 1), ("k3", 2), ("k1", 1), ("k1", 2), ("k2", 1), ("k4", 1), ("k4", 2)],
                               "k string, v int")
    got = sorted((r.k, r.v) for r in profile.duplicate_rows(df, "k", n_keys=2).collect())
    assert got == [("k1", 1), ("k1", 2), ("k3", 1), ("k3", 2)]


def test_scratch_lives_in_the_shared_checkpoint_folder_per_store(spark, scratch_dir):
    shared = spark.conf.get("spark.checkpoint.dir")
    a, b = _store(spark, scratch_dir), _store(spark, os.path.join(scratch_dir, "other"))
    assert a.scratch.startswith(os.path.join(shared, "brewline"))
    assert a.scratch != b.scratch
    assert a.checkpoint_location("orders").startswith(a.scratch)
    staged = a.stage(spark.range(5), "silver", "t")
    assert staged.count() == 5
