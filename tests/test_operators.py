"""Operator semantics on small rows built here, odd rows included, and plan-shape checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brewline.jobs.context import Run
from brewline.operators import checks, dedup, integrity, profile, shape
from brewline.plans import gold, silver
from tests.compare import normalise
from tests.conftest import data_dir


def test_keep_latest_prefers_dated_version_and_breaks_ties_on_other_columns(spark):
    rows = [("A", None, "z"), ("A", dt.date(2024, 1, 1), "y"), ("B", dt.date(2024, 1, 2), "b"),
            ("B", dt.date(2024, 1, 2), "a"), ("B", dt.date(2024, 1, 2), None), ("C", None, None), ("C", None, "q")]
    df = spark.createDataFrame(rows, "k string, d date, v string")
    got = sorted(tuple(r) for r in dedup.keep_latest(df, ["k"], [F.col("d").desc_nulls_last()]).collect())
    assert got == [("A", dt.date(2024, 1, 1), "y"), ("B", dt.date(2024, 1, 2), "a"), ("C", None, "q")]


def test_settling_is_idempotent_and_independent_of_partitioning(spark):
    clean = Run(spark, data_dir("odd")).clean_billing()
    once = silver.settle_billing_versions(clean)
    twice = silver.settle_billing_versions(once)
    shuffled = silver.settle_billing_versions(clean.repartition(7, "material_id").orderBy(F.rand(3)))
    a = normalise(tuple(r) for r in once.collect())
    assert a == normalise(tuple(r) for r in twice.collect())
    assert a == normalise(tuple(r) for r in shuffled.collect())


def test_settling_equals_dedup_then_settle(spark):
    clean = Run(spark, data_dir("odd")).clean_billing()
    direct = silver.settle_billing_versions(clean)
    via_distinct = silver.settle_billing_versions(clean.distinct())
    assert normalise(tuple(r) for r in direct.collect()) == normalise(tuple(r) for r in via_distinct.collect())


def test_test_rows_signature(spark):
    # made-up lines: the test customer and quantity, with NULLs on either side
    rows = [("ZZTEST0001", Decimal("9999")), ("ZZTEST0001", None), (None, Decimal("9999")), (None, Decimal("1")),
            ("C1", Decimal("9999")), (None, None)]
    df = spark.createDataFrame(rows, "customer_id string, quantity decimal(15,3)")
    kept = shape.exclude_records(df).collect()
    assert sorted((r.customer_id or "", str(r.quantity)) for r in kept) == [("", "1.000"), ("C1", "9999.000")]


def test_soft_delete_and_pending_filters(spark):
    df = spark.createDataFrame([("X",), (None,), ("Y",), ("",)], "f string")
    assert sorted(r.f or "-" for r in shape.drop_soft_deleted(df, "f").collect()) == ["-", "-", "Y"]
    st = spark.createDataFrame([("PENDING",), (None,), ("",), ("FAILED",)], "s string")
    assert sorted(r.s for r in shape.exclude_status(st, "s").collect()) == ["", "FAILED"]


def test_report_rows_are_dropped_case_sensitively(spark):
    df = spark.createDataFrame([("D1",), ("TOTAL x",), ("Source: y",), ("total (check)",), ("",), (None,),
                                (" TOTAL",)], "col_00 string")
    assert sorted(r.col_00 for r in shape.drop_report_rows(df, "col_00").collect()) == [" TOTAL", "D1", "total (check)"]


def test_unknown_member_is_added_once(spark):
    dim = spark.createDataFrame([("A", "n"), ("UNKNOWN", "old")], "outlet_id string, outlet_name string")
    out = integrity.add_unknown_member(dim, "outlet_id", {"outlet_name": "Unknown/Unresolved Outlet"})
    again = integrity.add_unknown_member(out, "outlet_id", {"outlet_name": "Unknown/Unresolved Outlet"})
    assert sorted(tuple(r) for r in again.collect()) == [("A", "n"), ("UNKNOWN", "Unknown/Unresolved Outlet")]


def test_repair_keeps_rows_and_points_null_at_unknown(spark):
    fact = spark.createDataFrame([("d1", None, Decimal("1.00")), ("d2", "A", Decimal("2.00")),
                                  ("d3", "B", Decimal("3.00")), ("d4", "A", None)],
                                 "billing_doc string, customer_id string, net_value decimal(15,2)")
    dim = spark.createDataFrame([("A",), ("A",), ("UNKNOWN",)], "outlet_id string")
    rep = gold.repair_billing(fact, dim)
    assert sorted((r.billing_doc, r.customer_id) for r in rep.collect()) == \
        [("d1", "UNKNOWN"), ("d2", "A"), ("d3", "UNKNOWN"), ("d4", "A")]
    ev = checks.enforce(checks.check_totals_preserved(fact, rep, "net_value"), "value")
    assert ev["row_difference"] == 0 and ev["value_difference"] == 0
    checks.enforce(checks.check_join_coverage(rep, dim, "customer_id", "outlet_id"), "coverage")


def test_value_check_fails_at_exactly_one_cent(spark):
    a = spark.createDataFrame([(Decimal("1.00"),)], "net_value decimal(15,2)")
    b = spark.createDataFrame([(Decimal("1.01"),)], "net_value decimal(15,2)")
    with pytest.raises(checks.CheckFailed):
        checks.enforce(checks.check_totals_preserved(a, b, "net_value"), "value")


def test_row_count_check_stops(spark):
    df = spark.range(3)
    with pytest.raises(checks.CheckFailed):
        checks.enforce(checks.check_row_count(df, 4), "rows")
    assert checks.enforce(checks.check_row_count(df, 3), "rows")["difference"] == 0


def test_join_fanout_counts_pairs_without_emitting_them(spark):
    fact = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "customer_id string")
    raw = spark.createDataFrame([("A",), ("A",), ("A",), ("B",), (None,)], "customer_id string")
    clean = spark.createDataFrame([("A",)], "outlet_id string")
    r = integrity.join_fanout(fact, raw, clean, "customer_id", "customer_id", "outlet_id").first()
    assert (r.invoice_rows, r.raw_join_rows, r.clean_join_rows, r.difference) == (4, 7, 2, 5)


def test_funnel_law_split_sums_to_test_exclusion(spark):
    from brewline.jobs import reports
    rows = {r.step: r for r in reports.billing_cleaning_funnel(spark, data_dir("odd")).collect()}
    assert rows["invoices"].rows_left + rows["credit_memos"].rows_left + rows["other_types"].rows_left \
        == rows["test_exclusion"].rows_left
    assert rows["raw"].rows_removed == 0 and rows["invoices"].rows_removed is None


def test_null_profile_counts_every_column(spark):
    df = spark.createDataFrame([(None, "a"), ("", None), ("x", None)], "p string, q string")
    got = {r.column_name: (r.null_count, r.null_pct) for r in profile.null_profile(df).collect()}
    assert got == {"p": (1, Decimal("33.33")), "q": (2, Decimal("66.67"))}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_run_no_python_and_push_filters_to_the_scan(spark):
    run = Run(spark, data_dir("sf0.001"))
    for df in (run.invoices(), run.repaired(), run.fact_sales_daily(), run.orders()):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    pruned = run.clean_billing().filter(F.col("billing_type") == "F2").select("billing_doc")
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text or "FKART" in text


def test_no_window_without_partitioning_over_detail_rows(spark):
    run = Run(spark, data_dir("sf0.001"))
    for df in (run.invoices(), run.dim_outlet(), run.orders()):
        assert "SinglePartition" not in _plan(df)


def test_repair_evidence_stops_on_a_lost_row_or_orphan(spark):
    from brewline.jobs.layers import repair_evidence

    fact = spark.createDataFrame([("d1", "A", Decimal("1.00")), ("d2", None, Decimal("0.00"))],
                                 "billing_doc string, customer_id string, net_value decimal(15,2)")
    dim = spark.createDataFrame([("A",), ("UNKNOWN",)], "outlet_id string")
    good = gold.repair_billing(fact, dim)
    assert checks.enforce(repair_evidence(fact, good, dim), "repair")["orphan_rows"] == 0
    with pytest.raises(checks.CheckFailed):
        checks.enforce(repair_evidence(fact, good.filter(F.col("billing_doc") == "d1"), dim), "repair")
    with pytest.raises(checks.CheckFailed):
        checks.enforce(repair_evidence(fact, fact, dim), "repair")


def test_settling_limits_each_key_before_the_shuffle(spark):
    # the limit needs sorted rows; a sort before the shuffle would hold all rows of the input files that a task reads
    after, before = _plan(Run(spark, data_dir("sf0.001")).settled_billing()).split("Exchange")
    assert after.count("WindowGroupLimit") == 1 and "Sort" in after and "Sort" not in before


def test_hot_key_with_a_third_of_the_rows_settles_to_one_row(spark):
    # made-up versions: one key carries a third of all rows
    hot = [("D1", "10", dt.date(2024, 1, 1) + dt.timedelta(days=i % 40), f"v{i:04d}") for i in range(600)]
    cold = [(f"D{i}", "10", dt.date(2024, 2, 1), "x") for i in range(2, 1202)]
    df = spark.createDataFrame(hot + cold, "doc string, line string, d date, v string").repartition(16)
    out = dedup.keep_latest(df, ["doc", "line"], [F.col("d").desc_nulls_last()])
    rows = {r.doc: r for r in out.collect()}
    assert len(rows) == 1201
    assert rows["D1"].d == dt.date(2024, 2, 9) and rows["D1"].v == "v0039"


def test_cleaning_funnel_compares_whole_rows_after_one_shuffle_by_line(spark):
    from brewline.jobs.reports import billing_cleaning_funnel

    plan = _plan(billing_cleaning_funnel(spark, data_dir("sf0.001")))
    assert "hashpartitioning(client" not in plan and plan.count("hashpartitioning(billing_doc") >= 1
