"""Stored layer jobs: exact passthrough, single stamps, brute-force and bound checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from brewline import duckdb_sql
from brewline.jobs import layers, refresh, reports
from brewline.plans import gold
from brewline.plans.silver import parse_order_bodies
from brewline.storage import LayerStore, TableFolder
from brewline.streaming.billing import billing_incremental_merge
from tests.compare import duckdb_rows, normalise
from tests.conftest import data_dir

AT = dt.datetime(2025, 5, 1, 12, 0, 0)


def _store(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return LayerStore(spark, os.path.join(scratch, "tables"),
                      {"bronze": f"b_{tag}", "silver": f"s_{tag}", "gold": f"g_{tag}"})


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_bronze_billing_keeps_every_row_and_text(spark, scratch_dir):
    landing = data_dir("odd")
    out = layers.bronze_billing_load(spark, landing, "b-1", AT, _store(spark, scratch_dir))
    src = spark.read.parquet(os.path.join(landing, "billing_lines.parquet"))
    fields = [c for c in src.columns if c not in ("source_file", "ingest_date")]
    assert _rows(out.select(*fields, "_source_file", "ingest_date")) == _rows(src.select(*fields, "source_file", "ingest_date"))
    stamps = out.select("_batch_id", "_ingest_timestamp").distinct().collect()
    assert [(r._batch_id, r._ingest_timestamp) for r in stamps] == [("b-1", AT)]


def test_bronze_appends_return_the_added_rows_and_grow_the_table(spark, scratch_dir):
    landing, store = data_dir("odd"), _store(spark, scratch_dir)
    first = layers.bronze_customer_load(spark, landing, "b-1", AT, store)
    layers.bronze_customer_load(spark, landing, "b-2", AT, store)
    src = spark.read.parquet(os.path.join(landing, "customer_master.parquet"))
    assert first.count() == src.count()
    assert store.read("bronze", "kna1_customer").count() == 2 * src.count()
    mats = layers.bronze_material_load(spark, landing, "b-1", AT, store)
    assert mats.filter(F.col("MATNR").isNull()).count() == 0 and mats.count() == \
        spark.read.parquet(os.path.join(landing, "material_master.parquet")).count()


def test_bronze_weather_and_calendar_widen_and_keep_nesting(spark, scratch_dir):
    landing, store = data_dir("odd"), _store(spark, scratch_dir)
    w = layers.bronze_weather_load(spark, landing, "b-1", AT, store)
    src = spark.read.parquet(os.path.join(landing, "weather_docs.parquet"))
    size = F.sum(F.coalesce(F.size("observations"), F.lit(0)))
    assert w.agg(size).first()[0] == src.agg(size).first()[0]
    assert dict(w.dtypes)["station"].startswith("struct<name:string")
    cal = layers.bronze_calendar_load(spark, landing, "b-1", AT, store)
    assert cal.count() == spark.read.parquet(os.path.join(landing, "holiday_calendar.parquet")).count()
    grid = layers.bronze_distributor_load(spark, landing, AT, store)
    assert "_batch_id" not in grid.columns and grid.select("_source_file", "sheet_row").distinct().count() == grid.count()


def test_promoted_dimensions_carry_one_stamp(spark, scratch_dir):
    landing, store = data_dir("odd"), _store(spark, scratch_dir)
    prod = layers.gold_dim_product(spark, landing, "g-1", AT, store)
    silver_prod = layers.silver_dim_product(spark, landing, store)
    assert _rows(prod.drop("_transform_timestamp", "_batch_id")) == _rows(silver_prod)
    assert prod.select("_transform_timestamp", "_batch_id").distinct().count() == 1
    dist = layers.gold_dim_distributor(spark, landing, "g-1", AT, store)
    assert _rows(dist.drop("_transform_timestamp", "_batch_id")) == _rows(layers.silver_dim_distributor(spark, landing, store))


def test_quarantine_matches_duckdb_and_keeps_the_repaired_fact(spark, scratch_dir):
    landing, store = data_dir("odd"), _store(spark, scratch_dir)
    repaired = layers.billing_customer_repair(spark, landing, AT, store)
    q = layers.quarantine_unresolved_customers(spark, landing, AT, store)
    sql = duckdb_sql.prelude() + """SELECT billing_doc, billing_date, customer_id, material_id, plant,
        distribution_channel, division, quantity, net_value, tax_amount,
        CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' WHEN customer_id = '0000000000' THEN 'PLACEHOLDER_CUSTOMER_ID'
             WHEN customer_id = '#' THEN 'INVALID_CUSTOMER_ID' ELSE 'CUSTOMER_NOT_IN_MASTER_DATA' END AS reason
        FROM invoices WHERE customer_id IS NULL OR customer_id NOT IN (SELECT outlet_id FROM dim_outlet)"""
    _, want = duckdb_rows(sql, landing)
    assert _rows(q.drop("quarantine_timestamp")) == normalise(want)
    assert [r[0] for r in q.select("quarantine_timestamp").distinct().collect()] == [AT]
    fact = store.read("silver", "fact_billing")
    assert _rows(fact) == _rows(repaired)
    assert fact.join(store.read("gold", "dim_outlet"), fact.customer_id == F.col("outlet_id"), "left_anti").count() == 0
    assert fact.count() == layers.silver_invoice_facts(spark, landing, store).count()


def test_line_value_quantiles_are_within_one_percent_of_rank(spark):
    landing = data_dir("sf0.01")
    got = {r.month: r for r in reports.approx_line_value_quantiles(spark, landing).collect()}
    inv = layers.silver_invoice_facts(spark, landing).filter(F.col("net_value").isNotNull()) \
        .select(F.date_format("billing_date", "yyyy-MM").alias("month"), "net_value").toPandas()
    for month, part in inv.groupby(inv["month"].fillna("<null>")):
        values = sorted(part["net_value"])
        n = len(values)
        row = got[None if month == "<null>" else month]
        assert row.lines == n
        for q, v in ((0.5, row.p50_net_value), (0.9, row.p90_net_value)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_clean_orders_brute_force(spark):
    landing = data_dir("odd")
    got = {r.orderId: r for r in layers.silver_orders_clean(spark, landing).collect()}
    syncs = pd.read_parquet(os.path.join(landing, "order_syncs.parquet"))
    best: dict = {}
    for row in syncs.itertuples():
        try:
            d = json.loads(row.body)
        except ValueError:
            continue
        if d.get("syncStatus") in (None, "PENDING"):
            continue
        synced = pd.to_datetime(d.get("syncedAt"), utc=True, errors="coerce") if d.get("syncedAt") else pd.NaT
        rank = (0 if pd.isna(synced) else 1, synced.value if not pd.isna(synced) else 0, row.sync_id)
        if d.get("orderId") not in best or rank > best[d.get("orderId")][0]:
            best[d.get("orderId")] = (rank, d)
    assert set(got) == set(best)
    for oid, (_, d) in best.items():
        r = got[oid]
        assert r.outlet == (None if d.get("outlet") is None else json.dumps(d["outlet"], separators=(",", ":")))
        assert r.lines == (None if d.get("lines") is None else json.dumps(d["lines"], separators=(",", ":")))
        assert r.syncStatus == d.get("syncStatus") and r.captured_at_raw == d.get("capturedAt")


def test_refresh_writes_every_layer_and_reruns_the_same(spark, scratch_dir):
    landing, store = data_dir("sf0.001"), _store(spark, scratch_dir)
    first = {r.table_name: r.row_count for r in refresh.star_schema_refresh(spark, landing, "r-1", AT, store).collect()}
    second = {r.table_name: r.row_count for r in refresh.star_schema_refresh(spark, landing, "r-2", AT, store).collect()}
    assert first == second
    assert first["bronze.sap_billing"] == spark.read.parquet(os.path.join(landing, "billing_lines.parquet")).count()
    assert first["bronze.kna1_customer"] == spark.read.parquet(os.path.join(landing, "customer_master.parquet")).count()
    assert first["silver.fact_billing"] == layers.silver_invoice_facts(spark, landing).count()
    assert first["gold.fact_sales_daily"] == layers.gold_fact_sales_daily(spark, landing).count()
    assert len(first) == 20


def test_order_texts_stay_as_sent(spark):
    """Made-up bodies: numbers keep their digits, and only whole valid JSON counts as valid."""
    bodies = ['{"orderId":"1","repId":12.50,"lines":[{"sku":"a \\"7.10\\" b","qty":2.0,"unitPrice":-1.50E+2}],"outlet":{"lat":6.90}}',
              '{"orderId":"1"} xx', "", "5", "[]", '{"orderId":"2"},{"orderId":"3"}', '{"orderId":"4"}]', '{"orderId":null,"repId":true}', None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "sync_id long, body string")
    got = [tuple(r) for r in parse_order_bodies(rows, ["orderId", "repId", "lines", "outlet"]).orderBy("sync_id").drop("sync_id").collect()]
    none = (None,) * 4
    assert got == [("1", "12.50", '[{"sku":"a \\"7.10\\" b","qty":2.0,"unitPrice":-1.50E+2}]', '{"lat":6.90}', None),
                   (*none, bodies[1]), (*none, ""), (*none, None), (*none, None), (*none, bodies[5]), (*none, bodies[6]),
                   (None, "true", None, None, None), (*none, None)]


def test_invoice_load_logs_the_rows_left_after_every_step(spark, scratch_dir, caplog):
    landing = data_dir("odd")
    with caplog.at_level("INFO", logger="brewline"):
        layers.silver_invoice_facts(spark, landing, _store(spark, scratch_dir))
    logged = {k: v for r in caplog.records if r.args and isinstance(r.args[-1], dict) for k, v in r.args[-1].items()}
    want = {r.step: r.rows_left for r in reports.billing_cleaning_funnel(spark, landing).collect()}
    assert want["raw"] > want["exact_dedup"] > want["latest_version"]
    names = {"raw": "raw", "exact_dedup": "exact_dedup", "latest_version": "latest_versions",
             "test_exclusion": "after_test_exclusion", "invoices": "invoices", "credit_memos": "credit_memos",
             "other_types": "other_types_dropped"}
    assert {step: logged[name] for step, name in names.items()} == want


def _written_plans(monkeypatch):
    """Plans of all tables that are written from now on, by table name."""
    plans, write = {}, TableFolder.replace

    def replace(self, df):
        plans[os.path.basename(self.path)] = df._jdf.queryExecution().executedPlan().toString()
        return write(self, df)

    monkeypatch.setattr(TableFolder, "replace", replace)
    return plans


def test_repaired_invoices_are_written_without_holding_the_files_they_come_from(spark, scratch_dir, monkeypatch):
    plans = _written_plans(monkeypatch)
    fact = layers.billing_customer_repair(spark, data_dir("sf0.001"), AT, _store(spark, scratch_dir))
    assert "Sort " not in plans["fact_billing"] and "Exchange hash" not in plans["fact_billing"]
    dates = [r.billing_date for r in fact.coalesce(1).collect() if r.billing_date]
    falls = sum(a > b for a, b in zip(dates, dates[1:]))
    assert falls < 8 * 2  # in order, but for the ends of the files


def test_merged_invoices_are_written_without_holding_the_files_they_come_from(spark, scratch_dir, monkeypatch):
    plans = _written_plans(monkeypatch)
    billing_incremental_merge(spark, data_dir("sf0.001"), _store(spark, scratch_dir))
    assert "Sort " not in plans["fact_billing"]


def test_daily_fact_counts_documents_once_and_keeps_missing_keys(spark):
    lines = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "c1", "m1", 2, 10, "d1"), (dt.date(2024, 1, 1), "c1", "m1", 3, 20, "d1"),
         (dt.date(2024, 1, 1), "c1", "m1", 4, 30, "d2"), (None, None, None, 1, 5, None), (None, None, None, None, None, "d3")],
        "billing_date date, customer_id string, material_id string, quantity int, net_value int, billing_doc string")
    fact = gold.build_fact_sales_daily(lines)
    assert sorted(map(tuple, fact.collect()), key=str) == [(None, None, None, 1, 5, 1), (dt.date(2024, 1, 1), "c1", "m1", 9, 60, 2)]
