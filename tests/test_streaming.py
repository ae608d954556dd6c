"""Streaming and incremental jobs end where the batch build ends, whatever the batches and restarts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from brewline.jobs import layers
from brewline.jobs.context import Run
from brewline.storage import LayerStore
from brewline.streaming import billing
from tests.compare import normalise
from tests.conftest import data_dir


def _store(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return LayerStore(spark, os.path.join(scratch, "tables"),
                      {"bronze": f"b_{tag}", "silver": f"s_{tag}", "gold": f"g_{tag}"})


def _split_feed(spark, source_dir, landing, feed, order_col, parts):
    """Writes a feed as ``parts`` files in ``order_col`` order; returns the file list in that order."""
    df = spark.read.parquet(os.path.join(source_dir, f"{feed}.parquet"))
    staging = os.path.join(landing, "_all_" + feed)
    df.repartitionByRange(parts, order_col).write.parquet(staging)
    return sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def _land(landing, feed, files, upto):
    """Copies the first ``upto`` part files into the feed's landing folder (a later 'arrival')."""
    src = os.path.join(landing, "_all_" + feed)
    dst = os.path.join(landing, f"{feed}.parquet")
    os.makedirs(dst, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(dst, f)
        if not os.path.exists(target):
            with open(os.path.join(src, f), "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_invoice_stream_matches_batch_after_restart(spark, scratch_dir):
    source = data_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    files = _split_feed(spark, source, landing, "billing_lines", "ingest_date", 5)
    store = _store(spark, scratch_dir)
    _land(landing, "billing_lines", files, 2)
    billing.invoice_stream_upsert(spark, landing, store=store, max_files_per_trigger=1)
    _land(landing, "billing_lines", files, 5)
    got = billing.invoice_stream_upsert(spark, landing, store=store, max_files_per_trigger=2)
    want = Run(spark, landing).invoices()
    assert _rows(got) == _rows(want)
    again = billing.invoice_stream_upsert(spark, landing, store=store)
    assert _rows(again) == _rows(want)
    bronze = store.read("bronze", "sap_billing_stream")
    assert bronze.count() == spark.read.parquet(os.path.join(source, "billing_lines.parquet")).count()


def test_daily_totals_stream_matches_batch(spark, scratch_dir):
    source = data_dir("odd")
    landing = os.path.join(scratch_dir, "landing")
    files = _split_feed(spark, source, landing, "billing_lines", "ingest_date", 4)
    store = _store(spark, scratch_dir)
    _land(landing, "billing_lines", files, 2)
    billing.stream_daily_sales_totals(spark, landing, store=store, max_files_per_trigger=1)
    _land(landing, "billing_lines", files, 4)
    got = billing.stream_daily_sales_totals(spark, landing, store=store, max_files_per_trigger=1)
    inv = Run(spark, landing).invoices()
    want = inv.groupBy("billing_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.count_distinct("billing_doc").cast("bigint").alias("documents"),
        F.sum("quantity").alias("total_units"), F.sum("net_value").alias("total_net_value"))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_incremental_merge_matches_batch_and_is_idempotent(spark, scratch_dir):
    source = data_dir("sf0.001")
    store = _store(spark, scratch_dir)
    got = billing.billing_incremental_merge(spark, source, store=store, dates_per_step=200)
    want = layers.silver_invoice_facts(spark, source, store=_store(spark, scratch_dir))
    assert _rows(got) == _rows(want)
    again = billing.billing_incremental_merge(spark, source, store=store, dates_per_step=1)
    assert _rows(again) == _rows(want)


def test_incremental_merge_one_date_at_a_time(spark, scratch_dir):
    source = spark.read.parquet(os.path.join(data_dir("odd"), "billing_lines.parquet"))
    dates = sorted(r.ingest_date for r in source.select("ingest_date").distinct().collect())[:12]
    landing = os.path.join(scratch_dir, "landing")
    source.filter(F.col("ingest_date").isin(dates)).write.parquet(os.path.join(landing, "billing_lines.parquet"))
    store = _store(spark, scratch_dir)
    got = billing.billing_incremental_merge(spark, landing, store=store, dates_per_step=1)
    want = Run(spark, landing).invoices()
    assert _rows(got) == _rows(want)
    ledger = store.read("silver", "merged_landing_dates")
    assert ledger.count() == len(dates) == ledger.distinct().count()


def test_a_repeated_batch_does_not_count_a_moved_line_twice(spark, scratch_dir):
    landing = data_dir("odd")
    store = _store(spark, scratch_dir)
    first = _rows(billing.stream_daily_sales_totals(spark, landing, store=store))
    log = billing.billing_log(store, "daily_totals", landing)
    log.merge(billing.clean_billing(spark.read.parquet(os.path.join(landing, "billing_lines.parquet"))))
    assert _rows(billing.stream_daily_sales_totals(spark, landing, store=store)) == first


def test_a_failed_write_leaves_the_old_rows_and_two_writers_both_finish(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    import pytest

    store = _store(spark, scratch_dir)
    old = store.overwrite(spark.range(5), "gold", "numbers")
    with pytest.raises(Exception):
        store.overwrite(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "gold", "numbers")
    assert store.read("gold", "numbers").count() == 5
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda n: store.overwrite(spark.range(n), "gold", "numbers"), (10, 20, 30, 40)))
    assert [w.count() for w in written] == [10, 20, 30, 40] and old.count() == 5
    assert store.read("gold", "numbers").count() in (10, 20, 30, 40)
