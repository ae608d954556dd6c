"""Tables are found with all their columns by later processes, and survive writes that stop midway."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from brewline.jobs import landings
from brewline.storage import LayerStore
from brewline.streaming import billing
from tests.conftest import data_dir

READ_ALL = """
import json, sys
from brewline.session import build_session
from brewline.storage import LayerStore
root, scratch = sys.argv[1:3]
spark = build_session(master="local[2]", conf={"spark.sql.warehouse.dir": scratch, "spark.ui.showConsoleProgress": "false"})
store = LayerStore(spark, root)
found = {t: (store.read("bronze", t).columns, store.read("bronze", t).count()) for t in sys.argv[3:]}
print("found", json.dumps(found))
"""


def _store(spark, folder):
    tag = uuid.uuid4().hex[:8]
    return LayerStore(spark, os.path.join(folder, "tables"), {layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold")})


def test_a_new_process_reads_appended_and_widened_tables(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    store.append(spark.createDataFrame([(1, "a")], "id int, v string"), "bronze", "appended")
    store.append(spark.createDataFrame([(2, "b")], "id long, v string"), "bronze", "appended")
    store.append_evolving(spark.createDataFrame([("a",)], "v string"), "bronze", "widened")
    store.append_evolving(spark.createDataFrame([("b", 1)], "v string, extra int"), "bronze", "widened")
    store.overwrite(spark.range(5), "bronze", "replaced")
    landings.bronze_billing_append(spark, data_dir("odd"), store=store)
    columns = store.read("bronze", "sap_billing_monthly").columns
    done = subprocess.run([sys.executable, "-c", READ_ALL, store.root, os.path.join(scratch_dir, "other"), "appended", "widened", "replaced", "sap_billing_monthly"],
                          capture_output=True, text=True, check=True, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    found = json.loads(next(line for line in done.stdout.splitlines() if line.startswith("found"))[6:])
    landed = spark.read.parquet(f"{data_dir('odd')}/billing_lines.parquet").count()
    assert found == {"appended": [["id", "v"], 2], "widened": [["v", "extra"], 2], "replaced": [["id"], 5], "sap_billing_monthly": [columns, landed]}
    assert "ZZPROMO_CODE" in columns
    assert spark.table(store.name("bronze", "widened")).columns == ["v", "extra"]


def test_a_month_that_is_loaded_again_replaces_its_rows(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    first = {tuple(r) for r in landings.bronze_billing_append(spark, data_dir("odd"), store=store).collect()}
    assert {tuple(r) for r in landings.bronze_billing_append(spark, data_dir("odd"), batch_id="again", store=store).collect()} == first
    batches = {r[0][:5] for r in store.read("bronze", "sap_billing_monthly").select("_batch_id").distinct().collect()}
    assert batches == {"again"}


def test_log_compaction_ends_alike_whatever_lands_between(spark, scratch_dir):
    landed = spark.read.parquet(f"{data_dir('odd')}/billing_lines.parquet")
    dates = sorted(r.ingest_date for r in landed.select("ingest_date").distinct().collect())
    folder, store = os.path.join(scratch_dir, "landing"), _store(spark, scratch_dir)
    for part in (landed.where(F.col("ingest_date") <= dates[len(dates) // 2]), landed.where(F.col("ingest_date") > dates[len(dates) // 2])):
        part.write.mode("append").parquet(os.path.join(folder, "billing_lines.parquet"))
        got = billing.billing_log_compaction(spark, folder, store=store)
    want = billing.billing_log_compaction(spark, data_dir("odd"), store=store)
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()
