"""Jobs that settle billing lines send them on before sorting them, so a task's memory doesn't grow with its input files."""

from __future__ import annotations

import os
import uuid

import pytest

from brewline.jobs import extras, layers, outlets, products, reports
from brewline.storage import LayerStore, TableFolder
from brewline.streaming import billing
from tests.conftest import data_dir

JOBS = (
    reports.check_net_value_preserved,
    layers.gold_fact_sales_daily_reporting,
    extras.invoice_currency_unit_mix,
    billing.invoice_stream_upsert,
    reports.lines_per_document_histogram,
    products.material_demand_forecast,
    reports.material_key_coverage,
    reports.material_sales_status,
    reports.unsold_materials,
    reports.outlet_join_fanout,
    reports.product_sales_rollup,
    products.promotion_uplift,
    layers.quarantine_unresolved_customers,
    outlets.sales_by_region_at_sale,
)


def _plan_lines(df) -> list[tuple[int, str]]:
    """Depth and text of every node of the plan, parents first."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in text.splitlines() if line.strip()]


def _before_first_shuffle(nodes: list[tuple[int, str]], leaf: int) -> list[str]:
    """The nodes between a scan and the first exchange above it, or all above it if there is none."""
    depth, found = nodes[leaf][0], []
    for d, text in reversed(nodes[:leaf]):
        if d < depth:
            if "Exchange" in text.split("(")[0]:
                break
            found.append(text)
            depth = d
    return found


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_billing_lines_are_not_sorted_before_they_are_shuffled(spark, scratch_dir, monkeypatch, job):
    frames = []
    replace, stage = TableFolder.replace, LayerStore.stage
    monkeypatch.setattr(TableFolder, "replace", lambda self, df: frames.append(_plan_lines(df)) or replace(self, df))
    monkeypatch.setattr(LayerStore, "stage", lambda self, df, *a, **k: frames.append(_plan_lines(df)) or stage(self, df, *a, **k))
    tag = uuid.uuid4().hex[:8]
    store = LayerStore(spark, os.path.join(scratch_dir, "tables"), {layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold")})
    stores = {"store": store} if "store" in job.__code__.co_varnames[:job.__code__.co_argcount] else {}
    frames.append(_plan_lines(job(spark, data_dir("sf0.001"), **stores)))
    scans = [(nodes, i) for nodes in frames for i, (_, text) in enumerate(nodes) if "Scan" in text and "VBELN#" in text]
    assert scans
    for nodes, i in scans:
        assert not [text for text in _before_first_shuffle(nodes, i) if text.startswith(("Sort", "WindowGroupLimit"))]
