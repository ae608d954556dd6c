"""Forecasts and suggestions beat simple guesses on the months that they have not seen, and month-end states equal separate builds."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brewline.jobs import landings, outlets, products
from brewline.jobs.context import Run
from brewline.plans.silver import clean_billing, invoice_facts
from tests.compare import normalise
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_of_the_last_known_month(spark, folder):
    landing = data_dir(folder)
    rows = products.material_demand_forecast(spark, landing).collect()
    units = defaultdict(dict)
    lines = Run(spark, landing).invoices().where("billing_date is not null and material_id is not null")
    for r in lines.groupBy("material_id", F.date_format("billing_date", "yyyy-MM").alias("month")).agg(F.sum("quantity").alias("units")).collect():
        units[r.month][r.material_id] = float(r.units or 0)
    *earlier, last = sorted(units)
    proof = {r.material_id: r for r in rows if r.month == last}
    assert set(proof) == {m for month in earlier for m in units[month]}
    assert {r.material_id for r in rows if r.month != last} == {m for month in units.values() for m in month}
    assert all(r.forecast_units >= 0 for r in rows) and all((r.actual_units is None) == (r.month != last) for r in rows)
    error = sum(abs(r.forecast_units - float(r.actual_units)) for r in proof.values())
    assert error < sum(abs(units[earlier[-1]].get(m, 0) - float(r.actual_units)) for m, r in proof.items())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_suggestions_are_new_and_twice_as_good_as_chance(spark, folder):
    landing = data_dir(folder)
    rows = outlets.outlet_product_suggestions(spark, landing).collect()
    sold = Run(spark, landing).repaired().where("customer_id <> 'UNKNOWN' and billing_date is not null and material_id is not null").select(
        "customer_id", "material_id", F.date_format("billing_date", "yyyy-MM").alias("month")).distinct().collect()
    held_back = sorted({r.month for r in sold})[-6:]
    for basis, seen in (("current", sold), ("test", [r for r in sold if r.month not in held_back])):
        owned, made = defaultdict(set), defaultdict(dict)
        for r in seen:
            owned[r.customer_id].add(r.material_id)
        catalog = set().union(*owned.values())
        for r in rows:
            if r.basis == basis:
                made[r.outlet_id][r.rank] = r.material_id
        for outlet, mine in owned.items():
            n = min(10, len(catalog) - len(mine))
            assert set(made[outlet]) == set(range(1, n + 1)) or not n
            assert len(set(made[outlet].values()) & (catalog - mine)) == n
    later = defaultdict(set)
    for r in sold:
        if r.month in held_back:
            later[r.customer_id].add(r.material_id)
    hits = sum(m in later[o] for o, ranks in made.items() for m in ranks.values())
    chance = sum(len(made[o]) * len(later[o] & (catalog - owned[o])) / max(1, len(catalog - owned[o])) for o in list(owned))
    assert hits >= 2 * chance


def test_month_end_states_equal_separate_builds(spark):
    landing = data_dir("odd")
    raw = spark.read.parquet(f"{landing}/billing_lines.parquet").withColumn("landed", F.date_format("ingest_date", "yyyy-MM"))
    rows = landings.month_end_restatement(spark, landing).collect()
    months = sorted(r.landed for r in raw.select("landed").distinct().collect())
    assert {r.landing_month for r in rows} <= set(months)
    for month in random.Random(2).sample(months[:-1], 3) + months[-1:]:
        state = invoice_facts(clean_billing(raw.where(F.col("landed") <= month)))
        want = state.groupBy(F.date_format("billing_date", "yyyy-MM").alias("m")).agg(F.count(F.lit(1)), F.coalesce(F.sum("net_value"), F.lit(0)).cast("decimal(25,2)"))
        got = [(r.billing_month, r.lines, r.net_value) for r in rows if r.landing_month == month and r.lines]
        assert normalise(got) == normalise(tuple(r) for r in want.collect())
    moves = defaultdict(int)
    for r in sorted(rows, key=lambda r: r.landing_month):
        moves[r.billing_month] += r.net_value_change
        assert moves[r.billing_month] == r.net_value
