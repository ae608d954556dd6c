"""The whole load, from landed feeds to the gold star schema, in its fixed order.

Each layer reads the *stored* tables of the layer below, so every step
starts from written Parquet (lineage is cut at each layer) and a failure
leaves the earlier layers intact. The order is part of the semantics:

1. bronze loads of all seven feeds (append tables are reloaded in full, so a
   rerun never doubles them; the order stream adds only unseen lines);
2. the bronze billing row-count check, which stops the run on a mismatch;
3. silver cleaning of billing (credit memos stored; invoices staged for the
   repair), customers, materials, products, orders and distributors;
4. the outlet dimension with its unknown member;
5. the quarantine, from the unrepaired invoices;
6. the customer repair, with value-conservation, coverage and row-count
   checks, which stores the repaired invoices as silver ``fact_billing``;
7. the daily fact, product, distributor and date dimensions;
8. the gold reconciliation check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.jobs.context import Run
from brewline.jobs.layers import repair_customers
from brewline.operators.checks import check_row_count, enforce
from brewline.operators.integrity import combine_metrics
from brewline.plans import bronze, gold, silver
from brewline.storage import LayerStore
from brewline.streaming.orders import bronze_order_stream


def ingest_bronze(run: Run, expected_billing_rows: int | None = None) -> dict[str, DataFrame]:
    """Loads all seven feeds into bronze and returns the stored tables by name.

    Append tables are reloaded in full here, so a rerun never doubles them;
    the order stream adds only lines it has not seen. The billing row count
    is checked against the landed feed (or ``expected_billing_rows``) and a
    mismatch stops the load.
    """
    t, b, at = run.tables(), run.batch_id, run.at
    out = {"sap_billing": t.overwrite(bronze.bronze_billing(run.raw("billing_lines"), b, at), "bronze", "sap_billing")}
    expected = expected_billing_rows if expected_billing_rows is not None else run.raw("billing_lines").count()
    enforce(check_row_count(out["sap_billing"], expected), "bronze billing row count")
    out["kna1_customer"] = t.overwrite(bronze.bronze_customers(run.raw("customer_master"), b, at),
                                       "bronze", "kna1_customer")
    out["mara_material"] = t.overwrite(bronze.bronze_materials(run.raw("material_master"), b, at),
                                       "bronze", "mara_material")
    out["sfa_orders"] = bronze_order_stream(run.spark, run.landing_dir, b, at, t)
    out["distributor_master_raw"] = t.overwrite(bronze.bronze_distributors(run.raw("distributor_sheets"), at),
                                                "bronze", "distributor_master_raw")
    out["weather_raw"] = t.overwrite(bronze.bronze_weather(run.raw("weather_docs"), b, at), "bronze", "weather_raw")
    out["holiday_calendar"] = t.overwrite(bronze.bronze_calendar(run.raw("holiday_calendar"), b, at),
                                          "bronze", "holiday_calendar")
    return out


def refresh_star_schema(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                        at: datetime | None = None, store: LayerStore | None = None) -> list[str]:
    """Runs the load; returns the written tables as ``layer.table`` in write order."""
    run = Run(spark, landing_dir, batch_id or "", at, store)
    t = run.tables()
    b, at = run.batch_id, run.at
    written: list[tuple[str, str]] = []

    def put(df: DataFrame, layer: str, table: str) -> DataFrame:
        out = t.overwrite(df, layer, table)
        written.append((layer, table))
        return out

    # 1-2. bronze
    raw = ingest_bronze(run)
    written += [("bronze", name) for name in raw]
    sap, kna1, mara, sfa = raw["sap_billing"], raw["kna1_customer"], raw["mara_material"], raw["sfa_orders"]
    grid, cal = raw["distributor_master_raw"], raw["holiday_calendar"]

    # 3. silver
    settled = t.stage(silver.settle_billing_versions(silver.clean_billing(sap)), "silver", "settled_billing", ("billing_date",))
    invoices = silver.billing_facts(settled, vocab.INVOICE_TYPE)
    put(silver.billing_facts(settled, vocab.CREDIT_MEMO_TYPE), "silver", "fact_credit_memo")
    customers = put(silver.clean_customers(kna1), "silver", "kna1_customer")
    put(silver.clean_materials(mara), "silver", "mara_material")
    product = put(silver.build_dim_product(mara), "silver", "dim_product")
    put(silver.clean_orders(sfa), "silver", "sfa_orders_clean")
    distributor = put(silver.build_dim_distributor(grid), "silver", "dim_distributor")

    # 4-6. outlets, quarantine and repair (the repair job stores and checks its own tables)
    stored = Run(spark, landing_dir, b, at, t).use("customers", customers)
    repaired = repair_customers(stored, facts=invoices)["fact_billing"]
    written += [("gold", "dim_outlet"), ("silver", "quarantine_unresolved_customer"), ("silver", "fact_billing")]

    # 7. gold facts and dimensions
    fact = t.overwrite(gold.build_fact_sales_daily(repaired), "gold", "fact_sales_daily", cluster_by=("billing_date",))
    written.append(("gold", "fact_sales_daily"))
    put(gold.promote_dimension(product, b, at), "gold", "dim_product")
    put(gold.promote_dimension(distributor, b, at), "gold", "dim_distributor")
    put(gold.build_dim_date(cal), "gold", "dim_date")

    # 8. reconciliation of gold against silver
    s = repaired.agg(F.sum("net_value").alias("v"), F.sum("quantity").alias("u"))
    g = fact.agg(F.sum("total_net_value").alias("gv"), F.sum("total_units").alias("gu"))
    enforce(combine_metrics(s, g).select(
        ((F.abs(F.coalesce(F.col("gv"), F.lit(0)) - F.coalesce(F.col("v"), F.lit(0))) < F.lit(0.01))
         & F.col("u").eqNullSafe(F.col("gu"))).alias("passed")), "gold reconciliation")
    return [f"{layer}.{table}" for layer, table in dict.fromkeys(written)]


def star_schema_refresh(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                        at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Runs the whole load and reports each written table's row count."""
    t = store or LayerStore(spark)
    names = refresh_star_schema(spark, landing_dir, batch_id, at, t)
    parts = []
    for full in names:
        layer, table = full.split(".")
        parts.append(t.read(layer, table).agg(F.lit(full).alias("table_name"),
                                              F.count(F.lit(1)).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
