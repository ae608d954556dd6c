"""Jobs that build and store the layer tables from a landing folder.

Each job takes ``(spark, landing_dir)`` plus optional run settings, writes
its table(s) through :class:`~brewline.storage.LayerStore`, and returns the
stored table. Returning the stored table rather than the plan that built it
cuts the lineage: downstream steps read written Parquet and never recompute
the upstream shuffles. Loads and cleaning jobs attach ``observe`` metrics
(rows landed, lines dropped at each cleaning step) that Spark gathers during
the write, and log them to the ``brewline`` logger.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.jobs.context import Run
from brewline.operators.checks import check_join_coverage, check_row_count, check_totals_preserved, enforce
from brewline.operators.dedup import drop_exact_duplicates, spread_by_key
from brewline.operators.integrity import combine_metrics
from brewline.operators.shape import is_test_record
from brewline.plans import bronze, gold
from brewline.plans.silver import BILLING_KEY, billing_facts, clean_orders, settle_billing_versions
from brewline.storage import LayerStore


log = logging.getLogger("brewline")


def _run(spark, landing_dir, batch_id=None, at=None, store=None) -> Run:
    return Run(spark, landing_dir, batch_id or "", at, store)


def _observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, tuple[str, Observation]]:
    """Attaches named counts that Spark gathers while the frame is written (no extra pass)."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), (name, obs)


def _report(named: tuple[str, Observation]) -> dict:
    """Logs the counts an observed write gathered, and returns them."""
    name, obs = named
    values = obs.get
    log.info("%s: %s", name, values)
    return values


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0))


# bronze -------------------------------------------------------------------------------------------

def bronze_billing_load(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                        at: datetime | None = None, store: LayerStore | None = None,
                        expected_rows: int | None = None) -> DataFrame:
    """Lands billing lines as text with lineage, replacing bronze ``sap_billing``.

    With ``expected_rows`` the load stops (raises) when the stored count differs.
    """
    run = _run(spark, landing_dir, batch_id, at, store)
    rows, audit = _observed(bronze.bronze_billing(run.raw("billing_lines"), run.batch_id, run.at), "bronze billing load",
                            total_rows=F.count(F.lit(1)), first_landing=F.min("ingest_date"),
                            last_landing=F.max("ingest_date"), landing_dates=F.size(F.collect_set("ingest_date")),
                            batches=F.size(F.collect_set("_batch_id")),
                            loyalty_rows=_count_if(F.col("ZZLOYALTY_ID").isNotNull()),
                            promo_rows=_count_if(F.col("ZZPROMO_CODE").isNotNull()),
                            rescued_rows=_count_if(F.col("_rescued_data").isNotNull()))
    out = run.tables().overwrite(rows, "bronze", "sap_billing")
    _report(audit)
    if expected_rows is not None:
        enforce(check_row_count(out, expected_rows), "bronze billing row count")
    return out


def bronze_customer_load(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                         at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Appends the customer extract to bronze ``kna1_customer``; returns the rows this load adds."""
    run = _run(spark, landing_dir, batch_id, at, store)
    flag = F.trim(F.col("LOEVM"))
    rows, audit = _observed(bronze.bronze_customers(run.raw("customer_master"), run.batch_id, run.at),
                            "bronze customer load", total_rows=F.count(F.lit(1)),
                            deleted_rows=_count_if(flag == "X"),
                            active_rows=_count_if(F.coalesce(flag, F.lit("")) == ""))
    out = run.tables().append(rows, "bronze", "kna1_customer")
    _report(audit)
    log.info("bronze customer load: repeated keys %s", run.raw("customer_master").groupBy("KUNNR").count().where("count > 1").count())
    return out


def bronze_material_load(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                         at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Appends the material extract to bronze ``mara_material``; returns the rows this load adds."""
    run = _run(spark, landing_dir, batch_id, at, store)
    rows = bronze.bronze_materials(run.raw("material_master"), run.batch_id, run.at)
    return run.tables().append(rows, "bronze", "mara_material")


def bronze_distributor_load(spark: SparkSession, landing_dir: str, at: datetime | None = None,
                            store: LayerStore | None = None) -> DataFrame:
    """Lands workbook grid rows, replacing bronze ``distributor_master_raw``."""
    run = _run(spark, landing_dir, None, at, store)
    rows = bronze.bronze_distributors(run.raw("distributor_sheets"), run.at)
    return run.tables().overwrite(rows, "bronze", "distributor_master_raw")


def bronze_weather_load(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                        at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Appends weather documents to bronze ``weather_raw``, widening it for new columns."""
    run = _run(spark, landing_dir, batch_id, at, store)
    rows = bronze.bronze_weather(run.raw("weather_docs"), run.batch_id, run.at)
    return run.tables().append_evolving(rows, "bronze", "weather_raw")


def bronze_calendar_load(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                         at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Appends the holiday calendar to bronze ``holiday_calendar``, widening it for new columns."""
    run = _run(spark, landing_dir, batch_id, at, store)
    rows = bronze.bronze_calendar(run.raw("holiday_calendar"), run.batch_id, run.at)
    return run.tables().append_evolving(rows, "bronze", "holiday_calendar")


# silver -------------------------------------------------------------------------------------------

def silver_billing_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every raw billing line typed into the 25 clean columns (a projection; nothing stored)."""
    return _run(spark, landing_dir).clean_billing()


def silver_invoice_facts(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Latest version of each invoice line, stored as silver ``fact_billing``.

    Exact copies are dropped in a step of their own here, though settling
    versions would drop them too, so that the rows left after every step are
    counted while the table is written.
    """
    run = _run(spark, landing_dir, store=store)
    kept = ~is_test_record(F.col("customer_id"), F.col("quantity"))
    t, inv, memo = F.col("billing_type"), vocab.INVOICE_TYPE, vocab.CREDIT_MEMO_TYPE
    landed, raw = _observed(run.clean_billing(), "invoice lines landed", raw=F.count(F.lit(1)))
    unique, dedup = _observed(drop_exact_duplicates(spread_by_key(landed, BILLING_KEY)), "invoice lines without exact copies",
                              exact_dedup=F.count(F.lit(1)))
    settled, funnel = _observed(settle_billing_versions(unique), "invoice cleaning steps",
                                latest_versions=F.count(F.lit(1)), after_test_exclusion=_count_if(kept),
                                invoices=_count_if(kept & (t == inv)), credit_memos=_count_if(kept & (t == memo)),
                                other_types_dropped=_count_if(kept & ~F.coalesce(t.isin(inv, memo), F.lit(False))))
    out = run.tables().overwrite(billing_facts(settled, inv), "silver", "fact_billing", cluster_by=("billing_date",))
    for counts in (raw, dedup, funnel):
        _report(counts)
    return out


def silver_credit_memo_facts(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Latest version of each credit memo line, stored as silver ``fact_credit_memo``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.credit_memos(), "silver", "fact_credit_memo")


def silver_customers(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Typed customer rows with an active flag, stored as silver ``kna1_customer``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.customers(), "silver", "kna1_customer")


def silver_materials(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Typed material rows, stored as silver ``mara_material``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.materials(), "silver", "mara_material")


def silver_dim_product(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Product dimension from raw materials, stored as silver ``dim_product``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.dim_product(), "silver", "dim_product")


def silver_dim_distributor(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Distributor dimension from workbook grids, stored as silver ``dim_distributor``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.dim_distributor(), "silver", "dim_distributor")


def silver_orders_clean(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Latest non-pending sync per field order, stored as silver ``sfa_orders_clean``."""
    run = _run(spark, landing_dir, store=store)
    syncs, counts = _observed(run.order_rows(), "order cleaning steps", landed=F.count(F.lit(1)),
                              pending_or_missing_dropped=_count_if(
                                  ~F.coalesce(F.col("syncStatus") != "PENDING", F.lit(False))))
    out = run.tables().overwrite(clean_orders(syncs), "silver", "sfa_orders_clean")
    values = _report(counts)
    log.info("order cleaning steps: older syncs dropped %s",
             values.get("landed", 0) - values.get("pending_or_missing_dropped", 0) - out.count())
    return out


# gold ---------------------------------------------------------------------------------------------

def gold_dim_date(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Date dimension from the holiday calendar, stored as gold ``dim_date``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.dim_date(), "gold", "dim_date")


def gold_dim_outlet(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Conformed outlet dimension with the unknown member, stored as gold ``dim_outlet``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.dim_outlet(gold.CONFORMED), "gold", "dim_outlet")


def gold_dim_outlet_reporting(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Reporting layout of the outlet dimension, stored as gold ``dim_outlet``."""
    run = _run(spark, landing_dir, store=store)
    return run.tables().overwrite(run.dim_outlet(gold.REPORTING), "gold", "dim_outlet")


def gold_dim_product(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                     at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Product dimension promoted to gold ``dim_product`` with fresh stamps."""
    run = _run(spark, landing_dir, batch_id, at, store)
    return run.tables().overwrite(gold.promote_dimension(run.dim_product(), run.batch_id, run.at),
                                  "gold", "dim_product")


def gold_dim_distributor(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                         at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Distributor dimension promoted to gold ``dim_distributor`` with fresh stamps."""
    run = _run(spark, landing_dir, batch_id, at, store)
    return run.tables().overwrite(gold.promote_dimension(run.dim_distributor(), run.batch_id, run.at),
                                  "gold", "dim_distributor")


def repair_customers(run: Run, facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The customer repair, in its fixed order.

    1. store the outlet dimension with its unknown member, stage the
       unrepaired invoice lines (unless ``facts`` gives them from a stored
       table, clustered by billing date) and find their customers that are no
       outlet, so that only customer keys meet all the outlets;
    2. quarantine unresolved lines from the *unrepaired* lines, so a rerun
       keeps the original keys;
    3. prove, in one pass, that the repair keeps every row and the net value
       (difference below 0.01) and leaves no line without an outlet, and stop
       the run otherwise;
    4. replace silver ``fact_billing`` with the repaired lines. They are read
       from the staged copy, so the table is never read while it is replaced,
       and keep its order, so no task holds the files that it reads.
    """
    t = run.tables()
    dim = t.overwrite(run.dim_outlet(gold.CONFORMED), "gold", "dim_outlet")
    unrepaired = facts if facts is not None else t.stage(run.invoices(), "silver", "fact_billing_unrepaired", ("billing_date",))
    without_outlet = t.stage(gold.customers_without_outlet(unrepaired, dim), "silver", "customers_without_outlet")
    flagged = gold.flag_outlets(unrepaired, without_outlet)
    quarantine = t.overwrite(gold.quarantine_flagged(flagged, run.at), "silver", "quarantine_unresolved_customer")
    repaired = gold.repair_flagged(flagged)
    enforce(repair_evidence(unrepaired, repaired, dim), "customer repair")
    fact = t.overwrite(repaired, "silver", "fact_billing")
    return {"fact_billing": fact, "dim_outlet": dim, "quarantine": quarantine}


def repair_evidence(before: DataFrame, after: DataFrame, dim: DataFrame) -> DataFrame:
    """One row: value conservation, unchanged row count and outlet coverage of a repair, and whether all hold."""
    value = check_totals_preserved(before, after, "net_value").withColumnRenamed("passed", "value_preserved")
    coverage = check_join_coverage(after, dim, "customer_id", "outlet_id").withColumnRenamed("passed", "fully_covered")
    both = combine_metrics(value, coverage)
    return both.withColumn("passed", F.col("value_preserved") & F.col("fully_covered")
                           & (F.col("row_difference") == 0))


def billing_customer_repair(spark: SparkSession, landing_dir: str, at: datetime | None = None,
                            store: LayerStore | None = None) -> DataFrame:
    """Invoice lines with unresolved customers pointed at the unknown outlet, checked and stored."""
    return repair_customers(_run(spark, landing_dir, None, at, store))["fact_billing"]


def quarantine_unresolved_customers(spark: SparkSession, landing_dir: str, at: datetime | None = None,
                                    store: LayerStore | None = None) -> DataFrame:
    """Unresolved invoice lines with a reason, stored as silver ``quarantine_unresolved_customer``."""
    run = _run(spark, landing_dir, None, at, store)
    t = run.tables()
    dim = t.overwrite(run.dim_outlet(gold.CONFORMED), "gold", "dim_outlet")
    return t.overwrite(gold.quarantine_unresolved(run.invoices(), dim, run.at), "silver",
                       "quarantine_unresolved_customer")


def _fact_sales_daily(spark, landing_dir, layout, expected_rows, store) -> DataFrame:
    run = _run(spark, landing_dir, store=store)
    repaired = repair_customers(run)["fact_billing"]
    out = run.tables().overwrite(gold.build_fact_sales_daily(repaired, layout), "gold", "fact_sales_daily",
                                 cluster_by=("billing_date",))
    if expected_rows is not None:
        enforce(check_row_count(out, expected_rows), "daily fact row count")
    return out


def gold_fact_sales_daily(spark: SparkSession, landing_dir: str, expected_rows: int | None = None,
                          store: LayerStore | None = None) -> DataFrame:
    """Daily sales at date, outlet and material grain, stored as gold ``fact_sales_daily``."""
    return _fact_sales_daily(spark, landing_dir, gold.CONFORMED, expected_rows, store)


def gold_fact_sales_daily_reporting(spark: SparkSession, landing_dir: str, expected_rows: int | None = None,
                                    store: LayerStore | None = None) -> DataFrame:
    """Reporting layout of the daily sales fact, stored as gold ``fact_sales_daily``."""
    return _fact_sales_daily(spark, landing_dir, gold.REPORTING, expected_rows, store)
