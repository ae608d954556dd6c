"""Incremental and streaming maintenance of the silver invoice lines and daily totals.

All jobs merge cleaned billing lines of *any* type into a version log of their own. So a late, older version never
resurrects a line, and a line whose latest version is a test line or of another type drops out. After every batch the
log holds one version per line, and the job's result table is written from it with a filter alone. A run without new
files reads nothing but that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.jobs.context import Run
from brewline.plans import bronze
from brewline.plans.silver import BILLING_KEY, billing_facts, clean_billing
from brewline.sources.landed import read_landed
from brewline.storage import LayerStore
from brewline.streaming.keyed import VersionLog, feed_id
from brewline.streaming.sources import drain, stream_landed


def billing_log(store: LayerStore, job: str, landing_dir: str) -> VersionLog:
    """Latest version per (billing_doc, line_item): latest changed_date, NULL last, then all columns."""
    return VersionLog(store, job, landing_dir, BILLING_KEY, lambda: [F.col("changed_date").desc_nulls_last()],
                      cluster_by=("billing_date",))


def invoices_of(log: VersionLog) -> DataFrame:
    """The kept invoice lines of a log."""
    empty = clean_billing(read_landed(log.store.spark, log.landing_dir, "billing_lines"))
    return billing_facts(log.rows(empty), vocab.INVOICE_TYPE)


def new_landing_dates(raw: DataFrame, t: LayerStore, ledger: str, landing: str) -> list:
    """Landing dates of the feed that the ledger lacks, in order: one small row per day of data."""
    days = raw.select("ingest_date").distinct()
    if t.exists("silver", ledger):
        days = days.join(t.read("silver", ledger).where(F.col("landing") == landing), "ingest_date", "left_anti")
    return sorted(r.ingest_date for r in days.collect())


def note_landing_dates(t: LayerStore, ledger: str, landing: str, dates: list) -> None:
    t.append(t.spark.createDataFrame([(d, landing) for d in dates], "ingest_date date, landing string"), "silver", ledger)


def billing_incremental_merge(spark: SparkSession, landing_dir: str, store: LayerStore | None = None,
                              dates_per_step: int = 366) -> DataFrame:
    """Merges landed billing lines into the silver invoice table in ascending landing-date order.

    Dates already merged (``silver.merged_landing_dates``, per landing folder) are skipped, so a restart resumes
    where the last run stopped. Each step merges up to ``dates_per_step`` dates, after which the table is right for all
    dates so far; a step that is repeated, or cut differently, changes nothing.
    """
    run = Run(spark, landing_dir, store=store)
    t = run.tables()
    log = billing_log(t, "incremental", landing_dir)
    raw = run.raw("billing_lines")
    ledger, mine = "merged_landing_dates", feed_id(landing_dir)
    dates = new_landing_dates(raw, t, ledger, mine)
    for i in range(0, max(len(dates), 1), dates_per_step):
        step = dates[i:i + dates_per_step]
        if step:
            log.merge(clean_billing(raw.filter(F.col("ingest_date").between(step[0], step[-1]))))
        out = t.overwrite(invoices_of(log), "silver", "fact_billing")
        if step:
            note_landing_dates(t, ledger, mine, step)
    return out


def billing_log_compaction(spark: SparkSession, landing_dir: str, store: LayerStore | None = None,
                           dates_per_step: int = 92) -> DataFrame:
    """Appends new landing dates to the stored log of billing versions, then shrinks it to one version per line.

    Lines of every type and test lines stay, so that an older version that lands later cannot win. A date that a stopped
    run appended twice changes nothing, as does compacting again.
    """
    run = Run(spark, landing_dir, store=store)
    t = run.tables()
    log = billing_log(t, "history", landing_dir)
    raw = run.raw("billing_lines")
    ledger, mine = "logged_landing_dates", feed_id(landing_dir)
    dates = new_landing_dates(raw, t, ledger, mine)
    for i in range(0, len(dates), dates_per_step):
        step = dates[i:i + dates_per_step]
        log.append(clean_billing(raw.filter(F.col("ingest_date").between(step[0], step[-1]))))
    if dates:
        log.compact()
        note_landing_dates(t, ledger, mine, dates)
    return log.rows(clean_billing(raw))


def invoice_stream_upsert(spark: SparkSession, landing_dir: str, store: LayerStore | None = None,
                          batch_id: str | None = None, at: datetime | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams landed billing files into bronze ``sap_billing_stream`` and merges them into silver ``fact_billing``.

    Each micro-batch is appended raw to bronze under its number, so that a repeated batch is there once, and then
    merged. Both tables are right after every batch. A restart continues from the checkpoint.
    """
    run = Run(spark, landing_dir, batch_id or "", at, store)
    t, mine = run.tables(), feed_id(landing_dir)
    log = billing_log(t, "invoice_stream", landing_dir)

    def publish() -> DataFrame:
        return t.overwrite(invoices_of(log), "silver", "fact_billing")

    def consume(rows: DataFrame, number: int, stream: str) -> None:
        t.append_batch(bronze.bronze_billing(rows, run.batch_id, run.at), "bronze", "sap_billing_stream", f"{mine}-{stream}", number)
        log.merge(clean_billing(rows))
        publish()

    stream = drain(stream_landed(spark, landing_dir, "billing_lines", max_files_per_trigger), consume, t.checkpoint_location(f"invoice_lines_{mine}"))
    t.show_feed("bronze", "sap_billing_stream", f"{mine}-{stream}", bronze.bronze_billing(run.raw("billing_lines"), run.batch_id, run.at).schema)
    return publish()


def daily_totals(invoices: DataFrame) -> DataFrame:
    """Lines, documents, units and value per billing date."""
    return invoices.groupBy("billing_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("billing_doc").cast("bigint").alias("documents"),
        F.sum("quantity").alias("total_units"),
        F.sum("net_value").alias("total_net_value"))


def stream_daily_sales_totals(spark: SparkSession, landing_dir: str, store: LayerStore | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintains invoiced totals per billing date while billing files stream in.

    Each batch is merged into the job's version log and the totals are taken from it anew, so a line whose later version
    moved to another day counts on that day alone, whatever was interrupted or repeated before.
    """
    t = store or LayerStore(spark)
    log = billing_log(t, "daily_totals", landing_dir)

    def publish() -> DataFrame:
        return t.overwrite(daily_totals(invoices_of(log)), "gold", "daily_sales_totals")

    def consume(rows: DataFrame, number: int, stream: str) -> None:
        log.merge(clean_billing(rows))
        publish()

    drain(stream_landed(spark, landing_dir, "billing_lines", max_files_per_trigger), consume,
          t.checkpoint_location(f"totals_{feed_id(landing_dir)}"))
    return publish()
