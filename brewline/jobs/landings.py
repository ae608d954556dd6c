"""Billing files as they land month by month: a growing raw table, and how much months still move afterwards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import month_of
from brewline.jobs.context import Run
from brewline.operators.dedup import latest_order
from brewline.plans.bronze import bronze_billing
from brewline.plans.silver import BILLING_KEY, BILLING_OPTIONAL_FIELDS, billing_facts, clean_billing
from brewline.storage import LayerStore
from brewline.streaming.keyed import feed_id


def append_landing_month(run: Run, month: str, missing: list[str]) -> None:
    """Lands one month's billing files in bronze ``sap_billing_monthly``, in place of an earlier load of that month.

    ``missing`` are fields that none of the month's files brings; the table gets them with the first files that do.
    """
    first = F.to_date(F.lit(f"{month}-01"))
    landed = run.raw("billing_lines").where((F.col("ingest_date") >= first) & (F.col("ingest_date") < F.add_months(first, 1)))
    rows = bronze_billing(landed, f"{run.batch_id}_{month}", run.at).drop(*missing)
    keyed = rows.withColumn("landing", F.lit(f"feed-{feed_id(run.landing_dir)}")).withColumn("landing_month", F.lit(month))
    run.tables().append_parts(keyed, "bronze", "sap_billing_monthly", ["landing", "landing_month"])


def bronze_billing_append(spark: SparkSession, landing_dir: str, batch_id: str | None = None,
                          at: datetime | None = None, store: LayerStore | None = None) -> DataFrame:
    """Lands all billing files, a month at a time and each under a batch id of its own; reports what the table then holds."""
    run = Run(spark, landing_dir, batch_id or "", at, store)
    brought = run.raw("billing_lines").groupBy(month_of("ingest_date").alias("month")).agg(*[F.count(c).alias(c) for c in BILLING_OPTIONAL_FIELDS])
    for row in sorted(brought.collect()):  # a row per month
        append_landing_month(run, row.month, [c for c in BILLING_OPTIONAL_FIELDS if not row[c]])
    if not run.tables().exists("bronze", "sap_billing_monthly"):
        append_landing_month(run, "1970-01", [])
    stored = run.tables().read("bronze", "sap_billing_monthly").where(F.col("landing") == f"feed-{feed_id(landing_dir)}")
    present = lambda c: (F.count(c) if c in stored.columns else F.lit(0)).cast("bigint")
    return stored.groupBy("landing_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), F.count_distinct("_source_file").cast("bigint").alias("files"),
        F.count_distinct("_batch_id").cast("bigint").alias("batches"),
        present("ZZLOYALTY_ID").alias("loyalty_rows"), present("ZZPROMO_CODE").alias("promo_rows"))


def version_changes(clean: DataFrame) -> DataFrame:
    """When billing line versions start and stop to count: the version's columns, ``landing_month`` and ``sign`` (1 or -1).

    ``clean`` has a ``landing_month``. All versions of a line are ranked once. The best one landed so far counts, so a
    version starts to count in its month if it beats all of the months before, and stops when a better one lands.
    """
    columns = [c for c in clean.columns if c != "landing_month"]
    order = latest_order(clean.select(*columns), BILLING_KEY, [F.col("changed_date").desc_nulls_last()])
    ranked = clean.withColumn("place", F.row_number().over(Window.partitionBy(*BILLING_KEY).orderBy(*order)))
    # within a month only the best version is ever seen; the limit applies before the sort by month
    monthly = ranked.withColumn("best", F.min("place").over(Window.partitionBy(*BILLING_KEY, "landing_month"))).where("place = best").drop("best")
    months = Window.partitionBy(*BILLING_KEY).orderBy("landing_month")
    beaten = F.min("place").over(months.rowsBetween(Window.unboundedPreceding, -1))
    counting = monthly.withColumn("before", beaten).where("before is null or place < before").withColumn("until", F.lead("landing_month").over(months))
    changes = F.array(F.struct(F.col("landing_month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    return counting.select(*columns, F.explode(changes).alias("change")).where("change.at is not null").select(
        *columns, F.col("change.at").alias("landing_month"), "change.sign")


def month_end_restatement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each month's invoiced sales as they stood at the end of every landing month, and how much they had moved.

    One pass finds all changes; their running sums are the states, so no month is settled anew.
    """
    raw = Run(spark, landing_dir).raw("billing_lines").withColumn("landing_month", month_of("ingest_date"))
    changes = billing_facts(version_changes(clean_billing(raw, ["landing_month"])), vocab.INVOICE_TYPE)
    moved = changes.groupBy("landing_month", month_of("billing_date").alias("billing_month")).agg(
        F.sum("sign").alias("lines"), F.coalesce(F.sum(F.col("sign") * F.col("net_value")), F.lit(0)).cast("decimal(26,2)").alias("net_value_change"))
    months = sorted(r.landing_month for r in raw.select("landing_month").distinct().collect())
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m >= F.col("first"))
    still = moved.groupBy("billing_month").agg(F.min("landing_month").alias("first")).select(
        F.explode(later).alias("landing_month"), "billing_month", F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("decimal(26,2)").alias("net_value_change"))
    states = moved.unionByName(still).groupBy("landing_month", "billing_month").agg(F.sum("lines").alias("lines"), F.sum("net_value_change").alias("change"))
    so_far = Window.partitionBy("billing_month").orderBy("landing_month")
    return states.select("landing_month", "billing_month", F.sum("lines").over(so_far).cast("bigint").alias("lines"),
                         F.sum("change").over(so_far).cast("decimal(25,2)").alias("net_value"), F.col("change").cast("decimal(26,2)").alias("net_value_change"))
