"""Profiles, audits, reconciliations and business reports over the layers.

These jobs store nothing: each returns a lazily built ``DataFrame`` over the
landed feeds, so Spark plans the whole report, from Parquet scan to final
aggregate, as one query. Results are small (one row, or one row per group),
and none of them passes detail rows through the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import (
    array_length,
    days_in_month,
    month_of,
    offset_missing,
    parse_date,
    parse_eu_decimal,
)
from brewline.functions.text import is_standard_spelling, pad_key, standardize
from brewline.jobs.context import Run
from brewline.operators import integrity, profile
from brewline.operators.checks import check_join_coverage, check_row_count, check_totals_preserved, enforce
from brewline.operators.dedup import drop_exact_duplicates, spread_by_key
from brewline.operators.shape import is_test_record, numeric_text_order
from brewline.plans import bronze, gold
from brewline.plans.silver import BILLING_KEY, settle_billing_versions


def _run(spark: SparkSession, landing_dir: str, batch_id: str | None = None, at: datetime | None = None) -> Run:
    return Run(spark, landing_dir, batch_id or "", at)


def _bronze_billing(run: Run) -> DataFrame:
    return bronze.bronze_billing(run.raw("billing_lines"), run.batch_id, run.at)


def _bronze_orders(run: Run) -> DataFrame:
    syncs = run.raw("order_syncs")
    return bronze.bronze_orders(syncs, bronze.discover_fields(syncs), run.batch_id, run.at)


# bronze audits ------------------------------------------------------------------------------------

def bronze_load_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, batches, landing dates, optional-column and rescued-line counts of one billing load."""
    rows = _bronze_billing(_run(spark, landing_dir))
    return profile.load_audit(rows, "_batch_id", "ingest_date",
                              {"loyalty_rows": "ZZLOYALTY_ID", "promo_rows": "ZZPROMO_CODE"}, "_rescued_data")


def _table_counts(df: DataFrame, batch_col: str | None) -> DataFrame:
    batches = F.count_distinct(batch_col) if batch_col else F.lit(None)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), batches.cast("bigint").alias("batch_count"))


def bronze_layer_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per bronze table after one load of each feed: rows and load batches."""
    run = _run(spark, landing_dir)
    b, at = run.batch_id, run.at
    return profile.layer_summary({
        "sap_billing": _table_counts(_bronze_billing(run), "_batch_id"),
        "kna1_customer": _table_counts(bronze.bronze_customers(run.raw("customer_master"), b, at), "_batch_id"),
        "mara_material": _table_counts(bronze.bronze_materials(run.raw("material_master"), b, at), "_batch_id"),
        "sfa_orders": _table_counts(_bronze_orders(run), "_batch_id"),
        "distributor_master_raw": _table_counts(bronze.bronze_distributors(run.raw("distributor_sheets"), at), None),
        "weather_raw": _table_counts(bronze.bronze_weather(run.raw("weather_docs"), b, at), "_batch_id"),
        "holiday_calendar": _table_counts(bronze.bronze_calendar(run.raw("holiday_calendar"), b, at), "_batch_id"),
    })


def check_bronze_billing_count(spark: SparkSession, landing_dir: str, expected: int | None = None) -> DataFrame:
    """Bronze billing rows against an expected count; raises when they differ.

    Without ``expected``, the landed feed's own row count is expected, which
    proves that the load neither dropped nor duplicated a line.
    """
    run = _run(spark, landing_dir)
    if expected is None:
        expected = run.raw("billing_lines").count()
    check = check_row_count(_bronze_billing(run), expected)
    enforce(check, "bronze billing row count")
    return check


# silver checks and profiles ----------------------------------------------------------------------

def check_net_value_preserved(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows and net value of invoices before and after the customer repair; passes below 0.01 difference."""
    run = _run(spark, landing_dir)
    return check_totals_preserved(run.invoices(), run.repaired(), "net_value")


def check_outlet_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many repaired invoice lines join an outlet; passes at zero orphans."""
    run = _run(spark, landing_dir)
    return check_join_coverage(run.repaired(), run.dim_outlet(), "customer_id", "outlet_id")


def billing_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """NULL count and share of every clean billing column, in one pass."""
    return profile.null_profile(_run(spark, landing_dir).clean_billing())


def billing_duplicate_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact-row and line-key duplicates among clean billing lines, before any dedup."""
    return profile.duplicate_summary(_run(spark, landing_dir).clean_billing(), list(BILLING_KEY))


def billing_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Line keys with several versions left after exact dedup, most versions first."""
    deduped = _run(spark, landing_dir).clean_billing().distinct()
    keys = profile.duplicate_keys(deduped, list(BILLING_KEY))
    return keys.select(*BILLING_KEY, F.col("versions").cast("bigint")) \
        .orderBy(F.col("versions").desc(), *BILLING_KEY)


def customer_duplicate_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every version of every customer key on two or more rows, with its version count."""
    rows = profile.duplicate_rows(_run(spark, landing_dir).customers(), "customer_id")
    return rows.withColumn("version_count", F.col("version_count").cast("bigint")) \
        .orderBy("customer_id", F.col("created_date").asc_nulls_last())


def lines_per_document_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many invoice documents have one line, two lines, and so on."""
    h = profile.group_size_histogram(_run(spark, landing_dir).invoices(), "billing_doc",
                                     "lines_per_document", "documents")
    return h.select(F.col("lines_per_document").cast("bigint"), F.col("documents").cast("bigint")) \
        .orderBy("lines_per_document")


def billing_type_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows per billing type over all delivered lines, NULL included."""
    counts = profile.value_counts(_run(spark, landing_dir).clean_billing(), "billing_type")
    return counts.select("billing_type", F.col("row_count").cast("bigint"))


def distributor_value_counts(spark: SparkSession, landing_dir: str,
                             columns: tuple[str, ...] = ("region", "fleet_size")) -> DataFrame:
    """Value frequencies of several distributor columns in one result."""
    counts = profile.value_counts_many(_run(spark, landing_dir).dim_distributor(), columns)
    return counts.select("column_name", "value", F.col("row_count").cast("bigint"))


def customer_status_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deleted, active and otherwise-flagged rows of the cleaned customer master."""
    cust = _run(spark, landing_dir).customers()
    c = profile.count_where
    deleted = F.col("deletion_flag") == vocab.DELETED_MARKER
    return cust.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"),
        c(deleted).alias("deleted_rows"),
        c(F.col("is_active")).alias("active_rows"),
        c(~F.col("is_active") & ~F.coalesce(deleted, F.lit(False))).alias("inactive_other_rows"))


def calendar_flag_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Holidays, full-moon days, dry days, unreadable dates and flags in the date dimension."""
    d = _run(spark, landing_dir).dim_date()
    c = profile.count_where
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        c(F.col("calendar_date").isNull()).alias("null_dates"),
        c(F.col("is_public_holiday")).alias("public_holidays"),
        c(F.col("is_poya_day")).alias("poya_days"),
        c(F.col("is_dry_day")).alias("dry_days"),
        c(F.col("is_dry_day") & ~F.col("is_poya_day")).alias("dry_not_poya_days"),
        c(F.col("is_public_holiday").isNull() | F.col("is_poya_day").isNull() | F.col("is_dry_day").isNull())
        .alias("unreadable_flags"))


def order_sync_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed order syncs by status, malformed lines and capture times without an offset."""
    rows = _bronze_orders(_run(spark, landing_dir))
    s = F.col("syncStatus")
    c = profile.count_where
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("orderId").cast("bigint").alias("distinct_orders"),
        c(s == "SYNCED").alias("synced_rows"),
        c(s == vocab.PENDING_STATUS).alias("pending_rows"),
        c(s.isNotNull() & ~s.isin("SYNCED", vocab.PENDING_STATUS)).alias("other_status_rows"),
        c(s.isNull()).alias("missing_status_rows"),
        c(F.col("_rescued_data").isNotNull()).alias("malformed_rows"),
        c(F.col("capturedAt").isNotNull() & offset_missing("capturedAt")).alias("no_offset_rows"))


def distributor_summary_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One-row profile of the distributor dimension."""
    return profile.summary_stats(_run(spark, landing_dir).dim_distributor(), {
        "distributors": F.count(F.lit(1)).cast("bigint"),
        "distinct_codes": F.count_distinct("distributor_code").cast("bigint"),
        "regions": F.count_distinct("region").cast("bigint"),
        "total_fleet": F.sum("fleet_size").cast("bigint"),
        "avg_service_level": F.avg("service_level_pct").cast("decimal(9,8)"),
        "min_service_level": F.min("service_level_pct"),
        "max_service_level": F.max("service_level_pct"),
        "first_contract": F.min("contract_signed_date"),
        "last_contract": F.max("contract_signed_date"),
    })


def order_summary_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One-row profile of cleaned field orders."""
    return profile.summary_stats(_run(spark, landing_dir).orders(), {
        "orders": F.count(F.lit(1)).cast("bigint"),
        "reps": F.count_distinct("repId").cast("bigint"),
        "assumed_zone_orders": profile.count_where(F.col("_tz_was_assumed")),
        "first_captured": F.min("captured_timestamp"),
        "last_captured": F.max("captured_timestamp"),
        "first_synced": F.min("synced_timestamp"),
        "last_synced": F.max("synced_timestamp"),
    })


def weather_nested_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Documents, stations, station-months, array elements and batches of the weather load."""
    run = _run(spark, landing_dir)
    w = bronze.bronze_weather(run.raw("weather_docs"), run.batch_id, run.at)
    return profile.nested_summary(w, "stationId", "month", "observations", "_batch_id")


def weather_observations_per_document(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily observations per weather document against the days of its month."""
    w = _run(spark, landing_dir).raw("weather_docs")
    n = array_length("observations").cast("int")
    days = days_in_month("month").cast("int")
    return w.select("stationId", "month", "retrievedAt", "source_file", n.alias("observation_count"),
                    days.alias("days_in_month"), (n == days).alias("complete"))


def quarantine_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantined invoice lines per reason: lines, distinct customers and net value."""
    run = _run(spark, landing_dir)
    q = gold.quarantine_unresolved(run.invoices(), run.dim_outlet(), run.at)
    return profile.group_summary(q, "reason", "customer_id", "net_value")


# funnels ------------------------------------------------------------------------------------------

def billing_cleaning_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows left and removed after each billing cleaning step, and the type split.

    Two aggregations feed it: a distinct count of clean rows, and one pass
    over the settled versions that counts the test exclusion and the split.
    """
    run = _run(spark, landing_dir)
    clean = run.clean_billing()
    raw = clean.agg(F.count(F.lit(1)).alias("raw"))
    dedup = drop_exact_duplicates(spread_by_key(clean, BILLING_KEY)).agg(F.count(F.lit(1)).alias("exact_dedup"))
    settled = settle_billing_versions(clean)
    kept = ~is_test_record(F.col("customer_id"), F.col("quantity"))
    t = F.col("billing_type")
    c = profile.count_where
    later = settled.agg(
        F.count(F.lit(1)).alias("latest_version"), c(kept).alias("test_exclusion"),
        c(kept & (t == vocab.INVOICE_TYPE)).alias("invoices"),
        c(kept & (t == vocab.CREDIT_MEMO_TYPE)).alias("credit_memos"),
        c(kept & ~F.coalesce(t.isin(vocab.INVOICE_TYPE, vocab.CREDIT_MEMO_TYPE), F.lit(False)))
        .alias("other_types"))
    counts = integrity.combine_metrics(raw, dedup, later)
    return profile.funnel_report(counts, [
        (1, "raw", "raw", None),
        (2, "exact_dedup", "exact_dedup", "raw"),
        (3, "latest_version", "latest_version", "exact_dedup"),
        (4, "test_exclusion", "test_exclusion", "latest_version"),
        (5, "invoices", "invoices", "-"),
        (6, "credit_memos", "credit_memos", "-"),
        (7, "other_types", "other_types", "-"),
    ], "raw")


def order_cleaning_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows left and removed at each field-order cleaning step."""
    run = _run(spark, landing_dir)
    rows = run.order_rows()
    s = F.col("syncStatus")
    landed = rows.agg(F.count(F.lit(1)).alias("landed"),
                      profile.count_where(s != vocab.PENDING_STATUS).alias("not_pending"))
    latest = run.orders().agg(F.count(F.lit(1)).alias("latest_sync"))
    return profile.funnel_report(integrity.combine_metrics(landed, latest), [
        (1, "landed", "landed", None),
        (2, "not_pending", "not_pending", "landed"),
        (3, "latest_sync", "latest_sync", "not_pending"),
    ], "landed")


def outlet_cleaning_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows left and removed at each outlet dimension step."""
    run = _run(spark, landing_dir)
    cust = run.customers()
    first = cust.agg(F.count(F.lit(1)).alias("customer_rows"),
                     profile.count_where(~F.col("deletion_flag").eqNullSafe(vocab.DELETED_MARKER))
                     .alias("not_deleted"))
    latest = gold.live_customers(cust).agg(F.count(F.lit(1)).alias("latest_version"))
    final = run.dim_outlet().agg(F.count(F.lit(1)).alias("with_unknown_member"))
    return profile.funnel_report(integrity.combine_metrics(first, latest, final), [
        (1, "customer_rows", "customer_rows", None),
        (2, "not_deleted", "not_deleted", "customer_rows"),
        (3, "latest_version", "latest_version", "not_deleted"),
        (4, "with_unknown_member", "with_unknown_member", "latest_version"),
    ], "customer_rows")


# raw inspection -----------------------------------------------------------------------------------

def raw_format_samples(spark: SparkSession, landing_dir: str, n: int = 20,
                       columns: tuple[str, ...] = ("FKDAT", "FKIMG", "MWSBP", "WAERK", "VRKME")) -> DataFrame:
    """The n smallest distinct raw texts of chosen billing columns (a top-n report per column)."""
    return profile.distinct_values(_run(spark, landing_dir).raw("billing_lines"), columns, n)


def billing_rescued_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Billing lines the reader could not split, with raw text and landed file."""
    raw = _run(spark, landing_dir).raw("billing_lines")
    return raw.filter(F.col("_rescued_data").isNotNull()).select(
        "VBELN", "POSNR", "source_file", F.col("_rescued_data").alias("raw_line"))


# Landed feeds and the column that holds each row's file path.
_PATH_COLUMNS = {
    "billing_lines": "source_file", "customer_master": "source_file", "material_master": "source_file",
    "order_syncs": "file_name", "weather_docs": "source_file", "holiday_calendar": "source_file",
    "distributor_sheets": "file_name",
}


def landing_file_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files and rows per landing folder for every raw feed."""
    run = _run(spark, landing_dir)
    out = None
    for feed, col in _PATH_COLUMNS.items():
        p = F.col(col)
        folder = F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
        part = run.raw(feed).select(p.alias("path"), folder.alias("folder")).groupBy("folder").agg(
            F.count_distinct("path").cast("bigint").alias("files"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        part = part.select(F.lit(feed).alias("table_name"), "folder", "files", "rows")
        out = part if out is None else out.unionByName(part)
    return out


# products and sales -------------------------------------------------------------------------------

def product_sales_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each product with its invoice lines, quantity and net value; unsold products show zeros."""
    run = _run(spark, landing_dir)
    out = integrity.dimension_rollup(run.dim_product(), run.invoices(), "product_id", "material_id", {
        "line_count": F.count(F.lit(1)).cast("bigint"),
        "total_quantity": F.sum("quantity"),
        "total_net_value": F.sum("net_value"),
    })
    return out.orderBy(F.col("total_net_value").desc(), "product_id")


def sold_materials(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct products on at least one invoice line."""
    run = _run(spark, landing_dir)
    return integrity.used_members(run.dim_product(), run.invoices(), "product_id", "material_id")


def unsold_materials(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products with no invoice line, with their descriptive attributes."""
    run = _run(spark, landing_dir)
    attrs = run.dim_product().select("product_id", "product_description", "brand", "category")
    return integrity.unused_members(attrs, run.invoices(), "product_id", "material_id").distinct()


def material_sales_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every distinct product labelled HAS SALES or NO SALES, in numeric key order."""
    run = _run(spark, landing_dir)
    out = integrity.match_status(run.dim_product(), run.invoices(), "product_id", "material_id")
    return out.orderBy(numeric_text_order("product_id"), "product_id")


def material_key_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How product keys and invoice material keys cover each other."""
    run = _run(spark, landing_dir)
    return integrity.key_coverage(run.dim_product(), run.invoices(), "product_id", "material_id")


def net_sales_after_credits(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales per customer net of credit memos.

    Both facts are stacked and aggregated once by (month, customer), which is
    a full outer combination of the two sides without a join.
    """
    run = _run(spark, landing_dir)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(month_of("billing_date").alias("month"), "customer_id",
                         F.lit(name).alias("__side"), "net_value")

    both = side(run.invoices(), "I").unionByName(side(run.credit_memos(), "C"))
    zero = F.lit(0).cast("decimal(25,2)")
    agg = both.groupBy("month", "customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("__side") == "I", F.col("net_value"))), zero).alias("invoice_value"),
        F.coalesce(F.sum(F.when(F.col("__side") == "C", F.col("net_value"))), zero).alias("credit_value"))
    return agg.withColumn("net_sales", F.col("invoice_value") - F.col("credit_value"))


def dry_day_liquor_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoiced sales of alcoholic products on days when liquor sales are prohibited."""
    run = _run(spark, landing_dir)
    dry = run.dim_date().filter(F.col("is_dry_day")).select("calendar_date")
    alcoholic = run.materials().filter(F.col("abv_percentage") > 0).select(pad_key("material_id").alias("mat"))
    lines = integrity.matched_rows(run.invoices(), dry, "billing_date", "calendar_date")
    lines = integrity.matched_rows(lines, alcoholic, "material_id", "mat")
    return lines.groupBy("billing_date", "material_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("quantity").alias("total_units"),
        F.sum("net_value").alias("total_net_value"))


def monthly_sales_by_region_brand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly invoiced units and net value by outlet region and product brand, from the star schema.

    Both dimensions are first reduced to one row per key (region per outlet,
    smallest brand per product), so neither join can multiply fact rows.
    """
    run = _run(spark, landing_dir)
    fact = run.fact_sales_daily()
    regions = run.dim_outlet().groupBy("outlet_id").agg(F.min("region").alias("region"))
    brands = run.dim_product().groupBy("product_id").agg(F.min("brand").alias("brand"))
    j = fact.join(regions, "outlet_id", "left").join(brands, fact["material_id"] == brands["product_id"], "left")
    return j.groupBy(month_of("billing_date").alias("month"), "region", "brand").agg(
        F.sum("total_units").cast("decimal(38,3)").alias("total_units"),
        F.sum("total_net_value").cast("decimal(38,2)").alias("total_net_value"))


def approx_outlets_per_material(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct buying outlets per material and month, with line counts.

    The distinct count is computed in two aggregation steps: (month,
    material, outlet) triples are de-duplicated on the map side first, so
    only distinct triples are shuffled and no group is ever held whole. The
    count is exact, which also meets the bound an estimate must keep.
    """
    run = _run(spark, landing_dir)
    rows = run.repaired().select(month_of("billing_date").alias("month"), "material_id", "customer_id")
    per_outlet = rows.groupBy("month", "material_id", "customer_id").agg(F.count(F.lit(1)).alias("__n"))
    return per_outlet.groupBy("month", "material_id").agg(
        F.count("customer_id").cast("bigint").alias("approx_outlets"),
        F.sum("__n").cast("bigint").alias("lines"))


def approx_line_value_quantiles(spark: SparkSession, landing_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of invoice line net value per month.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1/accuracy of the group's rows) and merges partial summaries, so a
    month with a third of all lines still needs no single task to hold it.
    """
    inv = _run(spark, landing_dir).invoices().filter(F.col("net_value").isNotNull())
    q = F.percentile_approx("net_value", [0.5, 0.9], accuracy)
    agg = inv.groupBy(month_of("billing_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("__q"))
    return agg.select("month", "lines", F.col("__q")[0].cast("decimal(15,2)").alias("p50_net_value"),
                      F.col("__q")[1].cast("decimal(15,2)").alias("p90_net_value"))


# orders and customers -----------------------------------------------------------------------------

def order_invoice_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned orders with and without a billing reference, and references that match an invoice."""
    run = _run(spark, landing_dir)
    return integrity.reconcile_documents(run.orders(), run.invoices(), "sapBillingDoc", "billing_doc")


def orders_with_assumed_zone(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleaned orders whose capture time had no offset and was read at +05:30."""
    o = _run(spark, landing_dir).orders()
    return o.filter(F.col("_tz_was_assumed")).select("orderId", "repId", "captured_at_raw", "captured_timestamp")


def region_spelling_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each delivered region spelling with its standard name and row count."""
    cust = _run(spark, landing_dir).customers()
    counts = cust.groupBy(F.col("region").alias("region_raw")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counts.select("region_raw", standardize("region_raw").alias("region_standard"),
                         is_standard_spelling("region_raw").alias("matched"), "row_count")


def outlet_join_fanout(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoice join sizes against raw customer versions and the clean outlet dimension."""
    run = _run(spark, landing_dir)
    return integrity.join_fanout(run.invoices(), run.customers(), run.dim_outlet(), "customer_id",
                                 "customer_id", "outlet_id")


def orphan_customer_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orphan invoice lines before repair: lines, distinct customers, value and share."""
    run = _run(spark, landing_dir)
    return integrity.orphan_summary(run.invoices(), run.dim_outlet(), "customer_id", "outlet_id", "net_value")


def top_orphan_customers(spark: SparkSession, landing_dir: str, k: int = 10) -> DataFrame:
    """The k unresolved customer keys with the most invoice lines (a top-k report)."""
    run = _run(spark, landing_dir)
    return integrity.top_orphans(run.invoices(), run.dim_outlet(), "customer_id", "outlet_id", "net_value", k)


def known_unknown_outlet_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repaired invoice lines and value on known outlets versus the unknown outlet."""
    rep = _run(spark, landing_dir).repaired()
    seg = F.when(F.col("customer_id") == vocab.UNKNOWN_OUTLET_ID, F.lit("UNKNOWN")).otherwise(F.lit("KNOWN"))
    out = profile.share_of_total(rep, seg, ["KNOWN", "UNKNOWN"], "customer_id", "net_value")
    return out.withColumn("net_value", F.col("net_value").cast("decimal(25,2)"))


def inactive_outlet_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoice lines of customers that exist only as deleted, which the repair sends to the unknown outlet."""
    run = _run(spark, landing_dir)
    gone = integrity.orphan_rows(run.customers().select("customer_id"), run.dim_outlet(), "customer_id", "outlet_id")
    lines = integrity.matched_rows(run.invoices(), gone, "customer_id", "customer_id")
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("net_value").alias("net_value"),
        F.max("billing_date").alias("last_billing_date"))


def dry_days_not_poya(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dry days that are not full-moon days (NULL flags excluded), repeats included."""
    d = _run(spark, landing_dir).dim_date()
    return d.filter(F.col("is_dry_day") & ~F.col("is_poya_day"))


# billing parse quality ----------------------------------------------------------------------------

def billing_parse_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per parsed billing field, present texts that failed to parse, and the smallest of them."""
    raw = _run(spark, landing_dir).raw("billing_lines")
    fields = {
        "FKDAT": parse_date("FKDAT"), "ERDAT": parse_date("ERDAT"), "AEDAT": parse_date("AEDAT"),
        "FKIMG": parse_eu_decimal("FKIMG", 15, 3), "NETWR": parse_eu_decimal("NETWR", 15, 2),
        "MWSBP": parse_eu_decimal("MWSBP", 15, 2), "ZZUNITPRICE": parse_eu_decimal("ZZUNITPRICE", 15, 2),
        "ZZDISCPCT": parse_eu_decimal("ZZDISCPCT", 5, 2),
    }
    aggs = []
    for i, (name, parsed) in enumerate(fields.items()):
        failed = F.col(name).isNotNull() & parsed.isNull()
        if name == "MWSBP":
            failed = failed & ~F.col(name).isin(list(vocab.TAX_NULL_TOKENS))
        aggs += [profile.count_where(failed).alias(f"__f{i}"), F.min(F.when(failed, F.col(name))).alias(f"__m{i}")]
    wide = raw.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"__f{i}").alias("failures"),
                 F.col(f"__m{i}").alias("first_failure")) for i, name in enumerate(fields)])))


# layer summaries and reconciliation -----------------------------------------------------------------

def silver_layer_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, distinct business keys and (for the billing facts) net value of each silver table."""
    run = _run(spark, landing_dir)

    def totals(df: DataFrame, key: str, value: str | None) -> DataFrame:
        t = profile.control_totals(df, {"total_net_value": value} if value else None, {"distinct_keys": key},
                                   rows_name="row_count")
        return t.select("row_count", "distinct_keys",
                        (F.col("total_net_value") if value else F.lit(None)).cast("decimal(25,2)").alias("total_net_value"))

    return profile.layer_summary({
        "fact_billing": totals(run.invoices(), "billing_doc", "net_value"),
        "fact_credit_memo": totals(run.credit_memos(), "billing_doc", "net_value"),
        "kna1_customer": totals(run.customers(), "customer_id", None),
        "mara_material": totals(run.materials(), "material_id", None),
        "dim_product": totals(run.dim_product(), "product_id", None),
        "dim_distributor": totals(run.dim_distributor(), "distributor_code", None),
        "sfa_orders_clean": totals(run.orders(), "orderId", None),
    })


def gold_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold daily fact against silver invoice lines: rows, units, value, documents and a pass flag."""
    run = _run(spark, landing_dir)
    s = run.repaired().agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_lines"),
        F.sum("quantity").cast("decimal(38,3)").alias("silver_units"),
        F.sum("net_value").cast("decimal(38,2)").alias("silver_net_value"),
        F.count_distinct("billing_doc").cast("bigint").alias("silver_documents"))
    g = run.fact_sales_daily().agg(
        F.count(F.lit(1)).cast("bigint").alias("gold_rows"),
        F.sum("total_units").cast("decimal(38,3)").alias("gold_units"),
        F.sum("total_net_value").cast("decimal(38,2)").alias("gold_net_value"))
    diff = (F.coalesce("gold_net_value", F.lit(0)) - F.coalesce("silver_net_value", F.lit(0))).cast("decimal(38,2)")
    return integrity.combine_metrics(s, g).select(
        "silver_lines", "gold_rows", "silver_units", "gold_units", "silver_net_value", "gold_net_value",
        "silver_documents", diff.alias("value_difference"),
        ((F.abs(diff) < F.lit(0.01).cast("decimal(3,2)"))
         & F.coalesce(F.col("silver_units") == F.col("gold_units"),
                      F.col("silver_units").isNull() & F.col("gold_units").isNull())).alias("passed"))
