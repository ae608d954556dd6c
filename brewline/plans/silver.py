"""Silver layer: typed, cleaned and settled versions of the raw feeds.

Each builder is a pure ``DataFrame -> DataFrame`` function: one ``select``
of column functions (so Catalyst collapses it into the scan's projection and
pushes filters below it), plus at most one shuffle where rows must be
settled per business key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.functions import vocab
from brewline.functions.parsing import (
    null_placeholders,
    offset_missing,
    parse_date,
    parse_eu_decimal,
    parse_number,
    parse_percent,
    parse_timestamp,
)
from brewline.functions.text import (
    active_flag,
    blank_to_null,
    clean_text,
    normalize_currency,
    pad_key,
)
from brewline.operators.dedup import keep_latest, spread_by_key
from brewline.operators.shape import (
    drop_report_rows,
    ensure_columns,
    exclude_records,
    exclude_status,
    extract_sheet_table,
)

# ERP field names of a billing line, in extract order.
BILLING_FIELDS = (
    "MANDT", "VBELN", "POSNR", "FKART", "FKDAT", "ERDAT", "AEDAT", "KUNNR", "MATNR", "WERKS", "VTWEG",
    "SPART", "LIFNR", "FKIMG", "VRKME", "NETWR", "MWSBP", "WAERK", "ZZUNITPRICE", "ZZDISCPCT", "ZTERM",
    "ZZORDCHAN", "ZZLOYALTY_ID", "ZZPROMO_CODE",
)
# Fields that only later extracts carry.
BILLING_OPTIONAL_FIELDS = ("ZZLOYALTY_ID", "ZZPROMO_CODE")

BILLING_KEY = ("billing_doc", "line_item")


def clean_billing(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Types and renames raw billing lines into the 25 clean columns, one row per input row; ``keep`` adds raw ones."""
    raw = ensure_columns(raw, BILLING_OPTIONAL_FIELDS + ("_rescued_data",))
    t = clean_text
    return raw.select(
        t("MANDT").alias("client"),
        t("VBELN").alias("billing_doc"),
        t("POSNR").alias("line_item"),
        t("FKART").alias("billing_type"),
        parse_date("FKDAT").alias("billing_date"),
        parse_date("ERDAT").alias("created_date"),
        parse_date("AEDAT").alias("changed_date"),
        t("KUNNR").alias("customer_id"),
        pad_key("MATNR").alias("material_id"),
        t("WERKS").alias("plant"),
        t("VTWEG").alias("distribution_channel"),
        t("SPART").alias("division"),
        t("LIFNR").alias("vendor_id"),
        parse_eu_decimal("FKIMG", 15, 3).alias("quantity"),
        blank_to_null("VRKME").alias("unit_of_measure"),
        parse_eu_decimal("NETWR", 15, 2).alias("net_value"),
        parse_eu_decimal(null_placeholders("MWSBP"), 15, 2).alias("tax_amount"),
        normalize_currency("WAERK").alias("currency"),
        parse_eu_decimal("ZZUNITPRICE", 15, 2).alias("unit_price"),
        parse_eu_decimal("ZZDISCPCT", 5, 2).alias("discount_pct"),
        t("ZTERM").alias("payment_terms"),
        clean_text("ZZORDCHAN", upper=True).alias("order_channel"),
        t("ZZLOYALTY_ID").alias("loyalty_id"),
        t("ZZPROMO_CODE").alias("promo_code"),
        F.col("_rescued_data").isNotNull().alias("has_data_quality_issues"),
        *keep,
    )


def settle_billing_versions(clean: DataFrame) -> DataFrame:
    """Latest version of every billing line, of any type.

    Latest ``changed_date`` wins (NULL last); ties go to the row first in
    ascending order of the other columns. Because that order is total, exact
    copies collapse here too, so no separate whole-row ``distinct`` shuffle is
    needed: the result equals dedup-then-settle.
    """
    return keep_latest(spread_by_key(clean, BILLING_KEY), list(BILLING_KEY), [F.col("changed_date").desc_nulls_last()])


def billing_facts(settled: DataFrame, billing_type: str) -> DataFrame:
    """Settled lines of one billing type, after dropping planted test lines."""
    return exclude_records(settled).filter(F.col("billing_type") == billing_type)


def invoice_facts(clean: DataFrame) -> DataFrame:
    """Latest version of each invoice (F2) line."""
    return billing_facts(settle_billing_versions(clean), vocab.INVOICE_TYPE)


def credit_memo_facts(clean: DataFrame) -> DataFrame:
    """Latest version of each credit memo (G2) line."""
    return billing_facts(settle_billing_versions(clean), vocab.CREDIT_MEMO_TYPE)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Types every customer row and adds ``is_active``; removes nothing."""
    t = clean_text
    return raw.select(
        t("MANDT").alias("client"),
        t("KUNNR").alias("customer_id"),
        t("NAME1").alias("customer_name"),
        t("STRAS").alias("street_address"),
        t("ORT01").alias("city"),
        t("REGIO").alias("region"),
        t("KTOKD").alias("account_group"),
        t("ZZTIER").alias("customer_tier"),
        t("ZZAREATYPE").alias("area_type"),
        parse_date("ERDAT").alias("created_date"),
        parse_eu_decimal("KLIMK", 15, 2).alias("credit_limit"),
        parse_number("ZZCOOLERS", "int").alias("cooler_count"),
        t("ZZEXCLUSIVE").alias("is_exclusive"),
        parse_number("ZZLAT", "decimal(10,7)").alias("latitude"),
        parse_number("ZZLON", "decimal(10,7)").alias("longitude"),
        t("LOEVM").alias("deletion_flag"),
        active_flag("LOEVM").alias("is_active"),
    )


def clean_materials(raw: DataFrame) -> DataFrame:
    """Types every material row; the key is trimmed but not padded."""
    t = clean_text
    return raw.select(
        t("MATNR").alias("material_id"),
        t("MAKTX").alias("material_description"),
        t("MATKL").alias("material_group"),
        t("MEINS").alias("base_unit_of_measure"),
        t("ZZBRAND").alias("brand"),
        t("ZZCATEGORY").alias("category"),
        parse_eu_decimal("ZZABV", 5, 2).alias("abv_percentage"),
        parse_number("ZZPACKML", "int").alias("pack_ml"),
        clean_text("ZZPACKTYPE", upper=True).alias("pack_type"),
        parse_number("ZZUNITSCASE", "int").alias("units_per_case"),
        parse_eu_decimal("ZZLISTPRICE", 15, 2).alias("list_price"),
        parse_date("ZZLAUNCHDATE").alias("launch_date"),
    )


def build_dim_product(raw: DataFrame) -> DataFrame:
    """Product dimension from raw materials: padded key beside the raw code, attributes as raw text."""
    return raw.select(
        pad_key("MATNR").alias("product_id"),
        F.col("MATNR").alias("material_code_raw"),
        F.col("MAKTX").alias("product_description"),
        F.col("MATKL").alias("material_group"),
        F.col("MEINS").alias("base_unit_of_measure"),
        F.col("ZZBRAND").alias("brand"),
        F.col("ZZCATEGORY").alias("category"),
        F.col("ZZABV").alias("alcohol_by_volume"),
        F.col("ZZPACKML").alias("package_size_ml"),
        F.col("ZZPACKTYPE").alias("package_type"),
        F.col("ZZUNITSCASE").alias("units_per_case"),
        F.col("ZZLISTPRICE").alias("list_price"),
        F.col("ZZLAUNCHDATE").alias("launch_date"),
    )


def build_dim_distributor(grid: DataFrame) -> DataFrame:
    """Distributor rows below each sheet's header, report rows dropped, values typed."""
    rows = drop_report_rows(extract_sheet_table(grid), "col_00")
    return rows.select(
        clean_text("col_00").alias("distributor_code"),
        clean_text("col_01").alias("region"),
        parse_number("col_02", "int").alias("fleet_size"),
        parse_percent("col_03").alias("service_level_pct"),
        F.try_to_date(F.col("col_04"), vocab.WORKBOOK_DATE_FORMAT).alias("contract_signed_date"),
        clean_text("col_05").alias("notes"),
    )


# Top-level fields of a field-app order sync, in the app's order.
ORDER_FIELDS = (
    "orderId", "sapBillingDoc", "deviceId", "repId", "outlet", "lines", "orderChannel", "paymentTerms",
    "syncStatus", "capturedAt", "syncedAt", "appVersion",
)


def order_body_schema(fields) -> T.StructType:
    """All-text schema for the given top-level fields, plus the rescued-text column."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields]
                        + [T.StructField("_rescued_data", T.StringType())])


# From the end of the last match: everything up to the next number outside strings, then that number.
NUMBER = r'(\G(?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Stands around a number's text while the parser takes it for a string.
NUMBER_MARK = "\ue000"


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON value, with nothing before or after it.

    As an element of an array it must count as one, also with another element behind it.
    """
    alone, followed = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit("["), text, F.lit(",0]"))
    return F.coalesce((F.json_array_length(alone) == 1) & (F.json_array_length(followed) == 2), F.lit(False))


def parse_order_bodies(syncs: DataFrame, fields=ORDER_FIELDS) -> DataFrame:
    """Opens each JSON line into text columns, one per top-level field.

    Strings keep their value, numbers their text (``12.50`` stays so), and objects and arrays their compact
    JSON text. A line that is not valid JSON reads NULL everywhere and keeps its text in ``_rescued_data``;
    a valid line that is no object has no fields.
    """
    others = [c for c in syncs.columns if c != "body"]
    # the parser would shorten numbers, so it gets them as marked strings
    quoted = F.regexp_replace("body", NUMBER, f'$1"{NUMBER_MARK}$2{NUMBER_MARK}"')
    parsed = F.when(is_json(F.col("body")), F.from_json(quoted, T.StructType([T.StructField(f, T.StringType()) for f in fields])))
    opened = syncs.select(*others, F.when(~is_json(F.col("body")), F.col("body")).alias("_rescued_data"), parsed.alias("__j"))
    return opened.select(*others, *[_with_plain_numbers(F.col("__j")[f]).alias(f) for f in fields], "_rescued_data")


def _with_plain_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{NUMBER_MARK}([^{NUMBER_MARK}"]*){NUMBER_MARK}"|^{NUMBER_MARK}([^{NUMBER_MARK}]*){NUMBER_MARK}$', "$1$2")


def clean_orders(orders: DataFrame, keep_sync_id: bool = False) -> DataFrame:
    """Latest non-pending sync of each order, with instants parsed and assumed zones flagged.

    Pending and status-less syncs are dropped first; then the latest
    ``synced_timestamp`` (NULL last) wins, ties to the larger ``sync_id``,
    which ``keep_sync_id`` keeps as a last column for later merges.
    """
    typed = exclude_status(orders, "syncStatus").select(
        "*",
        parse_timestamp("capturedAt", vocab.DEFAULT_CAPTURE_OFFSET).alias("captured_timestamp"),
        parse_timestamp("syncedAt").alias("synced_timestamp"),
        offset_missing("capturedAt").alias("_tz_was_assumed"),
    )
    latest = keep_latest(typed, ["orderId"],
                         [F.col("synced_timestamp").desc_nulls_last(), F.col("sync_id").desc()], tie_break=[])
    return latest.select(
        "orderId", "sapBillingDoc", "deviceId", "repId", "outlet", "lines", "orderChannel", "paymentTerms",
        "syncStatus", F.col("capturedAt").alias("captured_at_raw"), "captured_timestamp",
        F.col("syncedAt").alias("synced_at_raw"), "synced_timestamp", "_tz_was_assumed", "appVersion",
        "ingest_date", *(["sync_id"] if keep_sync_id else []))
