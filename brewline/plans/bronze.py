"""Bronze layer: raw feed rows kept as delivered, with row lineage.

Nothing is dropped, merged, trimmed or converted here; every builder is a
projection that adds ``_source_file``, ``_ingest_timestamp`` and (except for
workbooks) ``_batch_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.operators.shape import add_lineage, ensure_columns
from brewline.plans.silver import BILLING_FIELDS, BILLING_OPTIONAL_FIELDS, ORDER_FIELDS, parse_order_bodies

CUSTOMER_FIELDS = ("MANDT", "KUNNR", "NAME1", "STRAS", "ORT01", "REGIO", "KTOKD", "ZZTIER", "ZZAREATYPE",
                   "ERDAT", "KLIMK", "ZZCOOLERS", "ZZEXCLUSIVE", "ZZLAT", "ZZLON", "LOEVM")
MATERIAL_FIELDS = ("MATNR", "MAKTX", "MATKL", "MEINS", "ZZBRAND", "ZZCATEGORY", "ZZABV", "ZZPACKML",
                   "ZZPACKTYPE", "ZZUNITSCASE", "ZZLISTPRICE", "ZZLAUNCHDATE")
CALENDAR_FIELDS = ("cal_date", "holiday_name", "public_holiday", "poya_day", "liquor_sales_prohibited")
GRID_COLUMNS = tuple(f"col_{i:02d}" for i in range(7))
LINEAGE = ("_source_file", "_ingest_timestamp", "_batch_id")


def bronze_billing(raw: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """Billing lines as text, columns matched by name (older files lack the optional fields)."""
    raw = ensure_columns(raw, BILLING_OPTIONAL_FIELDS + ("_rescued_data",))
    return add_lineage(raw, batch_id, at, "source_file").select(
        *BILLING_FIELDS, "_rescued_data", "_source_file", "ingest_date", "_ingest_timestamp", "_batch_id")


def bronze_customers(raw: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    return add_lineage(raw, batch_id, at, "source_file").select(*CUSTOMER_FIELDS, *LINEAGE)


def bronze_materials(raw: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    return add_lineage(raw, batch_id, at, "source_file").select(*MATERIAL_FIELDS, *LINEAGE)


def bronze_calendar(raw: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    return add_lineage(raw, batch_id, at, "source_file").select(*CALENDAR_FIELDS, *LINEAGE)


def bronze_distributors(grid: DataFrame, at: datetime) -> DataFrame:
    """Worksheet rows, positional columns, workbook path and row number; no batch id."""
    return add_lineage(grid, None, at, "file_name").select(
        "_source_file", "sheet_row", *GRID_COLUMNS, "_ingest_timestamp")


def bronze_weather(docs: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """Weather documents with nested station and observations kept intact."""
    base = ("stationId", "station", "month", "retrievedAt", "observations")
    extra = [c for c in docs.columns if c not in base and c != "source_file"]
    return add_lineage(docs, batch_id, at, "source_file").select(*base, *extra, *LINEAGE)


def bronze_orders(syncs: DataFrame, fields, batch_id: str, at: datetime) -> DataFrame:
    """Order sync lines opened into one text column per top-level field."""
    opened = parse_order_bodies(syncs.select("sync_id", "body", "ingest_date", "file_name"), fields)
    return add_lineage(opened, batch_id, at, "file_name").select(
        "sync_id", *fields, "_rescued_data", "ingest_date", "_source_file", "_ingest_timestamp", "_batch_id")


def discover_fields(syncs: DataFrame, known=ORDER_FIELDS) -> list[str]:
    """Known fields followed by any new top-level field names found in the JSON lines.

    The distinct set of field names is tiny (a schema), so it alone comes
    back to the driver; new names are appended in sorted order.
    """
    found = syncs.select(F.explode(F.json_object_keys("body")).alias("k")).distinct()
    new = sorted(r.k for r in found.collect() if r.k not in set(known))
    return list(known) + new
