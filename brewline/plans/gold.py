"""Gold layer: the star schema (daily sales fact with outlet, product, distributor and date dimensions).

Two layouts exist for the outlet dimension and the daily fact:
``conformed`` standardises regions and names the fact's key ``outlet_id``;
``reporting`` keeps regions as delivered and uses the reporting column names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import parse_date
from brewline.functions.text import parse_bool, standardize
from brewline.operators.dedup import keep_latest
from brewline.operators.integrity import (add_unknown_member, flag_known, orphan_keys, quarantine_orphans, quarantined,
                                          resolve_flagged, resolve_foreign_key)
from brewline.operators.shape import drop_soft_deleted, stamp_transform

CONFORMED = "conformed"
REPORTING = "reporting"


def build_dim_date(calendar: DataFrame) -> DataFrame:
    """Calendar rows with parsed date and holiday, full-moon and dry-day flags; no rows added or removed."""
    return calendar.select(
        parse_date("cal_date", vocab.CALENDAR_DATE_FORMATS).alias("calendar_date"),
        parse_bool("public_holiday").alias("is_public_holiday"),
        parse_bool("poya_day").alias("is_poya_day"),
        parse_bool("liquor_sales_prohibited").alias("is_dry_day"),
    )


def live_customers(customers: DataFrame) -> DataFrame:
    """Customers not marked deleted, latest version each.

    Deleted rows are dropped *before* settling versions, so an older live
    version outlives a newer deleted one.
    """
    live = drop_soft_deleted(customers, "deletion_flag")
    return keep_latest(live, ["customer_id"], [F.col("created_date").desc_nulls_last()])


_UNKNOWN_DEFAULTS = {"outlet_name": vocab.UNKNOWN_OUTLET_NAME, "city": vocab.UNKNOWN_OUTLET_PLACE,
                     "region": vocab.UNKNOWN_OUTLET_PLACE}


def build_dim_outlet(customers: DataFrame, layout: str = CONFORMED) -> DataFrame:
    """Outlet dimension from cleaned customers, plus the unknown member."""
    latest = live_customers(customers)
    if layout == CONFORMED:
        dim = latest.select(
            F.col("customer_id").alias("outlet_id"), F.col("customer_name").alias("outlet_name"),
            "street_address", "city", standardize("region").alias("region"), "customer_tier", "area_type",
            "account_group", "created_date", "credit_limit", "cooler_count", "is_exclusive", "latitude",
            "longitude")
    elif layout == REPORTING:
        dim = latest.select(
            F.col("customer_id").alias("outlet_id"), F.col("customer_name").alias("outlet_name"),
            F.col("street_address").alias("address"), "city", "region", F.col("account_group").alias("zone"),
            F.col("customer_tier").alias("tier"), F.col("area_type").alias("location_type"),
            F.col("created_date").alias("onboarded_date"), "credit_limit",
            F.col("cooler_count").alias("active_promos_count"), F.col("is_exclusive").alias("loyalty_status"),
            "latitude", "longitude", "is_active")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return add_unknown_member(dim, "outlet_id", _UNKNOWN_DEFAULTS)


def repair_billing(invoices: DataFrame, dim_outlet: DataFrame) -> DataFrame:
    """Points invoice lines whose customer is no outlet at the unknown outlet; rows and amounts stay."""
    return resolve_foreign_key(invoices, dim_outlet, "customer_id", "outlet_id")


QUARANTINE_COLUMNS = ("billing_doc", "billing_date", "customer_id", "material_id", "plant",
                      "distribution_channel", "division", "quantity", "net_value", "tax_amount")


def quarantine_unresolved(invoices: DataFrame, dim_outlet: DataFrame, at: datetime) -> DataFrame:
    """Copies of invoice lines whose customer resolves to no outlet, with a reason."""
    return quarantine_orphans(invoices, dim_outlet, "customer_id", "outlet_id", QUARANTINE_COLUMNS, at)


HAS_OUTLET = "has_outlet"


def customers_without_outlet(invoices: DataFrame, dim_outlet: DataFrame) -> DataFrame:
    """Each invoiced customer that is no outlet."""
    return orphan_keys(invoices, dim_outlet, "customer_id", "outlet_id")


def flag_outlets(invoices: DataFrame, without_outlet: DataFrame) -> DataFrame:
    """Invoice lines with ``has_outlet``: whether their customer is an outlet, by the customers that are none."""
    return flag_known(invoices, without_outlet, "customer_id", HAS_OUTLET)


def repair_flagged(flagged: DataFrame) -> DataFrame:
    """:func:`repair_billing` for lines that :func:`flag_outlets` has flagged."""
    return resolve_flagged(flagged, "customer_id", HAS_OUTLET)


def quarantine_flagged(flagged: DataFrame, at: datetime) -> DataFrame:
    """:func:`quarantine_unresolved` for lines that :func:`flag_outlets` has flagged."""
    return quarantined(flagged.filter(~F.col(HAS_OUTLET)), "customer_id", QUARANTINE_COLUMNS, at)


def build_fact_sales_daily(repaired: DataFrame, layout: str = CONFORMED) -> DataFrame:
    """Units, net value and distinct invoices per billing date, customer and material.

    Invoices only: credit memos are not netted, and amounts are summed as
    they are, across units and currencies. The hash aggregate is partial on
    the map side; the distinct document count adds one narrow re-aggregation
    on (grain, document), which Spark plans without an ``Expand``.
    """
    key = "outlet_id" if layout == CONFORMED else "customer_id"
    docs = "distinct_billing_docs" if layout == CONFORMED else "transaction_count"
    return repaired.groupBy("billing_date", F.col("customer_id").alias(key), "material_id").agg(
        F.sum("quantity").alias("total_units"),
        F.sum("net_value").alias("total_net_value"),
        F.count_distinct("billing_doc").cast("bigint").alias(docs),
    )


def promote_dimension(df: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """A dimension unchanged, with fresh transform stamps."""
    return stamp_transform(df, batch_id, at)
