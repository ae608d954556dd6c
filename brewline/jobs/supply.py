"""Deliveries, distributors and weather beside the invoiced sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.text import pad_key, standardize
from brewline.jobs.context import Run
from brewline.plans.bronze import GRID_COLUMNS

#: Header names of a distributor workbook and the columns that the load reads them from.
WORKBOOK_HEADERS = {"Distributor Code": "col_00", "Region": "col_01", "Fleet Size": "col_02", "Service Level %": "col_03",
                    "Contract Signed": "col_04", "Notes": "col_05"}


def find_headers(grid: DataFrame, expected: Mapping[str, str] = WORKBOOK_HEADERS, header_row: int = vocab.WORKBOOK_HEADER_ROW) -> DataFrame:
    """Where each workbook has the expected header names: one row per workbook and name, also without a header row."""
    plain = lambda text: F.lower(F.regexp_replace(text, r"^[\s\x{A0}]+|[\s\x{A0}]+$", ""))
    cells = F.max(F.when(F.col("sheet_row") == header_row, F.struct(*[plain(c).alias(c) for c in GRID_COLUMNS])))
    names = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(c).alias("column")) for n, c in expected.items()])
    rows = grid.groupBy("file_name").agg(cells.alias("header")).select("file_name", "header", F.explode(names).alias("wanted"))
    holds = lambda c: F.col(f"header.{c}") == F.lower("wanted.name")
    found = F.coalesce(*[F.when((F.col("wanted.column") == c) & holds(c), c) for c in GRID_COLUMNS], *[F.when(holds(c), c) for c in GRID_COLUMNS])
    return rows.select("file_name", F.col("wanted.name").alias("header_name"), F.col("wanted.column").alias("expected_column"), found.alias("found_column"),
                       F.coalesce(found == F.col("wanted.column"), F.lit(False)).alias("in_place"))


def distributor_header_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Header names of every distributor workbook against the columns that the load reads by position."""
    return find_headers(Run(spark, landing_dir).raw("distributor_sheets"))


def _sum_or_zero(name: str, kind: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)


def distributor_region_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outlets and invoiced value of each region beside the distributors and fleet that serve it.

    Invoice lines are summed per customer before they meet the outlets.
    """
    run = Run(spark, landing_dir)
    sales = run.repaired().groupBy(F.col("customer_id").alias("outlet_id")).agg(F.sum("net_value").alias("net_value"))
    outlets = run.dim_outlet().select("outlet_id", "region").join(sales, "outlet_id", "left").select("region", F.lit(1).alias("outlets"), "net_value")
    served = run.dim_distributor().select(standardize("region").alias("region"), "distributor_code", "fleet_size")
    return outlets.unionByName(served, allowMissingColumns=True).groupBy("region").agg(
        _sum_or_zero("outlets", "bigint"), _sum_or_zero("net_value", "decimal(25,2)"),
        F.count_distinct("distributor_code").cast("bigint").alias("distributors"), _sum_or_zero("fleet_size", "bigint"))


def order_lines(orders: DataFrame) -> DataFrame:
    """Typed lines of field orders that name a billing document: ``billing_doc``, ``material_id`` and ``quantity``."""
    lines = F.from_json("lines", "array<struct<sku:string,qty:string>>")
    opened = orders.where("sapBillingDoc is not null and sapBillingDoc <> ''").select(F.col("sapBillingDoc").alias("billing_doc"), F.explode_outer(lines).alias("line"))
    return opened.select("billing_doc", F.col("line").isNotNull().alias("present"), pad_key("line.sku").alias("material_id"), F.col("line.qty").try_cast("decimal(15,3)").alias("quantity"))


def order_line_fulfilment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ordered against invoiced quantities per billing document and product.

    Both sides are summed before they meet, so a document that several orders name counts once.
    """
    run = Run(spark, landing_dir)
    ordered = order_lines(run.orders())
    invoiced = run.invoices().join(ordered.select("billing_doc"), "billing_doc", "left_semi")
    both = ordered.where("present").select("billing_doc", "material_id", F.col("quantity").alias("ordered_quantity")).unionByName(
        invoiced.select("billing_doc", "material_id", F.col("quantity").alias("invoiced_quantity")), allowMissingColumns=True)
    sums = both.groupBy("billing_doc", "material_id").agg(_sum_or_zero("ordered_quantity", "decimal(25,3)"), _sum_or_zero("invoiced_quantity", "decimal(25,3)"))
    return sums.withColumn("difference", (F.col("invoiced_quantity") - F.col("ordered_quantity")).cast("decimal(26,3)"))


def regional_weather(docs: DataFrame, station_regions: DataFrame) -> DataFrame:
    """Mean rain and highest temperature per day and region, from the latest documents of each station's months.

    A station may stand for several regions. It counts once in each, however often it is listed there.
    """
    newest = docs.groupBy("stationId", "month").agg(F.max("retrievedAt").alias("retrievedAt"))
    seen = docs.join(newest, ["stationId", "month", "retrievedAt"], "left_semi").select("stationId", F.explode("observations").alias("seen"))
    number = lambda name: F.max(F.when(~F.isnan(f"seen.{name}"), F.col(f"seen.{name}")))
    daily = seen.select("*", F.try_to_date("seen.date", "yyyy-MM-dd").alias("sales_date")).where("sales_date is not null").groupBy("stationId", "sales_date").agg(
        number("rainMm").alias("rain"), number("tempMaxC").alias("heat"))
    regions = station_regions.select("stationId", standardize("region").alias("region")).where("region is not null").distinct()
    return daily.join(regions, "stationId").groupBy("sales_date", "region").agg(F.avg("rain").alias("avg_rain_mm"), F.max("heat").alias("max_temp_c"))


def weather_daily_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily units per region beside its weather. Both are summed per day and region first, so no sale counts twice."""
    run = Run(spark, landing_dir)
    outlets = run.dim_outlet().select("outlet_id", "region")
    units = run.fact_sales_daily().groupBy(F.col("billing_date").alias("sales_date"), "outlet_id").agg(F.sum("total_units").alias("total_units"))
    sales = units.join(outlets, "outlet_id", "left").select("sales_date", "region", "total_units")
    both = sales.unionByName(regional_weather(run.raw("weather_docs"), run.raw("station_regions")), allowMissingColumns=True)
    return both.groupBy("sales_date", "region").agg(
        _sum_or_zero("total_units", "decimal(38,3)"), F.max("avg_rain_mm").alias("avg_rain_mm"), F.max("max_temp_c").alias("max_temp_c"))
