"""Further silver tables and audits of the same feeds.

- ``silver_weather_daily``: the weather documents land in bronze but feed
  nothing downstream; this flattens them to one row per station and day,
  taking each station-month from its latest retrieval.
- ``billing_landing_latency``: how late billing lines land after their change
  date, per landing month, which sizes the look-back an incremental load needs.
- ``invoice_currency_unit_mix``: invoice lines and value per month, currency
  and unit, since the daily fact sums amounts and quantities across both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions.parsing import month_of, parse_date
from brewline.jobs.context import Run
from brewline.operators.dedup import keep_latest
from brewline.operators.profile import count_where
from brewline.storage import LayerStore


def weather_daily(docs: DataFrame) -> DataFrame:
    """One row per (station, day): the latest retrieval of each station-month, its observations flattened.

    Settling happens per station-month *before* the explode, so a month with a
    third of all documents still moves one row per document through the
    shuffle (with a map-side top-1), and the explode then runs in parallel.
    """
    latest = keep_latest(docs.select("stationId", "month", "retrievedAt", "station", "observations", "source_file"),
                         ["stationId", "month"],
                         [F.col("retrievedAt").try_cast("timestamp").desc_nulls_last(),
                          F.col("retrievedAt").desc_nulls_last(), F.col("source_file").desc_nulls_last()],
                         tie_break=[])
    days = latest.select("stationId", "month", "retrievedAt", F.col("station.name").alias("station_name"),
                         F.posexplode_outer("observations").alias("day_index", "obs"))
    return days.filter(F.col("obs").isNotNull()).select(
        "stationId", "station_name", F.col("obs.date").try_cast("date").alias("observation_date"),
        F.col("obs.tempMaxC").alias("temp_max_c"), F.col("obs.tempMinC").alias("temp_min_c"),
        F.col("obs.rainMm").alias("rain_mm"), F.col("obs.humidityPct").alias("humidity_pct"),
        "month", "retrievedAt")


def silver_weather_daily(spark: SparkSession, landing_dir: str, store: LayerStore | None = None) -> DataFrame:
    """Daily weather per station from the latest retrieval of each month, stored as silver ``weather_daily``."""
    run = Run(spark, landing_dir, store=store)
    return run.tables().overwrite(weather_daily(run.raw("weather_docs")), "silver", "weather_daily")


def billing_landing_latency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing month: lines, lines with a readable change date, and how many days after it they landed."""
    raw = Run(spark, landing_dir).raw("billing_lines")
    lag = F.datediff(F.col("ingest_date"), parse_date("AEDAT"))
    return raw.groupBy(month_of("ingest_date").alias("landing_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        count_where(lag.isNotNull()).alias("dated_lines"),
        count_where(lag > 2).alias("late_lines"),
        count_where(lag > 30).alias("very_late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def invoice_currency_unit_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invoice lines, quantity and net value per month, currency and unit of measure."""
    inv = Run(spark, landing_dir).invoices()
    return inv.groupBy(month_of("billing_date").alias("month"), "currency", "unit_of_measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("quantity").alias("total_quantity"),
        F.sum("net_value").alias("total_net_value"))
