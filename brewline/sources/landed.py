"""Landed extracts kept as Parquet tables, one per feed.

A landing folder holds one Parquet table per raw feed, each row exactly as
the feed delivered it (text columns for the delimited extracts, the JSON line
for field orders, cell text for workbooks). These are the inputs of the
bronze loads. The file readers in :mod:`brewline.sources.files` produce the
same rows from the original files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "billing_lines",
    "customer_master",
    "material_master",
    "order_syncs",
    "distributor_sheets",
    "weather_docs",
    "station_regions",
    "holiday_calendar",
)


def landed_path(landing_dir: str, feed: str) -> str:
    return os.path.join(landing_dir, f"{feed}.parquet")


def read_landed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Scans one landed feed; filters and projections reach the Parquet scan."""
    return spark.read.parquet(landed_path(landing_dir, feed))
