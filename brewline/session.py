"""Spark session settings for the sales loads.

The library never relies on a particular session, but the loads assume a few
settings, which :func:`configure` applies to any session:

* ANSI SQL and a UTC session time zone, so instants are stored unambiguously;
* adaptive execution with partition coalescing and skew-join splitting, so a
  key account or the unknown outlet never leaves one task with a third of a
  join, and small dimension key sets are broadcast only after their size is
  measured at run time;
* dynamic partition overwrite, so an incremental merge rewrites only the
  partitions it touched.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings above to an existing session."""
    for k, v in DEFAULTS.items():
        spark.conf.set(k, v)
    return spark


def build_session(app_name: str = "brewline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Gets or creates a session with the load settings (the web UI stays off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())
