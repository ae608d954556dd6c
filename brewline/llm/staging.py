"""Intermediate tables that every executor can read, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; without that setting, one beside the warehouse tables."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"


#: Rows that a Python task holds at a time. Rows with whole texts or sets are long, so few of them fill its memory.
BATCH_ROWS = "1000"


#: Lets Spark delete a query's shuffle files when it ends, not when the JVM happens to collect its plan.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Writes ``df`` to a new folder in the shared folder and reads it back.

    This cuts the lineage and fixes values that another attempt would draw anew. The files stay until
    the shared folder is cleaned, since the returned frame reads them. ``free_shuffles`` deletes the shuffle files
    of this step at once, for jobs whose steps each shuffle about as much as the input.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS} | ({FREE_SHUFFLES: "true"} if free_shuffles else {})
    before = {key: conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
