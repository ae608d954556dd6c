"""Data-quality checks.

Each check returns a one-row ``DataFrame`` of evidence with a ``passed``
column; :func:`enforce` runs it (one aggregate row comes back) and raises
:class:`CheckFailed` so that a load stops before its later steps.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.parsing import percent_of
from brewline.operators.integrity import combine_metrics, flag_matches


class CheckFailed(RuntimeError):
    """A data-quality check did not pass."""


def enforce(check: DataFrame, name: str) -> dict:
    """Evaluates a one-row check and raises when ``passed`` is not true; returns the evidence."""
    row = check.first()
    evidence = row.asDict() if row is not None else {}
    if not evidence.get("passed"):
        raise CheckFailed(f"{name} failed: {evidence}")
    return evidence


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Expected and actual row counts, their signed difference, and whether they are equal."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("actual")).select(
        F.lit(expected).cast("bigint").alias("expected"), "actual",
        (F.col("actual") - F.lit(expected)).cast("bigint").alias("difference"),
        (F.col("actual") == F.lit(expected)).alias("passed"))


def check_totals_preserved(before: DataFrame, after: DataFrame, measure: str,
                           tolerance: str = "0.01") -> DataFrame:
    """Row and value differences between two versions of a fact.

    Passes when the absolute value difference is strictly below ``tolerance``;
    the row difference is reported, not tested.
    """
    b = before.agg(F.count(F.lit(1)).cast("bigint").alias("before_rows"), F.sum(measure).alias("before_value"))
    a = after.agg(F.count(F.lit(1)).cast("bigint").alias("after_rows"), F.sum(measure).alias("after_value"))
    tol = F.lit(Decimal(tolerance))
    diff = F.coalesce(F.col("after_value"), F.lit(0)) - F.coalesce(F.col("before_value"), F.lit(0))
    return combine_metrics(b, a).select(
        "before_rows", "after_rows", (F.col("after_rows") - F.col("before_rows")).cast("bigint").alias("row_difference"),
        "before_value", "after_value", diff.alias("value_difference"),
        (F.abs(diff) < tol).alias("passed"))


def check_join_coverage(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Total, matched and orphan fact rows and coverage; passes at zero orphans."""
    flagged = flag_matches(fact.select(fact_key), dim, fact_key, dim_key, "__matched")
    counts = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                         F.count_if(F.col("__matched")).cast("bigint").alias("matched_rows"))
    return counts.select(
        "total_rows", "matched_rows", (F.col("total_rows") - F.col("matched_rows")).cast("bigint").alias("orphan_rows"),
        percent_of(F.col("matched_rows"), F.col("total_rows")).alias("coverage_pct"),
        (F.col("total_rows") == F.col("matched_rows")).alias("passed"))
