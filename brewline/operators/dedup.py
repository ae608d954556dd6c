"""Duplicate removal and latest-version selection.

``keep_latest`` is written as ``row_number() == 1`` over a window partitioned
by the business key. Catalyst turns that into a ``WindowGroupLimit`` on both
sides of the shuffle, so each map task already drops all but its own best row
per key before anything crosses the network. Ties are broken on every other
column, which makes the winner a total order: the result is the same for any
input order or partitioning, and exact copies collapse on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Brings the rows of each key together before they are sorted or compared, for wide tables with few rows per key.

    Otherwise every task first sorts all the rows that it reads, which takes memory with the size of its input files and
    drops little. Spark sends rows on without holding them only up to a number of partitions, so there are no more.
    """
    spark = df.sparkSession
    most = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(most, *keys) if wanted > most else df.repartition(*keys)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (two NULLs count as equal)."""
    return df.distinct()


def latest_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 tie_break: Sequence[str] | None = None) -> list[Column]:
    """Sort order of :func:`keep_latest`: ``order_by``, then every remaining column ascending, NULLs last."""
    used = set(keys)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in used]
    return list(order_by) + [F.col(c).asc_nulls_last() for c in tie_break]


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first under ``order_by``, ties broken on the other columns.

    ``tie_break`` defaults to every column that is not a key, in column order,
    ascending with NULLs last. Columns already in ``order_by`` may repeat there
    harmlessly.
    """
    order = latest_order(df, keys, order_by, tie_break)
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def number_rows(df: DataFrame, source: str, position: str, name: str = "row_no") -> DataFrame:
    """1-based row position within each ``source`` ordered by ``position``.

    The window is partitioned by source, so no single task sees all rows.
    """
    w = Window.partitionBy(source).orderBy(F.col(position).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w))
