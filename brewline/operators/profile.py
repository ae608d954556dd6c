"""Profiling aggregates: counts, NULL rates, duplicates, value frequencies, funnels.

Every profile is a single aggregation (partial on the map side, final after
one small shuffle) or a ``groupBy`` whose output is far smaller than its
input; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.parsing import percent_of
from brewline.operators.integrity import combine_metrics


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row of named counts, one pass over the data."""
    return df.agg(*[count_where(c).alias(n) for n, c in conditions.items()])


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count, null_pct) for every column, in one scan."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[count_where(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    stacked = wide.select(
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                           for i, c in enumerate(cols)])))
    return stacked.select("column_name", "null_count",
                          percent_of(F.col("null_count"), F.col("__rows")).alias("null_pct"))


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two rows: exact-row and key duplicates (total, unique, surplus).

    By key, rows with a NULL key part are not unique, so they count as surplus.
    """
    by_row = combine_metrics(df.agg(F.count(F.lit(1)).alias("total_rows")),
                             df.distinct().agg(F.count(F.lit(1)).alias("unique_count")))
    all_present = F.lit(True)
    for k in keys:
        all_present = all_present & F.col(k).isNotNull()
    key_struct = F.when(all_present, F.struct(*keys)) if len(keys) > 1 else F.col(keys[0])
    by_key = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key_struct).alias("unique_count"))
    out = by_row.select(F.lit("row").alias("basis"), "total_rows", "unique_count") \
        .unionByName(by_key.select(F.lit("key").alias("basis"), "total_rows", "unique_count"))
    return out.select("basis", F.col("total_rows").cast("bigint"), F.col("unique_count").cast("bigint"),
                      (F.col("total_rows") - F.col("unique_count")).cast("bigint").alias("surplus_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "versions") -> DataFrame:
    """Keys (all parts non-NULL) on more than one row, with their row counts."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    return nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def duplicate_rows(df: DataFrame, key: str, name: str = "version_count", n_keys: int | None = None) -> DataFrame:
    """Every row whose (non-NULL) key occurs on two or more rows, with the key's row count.

    Keys are counted with a partial aggregation and the repeated ones joined
    back to the rows. Unlike a window count, which must hold all rows of a key
    in one task, the join lets adaptive execution split a key that holds a
    large share of the rows across tasks. With ``n_keys``, only the first
    ``n_keys`` repeated keys in key order are shown (an inspection sample).
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)) \
        .filter(F.col(name) > 1)
    if n_keys is not None:
        counts = counts.orderBy(key).limit(n_keys)
    return df.join(counts, key, "inner").select(*df.columns, name)


def group_size_histogram(df: DataFrame, key: str, size_name: str, count_name: str) -> DataFrame:
    """How many groups have each size: group by key, then by the group size."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias(size_name))
    return sizes.groupBy(size_name).agg(F.count(F.lit(1)).alias(count_name))


def value_counts(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Frequency of each value of ``col``, NULL included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def value_counts_many(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) across several columns, in one aggregation."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def distinct_values(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """Per column, the ``n`` smallest distinct non-NULL values in binary order, ranked.

    Values go long and are made distinct (a shuffle spread by value); the
    ranking window keeps ``rank <= n``, which Catalyst turns into a
    ``WindowGroupLimit`` before the exchange, so each task passes on at most
    ``n`` values per column and no column is ever gathered whole.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    distinct = long.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return distinct.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .select("column_name", "value", F.col("rank").cast("int"))


def funnel_report(counts: DataFrame, steps: Sequence[tuple[int, str, str, str | None]],
                  input_col: str) -> DataFrame:
    """Cleaning funnel from a one-row frame of stage counts.

    ``steps`` lists (step number, name, column of ``counts``, previous column);
    the previous column is None for a step with nothing removed (0), or
    ``"-"`` for a split part, whose removed count is NULL.
    """
    structs = []
    for no, name, col, prev in steps:
        if prev is None:
            removed = F.lit(0).cast("bigint")
        elif prev == "-":
            removed = F.lit(None).cast("bigint")
        else:
            removed = (F.col(prev) - F.col(col)).cast("bigint")
        structs.append(F.struct(F.lit(no).cast("int").alias("step_no"), F.lit(name).alias("step"),
                                F.col(col).cast("bigint").alias("rows_left"), removed.alias("rows_removed"),
                                percent_of(F.col(col), F.col(input_col)).alias("pct_of_input")))
    return counts.select(F.inline(F.array(*structs)))


def share_of_total(df: DataFrame, segment: Column, segments: Sequence[str],
                   key: str, measure: str) -> DataFrame:
    """Per segment: distinct keys, rows, summed measure and percentage of all rows.

    Every listed segment appears, with zeros when it has no rows. The share is
    a window sum over the aggregated segment rows (one per segment), never
    over the detail rows.
    """
    agg = df.groupBy(segment.alias("segment")).agg(
        F.count_distinct(F.col(key)).alias("customers"), F.count(F.lit(1)).alias("row_count"),
        F.sum(measure).alias("net_value"))
    names = df.sparkSession.range(len(segments)).select(
        F.element_at(F.array(*[F.lit(s) for s in segments]), (F.col("id") + 1).cast("int")).alias("segment"))
    measure_type = df.schema[measure].dataType
    rows = F.coalesce("row_count", F.lit(0)).cast("bigint")
    return names.join(agg, "segment", "left").select(
        "segment",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        rows.alias("row_count"),
        F.coalesce("net_value", F.lit(0).cast(measure_type)).alias("net_value"),
        percent_of(rows, F.sum(rows).over(Window.partitionBy())).alias("pct_of_rows"))


def load_audit(df: DataFrame, batch_col: str, date_col: str, optional: Mapping[str, str],
               rescued_col: str | None = None) -> DataFrame:
    """One row: rows, distinct batches and load dates, non-NULL counts of optional columns, rescued rows.

    ``optional`` maps each reported name to its column.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            F.count_distinct(batch_col).cast("bigint").alias("batches"),
            F.count_distinct(date_col).cast("bigint").alias("landing_dates")]
    aggs += [count_where(F.col(c).isNotNull()).alias(n) for n, c in optional.items()]
    if rescued_col:
        aggs.append(count_where(F.col(rescued_col).isNotNull()).alias("rescued_rows"))
    return df.agg(*aggs)


def control_totals(df: DataFrame, measures: Mapping[str, str] | None = None,
                   distincts: Mapping[str, str] | None = None, where: Column | None = None,
                   rows_name: str = "rows") -> DataFrame:
    """One row of control totals: rows, distinct counts and summed measures, optionally filtered."""
    if where is not None:
        df = df.filter(where)
    aggs = [F.count(F.lit(1)).cast("bigint").alias(rows_name)]
    aggs += [F.count_distinct(c).cast("bigint").alias(n) for n, c in (distincts or {}).items()]
    aggs += [F.sum(c).alias(n) for n, c in (measures or {}).items()]
    return df.agg(*aggs)


def summary_stats(df: DataFrame, spec: Mapping[str, Column]) -> DataFrame:
    """One-row profile from named aggregate expressions (counts, sums, means, ranges)."""
    return df.agg(*[expr.alias(name) for name, expr in spec.items()])


def nested_summary(df: DataFrame, key: str, period: str, array_col: str, batch_col: str) -> DataFrame:
    """Documents, distinct keys, distinct (key, period), total array elements (NULL array is 0), batches."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.count_distinct(key).cast("bigint").alias("stations"),
        F.count_distinct(key, period).cast("bigint").alias("station_months"),
        F.coalesce(F.sum(F.coalesce(F.size(array_col), F.lit(0))), F.lit(0)).cast("bigint").alias("observations"),
        F.count_distinct(batch_col).cast("bigint").alias("batches"))


def group_summary(df: DataFrame, group: str, key: str, measure: str) -> DataFrame:
    """Per group: rows, distinct non-NULL keys and summed measure."""
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                 F.count_distinct(key).cast("bigint").alias("distinct_customers"),
                                 F.sum(measure).alias("net_value"))


def layer_summary(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table from one-row aggregates, combined by column name (missing metrics read NULL)."""
    out = None
    for name, agg in parts.items():
        row = agg.select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row, allowMissingColumns=True)
    return out
