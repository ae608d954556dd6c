"""Projections, row filters, ordering and stacking of report rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions import vocab


def add_lineage(df: DataFrame, batch_id: str | None, at: datetime, source: Column | str | None = None,
                source_name: str = "_source_file") -> DataFrame:
    """Adds ``_source_file``, ``_ingest_timestamp`` and (when given) ``_batch_id``.

    ``source`` is a column holding the landed path, or a literal path; by default
    the scanned file of each row (``_metadata.file_path``).
    """
    if source is None:
        src = F.col("_metadata.file_path")
    elif isinstance(source, str):
        src = F.col(source) if source in df.columns else F.lit(source)
    else:
        src = source
    cols = {source_name: src, "_ingest_timestamp": F.lit(at).cast("timestamp")}
    if batch_id is not None:
        cols["_batch_id"] = F.lit(batch_id)
    return df.withColumns(cols)


def stamp_transform(df: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """Adds ``_transform_timestamp`` and sets ``_batch_id``, replacing earlier stamps."""
    return df.drop("_transform_timestamp", "_batch_id").withColumns(
        {"_transform_timestamp": F.lit(at).cast("timestamp"), "_batch_id": F.lit(batch_id)})


def positional_names(df: DataFrame, prefix: str = "col_") -> DataFrame:
    """Renames columns to ``col_00``, ``col_01``, ... by position."""
    return df.toDF(*[f"{prefix}{i:02d}" for i in range(len(df.columns))])


def conform(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """One select that names, converts and orders columns into a target layout."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def ensure_columns(df: DataFrame, names: Sequence[str], dtype: str = "string") -> DataFrame:
    """Adds any missing column as a typed NULL, so optional extract fields read NULL."""
    missing = {n: F.lit(None).cast(dtype) for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def is_test_record(customer: Column, quantity: Column, test_customer: str = vocab.TEST_CUSTOMER,
                   test_quantity: int = vocab.TEST_QUANTITY) -> Column:
    """Test line signature: the test customer (or none) with the test quantity (or none)."""
    return ((customer == test_customer) | customer.isNull()) & ((quantity == test_quantity) | quantity.isNull())


def exclude_records(df: DataFrame, customer: str = "customer_id", quantity: str = "quantity") -> DataFrame:
    """Drops planted test lines (see :func:`is_test_record`)."""
    return df.filter(~is_test_record(F.col(customer), F.col(quantity)))


def split_by_value(df: DataFrame, col: str, routes: Mapping[str, str]) -> dict[str, DataFrame]:
    """One filtered frame per route name, keeping rows whose ``col`` equals the route's value.

    A further entry ``"other"`` holds rows matching no route (NULL included).
    """
    out = {name: df.filter(F.col(col) == value) for name, value in routes.items()}
    out["other"] = df.filter(~F.coalesce(F.col(col).isin(list(routes.values())), F.lit(False)))
    return out


def drop_soft_deleted(df: DataFrame, flag: str, marker: str = vocab.DELETED_MARKER) -> DataFrame:
    """Keeps rows whose flag is not exactly the marker; NULL flags stay."""
    return df.filter(~F.col(flag).eqNullSafe(marker))


def exclude_status(df: DataFrame, col: str, status: str = vocab.PENDING_STATUS) -> DataFrame:
    """Drops rows with the given status and rows whose status is NULL."""
    return df.filter(F.col(col) != status)


def extract_sheet_table(grid: DataFrame, header_row: int = vocab.WORKBOOK_HEADER_ROW,
                        row_col: str = "sheet_row") -> DataFrame:
    """Rows below the header row of each sheet."""
    return grid.filter(F.col(row_col) > header_row)


def drop_report_rows(df: DataFrame, key: str, prefixes: Sequence[str] = vocab.REPORT_ROW_PREFIXES) -> DataFrame:
    """Drops rows whose key is NULL, empty or starts with a report prefix (case-sensitive, untrimmed)."""
    k = F.col(key)
    report = F.lit(False)
    for p in prefixes:
        report = report | k.startswith(p)
    return df.filter(k.isNotNull() & (k != "") & ~report)


def rows_where(df: DataFrame, predicate: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """Exception list: rows meeting ``predicate``, optionally projected."""
    out = df.filter(predicate)
    return out.select(*cols) if cols else out


def preview(df: DataFrame, n: int | None = None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Rows in an optional order, optionally limited (a top-n of that order)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n) if n is not None else df


def numeric_text_order(col: str) -> Column:
    """Ascending order of digit strings by their value (18 digits need a wide type)."""
    return F.col(col).try_cast("decimal(38,0)").asc_nulls_last()


def metric_report(one_row: DataFrame, metrics: Sequence[str], name_col: str = "metric",
                  value_col: str = "value") -> DataFrame:
    """Stacks the named columns of a one-row frame into (metric, value) rows."""
    return one_row.unpivot([], list(metrics), name_col, value_col)


def stack_counts(counts: DataFrame, steps: Sequence[tuple[int, str, str]]) -> DataFrame:
    """Unpivots a one-row frame of counts into (step_no, step, rows_left) rows.

    ``steps`` lists (step number, step name, column of ``counts``).
    """
    exprs = ", ".join(f"{n}, '{name}', `{c}`" for n, name, c in steps)
    return counts.selectExpr(f"stack({len(steps)}, {exprs}) as (step_no, step, rows_left)") \
        .withColumn("step_no", F.col("step_no").cast("int")).withColumn("rows_left", F.col("rows_left").cast("bigint"))
