"""Referential integrity between facts and dimensions.

All joins here are single-key equi-joins from a large fact to the *distinct
keys* of a dimension. The distinct step makes every join many-to-one, so a
repeated dimension row can never multiply fact rows, and the side that may be
broadcast is a key set, not whole dimension rows. No broadcast is forced:
adaptive execution broadcasts the key set only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps a
sort-merge join, whose skewed partitions (a key account, the unknown member)
it splits at run time. NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions import vocab
from brewline.functions.parsing import percent_of
from brewline.functions.text import orphan_reason

_DIM_KEY = "__dim_key"
_HIT = "__dim_hit"


def key_set(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension, as ``__dim_key``."""
    return dim.select(F.col(key).alias(_DIM_KEY)).filter(F.col(_DIM_KEY).isNotNull()).distinct()


def _cond(fact: DataFrame, fact_key: str, keys: DataFrame) -> Column:
    return fact[fact_key] == keys[_DIM_KEY]


def matched_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose key is in the dimension (left semi join)."""
    keys = key_set(dim, dim_key)
    return fact.join(keys, _cond(fact, fact_key, keys), "left_semi")


def orphan_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose key is not in the dimension, NULL keys included (left anti join)."""
    keys = key_set(dim, dim_key)
    return fact.join(keys, _cond(fact, fact_key, keys), "left_anti")


def orphan_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Distinct non-NULL fact keys that are missing from the dimension, under the fact's column name."""
    used = fact.select(fact_key).filter(F.col(fact_key).isNotNull()).distinct()
    return orphan_rows(used, dim, fact_key, dim_key)


def flag_known(fact: DataFrame, orphans: DataFrame, fact_key: str, name: str = "matched") -> DataFrame:
    """:func:`flag_matches` by the stored result of :func:`orphan_keys`.

    Few keys are orphans, however large the dimension is, so the fact's whole rows need no shuffle to meet them.
    """
    lost = orphans.select(F.col(fact_key).alias(_DIM_KEY), F.lit(True).alias(_HIT))
    joined = fact.join(lost, _cond(fact, fact_key, lost), "left")
    return joined.select(*[fact[c] for c in fact.columns], (fact[fact_key].isNotNull() & lost[_HIT].isNull()).alias(name))


def flag_matches(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, name: str = "matched") -> DataFrame:
    """All fact rows, with a boolean saying whether the key is in the dimension."""
    keys = key_set(dim, dim_key).withColumn(_HIT, F.lit(True))
    joined = fact.join(keys, _cond(fact, fact_key, keys), "left")
    return joined.select(*[fact[c] for c in fact.columns], F.coalesce(keys[_HIT], F.lit(False)).alias(name))


def resolve_foreign_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        unknown: str = vocab.UNKNOWN_OUTLET_ID) -> DataFrame:
    """Rewrites keys missing from the dimension to ``unknown``; rows and measures stay."""
    return resolve_flagged(flag_matches(fact, dim, fact_key, dim_key, _HIT), fact_key, _HIT, unknown)


def resolve_flagged(flagged: DataFrame, fact_key: str, flag: str, unknown: str = vocab.UNKNOWN_OUTLET_ID) -> DataFrame:
    """:func:`resolve_foreign_key` for rows that :func:`flag_matches` has flagged; no further join."""
    return flagged.withColumn(fact_key, F.when(F.col(flag), F.col(fact_key)).otherwise(F.lit(unknown))).drop(flag)


def quarantine_orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       columns: Sequence[str], at: datetime) -> DataFrame:
    """Orphan fact rows, projected, with a ``reason`` and a ``quarantine_timestamp``."""
    return quarantined(orphan_rows(fact, dim, fact_key, dim_key), fact_key, columns, at)


def quarantined(orphans: DataFrame, fact_key: str, columns: Sequence[str], at: datetime) -> DataFrame:
    """Rows already known to be orphans, in the layout of :func:`quarantine_orphans`."""
    return orphans.select(
        *columns, orphan_reason(F.col(fact_key)).alias("reason"),
        F.lit(at).cast("timestamp").alias("quarantine_timestamp"))


def add_unknown_member(dim: DataFrame, key: str, defaults: Mapping[str, object],
                       unknown: str = vocab.UNKNOWN_OUTLET_ID) -> DataFrame:
    """Adds the unknown member once, by column name; other columns are NULL.

    An existing row with that key is replaced, so rebuilding never doubles it.
    """
    values = {key: unknown, **defaults}
    member = dim.sparkSession.range(1).select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields])
    return dim.filter(~F.col(key).eqNullSafe(unknown)).unionByName(member)


def dimension_rollup(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str,
                     measures: Mapping[str, Column]) -> DataFrame:
    """Each distinct dimension key with fact aggregates; keys without facts show zeros.

    The fact is aggregated to one row per key *before* the join (partial
    aggregation on the map side), so the join sees one row per key.
    """
    per_key = fact.groupBy(F.col(fact_key).alias(_DIM_KEY)).agg(*[m.alias(n) for n, m in measures.items()])
    keys = dim.select(F.col(dim_key).alias(_DIM_KEY)).filter(F.col(_DIM_KEY).isNotNull()).distinct()
    joined = keys.join(per_key, _DIM_KEY, "left")
    out = [F.col(_DIM_KEY).alias(dim_key)]
    for n in measures:
        dtype = per_key.schema[n].dataType
        out.append(F.coalesce(F.col(n), F.lit(0).cast(dtype)).alias(n))
    return joined.select(*out)


def used_members(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Distinct dimension keys that occur in the fact."""
    keys = dim.select(F.col(dim_key)).filter(F.col(dim_key).isNotNull()).distinct()
    fkeys = key_set(fact, fact_key)
    return keys.join(fkeys, keys[dim_key] == fkeys[_DIM_KEY], "left_semi")


def unused_members(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Dimension rows whose key never occurs in the fact."""
    fkeys = key_set(fact, fact_key)
    return dim.join(fkeys, dim[dim_key] == fkeys[_DIM_KEY], "left_anti")


def match_status(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str,
                 yes: str = "HAS SALES", no: str = "NO SALES", name: str = "sales_status") -> DataFrame:
    """Every distinct dimension key labelled by whether the fact uses it."""
    keys = dim.select(F.col(dim_key)).filter(F.col(dim_key).isNotNull()).distinct()
    flagged = flag_matches(keys, fact, dim_key, fact_key, _HIT)
    return flagged.select(dim_key, F.when(F.col(_HIT), F.lit(yes)).otherwise(F.lit(no)).alias(name))


def key_coverage(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Distinct keys on both sides, matched and unmatched, from one full outer join of key sets."""
    d = dim.select(F.col(dim_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct() \
        .withColumn("__in_dim", F.lit(True))
    f = fact.select(F.col(fact_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct() \
        .withColumn("__in_fact", F.lit(True))
    both = d.join(f, "__k", "full")
    in_dim = F.coalesce(F.col("__in_dim"), F.lit(False))
    in_fact = F.coalesce(F.col("__in_fact"), F.lit(False))
    return both.agg(
        F.count_if(in_dim).cast("bigint").alias("product_keys"),
        F.count_if(in_dim & in_fact).cast("bigint").alias("matched_product_keys"),
        F.count_if(in_dim & ~in_fact).cast("bigint").alias("unmatched_product_keys"),
        F.count_if(in_fact).cast("bigint").alias("fact_keys"),
        F.count_if(in_fact & ~in_dim).cast("bigint").alias("unmatched_fact_keys"))


def join_fanout(fact: DataFrame, raw_dim: DataFrame, clean_dim: DataFrame, fact_key: str,
                raw_key: str, clean_key: str) -> DataFrame:
    """Inner-join sizes of the fact against a raw and a clean dimension.

    Each dimension is first reduced to a row count per key, and the fact
    joined to that, so the join sizes are summed without emitting any pair.
    """
    def join_size(dim: DataFrame, key: str, name: str) -> DataFrame:
        per_key = dim.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(_DIM_KEY)) \
            .agg(F.count(F.lit(1)).alias("__n"))
        j = fact.join(per_key, fact[fact_key] == per_key[_DIM_KEY], "inner")
        return j.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias(name))

    total = fact.agg(F.count(F.lit(1)).cast("bigint").alias("invoice_rows"))
    out = combine_metrics(total, join_size(raw_dim, raw_key, "raw_join_rows"),
                          join_size(clean_dim, clean_key, "clean_join_rows"))
    return out.withColumn("difference", (F.col("raw_join_rows") - F.col("clean_join_rows")).cast("bigint"))


def top_orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, measure: str,
                k: int = 10) -> DataFrame:
    """The ``k`` orphan keys with the most fact rows, ties to the smaller key, ranked.

    The per-key aggregate is partial on the map side, and the top k is a
    ``TakeOrderedAndProject`` that keeps only k rows per task.
    """
    per_key = orphan_rows(fact, dim, fact_key, dim_key).filter(F.col(fact_key).isNotNull()) \
        .groupBy(fact_key).agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                               F.sum(measure).alias("net_value"))
    top = per_key.orderBy(F.col("line_count").desc(), F.col(fact_key).cast("binary").asc()).limit(k)
    w = Window.orderBy(F.col("line_count").desc(), F.col(fact_key).cast("binary").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), fact_key, "line_count", "net_value")


def reconcile_documents(docs: DataFrame, fact: DataFrame, ref_col: str, doc_col: str) -> DataFrame:
    """Documents with and without a reference, and references that do or do not match a fact document.

    The fact is reduced to its distinct documents first, so a multi-line
    document counts once per referencing row. References compare exactly.
    """
    flagged = flag_matches(docs.select(ref_col), fact, ref_col, doc_col, "__matched")
    ref = F.col(ref_col)
    no_ref = ref.isNull() | (ref == "")
    out = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                      F.count_if(no_ref).cast("bigint").alias("without_reference"),
                      F.count_if(~no_ref).cast("bigint").alias("with_reference"),
                      F.count_if(F.col("__matched")).cast("bigint").alias("matched"))
    return out.select("total_orders", "without_reference", "with_reference", "matched",
                      (F.col("with_reference") - F.col("matched")).cast("bigint").alias("unmatched"))


def orphan_summary(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, measure: str) -> DataFrame:
    """Orphan fact rows, distinct orphan keys (a NULL key is a row, not a key), their value and share."""
    flagged = flag_matches(fact.select(fact_key, measure), dim, fact_key, dim_key, "__matched")
    orphan = ~F.col("__matched")
    agg = flagged.agg(
        F.count_if(orphan).cast("bigint").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col(fact_key))).cast("bigint").alias("orphan_customers"),
        F.sum(F.when(orphan, F.col(measure))).alias("orphan_net_value"),
        F.count(F.lit(1)).alias("__all"))
    return agg.select("orphan_rows", "orphan_customers", "orphan_net_value",
                      percent_of(F.col("orphan_rows"), F.col("__all")).alias("orphan_pct"))


def combine_metrics(*one_row_frames: DataFrame) -> DataFrame:
    """Puts one-row aggregates with distinct column names side by side, as one row.

    The rows are stacked by column name (each filling only its own columns)
    and collapsed with one aggregate, so no join is involved.
    """
    stacked = one_row_frames[0]
    for f in one_row_frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
