"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Up to ``rows`` labelled documents as ``id``, ``text`` and ``label`` (0 or 1), chosen by a hash of the id.

    Ids whose labels differ are left out. The ids are chosen before any text is read, and as there are at most
    ``rows`` of them, they are broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    # only ids that have a document count towards the sample
    present = known.where("label = most").join(docs.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi")
    chosen = present.select("id", "label").orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id")
