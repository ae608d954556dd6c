"""From raw documents to packed training sequences: each stage works on all that the one before it kept.

``STAGES`` lists them as (name, function). A function takes the session, the documents and the folder of the
tables, and returns a DataFrame. ``run`` writes each result as Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.llm import mixing, near_duplicates, packing, personal_data, toxicity
from brewline.llm.queries import labels
from brewline.llm.staging import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject, unchanged."""
    return toxicity.score_toxicity(docs, labels(spark, folder)).where(F.col("toxicity") < toxicity.THRESHOLD).select(*COLUMNS)


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``key`` of their own: the id, or a hash of id and text where the id is missing or shared."""
    shared = stage(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("shared")), "shared-ids")
    marked = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
    return marked.select(*COLUMNS, F.when(F.col("shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")).alias("key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest key (its id, unless that is missing or shared)."""
    keyed = with_keys(docs)
    kept = near_duplicates.near_duplicates(keyed, id_col="key").where("kept").select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of the data in place of each piece of personal data."""
    found = personal_data.find_personal_data(docs)
    masked = found.withColumn("text", personal_data.masked(F.col("text"), F.col("personal_spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources come closer in size, in random order."""
    return mixing.mix_sources(docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences' pieces, with their token ids."""
    return packing.pack(stage(packing.tokenized_pieces(docs, packing.byte_tokenizer()), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
