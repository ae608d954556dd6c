"""The corpus jobs over the tables of one folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.llm import byte_network, collocations, fill_in_middle, language_mixture, lattice, mixing, near_duplicates, packing, personal_data, repeated_passages, staging, toxicity, vector_search


def fold(folds: int) -> Column:
    """A document's fold: the CRC of its id's text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned on four fifths of them."""
    scored = lattice.score_documents(documents(spark, folder), lattice.piece_model(), fold(5) != 1)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by pairs of words."""
    return near_duplicates.near_duplicates(documents(spark, folder), words=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(documents(spark, folder), packing.byte_tokenizer())
    checked = staging.stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that the sources' sizes are halfway to even, in random order."""
    return mixing.mix_sources(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents to learn from: two thirds of them."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(fold(3) != 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the byte network."""
    scored = byte_network.score_quality(documents(spark, folder), labels(spark, folder))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scored = toxicity.score_toxicity(documents(spark, folder), labels(spark, folder))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned on four fifths of them."""
    found = language_mixture.identify_languages(documents(spark, folder), fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text")).drop("text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("fixed_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("fixed_spans"), 256).alias("base_sha256"), joined("personal_spans").alias("spans"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that stand out in each language."""
    return collocations.collocations(documents(spark, folder))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that stand earlier in the corpus."""
    found = repeated_passages.remove_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with checksums of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(documents(spark, folder))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
