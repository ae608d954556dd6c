"""Readers for the raw landing files: delimited extracts, quoted CSV, JSON documents.

All readers return text columns exactly as delivered (no type inference), so
leading zeros and locale formats survive to the cleaning step. Malformed
records are kept, with their raw text in ``_rescued_data``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED = "_rescued_data"
# An unquoted empty field reads as this marker and so as NULL, while a quoted
# empty field stays an empty string (Spark treats text equal to nullValue as NULL).
_NULL_SENTINEL = "\u0000"
# Larger than any text file: with this split size and opening cost, Spark gives each file a task of its own.
_WHOLE_FILE = 1 << 40


def text_schema(columns: Sequence[str], rescued: bool = True) -> T.StructType:
    """All-string schema for the given columns, optionally with the rescued-text column."""
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if rescued:
        fields.append(T.StructField(RESCUED, T.StringType()))
    return T.StructType(fields)


def read_with_rescue(spark: SparkSession, paths: str | Sequence[str], fmt: str, columns: Sequence[str],
                     **options: str) -> DataFrame:
    """Reads text or JSON records as strings, keeping malformed ones with their raw text."""
    reader = spark.read.format(fmt).schema(text_schema(columns)) \
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RESCUED)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(list(paths) if not isinstance(paths, str) else paths)


def _first_rows(batches):
    """The first row of a task's input; the rest is never asked for."""
    for batch in batches:
        if batch.num_rows:
            yield batch.slice(0, 1)
            return


def _headers(spark: SparkSession, glob: str) -> DataFrame:
    """Path and first line of each file, through Spark's text reader, so any path that Spark reads will do.

    Every file is one split, and its task stops after the first line: the
    cost is one small read per file, whatever the files' sizes. That takes
    reader settings of its own, kept in a session of their own. Files
    without any line are left out.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.files.maxPartitionBytes", _WHOLE_FILE)
    own.conf.set("spark.sql.files.openCostInBytes", _WHOLE_FILE)
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    lines = own.read.option("recursiveFileLookup", "true").text(glob) \
        .where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("path"), "value")
    # the reader reports paths with escapes such as %20, where a plus sign stands for itself
    return lines.mapInArrow(_first_rows, "path string, header string") \
        .withColumn("path", F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))


def header_census(spark: SparkSession, glob: str) -> DataFrame:
    """Each distinct header line of a feed with its length and file count.

    Only the first line of each file is read, by a task of its own.
    """
    return _headers(spark, glob).groupBy("header").agg(F.length(F.first("header")).alias("header_length"),
                                       F.count(F.lit(1)).alias("files"))


def read_delimited(spark: SparkSession, glob: str, sep: str = "|", base_path: str | None = None) -> DataFrame:
    """Headered delimited files (plain or gzip) as all-text rows, columns matched by name.

    Files are grouped by their header line (see :func:`header_census`); each
    group is read with its own header as the schema, and the groups are
    combined by column name, so files whose layouts differ (added or
    reordered columns) never shift values into the wrong column. Rows carry
    their file in ``source_file``; with ``base_path``, folder partitions such
    as ``ingest_date=YYYY-MM-DD`` become columns.
    """
    # one entry per distinct layout, with its file list: listing metadata, not data
    layouts: dict[str, list[str]] = {}
    for row in _headers(spark, glob).collect():
        layouts.setdefault(row.header, []).append(row.path)
    out = None
    for header, files in sorted(layouts.items()):
        reader = spark.read.schema(text_schema(header.split(sep))).option("header", "true").option("sep", sep) \
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RESCUED)
        if base_path:
            reader = reader.option("basePath", base_path)
        part = reader.csv(files).withColumn("source_file", F.col("_metadata.file_path"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def read_quoted_csv(spark: SparkSession, path: str, escape: str = '"', columns: Sequence[str] | None = None) -> DataFrame:
    """Comma CSV with a header, all text; a doubled quote is a literal quote by default.

    Values keep surrounding spaces and tabs; an empty unquoted field is NULL
    and a quoted empty field is the empty string.
    """
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", escape) \
        .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").option("nullValue", _NULL_SENTINEL)
    if columns is not None:
        reader = reader.schema(text_schema(columns, rescued=False))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path).withColumn("source_file", F.col("_metadata.file_path"))


def read_json_documents(spark: SparkSession, glob: str, schema: T.StructType | None = None) -> DataFrame:
    """Multi-line JSON documents with nesting kept; each file holds one document or an array of them."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(glob).withColumn("source_file", F.col("_metadata.file_path"))


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file under ``root`` with its size, and file and byte totals per folder.

    Only the file listing is read (the content column is never selected).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root) \
        .select("path", "length")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return files.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("length").cast("bigint").alias("bytes"))
