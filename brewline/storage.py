"""Layer tables: where bronze, silver and gold tables live and how they are written.

A table is a folder ``<root>/<layer>/<table>`` with Parquet data and a small record: which data folder is current, and
the columns. The record is replaced in one step, after its data is complete. So a failed write leaves the old table
readable, and any later session or process finds the table with all its columns by its path alone. The root defaults
to a ``brewline`` folder under ``spark.sql.warehouse.dir``, the cluster's shared table location.

Writes:

* :meth:`LayerStore.overwrite` replaces rows and schema (a full refresh), also with a query that reads the same table;
* :meth:`LayerStore.append` appends by column name, creating the table;
* :meth:`LayerStore.append_evolving` first adds new columns to the table, so older rows read NULL there;
* :meth:`LayerStore.append_parts` appends rows that replace those of the same part, such as a month or a micro-batch.

Every full write goes to a data folder of its own. Two jobs may write one table at once, and a frame that a write
returned keeps its rows after later writes. Old folders stay for running readers; remove them with the retention of the
warehouse. For SQL, each table also has a catalog entry ``layer.table``, which follows the record.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


@dataclass
class TableFolder:
    """Parquet data in one folder, with a record of the current data and its columns."""

    spark: SparkSession
    path: str

    def _fs(self, path: str):
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def current(self, folder: str = "*") -> tuple[str, T.StructType] | None:
        """Data folder and columns by the latest record, or by the latest of the named data folder, if there is one."""
        fs, pattern = self._fs(f"{self.path}/_records/*.{folder}.json")
        found = max((f.getPath() for f in fs.globStatus(pattern) or []), key=lambda p: p.getName(), default=None)
        if found is None:
            return None
        stream = fs.open(found)
        try:
            schema = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return f"{self.path}/{found.getName().split('.')[1]}", T.StructType.fromJson(schema)

    def point_to(self, folder: str, schema: T.StructType) -> None:
        """Makes a complete data folder the current one. The new record appears under its name only when it is whole."""
        name = f"{self.path}/_records/{time.time_ns():020d}.{os.path.basename(folder)}"
        fs, draft = self._fs(f"{name}.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(schema.jsonValue()).encode("utf-8")))
        out.close()
        if not fs.rename(draft, self._fs(f"{name}.json")[1]):
            raise OSError(f"cannot write the record {name}.json")

    def read(self) -> DataFrame | None:
        at = self.current()
        return self.spark.read.schema(at[1]).parquet(at[0]).select(*[F.col(f"`{c}`") for c in at[1].names]) if at else None

    def replace(self, df: DataFrame) -> DataFrame:
        """Writes the rows to a new data folder, which then becomes the current one. ``df`` may read this table."""
        folder = self._new_folder()
        df.write.parquet(folder)
        self.point_to(folder, df.schema)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _new_folder(self) -> str:
        return f"{self.path}/version-{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def widen(self, schema: T.StructType, folder: str | None = None) -> tuple[str, T.StructType]:
        """Creates the table, or adds the columns that it lacks; returns data folder and columns.

        A named ``folder`` becomes the current one, with the columns that it had.
        """
        at = self.current(folder or "*")
        if at is None:
            at = (f"{self.path}/{folder}" if folder else self._new_folder()), schema
            self.spark.createDataFrame([], schema).write.mode("append").parquet(at[0])
            self.point_to(*at)
        known = {c.lower() for c in at[1].names}
        new = [T.StructField(f.name, f.dataType) for f in schema.fields if f.name.lower() not in known]
        if new or self.current()[0] != at[0]:
            at = at[0], T.StructType([*at[1].fields, *new])
            self.point_to(*at)
        return at

    def append(self, df: DataFrame, parts: Sequence[str] = (), hidden: Sequence[str] = (), folder: str | None = None) -> None:
        """Adds rows by column name, and new columns to the table.

        With ``parts``, the rows replace all earlier ones with the same values in these columns, so that a load can be
        repeated. ``hidden`` columns are not shown when the table is read.
        """
        at, schema = self.widen(T.StructType([f for f in df.schema.fields if f.name not in hidden]), folder)
        kinds = {f.name.lower(): f for f in schema.fields}
        typed = [F.col(f"`{c}`") if c in hidden else F.col(f"`{c}`").cast(kinds[c.lower()].dataType).alias(kinds[c.lower()].name) for c in df.columns]
        writer = df.select(*typed).write
        if parts:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(at)
        else:
            writer.mode("append").parquet(at)


@dataclass
class LayerStore:
    """Catalog databases and storage root for the three layers."""

    spark: SparkSession
    root: str = ""
    databases: dict[str, str] = field(default_factory=lambda: {layer: layer for layer in LAYERS})

    def __post_init__(self) -> None:
        if not self.root:
            wh = self.spark.conf.get("spark.sql.warehouse.dir")
            self.root = os.path.join(wh, "brewline")
        for db in self.databases.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")

    # naming -------------------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        return f"{self.databases[layer]}.{table}"

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def table(self, layer: str, table: str) -> TableFolder:
        return TableFolder(self.spark, self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.table(layer, table).current() is not None

    def read(self, layer: str, table: str) -> DataFrame:
        """Scans a stored layer table."""
        found = self.table(layer, table).read()
        if found is None:
            raise ValueError(f"there is no table {layer}.{table} in {self.root}")
        return found

    def _list(self, layer: str, table: str) -> None:
        """Makes the catalog entry follow the table's record, also while another job does the same."""
        name, (folder, schema) = self.name(layer, table), self.table(layer, table).current()
        for attempt in range(20):
            try:
                if self.spark.catalog.tableExists(name):
                    if self.spark.table(name).schema == schema:
                        self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
                        return
                    self.spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
                self.spark.catalog.createTable(name, folder, "parquet", schema)
                return
            except AnalysisException as e:
                if attempt == 19 or not ("ALREADY_EXISTS" in str(e) or "NOT_FOUND" in str(e)):
                    raise

    # writes ---------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, table: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Full refresh: replaces rows and schema; returns the stored table. ``df`` may read the same table.

        ``cluster_by`` sorts rows within each output file (no shuffle), so the
        Parquet row-group statistics of those columns let readers skip data.
        Use it for rows that come from a shuffle: a task that reads stored
        files would hold all of them to sort them.
        """
        out = self.table(layer, table).replace(df.sortWithinPartitions(*cluster_by) if cluster_by else df)
        self._list(layer, table)
        return out

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Appends by column name, creating the table if needed; columns that it lacks are left out. Returns the appended rows."""
        held = self.table(layer, table)
        at = held.current()
        have = {c.lower() for c in at[1].names} if at else None
        held.append(df if have is None else df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() in have]))
        self._list(layer, table)
        return df

    def append_evolving(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append that first widens the table with columns it lacks; older rows read NULL."""
        self.table(layer, table).append(df)
        self._list(layer, table)
        return df

    def append_parts(self, df: DataFrame, layer: str, table: str, parts: Sequence[str]) -> None:
        """Append that widens the table and replaces earlier rows of the same parts, so that a load can be repeated."""
        self.table(layer, table).append(df, parts)

    def append_batch(self, df: DataFrame, layer: str, table: str, feed: str, number: int) -> None:
        """Appends a stream's micro-batch; one that is already there, whole, stays as it is, since others may be reading it.

        Every feed has a data folder of its own, and the table is the feed that was appended or shown last. A feed's
        batches must hold the same rows whenever they come again.
        """
        held = self.table(layer, table)
        fs, there = held._fs(f"{held.path}/feed-{feed}/_batch_no={number}")
        if fs.exists(there):
            return
        held.append(df.withColumn("_batch_no", F.lit(number)), ["_batch_no"], ["_batch_no"], f"feed-{feed}")

    def show_feed(self, layer: str, table: str, feed: str, schema: T.StructType) -> DataFrame:
        """Makes a feed's rows the table, also if it has none yet, and returns them."""
        self.table(layer, table).widen(schema, f"feed-{feed}")
        self._list(layer, table)
        return self.read(layer, table)

    # scratch: staged results and stream checkpoints ------------------------------------------------
    @property
    def scratch(self) -> str:
        """Shared folder for staged results: ``spark.checkpoint.dir`` when the session names one.

        Without that setting (a local session), a ``_scratch`` folder beside
        the tables is used, so staged data never lands on one machine's
        temporary disk.
        """
        shared = self.spark.conf.get("spark.checkpoint.dir", None) or self.spark.sparkContext.getCheckpointDir()
        if not shared:
            return os.path.join(self.root, "_scratch")
        # one area per table store, stable across sessions, so checkpoints and staged
        # results of different stores never meet
        store_id = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]
        return os.path.join(shared, "brewline", store_id)

    def stage(self, df: DataFrame, layer: str, name: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Writes a result to the scratch folder and reads it back, cutting its lineage.

        Each use has a folder of its own, so jobs that run at once never meet. ``cluster_by`` works as in
        :meth:`overwrite`; tables written from the staged rows keep their order.
        """
        path = os.path.join(self.scratch, "staging", layer, f"{name}-{uuid.uuid4().hex}")
        (df.sortWithinPartitions(*cluster_by) if cluster_by else df).write.parquet(path)
        return self.spark.read.parquet(path)

    def checkpoint_location(self, name: str) -> str:
        """Checkpoint folder of a streaming query, in the scratch folder."""
        return os.path.join(self.scratch, "streams", name)
