"""Workbooks (``.xlsx``) and zip archives as rows, decoded on the executors.

Both are binary containers that Spark has no reader for. A ``binaryFile``
scan hands each file to a task as bytes, and ``mapInPandas`` decodes it there
with the standard library (``zipfile``, ``xml.etree``), so the work spreads
over the cluster one file per row. One workbook or archive must fit in a
task's memory.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile, sheet: int) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    rid = sheets[sheet].get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet} has no part")


def decode_sheet(content: bytes, sheet: int = 0) -> list[tuple[int, dict[int, str]]]:
    """Rows of one worksheet as (1-based row number, {column index: cell text}), blank rows included."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        data = ElementTree.fromstring(zf.read(_first_sheet_path(zf, sheet)))
    rows: dict[int, dict[int, str]] = {}
    for row in data.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text_of(c.find("m:is", _NS))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else v.text
            if ref:
                cells[_column_index(ref.group(1))] = value
        rows[int(row.get("r"))] = cells
    last = max(rows, default=0)
    return [(r, rows.get(r, {})) for r in range(1, last + 1)]


def _decoder(width: int, sheet: int):
    def decode(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for row_no, cells in decode_sheet(bytes(content), sheet):
                    out.append([path, row_no] + [cells.get(i) for i in range(width)])
            cols = ["file_name", "sheet_row"] + [f"col_{i:02d}" for i in range(width)]
            yield pd.DataFrame(out, columns=cols)
    return decode


def _widths(sheet: int):
    def measure(batches):
        import pandas as pd

        for pdf in batches:
            yield pd.DataFrame({"width": [max((i + 1 for _, cells in decode_sheet(bytes(c), sheet) for i in cells), default=0)
                                          for c in pdf["content"]]})
    return measure


def read_workbooks(spark: SparkSession, glob: str, sheet: int = 0, width: int = 7) -> DataFrame:
    """A folder of workbooks as headerless text rows: file, 1-based sheet row and positional cells.

    Every cell is kept: there are at least ``width`` cell columns, and more where a sheet is wider. Empty cells
    read NULL; blank rows up to the last used row are kept.
    """
    files = spark.read.format("binaryFile").load(glob).select("path", "content")
    width = max(width, files.mapInPandas(_widths(sheet), "width int").agg(F.max("width")).first()[0] or 0)
    schema = "file_name string, sheet_row int, " + ", ".join(f"col_{i:02d} string" for i in range(width))
    return files.mapInPandas(_decoder(width, sheet), schema)


def _expand(max_depth: int):
    def members(archive: str, prefix: str, content: bytes, depth: int):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                data = zf.read(info)
                name = prefix + info.filename
                if info.filename.lower().endswith(".zip") and depth < max_depth:
                    yield from members(archive, name + "!/", data, depth + 1)
                else:
                    yield archive, name, len(data), data

    def expand(batches):
        import pandas as pd

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for member in members(path, "", bytes(content), 1):
                    yield pd.DataFrame([member], columns=["archive", "member", "size", "content"])
    return expand


def expand_archives(spark: SparkSession, glob: str, max_depth: int = 2) -> DataFrame:
    """Zip archives, including zips inside zips up to ``max_depth``, as one row per member file.

    A nested member's name is the path through its archives, joined by
    ``!/``. A task holds one member at a time.
    """
    files = spark.read.format("binaryFile").load(glob).select("path", "content")
    return files.mapInPandas(_expand(max_depth),
                             "archive string, member string, size long, content binary") \
        .withColumn("size", F.col("size").cast("bigint"))
