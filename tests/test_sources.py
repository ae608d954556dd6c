"""Raw file readers reproduce the landed rows exactly (round trips through real files)."""

from __future__ import annotations

import gzip
import io
import json
import os
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import functions as F

from brewline.plans.silver import BILLING_FIELDS
from brewline.sources import files, workbooks
from tests.compare import normalise
from tests.conftest import data_dir


def _rows(df, cols):
    return normalise(tuple(r) for r in df.select(*cols).collect())


def test_delimited_files_with_two_layouts_and_gzip(spark, scratch_dir):
    src = pd.read_parquet(os.path.join(data_dir("sf0.001"), "billing_lines.parquet"))
    src = src[src["_rescued_data"].isna()]
    root = os.path.join(scratch_dir, "billing")
    old_layout = [c for c in BILLING_FIELDS if c not in ("ZZLOYALTY_ID", "ZZPROMO_CODE")]
    # a reordered layout: the optional fields first, then the rest reversed
    new_layout = ["ZZPROMO_CODE", "ZZLOYALTY_ID"] + list(reversed(old_layout))
    for i, (day, part) in enumerate(src.groupby("ingest_date")):
        folder = os.path.join(root, f"ingest_date={day}")
        os.makedirs(folder, exist_ok=True)
        layout = new_layout if str(day) >= "2024-01-01" else old_layout
        text = "|".join(layout) + "\n" + "".join(
            "|".join("" if v is None else str(v) for v in row) + "\n" for row in part[layout].itertuples(index=False))
        name = os.path.join(folder, f"sd_billing_{i}.csv")
        if i % 3 == 0:
            with gzip.open(name + ".gz", "wt", encoding="utf-8") as f:
                f.write(text)
        else:
            with open(name, "w", encoding="utf-8") as f:
                f.write(text)
    census = files.header_census(spark, os.path.join(root, "*", "*"))
    assert census.count() == 2
    got = files.read_delimited(spark, os.path.join(root, "*", "*"), base_path=root)
    assert not [r for r in got.select("VBELN", "_rescued_data").collect() if r._rescued_data is not None]
    # the writer turned NULL into an empty field, which the reader gives back as NULL
    expected = src[list(BILLING_FIELDS)].replace({"": None})
    want = normalise(tuple(None if pd.isna(v) else v for v in r) for r in expected.itertuples(index=False))
    assert _rows(got, BILLING_FIELDS) == want
    assert got.select("ingest_date").distinct().count() == src["ingest_date"].nunique()


def test_quoted_csv_keeps_quotes_commas_and_spaces(spark, scratch_dir):
    src = pd.read_parquet(os.path.join(data_dir("odd"), "customer_master.parquet")).drop(columns=["source_file"])
    path = os.path.join(scratch_dir, "kna1.csv")
    spark.createDataFrame(src).coalesce(1).write.option("header", "true").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    got = files.read_quoted_csv(spark, path, columns=list(src.columns))
    want = normalise(tuple(None if pd.isna(v) else v for v in r) for r in src.itertuples(index=False))
    assert _rows(got, list(src.columns)) == want


def test_json_documents_keep_nesting(spark, scratch_dir):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "weather_docs.parquet")).drop("source_file")
    folder = os.path.join(scratch_dir, "weather")
    os.makedirs(folder)
    for i, row in enumerate(docs.collect()):
        with open(os.path.join(folder, f"doc_{i}.json"), "w") as f:
            json.dump(row.asDict(recursive=True), f, indent=2)
    got = files.read_json_documents(spark, folder, schema=docs.schema)
    assert got.count() == docs.count()
    total = got.agg(F.sum(F.coalesce(F.size("observations"), F.lit(0)))).first()[0]
    assert total == docs.agg(F.sum(F.coalesce(F.size("observations"), F.lit(0)))).first()[0]


def test_rescued_records_keep_raw_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders.jsonl")
    # made-up order lines for the test; the second is cut short on purpose
    with open(path, "w") as f:
        f.write('{"orderId":"A","lines":[{"sku":"1","qty":2}]}\n{"orderId":"B","li\n')
    got = files.read_with_rescue(spark, path, "json", ["orderId", "lines"]).orderBy("orderId").collect()
    rescued = [r for r in got if r._rescued_data is not None]
    assert len(got) == 2 and len(rescued) == 1
    assert rescued[0]._rescued_data == '{"orderId":"B","li'
    assert [r for r in got if r.orderId == "A"][0].lines == '[{"sku":"1","qty":2}]'


def _xlsx(rows: list[list[str | None]]) -> bytes:
    """A minimal workbook: the first sheet holds the rows (None is an empty cell, [] a blank row)."""
    strings: list[str] = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if c % 2 == 0:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        if cells:
            sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}'
                   f"</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_round_trip_the_grid(spark, scratch_dir):
    grid = pd.read_parquet(os.path.join(data_dir("sf0.01"), "distributor_sheets.parquet"))
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    cols = [f"col_{i:02d}" for i in range(7)]
    names = {}
    for i, (name, part) in enumerate(grid.groupby("file_name")):
        part = part.sort_values("sheet_row")
        last = int(part["sheet_row"].max())
        by_row = {int(r.sheet_row): [None if pd.isna(getattr(r, c)) else getattr(r, c) for c in cols]
                  for r in part.itertuples()}
        rows = [by_row.get(n, [None] * 7) for n in range(1, last + 1)]
        path = os.path.join(folder, f"book_{i}.xlsx")
        with open(path, "wb") as f:
            f.write(_xlsx(rows))
        names[os.path.basename(path)] = name
    got = workbooks.read_workbooks(spark, os.path.join(folder, "*.xlsx")).toPandas()
    got["file_name"] = got["file_name"].map(lambda p: names[os.path.basename(p)])
    key = ["file_name", "sheet_row"]
    # trailing blank rows are not stored in a sheet, so compare up to each sheet's last used row
    used = grid[grid[cols].notna().any(axis=1)].groupby("file_name")["sheet_row"].max()
    want = grid[grid["sheet_row"] <= grid["file_name"].map(used)]
    a = got.sort_values(key).reset_index(drop=True)[key + cols]
    b = want.sort_values(key).reset_index(drop=True)[key + cols]
    assert a.astype(object).where(a.notna(), None).values.tolist() == b.astype(object).where(b.notna(), None).values.tolist()


def test_a_wide_sheet_keeps_all_its_cells(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wide.xlsx")
    with open(path, "wb") as f:
        f.write(_xlsx([["a"], [str(i) for i in range(9)]]))
    first, second = workbooks.read_workbooks(spark, path).orderBy("sheet_row").collect()
    assert list(second)[2:] == [str(i) for i in range(9)]
    assert list(first)[2:] == ["a", *[None] * 8]


def test_archives_expand_nested_zips(spark, scratch_dir):
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as z:
        z.writestr("mara/mara_full.csv", "MATNR,MAKTX\n1001,Beer\n")
    outer = os.path.join(scratch_dir, "landing.zip")
    with zipfile.ZipFile(outer, "w") as z:
        z.writestr("kna1/kna1.csv", "KUNNR\n0001\n")
        z.writestr("nested/more.zip", inner.getvalue())
    got = {r.member: r for r in workbooks.expand_archives(spark, outer).collect()}
    assert set(got) == {"kna1/kna1.csv", "nested/more.zip!/mara/mara_full.csv"}
    assert bytes(got["nested/more.zip!/mara/mara_full.csv"].content) == b"MATNR,MAKTX\n1001,Beer\n"
    shallow = workbooks.expand_archives(spark, outer, max_depth=1).collect()
    assert {r.member for r in shallow} == {"kna1/kna1.csv", "nested/more.zip"}


def test_landing_inventory_counts_files_and_bytes(spark, scratch_dir):
    for sub, n in (("a", 2), ("b", 3)):
        os.makedirs(os.path.join(scratch_dir, "land", sub))
        for i in range(n):
            with open(os.path.join(scratch_dir, "land", sub, f"f{i}.txt"), "w") as f:
                f.write("x" * (i + 1))
    inv = {r.folder.rsplit("/", 1)[-1]: (r.files, r.bytes) for r in
           files.landing_inventory(spark, os.path.join(scratch_dir, "land")).collect()}
    assert inv == {"a": (2, 3), "b": (3, 6)}


def test_delimited_files_with_escaped_names_and_without_lines(spark, scratch_dir):
    # made-up extract files: names that paths escape, one empty file, and one that is long after its header
    bodies = {"a b+c%20d.csv": "X|Y\r\n1|2\r\n", "empty.csv": "", "long.csv": "Y|X\n" + "4|3\n" * 300_000}
    for name, body in bodies.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(body)
    got = files.read_delimited(spark, scratch_dir)
    assert {tuple(r) for r in got.groupBy("X", "Y").count().collect()} == {("1", "2", 1), ("3", "4", 300_000)}
    assert {r.header: r.files for r in files.header_census(spark, scratch_dir).collect()} == {"X|Y": 1, "Y|X": 1}


def test_header_census_counts_files_per_layout(spark, scratch_dir):
    root = os.path.join(scratch_dir, "feed")
    os.makedirs(root)
    # made-up extract files: two layouts, one of them also gzip-compressed
    layouts = {"A|B|C": 3, "C|A|B|D": 2}
    n = 0
    for header, count in layouts.items():
        for _ in range(count):
            body = header + "\n1|2|3\n"
            if n % 2:
                with gzip.open(os.path.join(root, f"f{n}.csv.gz"), "wt") as f:
                    f.write(body)
            else:
                with open(os.path.join(root, f"f{n}.csv"), "w") as f:
                    f.write(body)
            n += 1
    got = {r.header: (r.header_length, r.files) for r in files.header_census(spark, os.path.join(root, "*")).collect()}
    assert got == {h: (len(h), c) for h, c in layouts.items()}
