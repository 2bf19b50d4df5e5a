"""Readers and writers round-trip small hand-built tables (made up for the tests)."""

import io
import os
import uuid
import zipfile

from tidewater.sources import wide_column
from tidewater.sources.catalog import save_as_table, scan_catalog_table
from tidewater.sources.files import compact_text_files, scan_csv_schema, write_delimited
from tidewater.sources.workbooks import scan_workbooks


def test_wide_column_newest_version_wins(spark, scratch):
    table = os.path.join(scratch, "cells")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    second = spark.createDataFrame([("a", 5)], "word string, count long")
    wide_column.put_cells(wide_column.to_cells(first, "word", "info", ["count"], 1), table)
    wide_column.put_cells(wide_column.to_cells(second, "word", "info", ["count"], 2), table)
    got = {(r.row_key, r.family, r.qualifier): r.value for r in wide_column.scan_latest(spark, table).collect()}
    assert got == {("a", "info", "count"): "5", ("b", "info", "count"): "2"}


def test_catalog_round_trip_replaces_table(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, v string")
    save_as_table(df, "roundtrip_db", "t", os.path.join(scratch, "t1"))
    save_as_table(df.where("id = 1"), "roundtrip_db", "t", os.path.join(scratch, "t2"))
    assert [tuple(r) for r in scan_catalog_table(spark, "roundtrip_db", "t").collect()] == [(1, "x")]


def test_delimited_round_trip_with_declared_schema(spark, scratch):
    folder = os.path.join(scratch, "tsv")
    df = spark.createDataFrame([("1", "2", 3.5, 100), ("7", None, None, None)],
                               "userId string, movieId string, rating double, timestamp bigint")
    write_delimited(df, folder, sep="\t")
    back = scan_csv_schema(spark, folder, df.schema, sep="\t")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_compaction_keeps_every_line(spark, scratch):
    src = os.path.join(scratch, "small")
    for i, lines in enumerate([["a", "", "a"], ["  ", "b\r"], ["c"]]):
        os.makedirs(f"{src}/f{i}")
        with open(f"{src}/f{i}/part.txt", "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    out = compact_text_files(spark, src, os.path.join(scratch, "big"), 1)
    assert sorted(r.line for r in out.collect()) == sorted(["a", "", "a", "  ", "b", "c"])
    files = [f for f in os.listdir(os.path.join(scratch, "big")) if f.startswith("part-")]
    assert len(files) == 1


def _tiny_workbook() -> bytes:
    # A made-up two-sheet workbook: shared strings, numbers and an inline string.
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="one" sheetId="1" r:id="rId1"/><sheet name="two" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>name</t></si><si><t>qty</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="inlineStr"><is><t>tea</t></is></c><c r="B2"><v>3</v></c></row>'
                   '<row r="3"><c r="B3"><v>4.5</v></c><c r="C3" t="b"><v>1</v></c></row>'
                   "</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_become_text_rows(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name in ("x.xlsx", "y.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_tiny_workbook())
    got = sorted((r.file, r.sheet, r.row_index, tuple(r.cells)) for r in scan_workbooks(spark, folder).collect())
    per_book = [("one", 0, ("name", "qty", "")), ("one", 1, ("tea", "3", "")), ("one", 2, ("", "4.5", "")),
                ("two", 0, ("7",))]
    assert got == sorted((f, *row) for f in ("x.xlsx", "y.xlsx") for row in per_book)
