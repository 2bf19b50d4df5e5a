"""Spreadsheet (.xlsx) folders read as rows of text cells.

Files are listed by Spark's ``binaryFile`` source and decoded in parallel,
one file per task at most, with the standard library's zip and XML readers.
Numbers and strings become text; other cells become ''. The first row of a
sheet sets the width of all its rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKBOOK_ROWS = "file string, sheet string, row_index int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")].lstrip("/")
        out.append((sheet.get("name"), target if target.startswith("xl/") else "xl/" + target))
    return out


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return ""
    if kind == "s":
        return shared[int(value.text)]
    if kind in ("n", "str"):
        return value.text
    return ""


def read_workbook(name: str, content: bytes) -> list[tuple[str, str, int, list[str]]]:
    """Rows ``(file, sheet, row_index, cells)`` of every sheet of one workbook."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        for sheet_name, part in _sheets(book):
            root = ElementTree.fromstring(book.read(part))
            sheet = []
            for index, row in enumerate(root.iter(f"{_MAIN}row")):
                cells: dict[int, str] = {}
                for position, cell in enumerate(row.iter(f"{_MAIN}c")):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else position] = _cell_text(cell, shared)
                sheet.append((index, cells))
            width = max((max(cells) + 1 for _, cells in sheet if cells), default=0)
            rows.extend((name, sheet_name, index, [cells.get(i, "") for i in range(width)]) for index, cells in sheet)
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            out.extend(read_workbook(path.rsplit("/", 1)[-1], bytes(content)))
        yield pd.DataFrame(out, columns=["file", "sheet", "row_index", "cells"])


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every ``.xlsx`` file under ``folder`` as text-cell rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    # Spread files over tasks by path so many workbooks decode in parallel.
    return files.repartition(F.col("path")).mapInPandas(_decode_batches, WORKBOOK_ROWS)
