"""Spreadsheet workbooks (``.xlsx``), one uploaded file each.

A folder of workbooks is read with the ``binaryFile`` source and decoded in
a Pandas UDF: each task opens its workbooks with ``zipfile`` and parses the
first sheet's XML row by row, so files are decoded in parallel, no workbook
passes through the driver, and a long sheet is never unpacked as a whole. The first row is the header; every later row becomes
``row_no`` (its sheet row minus one) and ``cells`` (texts in column order,
empty cells as null, as wide as the header).
"""

from __future__ import annotations

import io
import itertools
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sheet rows that are decoded before they are handed on.
ROWS_AT_ONCE = 5_000

ROW_SCHEMA = "path string, row_no int, cells array<string>, header array<string>"


def decoder(rows_at_once: int = ROWS_AT_ONCE):
    """The ``mapInPandas`` function that decodes workbooks, in frames of at most ``rows_at_once`` rows.

    Everything it needs is defined inside, so the function travels to the
    tasks as one self-contained closure.
    """
    _MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    _REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    _PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
    _CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


    def _column_index(letters: str) -> int:
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n - 1


    def _first_sheet_path(z: zipfile.ZipFile) -> str:
        try:
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
            rid = sheet.get(f"{_REL}id")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.findall(f"{_PKG_REL}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target").lstrip("/")
                    return target if target.startswith("xl/") else f"xl/{target}"
        except KeyError:
            pass
        return "xl/worksheets/sheet1.xml"


    def _elements(stream, tag: str):
        """The elements with this tag, one at a time; those before it are dropped."""
        parents = []
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == tag:
                yield element
                if parents:
                    parents[-1].clear()


    def _shared_strings(z: zipfile.ZipFile) -> list[str]:
        try:
            stream = z.open("xl/sharedStrings.xml")
        except KeyError:
            return []
        with stream:
            return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in _elements(stream, f"{_MAIN}si")]


    def sheet_rows(content: bytes):
        """``(sheet row number, {column index: text})`` of the first sheet, row by row."""
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            shared = _shared_strings(z)
            with z.open(_first_sheet_path(z)) as sheet:
                for row in _elements(sheet, f"{_MAIN}row"):
                    cells: dict[int, str] = {}
                    for c in row.findall(f"{_MAIN}c"):
                        m = _CELL_REF.match(c.get("r", ""))
                        if not m:
                            continue
                        kind = c.get("t")
                        if kind == "inlineStr":
                            text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                        else:
                            v = c.find(f"{_MAIN}v")
                            text = None if v is None else (v.text or "")
                            if kind == "s" and text is not None:
                                text = shared[int(text)]
                        if text is not None and text != "":
                            cells[_column_index(m.group(1))] = text
                    yield int(row.get("r")), cells


    def _data_rows(path: str, content: bytes):
        rows = sheet_rows(content)
        header_no, header_cells = next(rows, (0, {}))
        width = max(header_cells) + 1 if header_cells else 0
        header = [header_cells.get(i) for i in range(width)]
        for r, cells in rows:
            yield path, r - header_no, [cells.get(i) for i in range(width)], header


    def _decode(batches):
        for pdf in batches:
            rows = (row for path, content in zip(pdf["path"], pdf["content"]) for row in _data_rows(path, content))
            while out := list(itertools.islice(rows, rows_at_once)):
                yield pd.DataFrame(out, columns=["path", "row_no", "cells", "header"])

    return _decode


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of the first sheet of every ``.xlsx`` in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInPandas(decoder(), ROW_SCHEMA)


def workbook_name(path_col: str = "path"):
    """The file name without folder and suffix."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)\.xlsx$", 1)
