"""CSV round trips, encoding detection, workbook decoding and the run store."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from lapsekit.sources import csv as csv_io
from lapsekit.sources.workbooks import decoder, read_workbooks

# Made-up purchase rows with awkward text: quotes, commas, line breaks, blanks, accents.
ROWS = [
    ("TXN1", " CUST1", datetime(2024, 1, 1, 10, 30, 0, 123456), 10.5, 'Mug "large", blue'),
    ("TXN2", "cust2 ", datetime(2024, 2, 29), 0.0, "Café\nset"),
    ("TXN3", "CUST3", datetime(2024, 3, 1), 1e6, None),
    ("TXN4", "CUST4", datetime(2024, 3, 2), 2.25, ""),
]
SCHEMA = "transaction_id string, customer_id string, transaction_date timestamp_ntz, amount double, product_name string"


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    csv_io.write_csv(df, path)
    back = sorted(tuple(r) for r in csv_io.read_transactions_export(spark, path).collect())
    assert back == sorted(ROWS)


def test_csv_files_stay_small_enough_for_one_task(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    csv_io.write_csv(spark.createDataFrame(ROWS, SCHEMA).coalesce(1), path, file_rows=2)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 2
    assert sorted(tuple(r) for r in csv_io.read_transactions_export(spark, path).collect()) == sorted(ROWS)


def test_encoding_detected_per_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "transaction_id,product_name\nTXN1,Café Mug\n"
    with open(os.path.join(folder, "a_utf8.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    with open(os.path.join(folder, "b_latin1.csv"), "w", encoding="latin-1") as fh:
        fh.write(text)
    paths = [os.path.join(folder, n) for n in ("a_utf8.csv", "b_latin1.csv")]
    enc = {os.path.basename(r["file"]): r["encoding"] for r in csv_io.file_encodings(spark, paths).collect()}
    assert enc == {"a_utf8.csv": "UTF-8", "b_latin1.csv": "ISO-8859-1"}
    rows = csv_io.read_csv(spark, paths).select("product_name").collect()
    assert [r[0] for r in rows] == ["Café Mug", "Café Mug"]


def _xlsx(shared: bool) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    if shared:
        cells = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>' \
                '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>7.5</v></c></row>' \
                '<row r="3"><c r="B3"><v>1</v></c></row>'
        strings = f'<sst xmlns="{main}"><si><t>id</t></si><si><t>amount</t></si><si><t>C1</t></si></sst>'
    else:
        cells = '<row r="1"><c r="A1" t="inlineStr"><is><t>id</t></is></c><c r="B1" t="inlineStr"><is><t>amount</t></is></c></row>' \
                '<row r="2"><c r="A2" t="inlineStr"><is><t>C1</t></is></c><c r="B2"><v>7.5</v></c></row>' \
                '<row r="3"><c r="B3"><v>1</v></c></row>'
        strings = None
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
        if strings:
            z.writestr("xl/sharedStrings.xml", strings)
    return buf.getvalue()


def test_workbooks_decode_shared_and_inline_strings(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, shared in (("11", True), ("12", False)):
        with open(os.path.join(folder, f"{name}.xlsx"), "wb") as fh:
            fh.write(_xlsx(shared))
    rows = read_workbooks(spark, folder).select(
        F.regexp_extract("path", r"([0-9]+)\.xlsx$", 1).alias("f"), "row_no", "cells", "header"
    ).collect()
    got = sorted((r["f"], r["row_no"], tuple(r["cells"]), tuple(r["header"])) for r in rows)
    expected = []
    for f in ("11", "12"):
        expected += [(f, 1, ("C1", "7.5"), ("id", "amount")), (f, 2, (None, "1"), ("id", "amount"))]
    assert got == sorted(expected)


def test_long_workbooks_are_decoded_in_pieces():
    files = pd.DataFrame({"path": ["a.xlsx", "b.xlsx"], "content": [_xlsx(True), _xlsx(False)]})
    frames = list(decoder(rows_at_once=1)(iter([files])))
    assert [list(f.itertuples(index=False, name=None)) for f in frames] == [
        [(path, no, cells, ["id", "amount"])] for path in ("a.xlsx", "b.xlsx") for no, cells in ((1, ["C1", "7.5"]), (2, [None, "1"]))
    ]
