"""Spreadsheet workbooks (``.xlsx``) decoded on the executors.

An ``.xlsx`` file is a zip of XML parts.  ``read_sheet`` lists the workbooks
with Spark's ``binaryFile`` source and decodes each one inside
``mapInArrow``: it finds the named sheet through the workbook's relationship
part, reads shared and inline strings, numbers, booleans and date serials, and
emits one row per sheet row below the header, cells bound by position.  Every
workbook is decoded by one task; many workbooks spread over many tasks.  Only
the Python standard library is needed.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import business_date

# The decoder runs in Python workers; ship this module's functions by value so
# executors need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Spreadsheet day 0 for date serials (the 1900 date system).
_SERIAL_EPOCH = dt.date(1899, 12, 30)

TERMINAL_SHEET = "terminals"
TERMINAL_FILE_GLOB = "terminals_*.xlsx"
TERMINAL_FILE_NAME = r"^terminals_\d{8}\.xlsx$"
TERMINAL_CELLS = [("terminal_id", "string"), ("terminal_type", "string"), ("terminal_city", "string"),
                  ("terminal_address", "string")]

BLACKLIST_SHEET = "blacklist"
BLACKLIST_FILE_GLOB = "passport_blacklist_*.xlsx"
BLACKLIST_FILE_NAME = r"^passport_blacklist_\d{8}\.xlsx$"
BLACKLIST_CELLS = [("entry_date", "date"), ("passport_num", "string")]


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _cell_value(c: ET.Element, shared: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return v.text == "1"
    return float(v.text)


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return str(value)


def _as_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, float):
        return _SERIAL_EPOCH + dt.timedelta(days=int(value))
    return dt.date.fromisoformat(str(value)[:10])


def decode_sheet(content: bytes, sheet: str, cells: list[tuple[str, str]]) -> list[list]:
    """Rows below the header of ``sheet``, as lists of typed cell values by position."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return []
        shared = _shared_strings(z)
        rows: dict[int, dict[int, object]] = {}
        for _, el in ET.iterparse(io.BytesIO(z.read(part))):
            if el.tag != f"{_MAIN}c":
                continue
            m = _CELL_REF.match(el.get("r", ""))
            if not m:
                continue
            col, row = _column_index(m.group(1)), int(m.group(2))
            if col < len(cells):
                rows.setdefault(row, {})[col] = _cell_value(el, shared)
            el.clear()
    out = []
    for r in sorted(rows)[1:]:
        values = rows[r]
        typed = []
        for i, (_, kind) in enumerate(cells):
            v = values.get(i)
            if kind == "date":
                typed.append(_as_date(v))
            else:
                text = _as_text(v)
                typed.append(None if text == "" else text)
        out.append(typed)
    return out


def _arrow_type(kind: str) -> pa.DataType:
    return pa.date32() if kind == "date" else pa.string()


def read_sheet(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    file_name_pattern: str,
    sheet: str,
    cells: list[tuple[str, str]],
) -> DataFrame:
    """One row per sheet row below the header of every matching workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    return decode_files(files, file_name_pattern, sheet, cells)


def decode_files(files: DataFrame, file_name_pattern: str, sheet: str, cells: list[tuple[str, str]]) -> DataFrame:
    """Decode workbooks given as ``binaryFile`` rows (``path``, ``content``), batch or stream."""
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    files = files.where(F.col("file_name").rlike(file_name_pattern))
    names = [n for n, _ in cells]
    arrow_schema = pa.schema([(n, _arrow_type(k)) for n, k in cells] + [("file_name", pa.string())])
    spark_schema = ", ".join(f"{n} {k}" for n, k in cells) + ", file_name string"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content").to_pylist()):
                rows = decode_sheet(content, sheet, cells)
                columns = [[r[i] for r in rows] for i in range(len(names))] + [[name] * len(rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(col, type=t.type) for col, t in zip(columns, arrow_schema)], schema=arrow_schema
                )

    decoded = files.mapInArrow(decode, spark_schema)
    return decoded.withColumn("business_date", business_date("file_name"))


def read_terminal_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of sheet ``terminals`` of every ``terminals_DDMMYYYY.xlsx`` in ``folder``."""
    return read_sheet(spark, folder, TERMINAL_FILE_GLOB, TERMINAL_FILE_NAME, TERMINAL_SHEET, TERMINAL_CELLS)


def read_blacklist_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of sheet ``blacklist`` of every ``passport_blacklist_DDMMYYYY.xlsx`` in ``folder``."""
    df = read_sheet(spark, folder, BLACKLIST_FILE_GLOB, BLACKLIST_FILE_NAME, BLACKLIST_SHEET, BLACKLIST_CELLS)
    return df.select("passport_num", "entry_date", "file_name", "business_date")
