"""Readers of landing files, on small files written here."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from cardlake.sources.workbooks import read_blacklist_workbooks, read_terminal_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook; sheet XML bodies are given, strings are shared."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, name in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f"<workbook {_NS} {_R}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="worksheet"/>'
            for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {_PKG}>{rels}</Relationships>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{items}</sst>")
    return buf.getvalue()


def test_terminal_workbook_named_sheet_only(spark):
    folder = tempfile.mkdtemp(prefix="cardlake-test-")
    shared = ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "T00001", "POS", "Белогорск",
              "ул. Новая, д. 1" + "x" * 70]
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCD"))
    row2 = '<c r="A2" t="s"><v>4</v></c><c r="B2" t="s"><v>5</v></c><c r="C2" t="s"><v>6</v></c><c r="D2" t="s"><v>7</v></c>'
    # Sparse row: the type cell is missing and the address is empty.
    row3 = '<c r="A3" t="inlineStr"><is><t>007000</t></is></c><c r="C3" t="inlineStr"><is><t>Город</t></is></c>'
    sheet = f'<row r="1">{header}</row><row r="2">{row2}</row><row r="3">{row3}</row>'
    other = '<row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row><row r="2"><c r="A2"><v>5</v></c></row>'
    with open(os.path.join(folder, "terminals_02062022.xlsx"), "wb") as f:
        f.write(_workbook({"notes": other, "terminals": sheet}, shared))
    with open(os.path.join(folder, "terminals_old.xlsx"), "wb") as f:
        f.write(_workbook({"terminals": sheet}, shared))
    got = sorted(tuple(r) for r in read_terminal_workbooks(spark, folder).collect())
    assert got == [
        ("007000", None, "Город", None, "terminals_02062022.xlsx", dt.date(2022, 6, 2)),
        ("T00001", "POS", "Белогорск", "ул. Новая, д. 1" + "x" * 70, "terminals_02062022.xlsx", dt.date(2022, 6, 2)),
    ]


def test_blacklist_workbook_dates(spark):
    folder = tempfile.mkdtemp(prefix="cardlake-test-")
    sheet = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>date</t></is></c><c r="B1" t="inlineStr"><is><t>passport_num</t></is></c></row>'
        '<row r="2"><c r="A2" s="1"><v>44713</v></c><c r="B2" t="inlineStr"><is><t>0005 012345</t></is></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><t>0005 012345</t></is></c></row>'
    )
    with open(os.path.join(folder, "passport_blacklist_05062022.xlsx"), "wb") as f:
        f.write(_workbook({"blacklist": sheet}, []))
    got = sorted(read_blacklist_workbooks(spark, folder).collect(), key=lambda r: str(r[1]))
    assert [tuple(r) for r in got] == [
        ("0005 012345", dt.date(2022, 6, 1), "passport_blacklist_05062022.xlsx", dt.date(2022, 6, 5)),
        ("0005 012345", None, "passport_blacklist_05062022.xlsx", dt.date(2022, 6, 5)),
    ]
