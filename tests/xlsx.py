"""A minimal workbook writer for tests: shared strings, numbers, sparse cells.

Cells are given per row as lists; None leaves the cell out, an int or float
is written as a number cell, text goes to the shared-string table.  The
sheet can be put behind a relationship id other than the usual one, and a
second sheet can be added, to check that readers follow the workbook's
relationships and read only the first sheet.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _sheet(rows, strings: list[str]) -> str:
    body = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_letters(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                strings.append(str(v))
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def workbook_bytes(rows, second_sheet=None) -> bytes:
    strings: list[str] = []
    sheets = [("data", "rId7", "worksheets/data.xml", _sheet(rows, strings))]
    if second_sheet is not None:
        sheets.append(("other", "rId8", "worksheets/other.xml", _sheet(second_sheet, strings)))
    shared = "".join(
        f'<si><t xml:space="preserve">{escape(s).replace(chr(13), "&#13;")}</t></si>' for s in strings
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>'
            + "".join(
                f'<sheet name="{n}" sheetId="{i}" r:id="{rid}"/>'
                for i, (n, rid, _, _) in enumerate(sheets, start=1)
            )
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}">'
            + "".join(f'<Relationship Id="{rid}" Target="{t}"/>' for _, rid, t, _ in sheets)
            + "</Relationships>",
        )
        for _, _, target, xml in sheets:
            z.writestr(f"xl/{target}", xml)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{shared}</sst>')
    return buf.getvalue()


def write_workbook(path: str, rows, second_sheet=None) -> str:
    with open(path, "wb") as fh:
        fh.write(workbook_bytes(rows, second_sheet))
    return path
