"""Spreadsheet workbooks (.xlsx) read as tables, decoded on the executors.

A folder of workbooks is loaded with Spark's ``binaryFile`` source and each
file is decoded by :func:`decode_first_sheet` inside ``mapInPandas``, so the
decoding is spread over the cluster, one task handling a batch of files.  A
workbook cannot be split, so parallelism is across files.

Only the first sheet of a workbook is read.  Its first row is the header;
columns are picked by header name (compared in normalised form, so
"CHARGE CODE" matches ``charge_code``).  Cells come out as text: shared and
inline strings as written, numbers without a spurious ``.0``.  Trimming and
blank-as-null are applied afterwards as Spark expressions.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargevol.functions.dates import iso_day
from chargevol.functions.text import blank_to_null, trim_ws
from chargevol.layouts import CDM_MASTER_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def normalise_name(name: str | None) -> str:
    """Header text in snake_case: lower case, runs of other characters as "_"."""
    return re.sub(r"[^0-9a-z]+", "_", (name or "").strip().lower()).strip("_")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheets use for control characters."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(node) -> str:
    """The node's text: its own and its rich-text runs', without phonetic guides (``rPh``)."""
    parts = node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return _unescape("".join(t.text or "" for t in parts))


def _number_text(raw: str) -> str:
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return raw


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet not found in the workbook relationships")


def decode_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (None for an absent cell)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{_MAIN}si")]
        sheet_xml = book.read(_first_sheet_path(book))
    rows: list[list[str | None]] = []
    for _, row in ElementTree.iterparse(io.BytesIO(sheet_xml)):
        if row.tag != f"{_MAIN}row":
            continue
        row_number = int(row.get("r") or len(rows) + 1)
        while len(rows) < row_number - 1:
            rows.append([])
        cells: list[str | None] = []
        for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = _CELL_REF.match(cell.get("r") or "")
            col = _column_index(ref.group(1)) if ref else pos
            kind = cell.get("t", "n")
            value_node = cell.find(f"{_MAIN}v")
            raw = value_node.text if value_node is not None else None
            if kind == "s":
                text = shared[int(raw)] if raw is not None else None
            elif kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                text = _text_of(node) if node is not None else None
            elif kind == "b":
                text = None if raw is None else ("TRUE" if raw == "1" else "FALSE")
            elif kind in ("str", "e"):
                text = raw
            else:
                text = None if raw is None else _number_text(raw)
            while len(cells) < col:
                cells.append(None)
            if len(cells) == col:
                cells.append(text)
            else:
                cells[col] = text
        rows.append(cells)
        row.clear()
    return rows


def _decoder(columns: Sequence[str], by_position: bool):
    wanted = [normalise_name(c) for c in columns]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {"source_file": [], "sheet_row": []}
            for c in columns:
                out[c] = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [normalise_name(h) for h in rows[0]]
                if by_position:
                    if len(header) < len(columns):
                        raise ValueError(
                            f"workbook {path} has {len(header)} columns, expected {len(columns)}"
                        )
                    positions = list(range(len(columns)))
                else:
                    missing = [c for c, w in zip(columns, wanted) if w not in header]
                    if missing:
                        raise ValueError(f"workbook {path} lacks the columns {missing}")
                    positions = [header.index(w) for w in wanted]
                # Blank rows inside the data are rows of missing values; blank
                # rows after the last filled one are sheet padding.
                last = max(
                    (i for i, cells in enumerate(rows) if any(v is not None for v in cells)),
                    default=0,
                )
                for number, cells in enumerate(rows[1 : last + 1], start=2):
                    out["source_file"].append(path)
                    out["sheet_row"].append(number)
                    for c, p in zip(columns, positions):
                        out[c].append(cells[p] if p < len(cells) else None)
            yield pd.DataFrame(out)

    return decode


def read_workbooks(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    glob: str = "*.xlsx",
    by_position: bool = False,
) -> DataFrame:
    """Raw cell texts of the named columns of every workbook under ``path``.

    One row per non-empty data row, with ``source_file`` and ``sheet_row``.
    Columns are found by header name, or with ``by_position`` taken from the
    first columns in order whatever their header says.
    """
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(_decoder(list(columns), by_position), schema)


def read_workbook_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    glob: str = "*.xlsx",
    by_position: bool = False,
) -> DataFrame:
    """All workbooks under ``path`` as one all-text table.

    Each cell is trimmed of outer white space and a blank cell is null, as a
    workbook reader presents it.
    """
    raw = read_workbooks(spark, path, columns, glob, by_position)
    return raw.select(*[blank_to_null(c).alias(c) for c in columns])


def read_mapping_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Two-column mapping workbooks as ``(lookup, key_value, mapped_value)``.

    ``lookup`` is the workbook's file name without its extension; the first
    and second columns are the key and the mapped value, trimmed, blank as null.
    """
    raw = read_workbooks(spark, path, ("key_value", "mapped_value"), glob, by_position=True)
    stem = F.regexp_extract(F.col("source_file"), r"([^/]+?)(\.[^./]*)?$", 1)
    return raw.select(
        F.url_decode(stem).alias("lookup"),
        blank_to_null("key_value").alias("key_value"),
        blank_to_null("mapped_value").alias("mapped_value"),
    )


def read_typed_cdm(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Charge-master workbooks with declared types (see :func:`typed_cdm`)."""
    return typed_cdm(read_workbooks(spark, path, CDM_MASTER_COLUMNS, glob))


def typed_cdm(cdm_text: DataFrame) -> DataFrame:
    """The charge master with declared types: price a double, effective date a date.

    A price is a plain decimal number (optional minus, digits, optional point
    and fraction); an effective date a real YYYY-MM-DD day; anything else is
    null.  Codes stay text, so leading zeros survive.
    """
    price = trim_ws("unit_price")
    cols = []
    for c in CDM_MASTER_COLUMNS:
        if c == "unit_price":
            cols.append(
                F.when(price.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), price.try_cast("double")).alias(c)
            )
        elif c == "effective_date":
            cols.append(iso_day(trim_ws(c)).alias(c))
        else:
            cols.append(blank_to_null(c).alias(c))
    return cdm_text.select(*cols)


# The decoder runs in executors' Python workers.  Ship it with the task by
# value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
