"""Consolidated-ledger workbooks (``.xlsx``), read by the folder.

The folder is listed as binary files, and each task reads whole workbooks (a
zip of XML parts). Sheets are unpacked and parsed as a stream and go on in
batches of a few thousand rows, so however long a sheet is, a task holds only
the packed file, its table of shared texts and one batch. A workbook can't be
split, so the job scales with the number of files, which are spread over tasks.

Values only: shared strings, inline strings, numbers (as written), booleans
and formula results; styles and dates stay as their stored text or serial
numbers.
"""

from __future__ import annotations

import io
import itertools
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t"))

# Parsing runs in Python workers. Ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "path string, sheet string, row_no bigint, cells array<string>, headings array<string>"
BATCH_ROWS = 4096

# Display headings of the consolidated ledger and their internal names.
LEDGER_HEADINGS = {
    "GL_NUMBER": "gl_number",
    "GL_NAME": "gl_name",
    "SOURCE": "source",
    "EXECUTION_DATE_TIME": "execution_date_time",
    "CURRENCY": "currency",
    "EXECUTION_STATEMENTDATE": "execution_statementdate",
    "DC_AMOUNT": "dc_amount",
    "Dr/Cr Ind": "dr_cr_ind",
    "Total Debit": "total_debit",
    "Total Credit": "total_credit",
    "CARRY_FORWARD": "carry_forward",
    "MATCHING_STATUS": "matching_status",
    "AGEING": "ageing",
    "Sierra Account Numbers": "sierra_account_numbers",
    "Account_Number": "account_number",
    "Value Date": "value_date",
}


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    if len(node) == 1 and node[0].tag == _TEXT:  # unformatted text, by far the most common
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The part's elements named ``tag``, one at a time; each is dropped before the next is read."""
    with book.open(part) as stream:
        parents, inside = [], False
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if inside:
                if element.tag == tag and event == "end":
                    inside = False
                    yield element
                    parents[-1].remove(element)
            elif event == "end":
                parents.pop()
            elif element.tag == tag:
                inside = True
            else:
                parents.append(element)


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        return None if node is None else _text(node)
    value = cell.find(_VALUE)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return {"1": "TRUE"}.get(value.text, "FALSE") if kind == "b" else value.text


def parse_workbook(data: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Yield (sheet name, row number, cell texts) for every row of every sheet.

    Rows and cells without a position of their own follow the one before them.
    """
    columns: dict[str, int] = {}
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(item) for item in _elements(book, "xl/sharedStrings.xml", f"{{{_NS['m']}}}si")]
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        for sheet in workbook.findall("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            row_no = 0
            for row in _elements(book, target if target.startswith("xl/") else f"xl/{target}", _ROW):
                row_no = int(row.get("r") or row_no + 1)
                cells: list[str | None] = []
                for cell in row.findall(_CELL):
                    if place := cell.get("r"):
                        letters = place.rstrip("0123456789")
                        if letters not in columns:
                            columns[letters] = _column_index(letters)
                        if columns[letters] > len(cells):
                            cells.extend([None] * (columns[letters] - len(cells)))
                    cells.append(_cell_text(cell, shared))
                yield sheet.get("name"), row_no, cells


def _with_headings(rows: Iterator[tuple[str, int, list[str | None]]]) -> Iterator[tuple]:
    """Adds the cells of each sheet's first row to all rows after it."""
    current, headings = None, None
    for sheet, row_no, cells in rows:
        if sheet == current:
            yield sheet, row_no, cells, headings
        else:
            current, headings = sheet, cells
            yield sheet, row_no, cells, None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = _with_headings(parse_workbook(content.as_py()))
            while chunk := list(itertools.islice(rows, BATCH_ROWS)):
                sheets, numbers, cells, headings = zip(*chunk)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(chunk), pa.string()), pa.array(sheets, pa.string()),
                     pa.array(numbers, pa.int64()), pa.array(cells, texts), pa.array(headings, texts)],
                    names=["path", "sheet", "row_no", "cells", "headings"],
                )


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per sheet row of every workbook under ``folder``.

    ``headings`` repeats the sheet's first row on all rows after it, so that naming the
    cells takes no second read. It is null on the first row itself.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    # One task per file keeps a large workbook from sharing a task's memory.
    files = files.select("path", "content").repartition(F.col("path"))
    return files.mapInArrow(_parse_batches, ROW_SCHEMA)


def ledger_rows(rows: DataFrame, headings: dict[str, str] = LEDGER_HEADINGS) -> DataFrame:
    """Typed consolidated-ledger rows from workbook rows: the first row of each sheet
    holds the headings, the rest are data. Unknown headings are ignored and
    missing ones come out null."""
    typed = {
        "dc_amount": "decimal(18,2)",
        "total_debit": "decimal(18,2)",
        "total_credit": "decimal(18,2)",
        "ageing": "double",
    }
    return rows.where(F.col("headings").isNotNull()).select(
        "path",
        "sheet",
        "row_no",
        *[
            F.get("cells", (F.array_position("headings", heading) - 1).cast("int")).try_cast(typed.get(name, "string")).alias(name)
            for heading, name in headings.items()
        ],
    )
