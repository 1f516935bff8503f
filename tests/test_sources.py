"""CSV feeds and workbooks: exact round trips through the readers."""

from __future__ import annotations

import os
import zipfile

import pyarrow as pa
import pytest

from ledgermatch.sources import csv_feeds, sinks, workbooks
from tests.builders import gl_rows


def test_gl_csv_round_trip(spark, scratch):
    # Made-up lines: quotes, commas, a multi-line remark, blanks and a bad amount.
    gl = gl_rows(spark, [
        {"entity_id": "007", "cash_amt": "-1.50", "trade_remarks_1": 'say "hi", then\nleave', "trans_num": "T1",
         "feed_file_name": "F1"},
        {"entity_id": " 9 ", "cash_amt": "1,000.00", "trade_remarks_1": "", "feed_file_name": "F1"},
        {"entity_id": None, "cash_amt": None, "feed_file_name": "F1"},
    ])
    path = os.path.join(scratch, "gl_csv")
    sinks.write_csv(csv_feeds.to_display(gl, csv_feeds.GL_HEADINGS).coalesce(1), path)
    back = csv_feeds.read_gl(spark, path, mode="lenient")
    cols = [internal for _, internal in csv_feeds.GL_HEADINGS]
    got = sorted((tuple(r) for r in back.select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in gl.select(*cols).collect()), key=repr)
    assert got == want
    assert sorted(r["line_no"] for r in back.collect()) == [1, 2, 3]
    amounts = {r["entity_id"]: r["amount_value"] for r in back.collect()}
    assert str(amounts["007"]) == "-1.5000" and amounts[" 9 "] is None


def test_strict_read_fails_on_bad_amount(spark, scratch):
    gl = gl_rows(spark, [{"cash_amt": "NaN", "feed_file_name": "F1"}])
    path = os.path.join(scratch, "gl_csv")
    sinks.write_csv(csv_feeds.to_display(gl, csv_feeds.GL_HEADINGS), path)
    with pytest.raises(Exception, match="unreadable amount"):
        csv_feeds.read_gl(spark, path, mode="strict").collect()


def _workbook(path: str) -> None:
    """A workbook made up for the test: shared and inline text, numbers and a gap."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="NOSTRO_GL" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{office}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {main}><si><t>GL_NUMBER</t></si><si><t>x &amp; </t></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
        '<c r="B1" t="inlineStr"><is><t>GL_NAME</t></is></c><c r="C1" t="inlineStr"><is><t>DC_AMOUNT</t></is></c></row>'
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3"><v>1.5</v></c></row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)


def test_workbook_rows(spark, scratch):
    _workbook(f"{scratch}/book.xlsx")
    read = workbooks.read_workbook_rows(spark, scratch)
    got = sorted((r["sheet"], r["row_no"], tuple(r["cells"])) for r in read.collect())
    assert got == [("NOSTRO_GL", 1, ("GL_NUMBER", "GL_NAME", "DC_AMOUNT")), ("NOSTRO_GL", 3, (None, "x & ", "1.5"))]
    typed = workbooks.ledger_rows(read).collect()
    assert [(r["gl_number"], r["gl_name"], str(r["dc_amount"])) for r in typed] == [(None, "x & ", "1.50")]


def test_long_sheet_is_read_in_bounded_batches(tmp_path):
    _workbook(tmp_path / "book.xlsx")
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rows = 3 * workbooks.BATCH_ROWS + 1
    # A made-up sheet whose rows and cells have no positions of their own.
    sheet = f"<worksheet {main}><sheetData>" + "".join(f"<row><c><v>{n}</v></c></row>" for n in range(rows)) + "</sheetData></worksheet>"
    with zipfile.ZipFile(tmp_path / "book.xlsx") as old, zipfile.ZipFile(tmp_path / "long.xlsx", "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if "sheet1" in name else old.read(name))
    content = (tmp_path / "long.xlsx").read_bytes()
    files = pa.RecordBatch.from_pydict({"path": ["long"], "content": [content]})
    batches = list(workbooks._parse_batches(iter([files])))
    assert [b.num_rows for b in batches] == [workbooks.BATCH_ROWS] * 3 + [1]
    got = [r for b in batches for r in b.to_pylist()]
    assert [(r["row_no"], r["cells"]) for r in got] == [(n + 1, [str(n)]) for n in range(rows)]
    assert got[0]["headings"] is None and all(r["headings"] == ["0"] for r in got[1:])


def test_malformed_line_fails_the_check(spark, scratch):
    folder = os.path.join(scratch, "bad_csv")
    os.makedirs(folder)
    header = ",".join(f'"{d}"' for d, _ in csv_feeds.MAPPING_HEADINGS)
    # Made-up mapping file whose second line has too few fields.
    with open(os.path.join(folder, "map.csv"), "w") as out:
        out.write(header + "\n" + ",".join(["x"] * len(csv_feeds.MAPPING_HEADINGS)) + "\n" + "a,b\n")
    df = csv_feeds.read_mapping(spark, folder)
    with pytest.raises(Exception):
        csv_feeds.check_well_formed(df)


def test_packed_csv_files_are_read(spark, scratch):
    gl = gl_rows(spark, [{"entity_id": "007", "trade_remarks_1": "two\nlines", "feed_file_name": "F1"}])
    sinks.write_csv(csv_feeds.to_display(gl, csv_feeds.GL_HEADINGS), f"{scratch}/gl", "gzip")
    assert any(name.endswith(".csv.gz") for name in os.listdir(f"{scratch}/gl"))
    (line,) = csv_feeds.read_gl(spark, f"{scratch}/gl").collect()
    assert (line["entity_id"], line["trade_remarks_1"]) == ("007", "two\nlines")
