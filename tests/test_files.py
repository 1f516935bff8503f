"""Delivered CSV files, made up for the tests: columns by heading or by position, and both ways back."""

from __future__ import annotations

import csv
import os

import pytest

from ledgermatch.plans import files
from ledgermatch.sources import csv_feeds

GL = {"entity_id": "E1", "trans_num": "T1", "cash_amt": "5.00", "feed_file_name": "G1", "trade_remarks_1": 'a, "b"\r\nc '}
SWIFT = {"nostro_account": "001", "transation_reference": "T1", "amount": "-5", "feed_file_name": "S1", "information": "é\n"}
MAPPING = {"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD"}


def _write(path: str, headings, rows: list[dict], turned: bool = False, extra: tuple[str, ...] = ()) -> str:
    """One CSV file. Null fields are empty and unquoted, all others quoted."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    named = [*headings, *((c, c) for c in extra)]
    named = named[::-1] if turned else named
    with open(path, "w", encoding="utf-8", newline="") as out:
        for row in [{internal: display for display, internal in named}, *rows]:
            fields = (row.get(internal) for _, internal in named)
            out.write(",".join("" if f is None else '"' + f.replace('"', '""') + '"' for f in fields) + "\n")
    return os.path.dirname(path)


def test_columns_are_found_by_heading_in_every_file(spark, scratch):
    gl = _write(f"{scratch}/gl/1.csv", csv_feeds.GL_HEADINGS, [GL, {**GL, "trans_num": "", "cash_amt": "1,0"}])
    _write(f"{scratch}/gl/2.csv", csv_feeds.GL_HEADINGS, [{**GL, "feed_file_name": "G2", "trans_num": ""}], turned=True, extra=("More",))
    swift = _write(f"{scratch}/sw/1.csv", csv_feeds.SWIFT_HEADINGS, [SWIFT], turned=True)
    mapping = _write(f"{scratch}/map/1.csv", csv_feeds.MAPPING_HEADINGS, [MAPPING], turned=True)
    written = files.match_csv_files(spark, gl, swift, mapping, f"{scratch}/out")
    got = {(r.feed_file_name, r.line_no, r.reference_1, r.reference_2, r.narrative, r.matching_rule) for r in written.collect()}
    assert got == {
        ("G1", 1, "T1", None, GL["trade_remarks_1"], "Rule 1"), ("G2", 1, "", None, GL["trade_remarks_1"], "Unmatched"),
        ("S1", 1, "T1", None, SWIFT["information"], "Rule 1"),
    }
    held_back = [f for f in os.listdir(f"{scratch}/out/quarantine") if f.endswith(".csv")]
    lines = [row for f in held_back for row in csv.DictReader(open(f"{scratch}/out/quarantine/{f}", newline=""))]
    assert [row["cash_amt"] for row in lines] == ["1,0"]
    assert {"side=NOSTRO_GL", "side=NOSTRO_SWIFT"} <= set(os.listdir(f"{scratch}/out/labelled"))


def test_a_missing_column_fails_the_read(spark, scratch):
    folder = _write(f"{scratch}/gl/1.csv", csv_feeds.GL_HEADINGS[1:], [GL])
    with pytest.raises(ValueError, match="Entity ID"):
        csv_feeds.read_gl(spark, folder)


def test_line_numbers_come_from_the_file_unless_it_has_its_own(spark, scratch):
    plain = _write(f"{scratch}/a/1.csv", csv_feeds.GL_HEADINGS, [{**GL, "trans_num": str(i)} for i in (1, 2, 3)])
    assert {(r.trans_num, r.line_no) for r in csv_feeds.read_gl(spark, plain).collect()} == {("1", 1), ("2", 2), ("3", 3)}
    landed = {**GL, "line_no": "17", "loaded_at": "2026-07-01 10:00:00"}
    own = _write(f"{scratch}/b/1.csv", csv_feeds.GL_HEADINGS, [landed], extra=csv_feeds.LANDING_COLUMNS)
    assert [(r.line_no, r.loaded_at.day) for r in csv_feeds.read_gl(spark, own).collect()] == [(17, 1)]


@pytest.fixture()
def delivered(scratch):
    return [
        _write(f"{scratch}/{name}/1.csv", headings, [row, row])
        for name, headings, row in (
            ("gl", csv_feeds.GL_HEADINGS, GL), ("sw", csv_feeds.SWIFT_HEADINGS, SWIFT), ("map", csv_feeds.MAPPING_HEADINGS, MAPPING)
        )
    ]


def test_raw_load_keeps_every_value_and_ignores_headings(spark, scratch, delivered):
    renamed = [("?", internal) for _, internal in csv_feeds.GL_HEADINGS]
    _write(f"{scratch}/gl/2.csv", renamed, [{"entity_id": " 007", "trade_remarks_1": ""}])
    got = files.load_csv_files_as_text(spark, *delivered, f"{scratch}/out").collect()
    want = [[row.get(c) for _, c in headings] for row, headings in (
        (GL, csv_feeds.GL_HEADINGS), (SWIFT, csv_feeds.SWIFT_HEADINGS), (MAPPING, csv_feeds.MAPPING_HEADINGS)
    ) for _ in range(2)]
    want.append([{"entity_id": " 007", "trade_remarks_1": ""}.get(c) for _, c in csv_feeds.GL_HEADINGS])
    assert sorted((r.fields for r in got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("fields", [12, 14])
def test_a_record_of_the_wrong_length_fails_the_load_and_changes_no_table(spark, scratch, delivered, fields):
    files.load_csv_files_as_text(spark, *delivered, f"{scratch}/before")
    _write(f"{scratch}/gl/2.csv", csv_feeds.GL_HEADINGS, [GL])
    with open(f"{scratch}/map/1.csv", "a") as out:
        out.write(",".join(["x"] * fields) + "\n")
    with pytest.raises(Exception, match="MALFORMED"):
        files.load_csv_files_as_text(spark, *delivered, f"{scratch}/after")
    assert [spark.table(name).count() for name in files.TEXT_TABLES] == [2, 2, 2]
