"""One-to-one pairing and mapping proposals on hand-worked lines, made up for the tests."""

from __future__ import annotations

import os

from ledgermatch.plans import counterparts, matching
from tests.builders import gl_rows, mapping_rows, swift_rows


def _folder(spark, scratch, gl, swift, mapping):
    tables = {"gl_entries": gl_rows(spark, gl), "swift_lines": swift_rows(spark, swift), "account_map": mapping_rows(spark, mapping)}
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


MAPPING = [{"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD"}]


def test_double_booking_leaves_the_later_line_open(spark, scratch):
    booked = {"entity_id": "E1", "trans_num": "T1", "external_tx_num": "X1", "cash_amt": "5.00"}
    folder = _folder(spark, scratch, [
        {**booked, "val_settle_date": "2026-07-03"},
        {**booked, "val_settle_date": "02/07/2026"},
        {**booked, "val_settle_date": "02/07/2026", "line_no": 2},  # the same line landed again
        {**booked, "line_no": 4},  # no date: last in order, and paired by a later rule
        {**booked, "line_no": 5, "cash_amt": "1,0"},  # unreadable: held back
        {**booked, "line_no": 6, "cash_amt": " "},  # no amount: can't pair
    ], [
        {"nostro_account": "001", "transation_reference": "T1", "amount": "-5"},
        {"nostro_account": "001", "transation_reference": "Z", "institution_reference": "X1", "amount": "5.0"},
    ], MAPPING)
    got = counterparts.pair_lines_one_to_one(spark, folder).collect()
    assert sorted((r.gl_line_no, r.swift_line_no, r.matching_rule) for r in got if r.gl_line_no) == [
        (1, 2, "Rule 2"), (2, 1, "Rule 1"), (4, None, "Unmatched"), (6, None, "Unmatched"),
    ]
    assert len(got) == 4


def test_unmapped_key_is_proposed_the_account_its_lines_agree_with(spark, scratch):
    folder = _folder(spark, scratch, [
        {"entity_id": "NEW", "trans_num": "T1", "cash_amt": "5.00"},
        {"entity_id": "NEW", "external_tx_num": "X1", "cash_amt": "-7"},
        {"entity_id": "NEW", "trans_num": "T1", "cash_amt": "6.00"},
        {"entity_id": "NEW", "trans_num": "T1", "cash_amt": "5,00"},  # unreadable, but a line of the key
        {"entity_id": "E1", "trans_num": "T9", "cash_amt": "1"},
    ], [
        {"nostro_account": "001", "transation_reference": "T1", "amount": "5"},
        {"nostro_account": "001", "transation_reference": "T1", "amount": "-5.0"},
        {"nostro_account": "001", "institution_reference": "X1", "amount": "7"},
        {"nostro_account": "1", "transation_reference": "T9", "amount": "1"},
        {"nostro_account": "2", "transation_reference": "T1", "amount": "5"},  # unmapped keys don't support each other
    ], MAPPING)
    got = sorted(map(tuple, counterparts.propose_account_mappings(spark, folder).collect()))
    assert got == [("NOSTRO_GL", "NEW", "001", 2, 4), ("NOSTRO_SWIFT", "1", "E1", 1, 1)]


def test_blank_ledger_amount_is_missing_not_unreadable(spark):
    gl = gl_rows(spark, [{"entity_id": "E1", "cash_amt": " "}, {"entity_id": "E1", "cash_amt": "x"}])
    amap = mapping_rows(spark, MAPPING)
    out = matching.cascade_rows(gl, swift_rows(spark, []), amap).collect()
    assert [(r.line_no, r.dc_amount, r.dr_cr, r.matching_rule) for r in out] == [(1, None, "Cr", "Unmatched")]


def test_only_lines_with_a_partner_are_numbered(spark, scratch, monkeypatch):
    numbered, number = [], counterparts.number_within_groups

    def counted(df, *args):
        numbered.append(df.count())
        return number(df, *args)

    monkeypatch.setattr(counterparts, "number_within_groups", counted)
    gl = [{"entity_id": "E1", "trans_num": f"T{i}", "cash_amt": "5"} for i in range(9)]
    folder = _folder(spark, scratch, gl, [{"nostro_account": "001", "transation_reference": "T3", "amount": "5"}], MAPPING)
    got = counterparts.pair_lines_one_to_one(spark, folder).collect()
    assert [(r.gl_line_no, r.swift_line_no) for r in got if r.swift_line_no] == [(4, 1)] and len(got) == 9
    assert numbered == [2, 0, 0]
