"""Jobs on open lines agree with plain loops over the cascade's rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import parse_gl_value_date, parse_swift_value_date
from ledgermatch.plans import matching, open_lines, quality
from tests.builders import gl_rows, mapping_rows, swift_rows

PREFERENCE = ("account_number", "account_currency", "account_name", "swift_code", "country")


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _open(rows):
    """Line -> (open?, signed amount)."""
    found = {}
    for r in rows.collect():
        line = (r["side"], r["feed_file_name"], r["line_no"])
        amount = r["dc_amount"] if r["dc_amount"] is None or r["dr_cr"] == "Cr" else -r["dc_amount"]
        found[line] = (found.get(line, (True,))[0] and r["matching_rule"] == "Unmatched", amount)
    return found


def _accounts(spark, folder):
    """Line -> its key and the first mapping row of that key."""
    first = {"NOSTRO_GL": {}, "NOSTRO_SWIFT": {}}
    amap = spark.read.parquet(f"{folder}/account_map.parquet").collect()
    for row in sorted(amap, key=lambda r: [(r[c] is None, r[c] or "") for c in PREFERENCE]):
        first["NOSTRO_GL"].setdefault(row["sierra_account_numbers"], row)
        first["NOSTRO_SWIFT"].setdefault(row["account_number"], row)
    lines = {}
    for side, table, key in (("NOSTRO_GL", "gl_entries", "entity_id"), ("NOSTRO_SWIFT", "swift_lines", "nostro_account")):
        for r in spark.read.parquet(f"{folder}/{table}.parquet").select("feed_file_name", "line_no", key).collect():
            row = first[side].get(r[key]) if r[key] is not None else None
            lines[side, r["feed_file_name"], r["line_no"]] = (r[key], row and row["account_number"], row and row["account_currency"])
    return lines


def test_roll_forward(spark, folder):
    was, now = (_open(matching.reconcile_cascade_as_of(spark, folder, f"2026-{month}-01")) for month in (10, 11))
    accounts = _accounts(spark, folder)
    want = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0)]))
    for line, (is_open, amount) in now.items():
        before = was.get(line, (None,))[0]
        measures = []
        if before:
            measures += ["opening"] if is_open else ["opening", "cleared"]
        if is_open:
            measures += ["closing"] + ([] if before else ["new" if before is None else "reopened"])
        for name in measures:
            measure = want[(line[0], *accounts[line][1:])][name]
            measure[0] += 1
            measure[1] += abs(amount or 0)
    got = {tuple(r[:3]): r for r in open_lines.roll_forward_breaks(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        for name in open_lines.MEASURES:
            assert [row[f"{name}_count"], row[f"{name}_amount"]] == want[key][name]
        assert row["opening_count"] + row["new_count"] + row["reopened_count"] - row["cleared_count"] == row["closing_count"]


def test_account_balances(spark, folder, scratch):
    day = dt.date(2026, 10, 15)
    for table, value_date in (("gl_entries", parse_gl_value_date(F.col("val_settle_date"))),
                              ("swift_lines", parse_swift_value_date(F.col("value_date"))), ("account_map", F.lit(day))):
        spark.read.parquet(f"{folder}/{table}.parquet").where(value_date <= F.lit(day)).write.parquet(f"{scratch}/{table}.parquet")
    accounts, totals = _accounts(spark, folder), defaultdict(lambda: [0, Decimal(0)])
    for line, (is_open, amount) in _open(matching.reconcile_cascade(spark, scratch)).items():
        if is_open:
            total = totals[line[0], accounts[line][line[0] == "NOSTRO_GL"]]
            total[0] += 1
            total[1] += amount or 0
    last = {}
    for s in sorted(quality.statement_balance_check(spark, folder).collect(), key=lambda s: s["feed_file_name"]):
        try:
            date = dt.datetime.strptime(s["statement_date"] or "", "%Y-%m-%d").date()
        except ValueError:
            continue
        account = s["nostro_account"]
        if account is not None and date <= day and (account not in last or date >= last[account][0]):
            last[account] = (date, s["closing_balance"])
    want = set()
    for account, (date, balance) in last.items():
        gl, swift = totals["NOSTRO_GL", account], totals["NOSTRO_SWIFT", account]
        want.add((account, date, balance, *gl, *swift, None if balance is None else balance + gl[1] - swift[1]))
    got = [tuple(r) for r in open_lines.prove_account_balances(spark, folder, day).collect()]
    assert want and len(got) == len(want) and set(got) == want


def _deliver(spark, folder, gl, swift):
    amap = mapping_rows(spark, [
        {"sierra_account_numbers": "1", "account_number": "A", "account_currency": "USD"},
        {"sierra_account_numbers": "2", "account_number": "B", "account_currency": "EUR"},
    ])
    for name, rows in (("account_map", amap), ("gl_entries", gl_rows(spark, gl)), ("swift_lines", swift_rows(spark, swift))):
        rows.write.parquet(f"{folder}/{name}.parquet")


def test_grouped_breaks(spark, scratch):
    # Made-up bookings: one entry split into three lines, a rounded one, and lines that must stay apart.
    gl = [
        {"entity_id": "1", "cash_amt": "-60.00", "trans_num": "Split"},
        {"entity_id": "1", "cash_amt": "10.005", "external_tx_num": " R1"},
        {"entity_id": "1", "cash_amt": "5", "trans_num": "NONREF"},
        {"entity_id": "2", "cash_amt": "7", "trans_num": "other currency"},
        {"entity_id": "1", "cash_amt": "8", "trans_num": "only here"},
        {"entity_id": "1", "cash_amt": "9", "trans_num": "only here"},
        {"entity_id": "1", "cash_amt": "1", "trans_num": "chain", "external_tx_num": "split"},
    ]
    swift = [
        {"nostro_account": "A", "amount": "-10", "transation_reference": "SPLIT "},
        {"nostro_account": "A", "amount": "-20", "transation_reference": "split"},
        {"nostro_account": "A", "amount": "-29", "transation_reference": "split"},
        {"nostro_account": "A", "amount": "10", "institution_reference": "r1"},
        {"nostro_account": "A", "amount": "6", "transation_reference": "nonref"},
        {"nostro_account": "A", "amount": "70", "transation_reference": "other currency"},
        {"nostro_account": "A", "amount": "unreadable", "transation_reference": "split"},
    ]
    _deliver(spark, scratch, [*gl, {**gl[0], "line_no": 1}], swift)
    got = open_lines.clear_grouped_breaks(spark, scratch).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r["group_id"], r["gl_total"], r["swift_total"], r["cleared"]].add((r["side"][7:], r["line_no"]))
    assert len(got) == 7
    assert groups == {
        ("NOSTRO_GL|NOSTRO_GL_20260701_T|1", Decimal(-59), Decimal(-59), True): {("GL", 1), ("GL", 7), ("SWIFT", 1), ("SWIFT", 2), ("SWIFT", 3)},
        ("NOSTRO_GL|NOSTRO_GL_20260701_T|2", Decimal("10.005"), Decimal(10), True): {("GL", 2), ("SWIFT", 4)},
    }


def test_empty_feeds(spark, scratch):
    _deliver(spark, scratch, [], [])
    for job in (open_lines.roll_forward_breaks, open_lines.prove_account_balances, open_lines.clear_grouped_breaks):
        assert job(spark, scratch).collect() == []
