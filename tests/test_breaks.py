"""Reasons for open breaks and the closing of a date, on hand-worked lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.operators import breaks
from ledgermatch.operators.breaks import nearest_gaps
from ledgermatch.plans import closing, matching
from tests.builders import gl_rows, mapping_rows, swift_rows

MAPPING = [
    {"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD", "account_name": "One"},
    {"sierra_account_numbers": "E2", "account_number": "002", "account_currency": "EUR"},
]
CORRECTION = "side string, account_key string, value_date string, amount string, reference string, related_reference string, " \
    "reason string, feed_file_name string, line_no bigint, loaded_at timestamp"


def _folder(spark, scratch, gl, swift, corrections=()):
    tables = {
        "gl_entries": gl_rows(spark, gl), "swift_lines": swift_rows(spark, swift), "account_map": mapping_rows(spark, MAPPING),
        "correction_entries": spark.createDataFrame(list(corrections), CORRECTION),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_every_reason(spark, scratch):
    gl = lambda ref, amount, entity="E1", **more: {"entity_id": entity, "trans_num": ref, "cash_amt": amount, **more}
    folder = _folder(spark, scratch, [
        gl("A", "5", "unknown"), gl("A", None), gl("lost", "5"),
        # The first rule takes both lines of T; the third rule would have given X the same statement line.
        gl("T", "5"), gl("other", "5", external_tx_num="T"),
        gl("D", "10"), gl("N", "10"), gl("C", "7"), gl("B", "8"),
    ], [
        {"nostro_account": "001", "transation_reference": "T", "amount": "5"},
        {"nostro_account": "001", "transation_reference": "D", "amount": "-7.5"},
        {"nostro_account": "001", "transation_reference": "D", "amount": "13"},
        {"nostro_account": "002", "transation_reference": "D", "amount": "10.1"},
        {"nostro_account": "001", "transation_reference": "N", "amount": "?"},
        {"nostro_account": "002", "transation_reference": "C", "amount": "7"},
        {"nostro_account": "002", "transation_reference": "B", "amount": "9"},
    ])
    explained = matching.explain_breaks(spark, folder).where("side = 'NOSTRO_GL'").collect()
    assert {r.line_no: (r.reason, r.amount_gap) for r in explained} == {
        1: ("no_currency", None), 2: ("no_amount", None), 3: ("no_counterpart", None), 5: ("counterpart_taken", None),
        6: ("amount_differs", Decimal("2.5")), 7: ("amount_differs", None), 8: ("currency_differs", None), 9: ("both_differ", None),
    }


def test_nearest_values_are_found_across_the_ranges_of_a_large_group(spark):
    rng = random.Random(2)
    points = {(rng.choice("aaab"), rng.randrange(100_000)) for _ in range(6000)} | {("c", 5)}
    asked = {p for p in points if rng.random() < 0.5} | {("c", 5)}
    # Known values lie at both ends of the large group, so most ranges hold none.
    known = {p for p in points if p[1] < 2000 or p[1] > 97_000} - {("c", 5)}
    frame = lambda rows: spark.createDataFrame(sorted(rows), "g string, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.v): r.gap for r in nearest_gaps(frame(asked), frame(known), ["g"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {(g, v): min((abs(v - w) for h, w in known if h == g), default=None) for g, v in asked}


def test_closing_a_date_marks_reversals_on_all_copies_and_all_outputs_agree(spark, scratch):
    entry = {"entity_id": "E1", "trans_num": "R1", "cash_amt": "-5.00", "val_settle_date": "2026-07-01"}
    folder = _folder(spark, scratch, [
        entry, {**entry, "line_no": 1},  # landed twice
        {"entity_id": "E1", "trans_num": "M1", "cash_amt": "3", "val_settle_date": "2026-07-01"},
        {"entity_id": "E1", "trans_num": "late", "cash_amt": "4", "val_settle_date": "2026-07-31"},
    ], [{"nostro_account": "001", "transation_reference": "M1", "amount": "3", "value_date": "260701"}], [
        ("NOSTRO_GL", "E1", "2026-07-02", "5.00", "K", "R1", "typo", "COR", 1, None),
        ("NOSTRO_SWIFT", "001", "260702", "9", "K", "none", "typo", "COR", 2, None),
        ("other", "E1", "2026-07-02", "5.00", "K", "R1", "typo", "COR", 3, None),
    ])
    out = f"{scratch}/out"
    summary = {r.source: r for r in closing.run_close(spark, folder, out, dt.date(2026, 7, 31)).collect()}
    gl, swift = summary["NOSTRO_GL"], summary["NOSTRO_SWIFT"]
    assert (gl.matched_dc_count, gl.unmatched_dc_count, gl.reversal_count, gl.carry_forward_unmatched_count) == (1, 1, 0, 0)
    assert (swift.reversal_count, swift.debit_reversal_count, swift.reversal_amount) == (3, 2, 15)
    assert (swift.matched_dc_count, swift.carry_forward_unmatched_amount) == (1, 9)
    ageing = spark.read.csv(f"{out}/ageing_report", header=True).agg(F.sum("`Total No.`")).first()[0]
    items = spark.read.parquet(f"{out}/open_items").where("line_type = 'item'")
    assert ageing == items.count() == 2
    statuses = spark.read.parquet(f"{out}/ledger").groupBy("matching_status").count().collect()
    assert dict(map(tuple, statuses)) == {"Reversal": 3, "MATCHED": 2, "UNMATCHED": 2}
    assert spark.read.parquet(f"{out}/labelled").count() == 5


def test_only_rows_that_share_a_reference_with_a_break_are_compared(spark, scratch, monkeypatch):
    gl = [{"entity_id": "E1", "trans_num": f"T{i}", "cash_amt": "5"} for i in range(20)]
    swift = [{"nostro_account": "001", "transation_reference": f"T{i}", "amount": "5" if i else "6"} for i in range(20)]
    kept, stage = {}, breaks.stage

    def counted(df, job, name):
        out = stage(df, job, name)
        kept[name] = out.count()
        return out

    monkeypatch.setattr(breaks, "stage", counted)
    explained = matching.explain_breaks(spark, _folder(spark, scratch, gl, swift)).collect()
    assert [(r.reason, r.amount_gap) for r in explained] == [("amount_differs", 1)] * 2
    assert kept["related"] == 2
