"""The two matchers on a hand-worked case, plus cascade edge cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators.cascade import DEFAULT_RULES, MatchRule, label_cascade
from ledgermatch.plans import matching
from tests.builders import gl_rows, mapping_rows, swift_rows

# Made-up mapping: E1 -> 001 USD, E2 -> 002 USD, E3 -> 003 EUR.
MAPPING = [
    {"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD", "account_name": "One"},
    {"sierra_account_numbers": "E2", "account_number": "002", "account_currency": "USD", "account_name": "Two"},
    {"sierra_account_numbers": "E3", "account_number": "003", "account_currency": "EUR", "account_name": "Three"},
]

# (entity, currency, trans_num, external_tx_num, amount text, cascade label, strict labels)
GL = [
    ("E1", "USD", "T1", "X1", "100.00", "Rule 1", ["Matched", "Matched"]),
    ("E1", "USD", "T2", "X2", "-50.00", "Rule 2", ["Matched"]),
    ("E1", "USD", "T3", "X3", "70.00", "Rule 3", ["Matched"]),
    ("E1", "USD", "T4", None, "20.00", "Rule 1", ["Unmatched"]),
    ("E1", "USD", "T5", None, "30.00", "Rule 1", ["Unmatched"]),
    ("E1", "USD", "T6", None, "40.50", "Rule 1", ["Unmatched"]),
    ("E1", "USD", "T7", None, "10.00", "Rule 1", ["Matched"]),
    ("E1", "USD", "T7", None, "10.00", "Rule 1", ["Matched"]),
    ("E1", "USD", None, None, "5.00", "Unmatched", ["Unmatched"]),
    ("E9", "USD", "T10", None, "60.00", "Unmatched", ["Unmatched"]),
    ("E3", "EUR", "T11", None, "80.00", "Rule 1", []),
    ("E1", "GBP", "T12", None, "90.00", "Rule 1", ["Unmatched"]),
]
# (account, transaction ref, institution ref, amount text, cascade label, strict labels)
SWIFT = [
    ("001", "T1", None, "100.00", "Rule 1", ["Matched"]),
    ("001", "S2", "X1", "100.00", "Unmatched", ["Matched"]),
    ("001", "S3", "X2", "-50.00", "Rule 2", ["Matched"]),
    ("001", "X3", None, "70.00", "Rule 3", ["Matched"]),
    ("001", "T4", None, "-20.00", "Rule 1", ["Unmatched"]),
    ("002", "T5", None, "30.00", "Rule 1", ["Unmatched"]),
    ("001", "T6", None, "40.5", "Rule 1", ["Unmatched"]),
    ("001", "T7", None, "10.00", "Rule 1", ["Matched", "Matched"]),
    ("001", None, None, "5.00", "Unmatched", ["Unmatched"]),
    ("009", "T10", None, "60.00", "Unmatched", []),
    ("003", "T11", None, "80.00", "Rule 1", []),
    ("001", "T12", None, "90.00", "Rule 1", ["Unmatched"]),
]


@pytest.fixture()
def case(spark):
    gl = gl_rows(
        spark,
        [
            {"entity_id": e, "entity_currency": c, "trans_num": t, "external_tx_num": x, "cash_amt": a}
            for e, c, t, x, a, _, _ in GL
        ],
    )
    swift = swift_rows(
        spark,
        [
            {"nostro_account": n, "transation_reference": t, "institution_reference": i, "amount": a}
            for n, t, i, a, _, _ in SWIFT
        ],
    )
    return gl, swift, mapping_rows(spark, MAPPING)


def _labels(df, col):
    return Counter((r["side"], r["line_no"], r[col]) for r in df.collect())


def test_cascade_hand_worked(case):
    gl, swift, amap = case
    got = _labels(matching.cascade_rows(gl, swift, amap), "matching_rule")
    want = Counter({(SIDE_GL, i, row[5]): 1 for i, row in enumerate(GL, 1)})
    want.update({(SIDE_SWIFT, i, row[4]): 1 for i, row in enumerate(SWIFT, 1)})
    assert got == want


def test_strict_hand_worked(case):
    gl, swift, amap = case
    got = _labels(matching.strict_labels(gl, swift, amap), "match_status")
    want = Counter()
    for i, row in enumerate(GL, 1):
        for label in row[6]:
            want[(SIDE_GL, i, label)] += 1
    for i, row in enumerate(SWIFT, 1):
        for label in row[5]:
            want[(SIDE_SWIFT, i, label)] += 1
    assert got == want


def test_strict_pairs_flag_every_rule_that_holds(case):
    gl_in, swift_in, _, _ = matching.strict_inputs(*case)
    pairs = {(r["gl_line_no"], r["swift_line_no"]): (r["rule_1"], r["rule_2"], r["rule_3"])
             for r in matching.pairs_of(gl_in, swift_in).collect()}
    assert pairs[(1, 1)] == (True, False, False)
    assert pairs[(1, 2)] == (False, True, False)
    assert pairs[(3, 4)] == (False, False, True)
    assert pairs[(7, 8)] == pairs[(8, 8)] == (True, False, False)
    assert len(pairs) == 6


def test_cascade_keeps_every_row_once(case):
    gl, swift, amap = case
    out = matching.cascade_rows(gl, swift, amap)
    assert out.count() == len(GL) - 0 + len(SWIFT)
    assert out.where(F.col("matching_rule").isNull()).count() == 0


def test_rule_naming_missing_column_is_skipped(case):
    gl, swift, amap = case
    rules = (MatchRule("Nope", ("no_such_column",), ("transation_reference",)), *DEFAULT_RULES)
    with pytest.warns(UserWarning, match="Nope"):
        out = matching.cascade_rows(gl, swift, amap, rules)
    assert _labels(out, "matching_rule") == _labels(matching.cascade_rows(gl, swift, amap), "matching_rule")


def test_no_rules_means_all_unmatched(case):
    gl, swift, amap = case
    out = matching.cascade_rows(gl, swift, amap, rules=())
    assert {r["matching_rule"] for r in out.collect()} == {"Unmatched"}


def test_nothing_matches(spark):
    gl = gl_rows(spark, [{"entity_id": "E1", "trans_num": "A", "cash_amt": "1.00"}])
    swift = swift_rows(spark, [{"nostro_account": "001", "transation_reference": "B", "amount": "1.00"}])
    out = matching.cascade_rows(gl, swift, mapping_rows(spark, MAPPING))
    assert [r["matching_rule"] for r in out.collect()] == ["Unmatched", "Unmatched"]


def test_mapping_key_twice_doubles_cascade_rows_but_not_strict_rows(spark):
    amap = mapping_rows(spark, MAPPING + [
        {"sierra_account_numbers": "E1", "account_number": "001B", "account_currency": "USD", "account_name": "Again"}
    ])
    gl = gl_rows(spark, [{"entity_id": "E1", "entity_currency": "USD", "trans_num": "T1", "cash_amt": "1.00"}])
    swift = swift_rows(spark, [{"nostro_account": "001", "transation_reference": "T1", "amount": "1.00"}])
    assert matching.cascade_rows(gl, swift, amap).where(F.col("side") == SIDE_GL).count() == 2
    strict_gl = matching.strict_labels(gl, swift, amap).where(F.col("side") == SIDE_GL).collect()
    assert [(r["account_number"], r["match_status"]) for r in strict_gl] == [("001", "Matched")]


def test_bad_ledger_amount_is_quarantined(spark):
    gl = gl_rows(spark, [{"entity_id": "E1", "cash_amt": "1,000.50"}, {"entity_id": "E1", "cash_amt": "NaN"},
                         {"entity_id": "E1", "cash_amt": "5"}])
    swift = swift_rows(spark, [{"nostro_account": "001", "amount": "NaN"}])
    amap = mapping_rows(spark, MAPPING)
    out = matching.cascade_rows(gl, swift, amap).collect()
    assert sorted((r["side"], r["line_no"]) for r in out) == [(SIDE_GL, 3), (SIDE_SWIFT, 1)]
    assert matching.cascade_quarantine(gl, amap).count() == 2


def test_custom_rules_column_pairs(case):
    gl, swift, amap = case
    rules = (MatchRule("Ref only", ("trans_num",), ("transation_reference",)),)
    out = label_cascade(gl, swift, rules, carry=("line_no",))
    labels = {(r["side"], r["line_no"]): r["matching_rule"] for r in out.collect()}
    assert labels[(SIDE_GL, 10)] == "Ref only"  # unmapped, but the rule ignores the mapping


def test_unpaired_rows_by_identity_equal_rule_wise_anti_joins(case):
    from ledgermatch.operators.strict import label_strict

    gl_in, swift_in, _, _ = matching.strict_inputs(*case)
    cols = list(matching.STRICT_COLUMNS[1:-1])
    by_rules = _labels(label_strict(gl_in, swift_in, cols), "match_status")
    by_identity = _labels(label_strict(gl_in, swift_in, cols, line_identity=["feed_file_name", "line_no"]), "match_status")
    assert by_rules == by_identity


def test_matched_rows_take_no_part_in_later_rules(spark):
    # Made-up rows: each of the first three references is matched by another rule.
    gl = [("A", None), (None, "B"), (None, "C"), ("D", None)]
    sw = [("A", None), (None, "B"), ("C", None), ("E", None)]
    side = lambda rows, names: spark.createDataFrame(
        [(i, *row, 1, "USD") for i, row in enumerate(rows)], f"line_no long, {names}, dc_amount int, account_currency string"
    )
    out = label_cascade(
        side(gl, "trans_num string, external_tx_num string"),
        side(sw, "transation_reference string, institution_reference string"), carry=("line_no",),
    )
    assert Counter(r.matching_rule for r in out.collect()) == {"Rule 1": 2, "Rule 2": 2, "Rule 3": 2, "Unmatched": 2}
    written = Counter()
    for file in out.inputFiles():
        written[file.split("/")[-2]] += spark.read.parquet(file).count()
    assert written == {"after_rule_1": 8, "after_rule_2": 6, "after_rule_3": 4}
