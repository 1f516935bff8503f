"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators import feeds
from ledgermatch.operators.cascade import DEFAULT_RULES, MatchRule
from ledgermatch.plans import closing, matching, reports
from ledgermatch.sources import tables
from tests.builders import gl_rows, swift_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet|Scan parquet", plan))


def test_strict_pairs_use_equi_joins(spark, data_root):
    plan = _plan(matching.strict_match_pairs(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_cascade_plan_does_not_grow_with_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    three = _scans(_plan(matching.cascade_labels(spark, folder)))
    six = _scans(_plan(matching.cascade_labels(spark, folder, (*DEFAULT_RULES, *[
        MatchRule(f"Extra {i}", ("trans_num", "dc_amount"), ("transation_reference", "dc_amount")) for i in range(3)
    ]))))
    assert three == six <= 2


def test_as_of_bound_reaches_the_scan(spark, data_root):
    gl = tables.gl_entries(spark, os.path.join(data_root, "sf0.001"))
    import datetime as dt

    bound = F.lit(dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))
    plan = _plan(gl.where(F.col("loaded_at") <= bound).select("line_no"))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(loaded_at", plan)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.open_item_totals_by_account(spark, os.path.join(data_root, "sf0.001")))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in read.split(",")) == [
        "dc_amount", "dr_cr_ind", "gl_number", "matching_status", "source"]
    assert "PushedFilters: [IsNotNull(matching_status), EqualTo(matching_status,UNMATCHED)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(reports.oldest_open_items(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_mapping_is_broadcast_after_its_size_is_checked(spark, data_root):
    gl = tables.gl_entries(spark, os.path.join(data_root, "sf0.001"))
    amap = tables.account_map(spark, os.path.join(data_root, "sf0.001"))
    from ledgermatch.operators.enrich import GL_MAP_KEY, enrich_all

    plan = _plan(enrich_all(gl, amap, "entity_id", GL_MAP_KEY))
    assert "BroadcastHashJoin" in plan


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (
        matching.cascade_labels(spark, folder),
        matching.strict_match_pairs(spark, folder),
        reports.account_currency_summary(spark, folder),
        reports.oldest_open_items(spark, folder),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_hot_cascade_key_is_split_by_skew_join(spark):
    from decimal import Decimal

    from ledgermatch.operators.cascade import label_cascade

    # Made-up rows: one key value carries half of each side.
    gl = [(i, "HOT", Decimal("1.0000"), "USD", "F") for i in range(3000)] + \
         [(10000 + i, f"G{i}", Decimal("2.0000"), "USD", "F") for i in range(3000)]
    sw = [(i, "HOT", Decimal("1.0000"), "USD", "S") for i in range(3000)] + \
         [(10000 + i, f"G{i}", Decimal("2.0000"), "USD", "S") for i in range(0, 3000, 2)]
    g = spark.createDataFrame(gl, "line_no long, trans_num string, dc_amount decimal(22,4), account_currency string, feed_file_name string")
    s = spark.createDataFrame(sw, "line_no long, transation_reference string, dc_amount decimal(22,4), account_currency string, feed_file_name string")
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = label_cascade(g, s, DEFAULT_RULES[:1], carry=("line_no",))
        rows = out.collect()
        plan = _plan(out)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert sum(r["matching_rule"] == "Rule 1" for r in rows) == 6000 + 1500 + 1500


def test_hot_strict_key_is_split_by_skew_join(spark):
    from ledgermatch.operators.strict import strict_pairs

    # Made-up rows: one (account, amount, currency, reference) value dominates each side.
    gl = [(i, "001", "5.00", "USD", "HOT", None) for i in range(400)] + \
         [(1000 + i, "001", f"{i}.00", "USD", f"T{i}", None) for i in range(3000)]
    sw = [(i, "001", "5.00", "USD", "HOT", None) for i in range(20)] + \
         [(1000 + i, "001", f"{i}.00", "USD", f"T{i}", None) for i in range(3000)]
    g = spark.createDataFrame(gl, "line_no long, account_number string, cash_amt string, entity_currency string, "
                                  "trans_num string, external_tx_num string")
    s = spark.createDataFrame(sw, "line_no long, nostro_account string, amount string, account_currency string, "
                                  "transation_reference string, institution_reference string")
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        pairs = strict_pairs(g, s, ["line_no"], ["line_no"])
        n = pairs.count()
        out = pairs.where("rule_1")
        out.collect()
        plan = _plan(out)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert n == 400 * 20 + 3000
    assert "skew=true" in plan


def test_tasks_that_count_references_follow_the_lines(spark, monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_TASK", 1, raising=False)
    rows = [{"trans_num": "A", "entity_id": e} for e in "112"] + [{"trans_num": f"B{i}"} for i in range(60)]
    gl = gl_rows(spark, rows)
    found = feeds.repeated_references(tables.feed_lines(gl.unionByName(gl), swift_rows(spark, [{"nostro_account": "1"}])))
    assert found.rdd.getNumPartitions() >= 60
    assert [tuple(r) for r in found.collect()] == [("NOSTRO_GL", "trans_num", "A", 3, 2)]


def test_matched_entries_stay_out_of_the_reversal_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    amap = tables.account_map(spark, folder)
    labelled = matching.cascade_rows(tables.gl_entries(spark, folder), tables.swift_lines(spark, folder), amap)
    entries = closing.closing_ledger(labelled, tables.correction_entries(spark, folder), amap, reports.DEFAULT_AS_OF)
    assert entries._jdf.queryExecution().optimizedPlan().toString().startswith("Union")


@pytest.mark.parametrize("job", [
    reports.carry_forward_from_cascade,
])
def test_jobs_carry_only_what_they_read(spark, data_root, monkeypatch, job):
    carried = []
    label = matching.label_cascade
    monkeypatch.setattr(matching, "label_cascade", lambda *a, carry, **k: carried.extend(carry) or label(*a, carry=carry, **k))
    job(spark, os.path.join(data_root, "sf0.001"))
    assert carried and not {"loaded_at", "cash_amt", "amount"} & set(carried)
