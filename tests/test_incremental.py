"""The status table after several runs equals one labelling of all input."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgermatch.plans import incremental, matching
from tests.builders import gl_rows, mapping_rows, swift_rows

UTC = dt.timezone.utc


def _rows(df):
    return Counter(tuple(r) for r in df.select(*incremental.STATUS_COLUMNS).collect())


def test_runs_over_growing_input_converge(spark, data_root):
    folder = os.path.join(data_root, "odd")
    runs = (
        dt.datetime(2026, 8, 1, tzinfo=UTC),
        dt.datetime(2026, 8, 1, tzinfo=UTC),  # a repeated run changes nothing
        dt.datetime(2026, 11, 15, tzinfo=UTC),
        None,
    )
    table = incremental.upsert_match_status(spark, folder, runs)
    full = matching.cascade_labels(spark, folder).select(*incremental.STATUS_COLUMNS).dropDuplicates(
        list(incremental.STATUS_KEY))
    assert _rows(table) == _rows(full)


def test_restart_after_uncommitted_write(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    table = os.path.join(scratch, "status")
    incremental.upsert_run(spark, folder, table, dt.datetime(2026, 9, 1, tzinfo=UTC))
    # A stopped run may leave written but uncommitted parts behind.
    spark.createDataFrame([("x", 1)], "junk string, part int").write.partitionBy("part").parquet(os.path.join(table, "rows", "stopped"))
    assert incremental.current_status(spark, table).count() > 0
    incremental.upsert_run(spark, folder, table)
    full = matching.cascade_labels(spark, folder).select(*incremental.STATUS_COLUMNS).dropDuplicates(
        list(incremental.STATUS_KEY))
    assert _rows(incremental.current_status(spark, table)) == _rows(full)


def test_mapping_changes_reach_the_table(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    table = os.path.join(scratch, "status_of_changing_map")
    amap = spark.read.parquet(os.path.join(source, "account_map.parquet"))
    # An entity without its mapping rows, then all rows, then other currencies.
    some = F.xxhash64("sierra_account_numbers") % 3 == 0
    currency = F.when(some, F.lit("USD")).otherwise(F.col("account_currency"))
    for step, mapping in enumerate((amap.where(~some), amap, amap.withColumn("account_currency", currency))):
        folder = os.path.join(scratch, f"map_{step}")
        mapping.dropDuplicates(["sierra_account_numbers"]).dropDuplicates(["account_number"]).write.parquet(
            os.path.join(folder, "account_map.parquet"))
        for name in ("gl_entries", "swift_lines"):
            spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
        got = incremental.upsert_match_status(spark, folder, [None], table)
        full = matching.cascade_labels(spark, folder).select(*incremental.STATUS_COLUMNS).dropDuplicates(
            list(incremental.STATUS_KEY))
        assert _rows(got) == _rows(full)


def test_small_delivery_rewrites_few_parts(spark, scratch):
    table = os.path.join(scratch, "status_in_parts")
    amap = mapping_rows(spark, [{"sierra_account_numbers": "1", "account_number": "A", "account_currency": "USD"}])
    # Made-up lines: a hundred amounts on each side, none with a counterpart yet.
    gl = [{"entity_id": "1", "cash_amt": f"{n}.00", "trans_num": f"T{n}"} for n in range(100)]
    swift = [{"nostro_account": "A", "amount": f"{n}.00", "transation_reference": "none"} for n in range(100)]
    late = {"nostro_account": "A", "amount": "7.0", "transation_reference": "T7"}

    def deliver(name, gl, swift):
        folder = os.path.join(scratch, name)
        for table_name, rows in (("account_map", amap), ("gl_entries", gl_rows(spark, gl)), ("swift_lines", swift_rows(spark, swift))):
            rows.write.parquet(os.path.join(folder, f"{table_name}.parquet"))
        return folder

    first, second = deliver("first", gl, swift), deliver("second", gl, [*swift, late])
    assert len(incremental.upsert_run(spark, first, table)) > 30
    assert incremental.upsert_run(spark, first, table) == []
    assert len(incremental.upsert_run(spark, second, table)) == 1
    status = incremental.current_status(spark, table)
    assert status.count() == 201
    assert {(r["side"], r["line_no"]) for r in status.where("matching_rule = 'Rule 1'").collect()} == {
        ("NOSTRO_GL", 8), ("NOSTRO_SWIFT", 101)}
    # Lines that the feeds no longer hold leave the table.
    assert len(incremental.upsert_run(spark, deliver("third", gl[:99], [*swift, late]), table)) == 1
    assert incremental.current_status(spark, table).count() == 200


def test_lines_are_shuffled_once_to_be_labelled(spark, data_root, scratch, monkeypatch):
    written = []
    one_row_per_key = incremental._one_row_per_key
    monkeypatch.setattr(incremental, "_one_row_per_key", lambda *a: written.append(one_row_per_key(*a)) or written[-1])
    incremental.upsert_run(spark, os.path.join(data_root, "sf0.001"), os.path.join(scratch, "status_by_one_shuffle"))
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in written]
    assert [len(re.findall(r"(?<!Broadcast)Exchange ", plan)) for plan in plans] == [1]


@pytest.mark.parametrize("task_rows", [0, 20])
def test_cells_too_large_for_a_task_get_the_same_labels(spark, data_root, scratch, monkeypatch, task_rows):
    monkeypatch.setattr(incremental, "TASK_ROWS", task_rows)
    folder = os.path.join(data_root, "odd")
    table = incremental.upsert_match_status(spark, folder, [None], os.path.join(scratch, f"status_of_cells_over_{task_rows}"))
    full = matching.cascade_labels(spark, folder).select(*incremental.STATUS_COLUMNS).dropDuplicates(
        list(incremental.STATUS_KEY))
    assert _rows(table) == _rows(full)


def test_empty_feeds_give_an_empty_table(spark, scratch):
    for name, rows in (("account_map", mapping_rows(spark, [])), ("gl_entries", gl_rows(spark, [])), ("swift_lines", swift_rows(spark, []))):
        rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert incremental.upsert_match_status(spark, scratch).collect() == []
