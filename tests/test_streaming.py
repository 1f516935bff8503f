"""Landing and streaming jobs across several arrivals and restarts."""

from __future__ import annotations

import datetime as dt
import os

from ledgermatch.plans import landing as landing_jobs
from ledgermatch.streaming import landing, totals
from tests.builders import gl_rows, swift_rows

T0 = dt.datetime(2026, 7, 2, 8, 0, tzinfo=dt.timezone.utc)


def _write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _gl(spark, file_name, lines, amount="1.00", when=T0):
    return gl_rows(spark, [
        {"feed_file_name": file_name, "line_no": n, "entity_id": "E1", "cash_amt": amount,
         "val_settle_date": "2026-07-01", "loaded_at": when}
        for n in lines
    ])


def test_landing_is_exactly_once_across_runs_and_repeats(spark, scratch):
    source = os.path.join(scratch, "landing")
    paths = landing.LandingPaths(os.path.join(scratch, "out"))
    glob = f"{source}/gl_*"
    _write(_gl(spark, "F1", [1, 2, 3]), source, "gl_1")
    landing.run_to_end(landing.land_gl(spark, glob, paths, max_files=1))
    # A second arrival repeats line 3 of F1 and adds new lines; a bad amount is quarantined.
    _write(_gl(spark, "F1", [3]).unionByName(_gl(spark, "F2", [1, 2])), source, "gl_2")
    _write(_gl(spark, "F3", [1], amount="1,000.00"), source, "gl_3")
    landing.run_to_end(landing.land_gl(spark, glob, paths, max_files=1))
    # Restart with nothing new: nothing changes.
    landing.run_to_end(landing.land_gl(spark, glob, paths, max_files=1))
    got = sorted((r["feed_file_name"], r["line_no"]) for r in landing.landed(spark, paths, landing.GL_LANDED).collect())
    assert got == [("F1", 1), ("F1", 2), ("F1", 3), ("F2", 1), ("F2", 2)]
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [(r["feed_file_name"], r["reason"]) for r in bad] == [("F3", "bad_amount_text")]


def test_replayed_batch_rewrites_its_own_folder(spark, scratch):
    source = os.path.join(scratch, "landing")
    paths = landing.LandingPaths(os.path.join(scratch, "out"))
    _write(_gl(spark, "F1", [1, 2]), source, "gl_1")
    landing.run_to_end(landing.land_gl(spark, f"{source}/gl_*", paths))
    # Simulate a stop after the batch output was written but before the
    # checkpoint committed it: drop the commit so the batch is replayed.
    commits = os.path.join(paths.checkpoint, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    landing.run_to_end(landing.land_gl(spark, f"{source}/gl_*", paths))
    assert landing.landed(spark, paths, landing.GL_LANDED).count() == 2


def test_daily_totals_set_late_lines_aside(spark, scratch):
    source = os.path.join(scratch, "landing")
    paths = landing.LandingPaths(os.path.join(scratch, "out"))
    on_time = dt.datetime(2026, 7, 4, 23, 59, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 7, 5, 0, 0, 1, tzinfo=dt.timezone.utc)
    gl = gl_rows(spark, [
        {"feed_file_name": "F1", "line_no": 1, "entity_id": "E1", "cash_amt": "-5.00", "val_settle_date": "2026-07-01", "loaded_at": on_time},
        {"feed_file_name": "F1", "line_no": 2, "entity_id": "E1", "cash_amt": "7.00", "val_settle_date": "01/07/2026", "loaded_at": on_time},
        {"feed_file_name": "F1", "line_no": 3, "entity_id": "E1", "cash_amt": "9.00", "val_settle_date": "2026-07-01", "loaded_at": late},
        {"feed_file_name": "F1", "line_no": 4, "entity_id": "E1", "cash_amt": "NaN", "val_settle_date": "2026-07-01", "loaded_at": on_time},
    ])
    _write(gl, source, "gl_1")
    _write(swift_rows(spark, []), source, "sw_1")
    landing.run_to_end(totals.start_daily_totals(spark, f"{source}/gl_*", f"{source}/sw_*", paths))
    row = totals.current_totals(spark, paths).collect()
    assert [(r["line_count"], float(r["debit_amount"]), float(r["credit_amount"])) for r in row] == [(3, 5.0, 7.0)]
    assert [r["line_no"] for r in totals.late_lines(spark, paths).collect()] == [3]


def test_strict_pairing_across_batches_respects_the_window(spark, scratch):
    from ledgermatch.streaming import pairing
    from tests.builders import mapping_rows

    source = os.path.join(scratch, "landing")
    paths = landing.LandingPaths(os.path.join(scratch, "out"))
    amap = mapping_rows(spark, [{"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD"}])
    t0 = dt.datetime(2026, 7, 1, 9, 0, tzinfo=dt.timezone.utc)
    _write(gl_rows(spark, [{"feed_file_name": "G1", "line_no": 1, "entity_id": "E1", "entity_currency": "USD",
                            "trans_num": "T1", "cash_amt": "5.00", "loaded_at": t0}]), source, "gl_1")
    _write(swift_rows(spark, []), source, "sw_0")
    landing.run_to_end(pairing.start_strict_pairing(spark, f"{source}/gl_*", f"{source}/sw_*", amap, paths, max_files=1))
    near = swift_rows(spark, [{"feed_file_name": "S1", "line_no": 1, "nostro_account": "001", "transation_reference": "T1",
                               "amount": "5.00", "loaded_at": t0 + dt.timedelta(days=2)}])
    far = swift_rows(spark, [{"feed_file_name": "S2", "line_no": 1, "nostro_account": "001", "transation_reference": "T1",
                              "amount": "5.00", "loaded_at": t0 + dt.timedelta(days=4)}])
    _write(near, source, "sw_1")
    landing.run_to_end(pairing.start_strict_pairing(spark, f"{source}/gl_*", f"{source}/sw_*", amap, paths, max_files=1))
    _write(far, source, "sw_2")
    landing.run_to_end(pairing.start_strict_pairing(spark, f"{source}/gl_*", f"{source}/sw_*", amap, paths, max_files=1))
    # A restart with nothing new emits nothing again.
    landing.run_to_end(pairing.start_strict_pairing(spark, f"{source}/gl_*", f"{source}/sw_*", amap, paths, max_files=1))
    got = [(r["gl_feed_file_name"], r["swift_feed_file_name"], r["rule_1"]) for r in pairing.emitted_pairs(spark, paths).collect()]
    assert got == [("G1", "S1", True)]


def test_a_line_that_lands_long_after_newer_ones_gets_its_pair_once(spark, scratch):
    from ledgermatch.streaming import pairing
    from tests.builders import mapping_rows

    source, paths = f"{scratch}/landing", landing.LandingPaths(f"{scratch}/out")
    amap = mapping_rows(spark, [{"sierra_account_numbers": "E1", "account_number": "001", "account_currency": "USD"}])
    t0 = dt.datetime(2026, 7, 1, 9, 0, tzinfo=dt.timezone.utc)
    gl = lambda file, day: gl_rows(spark, [{"feed_file_name": file, "line_no": 1, "entity_id": "E1", "entity_currency": "USD",
                                            "trans_num": "T1", "cash_amt": "5.00", "loaded_at": t0 + dt.timedelta(days=day)}])
    swift = lambda file, day: swift_rows(spark, [{"feed_file_name": file, "line_no": 1, "nostro_account": "001",
                                                  "transation_reference": "T1", "amount": "5.00", "loaded_at": t0 + dt.timedelta(days=day)}])
    run = lambda: landing.run_to_end(pairing.start_strict_pairing(spark, f"{source}/gl_*", f"{source}/sw_*", amap, paths))
    _write(gl("G1", 0), source, "gl_1")
    _write(swift("S70", 70), source, "sw_1")
    run()
    _write(swift("S1", 1), source, "sw_2")
    _write(gl("G70", 70), source, "gl_2")
    run()
    run()
    got = sorted((r.gl_feed_file_name, r.swift_feed_file_name) for r in pairing.emitted_pairs(spark, paths).collect())
    assert got == [("G1", "S1"), ("G70", "S70")]
    # A batch that is repeated after a stop replaces what it wrote.
    again = spark.read.parquet(f"{paths.root}/landed/batch=1")
    again.write.parquet(f"{scratch}/again")
    pairing.pair_batch(spark.read.parquet(f"{scratch}/again"), 1, paths, 3)
    assert pairing.emitted_pairs(spark, paths).count() == 2


def test_landing_job_goes_on_in_its_folder(spark, data_root, scratch):
    first = landing_jobs.ingest_gl_feed(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/landed").count()
    assert landing_jobs.ingest_gl_feed(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/landed").count() == first > 0
