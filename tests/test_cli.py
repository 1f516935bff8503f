from __future__ import annotations

import os

from ledgermatch.__main__ import main


def test_runs_a_job_and_writes_it(spark, data_root, scratch):
    out = os.path.join(scratch, "ageing_by_currency")
    assert main(["ageing_by_currency", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
