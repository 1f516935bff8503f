"""Run one job: ``python -m ledgermatch <job> <tables folder> <output path> [--format parquet|csv]``.

Under spark-submit the cluster's session settings apply; the result is
written to the output path (overwritten).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgermatch.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgermatch", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one <table>.parquet dataset per table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgermatch-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.options(header="true", escape='"').csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
