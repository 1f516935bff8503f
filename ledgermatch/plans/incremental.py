"""A match-status table kept current across runs.

The table is split into parts by a hash of the unsigned amount. Every matching
rule requires equal amounts, so rows of different parts never affect each
other's labels, and all rows of one feed line lie in the same part.

Each run sums up the rows that each part should be made from: one aggregate over the
feeds, with no join. Parts whose sum is the one recorded when they were last
written stay as they are. The others are labelled anew and written to a folder
of this run, so a small delivery rewrites few parts. New lines, lines that are gone,
changed mapping rows and changed rules all change the sum.

The sums are taken over cells, which are smaller shares of the parts. Their sizes tell how to
deal changed parts out to tasks, so that one shuffle brings together all rows that may match.
Cells that hold too many rows for a task, such as those of a very common amount, are labelled
by joins, which spread over many tasks.

A run's parts count once its commit record is written. A run stopped part-way
leaves the earlier parts in force, and the next run redoes its work. Folders that no
current part lies in may be deleted by whoever keeps the storage.

With rules that do not all compare amounts, any change relabels the whole table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators import prepare
from ledgermatch.operators.cascade import DEFAULT_RULES, MatchRule, label_cascade
from ledgermatch.plans import matching
from ledgermatch.session import new_run_dir
from ledgermatch.sources import tables

STATUS_KEY = ("side", "feed_file_name", "line_no", "account_number")
STATUS_COLUMNS = (*STATUS_KEY, "account_currency", "dr_cr", "dc_amount", "matching_rule")
#: Parts of a new table. At scale, choose it so that a part holds some hundred megabytes.
PARTS = 64
#: The cells of a table, if it has fewer parts; else each part is one cell.
CELLS = 4096
#: The rows that a task labels. Larger cells are labelled by joins.
TASK_ROWS = 250_000

_STORED = ("side string, feed_file_name string, line_no long, account_number string, account_currency string, "
           "dr_cr string, dc_amount decimal(22,4), matching_rule string, part int")
_COMMIT = "version int, part int, parts int, run string, n_rows long, checksum string"


def current_parts(spark: SparkSession, table: str) -> dict[int, Row]:
    """The latest commit record of each part: at most one row per part reaches the driver."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{table}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # no commit yet
    latest = commits.groupBy("part").agg(F.max_by(F.struct(*commits.columns), "version").alias("latest"))
    return {row["part"]: row for row in latest.select("latest.*").collect()}


def current_status(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as of the last commit; none before the first."""
    paths = [f"{table}/rows/{row['run']}/part={part}" for part, row in current_parts(spark, table).items() if row["n_rows"]]
    rows = spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED)
    return rows.select(*STATUS_COLUMNS)


def _with_part(rows: DataFrame, parts: int) -> DataFrame:
    # Rows without an amount match nothing, so they are spread by their line.
    key = F.when(F.col("dc_amount").isNull(), F.xxhash64("feed_file_name", "line_no")).otherwise(F.xxhash64("dc_amount"))
    cells = parts * max(1, CELLS // parts)
    return rows.withColumn("cell", F.pmod(key, F.lit(cells)).cast("int")).withColumn("part", F.col("cell") % F.lit(parts))


def _cell_sums(sides: dict[str, DataFrame], rules: Sequence[MatchRule]) -> list[Row]:
    """Per cell, its rows and a sum over all that their labels depend on, whatever their order."""
    hashed = None
    for side, rows in sides.items():
        terms = {c for rule in rules for c in (rule.gl_columns if side == SIDE_GL else rule.swift_columns)}
        used = [F.coalesce(F.col(c).cast("string"), F.lit("\0"))  # a hash skips nulls
                for c in (*STATUS_KEY[1:], "account_currency", "dr_cr", "dc_amount", *sorted(terms & set(rows.columns)))]
        one = rows.select("part", "cell", F.xxhash64(F.lit(side), F.lit(repr(tuple(rules))), *used).cast("decimal(20,0)").alias("h"))
        hashed = one if hashed is None else hashed.unionByName(one)
    return hashed.groupBy("part", "cell").agg(F.count("h").alias("n_rows"), F.sum("h").alias("total")).collect()


def _checksums(cells: Sequence[Row]) -> dict[int, str]:
    sums: dict[int, tuple[int, int]] = {}
    for row in cells:
        n_rows, total = sums.get(row["part"], (0, 0))
        sums[row["part"]] = n_rows + row["n_rows"], total + int(row["total"])
    return {part: f"{n_rows}/{total}" for part, (n_rows, total) in sums.items()}


def _deal_out(cells: Sequence[Row], share: int) -> dict[int, int]:
    """The task of each cell that fits in one; tasks get about ``share`` rows.
    Cells of one part go to neighbouring tasks, so that it gets few files."""
    tasks, task, held = {}, 0, 0
    for row in sorted(cells, key=lambda row: (row["part"], row["cell"])):
        if row["n_rows"] > TASK_ROWS:
            continue
        if held and held + row["n_rows"] > share:
            task, held = task + 1, 0
        tasks[row["cell"]] = task
        held += row["n_rows"]
    return tasks


def _one_row_per_key(labelled: DataFrame, *group: str) -> DataFrame:
    # An account mapped twice with different currencies has one row: that of the first currency.
    rest = F.struct("account_currency", "dr_cr", "dc_amount", "matching_rule")
    rows = labelled.groupBy(*group, "part", *STATUS_KEY).agg(F.min(rest).alias("_rest"))
    return rows.select("part", *STATUS_KEY, "_rest.*")


def _amounts_are_compared(rules: Sequence[MatchRule]) -> bool:
    return all(("dc_amount", "dc_amount") in zip(rule.gl_columns, rule.swift_columns) for rule in rules)


def upsert_run(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landed_by: dt.datetime | None = None,
    rules: Sequence[MatchRule] = DEFAULT_RULES,
    parts: int = PARTS,
) -> list[int]:
    """One run over the lines landed by ``landed_by`` (all when None). Returns the parts rewritten.

    A table keeps the number of ``parts`` that it started with. Runs on one table must
    not overlap in time.
    """
    gl, swift, amap = tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), tables.account_map(spark, data_dir)
    if landed_by is not None:
        bound = F.lit(landed_by)
        gl, swift = gl.where(F.col("loaded_at") <= bound), swift.where(F.col("loaded_at") <= bound)
    before = current_parts(spark, table)
    parts = next((row["parts"] for row in before.values()), parts)
    sides = {
        SIDE_GL: _with_part(prepare.cascade_gl(gl, amap).rows, parts),
        SIDE_SWIFT: _with_part(prepare.cascade_swift(swift, amap), parts),
    }
    cells = _cell_sums(sides, rules)
    now = _checksums(cells)
    was = {part: row["checksum"] for part, row in before.items() if row["checksum"]}
    changed = sorted(part for part in now.keys() | was.keys() if now.get(part) != was.get(part))
    if changed and not _amounts_are_compared(rules):
        changed = sorted(now.keys() | was.keys())
    if not changed:
        return []

    touched = [row for row in cells if row["part"] in changed]
    # Small tables are spread over all cores too.
    share = min(TASK_ROWS, -(-sum(row["n_rows"] for row in touched) // spark.sparkContext.defaultParallelism))
    tasks = _deal_out(touched, share) if _amounts_are_compared(rules) else {}
    crowded = [row["cell"] for row in touched if row["cell"] not in tasks]
    run = uuid.uuid4().hex
    path = f"{table}/rows/{run}"
    carry = (*matching.LABEL_CARRY, "part")

    if tasks or not crowded:
        task_of_cell = ",".join(str(tasks.get(cell, -1)) for cell in range(max(tasks, default=0) + 1))
        task = F.get(F.split(F.lit(task_of_cell), ",").cast("array<int>"), F.col("cell"))
        dealt = [rows.withColumn("task", task).where("task >= 0") for rows in sides.values()]
        labelled = label_cascade(*dealt, rules, carry=(*carry, "task"), group="task", groups=max(tasks.values(), default=0) + 1)
        _one_row_per_key(labelled, "task").write.partitionBy("part").parquet(path)
    if crowded:
        labelled = label_cascade(*(rows.where(F.col("cell").isin(crowded)) for rows in sides.values()), rules, carry=carry)
        # Gathers each part in few files, and splits a part that one amount fills.
        _one_row_per_key(labelled).hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(path)

    written = spark.read.schema(_STORED).parquet(f"{table}/rows/{run}").groupBy("part").count().collect()
    n_rows = {row["part"]: row["count"] for row in written}
    version = 1 + max((row["version"] for row in before.values()), default=0)
    records = [(version, part, parts, run, n_rows.get(part, 0), now.get(part)) for part in changed]
    spark.createDataFrame(records, _COMMIT).coalesce(1).write.mode("append").parquet(f"{table}/_commits")
    return changed


DEFAULT_RUNS = (
    dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc),
    None,
)


def upsert_match_status(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[dt.datetime | None] = DEFAULT_RUNS,
    table: str | None = None,
) -> DataFrame:
    """Runs the merge once per landing cut-off (the last over everything landed)
    and returns the table after the last run. Given the ``table`` folder of an
    earlier call, it goes on from there; without one, it starts a new table."""
    table = table or new_run_dir(spark, "upsert_match_status")
    for landed_by in runs:
        upsert_run(spark, data_dir, table, landed_by)
    return current_status(spark, table)
