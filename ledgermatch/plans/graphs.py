"""Match groups: ledger entries and statement lines connected by strict pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators.groups import connected_components
from ledgermatch.operators.strict import shared_keys
from ledgermatch.plans import matching
from ledgermatch.sources import tables


def _node(side: str, file_col: str, line_col: str) -> F.Column:
    # Ordered as the group id is defined: side (ledger first), file name, line number.
    rank = 0 if side == SIDE_GL else 1
    return F.struct(
        F.lit(rank).alias("rank"), F.lit(side).alias("side"), F.col(file_col).alias("file"), F.col(line_col).alias("line")
    )


def match_groups_of(keyed: DataFrame) -> DataFrame:
    """Connected sets of lines that share a key. ``keyed`` is a result of ``shared_keys``.

    Every line is linked to the least line of each of its keys, so a key costs one
    edge per line, and the graph holds nothing but lines.
    """
    line = F.when(F.col("side") == SIDE_GL, _node(SIDE_GL, "feed_file_name", "line_no")).otherwise(
        _node(SIDE_SWIFT, "feed_file_name", "line_no")
    )
    lines = keyed.select("rule", "key", line.alias("src"))
    least = lines.groupBy("rule", "key").agg(F.min("src").alias("dst"))
    edges = lines.join(least, ["rule", "key"]).select("src", "dst")
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(
        F.count_if(F.col("node.rank") == 0).alias("gl_lines"),
        F.count_if(F.col("node.rank") == 1).alias("swift_lines"),
    )
    group_id = F.concat_ws(
        "|", F.col("component.side"), F.col("component.file"), F.col("component.line").cast("string")
    )
    return comp.join(sizes, "component").select(
        F.col("node.side").alias("side"),
        F.col("node.file").alias("feed_file_name"),
        F.col("node.line").alias("line_no"),
        group_id.alias("group_id"),
        F.col("gl_lines").cast("bigint"),
        F.col("swift_lines").cast("bigint"),
    )


def match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ledger and statement lines into connected sets linked by strict pairs."""
    gl, swift, amap = tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), tables.account_map(spark, data_dir)
    gl_in, swift_in, _, _ = matching.strict_inputs(gl, swift, amap)
    return match_groups_of(shared_keys(gl_in, swift_in, ["feed_file_name", "line_no"]))
