"""Why the rule cascade left a row open, told from the other side's rows that share a reference.

A reference may be shared by very many lines on both sides. So rows are never paired: the other
side is reduced to its distinct references, currencies and amounts, and the
nearest amount is found among sorted values that are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators.cascade import UNMATCHED
from ledgermatch.operators.strict import REFERENCE_PAIRS
from ledgermatch.session import broadcast_if_small, stage


def nearest_gaps(asked: DataFrame, known: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """For each row of ``asked`` the ``gap`` to the nearest ``value`` of its ``group`` in ``known``.

    ``asked`` holds each group and value once. Values are sorted across
    partitions, so a large group takes part of several tasks. What a task can't
    see, the nearest known values before and after its range, comes from one row
    per task. Groups that ``known`` lacks have a null gap; null values and groups drop out.
    """
    group = list(group)
    points = asked.select(*group, value, F.lit(False).alias("_known")).unionByName(
        known.select(*group, value, F.lit(True).alias("_known"))
    ).dropna()
    # Written once, so that all uses below see the same ranges.
    points = stage(points.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()), "nearest", "points")
    known_value = F.when(F.col("_known"), F.col(value))
    piece = Window.partitionBy("_part", *group)
    upward = piece.orderBy(F.col(value)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    downward = piece.orderBy(F.col(value).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = points.select("*", F.max(known_value).over(upward).alias("_below"), F.min(known_value).over(downward).alias("_above"))

    # Only the first and the last group of a range can go on in another one.
    whole = F.struct(*group)
    edges = points.groupBy("_part").agg(F.array_distinct(F.array(F.min(whole), F.max(whole))).alias("_ends"))
    edges = edges.select("_part", F.inline("_ends"))
    ends = points.join(broadcast_if_small(edges), ["_part", *group]).groupBy("_part", *group).agg(
        F.min(known_value).alias("_least"), F.max(known_value).alias("_most")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*group).orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = ends.select("_part", *group, F.max("_most").over(earlier).alias("_before"), F.min("_least").over(later).alias("_after"))
    gap = F.least(F.col(value) - F.greatest("_below", "_before"), F.least("_above", "_after") - F.col(value))
    return near.where("NOT _known").join(broadcast_if_small(beyond), ["_part", *group], "left").select(*group, value, gap.alias("gap"))


def explain_breaks(labelled: DataFrame) -> DataFrame:
    """The ``Unmatched`` rows of ``labelled`` with ``reason`` and ``amount_gap``.

    ``labelled`` holds the cascade's rows with the reference columns of both sides; it
    is read several times. Rows of the other side are related, whatever their
    label, when the references of any rule agree. The first reason that holds counts:

    * ``no_currency``, ``no_amount``: the row lacks what every rule compares;
    * ``no_counterpart``: no row is related;
    * ``counterpart_taken``: a related row has the same amount and currency, but an earlier rule took it;
    * ``amount_differs``: a related row has the same currency; ``amount_gap`` is the least difference, null if they have no amounts;
    * ``currency_differs``: a related row has the same amount;
    * ``both_differ``: none of the above.
    """
    is_gl = F.col("side") == SIDE_GL
    references = {f"_reference_{i}": F.when(is_gl, F.col(g)).otherwise(F.col(s)) for i, (g, s) in enumerate(REFERENCE_PAIRS)}
    rows = labelled.withColumns(references)
    key, values = ["side", "rule", "reference"], ["account_currency", "dc_amount"]
    by_rule = F.posexplode(F.array(*references)).alias("rule", "reference")
    open_rows = rows.where(F.col("matching_rule") == UNMATCHED)
    asked = stage(
        open_rows.dropna(subset=values).select("side", by_rule, *values).dropna().distinct(), "explain_breaks", "asked"
    )
    other_side = F.when(is_gl, SIDE_SWIFT).otherwise(SIDE_GL).alias("side")
    # Most rows share no reference with an open row of the other side. They are left out first.
    related = rows.select(other_side, by_rule, *values).where("reference IS NOT NULL").join(asked, key, "left_semi")
    related = stage(related.distinct(), "explain_breaks", "related")

    def seen(columns: list[str], flag: str) -> DataFrame:
        return related.select(*columns).distinct().withColumn(flag, F.lit(True))

    facts = stage(
        asked.join(seen(key, "_related"), key)
        .join(seen([*key, "account_currency"], "_same_currency"), [*key, "account_currency"], "left")
        .join(seen([*key, "dc_amount"], "_same_amount"), [*key, "dc_amount"], "left")
        .join(nearest_gaps(asked, related, [*key, "account_currency"], "dc_amount"), [*key, *values], "left"),
        "explain_breaks", "facts",
    )
    flags = ["_related", "_same_currency", "_same_amount", "gap"]
    for i, reference in enumerate(references):
        own = facts.where(F.col("rule") == i).select(
            "side", F.col("reference").alias(reference), *values, *(F.col(c).alias(f"{c}_{i}") for c in flags)
        )
        open_rows = open_rows.join(own, ["side", reference, *values], "left")
    any_rule = lambda flag: reduce(or_, (F.coalesce(f"{flag}_{i}", F.lit(False)) for i in range(len(references))))
    gap = F.least(*(f"gap_{i}" for i in range(len(references))))
    reason = (
        F.when(F.col("account_currency").isNull(), "no_currency")
        .when(F.col("dc_amount").isNull(), "no_amount")
        .when(~any_rule("_related"), "no_counterpart")
        .when(gap == 0, "counterpart_taken")
        .when(any_rule("_same_currency"), "amount_differs")
        .when(any_rule("_same_amount"), "currency_differs")
        .otherwise("both_differ")
    )
    explained = open_rows.select(*labelled.columns, reason.alias("reason"), gap.alias("_gap"))
    return explained.withColumn("amount_gap", F.when(F.col("reason") == "amount_differs", F.col("_gap")).cast("decimal(22,4)")).drop("_gap")
