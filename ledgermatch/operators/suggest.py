"""Counterpart suggestions for open breaks, scored by agreement weights.

A candidate pairs an open ledger break with an open statement line of the
same mapped account. Each candidate is scored with Fellegi-Sunter weights
(Fellegi and Sunter, 1969): for every feature, ``log(m/u)`` when the two lines
agree and ``log((1-m)/(1-u))`` when they do not, where ``m`` is the agreement
rate among pairs the rule cascade matched and ``u`` the rate among all pairs
of open lines on one account. Sign and date agreement are learned from the
matches; amount and reference agreement, which the cascade's rules force on
every match, take set rates among true counterparts (``PRIOR_M``).

Both rates are exact and computed from counts per key, never by listing
pairs: a matched key group with ``g`` ledger and ``s`` statement lines holds
``g * s`` pairs, of which those agreeing on the sign number
``g_dr * s_dr + g_cr * s_cr``, and those within ``d`` days are counted by
joining per-day counts with per-day counts shifted by ``-d .. d``.

Candidates share an absolute amount or a reference (trimmed and upper-cased) on
one account. A value carried by many lines doesn't pair them all: each break is
offered the statement lines nearest to it by value date, and the one at its own
position in date order. So every break that shares a value gets candidates, and
their number grows with the number of breaks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators.cascade import DEFAULT_RULES, UNMATCHED
from ledgermatch.operators.numbering import number_within_groups

FEATURES = ("amount_equal", "amount_close", "reference_equal", "sign_equal", "date_close")

# The cascade only matches pairs with equal amounts and references, so its
# matches cannot say how often true counterparts agree on those features;
# these agreement rates among true counterparts are set instead.
PRIOR_M = {"amount_equal": 0.85, "amount_close": 0.10, "reference_equal": 0.80}
DATE_DAYS = 3
CLOSE_SHARE = 0.01


def _norm(ref: Column) -> Column:
    return F.upper(F.trim(ref))


def lines_for_scoring(labelled: DataFrame) -> DataFrame:
    """Mapped cascade rows with the fields the features use."""
    is_gl = F.col("side") == SIDE_GL
    return labelled.where(F.col("account_number").isNotNull()).select(
        "side",
        "feed_file_name",
        "line_no",
        "account_number",
        "matching_rule",
        "dc_amount",
        "dr_cr",
        "value_day",
        _norm(F.when(is_gl, F.col("trans_num")).otherwise(F.col("transation_reference"))).alias("ref_a"),
        _norm(F.when(is_gl, F.col("external_tx_num")).otherwise(F.col("institution_reference"))).alias("ref_b"),
    )


def _pair_totals(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Sum over key groups of left count x right count."""
    return left.join(right, keys).agg(F.sum(F.col("_l") * F.col("_r")).alias("_pairs"))


def _rates(lines: DataFrame, group_keys: list[str], population: DataFrame) -> dict[str, float]:
    """Exact agreement rates of sign and date among all GL x statement pairs that
    share ``group_keys`` within ``population``."""
    gl = population.where(F.col("side") == SIDE_GL)
    sw = population.where(F.col("side") == SIDE_SWIFT)

    def counts(df: DataFrame, extra: list[str], name: str) -> DataFrame:
        return df.groupBy(*group_keys, *extra).agg(F.count(F.lit(1)).alias(name))

    total = _pair_totals(counts(gl, [], "_l"), counts(sw, [], "_r"), group_keys)
    signs = _pair_totals(
        counts(gl.where(F.col("dr_cr").isNotNull()), ["dr_cr"], "_l"),
        counts(sw.where(F.col("dr_cr").isNotNull()), ["dr_cr"], "_r"),
        [*group_keys, "dr_cr"],
    )
    gl_days = counts(gl.where(F.col("value_day").isNotNull()), ["value_day"], "_l")
    sw_days = (
        counts(sw.where(F.col("value_day").isNotNull()), ["value_day"], "_r")
        .select("*", F.explode(F.sequence(F.lit(-DATE_DAYS), F.lit(DATE_DAYS))).alias("_shift"))
        .select(*group_keys, F.date_add("value_day", F.col("_shift")).alias("value_day"), "_r")
    )
    dates = _pair_totals(gl_days, sw_days, [*group_keys, "value_day"])
    named = {"pairs": total, "sign_equal": signs, "date_close": dates}
    rows = reduce(DataFrame.union, [df.select(F.lit(name).alias("name"), "_pairs") for name, df in named.items()])
    return {r["name"]: float(r["_pairs"] or 0) for r in rows.collect()}


def _smoothed(hits: float, n: float) -> float:
    return (hits + 1.0) / (n + 2.0)


def learn_weights(lines: DataFrame) -> dict[str, tuple[float, float]]:
    """(weight when agreeing, weight when not) per feature."""
    # Pairs the cascade matched: rows of both sides with one rule label and
    # equal values of that rule's key.
    matched_m: dict[str, float] = {"pairs": 0.0, "sign_equal": 0.0, "date_close": 0.0}
    for rule, ref_col in zip(DEFAULT_RULES, (("ref_a", "ref_a"), ("ref_b", "ref_b"), ("ref_b", "ref_a"))):
        gl_ref, sw_ref = ref_col
        part = lines.where(F.col("matching_rule") == rule.name).select(
            "*", F.when(F.col("side") == SIDE_GL, F.col(gl_ref)).otherwise(F.col(sw_ref)).alias("_key_ref")
        )
        rates = _rates(part, ["account_number", "_key_ref", "dc_amount"], part)
        for k in matched_m:
            matched_m[k] += rates[k]
    breaks = lines.where(F.col("matching_rule") == UNMATCHED)
    u = _rates(breaks, ["account_number"], breaks)
    # Amount and reference always agree on cascade-matched pairs; among open
    # pairs their agreement is rare. Their rates come from counts as well.
    amount_pairs = _count_pairs(breaks, ["account_number", "dc_amount"])
    refs = F.array_sort(F.array_distinct(F.array_compact(F.array("ref_a", "ref_b"))))
    with_refs = breaks.withColumn("_refs", refs)
    # Pairs that agree on two references were counted once for each.
    ref_pairs = _count_pairs(with_refs.withColumn("_ref", F.explode("_refs")), ["account_number", "_ref"]) - _count_pairs(
        with_refs.where(F.size("_refs") == 2), ["account_number", "_refs"]
    )
    m = {
        **PRIOR_M,
        "sign_equal": _smoothed(matched_m["sign_equal"], matched_m["pairs"]),
        "date_close": _smoothed(matched_m["date_close"], matched_m["pairs"]),
    }
    un = {
        "amount_equal": _smoothed(amount_pairs, u["pairs"]),
        "amount_close": _smoothed(_close_pairs(breaks, amount_pairs), u["pairs"]),
        "reference_equal": _smoothed(ref_pairs, u["pairs"]),
        "sign_equal": _smoothed(u["sign_equal"], u["pairs"]),
        "date_close": _smoothed(u["date_close"], u["pairs"]),
    }
    return {
        f: (math.log(m[f] / un[f]), math.log((1 - m[f]) / (1 - un[f])))
        for f in FEATURES
    }


def _count_pairs(population: DataFrame, keys: list[str]) -> float:
    gl = population.where(F.col("side") == SIDE_GL).groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
    sw = population.where(F.col("side") == SIDE_SWIFT).groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    return float(_pair_totals(gl, sw, keys).first()["_pairs"] or 0)


def _close_pairs(breaks: DataFrame, equal: float) -> float:
    """About how many pairs differ in amount by at most ``CLOSE_SHARE``.

    Amounts are counted in steps of that share. A line's own step and its two
    neighbours span three steps, of which the amounts close to it take two.
    """
    step = F.floor(F.log("dc_amount") / math.log(1 + CLOSE_SHARE))
    near = F.when(F.col("side") == SIDE_GL, F.array(step)).otherwise(F.array(step - 1, step, step + 1))
    around = _count_pairs(breaks.withColumn("_step", F.explode(near)), ["account_number", "_step"])
    return max(0.0, around * 2 / 3 - equal)


LINE = ("feed_file_name", "line_no")


def candidates(breaks: DataFrame) -> DataFrame:
    """Open ledger lines with nearby open statement lines that share an amount or
    a reference on the account; each pair once, with ``g_`` and ``s_`` columns."""
    # One row per line and account: copies of a line are the same line.
    lines = breaks.dropDuplicates(["side", *LINE, "account_number"])
    values = F.array(
        F.concat(F.lit("amount "), F.col("dc_amount").cast("string")),
        *(F.concat(F.lit("reference "), F.col(ref)) for ref in ("ref_a", "ref_b")),
    )
    keyed = lines.withColumn("_value", F.explode(F.array_distinct(F.array_compact(values))))
    # A value that only one side carries offers no candidates.
    shared = keyed.groupBy("account_number", "_value").agg(F.min("side").alias("_least"), F.max("side").alias("_most"))
    keyed = keyed.join(shared.where("_least < _most"), ["account_number", "_value"]).select(
        *breaks.columns,
        F.struct("account_number", "_value").alias("_key"),
        F.struct("account_number", "_value", "side").alias("_own"),
    )
    order = [F.col(c) for c in ("value_day", "side", *LINE)]
    ranked = number_within_groups(number_within_groups(keyed, "_key", order, "_among_all"), "_own", order, "_nth")

    def one_side(side: str, prefix: str) -> DataFrame:
        own = ranked.where(F.col("side") == side)
        return own.select("_key", "_among_all", "_nth", *(F.col(c).alias(prefix + c) for c in breaks.columns))

    # So many statement lines with the same value come before the break.
    before = F.col("_among_all") - F.col("_nth")
    places = F.array_distinct(F.array(before - 1, before, before + 1, before + 2, F.col("_nth")))
    g = one_side(SIDE_GL, "g_").withColumn("_place", F.explode(places)).drop("_among_all", "_nth")
    s = one_side(SIDE_SWIFT, "s_").withColumnRenamed("_nth", "_place").drop("_among_all")
    ends = [f"{prefix}{c}" for prefix in ("g_", "s_") for c in ("account_number", *LINE)]
    return g.join(s, ["_key", "_place"]).drop("_key", "_place").dropDuplicates(ends)


def score_candidates(cands: DataFrame, weights: dict[str, tuple[float, float]], top: int = 5) -> DataFrame:
    diff = F.abs(F.col("g_dc_amount") - F.col("s_dc_amount"))
    agree = {
        "amount_equal": F.col("g_dc_amount") == F.col("s_dc_amount"),
        "amount_close": (diff > 0) & (diff <= F.col("g_dc_amount") * F.lit(CLOSE_SHARE)),
        "reference_equal": F.arrays_overlap(
            F.filter(F.array("g_ref_a", "g_ref_b"), lambda x: x.isNotNull()),
            F.filter(F.array("s_ref_a", "s_ref_b"), lambda x: x.isNotNull()),
        ),
        "sign_equal": F.col("g_dr_cr") == F.col("s_dr_cr"),
        "date_close": F.abs(F.datediff("g_value_day", "s_value_day")) <= DATE_DAYS,
    }
    score = F.lit(0.0)
    flags = []
    for f in FEATURES:
        hit = F.coalesce(agree[f], F.lit(False))
        score = score + F.when(hit, F.lit(weights[f][0])).otherwise(F.lit(weights[f][1]))
        flags.append(hit.alias(f))
    scored = cands.select(
        F.col("g_feed_file_name").alias("gl_feed_file_name"),
        F.col("g_line_no").alias("gl_line_no"),
        F.col("s_feed_file_name").alias("swift_feed_file_name"),
        F.col("s_line_no").alias("swift_line_no"),
        F.col("g_account_number").alias("account_number"),
        score.alias("score"),
        *flags,
    )
    order = Window.partitionBy("gl_feed_file_name", "gl_line_no").orderBy(
        F.col("score").desc(), "swift_feed_file_name", "swift_line_no"
    )
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
