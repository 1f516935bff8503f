"""Counterpart scoring: exact pair rates against brute force, and held-out ranking."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators import suggest
from ledgermatch.plans import matching

SCHEMA = ("side string, feed_file_name string, line_no long, account_number string, matching_rule string, "
          "dc_amount decimal(22,4), dr_cr string, value_day date, ref_a string, ref_b string")


def _lines(spark):
    # Made-up open lines on two accounts, with repeated amounts, signs and dates.
    day = dt.date(2026, 7, 1)
    rows = []
    for i in range(12):
        side = SIDE_GL if i % 2 == 0 else SIDE_SWIFT
        rows.append((side, "F", i, "A" if i < 8 else "B", "Unmatched", Decimal(10 + (i % 3)), "Dr" if i % 4 < 2 else "Cr",
                     day + dt.timedelta(days=i % 5), f"R{i % 4}", None))
    return spark.createDataFrame(rows, SCHEMA), rows


def test_pair_rates_equal_brute_force(spark):
    df, rows = _lines(spark)
    rates = suggest._rates(df, ["account_number"], df)
    pairs = [(g, s) for g, s in itertools.product(rows, rows)
             if g[0] == SIDE_GL and s[0] == SIDE_SWIFT and g[3] == s[3]]
    assert rates["pairs"] == len(pairs)
    assert rates["sign_equal"] == sum(g[6] == s[6] for g, s in pairs)
    assert rates["date_close"] == sum(abs((g[7] - s[7]).days) <= suggest.DATE_DAYS for g, s in pairs)


def test_every_break_gets_its_nearest_lines(spark):
    df, rows = _lines(spark)
    got = {(r["g_line_no"], r["s_line_no"]) for r in suggest.candidates(df).collect()}
    sharing = {}
    for g, s in itertools.product(rows, rows):
        if g[0] == SIDE_GL and s[0] == SIDE_SWIFT and g[3] == s[3] and (g[5] == s[5] or g[8] == s[8]):
            sharing.setdefault(g[2], {})[s[2]] = abs((g[7] - s[7]).days)
    assert {g for g, _ in got} == set(sharing)
    for g, days in sharing.items():
        offered = [days[s] for own, s in got if own == g]  # fails on a line that shares nothing
        assert min(offered) == min(days.values())


def test_common_amount_offers_a_few_lines_to_each_break(spark):
    day = dt.date(2026, 7, 1)
    rows = [(side, "F", i, "A", "Unmatched", Decimal(100), "Dr", day, None, None)
            for side in (SIDE_GL, SIDE_SWIFT) for i in range(200)]
    found = suggest.candidates(spark.createDataFrame(rows, SCHEMA)).select("g_line_no", "s_line_no").collect()
    assert {r[0] for r in found} == {r[1] for r in found} == set(range(200))
    assert len(found) <= 5 * 200


def test_weights_of_two_lines(spark):
    day = dt.date(2026, 7, 1)
    rows = [(side, "F", 1, "A", "Unmatched", Decimal(5), "Dr", day, "X", "Y") for side in (SIDE_GL, SIDE_SWIFT)]
    assert set(suggest.learn_weights(spark.createDataFrame(rows, SCHEMA))) == set(suggest.FEATURES)


def test_held_out_matches_rank_first(spark, data_root):
    """Treat the cascade's rule-1 matches as open and check that the scoring puts
    the true counterpart first for most of them."""
    folder = os.path.join(data_root, "sf0.01")
    labelled = matching._value_date(matching.cascade_labels(spark, folder)).withColumnRenamed(
        "value_date_parsed", "value_day").drop("value_date")
    lines = suggest.lines_for_scoring(labelled)
    weights = suggest.learn_weights(lines)
    held = lines.where(F.col("matching_rule") == "Rule 1")
    truth = (
        held.where(F.col("side") == SIDE_GL).alias("g")
        .join(held.where(F.col("side") == SIDE_SWIFT).alias("s"),
              (F.col("g.ref_a") == F.col("s.ref_a")) & (F.col("g.dc_amount") == F.col("s.dc_amount"))
              & (F.col("g.account_number") == F.col("s.account_number")))
        .select(F.col("g.feed_file_name").alias("gl_feed_file_name"), F.col("g.line_no").alias("gl_line_no"),
                F.col("s.feed_file_name").alias("swift_feed_file_name"), F.col("s.line_no").alias("swift_line_no"))
    )
    top = suggest.score_candidates(suggest.candidates(held), weights, top=1)
    joined = truth.join(top, ["gl_feed_file_name", "gl_line_no", "swift_feed_file_name", "swift_line_no"])
    n_truth = truth.select("gl_feed_file_name", "gl_line_no").distinct().count()
    assert joined.count() / n_truth > 0.9


def test_values_of_one_side_alone_are_not_numbered(spark, monkeypatch):
    numbered, number = [], suggest.number_within_groups

    def counted(df, *args):
        numbered.append(df.count())
        return number(df, *args)

    monkeypatch.setattr(suggest, "number_within_groups", counted)
    day = dt.date(2026, 7, 1)
    # Made-up lines: one ledger line shares its amount with the only statement line.
    rows = [(SIDE_GL, "F", i, "A", "Unmatched", Decimal(i), "Dr", day, f"G{i}", None) for i in range(1, 10)]
    rows.append((SIDE_SWIFT, "F", 1, "A", "Unmatched", Decimal(4), "Dr", day, "S", None))
    found = suggest.candidates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.g_line_no, r.s_line_no) for r in found] == [(4, 1)]
    assert numbered == [2, 2]
