"""Approximate jobs against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from ledgermatch.functions import parse_amount
from ledgermatch.plans import quality, reports
from ledgermatch.sources import tables


def test_distinct_references_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["side"], r["account_key"]): r["distinct_refs"]
           for r in quality.approx_distinct_references_by_account(spark, folder).collect()}
    lines = tables.feed_lines(tables.gl_entries(spark, folder), tables.swift_lines(spark, folder))
    exact = {(r["side"], r["account_key"]): r["n"] for r in
             lines.groupBy("side", "account_key").agg(F.count_distinct("reference_1").alias("n")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v if v else float(got[k] != 0) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, q, returned):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == returned]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_amount_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = quality.approx_amount_quantiles_by_currency(spark, folder).collect()
    lines = tables.distinct_lines(tables.feed_lines(tables.gl_entries(spark, folder), tables.swift_lines(spark, folder)))
    sizes = defaultdict(list)
    for r in lines.select("side", "currency", F.abs(parse_amount(F.col("amount_text"))).alias("a")).collect():
        if r["a"] is not None:
            sizes[(r["side"], r["currency"])].append(r["a"])
    for r in out:
        vals = sizes[(r["side"], r["currency"])]
        assert r["line_count"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["side"], r["currency"], col)


def test_sample_is_min_k_n_distinct_and_repeatable(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = reports.sample_open_items_for_review(spark, folder, k=5, seed=3)
    b = reports.sample_open_items_for_review(spark, folder, k=5, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    picked = defaultdict(set)
    for r in a.collect():
        picked[r["gl_number"]].add((r["sheet"], r["row_no"]))
    ledger = tables.ledger_status(spark, folder)
    n = {r["gl_number"]: r["n"] for r in ledger.where((F.col("matching_status") == "UNMATCHED")
         & F.col("gl_number").isNotNull()).groupBy("gl_number").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {g: len(s) for g, s in picked.items()} == {g: min(5, c) for g, c in n.items()}


def test_heavy_accounts_are_exact(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r["side"], r["account_key"]) for r in quality.heavy_accounts(spark, folder).collect()}
    lines = tables.distinct_lines(tables.feed_lines(tables.gl_entries(spark, folder), tables.swift_lines(spark, folder)))
    total = {r["side"]: r["n"] for r in lines.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = lines.where(F.col("account_key").isNotNull()).groupBy("side", "account_key").count().collect()
    assert got == {(r["side"], r["account_key"]) for r in counts if r["count"] / total[r["side"]] >= 0.01}


def test_open_age_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = reports.approx_open_age_quantiles(spark, folder).collect()
    ledger = tables.ledger_status(spark, folder)
    ages = defaultdict(list)
    for r in ledger.where((F.col("matching_status") == "UNMATCHED") & F.col("gl_number").isNotNull()
                          & F.col("ageing").isNotNull()).select("gl_number", "currency", "ageing").collect():
        ages[(r["gl_number"], r["currency"])].append(r["ageing"])
    assert {(r["gl_number"], r["currency"]) for r in out} == set(ages)
    for r in out:
        vals = ages[(r["gl_number"], r["currency"])]
        assert r["open_count"] == len(vals)
        assert _rank_ok(vals, 0.5, r["age_p50"]) and _rank_ok(vals, 0.9, r["age_p90"])
