from decimal import Decimal

import datetime as dt

from pyspark.sql import functions as F

from ledgermatch.functions import (
    amount_is_bad,
    amount_is_missing,
    dr_cr_three_way,
    dr_cr_two_way,
    parse_amount,
    parse_gl_value_date,
    parse_swift_value_date,
)


def test_amount_text_forms(spark):
    cases = [
        ("-1234.56", Decimal("-1234.5600"), False, False),
        ("  12.5 ", Decimal("12.5000"), False, False),
        ("12e0", Decimal("12.0000"), False, False),
        ("700", Decimal("700.0000"), False, False),
        ("1,234.56", None, True, False),
        ("NaN", None, True, False),
        ("", None, False, True),
        ("   ", None, False, True),
        (None, None, False, True),
        ("12.", None, True, False),
        ("1.23456", Decimal("1.2346"), False, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(
        parse_amount(F.col("t")).alias("a"), amount_is_bad(F.col("t")).alias("b"), amount_is_missing(F.col("t")).alias("m")
    ).collect()
    for (text, amount, bad, missing), row in zip(cases, got):
        assert row["a"] == amount, text
        assert row["b"] is bad, text
        assert row["m"] is missing, text


def test_blank_amount_is_bad_for_matchers(spark):
    df = spark.createDataFrame([("",), (None,), ("5",)], "t string")
    got = [r[0] for r in df.select(amount_is_bad(F.col("t"), empty_is_bad=True)).collect()]
    assert got == [True, False, False]


def test_value_dates(spark):
    df = spark.createDataFrame(
        [("2026-07-01",), ("01/07/2026",), ("260701",), ("2026-02-30",), ("2026-7-1",), ("",), (None,)], "t string"
    )
    got = df.select(parse_gl_value_date(F.col("t")).alias("g"), parse_swift_value_date(F.col("t")).alias("s")).collect()
    d = dt.date(2026, 7, 1)
    assert [r["g"] for r in got] == [d, d, None, None, None, None, None]
    assert [r["s"] for r in got] == [d, None, d, None, None, None, None]


def test_debit_credit(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.0,), (None,)], "a double")
    got = df.select(dr_cr_two_way(F.col("a")), dr_cr_three_way(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [("Dr", "Dr"), ("Cr", None), ("Cr", "Cr"), ("Cr", None)]
