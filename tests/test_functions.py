"""Column expressions: text folding, calendar labels and exact money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions import (dmy_text, exact_mean, leading_chars_equal, line_amount,
                                month_name, month_start_text, quarter, ratio, text_contains,
                                text_equals, text_in, text_starts_with, year_month_text,
                                year_third)


def test_text_predicates_fold_case_and_trailing_spaces(spark):
    # names made up for the test, including Cyrillic and padded spellings
    df = spark.createDataFrame([("Air Freight",), ("air freight   ",), (" Air Freight",),
                                ("ПЕЛЛАМ Тойс",), ("Airfreight",), (None,)], "s string")
    rows = df.select("s", text_equals("s", "AIR FREIGHT").alias("eq"),
                     text_in("s", ["x", "Air freight "]).alias("inn"),
                     text_contains("s", "пеллам").alias("has"),
                     text_starts_with("s", "air").alias("pre"),
                     leading_chars_equal("s", 3, "AIR").alias("left3")).collect()
    got = {r.s: (r.eq, r.inn, r.has, r.pre, r.left3) for r in rows}
    assert got["Air Freight"] == (True, True, False, True, True)
    assert got["air freight   "] == (True, True, False, True, True)
    assert got[" Air Freight"] == (False, False, False, False, False)
    assert got["ПЕЛЛАМ Тойс"] == (False, False, True, False, False)
    assert got["Airfreight"] == (False, False, False, True, True)
    assert got[None] == (None, None, None, None, None)


def test_wildcards_are_literal(spark):
    df = spark.createDataFrame([("50% off",), ("500 off",), ("a_b",), ("axb",)], "s string")
    assert [r.s for r in df.where(text_contains("s", "0%")).collect()] == ["50% off"]
    assert [r.s for r in df.where(text_contains("s", "_")).collect()] == ["a_b"]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 1),), (dt.date(2013, 12, 31),),
                                (dt.date(2014, 5, 9),), (dt.date(2014, 8, 31),), (None,)], "d date")
    rows = df.select(dmy_text("d"), month_name("d"), quarter("d"), year_third("d"),
                     month_start_text("d"), year_month_text("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("01.03.2016", "March", 1, 1, "01.03.2016", "2016-03"),
        ("31.12.2013", "December", 4, 3, "01.12.2013", "2013-12"),
        ("09.05.2014", "May", 2, 2, "01.05.2014", "2014-05"),
        ("31.08.2014", "August", 3, 2, "01.08.2014", "2014-08"),
        (None, None, None, 3, None, None),
    ]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("0.10")), (7, Decimal("0.20")), (1, None)],
                               "q int, p decimal(18,2)")
    amounts = df.select(line_amount("q", "p").alias("a"))
    assert amounts.schema["a"].dataType.simpleString() == "decimal(29,2)"
    assert [r.a for r in amounts.collect()] == [Decimal("0.30"), Decimal("1.40"), None]
    mean = df.agg(exact_mean("p").alias("m"), F.sum(line_amount("q", "p")).alias("s")).first()
    assert mean.m == 0.15 and mean.s == Decimal("1.70")
    zero = spark.range(1).select(ratio(F.lit(5), F.lit(0)).alias("r")).first()
    assert zero.r is None


def test_rollup_level_tells_subtotals_from_null_keys(spark):
    from quayside.operators import calendar_rollup

    # made-up rows: one with a genuine NULL salesperson
    df = spark.createDataFrame([(dt.date(2015, 1, 5), 1, 10), (dt.date(2015, 1, 6), None, 5)],
                               "d date, sp long, q int")
    rows = calendar_rollup(df, "d", [F.sum("q").alias("q")], extra_keys=["sp"],
                           with_level=True).collect()
    got = {(r.year, r.month, r.sp, r.q, r.rollup_level) for r in rows
           if r.year is not None and r.month is not None}
    assert (2015, 1, None, 5, 0) in got and (2015, 1, None, 15, 1) in got
    assert {r.rollup_level for r in rows} == {0, 1, 3, 7}
