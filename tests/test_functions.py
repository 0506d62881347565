"""Hand-computed cases for the parsing and text expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import (amenity_count, flag, iso_date, letter_tokens, money, month_number,
                                  weekday_number)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_strict_and_lenient(spark):
    values = ["$1,234.00", "-5", "1.2.3", None, "€85", "85 EUR", "", "N/A", "$5.00", ".5"]
    assert _one(spark, values, lambda c: money(c, "strict")) == [1234.0, -5.0, None, None, None, None, None, None, 5.0, 0.5]
    assert _one(spark, values, lambda c: money(c, "lenient")) == [1234.0, 5.0, None, None, 85.0, 85.0, None, None, 5.0, 0.5]


def test_flag_with_and_without_default(spark):
    values = ["t", "FALSE", "x", None, "True", "1", ""]
    assert _one(spark, values, flag) == [1, 0, None, None, 1, None, None]
    assert _one(spark, values, lambda c: flag(c, default=0)) == [1, 0, 0, 0, 1, 0, 0]


def test_iso_date_accepts_only_real_iso_days(spark):
    values = ["2024-02-29", "2024-02-30", "2024-2-3", "15/07/2024", "", None, "2023-12-31"]
    assert _one(spark, values, iso_date) == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2023, 12, 31)]


def test_weekday_and_month_text(spark):
    days = ["Saturday", "Sat", "saturday", "5", "junk", None, "Monday", "6"]
    assert _one(spark, days, weekday_number) == [5, 0, 0, 5, 0, 0, 0, 6]
    months = ["7", "July", "13", None, "-2", "07"]
    assert _one(spark, months, month_number) == [7, 1, 13, 1, -2, 7]


def test_amenity_count(spark):
    assert _one(spark, ["{TV,Wifi}", "{}", None, '["a", "b", "c"]', ""], amenity_count) == [2, 1, 0, 3, 1]


def test_letter_tokens_break_on_non_letters(spark):
    got = _one(spark, ["Très  BIEN!! c'est 3x<br/>top 😀ok"], letter_tokens)
    assert got == [["très", "bien", "c", "est", "x", "br", "top", "ok"]]
