"""Edge cases of the column functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brewline.functions import (
    active_flag,
    blank_to_null,
    days_in_month,
    normalize_currency,
    null_placeholders,
    offset_missing,
    orphan_reason,
    pad_key,
    parse_bool,
    parse_date,
    parse_eu_decimal,
    parse_number,
    parse_percent,
    parse_timestamp,
    percent_of,
    standardize,
)
from brewline.functions import vocab


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_formats(spark):
    got = _one(spark, ["20240301", "01.03.2024", "2024-03-01", "00000000", "20240230", "1.3.2024", " 20240301",
                       "", None, "29.02.2024", "2023-02-29"], parse_date)
    d = dt.date(2024, 3, 1)
    assert got == [d, d, d, None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_calendar_formats(spark):
    got = _one(spark, ["2024-03-01", "01/03/2024", "31/02/2024", "01.03.2024"],
               lambda c: parse_date(c, vocab.CALENDAR_DATE_FORMATS))
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]


def test_parse_eu_decimal(spark):
    got = _one(spark, ["5.602,68", "5602,68", "4.8", "1.320.000,00", "abc", None, "-12,5"],
               lambda c: parse_eu_decimal(c, 15, 2))
    assert got == [Decimal("5602.68"), Decimal("5602.68"), Decimal("48.00"), Decimal("1320000.00"), None, None,
                   Decimal("-12.50")]


def test_tax_placeholders_are_null_but_other_case_is_not(spark):
    got = _one(spark, ["n/a", "N/A", "#N/A", "NULL", "-", "", "12,00"], null_placeholders)
    assert got == [None, "N/A", None, None, None, None, "12,00"]


def test_parse_percent(spark):
    got = _one(spark, ["97,80000305175781%", "100%", "12,345%", None], parse_percent)
    assert got == [Decimal("0.9780"), Decimal("1.0000"), Decimal("0.1235"), None]


def test_parse_int_is_strict_about_fractions(spark):
    assert _one(spark, ["12", " 12", "12.0", "x"], lambda c: parse_number(c, "int")) == [12, 12, None, None]


def test_currency_and_units(spark):
    assert _one(spark, ["lkr", "Rs.", " rs. ", "LKR ", "usd", None], normalize_currency) == \
        ["LKR", "LKR", "LKR", "LKR", "USD", None]
    assert _one(spark, [" ea ", "", "  ", None, "Cs"], blank_to_null) == ["EA", None, None, None, "CS"]


def test_pad_key_never_truncates(spark):
    got = _one(spark, ["1001", " 1001 ", "000000000000001001", "1234567890123456789", ""], pad_key)
    assert got == ["000000000000001001", "000000000000001001", "000000000000001001", "1234567890123456789",
                   "000000000000000000"]


def test_region_synonyms_keep_unmatched_case(spark):
    got = _one(spark, [" north-central ", "Western Prov.", "UWA", "Lakeside", None, "  eastern"], standardize)
    assert got == ["North Central", "Western", "Uva", "Lakeside", None, "Eastern"]


def test_parse_bool(spark):
    got = _one(spark, ["y", " YES ", "True", "1", "0", "no", "N", "maybe", "2", "?", None], parse_bool)
    assert got == [True, True, True, True, False, False, False, None, None, None, None]


def test_active_flag_never_null(spark):
    assert _one(spark, [None, "", "  ", "X", "Y", "\t"], active_flag) == [True, True, True, False, False, False]


def test_offsets_and_instants(spark):
    texts = ["2024-03-01T10:00:00", "2024-03-01T10:00:00+05:30", "2024-03-01T10:00:00+0530",
             "2024-03-01T04:30:00Z", None, "garbage"]
    assert _one(spark, texts, offset_missing) == [True, False, False, False, False, True]
    got = _one(spark, texts, lambda c: parse_timestamp(c, "+05:30"))
    at = dt.datetime(2024, 3, 1, 4, 30)
    assert got[:4] == [at, at, at, at] and got[4] is None and got[5] is None
    assert _one(spark, ["2024-03-01T10:00:00"], parse_timestamp) == [dt.datetime(2024, 3, 1, 10, 0)]


def test_orphan_reasons(spark):
    got = _one(spark, [None, "0000000000", "#", "0009999999"], orphan_reason)
    assert got == ["NULL_CUSTOMER_ID", "PLACEHOLDER_CUSTOMER_ID", "INVALID_CUSTOMER_ID", "CUSTOMER_NOT_IN_MASTER_DATA"]


def test_days_in_month(spark):
    assert _one(spark, ["2024-02", "2023-02", "2024-12", "bad"], days_in_month) == [29, 28, 31, None]


@pytest.mark.parametrize("part,whole,want", [(1, 3, Decimal("33.33")), (2, 3, Decimal("66.67")), (0, 0, None),
                                             (5, 5, Decimal("100.00"))])
def test_percent_of_rounds_half_up(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percent_of(F.col("p"), F.col("w"))).first()[0] == want
