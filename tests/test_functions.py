"""Unit cases for the per-value rules, evaluated by Spark on rows the tests build.

Names, phone numbers and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidydesk.functions.ids import CROCKFORD_DIGITS, fallback_id, ulid_for_key
from tidydesk.functions.reporting import month_label, percentage, turnaround_category
from tidydesk.functions.text import clean_header, clean_name, strip_text, title_case
from tidydesk.functions.values import normalize_phone, parse_date, parse_turnaround, phone_rule


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_headers(spark):
    raw = ["NAME OF CC REP", "Log Date", " Log  Date ", "LogDate", "TAT", "Tat", "tat", "DOB", "REMARKS",
           "logDate", "Account Type", "Name Of Cc Rep", "T At"]
    assert _apply(spark, raw, clean_header) == [
        "nameOfCcRep", "logDate", "logDate", "logDate", "turnaroundTime", "turnaroundTime", "turnaroundTime",
        "dateOfBirth", "remarks", "logDate", "accountType", "nameOfCcRep", "tAt",
    ]


def test_strip_text(spark):
    assert _apply(spark, ["\ta ", "  ", None, " in  ner ", "\x1cx\x1f"], strip_text) == ["a", "", None, "in  ner", "x"]


def test_clean_names(spark):
    raw = [None, "", "None", "NAN", " null ", "   ", "ama-serwaa ATM", "dɔkɔ o'sira", " NaN"]
    assert _apply(spark, raw, clean_name) == [
        "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Ama-Serwaa Atm", "Dɔkɔ O'Sira", "Unknown",
    ]


@pytest.mark.parametrize("text", ["o'brien", "ama-serwaa ATM", "don't", "3rd floor", "ɔdɔ ɛyɛ", "ATM", "a\tb",
                                  "x y", "Ref#a1b2", "", "éric du-pont", "hello  world"])
def test_title_case_matches_letter_runs(spark, text):
    (out,) = _apply(spark, [text], title_case)
    assert out == text.title()
    (again,) = _apply(spark, [out], title_case)
    assert again == out


def test_turnaround_parsing(spark):
    raw = ["3", "3.0", "7.00", " 4", "-4", "-0", "2.5", "abc", "1d", "", None, "+2"]
    assert _apply(spark, raw, parse_turnaround) == [3, 3, 7, 4, -4, 0, None, None, None, None, None, 2]


def test_dates(spark):
    raw = ["2025-01-05 10:30:00", "03/04/2025", "2025-02-30", "2024-03-05", "3/5/2024", "05-Mar-2024",
           "n/a", "TBD", "", "13/45/2024", "27597", None, " 2024-03-05 ", "2024-03-05 25:00:00"]
    assert _apply(spark, raw, parse_date) == [
        dt.date(2025, 1, 5), dt.date(2025, 3, 4), None, dt.date(2024, 3, 5), dt.date(2024, 3, 5), None,
        None, None, None, None, None, None, dt.date(2024, 3, 5), None,
    ]
    assert _apply(spark, ["03/04/2025"], lambda c: parse_date(c, day_first=True)) == [dt.date(2025, 4, 3)]


def test_phones(spark):
    good = ["024 412-3456", "233244123456", "+233 24 412 3456", "244123456", "0244123456", "+233244123456"]
    assert set(_apply(spark, good, normalize_phone)) == {"+233244123456"}
    assert _apply(spark, ["024412345"], normalize_phone) == ["+233024412345"]
    bad = ["+233 0244123456", "00233244123456", "0244123456/0201234567", "12345", "None", None, "0244123456.0"]
    assert _apply(spark, bad, normalize_phone) == [None] * len(bad)
    assert _apply(spark, ["0244123456", "233244123456", "244123456", "12", None], phone_rule) == [
        "local10", "intl12", "nine", "invalid", "missing",
    ]
    # Normalising a normalised phone changes nothing.
    assert _apply(spark, _apply(spark, good, normalize_phone), normalize_phone) == ["+233244123456"] * len(good)


def test_percentage_rounds_exact_halves(spark):
    df = spark.createDataFrame([(1, 32), (201, 20000), (2, 3), (0, 5)], "p long, t long")
    got = [r[0] for r in df.select(percentage("p", "t")).collect()]
    assert got == [3.13, 1.01, 66.67, 0.0]


def test_turnaround_category(spark):
    got = _apply(spark, [-1, 24, 25, 72, 73, None], turnaround_category, "long")
    assert got == ["Within 1 day", "Within 1 day", "Within 3 days", "Within 3 days", "Over 3 days", "Over 3 days"]


def test_month_label(spark):
    got = _apply(spark, [dt.date(2025, 5, 1), dt.date(2024, 12, 31)], month_label, "date")
    assert got == ["May       2025", "December  2024"]


def test_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("profile", "P1"), ("phone", "+233244000001"), ("phone", "P1"), (None, None)], "t string, k string")
    ids = [r[0] for r in df.select(ulid_for_key(F.col("t"), F.col("k"), "salt", 1735689600000)).collect()]
    assert ids[3] is None
    assert len(set(ids[:3])) == 3
    assert all(len(i) == 26 and set(i) <= set(CROCKFORD_DIGITS) for i in ids[:3])
    again = [r[0] for r in df.select(ulid_for_key(F.col("t"), F.col("k"), "salt", 1735689600000)).collect()]
    assert again == ids
    fb = [r[0] for r in df.select(fallback_id("salt", F.col("t"), F.col("k"))).collect()]
    assert all(len(x) == 37 and x.startswith("ULID_") for x in fb) and len(set(fb)) == 4
