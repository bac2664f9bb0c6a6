"""Parsing rules for phones, dates and turnaround days, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions.text import strip_text

# Phone rule names, in the order they are tried.
PHONE_RULES = ("local10", "intl12", "nine")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_digits(c: Column | str) -> Column:
    """Every ASCII digit of the text, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def phone_rule(c: Column | str, country_code: str = "233", national_digits: int = 9) -> Column:
    """Name of the first phone rule the text fits: local10, intl12, nine, invalid or missing."""
    d = phone_digits(c)
    n = F.length(d)
    return (
        F.when(_col(c).isNull(), F.lit("missing"))
        .when((n == national_digits + 1) & d.startswith("0"), F.lit("local10"))
        .when((n == national_digits + len(country_code)) & d.startswith(country_code), F.lit("intl12"))
        .when(n == national_digits, F.lit("nine"))
        .otherwise(F.lit("invalid"))
    )


def normalize_phone(c: Column | str, country_code: str = "233", national_digits: int = 9) -> Column:
    """Rewrite a phone as ``+<country code>`` and the national digits, or NULL.

    All non-digits are removed; then a trunk-prefixed local number (leading 0), a number with the
    country code, or a bare national number is accepted, in that order. No prefix check.
    """
    d = phone_digits(c)
    n = F.length(d)
    plus = F.lit("+" + country_code)
    return (
        F.when((n == national_digits + 1) & d.startswith("0"), F.concat(plus, F.substring(d, 2, national_digits)))
        .when((n == national_digits + len(country_code)) & d.startswith(country_code), F.concat(F.lit("+"), d))
        .when(n == national_digits, F.concat(plus, d))
    )


def parse_turnaround(c: Column | str) -> Column:
    """Whole days from turnaround text; fractions, junk, empty text and NULL give NULL.

    A plain decimal number with an optional sign and an all-zero fraction (``3.0``, ``-0``)
    gives its integer value.
    """
    s = strip_text(c)
    whole = s.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    return F.when(whole, F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def parse_date(c: Column | str, day_first: bool = False) -> Column:
    """Date from text by one ordered format list, time of day dropped.

    ISO date, ISO date with a 24-hour ``HH:mm:ss`` time, then ``M/d/yyyy`` (``d/M/yyyy`` when
    ``day_first``). Impossible dates and any other layout give NULL.
    """
    s = strip_text(c)
    slash = "d/M/yyyy" if day_first else "M/d/yyyy"
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(
            s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, slash))
    )
