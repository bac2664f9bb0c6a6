"""Report expressions: month labels, exact percentages and turnaround categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WITHIN_1_DAY = "Within 1 day"
WITHIN_3_DAYS = "Within 3 days"
OVER_3_DAYS = "Over 3 days"


def month_start(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def month_label(month: Column | str) -> Column:
    """Full English month name padded with spaces to nine characters, a space, and the year."""
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.rpad(F.date_format(m, "MMMM"), 9, " "), F.lit(" "), F.date_format(m, "yyyy"))


def percentage(part: str, total: str) -> Column:
    """100 * part / total rounded to two decimals, halves away from zero, as a double.

    ``part`` and ``total`` name non-negative count columns. Rounding is done in integer arithmetic
    on the exact ratio, hundredths = (20000 * part + total) div (2 * total), so no binary
    fraction can tip a half.
    """
    p = f"CAST(`{part}` AS BIGINT)"
    t = f"CAST(`{total}` AS BIGINT)"
    return F.expr(f"CASE WHEN {t} > 0 THEN CAST(({p} * 20000 + {t}) div (2 * {t}) AS DOUBLE) / 100 END")


def turnaround_category(tat: Column | str, limits: tuple[int, int] = (24, 72)) -> Column:
    """Bucket a turnaround: at most the first limit, at most the second, else (and NULL) over."""
    t = F.col(tat) if isinstance(tat, str) else tat
    low, high = limits
    return (
        F.when(t <= low, F.lit(WITHIN_1_DAY))
        .when(t <= high, F.lit(WITHIN_3_DAYS))
        .otherwise(F.lit(OVER_3_DAYS))
    )
