"""Turnaround repair from the log and resolution dates, with its audit counts.

Rules, in order, with T the turnaround, L the log date, R the resolution date and days = R - L:
1. T < 0, both dates present and L > R: swap L and R and set T to the new days.
2. T still < 0, both dates present and R >= L: T = days.
3. T NULL, both dates present and R >= L: T = days.
Anything else is left alone. The three rules are one projection: each output column reads only
the input values, so the swap and the recomputation see the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.schemas import TURNAROUND_COLUMNS

SWAPPED, RECOMPUTED, IMPUTED = "swapped", "recomputed", "imputed"


class TurnaroundColumnsMissing(ValueError):
    """Raised when the table lacks one of the three turnaround columns."""


def require_turnaround_columns(df: DataFrame) -> None:
    missing = [c for c in TURNAROUND_COLUMNS if c not in df.columns]
    if missing:
        raise TurnaroundColumnsMissing(f"turnaround repair needs the columns {list(TURNAROUND_COLUMNS)}; missing {missing}")


def repair_rule():
    """Which rule changes the row: swapped, recomputed, imputed, or NULL."""
    t, lg, rs = F.col("turnaroundTime"), F.col("logDate"), F.col("resolutionDate")
    both = lg.isNotNull() & rs.isNotNull()
    return (
        F.when((t < 0) & both & (lg > rs), F.lit(SWAPPED))
        .when((t < 0) & both & (rs >= lg), F.lit(RECOMPUTED))
        .when(t.isNull() & both & (rs >= lg), F.lit(IMPUTED))
    )


def _repaired_values() -> dict:
    rule = repair_rule()
    lg, rs = F.col("logDate"), F.col("resolutionDate")
    return {
        "logDate": F.when(rule == SWAPPED, rs).otherwise(lg),
        "resolutionDate": F.when(rule == SWAPPED, lg).otherwise(rs),
        "turnaroundTime": F.when(rule == SWAPPED, F.datediff(lg, rs).cast("bigint"))
        .when(rule.isin(RECOMPUTED, IMPUTED), F.datediff(rs, lg).cast("bigint"))
        .otherwise(F.col("turnaroundTime")),
    }


def repair_turnaround(clean: DataFrame) -> DataFrame:
    """Same rows and columns, with turnaround repaired and reversed dates swapped where rule 1 applies."""
    require_turnaround_columns(clean)
    new_values = _repaired_values()
    return clean.select(*[new_values.get(c, F.col(c)).alias(c) for c in clean.columns])


def tat_audit(clean: DataFrame) -> DataFrame:
    """Invalid turnaround counts before repair and the state after it, in one aggregation."""
    require_turnaround_columns(clean)
    t, lg, rs = F.col("turnaroundTime"), F.col("logDate"), F.col("resolutionDate")
    rule = repair_rule()
    after = F.when(rule == SWAPPED, F.datediff(lg, rs)).when(rule.isin(RECOMPUTED, IMPUTED), F.datediff(rs, lg)).otherwise(t)
    return clean.select(t.alias("_t"), (lg.isNotNull() & rs.isNotNull() & (lg > rs)).alias("_sw"), after.alias("_a")).agg(
        F.count_if(F.col("_t") < 0).cast("bigint").alias("negativeBefore"),
        F.count_if(F.col("_sw")).cast("bigint").alias("swappedBefore"),
        F.count_if(F.col("_t").isNull()).cast("bigint").alias("missingBefore"),
        F.count_if(F.col("_a").isNotNull()).cast("bigint").alias("validAfter"),
        F.count_if(F.col("_a") < 0).cast("bigint").alias("negativeAfter"),
        F.count_if(F.col("_a").isNull()).cast("bigint").alias("missingAfter"),
    )


def turnaround_repairs(clean: DataFrame) -> DataFrame:
    """Every row a repair rule changes, with the rule and the old and new values."""
    require_turnaround_columns(clean)
    new = _repaired_values()
    return clean.select(
        "_file",
        "_sheet",
        "_row",
        repair_rule().alias("rule"),
        F.col("turnaroundTime").alias("oldTat"),
        new["turnaroundTime"].alias("newTat"),
        F.col("logDate").alias("oldLogDate"),
        new["logDate"].alias("newLogDate"),
        F.col("resolutionDate").alias("oldResolutionDate"),
        new["resolutionDate"].alias("newResolutionDate"),
    ).filter(F.col("rule").isNotNull())
