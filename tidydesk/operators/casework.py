"""Reports on how complaints pile up, come back and get closed.

Each first counts complaints per day or month, so what follows (running sums, cases, curves) sees a
row per calendar day at most, however many complaints one region, type or customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.functions.reporting import month_start
from tidydesk.operators.reports import RESOLVED

CLOSED = "Closed"


def _closing_date() -> Column:
    """The later of log and resolution date; NULL while there is no resolution date."""
    return F.when(F.col("resolutionDate").isNotNull(), F.greatest("logDate", "resolutionDate"))


def _with_known_end(complaints: DataFrame) -> DataFrame:
    """Without complaints that are closed by status but have no resolution date."""
    ended = F.coalesce(F.col("status").isin(RESOLVED, CLOSED), F.lit(False))
    return complaints.where(~(ended & F.col("resolutionDate").isNull()))


def complaint_backlog(complaints: DataFrame) -> DataFrame:
    """Per region and month: complaints carried over, logged, closed and left open.

    Months run from the first to the last log date of all complaints, quiet ones included.
    Complaints that ended on an unknown day are left out.
    """
    opened = F.struct(month_start("logDate").alias("month"), F.lit(1).alias("logged"), F.lit(0).alias("closed"))
    ended = F.struct(month_start(_closing_date()).alias("month"), F.lit(0).alias("logged"), F.lit(1).alias("closed"))
    events = _with_known_end(complaints).select("region", F.explode(F.array(opened, ended)).alias("e")).where("e.month IS NOT NULL")
    months = events.groupBy("region", "e.month").agg(F.sum("e.logged").alias("logged"), F.sum("e.closed").alias("closed"))

    # From here on there is a row per region and month. The range of months is that of all regions.
    whole, logged_in = Window.partitionBy(), F.when(F.col("logged") > 0, F.col("month"))
    months = months.withColumns({"first": F.min(logged_in).over(whole), "last": F.max(logged_in).over(whole)})
    counted = F.map_from_entries(F.collect_list(F.struct("month", F.struct("logged", "closed"))))
    regions = months.groupBy("region").agg(F.first("first").alias("first"), F.first("last").alias("last"), counted.alias("counted"))
    rows = regions.select("region", "counted", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    rows = rows.select("region", "month", *[F.coalesce(F.try_element_at("counted", F.col("month"))[c], F.lit(0)).alias(c) for c in ("logged", "closed")])
    so_far = F.sum(F.col("logged") - F.col("closed")).over(Window.partitionBy("region").orderBy("month"))
    rows = rows.withColumn("closing", so_far)
    return rows.select("region", "month", (F.col("closing") - F.col("logged") + F.col("closed")).alias("opening"), "logged", "closed", "closing")


def complaint_cases(customers: DataFrame, complaints: DataFrame, days: int = 30) -> DataFrame:
    """Each customer's complaints of one type, gathered into cases.

    A complaint belongs to the case of the one before it if at most ``days`` days lie between
    them. NULL is a type of its own. Each repeated complaint counts.
    """
    key = ["customerId", "natureOfComplaint"]
    daily = complaints.groupBy(*key, "logDate").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == F.lit(RESOLVED)).alias("r"))
    order = Window.partitionBy(*key).orderBy("logDate")
    starts = F.coalesce(F.datediff("logDate", F.lag("logDate").over(order)) > days, F.lit(False)).cast("int")
    numbered = daily.withColumn("starts", starts).withColumn("case", F.sum("starts").over(order))
    cases = numbered.groupBy(*key, "case").agg(
        F.min("logDate").alias("firstLogDate"), F.max("logDate").alias("lastLogDate"), F.sum("n").alias("complaints"), F.sum("r").alias("resolved")
    )
    return cases.join(customers.select("customerId", "profileId", "number"), "customerId").select(
        "profileId", "number", "natureOfComplaint", "firstLogDate", "lastLogDate", "complaints", "resolved"
    )


def resolution_curve(complaints: DataFrame, as_of) -> DataFrame:
    """Per complaint type, the share still open after each number of days (a Kaplan-Meier curve).

    Open complaints count as long as they have been watched, up to ``as_of``; a mean turnaround
    leaves them out. Complaints logged on or after ``as_of`` and those that ended on an unknown day
    are left out.
    """
    today = F.lit(as_of).cast("date")
    ended = F.coalesce(_closing_date() <= today, F.lit(False))
    age = F.datediff(F.when(ended, _closing_date()).otherwise(today), "logDate").cast("long")
    watched = _with_known_end(complaints).where(F.col("logDate") < today)
    ages = watched.groupBy("natureOfComplaint", age.alias("days")).agg(F.count(F.lit(1)).alias("left"), F.count_if(ended).alias("closed"))
    by_type = Window.partitionBy("natureOfComplaint")
    at_risk = F.sum("left").over(by_type.orderBy(F.desc("days")))
    closing = ages.withColumn("atRisk", at_risk).where("closed > 0")
    share = F.product(1 - F.col("closed") / F.col("atRisk")).over(by_type.orderBy("days"))
    return closing.select("natureOfComplaint", "days", "atRisk", "closed", share.alias("openShare"))


def reconcile_sheets(listed: DataFrame, monthly: DataFrame) -> DataFrame:
    """Cleaned rows of excluded sheets, each with the monthly ticket that it repeats, if any.

    Rows match on phone, log date, subject and details after cleaning, NULL equal to NULL. The
    outcome is ``settled`` if a match is resolved or closed, ``open`` if none is, and ``missing``
    without a match.
    """
    match = F.sha2(F.to_json(F.struct("number", "logDate", "subject", "detailsOfComplaint")), 256)
    open_ = ~F.coalesce(F.col("status").isin(RESOLVED, CLOSED), F.lit(False))
    best = monthly.groupBy(match.alias("_match")).agg(F.min(F.struct(open_.alias("open"), "_file", "_sheet", "_row")).alias("_best"))
    rows = listed.dropDuplicates(["_file", "_sheet", "_row"]).withColumn("_match", match).join(best, "_match", "left")
    outcome = F.when(F.col("_best").isNull(), F.lit("missing")).when(F.col("_best.open"), F.lit("open")).otherwise(F.lit("settled"))
    return rows.select(
        "_file", "_sheet", "_row", "number", "logDate", "subject", outcome.alias("outcome"),
        F.col("_best._file").alias("monthlyFile"), F.col("_best._sheet").alias("monthlySheet"), F.col("_best._row").alias("monthlyRow"),
    )
