"""The reports over the published model: per customer, complaint, region, status and month.

Every report aggregates complaints before any join, so joins see one row per key on the
aggregated side. Distinct counts use Spark's two-level distinct aggregation (first on
(group, customer), then on group), which keeps a hot region or month from landing whole in one
task. Shares of the total use a scalar subquery instead of a second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.functions.reporting import month_label, month_start, percentage, turnaround_category
from tidydesk.functions.text import UNKNOWN
from tidydesk.functions.values import normalize_phone
from tidydesk.params import RunParams
from tidydesk.schemas import CUSTOMER_COLUMNS

RESOLVED = "Resolved"

OVERVIEW_COLUMNS = CUSTOMER_COLUMNS + ("totalComplaints", "firstComplaintDate", "lastComplaintDate")
SUMMARY_COLUMNS = (
    "customerId", "name", "number", "profileId", "logDate", "complaintSource", "natureOfComplaint",
    "subject", "detailsOfComplaint", "status", "resolutionDate", "turnaroundTime", "location",
    "region", "updates", "comment", "reasonForReversalRequest", "turnaroundCategory",
)
LOOKUP_COLUMNS = (
    "customerId", "name", "number", "profileId", "logDate", "status", "natureOfComplaint", "region",
    "turnaroundTime", "turnaroundCategory",
)


def customer_overview(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Each customer with complaint count (0 when none) and first and last log date."""
    per_customer = complaints.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("totalComplaints"),
        F.min("logDate").alias("firstComplaintDate"),
        F.max("logDate").alias("lastComplaintDate"),
    )
    return customers.join(per_customer, "customerId", "left").select(
        *CUSTOMER_COLUMNS,
        F.coalesce(F.col("totalComplaints"), F.lit(0)).cast("bigint").alias("totalComplaints"),
        "firstComplaintDate",
        "lastComplaintDate",
    )


def complaint_summary(customers: DataFrame, complaints: DataFrame, limits: tuple[int, int] = (24, 72)) -> DataFrame:
    """Each complaint with its customer's name and phone and a turnaround category."""
    people = customers.select("customerId", F.col("name").alias("_name"), F.col("number").alias("_number"))
    joined = complaints.join(people, "customerId", "inner")
    return joined.select(
        "customerId",
        F.col("_name").alias("name"),
        F.col("_number").alias("number"),
        *[c for c in SUMMARY_COLUMNS[3:-1]],
        turnaround_category("turnaroundTime", limits).alias("turnaroundCategory"),
    )


def _regional(complaints: DataFrame, customer_key: str) -> DataFrame:
    kept = complaints.filter(F.col("region").isNotNull() & (F.col("region") != F.lit(UNKNOWN)))
    agg = kept.groupBy("region").agg(
        F.count(F.lit(1)).alias("totalComplaints"),
        F.count_distinct(customer_key).alias("uniqueCustomers"),
        F.avg("turnaroundTime").alias("avgTurnaroundTime"),
        F.count_if(F.col("status") == F.lit(RESOLVED)).alias("resolvedCount"),
    )
    return agg.select(
        "region",
        F.col("totalComplaints").cast("bigint"),
        F.col("uniqueCustomers").cast("bigint"),
        F.col("avgTurnaroundTime").cast("double"),
        F.col("resolvedCount").cast("bigint"),
        percentage("resolvedCount", "totalComplaints").alias("resolutionRate"),
    ).orderBy(F.desc("totalComplaints"), "region")


def regional_stats(complaints: DataFrame) -> DataFrame:
    """Per region (NULL and Unknown left out): counts, distinct customers, mean turnaround, resolution rate."""
    return _regional(complaints, "customerId")


def regional_resolution_from_raw(repaired: DataFrame) -> DataFrame:
    """Regional figures straight from repaired tickets, with the phone as the customer key."""
    return _regional(repaired.filter(F.col("number").isNotNull()), "number")


def complaint_status(complaints: DataFrame) -> DataFrame:
    """Per status (NULL included): count, share of all complaints, mean turnaround, date range."""
    agg = complaints.groupBy("status").agg(
        F.count(F.lit(1)).alias("complaintCount"),
        F.avg("turnaroundTime").alias("avgTurnaroundTime"),
        F.min("logDate").alias("oldestComplaint"),
        F.max("logDate").alias("newestComplaint"),
    ).withColumn("_total", F.sum("complaintCount").over(Window.partitionBy()))
    return agg.select(
        "status",
        F.col("complaintCount").cast("bigint"),
        percentage("complaintCount", "_total").alias("percentage"),
        F.col("avgTurnaroundTime").cast("double"),
        "oldestComplaint",
        "newestComplaint",
    ).orderBy(F.desc("complaintCount"), "status")


def _top(kind: str) -> Column:
    """The most frequent non-NULL value of a kind, the smallest of equals."""
    counted = F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("order"), "value"))
    return F.min(counted)["value"]


def monthly_trends(complaints: DataFrame) -> DataFrame:
    """Per calendar month of log date: counts, distinct customers, mean turnaround, top type and region.

    Complaints are first counted per month and value, then the months are put together from these
    counts, so no task holds all complaints or all values of a month.
    """
    kinds = {"customer": "customerId", "type": "natureOfComplaint", "region": "region"}
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in kinds.items()]))
    dated = complaints.filter(F.col("logDate").isNotNull()).select(month_start("logDate").alias("_month"), "turnaroundTime", values.alias("v"))
    counts = dated.groupBy("_month", "v.kind", "v.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("turnaroundTime").alias("days"), F.count("turnaroundTime").alias("timed")
    )
    customer = F.col("kind") == "customer"
    months = counts.groupBy("_month").agg(
        F.sum(F.when(customer, F.col("n"))).alias("totalComplaints"),
        F.count_if(customer & F.col("value").isNotNull()).alias("uniqueCustomers"),
        F.try_divide(F.sum(F.when(customer, F.col("days"))), F.sum(F.when(customer, F.col("timed")))).alias("avgTurnaroundTime"),
        _top("type").alias("topComplaintType"),
        _top("region").alias("topRegion"),
    )
    return months.orderBy(F.desc("_month")).select(month_label("_month").alias("month"), *months.columns[1:])


def monthly_complaint_summary(complaints: DataFrame) -> DataFrame:
    """The first four columns of the monthly trends."""
    dated = complaints.filter(F.col("logDate").isNotNull()).withColumn("_month", month_start("logDate"))
    agg = dated.groupBy("_month").agg(
        F.count(F.lit(1)).alias("totalComplaints"), F.count_distinct("customerId").alias("uniqueCustomers"), F.avg("turnaroundTime").alias("avgTurnaroundTime")
    )
    return agg.orderBy(F.desc("_month")).select(month_label("_month").alias("month"), "totalComplaints", "uniqueCustomers", "avgTurnaroundTime")


# Relative standard error of the distinct-count sketches: 1% keeps every estimate well inside 5%.
APPROX_RSD = 0.01


def approx_regional_customers(complaints: DataFrame) -> DataFrame:
    """Per region: exact complaint count and a sketch estimate of distinct customers."""
    kept = complaints.filter(F.col("region").isNotNull() & (F.col("region") != F.lit(UNKNOWN)))
    return kept.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("totalComplaints"),
        F.approx_count_distinct("customerId", APPROX_RSD).cast("double").alias("approxUniqueCustomers"),
    )


def approx_monthly_customers(complaints: DataFrame) -> DataFrame:
    """Per month: exact complaint count and a sketch estimate of distinct customers."""
    dated = complaints.filter(F.col("logDate").isNotNull()).withColumn("_month", month_start("logDate"))
    agg = dated.groupBy("_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("totalComplaints"),
        F.approx_count_distinct("customerId", APPROX_RSD).cast("double").alias("approxUniqueCustomers"),
    )
    return agg.orderBy(F.desc("_month")).select(month_label("_month").alias("month"), "totalComplaints", "approxUniqueCustomers")


def approx_monthly_top_types(complaints: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Per month, complaint types with at least ``min_share`` of the month's complaints.

    Complaints are read once and counted per (month, type) with map-side partial aggregation, so
    the state is one counter per type and month; the estimate here is exact. The month total adds
    these counters up, with the one of complaints without a type.
    """
    dated = complaints.filter(F.col("logDate").isNotNull()).withColumn("_month", month_start("logDate"))
    per_type = dated.groupBy("_month", "natureOfComplaint").agg(F.count(F.lit(1)).alias("_n"))
    shares = per_type.withColumn("_m", F.sum("_n").over(Window.partitionBy("_month"))).filter(F.col("natureOfComplaint").isNotNull())
    return shares.filter(F.col("_n") >= F.lit(min_share) * F.col("_m")).select(
        month_label("_month").alias("month"),
        "natureOfComplaint",
        F.col("_n").cast("double").alias("estimatedCount"),
        (F.col("_n") / F.col("_m")).cast("double").alias("share"),
    )


def rep_workload(complaints: DataFrame) -> DataFrame:
    """Per contact-centre rep and calendar month: complaints, resolved count and rate, mean turnaround.

    Complaints without a rep or a log date are left out. Ordered by month, newest first, then by
    complaints, largest first.
    """
    kept = complaints.filter(F.col("nameOfCcRep").isNotNull() & F.col("logDate").isNotNull())
    agg = kept.groupBy(month_start("logDate").alias("_month"), "nameOfCcRep").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("status") == F.lit(RESOLVED)).alias("resolvedCount"),
        F.avg("turnaroundTime").alias("avgTurnaroundTime"),
    )
    return agg.orderBy(F.desc("_month"), F.desc("complaints"), "nameOfCcRep").select(
        month_label("_month").alias("month"),
        "nameOfCcRep",
        F.col("complaints").cast("bigint"),
        F.col("resolvedCount").cast("bigint"),
        percentage("resolvedCount", "complaints").alias("resolutionRate"),
        F.col("avgTurnaroundTime").cast("double"),
    )


def channel_mix(complaints: DataFrame) -> DataFrame:
    """Per calendar month and complaint source (NULL included): complaints and share of the month.

    The month totals come from a window over the aggregated rows (a few sources per month), not
    over the complaints.
    """
    from pyspark.sql import Window

    dated = complaints.filter(F.col("logDate").isNotNull())
    agg = dated.groupBy(month_start("logDate").alias("_month"), "complaintSource").agg(
        F.count(F.lit(1)).alias("complaints")
    ).withColumn("_monthTotal", F.sum("complaints").over(Window.partitionBy("_month")))
    return agg.orderBy(F.desc("_month"), F.desc("complaints"), "complaintSource").select(
        month_label("_month").alias("month"),
        "complaintSource",
        F.col("complaints").cast("bigint"),
        percentage("complaints", "_monthTotal").alias("share"),
    )


def lookup_customer_complaints(
    customers: DataFrame,
    complaints: DataFrame,
    kind: str,
    value: str | None,
    params: RunParams = RunParams(),
) -> DataFrame:
    """One customer's complaint history found by phone (any layout), profile or customer ID.

    Filters customers first (a lookup on the stored, sorted tables reads few row groups), then
    joins that customer's complaints.
    """
    if kind == "phone":
        target = normalize_phone(F.lit(value).cast("string"), params.country_code, params.national_digits)
        match = F.col("number") == target
    elif kind == "profile":
        match = F.col("profileId") == F.lit(value)
    elif kind == "customer":
        match = F.col("customerId") == F.lit(value)
    else:
        raise ValueError(f"lookup kind must be phone, profile or customer, not {kind!r}")
    found = customers.filter(match)
    summary = complaint_summary(found, complaints, params.category_limits)
    return summary.select(*LOOKUP_COLUMNS)
