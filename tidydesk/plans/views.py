"""The five reports as stored SQL views over the published tables of a namespace.

Session views (``refresh.register_views``) serve the running application; these catalog views
serve any SQL client of a shared metastore. Each view's text matches its DataFrame report, which
the tests check row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.schemas import CUSTOMER_COLUMNS


def _pct(part: str, total: str) -> str:
    # Exact half-up rounding to two decimals in integer arithmetic, as the DataFrame reports do.
    return f"CASE WHEN {total} > 0 THEN CAST(({part} * 20000 + {total}) div (2 * {total}) AS DOUBLE) / 100 END"


def _month_label(d: str) -> str:
    return f"concat(rpad(date_format({d}, 'MMMM'), 9, ' '), ' ', date_format({d}, 'yyyy'))"


def view_sql(ns: str, limits: tuple[int, int] = (24, 72)) -> dict[str, str]:
    """SELECT text of each view over ``ns.customers`` and ``ns.complaints``."""
    cust = ", ".join(f"c.{c}" for c in CUSTOMER_COLUMNS)
    low, high = limits
    return {
        "vw_customer_overview": f"""
            SELECT {cust}, CAST(coalesce(a.totalComplaints, 0) AS BIGINT) AS totalComplaints,
                   a.firstComplaintDate, a.lastComplaintDate
            FROM `{ns}`.customers c LEFT JOIN (
                SELECT customerId, count(*) AS totalComplaints, min(logDate) AS firstComplaintDate,
                       max(logDate) AS lastComplaintDate
                FROM `{ns}`.complaints GROUP BY customerId) a ON c.customerId = a.customerId""",
        "vw_complaint_summary": f"""
            SELECT p.customerId, c.name, c.number, p.profileId, p.logDate, p.complaintSource, p.natureOfComplaint,
                   p.subject, p.detailsOfComplaint, p.status, p.resolutionDate, p.turnaroundTime, p.location,
                   p.region, p.updates, p.comment, p.reasonForReversalRequest,
                   CASE WHEN p.turnaroundTime <= {low} THEN 'Within 1 day'
                        WHEN p.turnaroundTime <= {high} THEN 'Within 3 days'
                        ELSE 'Over 3 days' END AS turnaroundCategory
            FROM `{ns}`.complaints p JOIN `{ns}`.customers c ON p.customerId = c.customerId""",
        "vw_regional_stats": f"""
            SELECT region, CAST(n AS BIGINT) AS totalComplaints, CAST(u AS BIGINT) AS uniqueCustomers,
                   CAST(a AS DOUBLE) AS avgTurnaroundTime, CAST(r AS BIGINT) AS resolvedCount,
                   {_pct("r", "n")} AS resolutionRate
            FROM (SELECT region, count(*) AS n, count(DISTINCT customerId) AS u, avg(turnaroundTime) AS a,
                         count_if(status = 'Resolved') AS r
                  FROM `{ns}`.complaints WHERE region IS NOT NULL AND region <> 'Unknown' GROUP BY region)
            ORDER BY totalComplaints DESC, region""",
        "vw_complaint_status": f"""
            SELECT status, CAST(n AS BIGINT) AS complaintCount, {_pct("n", "t")} AS percentage,
                   CAST(a AS DOUBLE) AS avgTurnaroundTime, oldestComplaint, newestComplaint
            FROM (SELECT status, count(*) AS n, avg(turnaroundTime) AS a, min(logDate) AS oldestComplaint,
                         max(logDate) AS newestComplaint, (SELECT count(*) FROM `{ns}`.complaints) AS t
                  FROM `{ns}`.complaints GROUP BY status)
            ORDER BY complaintCount DESC, status""",
        "vw_monthly_trends": f"""
            SELECT {_month_label("m")} AS month, sum(CASE kind WHEN 'customer' THEN n END) AS totalComplaints,
                   count_if(kind = 'customer' AND value IS NOT NULL) AS uniqueCustomers,
                   try_divide(sum(CASE kind WHEN 'customer' THEN days END), sum(CASE kind WHEN 'customer' THEN timed END)) AS avgTurnaroundTime,
                   min(CASE WHEN kind = 'type' AND value IS NOT NULL THEN struct(-n, value) END).value AS topComplaintType,
                   min(CASE WHEN kind = 'region' AND value IS NOT NULL THEN struct(-n, value) END).value AS topRegion
            FROM (SELECT m, kind, value, count(*) AS n, sum(turnaroundTime) AS days, count(turnaroundTime) AS timed
                  FROM (SELECT trunc(logDate, 'MM') AS m, turnaroundTime,
                               stack(3, 'customer', customerId, 'type', natureOfComplaint, 'region', region) AS (kind, value)
                        FROM `{ns}`.complaints WHERE logDate IS NOT NULL)
                  GROUP BY m, kind, value)
            GROUP BY m
            ORDER BY m DESC""",
    }


def create_catalog_views(spark: SparkSession, ns: str, limits: tuple[int, int] = (24, 72)) -> DataFrame:
    """Create or replace the five views in namespace ``ns``; returns each view's row count."""
    texts = view_sql(ns, limits)
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{name}` AS {text}")
    parts = [
        spark.table(f"`{ns}`.`{name}`").select(F.lit(name).alias("viewName"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for name in texts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
