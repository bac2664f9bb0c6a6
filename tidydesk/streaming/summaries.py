"""Report summaries kept current while sheets arrive.

Each batch adds a part with one row per customer, month and region: complaints, turnaround days and
resolved complaints of its new tickets. A summary adds these up, so neither a batch nor a reader
goes back to the tickets, and a month or region that gets tickets long after it ended changes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidydesk.functions.reporting import month_label, month_start, percentage
from tidydesk.functions.text import UNKNOWN
from tidydesk.operators import identity
from tidydesk.operators.reports import RESOLVED
from tidydesk.params import RunParams
from tidydesk.streaming.parts import Parts

ROLLUP_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("region", T.StringType()), T.StructField("customerId", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("complaints", "turnaroundDays", "withTurnaround", "resolved")],
])


class SummaryRollup:
    """A step of the ingest that counts new complaints per customer, month and region."""

    def __init__(self, spark: SparkSession, client_master: DataFrame, work_dir: str, params: RunParams = RunParams()):
        self.client_master, self.params = client_master, params
        self.parts = Parts(spark, f"{work_dir.rstrip('/')}/rollup", ROLLUP_SCHEMA)

    def __call__(self, added: DataFrame, batch: int) -> None:
        resolved = identity.identified_tickets(added.where("_replaces IS NULL"), identity.phone_links(self.client_master), self.params)
        complaints = identity.build_complaints(resolved, self.params.as_of)
        self.parts.write(batch, complaints.groupBy(month_start("logDate").alias("month"), "region", "customerId").agg(
            F.count(F.lit(1)).alias("complaints"), F.sum("turnaroundTime").alias("turnaroundDays"),
            F.count("turnaroundTime").alias("withTurnaround"), F.count_if(F.col("status") == F.lit(RESOLVED)).alias("resolved"),
        ))

    def _summary(self, rows: DataFrame, key: str, *more: Column) -> DataFrame:
        return rows.groupBy(key).agg(
            F.sum("complaints").alias("totalComplaints"), F.count_distinct("customerId").alias("uniqueCustomers"),
            F.try_divide(F.sum("turnaroundDays"), F.sum("withTurnaround")).alias("avgTurnaroundTime"), *more,
        )

    def monthly_complaint_summary(self) -> DataFrame:
        """Per month of log date, newest first: complaints, distinct customers and mean turnaround."""
        months = self._summary(self.parts.read(), "month").orderBy(F.desc("month"))
        return months.withColumn("month", month_label("month"))

    def regional_stats(self) -> DataFrame:
        """Per region (NULL and Unknown left out): complaints, distinct customers, mean turnaround, resolution rate."""
        known = self.parts.read().where(F.col("region") != F.lit(UNKNOWN))
        regions = self._summary(known, "region", F.sum("resolved").alias("resolvedCount"))
        return regions.withColumn("resolutionRate", percentage("resolvedCount", "totalComplaints")).orderBy(F.desc("totalComplaints"), "region")
