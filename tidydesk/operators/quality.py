"""Key and NOT NULL checks, constraint enforcement, and row-count metrics.

Checks return small DataFrames; ``enforce_checks`` collects them (a handful of rows) and raises
``ConstraintViolation`` on any violation, before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.ids import fallback_id
from tidydesk.functions.text import UNKNOWN
from tidydesk.params import RunParams
from tidydesk.schemas import CUSTOMER_COLUMNS, PROVENANCE_ORDER, REQUIRED_COLUMNS
from tidydesk.sources.storage import cut_lineage


class ConstraintViolation(RuntimeError):
    """Raised when the model breaks a key or NOT NULL rule."""


def check_not_null(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """NULL counts of the six required columns, one row per (table, column)."""
    tables = {"customers": customers, "complaints": complaints}
    parts = []
    for table in ("customers", "complaints"):
        cols = [c for t, c in REQUIRED_COLUMNS if t == table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("columnName"), F.col(c).alias("nullCount")) for c in cols])).alias("_s")
        )
        parts.append(stacked.select(F.lit(table).alias("tableName"), "_s.columnName", F.col("_s.nullCount").cast("bigint").alias("nullCount")))
    return parts[0].unionByName(parts[1])


def check_primary_key(customers: DataFrame) -> DataFrame:
    """customerId values that are NULL or repeated, with their row counts."""
    return (
        customers.groupBy("customerId")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("customerId").isNull() | (F.col("occurrences") > 1))
        .select("customerId", F.col("occurrences").cast("bigint"))
    )


def check_foreign_key(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Distinct non-NULL complaint customerIds missing from customers, with complaint counts.

    Complaints are first reduced to one row per customerId, so the anti join sees one row per key
    on both sides however many complaints a customer has.
    """
    per_id = complaints.filter(F.col("customerId").isNotNull()).groupBy("customerId").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    known = customers.filter(F.col("customerId").isNotNull()).select("customerId").distinct()
    return per_id.join(known, "customerId", "left_anti").select("customerId", F.col("complaints").cast("bigint"))


def enforce_checks(customers: DataFrame, complaints: DataFrame) -> dict:
    """Run the three checks and raise ``ConstraintViolation`` on any violation."""
    nulls = [r.asDict() for r in check_not_null(customers, complaints).collect()]
    bad_nulls = [r for r in nulls if r["nullCount"] > 0]
    pk = check_primary_key(customers).limit(20).collect()
    fk = check_foreign_key(customers, complaints).limit(20).collect()
    if bad_nulls or pk or fk:
        raise ConstraintViolation(
            "model constraints violated: "
            f"NULLs={bad_nulls}, primary key={[r.asDict() for r in pk]}, foreign key={[r.asDict() for r in fk]}"
        )
    return {"not_null": nulls, "primary_key": [], "foreign_key": []}


def constrain_customers(customers: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """NULL name to Unknown, NULL-phone rows removed, NULL customerId to a content-derived fallback ID."""
    fixed = customers.withColumn("name", F.coalesce(F.col("name"), F.lit(UNKNOWN))).filter(F.col("number").isNotNull())
    others = [F.col(c) for c in CUSTOMER_COLUMNS if c != "customerId"]
    # Equal rows without an ID are counted and spread again, each with its own number in the digest.
    unnamed = fixed.filter(F.col("customerId").isNull()).groupBy(*[c for c in customers.columns if c != "customerId"]).count()
    spread = unnamed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    named = spread.withColumn("customerId", fallback_id(params.id_salt, *others, F.col("_copy")))
    return fixed.filter(F.col("customerId").isNotNull()).select(*customers.columns).unionByName(named.select(*customers.columns))


def constrain_complaints(complaints: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """NULL-phone rows removed; a NULL log date becomes ``as_of``."""
    return complaints.filter(F.col("number").isNotNull()).withColumn(
        "logDate", F.coalesce(F.col("logDate"), F.lit(params.as_of).cast("date"))
    ).select(*complaints.columns)


def apply_constraints(
    customers: DataFrame, complaints: DataFrame, params: RunParams = RunParams()
) -> tuple[DataFrame, DataFrame]:
    """Enforce the model rules on tables passed in directly, then check the keys (raises on failure).

    The tables are written out, so neither the rules nor the checks work them out again.
    """
    fixed_customers = cut_lineage(constrain_customers(cut_lineage(customers), params))
    fixed_complaints = cut_lineage(constrain_complaints(complaints, params))
    enforce_checks(fixed_customers, fixed_complaints)
    return fixed_customers, fixed_complaints


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in provenance order (a top-k, so no full sort), for logs."""
    return df.orderBy(*[F.col(c) for c in PROVENANCE_ORDER if c in df.columns]).limit(n)


def count_rows(df: DataFrame) -> DataFrame:
    return df.select(F.count(F.lit(1)).cast("bigint").alias("rows"))
