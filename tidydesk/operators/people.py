"""Who is who in the published model: lookups of contact lists, people with several IDs, and changes between models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.text import UNKNOWN
from tidydesk.functions.values import normalize_phone
from tidydesk.operators.identity import identity_key
from tidydesk.params import RunParams
from tidydesk.schemas import CUSTOMER_COLUMNS
from tidydesk.sources.storage import cut_lineage


def complaint_totals(complaints: DataFrame) -> DataFrame:
    """Per customer: complaints and their last log date."""
    return complaints.groupBy("customerId").agg(F.count(F.lit(1)).alias("totalComplaints"), F.max("logDate").alias("lastComplaintDate"))


def client_contacts(client_master: DataFrame) -> DataFrame:
    """Every distinct phone text of the client master, as typed."""
    return client_master.select(F.explode(F.array("phoneNumber", "phoneNumber2")).alias("phone")).where("phone IS NOT NULL").distinct()


def match_contacts(contacts: DataFrame, customers: DataFrame, complaints: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """One row per text in ``contacts.phone``: its number, and the customer who complained from it.

    Only the phones on the list are looked up: complaints are reduced to one row per number, then
    those numbers are counted over all phones of their customers. Texts that are no phone, or
    that nobody complained from, have no customer and 0 complaints.
    """
    listed = contacts.select("phone", normalize_phone("phone", params.country_code, params.national_digits).alias("number"))
    wanted = listed.where("number IS NOT NULL").select("number").distinct()
    callers = complaints.groupBy("number").agg(F.min("customerId").alias("customerId")).join(wanted, "number")
    people = customers.select("customerId", "profileId", "name").join(complaint_totals(complaints), "customerId")
    found = callers.join(people, "customerId").select("number", "profileId", "name", "totalComplaints", "lastComplaintDate")
    # Texts without a number match nothing; keys of their own keep them from meeting in one task.
    keyed = listed.withColumn("_number", F.coalesce("number", "phone"))
    return keyed.join(found.withColumnRenamed("number", "_number"), "_number", "left").select(
        "phone", "number", "profileId", "name", F.coalesce("totalComplaints", F.lit(0)).cast("long").alias("totalComplaints"), "lastComplaintDate"
    )


def split_customers(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Customers who share name and birth date with another one, each with its own and the group's complaints.

    Customers named ``Unknown`` and those without a birth date match nobody.
    """
    named = customers.where((F.col("name") != F.lit(UNKNOWN)) & F.col("dateOfBirth").isNotNull())
    counted = named.join(complaint_totals(complaints), "customerId", "left").select(
        "name", "dateOfBirth", "profileId", "number", F.coalesce("totalComplaints", F.lit(0)).alias("totalComplaints")
    )
    counted = cut_lineage(counted)
    groups = counted.groupBy("name", "dateOfBirth").agg(F.count(F.lit(1)).alias("groupCustomers"), F.sum("totalComplaints").alias("groupComplaints"))
    return counted.join(groups.where("groupCustomers > 1"), ["name", "dateOfBirth"]).select(
        "name", "dateOfBirth", "profileId", "number", "totalComplaints", "groupCustomers", "groupComplaints"
    )


def model_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Customers that differ between two models, each given as (customers, complaints).

    A customer is known by profile or, without one, by phone. It is ``changed`` if any of its
    columns or its number of complaints differs.
    """

    def side(customers: DataFrame, complaints: DataFrame, name: str) -> DataFrame:
        key_type, key = identity_key(F.col("profileId"), F.col("number"))
        rows = customers.join(complaint_totals(complaints), "customerId", "left")
        return rows.select(
            key_type.alias("keyType"), key.alias("key"), F.struct(*CUSTOMER_COLUMNS).alias(name),
            F.coalesce("totalComplaints", F.lit(0)).alias(f"{name}Complaints"),
        )

    both = side(*old, "old").join(side(*new, "new"), ["keyType", "key"], "full")
    change = (
        F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("new")) | (F.col("oldComplaints") != F.col("newComplaints")), F.lit("changed"))
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("oldComplaints", "newComplaints")]
    rows = both.select("keyType", "key", change.alias("change"), F.col("old.name").alias("oldName"), F.col("new.name").alias("newName"), *counts)
    return rows.where("change IS NOT NULL")
