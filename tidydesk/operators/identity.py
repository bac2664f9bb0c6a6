"""Identity: split staged tickets into customers and complaints, link to client profiles, mint IDs.

The identity key of a ticket is its client profile when its phone matches one, otherwise its phone.
Names are never compared and there is no transitive closure: two phones share a customer only
through a shared profile.

Shuffle plan. Phones are matched once per distinct value: the client master is reduced to one row
per trimmed phone and joined with the distinct staged phones, both sides one row per key, so a
phone that stands on a large share of tickets (a shared help-desk line) costs one row here. The
per-ticket lookup then joins staging to this one-row-per-phone link table; adaptive execution
broadcasts the table when it is small and otherwise splits hot phones of the staging side. Customer
IDs are a pure function of (salt, id time, key type, key), so no join is needed to attach them,
and survivors are chosen with a min-aggregate whose partial aggregation keeps hot keys cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.ids import ulid_for_key
from tidydesk.functions.text import UNKNOWN
from tidydesk.params import RunParams
from tidydesk.schemas import (
    CLEAN_COLUMNS,
    COMPLAINT_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_SPLIT_COLUMNS,
    PROVENANCE,
    PROVENANCE_ORDER,
)

PROFILE, PHONE = "profile", "phone"

# Reference SQL (DuckDB) for the client-master quality counts.
CLIENT_LINK_QUALITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS clientRows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT profileId, phoneNumber, phoneNumber2 FROM client_master))
            AS BIGINT) AS exactRepeats,
       CAST(count(*) FILTER (WHERE profileId IS NULL) AS BIGINT) AS nullProfile,
       (SELECT CAST(count(*) AS BIGINT) FROM (
            SELECT profileId FROM client_master WHERE profileId IS NOT NULL GROUP BY profileId HAVING count(*) > 1))
            AS repeatedProfiles,
       (SELECT CAST(count(*) AS BIGINT) FROM (
            SELECT phone FROM (
                SELECT trim(phoneNumber) AS phone, profileId FROM client_master
                UNION ALL SELECT trim(phoneNumber2), profileId FROM client_master)
            WHERE phone IS NOT NULL AND profileId IS NOT NULL
            GROUP BY phone HAVING count(DISTINCT profileId) >= 2)) AS sharedPhones,
       CAST(count(*) FILTER (WHERE starts_with(trim(phoneNumber), '0')) AS BIGINT) AS localFormatPhones,
       CAST(count(*) FILTER (WHERE phoneNumber <> trim(phoneNumber)) AS BIGINT) AS paddedPhones
FROM client_master
"""


def customer_candidates(staging: DataFrame) -> DataFrame:
    """Distinct (name, number, gender, dateOfBirth, accountType, branch) with the earliest provenance.

    NULL equals NULL, so one phone can have several candidate rows.
    """
    kept = staging.groupBy(*CUSTOMER_SPLIT_COLUMNS).agg(
        F.min(F.struct(*[F.col(c) for c in PROVENANCE_ORDER])).alias("_keeper")
    )
    return kept.select(*CUSTOMER_SPLIT_COLUMNS, *[F.col(f"_keeper.{c}").alias(c) for c in PROVENANCE])


def split_entities(staging: DataFrame) -> DataFrame:
    """The default split's customer side, as published by the split step."""
    return customer_candidates(staging).select(*CUSTOMER_SPLIT_COLUMNS, "_file", "_sheet", "_row")


def client_phones(client_master: DataFrame) -> DataFrame:
    """(phone, profileId, viaSecond) for each trimmed client phone that has a profile."""
    pairs = client_master.filter(F.col("profileId").isNotNull()).select(
        "profileId",
        F.explode(
            F.array(
                F.struct(F.trim("phoneNumber").alias("phone"), F.lit(False).alias("viaSecond")),
                F.struct(F.trim("phoneNumber2").alias("phone"), F.lit(True).alias("viaSecond")),
            )
        ).alias("_p"),
    )
    return pairs.select(F.col("_p.phone").alias("phone"), "profileId", F.col("_p.viaSecond").alias("viaSecond")).filter(
        F.col("phone").isNotNull()
    )


def profile_by_phone(client_master: DataFrame) -> DataFrame:
    """One row per trimmed client phone: the smallest matching profile and the number of profiles."""
    return client_phones(client_master).groupBy("phone").agg(
        F.min("profileId").alias("profileId"), F.count_distinct("profileId").alias("candidates")
    )


def number2_by_profile(client_master: DataFrame) -> DataFrame:
    """One row per profile: the smallest non-NULL second phone, untrimmed (NULL when none)."""
    return (
        client_master.filter(F.col("profileId").isNotNull())
        .groupBy("profileId")
        .agg(F.min("phoneNumber2").alias("number2"))
    )


def sync_profile_ids(staging: DataFrame, client_master: DataFrame) -> DataFrame:
    """Per distinct non-NULL staged phone: the linked profile (smallest match) and match count."""
    numbers = staging.filter(F.col("number").isNotNull()).select("number").distinct()
    links = profile_by_phone(client_master)
    joined = numbers.join(links, numbers["number"] == links["phone"], "left")
    return joined.select(
        "number", "profileId", F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates")
    )


def sync_number2(profile_links: DataFrame, client_master: DataFrame) -> DataFrame:
    """Per distinct linked profile: the client's second phone."""
    profiles = profile_links.filter(F.col("profileId").isNotNull()).select("profileId").distinct()
    return profiles.join(number2_by_profile(client_master), "profileId", "left").select("profileId", "number2")


def phone_links(client_master: DataFrame) -> DataFrame:
    """One row per client phone: (number, profileId, number2)."""
    profiles = profile_by_phone(client_master).select(F.col("phone").alias("number"), "profileId")
    return profiles.join(number2_by_profile(client_master), "profileId", "left").select("number", "profileId", "number2")


def identity_key(profile: Column, number: Column) -> tuple[Column, Column]:
    key_type = F.when(profile.isNotNull(), F.lit(PROFILE)).when(number.isNotNull(), F.lit(PHONE))
    key = F.coalesce(profile, number)
    return key_type, key


def _with_ids(linked: DataFrame, params: RunParams) -> DataFrame:
    """Attach keyType, key and customerId to rows that have their profile."""
    key_type, key = identity_key(F.col("profileId"), F.col("number"))
    return (
        linked.withColumn("keyType", key_type)
        .withColumn("key", key)
        .withColumn("customerId", ulid_for_key(F.col("keyType"), F.col("key"), params.id_salt, params.id_time_ms))
    )


def _with_links(df: DataFrame, links: DataFrame, params: RunParams) -> DataFrame:
    """Attach profileId, number2, keyType, key and customerId by phone."""
    # Rows without a phone match nothing; a key of their own keeps them from meeting in one partition.
    phone = F.coalesce(F.col("number"), F.concat(F.lit("none "), F.xxhash64(*df.columns).cast("string")))
    keyed = df.withColumn("_phone", phone).join(links.withColumnRenamed("number", "_phone"), "_phone", "left")
    return _with_ids(keyed.drop("_phone"), params)


def identified_tickets(df: DataFrame, links: DataFrame, params: RunParams) -> DataFrame:
    """The rows with a phone, and so with a customer, with their link fields; only used columns are shuffled."""
    linked = df.where(F.col("number").isNotNull()).join(links, "number", "left")
    return _with_ids(linked.select(*df.columns, "profileId", "number2"), params)


def customer_identity_map(candidates: DataFrame, links: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """One row per identity key of the linked candidates, with its stable customer ID."""
    linked = _with_links(candidates.select("number"), links, params)
    return linked.filter(F.col("key").isNotNull()).select("keyType", "key", "customerId").distinct()


def resolve_customer_ids(staging: DataFrame, links: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Every staged row with its link fields and customer ID (NULL when it has no key)."""
    return _with_links(staging, links, params)


def pick_survivors(linked_candidates: DataFrame) -> DataFrame:
    """Per customerId keep the whole candidate row with the smallest provenance; fields are not merged."""
    payload = [c for c in CUSTOMER_COLUMNS if c != "customerId"]
    best = linked_candidates.groupBy("customerId").agg(
        F.min(F.struct(*[F.col(c) for c in PROVENANCE_ORDER], *[F.col(c) for c in payload])).alias("_s")
    )
    return best.select("customerId", *[F.col(f"_s.{c}").alias(c) for c in payload])


def build_customers(candidates: DataFrame, links: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """The customers table: one row per customerId, earliest candidate kept, NULL name to Unknown.

    ``candidates`` may be the tickets themselves: the earliest ticket is that of the earliest
    candidate. They are reduced to one row per phone first. Those rows already lie by phone, as the
    join with the links needs them, and only they are shuffled again.
    """
    payload = [c for c in CUSTOMER_SPLIT_COLUMNS if c != "number"]
    first = candidates.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min(F.struct(*[F.col(c) for c in PROVENANCE_ORDER], *[F.col(c) for c in payload])).alias("_f")
    )
    survivors = pick_survivors(identified_tickets(first.select("number", "_f.*"), links, params))
    return survivors.withColumn("name", F.coalesce(F.col("name"), F.lit(UNKNOWN))).select(*CUSTOMER_COLUMNS)


def build_complaints(resolved: DataFrame, as_of) -> DataFrame:
    """Identified staged tickets in the published column order; a NULL log date becomes ``as_of``."""
    return (
        resolved.filter(F.col("customerId").isNotNull())
        .withColumn("logDate", F.coalesce(F.col("logDate"), F.lit(as_of).cast("date")))
        .select(*COMPLAINT_COLUMNS)
    )


def build_rejects(staging: DataFrame) -> DataFrame:
    """Staged tickets that get no customer ID, with the staging columns unchanged.

    Every phone has a customer, so these are the tickets without one; no link is looked up.
    """
    return staging.where(F.col("number").isNull()).select(*PROVENANCE, *CLEAN_COLUMNS)


def drop_orphans(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep complaints whose customerId exists in customers (semi join on distinct IDs)."""
    return complaints.join(customers.select("customerId").distinct(), "customerId", "left_semi")


SplitFunc = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def default_split(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer candidates and the complaint side (every staged row)."""
    return customer_candidates(staging), staging


@dataclass(frozen=True)
class CustomerModel:
    """The linked model built from staging: customers, complaints and rejects, plus the link steps."""

    candidates: DataFrame
    links: DataFrame
    resolved: DataFrame
    customers: DataFrame
    complaints: DataFrame
    rejects: DataFrame


def build_model(
    staging: DataFrame,
    client_master: DataFrame,
    params: RunParams = RunParams(),
    split: SplitFunc | None = None,
) -> CustomerModel:
    """Split, link to the client master, assign IDs and pick one row per customer (lazy).

    ``split`` may replace the default split; it gets the staging rows and returns the customer
    candidates (with the six customer columns and provenance) and the complaint rows.
    """
    candidates, complaint_side = (split or default_split)(staging)
    links = phone_links(client_master)
    customers = build_customers(staging if split is None else candidates, links, params)
    resolved = resolve_customer_ids(complaint_side, links, params)
    complaints = build_complaints(identified_tickets(complaint_side, links, params), params.as_of)
    if split is not None:
        complaints = drop_orphans(complaints, customers)
    return CustomerModel(
        candidates=candidates,
        links=links,
        resolved=resolved,
        customers=customers,
        complaints=complaints,
        rejects=build_rejects(complaint_side),
    )


def resolved_ids(resolved: DataFrame) -> DataFrame:
    """The per-ticket identity columns: provenance, number, profileId, keyType, key, customerId."""
    return resolved.select("_file", "_sheet", "_row", "number", "profileId", "keyType", "key", "customerId")


def merged_identity_report(model: CustomerModel, params: RunParams = RunParams()) -> DataFrame:
    """Identity keys that gather more than one candidate row, with names, tickets and survivor."""
    linked = _with_links(model.candidates, model.links, params).filter(F.col("key").isNotNull())
    per_key = linked.groupBy("keyType", "key", "customerId").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_distinct("name").alias("distinctNames")
    ).filter(F.col("candidates") > 1)
    tickets = model.complaints.groupBy("customerId").agg(F.count(F.lit(1)).alias("tickets"))
    survivors = model.customers.select("customerId", F.col("name").alias("survivorName"))
    return (
        per_key.join(tickets, "customerId", "left")
        .join(survivors, "customerId", "left")
        .select(
            "keyType",
            "key",
            F.col("candidates").cast("bigint").alias("candidates"),
            F.col("distinctNames").cast("bigint").alias("distinctNames"),
            F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
            "survivorName",
        )
    )


def client_match_candidates(staging: DataFrame, client_master: DataFrame) -> DataFrame:
    """Staged phones that match two or more profiles: one row per (phone, profile) pair."""
    per_number = staging.filter(F.col("number").isNotNull()).groupBy("number").agg(F.count(F.lit(1)).alias("tickets"))
    pairs = client_phones(client_master).groupBy("phone", "profileId").agg(
        F.min(F.col("viaSecond").cast("int")).alias("_onlySecond")
    )
    ambiguous = profile_by_phone(client_master).filter(F.col("candidates") >= 2).select(
        "phone", F.col("profileId").alias("_chosen")
    )
    matched = pairs.join(ambiguous, "phone").join(per_number, F.col("phone") == F.col("number"))
    return matched.select(
        "number",
        "profileId",
        (F.col("profileId") == F.col("_chosen")).alias("chosen"),
        (F.col("_onlySecond") == 1).alias("viaSecondPhone"),
        F.col("tickets").cast("bigint").alias("tickets"),
    )


def client_link_quality(client_master: DataFrame) -> DataFrame:
    """Data-quality counts on the client master; cross-row counts are scalar subqueries."""
    trimmed = F.trim("phoneNumber")
    exact_repeats = client_master.select(F.count(F.lit(1)) - F.count_distinct(
        F.struct("profileId", "phoneNumber", "phoneNumber2"))).scalar()
    repeated = (
        client_master.filter(F.col("profileId").isNotNull())
        .groupBy("profileId").count().filter(F.col("count") > 1)
        .select(F.count(F.lit(1))).scalar()
    )
    shared = (
        profile_by_phone(client_master).filter(F.col("candidates") >= 2).select(F.count(F.lit(1))).scalar()
    )
    base = client_master.agg(
        F.count(F.lit(1)).alias("clientRows"),
        F.count_if(F.col("profileId").isNull()).alias("nullProfile"),
        F.count_if(trimmed.startswith("0")).alias("localFormatPhones"),
        F.count_if(F.col("phoneNumber") != trimmed).alias("paddedPhones"),
    )
    return base.select(
        F.col("clientRows").cast("bigint"),
        exact_repeats.cast("bigint").alias("exactRepeats"),
        F.col("nullProfile").cast("bigint"),
        repeated.cast("bigint").alias("repeatedProfiles"),
        shared.cast("bigint").alias("sharedPhones"),
        F.col("localFormatPhones").cast("bigint"),
        F.col("paddedPhones").cast("bigint"),
    )
