"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads ``ticket_rows``, ``workbook_sheets``, ``client_master`` and ``region_names`` from
the folder (as ``<name>.parquet``) with declared schemas and returns a DataFrame. Jobs that store
tables write them into the session catalog (staging ``customer_support`` in the current database,
the model in the ``customer_model`` namespace).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.operators import casework, cleaning, identity, people, quality, reports, sheets, turnaround
from tidydesk.functions.values import normalize_phone
from tidydesk.operators.regions import correct_regions, region_correction_audit
from tidydesk.params import RunParams
from tidydesk.plans import refresh
from tidydesk.schemas import CLEAN_COLUMNS, CUSTOMER_SPLIT_COLUMNS, PROVENANCE, PROVENANCE_ORDER
from tidydesk.sources import files
from tidydesk.sources.storage import cut_lineage, read_table, table_place, write_tables
from tidydesk.sources.tables import read_inputs

log = logging.getLogger("tidydesk")

# Sheets that arrived from here on are what the report on changes calls new.
CHANGES_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _run(spark: SparkSession, folder: str, params: RunParams | None = None) -> refresh.Refresh:
    return refresh.Refresh(read_inputs(spark, folder), params or RunParams())


# Sheets and merging


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw header spelling of the delivered sheets with its clean column name."""
    return sheets.normalize_headers(read_inputs(spark, folder).workbook_sheets)


def exclude_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows left after dropping the excluded sheets (exact names, default Unresolved)."""
    return _run(spark, folder).kept


def merge_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row of text cells per kept ticket row, columns named by clean header."""
    return _run(spark, folder).merged


def check_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and turnaround-column presence of the kept rows; raises when they cannot be processed."""
    run = _run(spark, folder)
    sheets.require_inputs(run.kept, run.layouts)
    return sheets.check_inputs(run.kept, run.layouts)


def sheet_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, deliveries and exclusion per delivered sheet."""
    inputs = read_inputs(spark, folder)
    return sheets.sheet_profile(inputs.workbook_sheets, inputs.ticket_rows)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean column: spellings of its header and kept sheets with and without it."""
    return sheets.header_drift_report(read_inputs(spark, folder).workbook_sheets)


# Value rules


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """The merged rows with outer white space removed from every text cell."""
    return cleaning.strip_text_table(_run(spark, folder).merged)


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw name with its cleaned form (placeholders to Unknown)."""
    return cleaning.clean_names_table(_run(spark, folder).merged)


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stripped free-text value with its title-cased form."""
    return cleaning.title_case_table(_run(spark, folder).merged)


def parse_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw turnaround text with its whole-day value."""
    return cleaning.parse_turnaround_table(_run(spark, folder).merged)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw date text with the date the format list reads from it."""
    return cleaning.parse_dates_table(_run(spark, folder).merged)


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw phone text with its international form."""
    return cleaning.normalize_phones_table(_run(spark, folder).merged)


def phone_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows, raw texts and results per phone rule."""
    return cleaning.phone_format_audit(_run(spark, folder).merged)


def correct_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw region text with the region it is snapped to."""
    run = _run(spark, folder)
    return correct_regions(run.merged, run.region_names, run.params.region_threshold, run.params.prefer_exact)


def region_correction_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per region spelling: correction, best score and ticket count, to review the threshold."""
    run = _run(spark, folder)
    return region_correction_audit(run.merged, run.region_names, run.params.region_threshold, run.params.prefer_exact)


# Cleaning and turnaround


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The merged tickets cleaned, one row per distinct cleaned ticket."""
    return _run(spark, folder).clean


def duplicate_ticket_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of merged rows that become equal after cleaning, with their copies."""
    return cleaning.duplicate_ticket_groups(_run(spark, folder).cleaned_rows)


def repair_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned tickets with turnaround repaired from their dates."""
    run = _run(spark, folder)
    sheets.require_inputs(run.kept, run.layouts)
    log.info("turnaround before and after: %s", [r.asDict() for r in turnaround.tat_audit(run.clean).collect()])
    return run.repaired


def turnaround_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket the turnaround repair changes, with rule and old and new values."""
    return turnaround.turnaround_repairs(_run(spark, folder).clean)


def tat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid turnaround counts before the repair and the state after it."""
    return turnaround.tat_audit(_run(spark, folder).clean)


def stage_clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The first phase: check, clean, repair and store the staging table."""
    return refresh.stage_clean_tickets(spark, _run(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at every stage of the refresh."""
    return _run(spark, folder).stage_counts()


def ticket_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every delivered row: excluded, duplicate, rejected or complaint."""
    return _run(spark, folder).ticket_disposition()


# Identity


def split_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer candidates of staging with the provenance of their earliest ticket."""
    return identity.split_entities(_run(spark, folder).repaired)


def sync_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged phone with the client profile it links to."""
    run = _run(spark, folder)
    return identity.sync_profile_ids(run.repaired, run.inputs.client_master)


def sync_number2(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked profile with the client's second phone."""
    run = _run(spark, folder)
    links = identity.sync_profile_ids(run.repaired, run.inputs.client_master)
    return identity.sync_number2(links, run.inputs.client_master)


def customer_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each identity key (profile, or phone without one) with its stable customer ID."""
    run = _run(spark, folder)
    m = run.lazy_model
    return identity.customer_identity_map(m.candidates, m.links, run.params)


def resolve_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged ticket with its profile, identity key and customer ID."""
    return identity.resolved_ids(_run(spark, folder).lazy_model.resolved)


def ticket_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and return the staged tickets that got no customer ID."""
    run = _run(spark, folder)
    refresh.publish_model(spark, run.lazy_model, run.params.namespace)
    return read_table(spark, "rejects", run.params.namespace)


def build_customer_model(spark: SparkSession, folder: str) -> DataFrame:
    """The second phase: stage, then split, link, assign IDs, check and publish; returns customers."""
    run = _run(spark, folder)
    staging = refresh.stage_clean_tickets(spark, run)
    return refresh.build_customer_model(spark, run, staging)


def final_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and return the complaints table."""
    run = _run(spark, folder)
    refresh.publish_model(spark, run.lazy_model, run.params.namespace)
    return read_table(spark, "complaints", run.params.namespace)


def merged_identity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identity keys that gather several candidate rows, such as shared phones."""
    run = _run(spark, folder)
    return identity.merged_identity_report(run.lazy_model, run.params)


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with and without a profile, and rows before and after ID assignment."""
    return _run(spark, folder).match_coverage()


def client_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged phones that match two or more client profiles."""
    run = _run(spark, folder)
    return identity.client_match_candidates(run.repaired, run.inputs.client_master)


def client_link_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of the client master that limit linking."""
    return identity.client_link_quality(read_inputs(spark, folder).client_master)


def _first_candidate_per_phone(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A caller's split: one customer candidate per phone, taken from its earliest ticket."""
    first = staging.groupBy("number").agg(
        F.min(F.struct(*[F.col(c) for c in PROVENANCE_ORDER], *[F.col(c) for c in CUSTOMER_SPLIT_COLUMNS if c != "number"])).alias("_f")
    )
    candidates = first.select(
        *[F.col("number") if c == "number" else F.col(f"_f.{c}").alias(c) for c in CUSTOMER_SPLIT_COLUMNS],
        *[F.col(f"_f.{c}").alias(c) for c in PROVENANCE],
    )
    return candidates, staging


def custom_split(spark: SparkSession, folder: str) -> DataFrame:
    """Customers built with a caller's split: one candidate per phone from its earliest ticket."""
    run = _run(spark, folder)
    return run.model(split=_first_candidate_per_phone).customers


# Checks


def _checked(run: refresh.Refresh):
    m = run.lazy_model
    return m.customers, m.complaints


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the six required model columns; raises on any."""
    customers, complaints = _checked(_run(spark, folder))
    out = quality.check_not_null(customers, complaints)
    bad = out.filter(F.col("nullCount") > 0).limit(1).collect()
    if bad:
        raise quality.ConstraintViolation(f"NULL values in required columns: {bad}")
    return out


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL customer IDs; raises on any."""
    customers, _ = _checked(_run(spark, folder))
    out = quality.check_primary_key(customers)
    if out.limit(1).collect():
        raise quality.ConstraintViolation("customers.customerId is not a key")
    return out


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint customer IDs missing from customers; raises on any."""
    customers, complaints = _checked(_run(spark, folder))
    out = quality.check_foreign_key(customers, complaints)
    if out.limit(1).collect():
        raise quality.ConstraintViolation("complaints reference unknown customers")
    return out


def apply_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce the model rules on the model tables, check the keys, store both; returns customers."""
    run = _run(spark, folder)
    customers, complaints = quality.apply_constraints(*_checked(run), run.params)
    ns = run.params.namespace
    write_tables({"customers": customers, "complaints": complaints}, ns)
    return read_table(spark, "customers", ns)


def publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Check the model and replace customers, complaints and rejects; returns their row counts."""
    run = _run(spark, folder)
    return refresh.publish_model(spark, run.lazy_model, run.params.namespace)


# Reports


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with complaint count and first and last complaint date."""
    return reports.customer_overview(*_checked(_run(spark, folder)))


def complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each complaint with its customer's name and phone and a turnaround category."""
    run = _run(spark, folder)
    return reports.complaint_summary(*_checked(run), run.params.category_limits)


def regional_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: complaints, customers, mean turnaround and resolution rate."""
    return reports.regional_stats(_run(spark, folder).complaints)


def complaint_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per status: complaints, share, mean turnaround and date range."""
    return reports.complaint_status(_run(spark, folder).complaints)


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: complaints, customers, mean turnaround, top type and region."""
    return reports.monthly_trends(_run(spark, folder).complaints)


def monthly_complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: complaints, customers and mean turnaround."""
    return reports.monthly_complaint_summary(_run(spark, folder).complaints)


def regional_resolution_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Per region resolution figures from staging, with the phone as customer key."""
    return reports.regional_resolution_from_raw(_run(spark, folder).staged)


def approx_regional_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: complaints and a sketch estimate of distinct customers."""
    return reports.approx_regional_customers(_run(spark, folder).complaints)


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: complaints and a sketch estimate of distinct customers."""
    return reports.approx_monthly_customers(_run(spark, folder).complaints)


def approx_monthly_top_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: complaint types with at least a tenth of the month."""
    return reports.approx_monthly_top_types(_run(spark, folder).complaints)


def rep_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact-centre rep and month: complaints, resolution and mean turnaround."""
    return reports.rep_workload(_run(spark, folder).complaints)


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and complaint source: complaints and share of the month."""
    return reports.channel_mix(_run(spark, folder).complaints)


def lookup_customer_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the customer of the earliest valid ticket by the phone as it was typed on it."""
    run = _run(spark, folder)
    valid = run.merged.filter(normalize_phone("number").isNotNull()).select(
        F.struct(*[F.col(c) for c in PROVENANCE_ORDER], F.col("number").alias("raw")).alias("_s")
    )
    first = valid.agg(F.min("_s").alias("_s")).first()["_s"]
    raw = first["raw"] if first is not None else None
    return reports.lookup_customer_complaints(*_checked(run), "phone", raw, run.params)


# Questions to the published model


def _published(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stored customers and complaints, published first if the inputs have changed since."""
    return refresh.published_model(spark, _run(spark, folder), files.version(spark, f"{folder}/*.parquet"))


def match_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Who is behind each phone of the client master, as typed there, and how often they complained."""
    contacts = people.client_contacts(read_inputs(spark, folder).client_master)
    return people.match_contacts(contacts, *_published(spark, folder))


def find_split_customers(spark: SparkSession, folder: str) -> DataFrame:
    """People who hold several customer IDs, by equal name and birth date."""
    return people.split_customers(*_published(spark, folder))


def complaint_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month: complaints carried over, logged, closed and left open."""
    return casework.complaint_backlog(_run(spark, folder).complaints)


def complaint_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's repeated complaints about the same thing, gathered into cases."""
    return casework.complaint_cases(*_published(spark, folder))


def resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per complaint type, the share of complaints still open after each number of days."""
    run = _run(spark, folder)
    return casework.resolution_curve(run.complaints, run.params.as_of)


def reconcile_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the tickets on the excluded sheets, by the monthly sheets."""
    run = _run(spark, folder)
    listed = cleaning.clean_columns(sheets.merge_sheets(run.excluded), run.region_names, run.params)
    return casework.reconcile_sheets(listed, run.clean)


def refresh_changes(spark: SparkSession, folder: str, since: dt.datetime = CHANGES_SINCE) -> DataFrame:
    """What the sheets that first arrived at or after ``since`` changed in the published model."""
    run = _run(spark, folder)
    namespace = run.params.namespace
    first = run.inputs.workbook_sheets.groupBy("_file", "_sheet").agg(F.min("received_at").alias("_first"))
    arrived = first.where(F.col("_first") >= F.lit(since))
    # All tickets are cleaned once, for both models. The list of sheets goes to every task, since
    # it is far shorter than the tickets, which a join by sheet would shuffle whole.
    rows = run.cleaned_rows.join(F.broadcast(arrived), ["_file", "_sheet"], "left")
    staged = cut_lineage(turnaround.repair_turnaround(cleaning.dedupe_rows(rows, subset=F.col("_first").isNull())))
    before = staged.where("_subset IS NOT NULL").select(*[f"_subset.{c}" for c in PROVENANCE], *CLEAN_COLUMNS)

    def publish(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Read by folder, so the names may move on to the next model.
        refresh.publish_model(spark, run.model(staging), namespace)
        return tuple(spark.read.parquet(table_place(spark, name, namespace)) for name in ("customers", "complaints"))

    return people.model_changes(publish(before), publish(staged.drop("_subset")))


# Storage and whole jobs


def write_lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the model for region filters and key lookups; returns the stored complaints."""
    run = _run(spark, folder)
    return refresh.write_lookup_layout(spark, run.lazy_model, run.params.namespace)


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and register the five report views; returns their row counts."""
    run = _run(spark, folder)
    refresh.publish_model(spark, run.lazy_model, run.params.namespace)
    return refresh.register_views(spark, run.params.namespace, run.params.category_limits)


def materialize_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summary table and return it."""
    run = _run(spark, folder)
    return refresh.materialize_monthly_summary(spark, run.complaints, run.params.namespace)


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Caller SQL over the registered views: regions ranked by resolution rate."""
    run = _run(spark, folder)
    refresh.publish_model(spark, run.lazy_model, run.params.namespace)
    refresh.register_views(spark, run.params.namespace, run.params.category_limits)
    return refresh.run_sql(
        spark,
        "SELECT region, resolutionRate, resolvedCount, totalComplaints FROM vw_regional_stats "
        "ORDER BY resolutionRate DESC, region",
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from the inputs to the published model, views and stored summary."""
    inputs = read_inputs(spark, folder)
    return refresh.full_refresh(spark, inputs, RunParams())
