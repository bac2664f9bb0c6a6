"""The refresh job: delivered sheets and client master to staging, model, views and summary.

``Refresh`` holds the lazily built stages of one run over a set of inputs. The store steps cut
lineage by writing tables: staging is written once and every later step reads it back, so the
cleaning is never recomputed by the identity branches.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.operators import cleaning, identity, quality, reports, sheets, turnaround
from tidydesk.operators.regions import region_list
from tidydesk.params import RunParams
from tidydesk.plans import views as views_sql
from tidydesk.sources import files
from tidydesk.sources.storage import cut_lineage, move_names, read_table, table_place, write_files, write_table
from tidydesk.schemas import COMPLAINT_COLUMNS, CUSTOMER_SPLIT_COLUMNS
from tidydesk.sources.tables import Inputs

log = logging.getLogger("tidydesk")

VIEW_NAMES = (
    "vw_customer_overview", "vw_complaint_summary", "vw_regional_stats", "vw_complaint_status",
    "vw_monthly_trends",
)
SUMMARY_TABLE = "mv_monthly_complaint_summary"
LOOKUP_COLUMNS = ("customerId", "profileId", "number")


class Refresh:
    """Lazy stages of one run: kept rows, merged, cleaned, deduplicated, repaired, and the model."""

    def __init__(self, inputs: Inputs, params: RunParams = RunParams()):
        self.inputs = inputs
        self.params = params

    @cached_property
    def region_names(self) -> list[tuple[int, str]]:
        return region_list(self.inputs.region_names)

    @cached_property
    def kept(self) -> DataFrame:
        return sheets.exclude_sheets(self.inputs.ticket_rows, self.params.exclude_sheets)

    @cached_property
    def excluded(self) -> DataFrame:
        return self.inputs.ticket_rows.filter(sheets.excluded_flag("_sheet", self.params.exclude_sheets))

    @cached_property
    def layouts(self) -> DataFrame:
        """Distinct header layouts of the kept rows, computed once per run."""
        return cut_lineage(sheets.header_layouts(self.kept))

    @cached_property
    def merged(self) -> DataFrame:
        return sheets.merge_sheets(self.kept, self.layouts)

    @cached_property
    def cleaned_rows(self) -> DataFrame:
        """Every merged row cleaned, before equal rows are removed."""
        return cleaning.clean_columns(self.merged, self.region_names, self.params, self.inputs.cleaning_tasks)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.dedupe_rows(self.cleaned_rows)

    @cached_property
    def repaired(self) -> DataFrame:
        return turnaround.repair_turnaround(self.clean)

    def model(self, staging: DataFrame | None = None, split: identity.SplitFunc | None = None) -> identity.CustomerModel:
        """The linked model over ``staging`` (default: the lazily repaired rows)."""
        return identity.build_model(
            self.repaired if staging is None else staging, self.inputs.client_master, self.params, split
        )

    @cached_property
    def staged(self) -> DataFrame:
        """The repaired rows, written once so the model's branches do not redo the cleaning."""
        return cut_lineage(self.repaired)

    @cached_property
    def complaints(self) -> DataFrame:
        """The model's complaints straight from the repaired rows, for reports that read nothing else."""
        return self.model().complaints

    @cached_property
    def lazy_model(self) -> identity.CustomerModel:
        return self.model(self.staged)

    def stage_counts(self) -> DataFrame:
        """Row counts per stage of the refresh, with duplicates removed as merged minus cleaned.

        The model is counted by one aggregation over the linked tickets.
        """
        counts = self.first_phase_counts(self.staged)
        person = F.struct(*CUSTOMER_SPLIT_COLUMNS)
        model = self.lazy_model.resolved.agg(
            F.count_distinct(person).alias("customerCandidates"), F.count_distinct("customerId").alias("customers"),
            F.count("customerId").alias("complaints"), F.count_if(F.col("customerId").isNull()).alias("rejects"),
        )
        rows = [F.struct(F.lit(stage).alias("stage"), F.lit(n).cast("bigint").alias("rows")) for stage, n in counts.items()]
        rows += [F.struct(F.lit(stage).alias("stage"), F.col(stage).cast("bigint").alias("rows")) for stage in model.columns]
        return model.select(F.inline(F.array(*rows)))

    def first_phase_counts(self, staged: DataFrame) -> dict[str, int]:
        """Rows loaded, excluded, merged, cleaned and removed as duplicates.

        The delivered rows are counted once, by their sheet names alone, and the stored staging by
        its file footers. Counters inside the cleaning job would count a repeated task twice.
        """
        excluded = F.count_if(sheets.excluded_flag("_sheet", self.params.exclude_sheets))
        seen = self.inputs.ticket_rows.agg(F.count(F.lit(1)).alias("loaded"), excluded.alias("excluded")).first().asDict()
        merged, cleaned = seen["loaded"] - seen["excluded"], staged.count()
        return {**seen, "merged": merged, "cleaned": cleaned, "duplicatesRemoved": merged - cleaned}

    def ticket_disposition(self) -> DataFrame:
        """Fate of every distinct delivered row: excluded, duplicate, rejected or complaint."""
        rows = self.inputs.ticket_rows.select("_file", "_sheet", "_row").distinct()
        staged = self.lazy_model.resolved.select(
            "_file", "_sheet", "_row", F.col("customerId").isNull().alias("_rejected")
        )
        joined = rows.join(staged, ["_file", "_sheet", "_row"], "left")
        outcome = (
            F.when(sheets.excluded_flag("_sheet", self.params.exclude_sheets), F.lit("excluded"))
            .when(F.col("_rejected").isNull(), F.lit("duplicate"))
            .when(F.col("_rejected"), F.lit("rejected"))
            .otherwise(F.lit("complaint"))
        )
        return joined.select("_file", "_sheet", "_row", outcome.alias("outcome"))

    def match_coverage(self) -> DataFrame:
        return match_coverage(self.lazy_model, self.staged)


def match_coverage(model: identity.CustomerModel, staging: DataFrame) -> DataFrame:
    """Customers with and without a profile, and rows before and after ID assignment."""
    cust = model.customers.agg(
        F.count(F.lit(1)).alias("customersAfter"),
        F.count("profileId").alias("withProfile"),
    )
    return cust.select(
        model.candidates.select(F.count(F.lit(1))).scalar().cast("bigint").alias("candidatesBefore"),
        F.col("customersAfter").cast("bigint"),
        F.col("withProfile").cast("bigint"),
        (F.col("customersAfter") - F.col("withProfile")).cast("bigint").alias("withoutProfile"),
        staging.select(F.count(F.lit(1))).scalar().cast("bigint").alias("complaintsBefore"),
        model.complaints.select(F.count(F.lit(1))).scalar().cast("bigint").alias("complaintsAfter"),
    )


def stage_clean_tickets(spark: SparkSession, run: Refresh) -> DataFrame:
    """First phase: check inputs, clean and repair, and store the staging table (replacing it)."""
    checked = sheets.require_inputs(run.kept, run.layouts)
    log.info("input check passed: %s", checked)
    profile = sheets.sheet_profile(run.inputs.workbook_sheets, run.inputs.ticket_rows, run.params.exclude_sheets)
    summary = profile.agg(
        F.count(F.lit(1)).alias("sheets"), F.count_if("excluded").alias("excludedSheets"), F.sum("rowCount").alias("rows")
    ).first()
    log.info("sheet profile: %s", summary.asDict())
    staged = write_table(run.repaired, run.params.staging_table)
    log.info("stage counts: %s", run.first_phase_counts(staged))
    log.info("staging preview: %s", [r.asDict() for r in quality.preview_rows(staged).collect()])
    return staged


def build_customer_model(
    spark: SparkSession,
    run: Refresh,
    staging: DataFrame,
    split: identity.SplitFunc | None = None,
    layout: bool = False,
) -> DataFrame:
    """Second phase: split, link, assign IDs, check keys, then publish customers, complaints, rejects."""
    model = run.model(staging, split)
    publish_model(spark, model, run.params.namespace, layout=layout)
    # The published tables are counted, so the model isn't built again for the log.
    stored = {name: read_table(spark, name, run.params.namespace) for name in ("customers", "complaints")}
    coverage = match_coverage(replace(model, **stored), staging).first()
    log.info("match coverage: %s", coverage.asDict())
    return read_table(spark, "customers", run.params.namespace)


def publish_model(spark: SparkSession, model: identity.CustomerModel, namespace: str, layout: bool = False) -> DataFrame:
    """Publish a model's customers, complaints and rejects (see ``publish_tables``)."""
    return publish_tables(spark, model.customers, model.complaints, model.rejects, namespace, layout)


def publish_tables(
    spark: SparkSession, customers: DataFrame, complaints: DataFrame, rejects: DataFrame, namespace: str, layout: bool = False
) -> DataFrame:
    """Replace customers, complaints and rejects in ``namespace`` only after every check passes.

    The three tables are written to new folders and checked there. Only then do their names move to
    the new files, all three or none, so a failure changes nothing in the namespace. Other tables of
    the namespace are left alone. With ``layout`` the tables are stored for lookups (see
    ``write_lookup_layout``).
    """
    keys = {"sort_by": ("customerId",), "bloom_filter_columns": LOOKUP_COLUMNS} if layout else {}
    by_region = {"partition_by": ("region",)} if layout else {}
    paths = {
        "customers": write_files(customers, "customers", **keys),
        "complaints": write_files(complaints, "complaints", **keys, **by_region),
        "rejects": write_files(rejects, "rejects"),
    }
    quality.enforce_checks(spark.read.parquet(paths["customers"]), spark.read.parquet(paths["complaints"]))
    move_names(spark, paths, namespace)
    return published_counts(spark, namespace)


def published_model(spark: SparkSession, run: Refresh, version: str) -> tuple[DataFrame, DataFrame]:
    """The stored customers and complaints of a run's namespace, published first unless they are current.

    ``version`` stands for the state of the inputs. A note of it and of the tables' folders is kept
    beside them, so a later call with the same inputs answers from the tables alone.
    """
    namespace = run.params.namespace

    def note() -> str:
        places = [table_place(spark, name, namespace) for name in ("customers", "complaints")]
        state = hashlib.sha256(repr((version, run.params, places)).encode()).hexdigest()
        return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published/{namespace}-{state}"

    if not files.matching(spark, note()):
        publish_model(spark, run.lazy_model, namespace)
        files.write_text(spark, note(), "")
    return read_table(spark, "customers", namespace), read_table(spark, "complaints", namespace)


def published_counts(spark: SparkSession, namespace: str) -> DataFrame:
    parts = [
        read_table(spark, t, namespace).select(F.lit(t).alias("tableName"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for t in ("customers", "complaints", "rejects")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_lookup_layout(spark: SparkSession, model: identity.CustomerModel, namespace: str) -> DataFrame:
    """Store complaints partitioned by region and both tables sorted with Bloom filters on the keys.

    A region filter then reads one directory, and key lookups skip row groups whose statistics
    or Bloom filters cannot match. Rows are unchanged. Returns the stored complaints.
    """
    publish_model(spark, model, namespace, layout=True)
    # A partitioned table lists its partition column last; keep the published column order.
    return read_table(spark, "complaints", namespace).select(*COMPLAINT_COLUMNS)


def register_views(spark: SparkSession, namespace: str, limits: tuple[int, int] = (24, 72)) -> DataFrame:
    """Create or replace the five report views over the published tables; return their row counts.

    Each report is stored as a catalog view in ``namespace`` (for any SQL client of the metastore)
    and registered as a session view under its bare name (for this application's SQL). Session views
    select from the catalog views, so they follow the tables when a model is published again.
    """
    views_sql.create_catalog_views(spark, namespace, limits)
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM `{namespace}`.`{name}`")
    parts = [
        spark.table(name).select(F.lit(name).alias("viewName"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for name in VIEW_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_monthly_summary(spark: SparkSession, complaints: DataFrame, namespace: str) -> DataFrame:
    """Store the monthly summary of ``complaints`` as a table; a rerun refreshes it."""
    return write_table(reports.monthly_complaint_summary(complaints), SUMMARY_TABLE, namespace)


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run caller SQL over the registered views and tables and return its result."""
    return spark.sql(query)


def full_refresh(spark: SparkSession, inputs: Inputs, params: RunParams = RunParams()) -> DataFrame:
    """The whole job; returns one row per written output with its row count.

    Order: input check, staging, model with key checks, publish (lookup layout), views,
    stored monthly summary. A failed check raises before the model tables are replaced.
    """
    run = Refresh(inputs, params)
    staging = stage_clean_tickets(spark, run)
    build_customer_model(spark, run, staging, layout=True)
    ns = params.namespace
    views = register_views(spark, ns, params.category_limits)
    summary = materialize_monthly_summary(spark, read_table(spark, "complaints", ns), ns)
    outputs = [
        staging.select(F.lit(params.staging_table).alias("output"), F.count(F.lit(1)).alias("rows")),
        published_counts(spark, ns).select(F.col("tableName").alias("output"), "rows"),
        views.select(F.col("viewName").alias("output"), "rows"),
        summary.select(F.lit(SUMMARY_TABLE).alias("output"), F.count(F.lit(1)).alias("rows")),
    ]
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out.select("output", F.col("rows").cast("bigint").alias("rows"))
