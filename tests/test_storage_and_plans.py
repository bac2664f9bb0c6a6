"""Publishing, lookup layout, views, and plan shape over the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import quality, reports
from tidydesk.operators.sheets import InputCheckError
from tidydesk.params import RunParams
from tidydesk.plans import refresh
from tidydesk.sources.tables import read_inputs

FORBIDDEN_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.fixture(scope="module")
def run(spark, small_dir):
    params = RunParams(as_of=dt.date(2026, 1, 31), namespace="test_model")
    return refresh.Refresh(read_inputs(spark, small_dir), params)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_publish_round_trip(spark, run):
    model = run.lazy_model
    counts = {r.tableName: r.rows for r in refresh.publish_model(spark, model, "test_model").collect()}
    assert counts == {"customers": model.customers.count(), "complaints": model.complaints.count(),
                      "rejects": model.rejects.count()}
    stored = spark.table("test_model.customers")
    assert _rows(stored) == _rows(model.customers)


def test_failed_check_keeps_previous_model(spark, run):
    model = run.lazy_model
    refresh.publish_model(spark, model, "test_model")
    before = spark.table("test_model.customers").count()
    broken = type(model)(
        candidates=model.candidates, links=model.links, resolved=model.resolved,
        customers=model.customers.unionByName(model.customers.limit(1)),
        complaints=model.complaints, rejects=model.rejects,
    )
    with pytest.raises(quality.ConstraintViolation):
        refresh.publish_model(spark, broken, "test_model")
    assert spark.table("test_model.customers").count() == before


def test_lookup_layout_prunes_regions(spark, run):
    model = run.lazy_model
    stored = refresh.write_lookup_layout(spark, model, "test_model")
    region = model.complaints.filter(F.col("region") != "Unknown").select("region").first()["region"]
    picked = spark.table("test_model.complaints").filter(F.col("region") == region)
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(region" in plan
    assert _rows(picked.select(*model.complaints.columns)) == _rows(model.complaints.filter(F.col("region") == region))
    assert stored.count() == model.complaints.count()
    assert stored.columns == model.complaints.columns


def test_views_and_sql(spark, run):
    refresh.publish_model(spark, run.lazy_model, "test_model")
    views = {r.viewName: r.rows for r in refresh.register_views(spark, "test_model").collect()}
    assert set(views) == set(refresh.VIEW_NAMES)
    top = refresh.run_sql(spark, "SELECT region, totalComplaints FROM vw_regional_stats ORDER BY totalComplaints DESC")
    assert top.count() == views["vw_regional_stats"]


def test_reports_have_no_python_or_nested_loop_joins(run):
    m = run.lazy_model
    frames = [
        run.clean, m.customers, m.complaints,
        reports.customer_overview(m.customers, m.complaints),
        reports.complaint_summary(m.customers, m.complaints),
        reports.regional_stats(m.complaints), reports.complaint_status(m.complaints),
        reports.monthly_trends(m.complaints), run.ticket_disposition(), run.stage_counts(),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in FORBIDDEN_NODES), plan[:2000]


def test_status_counts_sum_to_complaints(run):
    m = run.lazy_model
    total = m.complaints.count()
    assert sum(r.complaintCount for r in reports.complaint_status(m.complaints).collect()) == total
    assert sum(r.totalComplaints for r in reports.customer_overview(m.customers, m.complaints).collect()) == total
    staged = run.staged.count()
    assert staged == total + m.rejects.count()


def test_rep_workload_and_channel_mix_match_brute_force(run):
    from collections import defaultdict

    complaints = run.lazy_model.complaints
    rows = complaints.select("logDate", "nameOfCcRep", "complaintSource", "status", "turnaroundTime").collect()
    per_rep = defaultdict(lambda: [0, 0, []])
    per_channel = defaultdict(int)
    per_month = defaultdict(int)
    for r in rows:
        month = r.logDate.strftime("%B").ljust(9) + " " + r.logDate.strftime("%Y")
        per_month[month] += 1
        per_channel[(month, r.complaintSource)] += 1
        if r.nameOfCcRep is not None:
            e = per_rep[(month, r.nameOfCcRep)]
            e[0] += 1
            e[1] += r.status == "Resolved"
            if r.turnaroundTime is not None:
                e[2].append(r.turnaroundTime)
    got = {(r.month, r.nameOfCcRep): (r.complaints, r.resolvedCount, r.avgTurnaroundTime)
           for r in reports.rep_workload(complaints).collect()}
    want = {k: (v[0], v[1], (sum(v[2]) / len(v[2])) if v[2] else None) for k, v in per_rep.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None) == (want[k][2] is None)
        assert got[k][2] is None or abs(got[k][2] - want[k][2]) < 1e-9
    mix = {(r.month, r.complaintSource): (r.complaints, r.share) for r in reports.channel_mix(complaints).collect()}
    assert {k: v[0] for k, v in mix.items()} == dict(per_channel)
    for (month, _), (n, share) in mix.items():
        assert share == (n * 20000 + per_month[month]) // (2 * per_month[month]) / 100


def test_catalog_views_equal_reports(spark, run):
    from tidydesk.plans import views

    refresh.publish_model(spark, run.lazy_model, "test_model")
    counts = {r.viewName: r.rows for r in views.create_catalog_views(spark, "test_model").collect()}
    customers = spark.table("test_model.customers")
    complaints = spark.table("test_model.complaints")
    frames = {
        "vw_customer_overview": reports.customer_overview(customers, complaints),
        "vw_complaint_summary": reports.complaint_summary(customers, complaints),
        "vw_regional_stats": reports.regional_stats(complaints),
        "vw_complaint_status": reports.complaint_status(complaints),
        "vw_monthly_trends": reports.monthly_trends(complaints),
    }
    for name, df in frames.items():
        stored = spark.table(f"test_model.{name}")
        assert stored.columns == df.columns, name
        assert _rows(stored) == _rows(df), name
        assert counts[name] == df.count()
    assert [tuple(r) for r in spark.table("test_model.vw_monthly_trends").collect()] == [
        tuple(r) for r in frames["vw_monthly_trends"].collect()
    ]


def test_count_laws(run):
    from tidydesk.operators import cleaning

    stages = {r.stage: r.rows for r in run.stage_counts().collect()}
    assert stages["loaded"] == stages["excluded"] + stages["merged"]
    assert stages["cleaned"] == stages["complaints"] + stages["rejects"]
    model = run.lazy_model
    counted = {"loaded": run.inputs.ticket_rows, "merged": run.merged, "cleaned": run.clean, "customerCandidates": model.candidates,
               "customers": model.customers, "complaints": model.complaints, "rejects": model.rejects}
    assert {stage: stages[stage] for stage in counted} == {stage: df.count() for stage, df in counted.items()}
    assert stages["duplicatesRemoved"] == stages["merged"] - stages["cleaned"]
    audit = cleaning.phone_format_audit(run.merged).collect()
    assert sum(r.rows for r in audit) == stages["merged"]
    groups = cleaning.duplicate_ticket_groups(run.cleaned_rows).collect()
    assert sum(r.duplicatesRemoved for r in groups) == stages["duplicatesRemoved"]


def test_repair_counts_match_audit(run):
    from tidydesk.operators import turnaround

    audit = turnaround.tat_audit(run.clean).first()
    rules = {r.rule: r["count"] for r in turnaround.turnaround_repairs(run.clean).groupBy("rule").count().collect()}
    assert audit.missingBefore - audit.missingAfter == rules.get("imputed", 0)
    assert audit.negativeBefore - audit.negativeAfter == rules.get("swapped", 0) + rules.get("recomputed", 0)
    assert audit.validAfter + audit.missingAfter == run.clean.count()


def test_approximate_reports_within_bounds(run):
    complaints = run.lazy_model.complaints
    exact_regions = {r.region: r.uniqueCustomers for r in reports.regional_stats(complaints).collect()}
    for r in reports.approx_regional_customers(complaints).collect():
        assert abs(r.approxUniqueCustomers - exact_regions[r.region]) <= 0.05 * exact_regions[r.region]
    monthly = {r.month: r for r in reports.monthly_trends(complaints).collect()}
    for r in reports.approx_monthly_customers(complaints).collect():
        assert r.totalComplaints == monthly[r.month].totalComplaints
        assert abs(r.approxUniqueCustomers - monthly[r.month].uniqueCustomers) <= 0.05 * monthly[r.month].uniqueCustomers
    for r in reports.approx_monthly_top_types(complaints).collect():
        assert r.share >= 0.1 and r.month in monthly


def test_full_refresh_writes_every_output(spark, small_dir, run):
    params = RunParams(as_of=run.params.as_of, namespace="whole_model", staging_table="whole_staging")
    outputs = {r.output: r.rows for r in refresh.full_refresh(spark, run.inputs, params).collect()}
    model = run.lazy_model
    assert outputs["whole_staging"] == run.staged.count()
    assert [outputs[t] for t in ("customers", "complaints", "rejects")] == [model.customers.count(), model.complaints.count(), model.rejects.count()]
    assert outputs["mv_monthly_complaint_summary"] == outputs["vw_monthly_trends"] == reports.monthly_trends(model.complaints).count()
    assert len(outputs) == 10
    again = {r.output: r.rows for r in refresh.full_refresh(spark, run.inputs, params).collect()}
    assert again == outputs
    assert _rows(spark.table("whole_model.mv_monthly_complaint_summary")) == _rows(reports.monthly_complaint_summary(model.complaints))


def test_inputs_without_turnaround_stop_the_refresh(spark, run):
    from dataclasses import replace

    # The made-up sheets lose the column that the check asks for.
    cells = F.filter("cells", lambda c: ~F.lower(F.trim(c["header"])).isin("tat"))
    broken = replace(run.inputs, ticket_rows=run.inputs.ticket_rows.withColumn("cells", cells))
    with pytest.raises(InputCheckError, match="hasTurnaroundTime"):
        refresh.full_refresh(spark, broken, RunParams(namespace="never_written"))
    empty = replace(run.inputs, ticket_rows=run.inputs.ticket_rows.limit(0))
    with pytest.raises(InputCheckError, match="loadedRows=0"):
        refresh.stage_clean_tickets(spark, refresh.Refresh(empty, run.params))
    assert not spark.catalog.databaseExists("never_written")


def test_match_coverage_counts_profiles_and_rows(run):
    model, got = run.lazy_model, run.match_coverage().first()
    customers = model.customers.collect()
    assert (got.customersAfter, got.withProfile) == (len(customers), sum(c.profileId is not None for c in customers))
    assert got.withoutProfile == got.customersAfter - got.withProfile
    assert (got.candidatesBefore, got.complaintsBefore, got.complaintsAfter) == (model.candidates.count(), run.staged.count(), model.complaints.count())


def test_custom_split_keeps_only_complaints_of_its_customers(run):
    from tidydesk.operators.identity import customer_candidates

    some = F.col("number").endswith("1")
    model = run.model(run.staged, split=lambda staging: (customer_candidates(staging.where(some)), staging))
    kept = {c.customerId for c in model.customers.collect()}
    assert kept and {c.customerId for c in model.complaints.collect()} == kept
    assert model.complaints.count() < run.lazy_model.complaints.count()


def test_applied_constraints_are_stored_and_checked(spark, run):
    model = run.lazy_model
    undated = model.complaints.withColumn("logDate", F.lit(None).cast("date"))
    customers, complaints = quality.apply_constraints(model.customers, undated, run.params)
    assert _rows(customers) == _rows(model.customers)
    assert {r.logDate for r in complaints.select("logDate").distinct().collect()} == {run.params.as_of}
    with pytest.raises(quality.ConstraintViolation, match="foreign key"):
        quality.apply_constraints(model.customers.limit(1), model.complaints, run.params)


def test_preview_has_the_first_rows(run):
    first = quality.preview_rows(run.staged).collect()
    rows = sorted(run.staged.collect(), key=lambda r: (r._file, r._sheet_pos, r._row, r._sheet))
    assert [tuple(r) for r in first] == [tuple(r) for r in rows[:3]]
