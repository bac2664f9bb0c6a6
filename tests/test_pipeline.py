"""End-to-end flow on a small hand-worked workbook, plus planted key violations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import identity, quality, reports, turnaround
from tidydesk.params import RunParams
from tidydesk.plans.refresh import Refresh
from tidydesk.schemas import CLIENT_MASTER_SCHEMA, REGION_NAMES_SCHEMA, TICKET_ROWS_SCHEMA, WORKBOOK_SHEETS_SCHEMA
from tidydesk.sources.tables import Inputs

# Invented region list, names and phones for this test.
REGIONS = ["Marlow Region", "Greater Tenby Region", "Norrick Region", "Sella Region"]
HEADERS = ["NAME", "NUMBER", "REGION", "LOG DATE", "RESOLUTION DATE", "TAT", "STATUS", "NATURE OF COMPLAINT"]
ROWS = [
    ("Jan", 0, 2, ["ama mensah", "0244000001", "marlow", "2025-01-02", "2025-01-05", None, "resolved", "reversal"]),
    ("Jan", 0, 3, ["AMA MENSAH", "244000001", "Marlow Region", "2025-01-02", "2025-01-05", None, "Resolved", "reversal"]),
    ("Jan", 0, 4, ["Ama M", "0200000001", "Tenby", "2025-01-20", "2025-01-10", "-10", "RESOLVED", "login"]),
    ("Jan", 0, 5, [None, "0555000002", "Quopp", "2025-01-15", None, None, "pending", "reversal"]),
    ("Feb", 1, 2, ["Kofi", "12345", "Sella Region", "2025-02-01", "2025-02-02", "1", "resolved", "login"]),
    ("Feb", 1, 3, ["Esi", "+233 27 700 0003", "Marlw Region", "2025-02-03", "2025-03-05", "-1", "pending", "fees"]),
    ("Feb", 1, 4, ["Esi", "0277000003", "Marlow Region", None, None, "80", "resolved", "fees"]),
    ("Unresolved", 2, 2, [None, "0555000002", "Quopp", "2025-01-15", None, None, "pending", "reversal"]),
]
AS_OF = dt.date(2025, 3, 31)
D = dt.date


@pytest.fixture(scope="module")
def worked(spark):
    tickets = spark.createDataFrame(
        [("w.xlsx", sheet, pos, row, [(h, v) for h, v in zip(HEADERS, vals)]) for sheet, pos, row, vals in ROWS],
        TICKET_ROWS_SCHEMA,
    )
    sheets = spark.createDataFrame(
        [("w.xlsx", s, p, HEADERS, dt.datetime(2025, 4, 1)) for s, p in (("Jan", 0), ("Feb", 1), ("Unresolved", 2))],
        WORKBOOK_SHEETS_SCHEMA,
    )
    clients = spark.createDataFrame([("P1", "+233244000001", "+233200000001")], CLIENT_MASTER_SCHEMA)
    regions = spark.createDataFrame(list(enumerate(REGIONS)), REGION_NAMES_SCHEMA)
    params = RunParams(as_of=AS_OF)
    run = Refresh(Inputs(tickets, sheets, clients, regions), params)
    return run, run.lazy_model


def test_counts(worked):
    run, model = worked
    assert run.merged.count() == 7
    assert run.clean.count() == 6
    assert model.complaints.count() == 5
    assert model.rejects.count() == 1
    assert model.customers.count() == 3


def test_turnaround_values(worked):
    run, model = worked
    tats = sorted((r.turnaroundTime is None, r.turnaroundTime or 0) for r in model.complaints.collect())
    assert [t for none, t in tats if not none] == [3, 10, 30, 80]
    assert sum(1 for none, _ in tats if none) == 1


def test_customer_overview(worked):
    _, model = worked
    got = {(r.name, r.totalComplaints, r.firstComplaintDate, r.lastComplaintDate)
           for r in reports.customer_overview(model.customers, model.complaints).collect()}
    assert got == {("Ama Mensah", 2, D(2025, 1, 2), D(2025, 1, 10)), ("Unknown", 1, D(2025, 1, 15), D(2025, 1, 15)),
                   ("Esi", 2, D(2025, 2, 3), D(2025, 3, 31))}


def test_complaint_summary(worked):
    _, model = worked
    rows = reports.complaint_summary(model.customers, model.complaints).collect()
    cats = sorted(r.turnaroundCategory for r in rows)
    assert cats == ["Over 3 days", "Over 3 days", "Within 1 day", "Within 1 day", "Within 3 days"]
    swapped = [r for r in rows if r.turnaroundTime == 10][0]
    assert swapped.number == "+233244000001" and swapped.profileId == "P1"


def test_regional_and_status(worked):
    _, model = worked
    regional = [tuple(r) for r in reports.regional_stats(model.complaints).collect()]
    assert regional == [("Marlow Region", 3, 2, 113 / 3, 2, 66.67), ("Greater Tenby Region", 1, 1, 10.0, 1, 100.0)]
    status = [tuple(r) for r in reports.complaint_status(model.complaints).collect()]
    assert status == [("Resolved", 3, 60.0, 31.0, D(2025, 1, 2), D(2025, 3, 31)),
                      ("Pending", 2, 40.0, 30.0, D(2025, 1, 15), D(2025, 2, 3))]


def test_monthly(worked):
    _, model = worked
    got = [tuple(r) for r in reports.monthly_trends(model.complaints).collect()]
    assert got == [("March     2025", 1, 1, 80.0, "Fees", "Marlow Region"),
                   ("February  2025", 1, 1, 30.0, "Fees", "Marlow Region"),
                   ("January   2025", 3, 2, 6.5, "Reversal", "Greater Tenby Region")]
    summary = [tuple(r) for r in reports.monthly_complaint_summary(model.complaints).collect()]
    assert summary == [g[:4] for g in got]


def test_repairs_and_audit(worked):
    run, _ = worked
    rules = sorted(r.rule for r in turnaround.turnaround_repairs(run.clean).collect())
    assert rules == ["imputed", "recomputed", "swapped"]
    audit = turnaround.tat_audit(run.clean).first()
    assert audit.validAfter + audit.missingAfter == run.clean.count()


def test_disposition_laws(worked):
    run, model = worked
    outcomes = {r.outcome: r["count"] for r in run.ticket_disposition().groupBy("outcome").count().collect()}
    assert outcomes == {"excluded": 1, "duplicate": 1, "rejected": 1, "complaint": 5}


def test_checks_catch_planted_violations(spark, worked):
    _, model = worked
    customers = model.customers
    bad_customers = customers.unionByName(customers.limit(1)).unionByName(
        customers.limit(1).withColumn("name", F.lit(None).cast("string")).withColumn("customerId", F.lit("X"))
    )
    orphan = model.complaints.limit(1).withColumn("customerId", F.lit("ORPHAN"))
    complaints = model.complaints.unionByName(orphan)
    nulls = {(r.tableName, r.columnName): r.nullCount for r in quality.check_not_null(bad_customers, complaints).collect()}
    assert nulls[("customers", "name")] == 1 and sum(nulls.values()) == 1
    assert quality.check_primary_key(bad_customers).count() == 1
    assert [r.customerId for r in quality.check_foreign_key(bad_customers, complaints).collect()] == ["ORPHAN"]
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce_checks(bad_customers, complaints)
    quality.enforce_checks(model.customers, model.complaints)


def test_apply_constraints_fills_and_drops(spark, worked):
    _, model = worked
    extra = model.customers.limit(1).withColumn("customerId", F.lit(None).cast("string")).withColumn("number", F.lit("+233200000009"))
    nulls = model.customers.limit(1).withColumn("number", F.lit(None).cast("string")).withColumn("customerId", F.lit("Z"))
    fixed = quality.constrain_customers(model.customers.unionByName(extra).unionByName(nulls), RunParams(as_of=AS_OF))
    ids = [r.customerId for r in fixed.collect()]
    assert len(ids) == 4 and "Z" not in ids
    assert sum(1 for i in ids if i.startswith("ULID_") and len(i) == 37) == 1


def test_identity_is_stable(worked):
    _, model = worked
    a = sorted(tuple(r) for r in model.customers.collect())
    b = sorted(tuple(r) for r in model.customers.repartition(3).collect())
    assert a == b
    keys = identity.customer_identity_map(model.candidates, model.links).collect()
    assert sorted(k.keyType for k in keys) == ["phone", "phone", "profile"]


def test_cleaning_ignores_order_and_partitioning(spark, small_dir):
    from collections import Counter

    from tidydesk.sources.tables import read_inputs

    inputs = read_inputs(spark, small_dir)
    shuffled = Inputs(inputs.ticket_rows.repartition(7, "_row").sortWithinPartitions(F.rand(3)),
                      inputs.workbook_sheets, inputs.client_master, inputs.region_names)
    a = Counter(tuple(r) for r in Refresh(inputs).clean.collect())
    b = Counter(tuple(r) for r in Refresh(shuffled).clean.collect())
    assert a == b
    assert sum(a.values()) == len(a)
