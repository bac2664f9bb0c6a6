"""Backlog, cases, curves, reconciled sheets, contact lists, split customers and model changes, on rows worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tidydesk.operators import casework, people
from tidydesk.params import RunParams
from tidydesk.plans import jobs, refresh
from tidydesk.schemas import CUSTOMER_COLUMNS
from tidydesk.sources.tables import read_inputs

D = dt.date
COMPLAINTS = "customerId string, number string, region string, natureOfComplaint string, status string, logDate date, resolutionDate date"


@pytest.fixture(scope="module")
def customers(spark):
    # Names, phones and IDs made up for these tests.
    rows = [
        ("A", "P1", "Ama Mensah", "+233244000001", None, "Female", D(1990, 5, 1), None, None),
        ("B", None, "Ama Mensah", "+233244000002", None, None, D(1990, 5, 1), None, None),
        ("C", None, "Unknown", "+233244000003", None, None, D(1990, 5, 1), None, None),
        ("D", None, "Kofi Boateng", "+233244000004", None, None, None, None, None),
        ("E", None, "Kofi Boateng", "+233244000005", None, None, None, None, None),
        ("F", None, "Ama Mensah", "+233244000006", None, None, D(1991, 5, 1), None, None),
    ]
    types = {"dateOfBirth": "date"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in CUSTOMER_COLUMNS))


@pytest.fixture(scope="module")
def complaints(spark):
    return spark.createDataFrame([
        ("A", "+233244000001", "Marlow", "Fees", "Resolved", D(2025, 1, 5), D(2025, 1, 8)),
        ("A", "+233244000001", "Marlow", "Fees", "Resolved", D(2025, 1, 5), D(2025, 1, 8)),
        ("A", "+233244000009", "Marlow", "Fees", "Pending", D(2025, 2, 4), None),
        ("A", "+233244000001", "Marlow", "Fees", "Pending", D(2025, 3, 7), D(2025, 3, 1)),
        ("B", "+233244000002", "Unknown", None, "Closed", D(2025, 2, 1), None),
        ("B", "+233244000002", "Unknown", None, None, D(2025, 4, 30), D(2025, 5, 20)),
        ("D", "+233244000004", "Marlow", "Login", "Closed", D(2025, 1, 31), D(2025, 3, 31)),
    ], COMPLAINTS)


def _rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_backlog(complaints):
    assert _rows(casework.complaint_backlog(complaints)) == {
        ("Marlow", D(2025, 1, 1), 0, 3, 2, 1), ("Marlow", D(2025, 2, 1), 1, 1, 0, 2), ("Marlow", D(2025, 3, 1), 2, 1, 2, 1), ("Marlow", D(2025, 4, 1), 1, 0, 0, 1),
        ("Unknown", D(2025, 1, 1), 0, 0, 0, 0), ("Unknown", D(2025, 2, 1), 0, 0, 0, 0), ("Unknown", D(2025, 3, 1), 0, 0, 0, 0), ("Unknown", D(2025, 4, 1), 0, 1, 0, 1),
    }
    assert _rows(casework.complaint_backlog(complaints.limit(0))) == set()


def test_cases(customers, complaints):
    # 5 January and 4 February are 30 days apart, 4 February and 7 March are 31.
    assert _rows(casework.complaint_cases(customers, complaints)) == {
        ("P1", "+233244000001", "Fees", D(2025, 1, 5), D(2025, 2, 4), 3, 2), ("P1", "+233244000001", "Fees", D(2025, 3, 7), D(2025, 3, 7), 1, 0),
        (None, "+233244000002", None, D(2025, 2, 1), D(2025, 2, 1), 1, 0), (None, "+233244000002", None, D(2025, 4, 30), D(2025, 4, 30), 1, 0),
        (None, "+233244000004", "Login", D(2025, 1, 31), D(2025, 1, 31), 1, 0),
    }
    assert sum(r.complaints for r in casework.complaint_cases(customers, complaints, days=400).collect()) == 7


def test_resolution_curve(complaints):
    # On 10 March: two closed after 3 days, one on its own day, one open for 34; the login case is open for 38.
    assert _rows(casework.resolution_curve(complaints, D(2025, 3, 10))) == {("Fees", 0, 4, 1, 0.75), ("Fees", 3, 3, 2, 0.75 * (1 - 2 / 3))}
    assert _rows(casework.resolution_curve(complaints, D(2025, 1, 5))) == set()


def test_reconciled_sheets(spark):
    schema = "_file string, _sheet string, _row long, number string, logDate date, subject string, detailsOfComplaint string, status string"
    monthly = spark.createDataFrame([
        ("w", "Jan", 9, "1", D(2025, 1, 1), "s", "d", "Pending"), ("w", "Mar", 5, "1", D(2025, 1, 1), "s", "d", "Closed"), ("w", "Mar", 6, "1", D(2025, 1, 1), "s", "d", "Resolved"),
        ("w", "Feb", 3, None, None, None, "d", None), ("w", "Feb", 2, None, None, None, "d", "Pending"),
    ], schema)
    listed = spark.createDataFrame([
        ("w", "Unresolved", 2, "1", D(2025, 1, 1), "s", "d", "Pending"), ("w", "Unresolved", 2, "1", D(2025, 1, 1), "s", "d", "Pending"),
        ("w", "Unresolved", 3, None, None, None, "d", "Pending"), ("w", "Unresolved", 4, None, None, "d", None, "Pending"),
    ], schema)
    assert _rows(casework.reconcile_sheets(listed, monthly)) == {
        ("w", "Unresolved", 2, "1", D(2025, 1, 1), "s", "settled", "w", "Mar", 5), ("w", "Unresolved", 3, None, None, None, "open", "w", "Feb", 2),
        ("w", "Unresolved", 4, None, None, "d", "missing", None, None, None),
    }


def test_contact_list(spark, customers, complaints):
    contacts = spark.createDataFrame([("0244000001 ",), ("+233 24 400 0009",), ("244000003",), ("n/a",), ("12",)], "phone string")
    ama = ("P1", "Ama Mensah", 4, D(2025, 3, 7))
    assert _rows(people.match_contacts(contacts, customers, complaints)) == {
        ("0244000001 ", "+233244000001", *ama), ("+233 24 400 0009", "+233244000009", *ama), ("244000003", "+233244000003", None, None, 0, None),
        ("n/a", None, None, None, 0, None), ("12", None, None, None, 0, None),
    }


def test_split_customers(customers, complaints):
    born = D(1990, 5, 1)
    assert _rows(people.split_customers(customers, complaints)) == {
        ("Ama Mensah", born, "P1", "+233244000001", 4, 2, 6), ("Ama Mensah", born, None, "+233244000002", 2, 2, 6),
    }


def test_model_changes(customers, complaints):
    old = customers.where("customerId <> 'B'"), complaints.where("customerId <> 'B' AND logDate < '2025-03-01'")
    new = customers.where("customerId <> 'E'").replace("Kofi Boateng", "Kofi B", "name"), complaints
    assert _rows(people.model_changes(old, new)) == {
        ("profile", "P1", "changed", "Ama Mensah", "Ama Mensah", 3, 4), ("phone", "+233244000002", "added", None, "Ama Mensah", 0, 2),
        ("phone", "+233244000004", "changed", "Kofi Boateng", "Kofi B", 1, 1), ("phone", "+233244000005", "removed", "Kofi Boateng", None, 0, 0),
    }
    assert _rows(people.model_changes(new, new)) == set()


def test_changes_add_up_to_the_growth_of_complaints(spark, small_dir):
    changes = jobs.refresh_changes(spark, small_dir).collect()
    run = refresh.Refresh(read_inputs(spark, small_dir), RunParams())
    late = jobs.refresh_changes(spark, small_dir, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert late.collect() == [] and {r.change for r in changes} == {"added", "changed"}
    total = run.lazy_model.complaints.count()
    everything = jobs.refresh_changes(spark, small_dir, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert sum(r.newComplaints - r.oldComplaints for r in everything.collect()) == total


def test_published_model_is_built_once_per_state_of_the_inputs(spark, small_dir, monkeypatch):
    run = refresh.Refresh(read_inputs(spark, small_dir), RunParams(namespace="asked_model"))
    customers, complaints = refresh.published_model(spark, run, "monday")
    assert complaints.count() == run.lazy_model.complaints.count()
    monkeypatch.setattr(refresh, "publish_model", lambda *_: pytest.fail("the stored model is current"))
    again, _ = refresh.published_model(spark, run, "monday")
    assert "ticket_rows" not in again._jdf.queryExecution().toString() and again.count() == customers.count()
    with pytest.raises(pytest.fail.Exception):
        refresh.published_model(spark, run, "tuesday")
