"""Steps that read or shuffle the tickets do so only as often as they need to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import cleaning, quality, reports
from tidydesk.params import RunParams
from tidydesk.plans.refresh import Refresh
from tidydesk.schemas import CLEAN_COLUMNS, PROVENANCE
from tidydesk.sources.tables import FIRST_PARTITIONS, cleaning_tasks, raise_partitions, read_inputs
from tidydesk.streaming.ingest import delivered_rows


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return Refresh(read_inputs(spark, small_dir), RunParams())


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_dealt_only_where_most_cores_would_idle_and_in_pieces_of_bounded_size():
    mb = 1024 * 1024
    assert cleaning_tasks(11 * mb, 1, 8) == 8
    assert cleaning_tasks(1100 * mb, 8, 12) is None
    assert cleaning_tasks(1024 * mb, 1, 64) == 128


def test_rejects_need_no_link(run):
    model = run.lazy_model
    assert "Join" not in _plan(model.rejects)
    assert model.rejects.count() == model.resolved.where("customerId IS NULL").count() > 0


def test_complaints_shuffle_only_their_own_columns(run):
    assert "remarks" not in _plan(run.lazy_model.complaints.select("customerId")).split("Relation")[0]


def test_top_types_read_complaints_once(run):
    assert _plan(reports.approx_monthly_top_types(run.staged)).count("Relation") == 1


def test_constrained_tables_are_not_worked_out_again(run):
    for table in quality.apply_constraints(run.lazy_model.customers, run.lazy_model.complaints):
        assert "Join" not in _plan(table) and table.count() > 0


def test_one_pass_also_removes_duplicates_of_a_part_of_the_rows(run):
    early = F.crc32("_sheet") % 2 == 0
    both = cleaning.dedupe_rows(run.cleaned_rows, subset=early).where("_subset IS NOT NULL")
    part = both.select(*[f"_subset.{c}" for c in PROVENANCE], *CLEAN_COLUMNS)
    alone = cleaning.dedupe_rows(run.cleaned_rows.where(early))
    assert part.exceptAll(alone).count() == alone.exceptAll(part).count() == 0 < alone.count()


def test_rows_of_many_delivered_sheets_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tickets = session.createDataFrame([("made-up.xlsx", "Jan", 1)], "_file string, _sheet string, _row int")
    plan = delivered_rows(tickets, tickets)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_shuffle_partitions_grow_with_the_tickets(spark):
    session = spark.newSession()
    first = int(session.conf.get("spark.sql.shuffle.partitions"))
    raise_partitions(session, 1)
    assert session.conf.get(FIRST_PARTITIONS, None) is None
    raise_partitions(session, 8 * 1024 * 1024 * 50 * first)
    raise_partitions(session, 1)
    assert int(session.conf.get(FIRST_PARTITIONS)) == 50 * first


def test_duplicates_are_found_without_sorting_or_shuffling_the_texts(run):
    assert "Aggregate" not in _plan(cleaning.dedupe_rows(run.cleaned_rows))


@pytest.mark.parametrize("limit", [0, cleaning.BROADCAST_GROUPS])
def test_the_earliest_of_equal_rows_stays_and_nulls_keep_their_column(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "BROADCAST_GROUPS", limit)
    # Invented rows; the first one comes twice, and two differ only in which column is empty.
    rows = [("b.xlsx", 1, "x", None), ("b.xlsx", 1, "x", None), ("a.xlsx", 9, "x", None), ("c.xlsx", 2, None, "x"), ("c.xlsx", 3, None, None)]
    table = spark.createDataFrame(rows, "_file string, _row int, name string, number string").selectExpr("*", "'Jan' AS _sheet", "0 AS _sheet_pos")
    kept = cleaning.dedupe_rows(table, ("name", "number"), subset=F.col("_file") != "a.xlsx")
    found = {(r["_file"], r["_row"], r["name"], r["number"], r["_subset"]["_file"]) for r in kept.collect()}
    assert found == {("a.xlsx", 9, "x", None, "b.xlsx"), ("c.xlsx", 2, None, "x", "c.xlsx"), ("c.xlsx", 3, None, None, "c.xlsx")}
    assert kept.count() == 3


def test_header_layouts_and_regions_never_make_tickets_shuffle(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned = Refresh(read_inputs(session, small_dir), RunParams()).cleaned_rows
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_tickets_are_not_shuffled_however_many_have_copies(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Made-up tickets, each there twice.
    rows = session.range(1_200_000).selectExpr("'a.xlsx' AS _file", "'Jan' AS _sheet", "0 AS _sheet_pos", "id AS _row", "string(id % 1100000) AS name")
    copies = cleaning.dedupe_rows(rows.union(rows), ("name",))
    plan = copies._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert copies.agg(F.count("*"), F.sum("_row")).first() == (1_100_000, 1_100_000 * 1_099_999 // 2)
