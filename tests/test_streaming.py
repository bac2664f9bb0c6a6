"""The streaming jobs over deliveries that arrive in slices, with stops in between, against the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidydesk.operators import reports, sheets
from tidydesk.params import RunParams
from tidydesk.plans.refresh import Refresh
from tidydesk.schemas import CLIENT_MASTER_SCHEMA, REGION_NAMES_SCHEMA, TICKET_ROWS_SCHEMA, WORKBOOK_SHEETS_SCHEMA
from tidydesk.sources.storage import read_table
from tidydesk.sources.tables import read_inputs
from tidydesk.streaming import jobs
from tidydesk.streaming.ingest import SheetIngest

AS_OF = dt.date(2026, 1, 31)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return Refresh(read_inputs(spark, small_dir), RunParams(as_of=AS_OF))


class Deliveries:
    """A folder of tables whose sheets arrive slice by slice: the newest first, so that keepers change later."""

    def __init__(self, spark, source: str, folder: str, slices: int = 4):
        self.folder = folder
        for name in ("ticket_rows", "client_master", "region_names"):
            os.makedirs(folder, exist_ok=True)
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        sheets_ = spark.read.parquet(os.path.join(source, "workbook_sheets.parquet"))
        self.slices = [sheets_.where(F.pmod(F.xxhash64("_file", "_sheet"), F.lit(slices)) == i) for i in reversed(range(slices))]

    def arrive(self, count: int) -> None:
        for part in self.slices[:count]:
            part.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "workbook_sheets.parquet"))
        del self.slices[:count]


BATCH = {
    "incremental_sheet_ingest": lambda run: run.staged,
    "incremental_model_merge": lambda run: run.lazy_model.customers,
    "stream_monthly_summary": lambda run: reports.monthly_complaint_summary(run.lazy_model.complaints),
    "stream_regional_stats": lambda run: reports.regional_stats(run.lazy_model.complaints),
}


@pytest.mark.parametrize("job", BATCH)
def test_stopped_stream_goes_on_and_equals_the_batch_job(spark, small_dir, tmp_path, run, monkeypatch, job):
    deliveries = Deliveries(spark, small_dir, str(tmp_path / "tables"))
    params, work = RunParams(as_of=AS_OF, namespace=f"{job}_model"), str(tmp_path / "work")

    def start():
        return getattr(jobs, job)(spark, deliveries.folder, work, params)

    deliveries.arrive(2)
    partial = _rows(start())
    # The next run stops after its tickets are merged, before anything that follows.
    deliveries.arrive(2)
    merge = SheetIngest.process

    def stopped(self, batch, number):
        self.steps = [lambda *_: (_ for _ in ()).throw(RuntimeError("stopped here"))]
        merge(self, batch, number)

    monkeypatch.setattr(SheetIngest, "process", stopped)
    with pytest.raises(Exception, match="stopped here"):
        start()
    monkeypatch.undo()
    whole = _rows(start())
    assert whole == _rows(BATCH[job](run)) and whole != partial
    assert _rows(start()) == whole
    if job == "incremental_model_merge":
        model = run.lazy_model
        for name in ("customers", "complaints", "rejects"):
            assert _rows(read_table(spark, name, params.namespace)) == _rows(getattr(model, name)), name


def test_a_batch_writes_only_its_own_tickets(spark, small_dir, tmp_path):
    deliveries = Deliveries(spark, small_dir, str(tmp_path / "tables"), slices=3)
    ingest = SheetIngest(spark, deliveries.folder, str(tmp_path / "work"), RunParams(as_of=AS_OF))
    deliveries.arrive(2)
    ingest.run()
    before = ingest.tickets.parts.folders()
    deliveries.arrive(1)
    ingest.run()
    after = ingest.tickets.parts.folders()
    assert before.items() < after.items()
    # A repeated delivery of all sheets adds nothing.
    count = ingest.staging().count()
    ingest.process(spark.read.parquet(os.path.join(small_dir, "workbook_sheets.parquet")), 99)
    assert ingest.tickets.parts.part(99).count() == 0 and ingest.staging().count() == count


def test_a_backlog_is_worked_off_in_one_batch(spark, small_dir, tmp_path):
    deliveries = Deliveries(spark, small_dir, str(tmp_path / "tables"))
    deliveries.arrive(4)
    ingest = SheetIngest(spark, deliveries.folder, str(tmp_path / "work"), RunParams(as_of=AS_OF))
    ingest.run()
    assert len(ingest.tickets.parts.folders()) == 1


def test_sheets_without_turnaround_stop_only_the_reading_of_staging(spark, tmp_path):
    # Invented sheets: the first one lacks a column that the second one has.
    headers = {"Jan": ["NUMBER", "LOG DATE", "RESOLUTION DATE"], "Feb": ["NUMBER", "LOG DATE", "RESOLUTION DATE", "TAT"]}
    rows = [("made-up.xlsx", s, 0, 2, [(h, "0244000001" if h == "NUMBER" else "2025-01-02") for h in hs]) for s, hs in headers.items()]
    folder, work, params = tmp_path / "tables", str(tmp_path / "work"), RunParams()
    spark.createDataFrame(rows, TICKET_ROWS_SCHEMA).write.parquet(str(folder / "ticket_rows.parquet"))
    spark.createDataFrame([], CLIENT_MASTER_SCHEMA).write.parquet(str(folder / "client_master.parquet"))
    spark.createDataFrame([(0, "Marlow Region")], REGION_NAMES_SCHEMA).write.parquet(str(folder / "region_names.parquet"))

    def deliver(sheet: str) -> None:
        row = ("made-up.xlsx", sheet, 0, headers[sheet], dt.datetime(2025, 2, 1))
        spark.createDataFrame([row], WORKBOOK_SHEETS_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "workbook_sheets.parquet"))

    deliver("Jan")
    with pytest.raises(sheets.InputCheckError):
        jobs.incremental_sheet_ingest(spark, str(folder), work, params)
    deliver("Feb")
    assert jobs.incremental_sheet_ingest(spark, str(folder), work, params).count() == 1
