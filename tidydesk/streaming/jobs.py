"""Runnable streaming jobs over the tables in a folder.

Each takes every delivery that it has not processed yet and returns the current result. Its state
lies in ``work_dir``; a stopped job that is started again with the same one goes on from there.
Without a ``work_dir`` the state lies in the session's shared work folder, apart for each state of
the input files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidydesk.params import RunParams
from tidydesk.sources import files
from tidydesk.sources.storage import work_folder
from tidydesk.sources.tables import read_inputs
from tidydesk.streaming.ingest import SheetIngest
from tidydesk.streaming.model_merge import ModelMerge
from tidydesk.streaming.summaries import SummaryRollup


def _work_dir(spark: SparkSession, folder: str, job: str, params: RunParams) -> str:
    state = hashlib.sha256(f"{params} {files.version(spark, f'{folder}/*.parquet')}".encode()).hexdigest()
    return f"{work_folder(spark)}/streams/{job}-{state[:32]}"


def incremental_sheet_ingest(spark: SparkSession, folder: str, work_dir: str | None = None, params: RunParams | None = None) -> DataFrame:
    """Staging, with every delivered sheet merged in as it arrived."""
    params = params or RunParams()
    ingest = SheetIngest(spark, folder, work_dir or _work_dir(spark, folder, "staging", params), params)
    ingest.run()
    return ingest.staging()


def incremental_model_merge(spark: SparkSession, folder: str, work_dir: str | None = None, params: RunParams | None = None) -> DataFrame:
    """The customers, with every batch of newly staged tickets merged into the model."""
    params = params or RunParams()
    place = work_dir or _work_dir(spark, folder, "model", params)
    merge = ModelMerge(spark, read_inputs(spark, folder).client_master, place, params)
    ingest = SheetIngest(spark, folder, place, params, [merge, lambda added, batch: merge.publish(ingest.tickets)])
    ingest.run()
    merge.publish(ingest.tickets)
    return merge.customers()


def _rollup(spark: SparkSession, folder: str, job: str, work_dir: str | None, params: RunParams | None) -> SummaryRollup:
    params = params or RunParams()
    place = work_dir or _work_dir(spark, folder, job, params)
    rollup = SummaryRollup(spark, read_inputs(spark, folder).client_master, place, params)
    SheetIngest(spark, folder, place, params, [rollup]).run()
    return rollup


def stream_monthly_summary(spark: SparkSession, folder: str, work_dir: str | None = None, params: RunParams | None = None) -> DataFrame:
    """The monthly complaint summary, kept current as sheets arrive."""
    return _rollup(spark, folder, "monthly", work_dir, params).monthly_complaint_summary()


def stream_regional_stats(spark: SparkSession, folder: str, work_dir: str | None = None, params: RunParams | None = None) -> DataFrame:
    """The figures of each region, kept current as sheets arrive."""
    return _rollup(spark, folder, "regional", work_dir, params).regional_stats()
