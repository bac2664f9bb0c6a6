"""Declared-schema readers for the job's inputs.

Each reader takes a path (a Parquet file or folder) and applies the declared schema, so a drifting
file fails early instead of changing types downstream. ``read_inputs`` reads the four inputs from
one folder that holds ``<name>.parquet`` for each of them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.sources import files
from tidydesk.schemas import (
    CLIENT_MASTER_SCHEMA,
    REGION_NAMES_SCHEMA,
    TICKET_ROWS_SCHEMA,
    WORKBOOK_SHEETS_SCHEMA,
)


# Parquet's usual size of a row group, the smallest part of a file that a task reads.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# What a task gets at most when rows are dealt out.
DEALT_BYTES = 8 * 1024 * 1024
# The number of shuffle partitions before adaptive execution merges small ones.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ticket_rows(spark: SparkSession, path: str) -> DataFrame:
    """Decoded sheet rows: provenance and the row's (header, value) cells in column order."""
    return _read(spark, path, TICKET_ROWS_SCHEMA)


def read_workbook_sheets(spark: SparkSession, path: str) -> DataFrame:
    """One row per delivered sheet: its header row and when it arrived."""
    return _read(spark, path, WORKBOOK_SHEETS_SCHEMA)


def read_client_master(spark: SparkSession, path: str) -> DataFrame:
    """Existing client profiles with up to two phones each."""
    return _read(spark, path, CLIENT_MASTER_SCHEMA)


def read_region_names(spark: SparkSession, path: str) -> DataFrame:
    """The valid region list; ``pos`` orders it and earlier entries win ties."""
    return _read(spark, path, REGION_NAMES_SCHEMA)


@dataclass(frozen=True)
class Inputs:
    """The job's input DataFrames.

    ``cleaning_tasks`` is the number of tasks that ticket rows are dealt to before they are cleaned;
    None leaves them in the tasks that read them.
    """

    ticket_rows: DataFrame
    workbook_sheets: DataFrame
    client_master: DataFrame
    region_names: DataFrame
    cleaning_tasks: int | None = None


def cleaning_tasks(size: int, count: int, cores: int) -> int | None:
    """The number of tasks to deal the rows of ``count`` files to, or None if that isn't worth a shuffle.

    A row group is read by a single task, so a small file would keep one core busy with cleaning.
    Where row groups occupy half of the cores or more, dealing costs more than it gains.
    """
    row_groups = max(count, size // ROW_GROUP_BYTES)
    return max(cores, -(-size // DEALT_BYTES)) if 2 * row_groups < cores else None


def raise_partitions(spark: SparkSession, size: int) -> None:
    """Let shuffles start from enough partitions for ``size`` bytes of ticket rows.

    With a fixed number, each task's share would grow with the input until its sorts spill.
    Adaptive execution merges small partitions, so the number is only ever raised.
    """
    now = spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if -(-size // DEALT_BYTES) > int(now):
        spark.conf.set(FIRST_PARTITIONS, -(-size // DEALT_BYTES))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``ticket_rows``, ``workbook_sheets``, ``client_master`` and ``region_names``.

    The session's first number of shuffle partitions is raised where the ticket rows need more.
    """

    def p(name: str) -> str:
        return os.path.join(folder, f"{name}.parquet")

    size, count = files.size(spark, p("ticket_rows"))
    raise_partitions(spark, size)
    return Inputs(
        cleaning_tasks=cleaning_tasks(size, count, spark.sparkContext.defaultParallelism),
        ticket_rows=read_ticket_rows(spark, p("ticket_rows")),
        workbook_sheets=read_workbook_sheets(spark, p("workbook_sheets")),
        client_master=read_client_master(spark, p("client_master")),
        region_names=read_region_names(spark, p("region_names")),
    )
