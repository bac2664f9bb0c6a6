"""Queries compared with their DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from tidydesk.operators import identity, sheets
from tidydesk.plans import jobs

TABLES = ("ticket_rows", "workbook_sheets", "client_master", "region_names")


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _duck_rows(con, sql):
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("job, sql", [
    (jobs.normalize_headers, sheets.HEADER_NAMES_SQL),
    (jobs.exclude_sheets, sheets.KEPT_ROWS_SQL),
    (jobs.sheet_profile, sheets.SHEET_PROFILE_SQL),
    (jobs.header_drift_report, sheets.HEADER_DRIFT_SQL),
    (jobs.merge_sheets, sheets.MERGED_SHEETS_SQL),
    (jobs.client_link_quality, identity.CLIENT_LINK_QUALITY_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert _spark_rows(job(spark, tables_dir)) == _duck_rows(duck, sql)
