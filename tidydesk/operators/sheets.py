"""Sheet-level steps: exclusion, header normalisation, merging sheets, input checks, sheet logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.text import clean_header
from tidydesk.schemas import CANONICAL_COLUMNS, CLEAN_COLUMNS, PROVENANCE
from tidydesk.sources.storage import cut_lineage, for_every_task

DEFAULT_EXCLUDE = ("Unresolved",)


def _clean_header_sql(raw: str) -> str:
    """DuckDB expression for the clean column name of header text ``raw`` (reference SQL)."""
    words = f"regexp_split_to_array(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g'), '\\s+')"
    camel = (
        f"(lower(({words})[1]) || coalesce(array_to_string(list_transform(({words})[2:], "
        f"lambda x: upper(x[1]) || lower(x[2:])), ''), ''))"
    )
    renamed = f"(CASE {camel} WHEN 'tat' THEN 'turnaroundTime' WHEN 'dob' THEN 'dateOfBirth' ELSE {camel} END)"
    cases = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in CANONICAL_COLUMNS)
    return f"(CASE lower({renamed}) {cases} ELSE {renamed} END)"


# Reference SQL (DuckDB) for the header map: one row per distinct raw header text.
HEADER_NAMES_SQL = f"""
SELECT rawHeader, {_clean_header_sql("rawHeader")} AS cleanName
FROM (SELECT DISTINCT unnest(headers) AS rawHeader FROM workbook_sheets)
"""

# Reference SQL (DuckDB) for the default exclusion: rows of sheets not named exactly Unresolved.
KEPT_ROWS_SQL = "SELECT * FROM ticket_rows WHERE _sheet <> 'Unresolved'"

# Reference SQL (DuckDB) for the sheet log: deliveries, distinct rows and latest column count.
SHEET_PROFILE_SQL = """
WITH latest AS (
    SELECT _file, _sheet, count(*) AS deliveries,
           arg_max(_sheet_pos, received_at) AS _sheet_pos, arg_max(len(headers), received_at) AS columnCount
    FROM workbook_sheets GROUP BY _file, _sheet),
rows_per_sheet AS (SELECT _file, _sheet, count(DISTINCT _row) AS rowCount FROM ticket_rows GROUP BY _file, _sheet)
SELECT l._file, l._sheet, CAST(l._sheet_pos AS INTEGER) AS _sheet_pos, CAST(l.deliveries AS BIGINT) AS deliveries,
       CAST(coalesce(r.rowCount, 0) AS BIGINT) AS rowCount, CAST(l.columnCount AS INTEGER) AS columnCount,
       l._sheet = 'Unresolved' AS excluded
FROM latest l LEFT JOIN rows_per_sheet r USING (_file, _sheet)
"""

# Reference SQL (DuckDB) for header drift over the latest delivery of each kept sheet.
HEADER_DRIFT_SQL = f"""
WITH latest AS (
    SELECT _file, _sheet, arg_max(headers, received_at) AS headers FROM workbook_sheets
    WHERE _sheet <> 'Unresolved' GROUP BY _file, _sheet),
named AS (
    SELECT _file, _sheet, rawHeader, {_clean_header_sql("rawHeader")} AS cleanName
    FROM (SELECT _file, _sheet, unnest(headers) AS rawHeader FROM latest))
SELECT cleanName, CAST(count(DISTINCT rawHeader) AS BIGINT) AS spellings,
       CAST(count(DISTINCT _file || chr(1) || _sheet) AS BIGINT) AS sheetsWith,
       CAST((SELECT count(*) FROM latest) - count(DISTINCT _file || chr(1) || _sheet) AS BIGINT) AS sheetsWithout
FROM named GROUP BY cleanName
"""

# Reference SQL (DuckDB) for the merged wide table: cells pivoted by clean name, first non-NULL wins.
MERGED_SHEETS_SQL = f"""
WITH kept AS (SELECT *, row_number() OVER () AS rid FROM ticket_rows WHERE _sheet <> 'Unresolved'),
cells AS (SELECT rid, unnest(cells) AS c, generate_subscripts(cells, 1) AS pos FROM kept),
named AS (SELECT rid, pos, c.value AS value, {_clean_header_sql("c.header")} AS cleanName FROM cells),
picked AS (
    SELECT rid, cleanName, arg_min(value, pos) AS value FROM named WHERE value IS NOT NULL GROUP BY rid, cleanName)
SELECT k._file, k._sheet, k._sheet_pos, k._row,
       {", ".join(f"max(CASE WHEN p.cleanName = '{c}' THEN p.value END) AS {c}" for c in CLEAN_COLUMNS)}
FROM kept k LEFT JOIN picked p ON k.rid = p.rid
GROUP BY k.rid, k._file, k._sheet, k._sheet_pos, k._row
"""


# At most so many header layouts, at one or two kilobytes each, are sent to every task.
BROADCAST_LAYOUTS = 100_000


class InputCheckError(RuntimeError):
    """Raised when the merged sheets cannot feed the job."""


def exclude_sheets(ticket_rows: DataFrame, exclude: Sequence[str] | None = DEFAULT_EXCLUDE) -> DataFrame:
    """Drop rows of sheets whose name equals an entry of ``exclude`` exactly (case and spaces)."""
    names = list(DEFAULT_EXCLUDE if exclude is None else exclude)
    if not names:
        return ticket_rows
    return ticket_rows.filter(~F.col("_sheet").isin(*names))


def excluded_flag(sheet: str = "_sheet", exclude: Sequence[str] | None = DEFAULT_EXCLUDE):
    names = list(DEFAULT_EXCLUDE if exclude is None else exclude)
    return F.col(sheet).isin(*names) if names else F.lit(False)


def normalize_headers(workbook_sheets: DataFrame) -> DataFrame:
    """One row per distinct raw header text with its clean column name."""
    raw = workbook_sheets.select(F.explode("headers").alias("rawHeader")).distinct()
    return raw.select("rawHeader", clean_header("rawHeader").alias("cleanName"))


def header_layouts(kept_rows: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Distinct header rows of the kept rows with, per clean column, the cell positions mapping to it.

    All rows of a sheet share one header row, so this table has one row per spelling and order of
    headers, not per ticket: header normalisation runs on it instead of on every cell.
    """
    layouts = kept_rows.select(F.col("cells.header").alias("_headers")).distinct()
    cleaned = layouts.withColumn("_clean", F.transform("_headers", clean_header))

    def positions(name: str):
        idx = F.sequence(F.lit(1), F.greatest(F.size("_clean"), F.lit(1)))
        return F.filter(idx, lambda i: F.coalesce(F.try_element_at(F.col("_clean"), i) == F.lit(name), F.lit(False))).alias(name)

    return cleaned.select("_headers", F.struct(*[positions(c) for c in columns]).alias("_pos"))


def merge_sheets(kept_rows: DataFrame, layouts: DataFrame | None = None, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Wide table of text cells: provenance plus one column per clean name.

    Each cell goes to the column its header normalises to; a column the sheet lacks is NULL, and
    when two cells of a row land in one column the first non-NULL one in cell order wins. Cell
    text is copied unchanged. One output row per input row. Rows are joined to their header
    layout (a small table) and then each column is a positional lookup.
    """
    layouts = cut_lineage(header_layouts(kept_rows, columns)) if layouts is None else layouts
    rows = kept_rows.withColumn("_headers", F.col("cells.header"))
    joined = rows.join(for_every_task(layouts, BROADCAST_LAYOUTS), "_headers", "left")

    def pick(name: str):
        pos = F.col(f"_pos.{name}")
        first = F.element_at(F.col("cells"), F.element_at(pos, 1))["value"]
        first_non_null = F.aggregate(
            pos, F.lit(None).cast("string"), lambda acc, i: F.coalesce(acc, F.element_at(F.col("cells"), i)["value"])
        )
        return (
            F.when(F.size(pos) == 1, first).when(F.size(pos) > 1, first_non_null).alias(name)
        )

    return joined.select(*PROVENANCE, *[pick(c) for c in columns])


def check_inputs(kept_rows: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """One row: merged row count, presence of the three turnaround columns, and ``passed``.

    A column is present when some kept sheet that has rows carries a header normalising to it.
    """
    layouts = header_layouts(kept_rows) if layouts is None else layouts

    def has(name: str):
        return layouts.select(F.coalesce(F.max(F.size(f"_pos.{name}") > 0), F.lit(False))).scalar()

    agg = kept_rows.agg(F.count(F.lit(1)).alias("loadedRows")).select(
        "loadedRows",
        has("logDate").alias("hasLogDate"),
        has("resolutionDate").alias("hasResolutionDate"),
        has("turnaroundTime").alias("hasTurnaroundTime"),
    )
    return agg.withColumn(
        "passed",
        (F.col("loadedRows") > 0) & F.col("hasLogDate") & F.col("hasResolutionDate") & F.col("hasTurnaroundTime"),
    )


def require_inputs(kept_rows: DataFrame, layouts: DataFrame | None = None) -> dict:
    """Run ``check_inputs`` and raise ``InputCheckError`` unless it passed; return its values."""
    row = check_inputs(kept_rows, layouts).first().asDict()
    if not row["passed"]:
        missing = [c for c in ("hasLogDate", "hasResolutionDate", "hasTurnaroundTime") if not row[c]]
        raise InputCheckError(
            f"merged sheets cannot be processed: loadedRows={row['loadedRows']}, missing={missing}"
        )
    return row


def _latest_deliveries(workbook_sheets: DataFrame) -> DataFrame:
    """Per (_file, _sheet): delivery count and the latest delivery's position and headers."""
    return workbook_sheets.groupBy("_file", "_sheet").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by(F.struct("_sheet_pos", "headers"), F.col("received_at")).alias("_latest"),
    )


def sheet_profile(
    workbook_sheets: DataFrame, ticket_rows: DataFrame, exclude: Sequence[str] | None = DEFAULT_EXCLUDE
) -> DataFrame:
    """Rows and columns per delivered sheet, with delivery count and exclusion flag.

    rowCount counts distinct spreadsheet rows, so a sheet delivered twice counts once.
    """
    sheets = _latest_deliveries(workbook_sheets)
    rows = ticket_rows.groupBy("_file", "_sheet").agg(F.count_distinct("_row").alias("rowCount"))
    return (
        sheets.join(rows, ["_file", "_sheet"], "left")
        .select(
            "_file",
            "_sheet",
            F.col("_latest._sheet_pos").alias("_sheet_pos"),
            F.col("deliveries").cast("bigint").alias("deliveries"),
            F.coalesce(F.col("rowCount"), F.lit(0)).cast("bigint").alias("rowCount"),
            F.size("_latest.headers").cast("int").alias("columnCount"),
            excluded_flag("_sheet", exclude).alias("excluded"),
        )
    )


def header_drift_report(workbook_sheets: DataFrame, exclude: Sequence[str] | None = DEFAULT_EXCLUDE) -> DataFrame:
    """Per clean column: distinct raw spellings, and kept sheets with and without it.

    Uses each kept sheet's latest delivery. The sheet total is a scalar subquery, so no join
    against a one-row table is needed.
    """
    kept = _latest_deliveries(workbook_sheets).filter(~excluded_flag("_sheet", exclude))
    headers = kept.select("_file", "_sheet", F.explode("_latest.headers").alias("rawHeader")).withColumn(
        "cleanName", clean_header("rawHeader")
    )
    total = kept.select(F.count(F.lit(1))).scalar()
    per_name = headers.groupBy("cleanName").agg(
        F.count_distinct("rawHeader").alias("spellings"),
        F.count_distinct("_file", "_sheet").alias("sheetsWith"),
    )
    return per_name.select(
        "cleanName",
        F.col("spellings").cast("bigint").alias("spellings"),
        F.col("sheetsWith").cast("bigint").alias("sheetsWith"),
        (total - F.col("sheetsWith")).cast("bigint").alias("sheetsWithout"),
    )
