"""Column-by-column standardisation of the merged tickets and removal of rows that become equal.

Per-row rules are projections. Region correction is a join against a per-distinct-text map
(see ``regions``). Deduplication writes the cleaned rows once and aggregates only a 128-bit digest of
their 22 clean columns and their provenance. Its partial (map-side) aggregation collapses copies
before the shuffle, so a group of copies holding a large share of all rows never lands whole in one
task. The rows that stay are told to every task with one bit a row, so the texts are neither sorted nor
shuffled, however many tickets have copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.text import clean_name, strip_text, title_case
from tidydesk.functions.values import normalize_phone, parse_date, parse_turnaround, phone_rule
from tidydesk.operators.regions import region_map
from tidydesk.params import RunParams
from tidydesk.sources.storage import cut_lineage, for_every_task
from tidydesk.schemas import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    PROVENANCE,
    PROVENANCE_ORDER,
    TITLE_CASE_COLUMNS,
)

# Neighbouring tickets whose bits are kept together, as many as Spark's bitmaps hold.
GROUP_ROWS = 32_768
# At most so many such groups (4 KB each), earlier places of tickets, and spellings of regions are sent to every task.
BROADCAST_GROUPS = 30_000
BROADCAST_PLACES = 1_000_000
BROADCAST_REGIONS = 500_000


def strip_columns(merged: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Strip outer white space of every text column; provenance unchanged."""
    return merged.select(*PROVENANCE, *[strip_text(c).alias(c) if c in columns else F.col(c) for c in CLEAN_COLUMNS])


def clean_columns(
    merged: DataFrame, region_names: list[tuple[int, str]], params: RunParams = RunParams(), tasks: int | None = None
) -> DataFrame:
    """Apply every per-column rule; one output row per merged row, nothing removed.

    Strip all text; names (placeholders to ``Unknown``); turnaround to whole days; the three dates
    by the ordered format list; title case for free text; region snapped to the valid list;
    phone to the international layout; branch only stripped. ``tasks`` deals the rows to so many
    tasks first.
    """
    # Written out, so each text is scored once and the join is picked by the map's true size.
    spellings = region_map(
        merged.select(F.col("region").alias("rawRegion")), region_names, params.region_threshold, params.prefer_exact
    ).select(F.col("rawRegion").alias("_rawRegion"), F.col("region").alias("_region"))
    regions = for_every_task(cut_lineage(spellings), BROADCAST_REGIONS)

    def rule(c: str):
        if c == "name":
            return clean_name(c)
        if c == "number":
            return normalize_phone(c, params.country_code, params.national_digits)
        if c == "turnaroundTime":
            return parse_turnaround(c)
        if c in DATE_COLUMNS:
            return parse_date(c, params.day_first)
        if c == "region":
            return F.col("_region")
        if c in TITLE_CASE_COLUMNS:
            return title_case(strip_text(c))
        return strip_text(c)

    # Null-safe equality: NULL region texts map to Unknown through the same map row.
    merged = merged.repartition(tasks) if tasks else merged
    joined = merged.join(regions, merged["region"].eqNullSafe(regions["_rawRegion"]), "left")
    return joined.select(*PROVENANCE, *[rule(c).alias(c) for c in CLEAN_COLUMNS])


def dedupe_rows(cleaned: DataFrame, columns=CLEAN_COLUMNS, subset: Column | None = None) -> DataFrame:
    """Keep one row per combination of ``columns`` (NULL equal to NULL) with its earliest provenance.

    The earliest provenance is the smallest (_file, _sheet_pos, _row). The result does not depend
    on input order or partitioning. With ``subset``, a condition, the column ``_subset`` has the
    earliest provenance among the rows that meet it, NULL without one; so the same pass also gives
    the result over these rows alone.
    """
    place = F.struct(*[F.col(c) for c in PROVENANCE_ORDER])
    # Hashes skip NULLs, so their places are hashed too.
    nulls = F.array(*[F.isnull(c) for c in columns])
    digest = {"_digest": F.xxhash64(nulls, *columns), "_digest2": F.xxhash64(*reversed(columns), nulls)}
    rows = cut_lineage(cleaned.select(
        *PROVENANCE, *columns, *[d.alias(name) for name, d in digest.items()], F.monotonically_increasing_id().alias("_id"),
        *([] if subset is None else [F.when(subset, place).alias("_early")]),
    ))
    if subset is None:
        first = rows.groupBy(*digest).agg(F.min(F.struct(*PROVENANCE_ORDER, "_id"))["_id"].alias("_id"))
        return only_chosen(rows, first).select(*PROVENANCE, *columns)
    groups = rows.groupBy(*digest).agg(
        F.min(F.struct(*PROVENANCE_ORDER, "_id", F.isnotnull("_early").alias("_own"))).alias("_first"), F.min("_early").alias("_subset")
    )
    # A row that meets the condition itself has the earliest place; others get that of a copy.
    first = cut_lineage(groups.select("_first._id", F.when(~F.col("_first._own"), F.col("_subset")).alias("_subset")))
    places = for_every_task(cut_lineage(first.where("_subset IS NOT NULL")), BROADCAST_PLACES)
    kept = only_chosen(rows, first).join(places, "_id", "left")
    return kept.select(*PROVENANCE, *columns, F.coalesce("_early", "_subset").alias("_subset"))


def only_chosen(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose ``_id`` is in ``chosen``, found by one bit for each row."""
    group = F.expr(f"_id div {GROUP_ROWS}").alias("_group")
    # Dealt by group first, so that each bitmap is made once and not in every task.
    bits = chosen.select(group, (F.col("_id") % GROUP_ROWS).alias("_bit")).repartition("_group")
    bitmaps = for_every_task(cut_lineage(bits.groupBy("_group").agg(F.bitmap_construct_agg("_bit").alias("_bits"))), BROADCAST_GROUPS)
    byte = F.conv(F.hex(F.expr(f"substring(_bits, cast(_id % {GROUP_ROWS} div 8 AS int) + 1, 1)")), 16, 10).cast("int")
    return rows.select("*", group).join(bitmaps, "_group").where(F.getbit(byte, (F.col("_id") % 8).cast("int")) == 1)


def clean_tickets(
    merged: DataFrame, region_names: list[tuple[int, str]], params: RunParams = RunParams(), tasks: int | None = None
) -> DataFrame:
    """Standardise the merged tickets and keep one row per distinct cleaned ticket."""
    return dedupe_rows(clean_columns(merged, region_names, params, tasks))


def duplicate_ticket_groups(cleaned: DataFrame) -> DataFrame:
    """Groups of cleaned rows equal in all 22 columns that hold at least two rows.

    Two aggregations, both with map-side partial aggregation: first per (content, row key) to
    count copies of one spreadsheet row, then per content to find the keeper and totals.
    """
    per_row = cleaned.groupBy(*CLEAN_COLUMNS, "_file", "_sheet", "_row").agg(
        F.min("_sheet_pos").alias("_sheet_pos"), F.count(F.lit(1)).alias("_n")
    )
    groups = per_row.groupBy(*CLEAN_COLUMNS).agg(
        F.min(F.struct("_file", "_sheet_pos", "_row", "_sheet", "_n")).alias("_keeper"),
        F.sum("_n").alias("copies"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        F.col("_keeper._file").alias("_file"),
        F.col("_keeper._sheet").alias("_sheet"),
        F.col("_keeper._row").alias("_row"),
        F.col("copies").cast("bigint").alias("copies"),
        (F.col("_keeper._n") - 1).cast("bigint").alias("sameRowCopies"),
        (F.col("copies") - 1).cast("bigint").alias("duplicatesRemoved"),
    )


# Value-level views of the rules: one row per distinct raw value with its cleaned form.


def distinct_values(merged: DataFrame, columns, alias: str) -> DataFrame:
    parts = [merged.select(F.col(c).alias(alias)) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def strip_text_table(merged: DataFrame) -> DataFrame:
    return strip_columns(merged)


def clean_names_table(merged: DataFrame) -> DataFrame:
    return distinct_values(merged, ["name"], "rawName").select("rawName", clean_name("rawName").alias("name"))


def title_case_table(merged: DataFrame) -> DataFrame:
    stripped = merged.select(*[strip_text(c).alias(c) for c in TITLE_CASE_COLUMNS])
    values = distinct_values(stripped, TITLE_CASE_COLUMNS, "value").filter(F.col("value").isNotNull())
    return values.select("value", title_case("value").alias("titled"))


def parse_turnaround_table(merged: DataFrame) -> DataFrame:
    return distinct_values(merged, ["turnaroundTime"], "rawTat").select(
        "rawTat", parse_turnaround("rawTat").alias("turnaroundTime")
    )


def parse_dates_table(merged: DataFrame, day_first: bool = False) -> DataFrame:
    return distinct_values(merged, list(DATE_COLUMNS), "rawDate").select(
        "rawDate", parse_date("rawDate", day_first).alias("parsed")
    )


def normalize_phones_table(merged: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    return distinct_values(merged, ["number"], "rawNumber").select(
        "rawNumber", normalize_phone("rawNumber", params.country_code, params.national_digits).alias("number")
    )


def phone_format_audit(merged: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """Rows, distinct raw texts and distinct results per phone rule over the merged rows."""
    ruled = merged.select(
        phone_rule("number", params.country_code, params.national_digits).alias("rule"),
        F.col("number").alias("raw"),
        normalize_phone("number", params.country_code, params.national_digits).alias("norm"),
    )
    return ruled.groupBy("rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("raw").cast("bigint").alias("distinctRaw"),
        F.count_distinct("norm").cast("bigint").alias("distinctNormalized"),
    )
