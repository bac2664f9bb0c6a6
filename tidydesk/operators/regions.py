"""Region correction: a similarity join of region texts against the valid region list.

Scoring is done once per distinct region text, not per ticket: the distinct texts are few compared
with the tickets, and each is scored against every valid name inside one projection (the list is a
short business constant embedded in the expression). The small text-to-region map is then joined
back to the tickets on the raw text; adaptive execution broadcasts it when its measured size is
small and otherwise uses a shuffle join whose hot keys it splits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.similarity import best_match
from tidydesk.functions.text import UNKNOWN, strip_text, title_case


def region_list(region_names: DataFrame) -> list[tuple[int, str]]:
    """The valid names as (pos, name) in list order. The list is a business parameter and does not grow with the tickets."""
    rows = region_names.select("pos", "name").orderBy("pos").collect()
    return [(int(r["pos"]), r["name"]) for r in rows if r["name"] is not None]


def region_candidate(raw: Column | str) -> Column:
    """The text that is scored: stripped and title-cased."""
    return title_case(strip_text(raw))


_BEST_OF_CANDIDATE: dict = {}


def best_region(candidate: Column, names: list[tuple[int, str]]) -> Column:
    """Struct(score, negPos, name) of the best-scoring valid name; ties go to the smaller pos."""
    return best_match(candidate, names)


def _best_of_candidate_column(names: list[tuple[int, str]]) -> Column:
    """``best_region`` over column ``_x``, built once per Spark context and name list.

    The expression holds thousands of nodes; building it once saves that work on every query.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (id(sc), tuple(names))
    if key not in _BEST_OF_CANDIDATE:
        _BEST_OF_CANDIDATE.clear()
        _BEST_OF_CANDIDATE[key] = best_region(F.col("_x"), names)
    return _BEST_OF_CANDIDATE[key]


def _is_valid(text: Column, names: list[tuple[int, str]]) -> Column:
    """Whether the text is one of the valid names, which are one array value."""
    valid = F.from_json(F.lit(json.dumps([name for _, name in names])), "array<string>")
    return F.coalesce(F.array_contains(valid, text), F.lit(False))


def _corrected(candidate: Column, best: Column, names, threshold: float, prefer_exact: bool) -> Column:
    chosen = F.when(best["score"] >= F.lit(threshold), best["name"]).otherwise(F.lit(UNKNOWN))
    if prefer_exact:
        chosen = F.when(_is_valid(candidate, names), candidate).otherwise(chosen)
    return F.when(candidate.isNull(), F.lit(UNKNOWN)).otherwise(chosen)


def region_map(
    raw_regions: DataFrame,
    names: list[tuple[int, str]],
    threshold: float = 80.0,
    prefer_exact: bool = False,
    raw_col: str = "rawRegion",
) -> DataFrame:
    """Distinct raw region texts (NULL included) with the corrected region and best score."""
    distinct_raw = raw_regions.select(F.col(raw_col).alias("rawRegion")).distinct()
    with_best = distinct_raw.withColumn("_x", region_candidate("rawRegion")).withColumn(
        "_best", _best_of_candidate_column(names)
    )
    return with_best.select(
        "rawRegion",
        F.col("_x").alias("regionText"),
        _corrected(F.col("_x"), F.col("_best"), names, threshold, prefer_exact).alias("region"),
        F.when(F.col("_x").isNotNull(), F.greatest(F.col("_best.score"), F.lit(0.0))).alias("bestScore"),
    )


def correct_regions(
    merged: DataFrame, names: list[tuple[int, str]], threshold: float = 80.0, prefer_exact: bool = False
) -> DataFrame:
    """One row per distinct raw region text of the merged rows with its corrected region."""
    return region_map(merged.select(F.col("region").alias("rawRegion")), names, threshold, prefer_exact).select(
        "rawRegion", "region"
    )


def region_correction_audit(
    merged: DataFrame, names: list[tuple[int, str]], threshold: float = 80.0, prefer_exact: bool = False
) -> DataFrame:
    """Per distinct stripped, title-cased region text: correction, best score and ticket count.

    ``exact`` marks texts equal to a valid name; ``rewritten`` marks valid names the rule
    replaces with another one, which happens for names contained in longer names.
    """
    per_raw = merged.groupBy(F.col("region").alias("rawRegion")).agg(F.count(F.lit(1)).alias("_n"))
    mapped = region_map(per_raw, names, threshold, prefer_exact)
    counts = per_raw.join(mapped, "rawRegion").filter(F.col("regionText").isNotNull())
    per_text = counts.groupBy("regionText").agg(
        F.first("region").alias("region"),
        F.first("bestScore").alias("bestScore"),
        F.sum("_n").alias("tickets"),
    )
    exact = _is_valid(F.col("regionText"), names)
    return per_text.select(
        "regionText",
        "region",
        F.round("bestScore", 2).alias("bestScore"),
        exact.alias("exact"),
        (exact & (F.col("region") != F.col("regionText"))).alias("rewritten"),
        F.col("tickets").cast("bigint").alias("tickets"),
    )
