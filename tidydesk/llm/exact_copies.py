"""Exact copies of texts, found by progressive refinement with SQL functions alone.

Texts are grouped by length and by a hash of their first characters. Only texts that share both
with another one are then hashed as a whole. Each group of equal texts keeps one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import WORD_BREAK, saved

#: Characters at the start of a text that the first hash covers.
PREFIX = 64

#: Reference SQL (DuckDB): each document with the row that stays of its group of equal texts.
EXACT_COPIES_SQL = r"""
WITH normalised AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""


def normalised_text() -> Column:
    """The text with each run of white space as one space; a null text is the empty text."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), f"{WORD_BREAK}+", " ")


def exact_copies(documents: DataFrame, *values: Column) -> DataFrame:
    """Returns doc_id, keep_id, group_size and kept, one row per input row, then ``values``.

    Texts are equal when they differ in white space only; null counts as empty. The smallest
    doc_id of a group stays. Exactly one row of each group is kept, also when rows repeat or have
    no doc_id (these stay only where the whole group has none; keep_id is null then). ``values``
    are expressions over ``content``, the normalised text. Other columns are ignored.
    """
    texts = documents.select("doc_id", normalised_text().alias("content"))
    rows = texts.withColumns({"size": F.length("content"), "prefix": F.xxhash64(F.substring("content", 1, PREFIX))})
    shared = saved(rows.groupBy("size", "prefix").count().where("count > 1").select("size", "prefix", F.lit(True).alias("shared")), "prefixes")

    # The texts end here: what follows carries a row's digest, not its content.
    whole = F.when(F.col("shared"), F.unhex(F.sha2("content", 256))).alias("whole")
    hashed = rows.join(shared, ["size", "prefix"], "left").select("doc_id", "size", "prefix", whole, *values)
    hashed = saved(hashed.withColumn("row", F.monotonically_increasing_id()), "digests")

    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    groups = hashed.where("whole is not null").groupBy("whole").agg(first, F.count("*").alias("members")).where("members > 1")
    groups = saved(groups.select("whole", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"), "members"), "copies")

    # Rows without a whole hash are alone; a key of their own keeps them from meeting in one task.
    key = F.coalesce("whole", F.encode(F.col("row").cast("string"), "utf-8"))
    found = hashed.withColumn("whole", key).join(groups, "whole", "left")
    return found.select(
        "doc_id", F.when(F.col("members").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"), F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("kept"),
        *[F.col(f"`{name}`") for name in hashed.columns[4:-1]],
    )
