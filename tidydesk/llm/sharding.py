"""Shards of near-equal size by longest-processing-time scheduling.

Documents with equal text form a group that stays in one shard. Groups go, largest first, to the
shard with the fewest bytes so far, held in a heap. Groups above 1/BUNDLES of all bytes are
scheduled one by one; there are at most BUNDLES of them. The others are first hashed into BUNDLES
bundles, so the heap never sees more than twice BUNDLES entries, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.llm.common import saved

BUNDLES = 4096
SLOT_ROWS = 5000


def schedule(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Shard of each (name, size): largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Returns doc_id, size, text_crc32, shard and slot, one row per input row.

    size is the UTF-8 length of the text plus 8. Rows without text form one group, as do empty
    texts. slot numbers a shard's rows from 0 without gaps. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = saved(
        documents.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.unhex(F.coalesce(F.sha2("text", 256), F.lit(""))).alias("group"),
        ),
        "shard-sizes",
    ).withColumn("bundle", F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("int"))
    groups = rows.groupBy("group", "bundle").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * BUNDLES > total
    alone = groups.where(large).select("group", "size").collect()
    bundled = groups.where(~large).groupBy("bundle").agg(F.sum("size").alias("size")).collect()
    placed = schedule([(bytes(r["group"]), r["size"]) for r in alone] + [(r["bundle"], r["size"]) for r in bundled], shards)
    by_group = spark.createDataFrame([(k, v) for k, v in placed.items() if isinstance(k, bytes)], "group binary, own int")
    by_bundle = spark.createDataFrame([(k, v) for k, v in placed.items() if isinstance(k, int)], "bundle int, common int")
    sharded = (
        rows.join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_bundle), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"))
    )
    return number_slots(sharded, max(1, rows.count() // (SLOT_ROWS * shards)))


def number_slots(sharded: DataFrame, parts: int) -> DataFrame:
    """Adds slot: 0, 1, ... within each shard. Rows are numbered within ``parts`` parts of a shard, then shifted."""
    rows = sharded.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")
    )
    numbered = rows.withColumn("at", F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")))
    return numbered.join(shifts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("shift") + F.col("at") - 1).alias("slot")
    )
