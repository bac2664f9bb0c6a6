"""SimHash near-duplicates through multi-index hashing.

A fingerprint has 64 bits, cut into two segments. Fingerprints that differ in at most d bits differ
in at most d // 2 bits of one segment. So each fingerprint enumerates the small Hamming ball around
each of its segments, fetches the table's fingerprints with such a segment, and keeps those whose
complete distance is at most d.

A segment value that very many fingerprints share would bring all pairs among them together. Those
fingerprints are linked over midpoints instead: two fingerprints within d bits both lie within
d // 2 bits of some third value, and all that lie so near to one value are within d bits of each
other, so a chain through them loses no link. A value has few neighbours, so such groups are small.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidydesk.llm.common import lower_words, map_batches, saved
from tidydesk.llm.components import connected_components

SEED = 42
#: Distinct fingerprints with one segment value from which on they are linked over midpoints.
CROWDED = 64


def simhash(text: str | None, width: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half of the shingles' hashes have it.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    last = max(1, len(words) - width + 1)
    firsts, ends = starts[:last].tolist(), (starts[min(width, len(words)):] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 65536):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(firsts[i : i + 65536], ends[i : i + 65536], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def ball(width: int, radius: int) -> list[int]:
    """Bit patterns of ``width`` bits with at most ``radius`` ones, as signed 64-bit numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _segments(fingerprint: str) -> Column:
    return F.array(
        F.struct(F.lit(0).alias("segment"), F.col(fingerprint).bitwiseAND(F.lit(0xFFFFFFFF)).alias("value")),
        F.struct(F.lit(1).alias("segment"), F.shiftrightunsigned(fingerprint, 32).alias("value")),
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits (an even number)."""
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    radius = max_distance // 2
    table = fingerprints.select("fingerprint", F.explode(_segments("fingerprint")).alias("s")).select("fingerprint", "s.*")
    # Of two values, only the one without the lowest bit in which they differ looks for the other.
    masks = F.array(*[F.lit(m).cast("long") for m in ball(32, radius)])
    own = F.filter(masks, lambda m: F.col("value").bitwiseAND(m.bitwiseAND(-m)) == 0)
    probes = table.select("fingerprint", "segment", F.explode(F.transform(own, lambda m: F.col("value").bitwiseXOR(m))).alias("value"))
    full = saved(table.groupBy("segment", "value").count().where(F.col("count") > crowded).select("segment", "value"), "crowded")

    sparse = table.join(full, ["segment", "value"], "left_anti").withColumnRenamed("fingerprint", "b")
    near = (
        probes.withColumnRenamed("fingerprint", "a").join(sparse, ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    dense = probes.join(full, ["segment", "value"], "left_semi").select("fingerprint").distinct()
    around = F.array(*[F.lit(m).cast("long") for m in ball(64, radius)])
    middles = dense.select("fingerprint", F.explode(F.transform(around, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("middle"))
    groups = middles.groupBy("middle").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    chained = groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    return near.unionByName(chained).distinct()


def near_duplicates(documents: DataFrame, width: int = 3, max_distance: int = 2) -> DataFrame:
    """Returns doc_id, fingerprint (long) and component_id, one row per input row.

    component_id is the smallest doc_id among documents linked directly or through others. Null and
    empty texts have fingerprint 0 and are linked like any other. A row without doc_id gets the
    component of its fingerprint, null if no other row is linked. Other columns are ignored.
    """

    def fingerprints(batch: dict[str, list]) -> dict[str, object]:
        return {"doc_id": batch["doc_id"], "fingerprint": [simhash(text, width) for text in batch["text"]]}

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    prints = saved(map_batches(rows, "doc_id long, fingerprint long", fingerprints), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = connected_components(fingerprint_links(distinct, max_distance).select("a", "b"))
    linked = distinct.join(classes, distinct["fingerprint"] == classes["id"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
