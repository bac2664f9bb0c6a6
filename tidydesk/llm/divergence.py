"""Audits how the words of each source differ from those of other sources in the same language.

A first pass counts in how many documents each term occurs and keeps the frequent terms of each
language. These get dense slots from minimal perfect hashes, in shards of bounded size that are
broadcast. A second pass counts them again into arrays, one for each language and source.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.llm.common import saved, text_slices
from tidydesk.llm.perfect_hash import PerfectHash

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Terms of one shard and of all shards that are broadcast at once (about 25 bytes each). More terms take more passes.
SHARD_TERMS = 100_000
PASS_TERMS = 1_000_000
#: Entries that a task holds before it hands them on: counted terms, and slots of all its arrays.
KEPT_TERMS = 300_000
KEPT_SLOTS = 8_000_000
#: Cells (slots times sources) of one block in which sources are compared.
BLOCK_CELLS = 50_000

# A term is a run of ASCII letters and characters beyond ASCII. In UTF-8 these are the bytes from 128 on.
_TERM_BYTES = bytes(b if b >= 128 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _filled(documents: DataFrame) -> DataFrame:
    return documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def frequent_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Returns lang and term for the terms in at least ``min_documents`` documents of their language."""

    def rows(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counted in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counted), pa.string()), pa.array(list(counted), pa.binary()), pa.array(list(counted.values()), pa.int64())], ["lang", "term", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                seen[lang.as_py()].update(set(terms(text.as_py())))
                if sum(map(len, seen.values())) > KEPT_TERMS:
                    yield from rows(seen)
                    seen.clear()
        yield from rows(seen)

    counted = documents.select("lang", "text").mapInArrow(run, "lang string, term binary, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")


def hashed_terms(kept: DataFrame) -> DataFrame:
    """Perfect hashes of the terms of each language, in shards: lang, shards, shard, hash and its terms by slot."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    dealt = kept.join(sizes, "lang").withColumn("shard", (F.crc32("term") % F.col("shards")).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        found = PerfectHash(group["term"].tolist())
        return pd.DataFrame({"lang": group["lang"][:1], "shards": group["shards"][:1], "shard": group["shard"][:1],
                             "hash": [found.dump()], "terms": [[term.decode("utf-8", "surrogatepass") for term in found.keys.to_pylist()]]})

    return dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shards int, shard int, hash binary, terms array<string>")


def recount(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """Counts the terms of ``hashes`` again: lang, source, shard, slot and n."""
    spark = documents.sparkSession
    passes = max(1, math.ceil((hashes.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS))
    parts = []
    for number in range(passes):
        chosen = hashes.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == number).select("lang", "shards", "shard", "hash")
        known: dict[str, tuple[int, dict[int, bytes]]] = {}
        for row in chosen.toLocalIterator():
            known.setdefault(row["lang"], (row["shards"], {}))[1][row["shard"]] = bytes(row["hash"])
        parts.append(_count_slots(documents, spark.sparkContext.broadcast(known)))
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    cells = counted.select("lang", "source", "shard", F.explode(F.arrays_zip("slots", "counts")).alias("cell"))
    return cells.groupBy("lang", "source", "shard", F.col("cell.slots").alias("slot")).agg(F.sum("cell.counts").alias("n"))


def _count_slots(documents: DataFrame, known) -> DataFrame:
    names = ["lang", "source", "shard", "slots", "counts"]

    def rows(arrays: dict[tuple[str, str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), array in arrays.items():
            slots = np.flatnonzero(array)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([source]), pa.array([shard], pa.int32()), pa.array([slots], pa.list_(pa.int32())), pa.array([array[slots]], pa.list_(pa.int64()))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {lang: (shards, {shard: PerfectHash.load(data) for shard, data in parts.items()}) for lang, (shards, parts) in known.value.items()}
        arrays: dict[tuple[str, str, int], np.ndarray] = {}
        held = 0
        for batch in batches:
            langs, sources = iter(batch["lang"].to_pylist()), iter(batch["source"].to_pylist())
            for texts in text_slices(batch["text"].to_pylist()):
                seen: dict[tuple[str, str], Counter] = defaultdict(Counter)
                for text in texts:
                    if (lang := next(langs)) in hashes:
                        seen[lang, next(sources)].update(terms(text))
                    else:
                        next(sources)
                for (lang, source), counted in seen.items():
                    shards, tables = hashes[lang]
                    words, counts = list(counted), np.fromiter(counted.values(), np.int64, len(counted))
                    home = np.fromiter(map(crc32, words), np.int64, len(words)) % shards if shards > 1 else np.zeros(len(words), np.int64)
                    for shard, table in tables.items():
                        here = np.flatnonzero(home == shard)
                        slots = table.find([words[i] for i in here])
                        if (key := (lang, source, shard)) not in arrays:
                            if held + len(table) > KEPT_SLOTS:
                                yield from rows(arrays)
                                arrays.clear()
                                held = 0
                            arrays[key] = np.zeros(len(table), np.int64)
                            held += len(table)
                        arrays[key][slots[slots >= 0]] += counts[here[slots >= 0]]
        yield from rows(arrays)

    return documents.mapInArrow(run, "lang string, source string, shard int, slots array<int>, counts array<long>")


def _share(count: str, total: str) -> Column:
    """Smoothed share in billionths, exact: decimals don't overflow where counts times a billion would."""
    return F.expr(f"1 + (cast(1000000000 as decimal(12, 0)) * ({count} + 5)) div ({total} + 5 * n_terms)")


def _compare_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of the differences between the shares of every two sources of a language: lang, source, item and value."""
    width = F.greatest(F.lit(1), F.floor(BLOCK_CELLS / F.col("n_sources")))
    blocks = shares.select("lang", "source", "shard", "slot", "p", F.floor(F.col("slot") / width).alias("block"))
    # Each source has a row in each block, for its terms that do not occur.
    sizes = groups.groupBy("lang").agg(F.first("n_sources").alias("n_sources"))
    places = blocks.select("lang", "shard", "block").distinct()
    places = sizes.join(places, "lang", "left").select("lang", F.coalesce("shard", F.lit(0)).alias("shard"), F.coalesce("block", F.lit(0)).alias("block"))
    absent = groups.join(places, "lang").select("lang", "source", "shard", F.lit(-1).alias("slot"), F.coalesce("absent_p", F.lit(0)).alias("p"), "block")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        lang = block["lang"].iloc[0]
        frame, cells = block[block["slot"] < 0], block[block["slot"] >= 0]
        sources = frame["source"].to_numpy()
        rows = pd.Index(sources).get_indexer(cells["source"])
        slots, columns = np.unique(cells["slot"].to_numpy(), return_inverse=True)
        p = np.repeat(frame["p"].to_numpy(np.int64)[:, None], len(slots), axis=1)
        p[rows, columns] = cells["p"].to_numpy()
        values = np.stack([np.abs(p - row).sum(axis=1) for row in p])
        source, item = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pd.DataFrame({"lang": lang, "source": sources[source], "item": sources[item], "value": values[source, item]})

    parts = blocks.unionByName(absent).groupBy("lang", "shard", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Returns lang, source, part, item, value and rank for every source of every language.

    A term's share in a source is 1 + floor(1e9 * (n + 5) / (N + 5 * V)), with n its count, N the
    count of all V kept terms there. Part ``pair`` has every other source of the language with the
    sum of the differences of all shares. Part ``term`` has the terms that occur in the source with
    a larger share than in the whole language, the ``top_terms`` largest differences. A null lang,
    source or text counts as empty. Repeated rows count each time. Other columns are ignored. An
    empty table gives no rows.
    """
    texts = _filled(documents)
    kept = saved(frequent_terms(texts, min_documents), "frequent-terms")
    hashes = saved(hashed_terms(kept), "term-hashes")
    counts = saved(recount(texts, hashes), "term-counts")

    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct()
    groups = groups.join(groups.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang").join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.withColumns({"n_terms": F.coalesce("n_terms", F.lit(0)), "total": F.coalesce("total", F.lit(0))})
    groups = saved(groups.withColumn("absent_p", F.when(F.col("n_terms") > 0, _share("0", "total"))), "sources")

    shares = saved(counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total")), "shares")
    pairs = _compare_sources(shares, groups)

    words = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.first("n_terms").alias("n_terms"))
    whole = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("lang_n")).join(languages, "lang")
    whole = saved(whole.join(words, ["lang", "shard", "slot"]).select("lang", "shard", "slot", "item", _share("lang_n", "lang_total").alias("q")), "language-shares")
    over = shares.join(whole, ["lang", "shard", "slot"]).where("p > q").select("lang", "source", "item", (F.col("p") - F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    over = over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(over).select("lang", "source", "part", "item", "value", "rank")
