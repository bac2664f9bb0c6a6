"""Corpus queries: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm import context_mixing, decontamination, divergence, entities, exact_copies, quality, repeats, sharding, simhash, token_counts, wavelet
from tidydesk.llm.bpe import word_bpe
from tidydesk.llm.common import map_batches, read_table, shared_folder

SHARDS = 24
TOKEN_LIMIT = 1024


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hex, and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, max_distance=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's score by word counts and by the context-mixing model."""
    return context_mixing.score_documents(read_table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and failed rules, with the verdicts of the base and the full policy."""
    ledger = quality.build_ledger(read_table(spark, folder, "documents"))
    base = quality.passes(quality.BASE_POLICY)
    return ledger.withColumns({"base_failed": ~base, "kept": base & quality.passes(quality.FULL_POLICY)})


def _joined(spans: list[entities.Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's spans of personal data: counts and digest of the exact patterns, and all spans."""
    model = spark.sparkContext.broadcast(entities.train_field())
    counted = ("email", "ip", "card", "phone")

    def find(batch: dict[str, list]) -> dict[str, object]:
        found = [entities.find_spans(text, model.value) for text in batch["text"]]
        counts = {f"n_{kind}": [sum(s[0] == kind for s in exact) for exact, _ in found] for kind in counted}
        digests = [hashlib.sha256(_joined(exact).encode()).hexdigest() for exact, _ in found]
        return {"doc_id": pa.array(batch["doc_id"], pa.int64()), **counts, "base_sha256": digests, "spans": [_joined(every) for _, every in found]}

    rows = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", find)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token shards and reports, from the files, where each document lies and its ids' checksum."""
    path = f"{shared_folder(spark)}/token-shards-{uuid.uuid4().hex}"
    wavelet.write_token_shards(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return wavelet.read_token_shards(spark, path, F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with their place and edit distance."""
    return decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in shards of near-equal bytes, equal texts together."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def cached_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, through a cache that starts empty, and whether it exceeds the limit."""
    cache = f"{shared_folder(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 50-byte strings that an earlier one has: what is removed, and the rest's digest."""
    removed = repeats.find_repeats(read_table(spark, folder, "documents"), repeats.LENGTH)

    def digest(batch: dict[str, list]) -> dict[str, object]:
        kept = [repeats.without(text, spans) for text, spans in zip(batch["text"], batch["spans"], strict=True)]
        return {
            "doc_id": pa.array(batch["doc_id"], pa.int64()), "n_bytes": [len((text or "").encode()) for text in batch["text"]],
            "n_removed": [sum(s["stop"] - s["start"] for s in spans or ()) for spans in batch["spans"]],
            "n_spans": [len(spans or ()) for spans in batch["spans"]], "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
        }

    return map_batches(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", digest)


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word-level BPE ids and the text they decode to, as digests."""
    path = tokenizer_path("word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = word_bpe(path).encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(ids) // 4 for ids, _ in found], pa.int64()),
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids, _ in found],
                "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in found],
            })

    rows = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of its group of equal texts, and the digest of its normalised text."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"), F.sha2("content", 256).alias("text_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the other sources and of its whole language."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))
