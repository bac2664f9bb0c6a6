"""Token counts through a digest cache.

A text's count is stored under the digest of its normalised content and the digest of the
tokenizer file. A run looks up the texts it has, encodes only the distinct ones that are missing,
appends their counts to the cache, and answers every document from it.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm.common import map_batches
from tidydesk.llm.tokens import encoder

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def content_digest() -> Column:
    """Digest of the text as the tokenizer sees it: a null text is the empty text, nothing else changes."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cached counts; a folder that no run has written yet holds none."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Returns doc_id, n_bytes and n_tokens, one row per input row; ``cache`` is a folder of counts.

    Null and empty texts have no tokens. Other columns are ignored. Repeated texts, in one table
    or over many runs, are encoded once. Two runs that add the same text at once do no harm: the
    cache is read by distinct digest.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", content_digest())

    def known() -> DataFrame:
        found = read_cache(spark, cache).where(F.col("tokenizer") == version)
        return found.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def encode(batch: dict[str, list]) -> dict[str, object]:
        counts = [len(ids) // 4 for ids in encoder(tokenizer).encode(batch["text"])]
        return {"content": pa.array(batch["content"], pa.binary()), "tokenizer": [version] * len(counts), "n_tokens": counts}

    missing = texts.select("content", "text").join(known(), "content", "left_anti").dropDuplicates(["content"])
    map_batches(missing, CACHE_SCHEMA, encode).write.mode("append").parquet(cache)
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").join(known(), "content").drop("content")
