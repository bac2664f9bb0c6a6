"""What the corpus operators share: reading tables, words, and tables kept between steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]"
#: Characters of text that are worked on at a time.
SLICE = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between white space, with A-Z in lower case; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from spark.checkpoint.dir.

    Without that setting a temporary folder serves, but only on one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidydesk-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared one and read back.

    Later steps then start from files, so a lost executor repeats only its own tasks.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Cuts a list of texts into lists of about ``SLICE`` characters, so that work on one of them needs little memory."""
    start = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= SLICE:
            yield texts[start:stop]
            start, size = stop, 0
    yield texts[start:]


def map_batches(df: DataFrame, schema: str, function: Callable[[dict[str, list]], dict[str, object]]) -> DataFrame:
    """Apply ``function`` to each Arrow batch as lists by column name; it returns the new columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(function(batch.to_pydict()))

    return df.mapInArrow(run, schema)
