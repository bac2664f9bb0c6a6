"""Token ids stored as wavelet matrices, one per shard.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of an id, highest first. Each
plane lists the ids, stably sorted by the bits above it, by their bit there. With counts of ones at
regular steps, a few lookups per plane give the id at a position (``access``), how often an id
occurs before a position (``rank``), and where its k-th occurrence lies (``select``).

A shard is one row of a compressed Parquet file, with the documents it holds and where they start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidydesk.llm.tokens import encoder

#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 4_000_000
#: Bits between two stored counts of ones.
STEP = 512

SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, "
    "planes array<binary>, counts array<binary>, zeros array<bigint>"
)


def _by_bit(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the zeros and those of the ones."""
    return np.flatnonzero(~bits), np.flatnonzero(bits)


class WaveletMatrix:
    """``planes`` are packed bits, ``counts`` the ones before every STEP-th bit, ``zeros`` the zeros per plane."""

    def __init__(self, n: int, planes: list[bytes], counts: list[bytes], zeros: list[int]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<u4") for c in counts]
        self.zeros = zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        planes, counts, zeros = [], [], []
        for shift in range(width - 1, -1, -1):
            bits = (ids >> shift) & 1 == 1
            packed = np.packbits(bits)
            padded = np.zeros(-(-len(packed) // (STEP // 8)) * (STEP // 8), np.uint8)
            padded[: len(packed)] = np.bitwise_count(packed)
            ones = padded.reshape(-1, STEP // 8).sum(axis=1, dtype=np.int64)
            planes.append(packed.tobytes())
            counts.append((np.cumsum(ones) - ones).astype("<u4").tobytes())
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate([ids.take(at) for at in _by_bit(bits)])
        return cls(len(ids), planes, counts, zeros)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def _ones(self, level: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        block = min(end // STEP, len(self.counts[level]) - 1)
        if block < 0:
            return 0
        plane, first = self.planes[level], block * STEP // 8
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[first : end >> 3]).sum())
        return ones + (int(plane[end >> 3]) >> (8 - (end & 7))).bit_count() if end & 7 else ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        low, high = self._range(value, end)
        return high - low

    def _range(self, value: int, end: int) -> tuple[int, int]:
        if value >> len(self.zeros):
            return 0, 0
        low, high = 0, end
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, low), self._ones(level, high)
            if value >> (len(self.zeros) - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``, or -1: the first end that has k + 1 of them, less one."""
        if k < 0 or k >= self.rank(value, self.n):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > k else (middle + 1, high)
        return low - 1

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorting plane by plane from the lowest bit."""
        value = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = np.unpackbits(plane, count=self.n).view(bool)
            value[zeros:] |= value.dtype.type(1 << shift)
            before, (zero, one) = np.empty_like(value), _by_bit(bits)
            before[zero], before[one] = value[:zeros], value[zeros:]
            value = before
        return value.astype("<u4")


def write_token_shards(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path`` in ascending doc_id order.

    Null texts are empty, so they hold the end id only. Rows without doc_id come first, and rows of
    one doc_id are ordered by text. Columns besides doc_id and text are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard = TaskContext.get().partitionId(), 0
        names, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4").astype(np.uint16 if wide <= 16 else np.uint32))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "doc_ids": names, "lengths": [len(p) // 4 for p in parts], "n_ids": matrix.n,
                "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts], "zeros": matrix.zeros,
            }], schema=arrow)

        arrow = pa.schema([
            ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
            ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())), ("zeros", pa.list_(pa.int64())),
        ])
        wide = 0
        for batch in batches:
            rows = batch.to_pydict()
            for name, ids in zip(rows["doc_id"], encoder(tokenizer).encode(rows["text"]), strict=True):
                names.append(name)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                wide = max(wide, int(np.frombuffer(parts[-1], "<u4").max()).bit_length())
                if size >= SHARD_IDS:
                    yield close()
                    names, parts, size, shard, wide = [], [], 0, shard + 1, 0
        if names:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str, value: Column | None = None) -> DataFrame:
    """The documents of written shards: doc_id, start, n_tokens and ids (little-endian 32-bit).

    ``value``, a named column made from ids, is returned in their place. It is worked out where a
    shard is read, so the ids themselves are not shuffled.
    start counts the ids before the document in the whole set. It is summed first over parts, then
    over the shards of each part, then over the documents of each shard.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    starts = shards.select(
        "part", "shard", F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0)).alias("shard_start")
    ).join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                ids = WaveletMatrix(row["n_ids"], row["planes"], row["counts"], row["zeros"]).ids()
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()), "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "offset": ends - lengths, "n_tokens": lengths,
                    "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                })

    documents = shards.mapInArrow(unpack, "part int, shard int, doc_id bigint, offset bigint, n_tokens bigint, ids binary")
    documents = documents.select("part", "shard", "doc_id", "offset", "n_tokens", F.col("ids") if value is None else value)
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", documents.columns[-1]
    )
