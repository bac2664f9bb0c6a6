"""Tables that grow by one part per batch and are never written again.

A part is a folder of its own under the batch's number. Spark marks a folder as complete when all
its files are there, so a part that a stop cut off is never read, and a batch that is replayed
after a restart finds its part and leaves it alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidydesk.schemas import PROVENANCE_ORDER
from tidydesk.sources import files
from tidydesk.sources.storage import ensure_namespace, qualified, table_place

COMPLETE = "_SUCCESS"


@dataclass(frozen=True)
class Parts:
    """A table of parts under ``path`` with the given columns."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def folders(self) -> dict[int, str]:
        """The complete part of each batch."""
        found: dict[int, str] = {}
        for marker in files.matching(self.spark, f"{self.path}/batch-*/*/{COMPLETE}"):
            folder = marker.removesuffix(f"/{COMPLETE}")
            found.setdefault(int(folder.split("/")[-2].removeprefix("batch-")), folder)
        return found

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Write the part of a batch unless it is complete already, and return it."""
        if batch not in self.folders():
            df.select([F.col(f.name).cast(f.dataType) for f in self.schema]).write.parquet(f"{self.path}/batch-{batch}/{uuid.uuid4().hex}")
        return self.part(batch)

    def part(self, batch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folders()[batch])

    def read(self, before: int | None = None) -> DataFrame:
        """All complete parts, or those of earlier batches only."""
        chosen = [folder for batch, folder in sorted(self.folders().items()) if before is None or batch < before]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def attach(self, table: str, namespace: str) -> str:
        """Make a catalog table hold every complete part; only parts that it lacks are added. Returns its name."""
        ensure_namespace(self.spark, namespace)
        target = qualified(table, namespace)
        place = table_place(self.spark, table, namespace)
        if place and not place.endswith(self.path.removeprefix("file:")):
            self.spark.sql(f"DROP TABLE {target}")
            place = None
        if not place:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
            self.spark.sql(f"CREATE TABLE {target} ({columns}, _part BIGINT) USING parquet PARTITIONED BY (_part) LOCATION '{self.path}'")
        known = {int(r[0].removeprefix("_part=")) for r in self.spark.sql(f"SHOW PARTITIONS {target}").collect()}
        for batch, folder in self.folders().items():
            if batch not in known:
                self.spark.sql(f"ALTER TABLE {target} ADD PARTITION (_part={batch}) LOCATION '{folder}'")
        return target


# Beside its own columns, a kept row has its key, its batch, and the batch of the row that it replaces.
KEEPER_FIELDS = (T.StructField("_key", T.BinaryType()), T.StructField("_batch", T.LongType()), T.StructField("_replaces", T.LongType()))


def current_sql(table: str, columns: str) -> str:
    """The kept rows of an attached table that no later row replaces."""
    return (
        f"SELECT {columns} FROM {table} AS r LEFT ANTI JOIN (SELECT _key, _replaces FROM {table} WHERE _replaces IS NOT NULL) AS n "
        "ON r._key = n._key AND r._batch = n._replaces"
    )


@dataclass(frozen=True)
class KeptRows:
    """Per key the row with the earliest provenance, over all batches, in any order of arrival.

    A batch adds the rows whose key is new or whose provenance is earlier than that of the row kept
    so far. Such a row names the batch of the one it replaces, and readers leave that one out.
    """

    parts: Parts

    def merge(self, batch: int, rows: DataFrame, scope: Column | None = None) -> DataFrame:
        """Merge a batch's rows, one per ``_key``, and return those that it adds.

        ``scope`` is a filter that no earlier row with one of these keys fails, so that only few
        files are read.
        """
        if batch in self.parts.folders():
            return self.parts.part(batch)
        if not any(known < batch for known in self.parts.folders()):
            return self.parts.write(batch, rows.withColumns({"_batch": F.lit(batch), "_replaces": F.lit(None)}))
        order = F.struct(*PROVENANCE_ORDER)
        earlier = self.current(before=batch)
        earlier = earlier if scope is None else earlier.where(scope)
        earlier = earlier.select("_key", order.alias("_was"), F.col("_batch").alias("_replaces"))
        added = rows.join(earlier, "_key", "left").where(F.col("_was").isNull() | (order < F.col("_was")))
        return self.parts.write(batch, added.withColumn("_batch", F.lit(batch)))

    def current(self, before: int | None = None) -> DataFrame:
        """The rows kept now, or before a batch."""
        rows = self.parts.read(before)
        replaced = rows.where("_replaces IS NOT NULL").select("_key", F.col("_replaces").alias("_batch"))
        # Most often nothing was replaced; then the rows needn't be shuffled for a join.
        if replaced.isEmpty():
            return rows
        return rows.join(replaced, ["_key", "_batch"], "left_anti")
