"""Incremental ingest: sheets are cleaned as they are delivered and merged into staging.

The table of delivered sheets is the stream. Each micro-batch of it brings the ticket rows of its
sheets, which are joined, merged and cleaned on the cluster exactly as the batch job does: every
rule is local to a row, and region correction is a function of the text. A ticket's key is a digest
of its clean columns, so

- a repeated delivery adds nothing,
- an equal ticket with an earlier provenance, however late it comes, becomes the keeper,
- no batch writes earlier tickets again, and it reads back only those of its own months, because
  equal tickets have equal log dates.

The stream's progress and all state lie in a work folder. A run that finds them goes on where the
last one stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidydesk.operators import cleaning, sheets, turnaround
from tidydesk.operators.regions import region_list
from tidydesk.params import RunParams
from tidydesk.schemas import CLEAN_COLUMNS, PROVENANCE, STAGING_SCHEMA, WORKBOOK_SHEETS_SCHEMA
from tidydesk.sources.storage import cut_lineage
from tidydesk.sources.tables import read_inputs
from tidydesk.streaming.parts import KEEPER_FIELDS, KeptRows, Parts

log = logging.getLogger("tidydesk.streaming")

CHECK_FLAGS = ("hasLogDate", "hasResolutionDate", "hasTurnaroundTime")
CHECK_SCHEMA = T.StructType([T.StructField("loadedRows", T.LongType())] + [T.StructField(f, T.BooleanType()) for f in CHECK_FLAGS])
TICKET_SCHEMA = T.StructType([*STAGING_SCHEMA.fields, *KEEPER_FIELDS, T.StructField("_month", T.IntegerType())])

# The file source ignores files much older than the newest one it has seen (7 days by default);
# a sheet delivered late must still be read, so the age limit is set beyond any real delay.
MAX_FILE_AGE = "36500d"

# Files with deliveries that a batch takes at most. Each batch reads the table of ticket rows, so a
# backlog is worked off in few large batches.
FILES_PER_BATCH = 1000

# Gets the tickets that a batch adds to staging, and the batch's number.
BatchStep = Callable[[DataFrame, int], None]


def read_deliveries(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The stream of delivered sheets, oldest files first, none skipped for age."""
    return (
        spark.readStream.schema(WORKBOOK_SHEETS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(f"{folder}/workbook_sheets*.parquet")
    )


def delivered_rows(ticket_rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ticket rows of the delivered sheets.

    The list of sheets goes to every task, since it is far shorter than the rows. Several steps read
    these rows, and a join by sheet would shuffle all cells for each of them.
    """
    return ticket_rows.join(F.broadcast(deliveries.select("_file", "_sheet").distinct()), ["_file", "_sheet"], "left_semi")


def keyed_tickets(cleaned: DataFrame) -> DataFrame:
    """Repaired tickets with the digest of their clean columns and the number of their month (0 without a log date)."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS)), 256))
    repaired = turnaround.repair_turnaround(cleaned.withColumn("_key", digest))
    return repaired.withColumn("_month", F.coalesce(12 * F.year("logDate") + F.month("logDate"), F.lit(0)))


class SheetIngest:
    """A stream of deliveries from the tables in ``folder`` with its state in ``work_dir``.

    ``steps`` get the tickets that each batch adds. They run again when a stop cut them off, so
    they write parts.
    """

    def __init__(self, spark: SparkSession, folder: str, work_dir: str, params: RunParams = RunParams(), steps: Sequence[BatchStep] = ()):
        self.spark, self.folder, self.work_dir, self.params, self.steps = spark, folder.rstrip("/"), work_dir.rstrip("/"), params, steps
        self.tickets = KeptRows(Parts(spark, f"{self.work_dir}/tickets", TICKET_SCHEMA))
        self.checks = Parts(spark, f"{self.work_dir}/checks", CHECK_SCHEMA)

    def process(self, deliveries: DataFrame, batch: int) -> None:
        """Merge the tickets of a micro-batch of delivered sheets into staging."""
        if batch in self.tickets.parts.folders():
            added = self.tickets.parts.part(batch)
        else:
            # The inputs are listed anew, since the rows of a new sheet may be in a new file.
            inputs = read_inputs(self.spark, self.folder)
            rows = delivered_rows(inputs.ticket_rows, deliveries)
            kept = sheets.exclude_sheets(rows, self.params.exclude_sheets)
            layouts = cut_lineage(sheets.header_layouts(kept))
            self.checks.write(batch, sheets.check_inputs(kept, layouts))
            merged = sheets.merge_sheets(kept, layouts)
            tickets = keyed_tickets(cleaning.clean_tickets(merged, region_list(inputs.region_names), self.params, inputs.cleaning_tasks))
            scope = None
            if self.tickets.parts.folders():
                tickets = cut_lineage(tickets)
                scope = F.col("_month").isin([r["_month"] for r in tickets.select("_month").distinct().collect()])
            added = self.tickets.merge(batch, tickets.sortWithinPartitions("_month"), scope)
        for step in self.steps:
            step(added, batch)
        log.info("batch %s merged; input check so far: %s", batch, self.check_flags())

    def run(self, files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Process every delivery that is there and not processed yet, then stop."""
        query = (
            read_deliveries(self.spark, self.folder, files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def check_flags(self) -> dict:
        """The input check over all deliveries so far together."""
        seen = self.checks.read().where("loadedRows > 0")
        flags = [F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in CHECK_FLAGS]
        return seen.agg(F.coalesce(F.sum("loadedRows"), F.lit(0)).alias("loadedRows"), *flags).first().asDict()

    def staging(self) -> DataFrame:
        """The staging rows; raises while the deliveries so far fail the input check together."""
        flags = self.check_flags()
        missing = [flag for flag in CHECK_FLAGS if not flags[flag]]
        if missing or not flags["loadedRows"]:
            raise sheets.InputCheckError(f"the sheets delivered so far cannot be processed: loadedRows={flags['loadedRows']}, missing={missing}")
        return self.tickets.current().select(*PROVENANCE, *CLEAN_COLUMNS)
