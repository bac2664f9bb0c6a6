"""Merge newly staged tickets into customers and complaints instead of rebuilding them.

For the tickets that a batch adds to staging, the merge

1. links them to the client master and gives them their customer IDs. These are functions of (salt,
   id time, key), so a customer keeps its ID and any order of batches gives the same tables;
2. appends one complaint for each ticket that is new. A ticket that only replaces an equal one of
   later provenance changes no complaint;
3. keeps per customer the ticket with the earliest provenance, also when it arrives late;
4. checks keys and required columns of what the batch brought, against all customers;
5. adds the batch's parts to the catalog, customers first, so every complaint has its customer.

``customers``, ``complaints``, ``rejects`` and the staging table are views over these parts.
Rejects are the staged tickets without a phone, so they need no table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidydesk.functions.text import UNKNOWN
from tidydesk.operators import identity, quality
from tidydesk.params import RunParams
from tidydesk.schemas import CLEAN_COLUMNS, COMPLAINT_COLUMNS, CUSTOMER_COLUMNS, PROVENANCE, STAGING_SCHEMA
from tidydesk.sources.storage import VIEW, cut_lineage, move_names, table_place
from tidydesk.streaming.parts import KEEPER_FIELDS, KeptRows, Parts, current_sql


def _fields(columns: tuple[str, ...]) -> list[T.StructField]:
    types = {f.name: f.dataType for f in STAGING_SCHEMA}
    return [T.StructField(c, types.get(c, T.StringType())) for c in columns]


class ModelMerge:
    """A step of the ingest that keeps the customer model current; its state lies in ``work_dir``."""

    def __init__(self, spark: SparkSession, client_master: DataFrame, work_dir: str, params: RunParams = RunParams()):
        self.spark, self.client_master, self.params = spark, client_master, params
        folder = work_dir.rstrip("/")
        self.customer_rows = KeptRows(Parts(spark, f"{folder}/customers", T.StructType([*_fields((*PROVENANCE, *CUSTOMER_COLUMNS)), *KEEPER_FIELDS])))
        self.complaint_rows = Parts(spark, f"{folder}/complaints", T.StructType(_fields(COMPLAINT_COLUMNS)))

    def __call__(self, added: DataFrame, batch: int) -> None:
        links = identity.phone_links(self.client_master)
        resolved = cut_lineage(identity.resolve_customer_ids(added, links, self.params).where("customerId IS NOT NULL"))
        new = identity.build_complaints(resolved.where("_replaces IS NULL"), self.params.as_of)
        complaints = self.complaint_rows.write(batch, new)

        first = F.min(F.struct("_file", "_sheet_pos", "_row", "_sheet", *[c for c in CUSTOMER_COLUMNS if c != "customerId"])).alias("_first")
        best = resolved.groupBy("customerId").agg(first).select("customerId", "_first.*", F.col("customerId").cast("binary").alias("_key"))
        self.customer_rows.merge(batch, best)
        concerned = self.customers().join(resolved.select("customerId").distinct(), "customerId", "left_semi")
        quality.enforce_checks(concerned, complaints)

    def customers(self) -> DataFrame:
        """The customers table as of the last merged batch."""
        return self.customer_rows.current().withColumn("name", F.coalesce("name", F.lit(UNKNOWN))).select(*CUSTOMER_COLUMNS)

    def complaints(self) -> DataFrame:
        """The complaints table as of the last merged batch."""
        return self.complaint_rows.read()

    def publish(self, tickets: KeptRows) -> None:
        """Show staging and the model in the catalog; once the views are there, only new parts are added."""
        namespace = self.params.namespace
        customers = self.customer_rows.parts.attach("customers_parts", namespace)
        complaints = self.complaint_rows.attach("complaints_parts", namespace)
        staged = tickets.parts.attach("tickets_parts", namespace)
        named = ", ".join(f"coalesce(r.name, '{UNKNOWN}') AS name" if c == "name" else f"r.{c}" for c in CUSTOMER_COLUMNS)
        rows = current_sql(staged, ", ".join(f"r.{c}" for c in (*PROVENANCE, *CLEAN_COLUMNS)))
        views = {
            "customers": current_sql(customers, named),
            "complaints": f"SELECT {', '.join(COMPLAINT_COLUMNS)} FROM {complaints}",
            "rejects": f"{rows} WHERE r.number IS NULL",
        }
        places = {name: f"{VIEW}{text}" for name, text in views.items()}
        if any(table_place(self.spark, name, namespace) != place for name, place in places.items()):
            move_names(self.spark, places, namespace)
