"""Prepares a corpus in stages: quality rules, near-duplicates, benchmark items, personal data, token ids.

Each stage takes a session, the documents that the stage before it left, and the folder of all
tables. ``run`` applies them in order. Its result has each remaining document's token ids and the
text that they decode to.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm import decontamination, entities, quality, simhash
from tidydesk.llm.bpe import word_bpe
from tidydesk.llm.common import read_table, saved
from tidydesk.llm.corpus import tokenizer_path
from tidydesk.operators.cleaning import only_chosen

log = logging.getLogger("tidydesk.corpus")

#: A short benchmark item is ordinary language if so many documents, and this share of all, hold it.
ORDINARY_DOCUMENTS = 3
ORDINARY_SHARE = 0.01


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return quality.filter_documents(docs, quality.FULL_POLICY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own. So of repeated rows one stays, and of two texts
    under one doc_id each is judged by itself. Rows without doc_id stay only if their whole group
    has none. Null texts count as empty; an empty table stays empty. One bit a row tells every task
    which rows stay, so the documents are not shuffled, however many there are.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("_id"), F.col("doc_id"), F.struct("*").alias("document")), "numbered")
    classes = simhash.near_duplicates(rows.select(F.col("_id").alias("doc_id"), "document.text"), width=3, max_distance=2)
    members = rows.select("_id", "doc_id").join(classes.select(F.col("doc_id").alias("_id"), "component_id"), "_id")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_id")).alias("first"))
    return only_chosen(rows, first.select("first._id")).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item.

    A short item that many documents hold is ordinary language. It is logged, and its documents
    stay. Null texts hold no item; without documents or items nothing is dropped.
    """
    # The digest stands for a row, so a clean text is not dropped for another one with its doc_id.
    row = F.xxhash64("doc_id", "text")
    leaks = saved(decontamination.find_benchmark_items(docs.select(row.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")), "leaks")
    items = leaks.groupBy("item_id").agg(F.count("*").alias("holders"), F.max(F.col("end_word") - F.col("first_word")).alias("words"))
    many = F.greatest(F.lit(ORDINARY_DOCUMENTS), F.lit(ORDINARY_SHARE * docs.count()))
    ordinary = saved(items.where((F.col("words") < decontamination.Search().min_words) & (F.col("holders") >= many)), "ordinary-items")
    log.info("benchmark items that are ordinary language: %s", ordinary.count())
    found = saved(leaks.join(ordinary, "item_id", "left_anti").select(F.col("doc_id").alias("row")).distinct(), "leaking")
    return docs.select(row.alias("row"), F.struct("*").alias("document")).join(found, "row", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets; a table's n_chars follows the new text. Null texts stay null."""
    model, names = spark.sparkContext.broadcast(entities.train_field()), docs.columns

    def run(batches):
        for batch in batches:
            texts = [t and entities.mask(t, entities.find_spans(t, model.value)[1]) for t in batch[names.index("text")].to_pylist()]
            new = {"text": texts, "n_chars": [t if t is None else len(t) for t in texts]}
            columns = [pa.array(new[name], batch[i].type) if name in new else batch[i] for i, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays(columns, names)

    # Numbered names, because mapInArrow looks up columns by name and fails at one with a dot.
    return docs.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(run, docs.schema)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Returns doc_id, tokens and the text they decode to, one row per document; a null text has no tokens."""
    path = tokenizer_path("word_bpe_49k.json")

    def run(batches):
        for batch in batches:
            found = word_bpe(path).encode(batch["text"].to_pylist())
            ids = pa.array([ids for ids, _ in found], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "token_ids": ids, "decoded": pa.array([text for _, text in found], pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids binary, decoded string")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each one written out before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
