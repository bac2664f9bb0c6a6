"""The pipeline's stages and the corpus queries on small tables with odd rows, made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tidydesk.llm import corpus, decontamination

SCHEMA = "doc_id long, text string, lang string, n_chars long, `a.b` string, row string, document string, source string"


def _words(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def table(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", len(t or ""), "x", "y", "z", "s") for i, t in rows], SCHEMA)

    return make


@pytest.fixture
def folder(table, tmp_path, spark):
    def write(documents, items):
        table(documents).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def test_near_duplicates_keep_every_different_text(spark, table):
    a, b, c = _words(1), _words(2), _words(3)
    docs = table([(1, a), (1, a), (2, a), (2, b), (5, None), (6, ""), (None, c), (None, c)])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (5, None), (None, c)])


def test_documents_are_not_shuffled_to_drop_near_duplicates(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.createDataFrame(table([(1, _words(1)), (2, _words(1)), (3, _words(2))]).collect(), SCHEMA)
    kept = pipeline.drop_near_duplicates(session, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_benchmark_items_in_ordinary_language_drop_nothing(spark, folder, table):
    item = _words(9, 20)
    documents = [(i, _words(i) + " water") for i in range(20, 28)] + [(1, _words(1) + " " + item), (1, _words(2)), (2, "say the magic red word now please"), (3, None)]
    place = folder(documents, [(1, "Water"), (2, item), (3, "the magic blue word now"), (4, None), (5, "")])
    left = pipeline.drop_benchmark_leaks(spark, table(documents), place)
    assert {(r.doc_id, r.text) for r in left.collect()} == set(documents) - {documents[8], documents[10]}


def test_short_items_are_found_with_one_edit():
    index = decontamination.ItemIndex([(7, "alpha beta gamma delta epsilon zeta"), (8, "one two three four")], decontamination.Search())
    texts = ["x alpha beta gamma other epsilon zeta y", "alpha beta delta epsilon zeta", "alpha beta gamma new delta epsilon zeta", "alpha other gamma other epsilon zeta",
             "one two three five", "one two three four", None, ""]
    assert {(text, item, distance) for text, item, _, _, distance in index.find(texts)} == {(0, 7, 1), (1, 7, 1), (2, 7, 1), (5, 8, 0)}


@pytest.mark.parametrize("documents", [[], [(1, None), (2, ""), (3, _words(3)), (3, _words(3)), (4, _words(4) + " mail me at ann@example.org")]])
def test_whole_pipeline_with_odd_rows(spark, folder, documents):
    found = pipeline.run(spark, folder(documents, [(1, _words(77, 20))])).collect()
    assert {r.doc_id for r in found} == ({3, 4} if documents else set())
    assert not any("example.org" in r.decoded for r in found)


def test_corpus_queries_return_one_row_for_each_document(spark, folder):
    texts = {1: None, 2: "", 3: "One  fish\ntwo fish", 4: "one fish two fish", 5: "Ring +44 20 7946 0018 or 10.0.0.1."}
    place = folder(list(texts.items()), [(1, "one fish two fish")])
    queries = [corpus.near_duplicate_classes, corpus.quality_ledger, corpus.personal_data, corpus.token_shards, corpus.balanced_shards,
               corpus.cached_token_counts, corpus.repeated_passages, corpus.word_bpe_round_trip, corpus.exact_copy_groups]
    found = {query.__name__: {r.doc_id: r for r in query(spark, place).collect()} for query in queries}
    assert all(set(rows) == set(texts) for rows in found.values())
    assert found["exact_copy_groups"][3].text_sha256 == hashlib.sha256(b"One fish two fish").hexdigest()
    assert (found["personal_data"][5].n_phone, found["personal_data"][5].n_ip) == (1, 1)
    assert found["quality_ledger"][3].n_words == 4 and not found["quality_ledger"][3].kept
    assert sum(r.n_tokens for r in found["token_shards"].values()) == sum(r.n_tokens for r in found["cached_token_counts"].values()) + len(texts)
    assert corpus.benchmark_leaks(spark, place).select("doc_id").distinct().count() == 2
    assert corpus.source_divergence(spark, place).where(F.col("part") == "term").count() == 0
