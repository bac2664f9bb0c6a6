"""Exact copies, spelling variants and source divergence against plain Python versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidydesk.llm import divergence, exact_copies, spelling
from tidydesk.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, size long, `a.b` string, word string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    stems = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    words = [*stems, *(w[:-1] for w in stems), *(w[:2] + rng.choice("xÉß") + w[3:] for w in stems), "naïve", "ÀÉÎ", "x" * 5000, "x" * 4999]
    texts = [None, None, "", " ", "\t\n", "a  b", "a b", "a\x0bb ", "a b ", "日本語 ",
             *(" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(150))]
    texts += [texts[20], texts[20].replace(" ", "\n\n"), texts[21][:80] + "another end", "w " * 40_000, *["same"] * 70]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["s0", "s1", "s2", None])) for i, t in enumerate(texts)] + [(900, None, "only", "s"), (901, "1", "only", "t")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_equal_reference_sql(spark, documents, rows):
    found = exact_copies.exact_copies(documents, F.sha2("content", 256).alias("text_sha256"))
    got = Counter(map(tuple, found.collect()))
    con = duckdb.connect()
    con.register("documents", documents.select("doc_id", "text").toArrow())
    assert got == Counter(con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())
    assert sum(kept for _, _, _, kept, _ in got) == len({re.sub("[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows})


def test_one_row_of_each_group_stays_when_rows_repeat(spark, empty):
    table = spark.createDataFrame([(3, "a b"), (3, "a  b"), (None, "a\tb"), (None, "z"), (None, "z"), (5, "q")], "doc_id long, text string")
    found = exact_copies.exact_copies(table).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in found) == {(3, 3, True): 1, (3, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1, (5, 1, True): 1}
    assert exact_copies.exact_copies(empty).collect() == []


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(documents, rows, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 8)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (r[1] or "").translate(lower)))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.group_variants(documents).collect()}
    assert got == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(map(len, near.values())) > 50 and any(form.values())


def test_roots_follow_long_chains(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}" if i < 9 else None) for i in range(10)], "word string, form string")
    assert {tuple(r) for r in spelling._roots(chain).collect()} == {(f"w{i}", "w9") for i in range(9)}


def test_no_variants_in_an_empty_table(empty):
    assert spelling.group_variants(empty).collect() == []


def test_perfect_hash_is_dense_and_refuses_other_keys():
    keys = [f"key {i}".encode() for i in range(20_000)]
    found = PerfectHash.load(PerfectHash(keys).dump())
    assert sorted(found.find(keys)) == list(range(len(keys)))
    assert set(found.find([b"", b"key", *(k + b"x" for k in keys)])) == {-1}
    assert PerfectHash([]).find([b"a"]).tolist() == [-1]


def _audit(rows, at_least):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))) for _, text, lang, source in rows]
    out = set()
    for lang in {t[0] for t in texts}:
        documents = Counter(w for la, _, ws in texts if la == lang for w in set(ws))
        kept = [w for w, c in documents.items() if c >= at_least]
        n = defaultdict(Counter)
        for la, source, ws in texts:
            if la == lang:
                n[source].update(w for w in ws if w in set(kept))
        whole = sum(n.values(), Counter())

        def shares(count):
            total = sum(count.values())
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        q = shares(whole)
        for source in n:
            p = shares(n[source])
            pairs = [(sum(abs(p[w] - r[w]) for w in kept), other) for other in n if other != source for r in [shares(n[other])]]
            over = [(p[w] - q[w], w) for w in kept if n[source][w] and p[w] > q[w]]
            for part, found in (("pair", pairs), ("term", sorted(over, key=lambda x: (-x[0], x[1].encode()))[:50])):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 20, "PASS_TERMS": 50, "KEPT_TERMS": 30, "KEPT_SLOTS": 40, "BLOCK_CELLS": 12}])
def test_audit_equals_plain_counts(spark, documents, rows, monkeypatch, limits):
    # With the small limits every table is cut into several shards, passes and blocks.
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    got = {tuple(r) for r in divergence.audit_sources(documents, 10).collect()}
    want = _audit(rows, 10)
    assert got == want
    assert {r[2] for r in want} == {"pair", "term"}


def test_audit_of_an_empty_table(empty):
    assert divergence.audit_sources(empty).collect() == []
