"""Repeated passages against a plain search over all strings, on texts made up here."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest

from tidydesk.llm import common, repeats


def test_suffix_array_equals_sorting():
    rng = random.Random(5)
    for _ in range(3000):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))]
        assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:]), text


@pytest.mark.parametrize(("together", "part_bytes"), [(0, 400), (2000, 400), (2000, 4_000_000)])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, together, part_bytes):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 1000)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(6)]
    texts = [None, "", "short", "a" * 120, "b" + "a" * 90, *(" ".join([word(), rng.choice(passages), word(), rng.choice(passages)[rng.randint(0, 20):]]) for _ in range(25))]
    texts += [texts[-1], texts[-2][:-3] + "x"]
    rows = list(enumerate(texts))
    seen: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            seen.setdefault(data[at : at + 50], i)
    found = {r["doc_id"]: r for r in repeats.find_repeats(spark.createDataFrame([*rows, (None, texts[-1])], "doc_id long, text string")).collect()}
    assert len(found) == len(rows) + 1 and found[None]["spans"] == []
    for i, text in rows:
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - 49) if seen[data[at : at + 50]] < i for k in range(50)}
        assert repeats.without(text, found[i]["spans"]) == bytes(b for at, b in enumerate(data) if at not in gone), i


def test_pieces_around_an_anchor_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        pieces = []
        for _ in range(rng.randint(1, 7)):
            before = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 6)))
            after = bytes(rng.choice(b"ab") for _ in range(rng.randint(max(0, 6 - len(before)), 12)))
            pieces.append((len(before), before + b"#!" + after))
        docs = [rng.randrange(5) for _ in pieces]
        holders = [(text[i : i + 8], doc) for (_, text), doc in zip(pieces, docs, strict=True) for i in range(len(text) - 7)]
        expected = [[i for i in range(len(text) - 7) if b"#!" in text[i : i + 8] and any(s == text[i : i + 8] and d < doc for s, d in holders)]
                    for (_, text), doc in zip(pieces, docs, strict=True)]
        found = repeats.repeated_starts(pieces, docs, 8)
        assert [[i for i in own if b"#!" in text[i : i + 8]] for own, (_, text) in zip(found, pieces, strict=True)] == expected


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        common.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_tables_without_texts_or_rows(spark):
    schema = "doc_id long, text string, `a.b` int"
    assert repeats.find_repeats(spark.createDataFrame([], schema)).collect() == []
    found = repeats.find_repeats(spark.createDataFrame([(1, None, 1), (1, None, 2), (None, "", 3)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["spans"]) for r in found if r["doc_id"]) == [(1, None, []), (1, None, [])] and len(found) == 3


@pytest.mark.parametrize("block", [7, 60, 500_000])
def test_anchors_equal_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rng = random.Random(3)
    for size in (50, 51, 79, 80, 81, 400):
        text = bytes(rng.choice(b"abc") for _ in range(size))
        own = [hash_of(text[i : i + repeats.ANCHOR]) for i in range(size - repeats.ANCHOR + 1)]
        width = repeats.LENGTH - repeats.ANCHOR + 1
        expected = {i for start in range(size - repeats.LENGTH + 1) for i in range(start, start + width) if own[i] == min(own[start : start + width])}
        places, hashes = repeats.anchors(text)
        assert places.tolist() == sorted(expected)
        assert [h % 2**64 for h in hashes.tolist()] == [own[i] for i in sorted(expected)]


def hash_of(anchor: bytes) -> int:
    total = 0
    for byte in anchor:
        total = (total * 0x100000001B3 + byte + 1) % 2**64
    total = (total ^ total >> 29) * 0x9E3779B97F4A7C15 % 2**64
    return total ^ total >> 32
