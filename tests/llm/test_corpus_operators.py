"""Corpus operators against plain Python versions, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tidydesk.llm import bpe, components, context_mixing, decontamination, entities, quality, sharding, simhash, token_counts, tokens, wavelet

ODD_TEXTS = [
    None, "", "   ", "a", "a b", "A  b \n c\t d", "x\n\nx\n x\nx", "é ß Σ ΌΣ İ 日本語 😀", "tail ", " head", "a\x1cb \x1d c", "don't 12,345.00 |#|",
    "one two three one two three one", "w" * 5000, "ha " * 3000, "<|endoftext|> x<|endoftext|>", "  a   b ",
]


def corpus_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) for _ in range(40))]
    for text in texts[-10:]:
        words = text.split()
        texts += [text, " ".join([*words[:-1], "other"]), text.upper()]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return corpus_rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with a repeated one, one without doc_id, and a column named like those of results."""
    table = spark.createDataFrame([(i, t, "src", i) for i, t in [*rows, rows[5], (None, "no id here")]], "doc_id long, text string, component_id string, size long")
    return table.repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_all_pairs(documents, rows):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    lowest = {i: i for i in prints}
    for _ in prints:
        lowest = {i: min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicates(documents).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {i: (prints[i], lowest[i]) for i in prints}
    assert len(found) == len(rows) + 1


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_fingerprint_links_connect_the_same_values_however_crowded(spark, crowded):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(4)]
    values = {c ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for c in centres for _ in range(40)} | set(centres)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, crowded)
    found = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    lowest = {v: v for v in values}
    while lowest != (nearer := {v: min(lowest[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}):
        lowest = nearer
    assert {v: found.get(v, v) for v in values} == lowest


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(201)}


def test_base_scores_and_held_out_gain(documents, rows):
    every = [*rows, rows[5], (None, "no id here")]
    split = lambda t: [*context_mixing.lower_words(t), None]
    held = lambda i: i is not None and crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in every if not held(i) for w in split(t))
    total = sum(counts.values())
    found = context_mixing.score_documents(documents).collect()
    assert len(found) == len(every)
    for row in found:
        if row["doc_id"] is None:
            continue
        words = split(dict(rows)[row["doc_id"]])
        expected = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(expected)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held(row["doc_id"]), len(words), sum(counts[w] > 0 for w in words), total)
    shuffled = random.Random(2)
    normal = sum(r["score"] for r in found if r["held_out"])
    words = [w or b"" for w in counts]
    keys, times = context_mixing.Coded([w + b"  " for w in words for _ in range(counts[w or None])]).keys()
    mixer, known = context_mixing.Mixer(), context_mixing.Counts(keys, times)
    score = lambda some: mixer.score(context_mixing.Coded([w + b"  " for w in some]), known)
    scrambled = [bytes(shuffled.sample(list(w), len(w))) for w in words]
    assert score(words).sum() > score(scrambled).sum() and normal < 0
    assert (10.0 ** score(words)).sum() <= 1.0001


def test_held_out_texts_beat_word_counts_and_their_own_shuffled_words(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(200)]
    follows = {w: rng.sample(vocabulary, 4) for w in vocabulary}
    texts = []
    for _ in range(400):
        words = [rng.choice(vocabulary)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(words)
    held = [i for i in range(400) if crc32(str(i).encode()) % 7 == 2]
    # The same held-out words in another order, under ids that are held out too.
    others = [i for i in range(400, 2000) if crc32(str(i).encode()) % 7 == 2][: len(held)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(other, " ".join(rng.sample(texts[i], 60))) for other, i in zip(others, held, strict=True)]
    found = {r["doc_id"]: r for r in context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    score = sum(found[i]["score"] for i in held)
    assert score > 0.7 * sum(found[i]["base_score"] for i in held)
    assert score > 0.7 * sum(found[i]["score"] for i in others)


def test_all_texts_are_scored_with_the_same_counts(documents, rows, monkeypatch):
    fitted, fit = [], context_mixing._fit
    monkeypatch.setattr(context_mixing, "_fit", lambda parts: fitted.append(fit(parts)) or fitted[0])
    monkeypatch.setattr(context_mixing, "PART_BYTES", 3000)
    found = {r["doc_id"]: r for r in context_mixing.score_documents(documents).collect()}
    learned = [t for i, t in [*rows, rows[5], (None, "no id here")] if i is None or crc32(str(i).encode()) % 7 != 2]
    counts = context_mixing.Counts(*context_mixing.Coded([context_mixing.spelled(t) for t in learned]).keys())
    for i, text in rows:
        alone = fitted[0].score(context_mixing.Coded([context_mixing.spelled(text)]), counts)
        assert found[i]["score"] == pytest.approx(alone[0]), i


def test_mixer_is_fitted_on_every_text_that_is_learned_from(documents, rows, monkeypatch):
    seen, refine = [], context_mixing.Mixer.refine
    monkeypatch.setattr(context_mixing.Mixer, "refine", lambda self, sums: (seen.append(sums.sum()), refine(self, sums)))
    context_mixing.score_documents(documents)
    learned = [t for i, t in [*rows, rows[5], (None, "no id here")] if i is None or crc32(str(i).encode()) % 7 != 2]
    assert seen == [8 * sum(len(context_mixing.spelled(t)) for t in learned)]


def test_context_counts_equal_plain_counts():
    texts = [b"ab ab ba  ", b"ab ba ab  "]
    coded = context_mixing.Coded(texts)
    contexts = [[], [], []]
    for text in texts:
        for at in range(len(text)):
            words = text[:at].split(b" ")
            contexts[0].append((text[max(0, at - 2) : at], text[at]))
            contexts[1].append((words[-1], text[at]))
            contexts[2].append((tuple(words[-2:]), text[at]))
    known = context_mixing.Counts(*coded.keys())
    met = [met for _, _, met in known.bits(coded, own=0)]
    for order, plain in zip((1, 3, 4), contexts, strict=True):
        for at, (context, byte) in enumerate(plain):
            for k in range(8):
                same = [b for c, b in plain if c == context and b >> 8 - k == byte >> 8 - k]
                assert met[k][order, at].tolist() == [sum(b >> 7 - k & 1 == x for b in same) for x in (0, 1)]


def test_quality_measurements(documents, rows):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    ledger = quality.build_ledger(documents).cache()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in ledger.where("doc_id is not null").collect()} == {i: measure(t) for i, t in rows}
    mask = {r.name: 1 << r.bit for r in quality.RULES}
    failures = [r["failures"] for r in ledger.collect()]
    for row in quality.ablations(ledger, quality.BASE_POLICY).collect():
        only = [f & quality.BASE_POLICY.mask for f in failures]
        assert row["n_failed"] == sum(f & mask[row["rule"]] > 0 for f in only)
        assert row["n_only_this"] == sum(f == mask[row["rule"]] for f in only)
    kept = quality.filter_documents(documents, quality.BASE_POLICY)
    assert kept.columns == documents.columns
    assert kept.count() == sum(f & quality.BASE_POLICY.mask == 0 for f in failures)


def test_abusive_documents_fail(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    table = spark.createDataFrame([(1, plain), (2, plain + " You IDIOT."), (3, plain + " idiotic")], "doc_id long, text string")
    assert {r["doc_id"] for r in quality.filter_documents(table, quality.FULL_POLICY).collect()} == {1, 3}


def test_long_clean_texts_may_use_a_harsh_word(spark):
    clean = " ".join(f"word{i}" for i in range(20_000))
    # The last text is made up to be abusive throughout.
    texts = [clean + " garbage collection", "A pig farm. " + clean, clean + " a stupid mistake", clean + " an idiot and a moron",
             " ".join(f"word{i} " + ("idiot", "moron", "")[min(i % 200, 2)] for i in range(20_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in quality.filter_documents(table, quality.FULL_POLICY).collect()} == {0, 1, 2, 3}


def test_patterns_equal_plain_regular_expressions():
    def plain(text):
        found = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                              ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255,
                        "card": 12 <= len(digits) <= 19 and entities.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
                found += [(kind, *m.span())] if good else []
        return entities.in_order(found)

    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choice("ab@.-+( 1205%") for _ in range(rng.randint(0, 30)))
        assert entities.pattern_spans(text) == plain(text), text


def test_field_learns_made_up_entities_and_leaves_plain_numbers():
    model = entities.train_field()
    held_out = entities.made_up_examples(300, seed=5)
    assert sum(set(model.decode(text)) == spans for text, spans in held_out) > 0.9 * len(held_out)
    # An invented credential, which no pattern covers.
    text = 'plain words token = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1" more words'
    assert entities.find_spans(text, model)[1] == [("secret", 21, 61)]
    assert entities.mask(text, [("secret", 21, 61)]) == 'plain words token = "[SECRET]" more words'
    assert entities.find_spans(None, model) == ([], [])


def test_token_shards_round_trip(spark, documents, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_IDS", 1000)
    path = tokenizer("byte_bpe_50k.json")
    wavelet.write_token_shards(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path, str(tmp_path / "shards"))
    library, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in wavelet.read_token_shards(spark, str(tmp_path / "shards")).collect()}
    sizes = wavelet.read_token_shards(spark, str(tmp_path / "shards"), F.octet_length("ids").alias("size")).collect()
    assert {(r["doc_id"], r["start"], r["size"]) for r in sizes} == {(i, r["start"], len(r["ids"])) for i, r in found.items()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_wavelet_matrix_answers_like_the_list():
    rng = random.Random(1)
    ids = np.array([rng.randrange(40) for _ in range(2500)], np.uint16)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert [matrix.access(i) for i in range(0, 2500, 7)] == ids[::7].tolist()
    for value in (0, 7, 39, 40, 1000):
        places = np.flatnonzero(ids == value).tolist()
        assert [matrix.select(value, k) for k in range(len(places) + 1)] == [*places, -1]
        assert all(matrix.rank(value, end) == (ids[:end] == value).sum() for end in (0, 1, 511, 512, 513, 2500))
    assert wavelet.WaveletMatrix.build(ids[:0]).ids().tolist() == []


def test_benchmark_items_are_found_with_edits(spark, documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(60)]
    texts = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = word()
        texts.append((i, " ".join([*(word() for _ in range(30)), *words, *(word() for _ in range(30))]), "", 0))
    benchmark = spark.createDataFrame([*items, (900, None), (901, "too short")], "item_id long, text string")
    leaking = spark.createDataFrame(texts, documents.schema)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(leaking, benchmark).collect()}
    assert len(found) >= 0.95 * len(items) and all(doc == item for doc, item in found)
    assert decontamination.find_benchmark_items(documents, benchmark).count() == 0


def test_short_items_and_unspaced_scripts_are_found():
    items = [(1, "What is red?"), (2, "what is"), (3, "what is"), (4, "今天天气很好我们去公园散步吧"), (5, "ที่นี่"), (6, "..."), (7, "is red now")]
    texts = ["So what is\nred, what is it", None, "他说今天天气很好我们去公园走步吧。", "อยู่ที่นี่", "what", "is red", ""]
    index = decontamination.ItemIndex(items, decontamination.Search())
    assert index.find(texts) == [(0, 1, 1, 4, 0), (0, 2, 1, 3, 0), (0, 3, 1, 3, 0), (2, 4, 2, 16, 1), (3, 5, 4, 10, 0)]
    assert decontamination.ItemIndex(items[:3], decontamination.Search()).find(["what is red"]) == [(0, 1, 0, 3, 0), (0, 2, 0, 2, 0), (0, 3, 0, 2, 0)]
    assert decontamination.ItemIndex(items, decontamination.Search()).find([]) == []


def test_edit_distance_to_best_part():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row[0] = row[0], i
            for j, b in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
        return min(row)

    rng = random.Random(6)
    for _ in range(500):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert decontamination.edit_distance_within(item, text)[0] == plain(item, text)


def test_shards_are_balanced_and_keep_equal_texts(documents, rows):
    placed = sharding.assign_shards(documents, 4).collect()
    assert len(placed) == len(rows) + 2
    texts, loads, slots = dict(rows), Counter(), {}
    homes: dict[str | None, set[int]] = {}
    for row in placed:
        loads[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        if row["doc_id"] is not None:
            text = texts[row["doc_id"]]
            homes.setdefault(text, set()).add(row["shard"])
            assert row["size"] == len((text or "").encode()) + 8
            assert row["text_crc32"] == (None if text is None else crc32(text.encode()))
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(r["size"] for r in placed)


def test_token_counts_and_cache(spark, documents, rows, tmp_path):
    path, cache = tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    first = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents, path, cache).collect()}
    assert all(first[i] == len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows)
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t in rows}) + 1
    assert token_counts.count_tokens(documents, path, cache).count() == len(rows) + 2
    assert spark.read.parquet(cache).count() == stored


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_other_tokenizer_files_see_whole_texts(name):
    assert all(len(ids) % 4 == 0 for ids in tokens.encoder(tokenizer(name)).encode(ODD_TEXTS))


def test_new_words_go_to_the_tokenizer_together():
    encoder = tokens.TextEncoder(tokenizer("byte_bpe_50k.json"))
    # Made-up texts: many different words, and pieces that white space or special strings make odd.
    texts = [" ".join(f"wo{i}rd{i * i}" for i in range(5000)), "a  b\n c \n d\t e \tf <|endoftext|> g<|endoftext|>  ", " \u0120x \u0120 's  it's "]
    library, handed = encoder._batch, []
    expected = [np.array(ids, "<u4").tobytes() for ids in library(texts)]
    encoder._batch = lambda some: handed.extend(some) or library(some)
    assert encoder.encode(texts) == expected
    assert len(handed) < 50


def test_word_bpe_equals_the_library(rows):
    path = tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordBpe(path)
    texts = [text or "" for _, text in rows]
    for text, (ids, decoded) in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False) == own.decode(ids)


def test_empty_table_gives_no_rows(spark, documents, tmp_path):
    none = documents.limit(0)
    path = tokenizer("byte_bpe_50k.json")
    wavelet.write_token_shards(none, path, str(tmp_path / "shards"))
    for result in (simhash.near_duplicates(none), context_mixing.score_documents(none), quality.build_ledger(none), sharding.assign_shards(none, 3),
                   token_counts.count_tokens(none, path, str(tmp_path / "cache")), wavelet.read_token_shards(spark, str(tmp_path / "shards"))):
        assert result.count() == 0
