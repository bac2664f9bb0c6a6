"""Finds benchmark items inside documents, also with words changed, added or left out.

Each item is compared with document windows of its own size. A random walk copies a window's words
to a longer string, at each step staying on a word or moving on as a hash of step and word says
(the CGK embedding). Few edits between two windows become few differing places in those strings, so
hashes of a few sampled places collide for some of the repeated walks. Each collision is then
verified by the exact word edit distance.

Items of a few words are found as exact word sequences only. Even a single word is one, found wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark items searched for at once, which bounds the index that every executor receives.
BLOCK_ITEMS = 20_000
#: Characters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (
    "\u0e01-\u0e4e\u0e81-\u0ece\u0f40-\u0fbc\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff"
    "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003ffff"
)
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


@dataclass(frozen=True)
class Search:
    """Settings: items under ``min_words`` words are searched for by their halves, not by embedding."""

    similarity: float = 0.8
    min_words: int = 8
    walks: int = 64
    places: int = 2
    seed: int = 7

    def allowed(self, n_words: int) -> int:
        """Edits that keep an item of ``n_words`` words at the required similarity."""
        return int((1 - self.similarity) * n_words + 1e-9)


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores, in lower case; single characters in scripts without spaces."""
    return WORD.findall((text or "").lower())


def edit_distance_within(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where the first best part ends.

    One column of the distance table is held as the bits of two integers (Myers' method).
    """
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best, end = distance, 0
    for at, word in enumerate(text, 1):
        same = where.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & every, up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | ~(same | down | more) & every, more & (same | down)
        if distance < best:
            best, end = distance, at
    return best, end


@dataclass
class SizeClass:
    """Items of about one size: their first ``window`` words are embedded.

    A window that lies within ``edits`` edits of an item has at most that many words that no item of
    the class has, and at least ``n_rare`` words that few benchmark items have. Others are passed over.
    """

    window: int
    edits: int
    n_rare: int
    known: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


class ItemIndex:
    """Hashes of the embedded items, by size class; word codes run from 1, and 0 is any other word."""

    def __init__(self, items: list[tuple[int, str | None]], search: Search):
        self.search = search
        self.codes: dict[str, int] = {}
        every = [(i, words_of(text)) for i, text in items]
        kept = [(i, words) for i, words in every if len(words) >= search.min_words]
        short = [(i, words) for i, words in every if 0 < len(words) < search.min_words]
        self.ids = [i for i, _ in kept + short]
        self.words = [[self.codes.setdefault(w, len(self.codes) + 1) for w in words] for _, words in kept]
        self.bags = [set(words) for words in self.words]
        self.short = [[self.codes.setdefault(w, len(self.codes) + 1) for w in words] for _, words in short]
        self.exact = self._tree(self.short)
        # An edit leaves one half of a short item as it is.
        self.halves = [(n, at, words[at:stop]) for n, words in enumerate(self.short) if search.allowed(len(words)) for at, stop in ((0, len(words) // 2), (len(words) // 2, len(words)))]
        self.half = self._tree([words for _, _, words in self.halves])
        holders = np.bincount(np.array([w for words in self.words for w in set(words)], np.int64), minlength=len(self.codes) + 1)
        self.rare = (holders > 0) & (holders <= max(2, len(self.words) // 50))
        by_class: dict[tuple[int, int], list[int]] = {}
        for n, words in enumerate(self.words):
            size = int(np.log(len(words) / search.min_words) / np.log(1.2))
            by_class.setdefault((size, min(3, self._sure(words, len(words) * 5 // 6))), []).append(n)
        self.classes = [self._size_class(members) for _, members in sorted(by_class.items())]

    def _tree(self, short: list[list[int]]) -> list[tuple[np.ndarray, dict[int, list[int]]]]:
        """For each number of words, the sorted keys (place of the words before, last word) and the word lists that end at each place."""
        levels, at = [], dict.fromkeys(range(len(short)), 0)
        while at:
            depth = len(levels)
            step = {n: place * (len(self.codes) + 1) + short[n][depth] for n, place in at.items()}
            keys = np.unique(np.fromiter(step.values(), np.int64, len(step)))
            at = {n: int(np.searchsorted(keys, key)) for n, key in step.items()}
            ended: dict[int, list[int]] = {}
            for n in [n for n in at if len(short[n]) == depth + 1]:
                ended.setdefault(at.pop(n), []).append(n)
            levels.append((keys, ended))
        return levels

    def _places(self, tree: list[tuple[np.ndarray, dict[int, list[int]]]], words: np.ndarray, ends: np.ndarray, every: bool) -> Iterator[tuple[int, int, int, int]]:
        """(text number, list number, start, number of words) of each word list's first place in each text, or of every place."""
        starts = np.arange(int(ends[-1]) if len(ends) else 0)
        at = np.zeros(len(starts), np.int64)
        for depth, (keys, ended) in enumerate(tree):
            key = at * (len(self.codes) + 1) + words[starts + depth]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[at] == key
            starts, at = starts[same], at[same]
            hit = np.flatnonzero(np.isin(at, list(ended)))
            texts = np.searchsorted(ends, starts[hit], "right")
            first = np.arange(len(hit)) if every else np.unique(texts * len(keys) + at[hit], return_index=True)[1]
            for i in first.tolist():
                for n in ended[int(at[hit[i]])]:
                    yield int(texts[i]), n, int(starts[hit[i]]), depth + 1

    def _sure(self, words: list[int], window: int) -> int:
        """Rare words that remain among the first ``window`` ones after every allowed edit took one."""
        return max(0, int(self.rare[words[:window]].sum()) - self.search.allowed(len(words)))

    def _size_class(self, members: list[int]) -> SizeClass:
        sizes = [len(self.words[n]) for n in members]
        known = np.zeros(len(self.codes) + 1, bool)
        known[[w for n in members for w in self.words[n]]] = True
        rare = min(self._sure(self.words[n], min(sizes)) for n in members)
        made = SizeClass(min(sizes), self.search.allowed(max(sizes)), rare, known)
        flat = np.array([w for n in members for w in self.words[n][: made.window]], np.int64)
        keys = self.embedded(flat, np.arange(len(members)) * made.window, made.window)
        order = np.argsort(keys, axis=None, kind="stable")
        made.keys, made.items = keys.ravel()[order], np.tile(members, self.search.walks)[order]
        return made

    def embedded(self, words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
        """Hash of the sampled places of each walk over each window: an array of walks by windows."""
        rng = np.random.default_rng([self.search.seed, window])
        keys = np.zeros((self.search.walks, len(starts)), np.uint64)
        for walk in range(self.search.walks):
            sampled = set(rng.choice(2 * window, self.search.places, replace=False).tolist())
            odd = rng.integers(1 << 62, size=2 * window, dtype=np.uint64) | np.uint64(1)
            at = np.zeros(len(starts), np.int64)
            key = np.full(len(starts), walk, np.uint64)
            for step in range(max(sampled) + 1):
                word = np.where(at < window, words[np.minimum(starts + at, len(words) - 1)], -1).astype(np.uint64) + np.uint64(2)
                if step in sampled:
                    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                at += (word * odd[step] >> np.uint64(63)).astype(np.int64)
            keys[walk] = key
        return keys

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item id, first word, end word, distance) of each item that a text holds, at its best place.

        The texts' words lie in one array, with more unknown words between two texts than any window may have.
        """
        between = [0] * (1 + max((c.edits for c in self.classes), default=0))
        parts = [[*map(self.codes.get, words_of(text), repeat(0)), *between] for text in texts]
        ends = np.cumsum([len(part) for part in parts])
        codes = np.fromiter(chain.from_iterable(parts), np.int64, int(ends[-1]) if parts else 0)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        longest = max((c.window for c in self.classes), default=0)
        padded = np.append(codes, np.zeros(max(longest, len(self.exact)), np.int64))
        for text, n, start, length in self._places(self.exact, padded, ends, every=False):
            first = start - (int(ends[text]) - len(parts[text]))
            best[text, len(self.words) + n] = first, first + length, 0
        for text, piece, at, _ in self._places(self.half, padded, ends, every=True):
            n, offset, _ = self.halves[piece]
            item, allowed, key = self.short[n], self.search.allowed(len(self.short[n])), (text, len(self.words) + n)
            begin, end, start = int(ends[text]) - len(parts[text]), int(ends[text]) - len(between), at - offset
            first = max(begin, start - allowed)
            distance, last = edit_distance_within(item, codes[first : min(end, start + len(item) + allowed)].tolist())
            if distance <= allowed and (key not in best or distance < best[key][2]):
                best[key] = max(start, begin) - begin, first - begin + last, distance
        rare = np.append(0, np.cumsum(self.rare[padded], dtype=np.int32))
        for c in self.classes:
            other = np.append(0, np.cumsum(~c.known[padded], dtype=np.int32))
            starts = np.flatnonzero(rare[c.window : len(codes) + c.window] - rare[: len(codes)] >= c.n_rare)
            starts = starts[other[starts + c.window] - other[starts] <= c.edits]
            if not len(starts):
                continue
            for start, n in self._collisions(c, padded, starts):
                item, allowed = self.words[n], self.search.allowed(len(self.words[n]))
                text = int(np.searchsorted(ends, start, "right"))
                begin, end = int(ends[text]) - len(parts[text]), int(ends[text]) - len(between)
                first = max(begin, start - allowed)
                part = codes[first : min(end, start + len(item) + allowed)].tolist()
                if len(self.bags[n].intersection(part)) < len(self.bags[n]) - allowed:
                    continue  # each edit takes away one word at most
                distance, last = edit_distance_within(item, part)
                if distance <= allowed and ((text, n) not in best or distance < best[text, n][2]):
                    best[text, n] = start - begin, first - begin + last, distance
        return [(text, self.ids[n], *place) for (text, n), place in sorted(best.items())]

    def _collisions(self, c: SizeClass, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Distinct (window start, item number) whose hashes agree for some walk."""
        keys = self.embedded(words, starts, c.window).ravel()
        low, high = np.searchsorted(c.keys, keys, "left"), np.searchsorted(c.keys, keys, "right")
        hit = np.flatnonzero(high > low)
        count = (high - low)[hit]
        place = np.repeat(low[hit], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.unique(np.repeat(starts[hit % len(starts)], count) * len(self.words) + c.items[place])
        return [divmod(pair, len(self.words)) for pair in pairs.tolist()]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, search: Search = Search()) -> DataFrame:
    """Returns doc_id, item_id, first_word, end_word and distance, one row per document row and item it holds.

    ``benchmark`` has item_id and text. The documents are read once per block of BLOCK_ITEMS items.
    Null texts and empty tables give no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, first_word int, end_word int, distance int"
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = spark.createDataFrame([], schema)
    for b in range(blocks):
        items = [tuple(r) for r in benchmark.where(block == b).select("item_id", "text").distinct().collect()]
        index = spark.sparkContext.broadcast(ItemIndex(items, search))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pydict()
                hits = [(rows["doc_id"][text], *place) for text, *place in index.value.find(rows["text"])]
                columns = list(zip(*hits, strict=True)) or [[]] * 5
                types = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()
                names = ["doc_id", "item_id", "first_word", "end_word", "distance"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found
