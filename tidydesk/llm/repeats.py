"""Removes passages that an earlier document already has, found with suffix arrays.

Only strings that two documents share can be repeated. Every string of LENGTH bytes holds an anchor:
the short string in it whose hash is smallest. So the documents' anchors are compared first, packed by
part of the corpus and range of hashes, and only the surroundings of shared ones go on. Copies of whole texts and equal
surroundings are settled at once. Different ones with the same anchor are cut to what they have in
common with another and sorted together in a suffix array, where equal strings lie side by side.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import saved

#: Bytes of a repeated string, and of an anchor in it.
LENGTH = 50
ANCHOR = 20
#: Surroundings of one anchor that are sorted in one task; more are compared string by string.
SORTED_TOGETHER = 2000
#: Bytes of text in a part, and those whose anchors are compared in one group.
PART_BYTES = 4_000_000
RANGE_BYTES = 16_000_000
#: Bytes of a long text that are hashed at a time.
BLOCK_BYTES = 500_000
#: Rows handed to Spark at once.
BATCH_ROWS = 20_000


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in order, by linear grouping.

    Suffixes start in groups by first symbol. From the last group down, each suffix finds the nearest
    one before it in a lower group; that one's Lyndon prefix grows by the group's, once per suffix
    that found it, and it moves to a new group just above its own. The groups are then in order, and
    a suffix follows the order of the one that starts where its Lyndon prefix ends.
    """
    n = len(text)
    symbols = sorted(set(text))
    group = [0] * n
    members: list[list[int]] = [[] for _ in symbols]
    number = {symbol: g for g, symbol in enumerate(symbols)}
    for i, symbol in enumerate(text):
        group[i] = number[symbol]
        members[group[i]].append(i)
    size, below = [1] * len(symbols), list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    before = list(range(-1, n - 1))
    done = [False] * n
    prefix = [1] * n
    current, falling = len(symbols) - 1, []
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        falling.append(own)
        for i in own:
            done[i] = True
        found: dict[int, int] = {}
        for i in own:
            j = before[i]
            while j >= 0 and done[j]:
                j = before[j]
            k = i
            while before[k] != j and k > j:  # later searches take the short way
                before[k], k = j, before[k]
            if j >= 0:
                found[j] = found.get(j, 0) + 1
            prefix[i] = size[current]
        for times, same in groupby(sorted(found, key=found.get, reverse=True), found.get):
            new: dict[int, int] = {}
            for j in same:
                old = group[j]
                if old not in new:
                    new[old] = len(members)
                    members.append([])
                    size.append(size[old] + times * size[current])
                    upper = above[old]
                    below.append(old)
                    above.append(upper)
                    above[old] = new[old]
                    below[upper] = new[old]
                group[j] = new[old]
                members[new[old]].append(j)
        current = below[current]
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    for i in range(n):
        ending[i + prefix[i]].append(i)
    free, start = {}, 0
    for own in reversed(falling):
        if own:
            free[group[own[0]]] = start
            start += len(own)
    order = [-1] * n
    for place in range(-1, n):
        for i in ending[n if place < 0 else order[place]]:
            order[free[group[i]]] = i
            free[group[i]] += 1
    return order


def _hashes(text: bytes) -> np.ndarray:
    """Hash of the ANCHOR bytes from each position on, put together from the hashes of shorter strings."""
    single = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    total, covered, power, width, factor = None, 0, single, 1, 0x100000001B3
    while True:
        if ANCHOR & width:
            n = len(text) - covered - width + 1
            total = power if total is None else total[:n] * np.uint64(factor) + power[covered : covered + n]
            covered += width
        if covered == ANCHOR:
            break
        power = power[:-width] * np.uint64(factor) + power[width:]
        width, factor = 2 * width, factor * factor % 2**64
    total = (total ^ total >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ total >> np.uint64(32)


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, from windows that double in width."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of every string of ``length`` bytes; equal smallest hashes all count."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(text) >= BLOCK_BYTES + length:
        # Each string starts in one block; an anchor near its end can be found in two.
        found = [anchors(text[i : i + BLOCK_BYTES + length - 1], length) for i in range(0, len(text) - length + 1, BLOCK_BYTES)]
        at, first = np.unique(np.concatenate([i * BLOCK_BYTES + at for i, (at, _) in enumerate(found)]), return_index=True)
        return at, np.concatenate([hashes for _, hashes in found])[first]
    hashes, width = _hashes(text), length - ANCHOR + 1
    edge = np.zeros(width - 1, np.uint64)
    least = np.concatenate([edge, _over_windows(np.minimum, hashes, width), edge])
    at = np.flatnonzero(hashes == _over_windows(np.maximum, least, width))
    return at, hashes[at].view(np.int64)


def earliest(pieces: list[bytes], firsts: list[int], length: int) -> list[list[int]]:
    """For each piece, the first document that has each of its strings of ``length`` bytes.

    ``firsts`` has the first document of each whole piece.
    """
    text = [symbol for piece in pieces for symbol in (*(b + 1 for b in piece), 0)]
    joined = b"".join(piece + b"\0" for piece in pieces)
    owner = [(p, i) for p, piece in enumerate(pieces) for i in range(len(piece) + 1)]
    out = [[0] * (len(piece) - length + 1) for piece in pieces]
    inside = (i for i in suffix_array(text) if owner[i][1] + length <= len(pieces[owner[i][0]]))
    for _, same in groupby(inside, lambda i: joined[i : i + length]):
        places = [owner[i] for i in same]
        first = min(firsts[p] for p, _ in places)
        for p, i in places:
            out[p][i] = first
    return out


def _common(a: bytes, b: bytes, order: str) -> int:
    """How many bytes ``a`` and ``b`` share from their start (``little``) or up to their end (``big``)."""
    n = min(len(a), len(b))
    a, b = (a[:n], b[:n]) if order == "little" else (a[len(a) - n :], b[len(b) - n :])
    different = int.from_bytes(a, order) ^ int.from_bytes(b, order)
    return ((different & -different).bit_length() - 1) // 8 if different else n


def _reach(sides: list[bytes], order: str) -> list[int]:
    """For each of at least two strings, how much it has in common with the one most like it."""
    by_text = sorted(range(len(sides)), key=(lambda i: sides[i]) if order == "little" else (lambda i: sides[i][::-1]))
    shared = [0, *(_common(sides[i], sides[j], order) for i, j in zip(by_text, by_text[1:])), 0]
    reach = [0] * len(sides)
    for place, i in enumerate(by_text):
        reach[i] = max(shared[place], shared[place + 1])
    return reach


def repeated_starts(pieces: list[tuple[int, bytes]], docs: list[int], length: int) -> list[list[int]]:
    """For each piece of text around one anchor, the starts of its strings that a smaller document has.

    A piece is the anchor's place in it and its bytes, and ``docs`` has the document of each piece.
    """
    first: dict[tuple[int, bytes], int] = {}
    for piece, doc in zip(pieces, docs, strict=True):
        first[piece] = min(doc, first.get(piece, doc))
    starts: dict[tuple[int, bytes], list[int]] = {}
    if len(first) > 1:
        different = list(first)
        left = _reach([text[:at] for at, text in different], "big")
        right = _reach([text[at:] for at, text in different], "little")
        cut = [(piece, piece[0] - before, piece[1][piece[0] - before : piece[0] + after])
               for piece, before, after in zip(different, left, right, strict=True) if before + after >= length]
        firsts: dict[bytes, int] = {}
        for piece, _, text in cut:
            firsts[text] = min(first[piece], firsts.get(text, first[piece]))
        texts = list(firsts)
        if len(texts) > 1:
            lowest = dict(zip(texts, earliest(texts, list(firsts.values()), length), strict=True))
        else:
            lowest = {text: [doc] * (len(text) - length + 1) for text, doc in firsts.items()}
        for piece, start, text in cut:
            starts[piece] = [start + i for i, doc in enumerate(lowest[text]) if doc < first[piece]]
    return [list(range(len(piece[1]) - length + 1)) if doc > first[piece] else starts.get(piece, []) for piece, doc in zip(pieces, docs, strict=True)]


def _spans(starts: list[int], length: int) -> list[dict[str, int]]:
    """The byte ranges that strings at these starts cover, joined where they touch."""
    spans: list[dict[str, int]] = []
    for start in sorted(starts):
        if spans and start <= spans[-1]["stop"]:
            spans[-1]["stop"] = start + length
        else:
            spans.append({"start": start, "stop": start + length})
    return spans


LONG, BINARY = pa.int64(), pa.binary()
SPANS = pa.list_(pa.struct([("start", LONG), ("stop", LONG)]))
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def _packed(text: bytes) -> bytes:
    """A text for the way between tasks: its length and its compressed bytes."""
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""


def _in_parts(documents: DataFrame, length: int, ranges: int) -> DataFrame:
    """Rows of documents, numbered and in parts, and rows with the anchors of a part in one range of hashes.

    An anchor is listed once for a part, and twice if two documents there have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = row = TaskContext.get().partitionId() << 33
        size, found = 0, []

        def listed() -> pa.RecordBatch:
            every, times = np.unique(np.concatenate(found), return_counts=True)
            every = np.repeat(every, np.minimum(times, 2))
            of_range = (every.view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            order = np.argsort(of_range, kind="stable")
            numbers, begins = np.unique(of_range[order], return_index=True)
            packed = [a.tobytes() for a in np.split(every[order], begins[1:])] if len(every) else []
            none = pa.nulls(len(numbers))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(numbers), LONG), "row": none.cast(LONG), "doc_id": none.cast(LONG), "packed": none.cast(BINARY), "digest": none.cast(BINARY),
                "range": pa.array(numbers.astype(np.int64)), "anchors": pa.array(packed, BINARY)})

        for batch in batches:
            parts, packed, digests = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if doc_id is not None:
                    found.append(np.unique(anchors(data, length)[1]))
                parts.append(part)
                packed.append(_packed(data) if text.is_valid else None)
                digests.append(hashlib.sha256(data).digest() if len(data) >= length and doc_id is not None else None)
                size += len(data)
                if size >= PART_BYTES:
                    if found:
                        yield listed()
                    size, found, part = 0, [], part + 1
            none = pa.nulls(len(parts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(parts, LONG), "row": pa.array(range(row, row + len(parts)), LONG), "doc_id": batch["doc_id"],
                "packed": pa.array(packed, BINARY), "digest": pa.array(digests, BINARY), "range": none.cast(LONG), "anchors": none.cast(BINARY)})
            row += len(parts)
        if found:
            yield listed()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "part long, row long, doc_id long, packed binary, digest binary, range long, anchors binary")


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are in ``chosen``, a sorted array; it is not sorted anew for each call, as numpy's isin would."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _shared(listed: pa.Table) -> pa.Table:
    """Of one range of hashes, the anchors in each part that two documents have."""
    lists = [np.frombuffer(a, np.int64) for a in listed["anchors"].to_pylist()]
    every, times = np.unique(np.concatenate(lists), return_counts=True)
    often = every[times > 1]
    kept = [np.unique(own[_among(own, often)]).tobytes() for own in lists]
    return pa.table({"of_part": listed["part"], "anchors": pa.array(kept, BINARY)})


def find_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Returns doc_id, text and spans: the byte ranges (start, stop) covered by strings that an earlier document has.

    Earlier means a smaller doc_id. Null texts and texts under ``length`` bytes have no spans, nor do
    rows without doc_id, whose strings count for no other row either. Other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = saved(_in_parts(documents, length, size // RANGE_BYTES + 1), "parts")
    rows = parts.where("row is not null").select("part", "row", "doc_id", "packed")
    shared = parts.where("range is not null").select("part", "range", "anchors").groupBy("range").applyInArrow(_shared, "of_part long, anchors binary")
    # Rows whose whole text a smaller document has; grouped without the texts, and told to their parts.
    digests = parts.where("digest is not null").select("part", "row", "doc_id", "digest")
    smallest = digests.groupBy("digest").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest")).where("smallest < largest")
    copies = digests.join(smallest, "digest").where("smallest < doc_id").groupBy("part").agg(F.collect_list("row").alias("copies"))
    known = shared.withColumn("copies", F.lit(None).cast("array<long>")).unionByName(
        copies.select(F.col("part").alias("of_part"), F.lit(None).cast("binary").alias("anchors"), "copies"))

    def surroundings(texts: pa.Table, known: pa.Table) -> pa.Table:
        """Settles pieces that a smaller document of the part has, and passes on the others."""
        often = np.unique(np.frombuffer(b"".join(known["anchors"].drop_null().to_pylist()), np.int64))
        whole: list[tuple[int, list[dict[str, int]]]] = []
        settled: dict[int, list[int]] = defaultdict(list)
        open_pieces: dict[tuple[int, int, bytes], list[tuple[int, int]]] = {}
        documents_in_order = sorted(zip(texts["doc_id"].to_pylist(), texts["row"].to_pylist(), range(len(texts)), strict=True))
        number, reach = {}, length - ANCHOR
        copied = {row for rows in known["copies"].drop_null().to_pylist() for row in rows}
        for doc_id, row, i in documents_in_order:
            number[row] = doc_id
            text = _unpacked(texts["packed"][i].as_py())
            if row in copied:
                whole.append((row, [{"start": 0, "stop": len(text)}]))
                continue
            places, hashes = anchors(text, length)
            chosen = _among(hashes, often)
            for at, anchor in zip(places[chosen].tolist(), hashes[chosen].tolist(), strict=True):
                start = max(0, at - reach)
                piece = text[start : at + length]
                holders = open_pieces.setdefault((anchor, at - start, piece), [])
                if holders and number[holders[0][0]] < doc_id:
                    settled[row] += range(start, start + len(piece) - length + 1)
                else:
                    holders.append((row, start))
        going = [(*key, *holder) for key, holders in open_pieces.items() for holder in holders]
        anchor, lead, piece, row, start = zip(*going, strict=True) if going else [()] * 5
        whole += [(row, _spans(starts, length)) for row, starts in settled.items()]
        done, more = [None] * len(whole), [None] * len(going)
        return pa.table({
            "anchor": pa.array([*done, *anchor], LONG), "lead": pa.array([*done, *lead], LONG), "piece": pa.array([*done, *piece], BINARY),
            "doc_id": pa.array([*done, *(number[r] for r in row)], LONG), "row": pa.array([*(r for r, _ in whole), *row], LONG),
            "start": pa.array([*done, *start], LONG), "spans": pa.array([*(s for _, s in whole), *more], SPANS)})

    named = rows.where("doc_id is not null and packed is not null")
    around = saved(named.groupBy("part").cogroup(known.groupBy("of_part")).applyInArrow(
        surroundings, f"anchor long, lead long, piece binary, doc_id long, row long, start long, spans {SPANS_TYPE}"), "surroundings")
    pieces = around.where("anchor is not null").drop("spans")
    sizes = pieces.groupBy("anchor").count()
    crowded = saved(sizes.where(F.col("count") > SORTED_TOGETHER).select("anchor"), "crowded")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads the pieces in order of their anchors, which may go on in the next batch."""
        each = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out: list[tuple[int, list[dict]]] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"row": pa.array([r for r, _ in out], LONG), "spans": pa.array([s for _, s in out], SPANS)})

        for _, same in groupby(each, lambda row: row[0]):
            _, lead, piece, doc_id, row, start = zip(*same, strict=True)
            for r, s, found in zip(row, start, repeated_starts(list(zip(lead, piece, strict=True)), doc_id, length), strict=True):
                if found:
                    out.append((r, _spans([s + i for i in found], length)))
            if len(out) >= BATCH_ROWS:
                yield batch()
                out.clear()
        yield batch()

    sorted_together = pieces.join(crowded, "anchor", "left_anti").select("anchor", "lead", "piece", "doc_id", "row", "start")
    ordered = sorted_together.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"row long, spans {SPANS_TYPE}")
    strings = pieces.join(crowded, "anchor", "left_semi").select(
        "doc_id", "row", "start", F.posexplode(F.transform(F.sequence(F.lit(1), F.octet_length("piece") - length + 1), lambda i: F.substring("piece", i, length)))
    )
    lowest = strings.groupBy("col").agg(F.min("doc_id").alias("lowest"))
    place = F.col("start") + F.col("pos")
    compared = strings.join(lowest, "col").where("lowest < doc_id").select(
        "row", F.array(F.struct(place.alias("start"), (place + length).alias("stop"))).alias("spans"))
    settled = around.where("anchor is null").select("row", "spans")
    covered = settled.unionByName(ordered).unionByName(compared).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("found"))

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for found in batch["found"].to_pylist():
                own: list[dict[str, int]] = []
                for span in sorted(found or (), key=lambda s: s["start"]):
                    if own and span["start"] <= own[-1]["stop"]:
                        own[-1]["stop"] = max(own[-1]["stop"], span["stop"])
                    else:
                        own.append(span)
                spans.append(own)
            texts = [None if p is None else _unpacked(p) for p in batch["packed"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, BINARY).cast(pa.string()), "spans": pa.array(spans, SPANS)})

    return rows.join(covered, "row", "left").select("doc_id", "packed", "found").mapInArrow(join_spans, f"doc_id long, text string, spans {SPANS_TYPE}")


def without(text: str | None, spans: list[dict]) -> bytes:
    """The UTF-8 bytes of ``text`` outside of ``spans``."""
    data, at, parts = (text or "").encode(), 0, []
    for span in spans:
        parts.append(data[at : span["start"]])
        at = span["stop"]
    return b"".join([*parts, data[at:]])
