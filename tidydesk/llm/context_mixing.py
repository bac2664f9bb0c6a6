"""Language-model scores by logistic context mixing.

A text is its lower-cased words, each ended by a space, and one more space. It is coded in sequence, bit by
bit. Several contexts (the last one, two and four bytes, the word so far, and that with the one or two words
before it) each predict the next bit from how often it was 0 or 1 there in the corpus. A gate chosen by the
longest known context picks the weights that combine these predictions, and a last table refines the result
by how it turned out before.

The counts are a table keyed by the context's hash, so they grow with the corpus. Each part of the texts is
joined with the counts of its own contexts. While the weights are fitted, a text doesn't count for itself.
Then every text is scored with the same counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import lower_words, saved

#: Lengths of the contexts that are plain bytes; three contexts of whole words follow them.
BYTES = (1, 2, 4)
ORDERS = len(BYTES) + 3
#: The longest known context, and whether it was met once, two or three times, or more often.
GATES = 3 * ORDERS
#: Times that the mixing weights are improved over all texts that are learned from.
ROUNDS = 3
#: Bytes of text whose words are indexed together.
BLOCK_BYTES = 16_000_000
#: Bytes of text that are joined with the counts of their contexts together.
PART_BYTES = 500_000
#: Rows handed to Spark at once.
BATCH_ROWS = 500_000


def _hash(x: np.ndarray) -> np.ndarray:
    for factor in (0x9E3779B97F4A7C15, 0xC4CEB9FE1A85EC53):
        x = x * np.uint64(factor)
        x = x ^ x >> np.uint64(32)
    return x


def spelled(text: str | None) -> bytes:
    """The bytes that are coded for a text."""
    return b"".join(word + b" " for word in [*lower_words(text), b""])


class Coded:
    """The bytes of several spelled texts in a row, with the hash (56 bits) of each context at each byte."""

    def __init__(self, texts: list[bytes]):
        joined = b"".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.byte = np.frombuffer(joined, np.uint8).astype(np.uint64)
        self.text = np.repeat(np.arange(len(texts)), lengths)
        everywhere = np.arange(len(joined))
        at = everywhere - (np.cumsum(lengths) - lengths)[self.text]
        # The bytes of the word so far, as a polynomial hash taken from running sums.
        is_end = self.byte == 32
        ends = np.flatnonzero(is_end)
        word, first = np.cumsum(is_end) - is_end, np.append(0, ends + 1)
        in_word = everywhere - first[word]
        powers = np.cumprod(np.append(np.uint64(1), np.full(int(in_word.max(initial=0)), 0x100000001B3, np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum((self.byte + np.uint64(1)) * powers[in_word]))
        so_far = _hash((sums[:-1] - sums[first[word]]) ^ in_word.astype(np.uint64) << np.uint64(40))
        contexts, last = [], np.zeros(len(joined), np.uint64)
        for back in range(1, max(BYTES) + 1):
            before = np.append(np.zeros(back, np.uint64), self.byte)[: len(joined)] + np.uint64(1)
            last = last << np.uint64(9) | np.where(at >= back, before, np.uint64(0))
            if back in BYTES:
                contexts.append(last)
        # The words before, none at the start of a text.
        starts = at[first[: len(ends)]] == 0
        one = np.where(starts, np.uint64(0), np.append(np.uint64(0), so_far[ends])[: len(ends)])
        two = np.where(starts, np.uint64(0), np.append(np.uint64(0), one)[: len(ends)])
        one, two = _hash(one + np.uint64(1)), _hash(_hash(two + np.uint64(2)) ^ one)
        contexts += [so_far, so_far + one[word], so_far + two[word]]
        self.contexts = [_hash(_hash(c) + np.uint64(i)) >> np.uint64(8) for i, c in enumerate(contexts)]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Each different context with the byte that follows it in its lowest 8 bits, and how often they meet."""
        return np.unique(np.concatenate([c << np.uint64(8) | self.byte for c in self.contexts]), return_counts=True)


class Counts:
    """How often each byte followed each context, for the contexts of some texts."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.times = np.append(0, np.cumsum(times[order]))

    def with_single(self, coded: Coded) -> Counts:
        """These counts and those of contexts met once, which a text in ``coded`` that was learned from has itself."""
        keys, times = coded.keys()
        new = ~np.isin(keys >> np.uint64(8), self.keys >> np.uint64(8))
        return Counts(np.concatenate([self.keys, keys[new]]), np.concatenate([np.diff(self.times), times[new]]))

    def bits(self, coded: Coded, own: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of a byte: the bits, the bits before them in the byte, and by order how often a 0 and a 1 were met.

        ``own`` occurrences of the bit itself are left out. The keys that agree with a byte's context and its bits
        so far are neighbours, and each further bit splits them in two.
        """
        low, high = [], []
        for context in coded.contexts:
            different, place = np.unique(context, return_inverse=True)
            low.append(np.searchsorted(self.keys, different << np.uint64(8))[place])
            high.append(np.searchsorted(self.keys, different << np.uint64(8) | np.uint64(255), "right")[place])
        low, high = np.stack(low), np.stack(high)
        below, above = self.times[low], self.times[high]
        for k in range(7, -1, -1):
            bit = (coded.byte >> np.uint64(k) & np.uint64(1)).astype(np.int64)
            zeros = np.append(0, np.cumsum(self.keys >> np.uint64(k) & np.uint64(1) == 0))
            split = low + zeros[high] - zeros[low]
            middle = self.times[split]
            met = np.stack([middle - below, above - middle], axis=-1)
            if own:
                met[:, np.arange(len(bit)), bit] = np.maximum(met[:, np.arange(len(bit)), bit] - own, 0)
            yield bit, ((np.uint64(0x100) | coded.byte) >> np.uint64(k + 1)).astype(np.int64), met
            low, high = np.where(bit == 1, split, low), np.where(bit == 1, high, split)
            below, above = np.where(bit == 1, middle, below), np.where(bit == 1, above, middle)


def _usual() -> np.ndarray:
    """Probability of a 1 at each step of the mixed log odds, from -16 to 16."""
    return 1 / (1 + np.exp(-np.arange(-32, 33) / 2))


@dataclass
class Mixer:
    """``weights`` and ``refined`` are fitted on sums over all texts that are learned from."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, ORDERS), 0.3))
    refined: np.ndarray = field(default_factory=lambda: np.tile(_usual(), 256))

    def mix(self, met: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each context's log odds of a 1, the gate, and the mixed log odds."""
        odds = np.log((met[..., 1] + 0.3) / (met[..., 0] + 0.3))
        total = met.sum(axis=-1)
        longest = np.maximum(ORDERS - 1 - np.argmax(total[::-1] > 0, axis=0), 0) * (total > 0).any(axis=0)
        often = total[longest, np.arange(total.shape[1])]
        gate = 3 * longest + (often > 1) + (often > 3)
        return odds, gate, np.clip((self.weights[gate].T * odds).sum(axis=0), -16, 16)

    @staticmethod
    def _place(node: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return 65 * node + np.rint(2 * mixed).astype(np.int64) + 32

    def slopes(self, coded: Coded, counts: Counts) -> np.ndarray:
        """By gate, the slope of the log likelihood along each weight and its curvature along each pair of them."""
        sums = np.zeros((GATES, ORDERS, 1 + ORDERS))
        for bit, _, met in counts.bits(coded, own=1):
            odds, gate, mixed = self.mix(met)
            one = 1 / (1 + np.exp(-mixed))
            for g in np.unique(gate):
                x, p = odds[:, gate == g], one[gate == g]
                sums[g, :, 0] += x @ (bit[gate == g] - p)
                sums[g, :, 1:] += x * (p * (1 - p)) @ x.T
        return sums.ravel()

    def climb(self, sums: np.ndarray) -> None:
        """Newton's step for each gate's weights, at most 1 long; gates without bits keep theirs."""
        for g, part in enumerate(sums.reshape(GATES, ORDERS, 1 + ORDERS)):
            step = np.linalg.solve(part[:, 1:] + np.eye(ORDERS), part[:, 0])
            self.weights[g] += step / max(1, np.linalg.norm(step))

    def outcomes(self, coded: Coded, counts: Counts) -> np.ndarray:
        """How often a 0 and a 1 came, by the bits before it in the byte and the mixed log odds."""
        sums = np.zeros(2 * 256 * 65)
        for bit, node, met in counts.bits(coded, own=1):
            sums += np.bincount(2 * self._place(node, self.mix(met)[2]) + bit, minlength=len(sums))
        return sums

    def refine(self, sums: np.ndarray) -> None:
        met = sums.reshape(-1, 2)
        self.refined = (met[:, 1] + 20 * np.tile(_usual(), 256)) / (met.sum(axis=1) + 20)

    def score(self, coded: Coded, counts: Counts) -> np.ndarray:
        """log10 of each text's probability, its end included; the probabilities of all texts add up to at most 1."""
        total = np.zeros(int(coded.text.max(initial=-1)) + 1)
        for bit, node, met in counts.bits(coded, own=0):
            mixed = self.mix(met)[2]
            one = np.clip((1 / (1 + np.exp(-mixed)) + self.refined[self._place(node, mixed)]) / 2, 1e-6, 1 - 1e-6)
            total += np.bincount(coded.text, np.log10(np.where(bit == 1, one, 1 - one)), len(total))
        return total


def _index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: a row per document with its words as numbers, and one per word of the block."""
    block = TaskContext.get().partitionId() << 32

    def rows(texts: list, held: list, ids: list) -> pa.RecordBatch:
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        coded = [np.fromiter(map(number.__getitem__, [*lower_words(text), b""]), np.uint32) for text in texts]
        learned = [c for c, h in zip(coded, held, strict=True) if not h]
        times = np.bincount(np.concatenate(learned) if learned else np.zeros(0, int), minlength=len(number))
        documents, n = len(texts), len(number)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([block] * (documents + n), pa.int64()),
            "doc_id": pa.array([*ids, *[None] * n], pa.int64()), "held_out": pa.array([*held, *[None] * n], pa.bool_()),
            "words": pa.array([*(c.tobytes() for c in coded), *[None] * n], pa.binary()),
            "place": pa.array([*range(documents), *[None] * n], pa.int32()),
            "spelled": pa.array([*map(spelled, texts), *[None] * n], pa.binary()),
            "number": pa.array([*[None] * documents, *range(n)], pa.int32()),
            "word": pa.array([*[None] * documents, *number], pa.binary()),
            "times": pa.array([*[None] * documents, *times.tolist()], pa.int64()),
        })

    for batch in batches:
        columns = batch.to_pydict()
        first, size = 0, 0
        for i, text in enumerate(columns["text"], 1):
            size += len(text or "")
            if size > BLOCK_BYTES or i == batch.num_rows:
                yield rows(columns["text"][first:i], columns["held_out"][first:i], columns["doc_id"][first:i])
                first, size, block = i, 0, block + 1


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in parts of about PART_BYTES, those that are learned from apart from the held-out ones."""
    part = TaskContext.get().partitionId() << 32
    waiting: dict[bool, list[dict]] = {False: [], True: []}
    size = {False: 0, True: 0}

    def row(held_out: bool) -> pa.RecordBatch:
        texts = waiting[held_out]
        columns = {name: pa.array([[t[name] for t in texts]], pa.list_(kind)) for name, kind in (("block", pa.int64()), ("place", pa.int32()), ("spelled", pa.binary()))}
        waiting[held_out], size[held_out] = [], 0
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "held_out": [held_out], **columns})

    for batch in batches:
        for text in batch.to_pylist():
            held_out = text["held_out"]
            waiting[held_out].append(text)
            size[held_out] += len(text["spelled"])
            if size[held_out] > PART_BYTES:
                yield row(held_out)
                part += 1
    for held_out in waiting:
        if waiting[held_out]:
            yield row(held_out)
            part += 1


def _in_batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(next(iter(columns.values()))), BATCH_ROWS):
        yield pa.RecordBatch.from_pydict({name: pa.array(column[i : i + BATCH_ROWS]) for name, column in columns.items()})


def _with_counts(parts: DataFrame) -> DataFrame:
    """Adds to each part the counts of its contexts, over all texts that are learned from.

    A context met once goes to held-out parts alone: a text that is learned from has it itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch["spelled"].to_pylist():
                keys, times = Coded(texts).keys()
                yield from _in_batches(context=(keys >> np.uint64(8)).view(np.int64), key=keys.view(np.int64), times=times)

    def need(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held_out, texts in zip(*(batch[c].to_pylist() for c in ("part", "held_out", "spelled")), strict=True):
                contexts = np.unique(np.concatenate(Coded(texts).contexts)).view(np.int64)
                yield from _in_batches(of_part=np.full(len(contexts), part), least=np.full(len(contexts), 1 if held_out else 2), context=contexts)

    def pack(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = known["found"].combine_chunks().flatten()
        return texts.append_column("keys", pa.array([found.field("key").to_numpy().tobytes()], pa.binary())).append_column(
            "times", pa.array([found.field("times").to_numpy().tobytes()], pa.binary()))

    learned = parts.where("not held_out").select("spelled").mapInArrow(count, "context long, key long, times long")
    counts = learned.repartition("context").groupBy("context", "key").agg(F.sum("times").alias("times")).groupBy("context").agg(
        F.sum("times").alias("total"), F.collect_list(F.struct("key", "times")).alias("found"))
    needed = parts.select("part", "held_out", "spelled").mapInArrow(need, "of_part long, least long, context long")
    known = needed.join(counts, "context").where("total >= least").select("of_part", "found")
    schema = "part long, held_out boolean, block array<long>, place array<int>, spelled array<binary>, keys binary, times binary"
    return parts.groupBy("part").cogroup(known.groupBy("of_part")).applyInArrow(pack, schema)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Coded, Counts]]:
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1).to_pylist()[0]
            yield part, Coded(part["spelled"]), Counts(np.frombuffer(part["keys"], np.uint64), np.frombuffer(part["times"], np.int64))


def _fit(parts: DataFrame) -> Mixer:
    """Fit the weights, then the refinement, on all texts that are learned from; tasks return sums only."""
    mixer = Mixer()

    def added_up(name: str, length: int) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(length)
            for _, coded, counts in _read(batches):
                total += getattr(mixer, name)(coded, counts)
            at = np.flatnonzero(total)
            yield from _in_batches(at=at, value=total[at])

        sums = np.zeros(length)
        for row in parts.where("not held_out").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            sums[row["at"]] = row["value"]
        return sums

    for _ in range(ROUNDS):
        mixer.climb(added_up("slopes", GATES * ORDERS * (1 + ORDERS)))
    mixer.refine(added_up("outcomes", 2 * 256 * 65))
    return mixer


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every text, learning from those whose crc32(doc_id as text) mod 7 is not 2.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word counts with one added),
    score (the mixing model's log10 probability of the text) and bits_per_byte. A text's tokens are its
    lower-cased words and one end, so null and empty texts have one token. Rows without doc_id are
    learned from. An empty table gives no rows. Other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    schema = "block long, doc_id long, held_out boolean, words binary, place int, spelled binary, number int, word binary, times long"
    indexed = saved(texts.mapInArrow(_index_words, schema), "indexed")
    block_words = indexed.where("word is not null").select("block", "number", "word", "times")
    vocabulary = saved(block_words.groupBy("word").agg(F.sum("times").alias("times")), "vocabulary")
    tokens, distinct = vocabulary.where("times > 0").agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    def add_up(docs: pa.Table, words: pa.Table) -> pa.Table:
        times = words["times"].to_numpy()[np.argsort(words["number"].to_numpy())]
        base = np.log10((times + 1) / (tokens + distinct + 1))
        coded = [np.frombuffer(w, np.uint32) for w in docs["words"].to_pylist()]
        return pa.table({
            "block": docs["of_block"], "place": docs["place"], "doc_id": docs["doc_id"], "held_out": docs["held_out"],
            "n_tokens": pa.array([len(c) for c in coded], pa.int64()), "n_known": pa.array([int((times[c] > 0).sum()) for c in coded], pa.int64()),
            "train_tokens": np.full(len(coded), tokens, np.int64), "base_score": pa.array([base[c].sum() for c in coded], pa.float64()),
        })

    docs = indexed.where("word is null").select(F.col("block").alias("of_block"), "place", "doc_id", "held_out", "words")
    per_block = block_words.select("block", "number", "word").join(vocabulary, "word").select("block", "number", "times")
    out = "block long, place int, doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double"
    base = docs.groupBy("of_block").cogroup(per_block.groupBy("block")).applyInArrow(add_up, out)

    parts = saved(indexed.where("word is null").select("block", "place", "held_out", "spelled").mapInArrow(
        _parts, "part long, held_out boolean, block array<long>, place array<int>, spelled array<binary>"), "parts")
    parts = saved(_with_counts(parts), "counted-parts")
    mixer = _fit(parts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, coded, counts in _read(batches):
            scores = mixer.score(coded, counts if part["held_out"] else counts.with_single(coded))
            bits = -scores / np.log10(2) / np.bincount(coded.text)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(part["block"], pa.int64()), "place": pa.array(part["place"], pa.int32()), "score": scores, "bits_per_byte": bits})

    scored = parts.mapInArrow(score, "block long, place int, score double, bits_per_byte double")
    return base.join(scored, ["block", "place"]).drop("block", "place")
