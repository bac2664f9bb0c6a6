"""Groups spelling variants: words that differ by one letter, led by the most frequent spelling.

Words are put into cells by how many letters of each of five letter sets they have. One inserted or
deleted letter changes one of these counts by one, a replaced letter moves one from a set to
another, so only neighbouring cells are compared. Within a pair of cells, NumPy products of
letter-count blocks give all squared distances at once. Pairs at a distance of two at most are
then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import saved

#: A word: a run of letters of the Latin-1 set.
RUN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent a spelling must be to lead another one.
LEAD = 2
#: Sets of letters of about equal frequency; all other letters are counted by what is left of the length.
LETTER_SETS = ("enbx", "auhgj", "irckwz", "sdmvq")
#: Words in one block of letter counts.
BLOCK = 1024
#: Pairs that a task hands on at once.
PAIRS = 20_000


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Returns word and n for all words of all texts, with A-Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    words = documents.select(F.explode(F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(RUN), 0)).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _cell() -> Column:
    counts = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_SETS]
    return F.array(*counts, F.length("word") - sum(counts[1:], counts[0]))


def _neighbours(cell: Column) -> Column:
    """The cell itself, those with one more letter, and those with a letter of a later set for one of an earlier set."""
    n = len(LETTER_SETS) + 1
    steps = [[0] * n, *([int(i == more) for i in range(n)] for more in range(n))]
    steps += [[int(i == more) - int(i == less) for i in range(n)] for less, more in permutations(range(n), 2) if less < more]
    moved = [F.array(*[cell[i] + step if step else cell[i] for i, step in enumerate(change)]) for change in steps]
    return F.filter(F.array(*moved), lambda c: F.array_min(c) >= 0)


def _letters(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words in the list and their letters as rows of bytes, per length."""
    lengths = np.array([len(word) for word in words])
    found = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        text = "".join(words[i] for i in at).encode("latin-1")
        found.append((at, np.frombuffer(text, np.uint8).reshape(len(at), length)))
    return found


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    rows, length = letters.shape
    cells = np.arange(rows)[:, None] * 256 + letters
    # Squares of counts stay exact in single precision up to 4,096 letters.
    return np.bincount(cells.ravel(), minlength=rows * 256).reshape(rows, 256).astype(np.float32 if length < 4096 else np.float64)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter replaced or, if longer, inserted."""
    length = short.shape[1]
    if length == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``words``, in ``others``) of all pairs that differ by exactly one edit."""
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for at, a in _letters(words):
        for to, b in _letters(others):
            if abs(a.shape[1] - b.shape[1]) > 1:
                continue
            x, y = _letter_counts(a), _letter_counts(b)
            used = x.any(axis=0) | y.any(axis=0)
            x, y = x[:, used], y[:, used]
            distances = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
            i, j = np.nonzero(distances <= 2)
            edits = _one_edit(a[i], b[j]) if a.shape[1] <= b.shape[1] else _one_edit(b[j], a[i])
            left.append(at[i[edits]])
            right.append(to[j[edits]])
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame) -> DataFrame:
    """Returns word, near and near_n for all pairs of ``words`` (word, n) one edit apart, each pair both ways."""
    placed = saved(words.withColumn("cell", _cell()), "words")
    # Large cells are dealt into blocks by a hash of the word.
    blocks = saved(placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cells")
    dealt = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    block = saved(dealt.groupBy("cell", "block").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")), "blocks")

    # Each block visits every block of the neighbouring cells. In its own cell it meets later blocks and itself.
    visits = block.select(F.col("cell").alias("home"), F.col("block").alias("home_block"), F.col("words").alias("visitors"),
                          F.col("counts").alias("visitor_counts"), F.explode(_neighbours(F.col("cell"))).alias("cell"))
    visits = visits.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    visits = visits.where("home <> cell or home_block <= block")
    met = visits.join(block, ["cell", "block"]).select("visitors", "visitor_counts", "words", "counts", F.expr("home = cell and home_block = block").alias("itself"))

    def rows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, near, near_n = (np.concatenate(column) for column in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(near_n, pa.int64())], ["word", "near", "near_n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for visitors, visitor_counts, words, counts, itself in zip(*batch.columns, strict=True):
                visitors, words = visitors.as_py(), words.as_py()
                i, j = near_pairs(visitors, words)
                if not len(i):
                    continue
                a, n = np.array(visitors, object)[i], visitor_counts.values.to_numpy()[i]
                b, m = np.array(words, object)[j], counts.values.to_numpy()[j]
                # A block compared with itself has each pair both ways already.
                found += [(a, b, m)] if itself.as_py() else [(a, b, m), (b, a, n)]
                size += len(i)
                if size > PAIRS:
                    yield rows(found)
                    found, size = [], 0
        if found:
            yield rows(found)

    return met.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Returns word and root: where the chain of forms ends. Every step at least doubles n, so there are no circles."""
    steps = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        doubled = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = doubled.select("word", "root")
        if doubled.where("moved").isEmpty():
            return steps


def group_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """Returns word, form, root, n, n_near and form_n for the words of all texts.

    A word's form is its most frequent near word (one letter inserted, deleted or replaced), the
    smallest of equals, if that is at least ``lead`` times as frequent; else null. Its root is the
    end of the chain of forms, itself without a form. Null texts have no words and an empty table
    no rows. Repeated rows count each time. Only the column text is read.
    """
    words = saved(word_counts(documents, min_letters, min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = F.coalesce(-F.col("best.order") >= lead * F.col("n"), F.lit(False))
    found = words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.order")).alias("form_n"),
    )
    found = saved(found, "variants")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
