"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one integer
whose bit i is set when rule i fails. A policy is a versioned set of rules, so applying it, or
asking what a policy without one rule would keep, is a bitwise operation on the stored integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.common import WORD_BREAK

#: Insults, matched as whole words in any case. Words with a common harmless use, such as garbage or pig, are not among them.
ABUSIVE_WORDS = (
    "bastard", "cretin", "despicable", "disgusting", "filth", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
    "stupid", "worthless",
)


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition on the measurement columns; ``bit`` is its place in the mask, for good."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "short", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule(5, "shouting", "100 * n_capitals > 40 * word_chars"),
    # One insult in 100 words, or different ones that make up one in 1,000: a long text may quote a few.
    Rule(6, "abusive", "n_abusive > 0 and (100 * n_abusive >= n_words or n_insults > 1 and 1000 * n_abusive >= n_words)"),
)


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: 1 << rule.bit for rule in RULES}
        return sum(bits[name] for name in set(self.rules))


BASE_POLICY = Policy("base-1", ("short", "repeated_words"))
FULL_POLICY = Policy("full-2", tuple(rule.name for rule in RULES))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of three words found twice or more, from the words' hashes.

    Windows are compared by 64-bit hash. Sorting (hash, position) brings equal windows together;
    in order of position, each one then adds the words that the one before it did not cover.
    """
    windows = F.zip_with(
        F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b)),
        F.slice(hashes, 3, F.size(hashes)),
        lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)),
    )
    windows = F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(order: Column) -> Column:
        same = F.filter(
            order,
            lambda x, i: ((i > 0) & (F.get(order, i - 1)["h"] == x["h"])) | F.coalesce(F.get(order, i + 1)["h"] == x["h"], F.lit(False)),
        )
        at = F.array_sort(F.transform(same, lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            at, start, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"]
        )

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.element_at(F.transform(F.array(placed), covered), 1)).otherwise(0)


def measure(documents: DataFrame, *carried: str) -> DataFrame:
    """One row per document with its measurements and the ``carried`` columns; a null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    space = " \t\n\x0b\f\r"
    words = documents.select("doc_id", text.alias("text"), *carried).withColumn(
        "words", F.array_remove(F.split("text", f"{WORD_BREAK}+"), "")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, space, "")) > 0)
    insults = F.regexp_extract_all(F.lower("text"), F.lit(rf"\b({'|'.join(ABUSIVE_WORDS)})\b"))
    whole = F.length("text")
    measured = words.select(
        "doc_id", *carried,
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), space)).cast("long").alias("word_chars"),
        (whole - F.length(_without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        insults.alias("insults"),
    )
    return measured.select(
        "doc_id", *carried, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_capitals",
        F.size("insults").cast("long").alias("n_abusive"), F.size(F.array_distinct("insults")).cast("long").alias("n_insults"),
    )


def build_ledger(documents: DataFrame, *carried: str) -> DataFrame:
    """Measurements of each document and ``failures``, the mask of the rules it fails.

    Besides doc_id and text, only the ``carried`` columns are read, and returned as they are. Repeated rows stay repeated, and an empty table gives none.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)) for rule in RULES]
    return measure(documents, *carried).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those that only it removes.

    The ledger is first counted by mask, so the rules are compared over at most 2^rules rows.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = [r for r in RULES if r.name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules]))
    counted = masks.select("mask", "count", each.alias("r")).select("mask", "count", "r.*")
    return counted.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only_this"),
    ).withColumn("policy", F.lit(policy.version))


def filter_documents(documents: DataFrame, policy: Policy) -> DataFrame:
    """The rows of ``documents`` that pass ``policy``, all their columns unchanged."""
    whole = documents.select(F.col("doc_id"), F.col("text"), F.struct("*").alias("_row"))
    return build_ledger(whole, "_row").where(passes(policy)).select("_row.*")
