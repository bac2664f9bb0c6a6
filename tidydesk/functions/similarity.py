"""Token-set similarity between texts, written with Spark's array and higher-order functions.

score(x, y): split both texts on white space into token sets X and Y. An empty set scores 0. If
the sets share a token and one contains the other, the score is 100. Otherwise, with I the shared
tokens sorted and joined by single spaces, and A and B equal to I followed by each side's other
tokens sorted, the score is max(r(A, B), r(I, A), r(I, B)) where
r(s, t) = 200 * LCS(s, t) / (len(s) + len(t)) and LCS is the longest common character subsequence.

Because A and B share the prefix ``I + " "``, LCS(A, B) = len(I) + 1 + LCS(dx, dy) for the sorted
leftovers dx and dy, and LCS(I, A) = len(I); so one LCS of the leftovers is computed per pair.

Values that a loop body needs are computed once per pair and passed in as fields of a lambda
variable; an expression captured inside a lambda would be evaluated again on every iteration.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions.text import WHITESPACE_CLASS

# Longest text a single 64-bit word holds as a bit-parallel match mask.
WORD_BITS = 62


def token_set(c: Column) -> Column:
    """Distinct white-space separated tokens of a text (NULL for NULL)."""
    parts = F.split(c, rf"(?U){WHITESPACE_CLASS}+")
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def _chars(s: Column) -> Column:
    return F.regexp_extract_all(s, F.lit(r"(?s)(.)"), 1)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _one() -> Column:
    return F.lit(1).cast("bigint")


def _lcs_bits(p: Column) -> Column:
    """LCS length by the Allison-Dix bit-vector recurrence; ``p.t`` holds at most 62 characters.

    With M(c) the bit mask of positions of c in t, V starts all ones and for each character c of s
    U = V & M(c), V = (V + U) | (V - U). The LCS is the count of zero bits among the low len(t)
    bits. The masks of t's distinct characters are built once, as a small map.
    """
    n = p["n"]

    def prep(q):
        tc = q["tc"]
        keys = F.array_distinct(tc)
        masks = F.transform(
            keys,
            lambda k: F.aggregate(
                F.sequence(F.lit(0), n - 1),
                F.lit(0).cast("bigint"),
                lambda acc, j: acc.bitwiseOR(
                    F.when(F.element_at(tc, j + 1) == k, F.call_function("shiftleft", _one(), j)).otherwise(F.lit(0).cast("bigint"))
                ),
            ),
        )
        return F.map_from_arrays(keys, masks)

    def step(v, ch, table):
        u = v.bitwiseAND(F.coalesce(F.try_element_at(table, ch), F.lit(0).cast("bigint")))
        return (v + u).bitwiseOR(v - u)

    def run(q):
        return _let(prep(q), lambda table: F.aggregate(q["sc"], F.lit(-1).cast("bigint"), lambda v, ch: step(v, ch, table)))

    v = run(p)
    low = F.call_function("shiftleft", _one(), n) - 1
    return n - F.bit_count(v.bitwiseAND(low))


def _lcs_table(p: Column) -> Column:
    """LCS length by the dynamic-programming table, one row of len(t) + 1 cells per character of s."""
    n = p["n"]
    tc = p["tc"]

    def row(prev, ch):
        return F.aggregate(
            F.sequence(F.lit(1), n),
            F.array(F.lit(0)),
            lambda cur, j: F.concat(
                cur,
                F.array(
                    F.when(F.element_at(tc, j) == ch, F.element_at(prev, j) + 1).otherwise(
                        F.greatest(F.element_at(cur, j), F.element_at(prev, j + 1))
                    )
                ),
            ),
        )

    final = F.aggregate(p["sc"], F.array_repeat(F.lit(0), n + 1), row)
    return F.element_at(final, n + 1)


def _lcs_pair(a: Column, b: Column) -> Column:
    """Struct of the longer text's characters ``sc``, the shorter's ``tc`` and its length ``n``."""
    la, lb = F.length(a), F.length(b)
    short = F.when(la <= lb, a).otherwise(b)
    long_ = F.when(la <= lb, b).otherwise(a)
    return F.struct(_chars(long_).alias("sc"), _chars(short).alias("tc"), F.least(la, lb).alias("n"))


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two texts (case-sensitive, by character)."""
    return _let(
        _lcs_pair(a, b),
        lambda p: F.when(p["n"] == 0, F.lit(0))
        .when(p["n"] <= WORD_BITS, _lcs_bits(p))
        .otherwise(_lcs_table(p)),
    )


def _score_parts(x_tokens: Column, y_tokens: Column) -> Column:
    inter = F.array_sort(F.array_intersect(x_tokens, y_tokens))
    dx = F.array_join(F.array_sort(F.array_except(x_tokens, y_tokens)), " ")
    dy = F.array_join(F.array_sort(F.array_except(y_tokens, x_tokens)), " ")
    return F.struct(
        F.size(x_tokens).alias("nx"),
        F.size(y_tokens).alias("ny"),
        F.size(inter).alias("ni"),
        F.length(F.array_join(inter, " ")).alias("sect"),
        dx.alias("dx"),
        dy.alias("dy"),
    )


def _score(s: Column) -> Column:
    prefix = F.when(s["ni"] > 0, s["sect"] + 1).otherwise(F.lit(0))
    len_a = prefix + F.length(s["dx"])
    len_b = prefix + F.length(s["dy"])
    r_ab = F.lit(200.0) * (prefix + lcs_length(s["dx"], s["dy"])) / (len_a + len_b)
    r_ia = F.lit(200.0) * s["sect"] / (s["sect"] + len_a)
    r_ib = F.lit(200.0) * s["sect"] / (s["sect"] + len_b)
    return (
        F.when((s["nx"] == 0) | (s["ny"] == 0), F.lit(0.0))
        .when((s["ni"] > 0) & ((s["ni"] == s["nx"]) | (s["ni"] == s["ny"])), F.lit(100.0))
        .otherwise(F.greatest(r_ab, r_ia, r_ib))
    )


def token_set_ratio(x_tokens: Column, y_tokens: Column) -> Column:
    """Similarity score from 0 to 100 of two token sets (see module docstring)."""
    return _let(_score_parts(x_tokens, y_tokens), _score)


def best_match(text: Column, choices: Sequence[tuple[int, str]]) -> Column:
    """Struct(score, negPos, name) of the best-scoring choice; ties go to the smallest position.

    ``choices`` are (position, name) pairs. They are one array value, so the expression is equally
    small for any number of them; every choice is scored inside one ``transform``.
    """
    if not choices:
        return F.struct(F.lit(-1.0).alias("score"), F.lit(None).cast("int").alias("negPos"), F.lit(None).cast("string").alias("name"))
    values = [{"negPos": -pos, "name": name, "tokens": list(dict.fromkeys(name.split()))} for pos, name in sorted(choices)]
    literal = F.from_json(F.lit(json.dumps(values)), "array<struct<negPos: int, name: string, tokens: array<string>>>")

    def per_text(xt):
        scored = F.transform(
            literal,
            lambda c: F.struct(token_set_ratio(xt, c["tokens"]).alias("score"), c["negPos"].alias("negPos"), c["name"].alias("name")),
        )
        # Structs compare field by field: highest score first, then the smallest position.
        return F.array_max(scored)

    return _let(token_set(text), per_text)
