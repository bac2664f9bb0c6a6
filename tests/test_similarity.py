"""Region similarity: Spark expressions against a brute-force Python version of the score."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidydesk.functions.similarity import best_match, lcs_length, token_set, token_set_ratio

# A valid-region list made up for these tests; some names contain others.
REGIONS = ["Marlow Region", "Greater Tenby Region", "North Norrick Region", "Norrick Region", "Sella Region"]


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(cur[j - 1], prev[j]))
        prev = cur
    return prev[-1]


def ratio(s: str, t: str) -> float:
    return 0.0 if not s and not t else 200.0 * lcs(s, t) / (len(s) + len(t))


def brute_score(x: str, y: str) -> float:
    X, Y = set(x.split()), set(y.split())
    if not X or not Y:
        return 0.0
    inter = X & Y
    if inter and (not (X - Y) or not (Y - X)):
        return 100.0
    i = " ".join(sorted(inter))
    a = " ".join(sorted(inter) + sorted(X - Y))
    b = " ".join(sorted(inter) + sorted(Y - X))
    return max(ratio(a, b), ratio(i, a), ratio(i, b))


def brute_best(x: str | None, threshold: float = 80.0):
    if x is None:
        return None
    best = max(range(len(REGIONS)), key=lambda k: (brute_score(x, REGIONS[k]), -k))
    score = brute_score(x, REGIONS[best])
    return REGIONS[best] if score >= threshold else "Unknown", score


CASES = [
    ("Marlow", "Marlow Region", 100.0), ("Tenby", "Greater Tenby Region", 100.0), ("Region", "Marlow Region", 100.0),
    ("Marlw Region", "Marlow Region", 96.0), ("", "Unknown", 0.0), ("Norrick", "North Norrick Region", 100.0),
    ("North Norrick Region", "North Norrick Region", 100.0), ("Norrick Region", "North Norrick Region", 100.0),
]


def _best(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    names = list(enumerate(REGIONS))
    out = df.select("i", best_match(F.col("x"), names).alias("b")).orderBy("i").collect()
    return [(r.b["name"] if r.b["score"] >= 80 else "Unknown", r.b["score"]) for r in out]


def test_documented_cases(spark):
    got = _best(spark, [c[0] for c in CASES])
    for (text, region, score), (g_region, g_score) in zip(CASES, got):
        assert g_region == region, text
        assert round(g_score, 2) == score, text


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="AaBbEeNnRrOoGgiI tx", max_size=30), min_size=1, max_size=8))
def test_matches_brute_force(spark, texts):
    got = _best(spark, texts)
    for text, (region, score) in zip(texts, got):
        want_region, want_score = brute_best(text)
        assert region == want_region
        assert abs(score - want_score) < 1e-9


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abcab xyz", max_size=90), st.text(alphabet="abcxy", max_size=80)), min_size=1, max_size=6))
def test_lcs_long_and_short(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(lcs_length(F.col("a"), F.col("b"))).collect()]
    assert got == [lcs(a, b) for a, b in pairs]


def test_token_set_ratio_columns(spark):
    df = spark.createDataFrame([("Seller Region", "Sella Region")], "x string, y string")
    (score,) = df.select(token_set_ratio(token_set(F.col("x")), token_set(F.col("y")))).first()
    assert score == brute_score("Seller Region", "Sella Region")


def test_any_number_of_names(spark):
    from tidydesk.operators.regions import correct_regions

    # Names made up for this test, more than an expression of their own each could hold.
    names = [(i, f"Quarter{i:04d} District{i % 7}") for i in range(5000)]
    texts = spark.createDataFrame([("quarter4321  district2",), ("Quarter0007 Distrct0",), ("Elsewhere",), (None,)], "region string")
    got = {r.rawRegion: r.region for r in correct_regions(texts, names).collect()}
    assert got == {"quarter4321  district2": names[4321][1], "Quarter0007 Distrct0": names[7][1], "Elsewhere": "Unknown", None: "Unknown"}
