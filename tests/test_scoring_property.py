"""The Spark scorer against a brute-force restatement of the rule on random sentences."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodlens.functions.scoring import load_lexicon, score_text

LEXICON = {
    "good": ("polar", Decimal("0.75")), "bad": ("polar", Decimal("-0.5")), "great": ("polar", Decimal("1")),
    "not": ("negator", None), "never": ("negator", None), "very": ("amplifier", None),
    "hardly": ("deamplifier", None), "but": ("adversative", None),
}
VOCAB = list(LEXICON) + ["plane", "crew", "late", ",", ";", ":"]


def brute_force(tokens: list[str]) -> tuple[int, float]:
    """Score by the written rule: clause-bounded look-back of 5 words and look-ahead of 2."""
    clauses, current = [], []
    for t in tokens:
        if t in (",", ";", ":"):
            clauses.append(current)
            current = []
        else:
            current.append(t)
    clauses.append(current)
    words = sum(len(c) for c in clauses)
    total = Decimal(0)
    for clause in clauses:
        for i, w in enumerate(clause):
            kind, weight = LEXICON.get(w, (None, None))
            if kind != "polar":
                continue
            before, after = clause[max(0, i - 5):i], clause[i + 1:i + 3]
            kinds_b = [LEXICON.get(x, (None,))[0] for x in before]
            kinds_a = [LEXICON.get(x, (None,))[0] for x in after]
            n = (kinds_b + kinds_a).count("negator")
            a = (kinds_b + kinds_a).count("amplifier")
            d = (kinds_b + kinds_a).count("deamplifier")
            b, f = kinds_b.count("adversative"), kinds_a.count("adversative")
            odd = n % 2
            intensity = 1 + Decimal("0.8") * a * (1 - odd) - min(Decimal(1), Decimal("0.8") * (d + a * odd))
            total += weight * (1 - 2 * odd) * intensity * (1 + Decimal("0.25") * (b - f))
    if words == 0:
        return 0, 0.0
    return words, round(float(total) / math.sqrt(words), 9)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(VOCAB), min_size=0, max_size=14), min_size=1, max_size=30))
def test_scorer_matches_brute_force(spark, sentences):
    lex = load_lexicon(spark.createDataFrame([(t, w, k) for t, (k, w) in LEXICON.items()],
                                             "term string, weight decimal(6,3), kind string"))
    texts = [" ".join(tokens) for tokens in sentences]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (r.wc, r.score) for r in df.select("i", score_text(F.col("s"), lex).alias("r"))
           .select("i", F.col("r.word_count").alias("wc"), F.col("r.score").alias("score")).collect()}
    for i, tokens in enumerate(sentences):
        assert got[i] == brute_force(tokens), texts[i]
