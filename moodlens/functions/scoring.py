"""Lexicon scoring with contextual valence shifters, as Column expressions.

A sentence is scored from its scoring tokens. Each polar word contributes its
lexicon weight, adjusted by the shifters among the (up to) five words before and
two words after it inside its clause (clause marks ',' ';' ':' end a clause):

    odd          = negators mod 2
    intensity    = 1 + 0.8*amplifiers*(1 - odd) - min(1, 0.8*(deamplifiers + amplifiers*odd))
    contribution = weight * (1 - 2*odd) * intensity * (1 + 0.25*(adversatives_before - adversatives_after))
    score        = round(sum(contribution) / sqrt(word_count), 9)

Contributions are summed as whole millionths, so the result does not depend on
evaluation order, then divided in double precision. A sentence with no words or no
polar word scores 0.

The lexicon is a fixed word list. It is shipped to tasks inside the plan as lists of
terms, which Spark turns into hash sets; every token is then looked up inside the
JVM, with no join, shuffle or sort over tokens.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.arrays import let
from moodlens.functions.text import CLAUSE_MARKS, scoring_tokens

# One-letter codes for token roles inside the scorer.
KIND_CODES = {
    "polar": "p",
    "negator": "n",
    "amplifier": "a",
    "deamplifier": "d",
    "adversative": "v",
}
OTHER_WORD = "w"
CLAUSE = ","


@dataclass(frozen=True)
class Lexicon:
    """A validated sentiment lexicon: term -> kind and term -> weight (polar terms)."""

    kinds: dict
    weights: dict

    def key(self) -> tuple:
        """A hashable identity of the lexicon's content."""
        return (tuple(sorted(self.kinds.items())), tuple(sorted(self.weights.items())))


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Collect and validate a lexicon table (term, weight, kind).

    A lexicon is a fixed word list of some thousand rows at most. Duplicate terms are
    rejected because they would make a term's role ambiguous.
    """
    kinds: dict = {}
    weights: dict = {}
    for row in lexicon.select("term", "weight", "kind").collect():
        if row.term is None:
            continue
        if row.term in kinds:
            raise ValueError(f"duplicate lexicon term {row.term!r}")
        kinds[row.term] = row.kind
        if row.kind == "polar" and row.weight is not None:
            weights[row.term] = Decimal(row.weight)
    return Lexicon(kinds=kinds, weights=weights)


def token_roles(tokens: Column, lex: Lexicon) -> Column:
    """array<struct<c: role code, w: weight in thousandths>> for an array of scoring tokens.

    One ``IN`` list, which the optimizer turns into a hash set, sorts out the tokens that are
    not listed. A listed one is found in its slot of a small hash table, so a token costs
    the same however long the lexicon is.
    """
    roles = {t: (KIND_CODES.get(kind, OTHER_WORD), _thousandths(lex.weights.get(t))) for t, kind in lex.kinds.items()}
    roles |= {mark: (CLAUSE, 0) for mark in CLAUSE_MARKS}
    slots: list[list[dict]] = [[] for _ in range(2 * len(roles))]
    for term, (code, weight) in sorted(roles.items()):
        slots[zlib.crc32(term.encode()) % len(slots)].append({"t": term, "c": code, "w": weight})
    table = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<t:string,c:string,w:bigint>>>")

    def listed(t: Column) -> Column:
        slot = (F.crc32(t.cast("binary")) % len(slots)).cast("int")
        found = F.filter(F.element_at(table, slot + 1), lambda e: e["t"] == t)[0]
        return let(found, lambda e: F.struct(e["c"].alias("c"), e["w"].alias("w")))

    other = F.struct(F.lit(OTHER_WORD).alias("c"), F.lit(0).cast("bigint").alias("w"))
    return F.transform(tokens, lambda t: F.when(t.isin(*sorted(roles)), listed(t)).otherwise(other))


def _thousandths(weight: Decimal | None) -> int:
    return int((weight or Decimal(0)).quantize(Decimal("0.001"), ROUND_HALF_UP).scaleb(3))


def _count(codes: Column, code: str) -> Column:
    """How often a role occurs in a string of role codes."""
    return F.length(codes) - F.length(F.replace(codes, F.lit(code), F.lit("")))


def _contribution(codes: Column, i: Column, weight: Column) -> Column:
    """Signed contribution, in millionths, of the polar word at 0-based position ``i`` of ``codes``.

    All factors are decimals of fixed scale, so whole numbers hold them exactly: the weight
    in thousandths, the intensity in tenths and the adversative shift in hundredths.
    """
    start = F.greatest(F.lit(1), i - 4)
    around = F.struct(F.substring_index(F.substring(codes, start, i + 1 - start), CLAUSE, -1).alias("before"),
                      F.substring_index(F.substring(codes, i + 2, F.lit(2)), CLAUSE, 1).alias("after"))

    def combine(part: Column) -> Column:
        both = F.concat(part["before"], part["after"])
        shifters = F.struct((_count(both, "n") % 2).alias("odd"), _count(both, "a").alias("a"), _count(both, "d").alias("d"))
        intensity = let(shifters, lambda s: (1 - 2 * s["odd"]) * (
            10 + 8 * s["a"] * (1 - s["odd"]) - F.least(F.lit(10), 8 * (s["d"] + s["a"] * s["odd"]))))
        return weight * intensity * (100 + 25 * (_count(part["before"], "v") - _count(part["after"], "v")))

    return let(around, combine)


def score_roles(roles: Column) -> Column:
    """struct<word_count: bigint, score: double> from a sentence's token roles."""
    zero = F.lit(0).cast("bigint")

    def scored(codes: Column) -> Column:
        contributions = F.transform(roles, lambda e, i: F.when(e["c"] == "p", _contribution(codes, i, e["w"])).otherwise(zero))
        total = F.when(F.contains(codes, F.lit("p")), F.aggregate(contributions, zero, lambda acc, x: acc + x)).otherwise(zero)
        word_count = F.length(F.replace(codes, F.lit(CLAUSE), F.lit(""))).cast("bigint")
        score = let(total, lambda t: F.when((word_count == 0) | (t == 0), F.lit(0.0)).otherwise(
            F.round(t / F.lit(1e6) / F.sqrt(word_count.cast("double")), 9)))
        return F.struct(word_count.alias("word_count"), score.alias("score"))

    return let(F.array_join(F.transform(roles, lambda e: e["c"]), ""), scored)


def score_text(sentence: Column, lex: Lexicon) -> Column:
    """struct<word_count, score> for one sentence of text."""
    return F.transform(F.array(token_roles(scoring_tokens(sentence), lex)), score_roles)[0]


def polarity(score: Column, lo: float = 0.2, hi: float = 0.2) -> Column:
    """Negative below ``lo``, Positive above ``hi``, otherwise Neutral; null stays null.

    The default thresholds are both 0.2, so a score of exactly 0 is Negative and
    only 0.2 itself is Neutral. ``lo=-0.2`` gives the symmetric reading.
    """
    return (F.when(score.isNull() | F.isnan(score), F.lit(None).cast("string"))
            .when(score < lo, F.lit("Negative"))
            .when(score > hi, F.lit("Positive"))
            .otherwise(F.lit("Neutral")))


def sentiment_class(score: Column) -> Column:
    """Five-step class: 0 below -0.5, 1 below -0.05, 2 up to 0.05, 3 up to 0.5, else 4."""
    return (F.when(score < -0.5, 0).when(score < -0.05, 1).when(score <= 0.05, 2)
            .when(score <= 0.5, 3).otherwise(4)).cast("int")


def class_label(cls: Column) -> Column:
    """Negative below class 2, Neutral at 2, Positive above."""
    return F.when(cls < 2, "Negative").when(cls == 2, "Neutral").otherwise("Positive")


def down_weighted_average(scores: Column) -> Column:
    """sum / (non-zero count + sqrt(ln(1 + zero count))) over an array of scores.

    Null when the array is empty.
    """
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
    nonzero = F.size(F.filter(scores, lambda x: x != 0))
    zeros = F.size(F.filter(scores, lambda x: x == 0))
    return F.when(F.size(scores) == 0, F.lit(None).cast("double")).otherwise(
        total / (nonzero + F.sqrt(F.log1p(zeros.cast("double")))))
