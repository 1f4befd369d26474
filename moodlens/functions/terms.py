"""Word lists per sentence and listed-term (profanity) counting, as Column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.arrays import let
from moodlens.functions.scoring import Lexicon
from moodlens.functions.text import WORD_PATTERN, html_escape


def _empty() -> Column:
    return F.array().cast("array<string>")


def sentiment_terms(word_list: Column, lex: Lexicon) -> Column:
    """struct<negative, positive, neutral> of a word array, each sorted by code point.

    A word is negative or positive by the sign of its polar lexicon weight;
    every other word (shifters, unknown words) is neutral. Repeats are kept.
    """
    signs = {sign: sorted(t for t, w in lex.weights.items() if (w > 0) - (w < 0) == sign) for sign in (-1, 1)}

    def lists(wl: Column) -> Column:
        # IN lists become hash sets, so a word costs the same however long the lexicon is.
        neg = F.filter(wl, lambda w: w.isin(*signs[-1]))
        pos = F.filter(wl, lambda w: w.isin(*signs[1]))
        neu = F.filter(wl, lambda w: ~w.isin(*signs[-1], *signs[1]))
        return F.struct(F.array_sort(neg).alias("negative"), F.array_sort(pos).alias("positive"),
                        F.array_sort(neu).alias("neutral"))
    return let(word_list, lists)


@dataclass(frozen=True)
class TermList:
    """A cleaned list of listed terms split into one-word and multi-word entries."""

    single: tuple
    multi: tuple

    def multi_col(self) -> Column:
        if not self.multi:
            return F.array().cast("array<array<string>>")
        return F.lit([list(m) for m in self.multi]).cast("array<array<string>>")


def load_term_list(terms: DataFrame) -> TermList:
    """Lower-case, trim and de-duplicate a one-column term table, a fixed word list.

    Each entry's words are its letter/digit/apostrophe runs, found by Spark itself
    so that the word rule is the one used on the texts.
    """
    words = (terms.select(F.lower(F.trim(F.col(terms.columns[0]))).alias("t")).distinct()
             .select(F.coalesce(F.regexp_extract_all(F.col("t"), F.lit(WORD_PATTERN), F.lit(0)),
                                _empty()).alias("w"))
             .collect())
    single = sorted({r.w[0] for r in words if len(r.w) == 1})
    multi = sorted({tuple(r.w) for r in words if len(r.w) > 1})
    return TermList(single=tuple(single), multi=tuple(multi))


def listed_word_count(word_list: Column, terms: TermList) -> Column:
    """How many words are one-word entries or lie in a run equal to a multi-word entry.

    Each word counts at most once.
    """
    multi = terms.multi_col()

    def count(wl: Column) -> Column:
        def covered(w: Column, i: Column) -> Column:
            in_phrase = F.exists(multi, lambda m: F.exists(
                F.sequence(F.lit(0), F.size(m) - 1),
                lambda k: (i - k >= 0) & (F.slice(wl, F.greatest(i - k + 1, F.lit(1)), F.size(m)) == m)))
            return w.isin(*terms.single) | in_phrase if terms.multi else w.isin(*terms.single)
        return F.size(F.filter(wl, lambda w, i: covered(w, i)))
    return let(word_list, count).cast("bigint")


def highlight(sentence: Column, score: Column) -> Column:
    """The escaped sentence, wrapped by the sign of its score; unchanged at zero."""
    esc = html_escape(sentence)
    return (F.when(score > 0, F.concat(F.lit('<mark class="pos">'), esc, F.lit("</mark>")))
            .when(score < 0, F.concat(F.lit('<mark class="neg">'), esc, F.lit("</mark>")))
            .otherwise(esc))
