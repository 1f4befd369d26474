"""Text cleaning, sentence and token patterns as Column expressions.

All of these run inside the JVM (regular expressions and higher-order array
functions), so no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence: starts at a character that is neither a terminator nor white space,
# runs up to the next terminator, and swallows trailing white space plus a run of
# terminators. A newline does not end a sentence.
SENTENCE_PATTERN = r"[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?"

# Scoring tokens: words of letters, digits and apostrophes, plus the clause marks
# ',' ';' ':' which end a clause and are not words.
SCORING_TOKEN_PATTERN = r"[\p{L}\p{N}']+|[,;:]"
WORD_PATTERN = r"[\p{L}\p{N}']+"
CLAUSE_MARKS = (",", ";", ":")

# Classifier tokens: an ASCII letter or apostrophe followed by word characters.
FEATURE_TOKEN_PATTERN = r"[a-zA-Z'](\w+)"

# A link for link-only removal: a whole run of non-space characters (so it starts
# at the text start or after white space) that begins with a web scheme, matched
# case-insensitively.
LINK_PATTERN = r"(?<!\S)(?i:https?://)\S*"


def truncate_at_links(text: Column) -> Column:
    """Cut the text at the first lower-case 'http' (anywhere, even inside a word).

    Matching is case-sensitive, nothing is trimmed, null stays null.
    """
    return F.substring_index(text, "http", 1)


def remove_links(text: Column) -> Column:
    """Delete each link (scheme http:// or https://, any case) and keep everything else."""
    return F.regexp_replace(text, F.lit(LINK_PATTERN), F.lit(""))


def extract_all(text: Column, pattern: str) -> Column:
    """Every whole match (group 0) of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def sentences(text: Column) -> Column:
    """The ordered sentences of ``text``; empty for null, blank or terminator-only text."""
    return F.coalesce(extract_all(text, SENTENCE_PATTERN), F.array().cast("array<string>"))


# Words whose dot belongs to them: titles, and the short forms of "saint" and "versus".
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "st", "vs")
# Stands for a protected dot while sentences are cut; a private-use character that texts don't hold.
_DOT = "\uf8ff"


def sentences_with_abbreviations(text: Column, abbreviations: tuple[str, ...] = ABBREVIATIONS) -> Column:
    """The ordered sentences of ``text``, where dots in decimals and after abbreviations end none.

    Such a dot stands between two digits, or behind a whole word of the list in any case. It
    is masked, the text is cut as usual, and the dots are put back. Should a text hold the
    masking character itself, that character is kept too.
    """
    inside = r"(?<=[0-9])\.(?=[0-9])"
    if abbreviations:
        either = lambda c: f"[{c}{c.upper()}]" if c.isalpha() and len(c.upper()) == 1 else re.escape(c)
        listed = "|".join("".join(map(either, a.lower())) for a in abbreviations)
        inside += rf"|(?<=(?<![\p{{L}}\p{{N}}'])(?:{listed}))\."
    doubled = F.replace(text, F.lit(_DOT), F.lit(_DOT + "x"))
    cut = sentences(F.regexp_replace(doubled, F.lit(inside), F.lit(_DOT + "d")))
    return F.transform(cut, lambda s: F.replace(F.replace(s, F.lit(_DOT + "d"), F.lit(".")), F.lit(_DOT + "x"), F.lit(_DOT)))


def scoring_tokens(text: Column) -> Column:
    """Lower-cased words and clause marks of ``text``."""
    return F.coalesce(extract_all(F.lower(text), SCORING_TOKEN_PATTERN),
                      F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Lower-cased words (letters, digits, apostrophes) of ``text``; empty for null."""
    return F.coalesce(extract_all(F.lower(text), WORD_PATTERN), F.array().cast("array<string>"))


def is_blank(text: Column) -> Column:
    """True when text is null or has no non-white-space character."""
    return text.isNull() | ~text.rlike(r"\S")


def html_escape(text: Column) -> Column:
    """Escape '&', '<' and '>' for HTML, ampersand first."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
