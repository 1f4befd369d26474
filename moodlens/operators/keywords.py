"""Keyword matching of posts against tracked terms, and recent-post search.

A term matches a post when every word of the term occurs among the post's
words (case-insensitive whole words, any order). The terms are a fixed list, which
travels in the plan as an inverted index, so the cost per post is one hash probe
per distinct word however many terms are tracked.
"""

from __future__ import annotations

import zlib
from collections import Counter

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.functions.arrays import explode_once, let
from moodlens.functions.text import WORD_PATTERN, words
from moodlens.operators.ranking import top_n_per_group

DEFAULT_SEARCH_SIZE = 1000


def term_words(terms: DataFrame) -> DataFrame:
    """(term_id, word, n_words): the distinct words of each term; wordless terms drop out."""
    per_term = terms.select("term_id", F.array_distinct(words(F.col("term"))).alias("ws"))
    return (per_term.where(F.size("ws") > 0)
            .select("term_id", F.explode("ws").alias("word"), F.size("ws").alias("n_words")))


def keyword_matches(posts: DataFrame, terms: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(term_id, status_id, keep...) for every post matching a term.

    ``posts`` needs ``status_id`` and ``text``; ``keep`` columns of the post are carried
    along. Each post is compared where it lies, so nothing is shuffled or grouped.
    """
    keep = [c for c in (keep or []) if c not in ("status_id", "term_id")]
    known = load_terms(terms)
    ids = F.array(*[F.lit(term_id) for term_id, _ in known]).cast(T.ArrayType(terms.schema["term_id"].dataType))
    places = matching_lists(F.col("text"), [words_ for _, words_ in known])
    found = explode_once(posts, places, ["status_id", *keep], "_place")
    return found.select(F.element_at(ids, F.col("_place") + 1).alias("term_id"), "status_id", *keep)


def search_words(term: str) -> list[str]:
    """The distinct lower-cased words of one search term, by the same word rule as posts."""
    return sorted(set(regex.findall(WORD_PATTERN, term.lower())))


def matches_term(text: Column, term: str) -> Column:
    """True when ``text`` contains every word of the single search ``term``."""
    needed = search_words(term)
    if not needed:
        return F.lit(False)
    post_words = words(text)
    cond = F.lit(True)
    for w in needed:
        cond = cond & F.array_contains(post_words, F.lit(w))
    return F.coalesce(cond, F.lit(False))


def load_terms(terms: DataFrame) -> list[tuple[int, tuple[str, ...]]]:
    """Each tracked term's id and distinct words (terms without words are left out).

    The terms are a fixed list that people type in.
    """
    rows = term_words(terms).groupBy("term_id").agg(F.sort_array(F.collect_set("word")).alias("ws")).collect()
    return sorted((r.term_id, tuple(r.ws)) for r in rows)


def load_term_word_lists(terms: DataFrame) -> list[tuple[str, ...]]:
    """The distinct word lists of the tracked terms.

    Used where a per-row expression is needed instead of a join, as on streams.
    """
    return sorted({words for _, words in load_terms(terms)})


def matching_lists(text: Column, term_lists: list[tuple[str, ...]]) -> Column:
    """array<int>: the places in ``term_lists`` of the lists whose words all stand in ``text``.

    An inverted index holds each list under its rarest word: the one that fewest lists have,
    of several the longest. A post looks up each of its distinct words by a hash and compares
    only the lists it finds there, so unrelated terms cost nothing, however many there are.
    """
    if not term_lists:
        return F.array().cast("array<int>")
    sharing = Counter(w for words in term_lists for w in set(words))
    keyed = [sorted(words, key=lambda w: (sharing[w], -len(w), w)) for words in term_lists]
    size = 2 * len(keyed)
    slots: list[list[int]] = [[0] for _ in range(size)]  # places count from 1 here, and 0 fills
    for place, words_ in enumerate(keyed, 1):
        slots[zlib.crc32(words_[0].encode()) % size].append(place)
    lists, index = F.lit(keyed), F.lit(slots)

    def found(post_words: Column) -> Column:
        def under(word: Column) -> Column:
            slot = (F.crc32(word.cast("binary")) % size).cast("int")
            return F.filter(F.element_at(index, slot + 1), lambda place: F.when(place == 0, False).otherwise(
                (F.element_at(lists, F.greatest(place, F.lit(1)))[0] == word)
                & F.forall(F.element_at(lists, F.greatest(place, F.lit(1))), lambda w: F.array_contains(post_words, w))))
        return F.transform(F.flatten(F.transform(post_words, under)), lambda place: place - 1)

    return let(F.array_distinct(words(text)), found)


def matches_any_term(text: Column, term_lists: list[tuple[str, ...]]) -> Column:
    """True when the text contains every word of at least one of the term word lists."""
    return F.size(matching_lists(text, term_lists)) > 0 if term_lists else F.lit(False)


def recency_order() -> list[Column]:
    return [F.col("created_at").desc(), F.col("status_id").desc()]


def search_recent(posts: DataFrame, term: str, n: int = DEFAULT_SEARCH_SIZE,
                  lang: str | None = "en", include_reposts: bool = False) -> DataFrame:
    """The ``n`` newest posts matching ``term`` with ``rank`` 1..n (1 = newest).

    ``posts`` needs status_id, created_at, text and, when filtering, lang and
    is_repost. The limit is a distributed top-k; only ``n`` rows are ranked.
    """
    found = posts.where(matches_term(F.col("text"), term))
    if lang is not None:
        found = found.where(F.col("lang") == F.lit(lang))
    if not include_reposts:
        found = found.where(~F.coalesce(F.col("is_repost"), F.lit(False)))
    newest = found.orderBy(*recency_order()).limit(n)
    return newest.withColumn("rank", F.row_number().over(Window.orderBy(*recency_order())).cast("int"))


def search_recent_per_term(posts: DataFrame, terms: DataFrame, salts: int = 64,
                           keep: list[str] | None = None) -> DataFrame:
    """(term_id, rank, status_id, created_at, keep...) for every tracked term's own search.

    Each term applies its own language (null = any), repost setting (null =
    exclude) and size (null = 1000). A popular term is ranked in salted slices
    first, so it is not sorted by a single task.
    """
    keep = [c for c in (keep or []) if c not in ("status_id", "created_at", "lang", "is_repost")]
    matched = keyword_matches(posts, terms, keep=["created_at", "lang", "is_repost"] + keep)
    settings = terms.select(
        "term_id", F.col("lang").alias("want_lang"),
        F.coalesce(F.col("include_reposts"), F.lit(False)).alias("with_reposts"),
        F.coalesce(F.col("max_posts"), F.lit(DEFAULT_SEARCH_SIZE)).alias("size"))
    kept = (matched.join(settings, "term_id")
            .where(F.col("want_lang").isNull() | (F.col("lang") == F.col("want_lang")))
            .where(F.col("with_reposts") | ~F.coalesce(F.col("is_repost"), F.lit(False))))
    ranked = top_n_per_group(kept, ["term_id"], recency_order(), F.col("size"),
                             salt_key="status_id", salts=salts)
    return ranked.select("term_id", "rank", "status_id", "created_at", *keep)
