"""Sentence models: anything that turns a sentence column into a label column.

Jobs that label posts take such a model as a parameter. A lexicon and a trained naive
Bayes table become plain expressions inside the JVM; any other model is called with
Arrow batches of sentences.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.arrays import let
from moodlens.functions.scoring import Lexicon, class_label, score_text, sentiment_class
from moodlens.functions.text import FEATURE_TOKEN_PATTERN, extract_all
from moodlens.models.features import MIN_TOKEN_LENGTH
from moodlens.operators.inference import model_column

SentenceModel = Callable[[Column], Column]


def lexicon_model(lex: Lexicon) -> SentenceModel:
    """Label by the sentence's lexicon score, in five classes."""
    return lambda sentence: let(let(score_text(sentence, lex)["score"], sentiment_class), class_label)


def batch_model(factory: Callable[[], Callable[[pd.Series], pd.Series]]) -> SentenceModel:
    """A model built once per Python worker, which maps a Series of sentences to a Series of labels."""
    return lambda sentence: model_column(sentence, factory, "string")


def naive_bayes_sentence_model(table: DataFrame, labels: list[str]) -> SentenceModel:
    """Label by trained naive Bayes chances of hashed words.

    ``table`` has a row per label and bucket (label, bucket, prior, likelihood), some hundred
    in all; ``labels`` names the label numbers. Words are the classifier's own: lower-case
    tokens without stop words. Of labels with equal chances the smallest number wins.
    """
    chances: dict[float, dict] = {}
    for row in table.collect():
        own = chances.setdefault(row.label, {"prior": math.log(row.prior), "words": {}})
        own["words"][row.bucket] = math.log(row.likelihood)
    stop_words = sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")})

    def log_chance(own: dict, buckets: Column) -> Column:
        logs = F.lit([own["words"][i] for i in range(len(own["words"]))])
        return F.aggregate(buckets, F.lit(own["prior"]), lambda total, b: total + F.element_at(logs, b + 1))

    def choose(buckets: Column) -> Column:
        options = [F.struct(log_chance(own, buckets).alias("log"), F.lit(-int(label)).alias("label"))
                   for label, own in sorted(chances.items())]
        return F.element_at(F.lit(labels), 1 - F.array_max(F.array(*options))["label"])

    def label(sentence: Column) -> Column:
        words = F.filter(extract_all(F.lower(sentence), FEATURE_TOKEN_PATTERN),
                         lambda w: (F.length(w) >= MIN_TOKEN_LENGTH) & ~w.isin(*stop_words))
        size = len(next(iter(chances.values()))["words"])
        return let(F.array_sort(F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(size)))), choose)

    return label
