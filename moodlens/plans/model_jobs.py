"""Applying a supplied sentence model to every sentence of every post."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.scoring import load_lexicon
from moodlens.functions.text import WORD_PATTERN
from moodlens.operators.inference import model_column
from moodlens.operators.sentences import status_sentences
from moodlens.plans import common
from moodlens.session import ship_package
from moodlens.sources.tables import read_table


class WordWeightModel:
    """A small stand-in sentence model: polar word weights summed, scaled by length, cut to 0..4.

    It plays the part of an externally trained sentence classifier; any callable
    from a pandas Series of texts to a Series of classes can take its place.
    """

    def __init__(self, weights: dict):
        self.weights = weights
        self.word = regex.compile(WORD_PATTERN)

    def __call__(self, texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), 2, dtype=np.int32)
        for i, t in enumerate(texts):
            ws = self.word.findall(t.lower()) if isinstance(t, str) else []
            if ws:
                out[i] = self.cls(sum(self.weights.get(w, 0.0) for w in ws) / np.sqrt(len(ws)))
        return pd.Series(out)

    @staticmethod
    def cls(s: float) -> int:
        """0 below -0.5, 1 below -0.05, 2 up to 0.05, 3 up to 0.5, else 4."""
        if s < -0.5:
            return 0
        if s < -0.05:
            return 1
        if s <= 0.05:
            return 2
        return 3 if s <= 0.5 else 4


def word_weight_factory(lexicon: DataFrame) -> Callable[[], WordWeightModel]:
    """A factory for ``WordWeightModel`` from the polar rows of a lexicon."""
    lex = load_lexicon(lexicon)
    weights = {t: float(w) for t, w in lex.weights.items()}
    return lambda: WordWeightModel(weights)


def apply_model_to_sentences(spark: SparkSession, base_dir: str,
                             factory: Callable[[], Callable] | None = None) -> DataFrame:
    """(status_id, sentence_id, sentence, model_class) for every sentence of every post.

    ``factory`` builds the caller's model; by default the word-weight model over
    the lexicon in ``base_dir``.
    """
    ship_package(spark)
    factory = factory or word_weight_factory(read_table(spark, base_dir, "lexicon"))
    sents = status_sentences(common.posts(spark, base_dir, ["text"]))
    return sents.select("status_id", "sentence_id", "sentence",
                        model_column(F.col("sentence"), factory).alias("model_class"))
