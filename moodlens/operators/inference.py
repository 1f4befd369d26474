"""Applying a caller-supplied text model to a column, loaded once per worker.

The model is built by a factory the caller passes in. The factory runs at most
once in each Python worker process (the result is cached in the worker), and
texts reach it in Arrow batches through an iterator pandas UDF, so the model's
start-up cost is paid once per worker rather than once per row or per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_MODELS: dict = {}


def cached_model(key: str, factory: Callable[[], Callable]) -> Callable:
    """The model built by ``factory``, built once per process under ``key``; only the last one stays."""
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = factory()
    return _MODELS[key]


def model_column(text: Column, factory: Callable[[], Callable[[pd.Series], pd.Series]],
                 return_type: str = "int") -> Column:
    """``model(texts)`` for each Arrow batch of ``text``; the model maps a Series to a Series."""
    key = uuid.uuid4().hex

    @pandas_udf(return_type)
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = cached_model(key, factory)
        for texts in batches:
            yield pd.Series(model(texts)).reset_index(drop=True)

    return infer(text)
