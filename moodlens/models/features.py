"""The classifier's feature pipeline, the hold-out split and the cross-validation folds.

Features are raw counts of stop-word-free tokens in 50 hashed buckets. The
bucket of a word is ``pmod(hash(word), 50)``: Spark SQL's 32-bit Murmur3 hash
with seed 42 over the UTF-8 bytes (the hashing of the original RDD-based term
hasher), not ``ml.feature.HashingTF``'s newer variant. The hash is written into
the saved pipeline as SQL, so a reloaded model hashes exactly as it was trained.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (RegexTokenizer, SQLTransformer, StopWordsRemover, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.text import FEATURE_TOKEN_PATTERN

NUM_FEATURES = 50
MIN_TOKEN_LENGTH = 3
SPLIT_SEED = 11
TRAIN_SHARE = 0.9
NUM_FOLDS = 5


def bucket_sql(num_features: int = NUM_FEATURES) -> str:
    """SQL producing one count column per bucket from ``clean_words``; each word is hashed once."""
    cols = ",\n  ".join(
        f"CAST(size(filter(word_buckets, b -> b = {j})) AS DOUBLE) AS f_{j}"
        for j in range(num_features))
    return (f"SELECT * EXCEPT (word_buckets),\n  {cols}\n"
            f"FROM (SELECT *, transform(clean_words, w -> pmod(hash(w), {num_features})) AS word_buckets FROM __THIS__)")


def feature_pipeline(num_features: int = NUM_FEATURES, handle_invalid: str = "error") -> Pipeline:
    """Tokenize, remove stop words, count hashed buckets, and index the label.

    ``handle_invalid`` is passed to the label indexer ('error', 'skip' or 'keep').
    """
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=FEATURE_TOKEN_PATTERN,
                               gaps=False, minTokenLength=MIN_TOKEN_LENGTH, toLowercase=True)
    remover = StopWordsRemover(inputCol="words", outputCol="clean_words")
    buckets = SQLTransformer(statement=bucket_sql(num_features))
    assembler = VectorAssembler(inputCols=[f"f_{j}" for j in range(num_features)],
                                outputCol="features_vec")
    drop = SQLTransformer(statement="SELECT * EXCEPT (" + ", ".join(
        f"f_{j}" for j in range(num_features)) + ") FROM __THIS__")
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc",
                            handleInvalid=handle_invalid)
    return Pipeline(stages=[tokenizer, remover, buckets, assembler, drop, indexer])


def fit_features(labelled: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the feature pipeline on labelled rows (the label numbering is learned here)."""
    return feature_pipeline(num_features).fit(labelled)


def label_values(model: PipelineModel) -> list[str]:
    """Label values in index order (most frequent first, ties alphabetical)."""
    return list(model.stages[-1].labels)


def feature_array(vec: Column) -> Column:
    """A feature vector as array<double>."""
    return vector_to_array(vec, "float64")


def hashed_unit(seed_prefix: str, key: Column) -> Column:
    """First 8 hex digits of md5(prefix || key) as an integer in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(seed_prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_side(key: Column, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' from a hash of the key: reproducible and independent of partitioning."""
    u = hashed_unit(f"{seed}:", key) / F.lit(float(2 ** 32))
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, seed: int = SPLIT_SEED, folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from a hash salted differently from the split."""
    return F.pmod(hashed_unit(f"fold:{seed}:", key), F.lit(folds)).cast("int")
