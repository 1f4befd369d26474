"""Declared schemas and readers for the post, label and lexicon tables.

Every reader passes an explicit schema, so no job pays for schema inference and
a drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUSES_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_repost", T.BooleanType()),
    T.StructField("repost_of_id", T.LongType()),
    T.StructField("source", T.StringType()),
])

RATED_POSTS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("airline_sentiment", T.StringType()),
    T.StructField("airline_sentiment_confidence", T.DoubleType()),
    T.StructField("negativereason", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("tweet_created", T.StringType()),
    T.StructField("user_timezone", T.StringType()),
])

LABEL_FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DecimalType(6, 3)),
    T.StructField("kind", T.StringType()),
])

TRACKED_TERMS_SCHEMA = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("max_posts", T.IntegerType()),
    T.StructField("include_reposts", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

PROFANITY_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
])

SCHEMAS = {
    "statuses": STATUSES_SCHEMA,
    "rated_posts": RATED_POSTS_SCHEMA,
    "label_feed": LABEL_FEED_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "tracked_terms": TRACKED_TERMS_SCHEMA,
    "profanity_terms": PROFANITY_TERMS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir`` as an unbounded stream.

    Files and folders of Parquet files that arrive in ``base_dir`` under a name like ``<name>.parquet`` or
    ``<name>-*.parquet`` become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(base_dir, f"{{{name}.parquet,{name}-*.parquet}}"))
