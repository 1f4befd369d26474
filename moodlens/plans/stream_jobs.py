"""Stream jobs run over the tables in ``base_dir`` as their arriving files.

Each function starts the stream with an ``availableNow`` trigger, lets it
process every file present, and returns the table the stream wrote. Output and
checkpoints go to a fresh folder under the session's output root; pointing a
later run at the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.models.features import NUM_FEATURES, feature_array, label_values
from moodlens.models.selection import naive_bayes_table
from moodlens.models.sentence_models import SentenceModel, naive_bayes_sentence_model
from moodlens.plans.feed_jobs import INGEST_STATUSES_SQL, POST_TABLE_SCHEMA
from moodlens.plans.post_jobs import POST_LABELS_SQL
from moodlens.plans.search_jobs import _MATCHES_CTE
from moodlens.plans.sentence_jobs import SENTENCE_SCORES_SQL
from moodlens.plans.sentence_sql import FIRST_ARRIVALS_CTE, with_ctes
from moodlens.plans.training_jobs import training_rows
from moodlens.session import new_output_dir
from moodlens.sources.tables import read_table
from moodlens.streaming import label_feed as feed_streams
from moodlens.streaming import posts as post_streams
from moodlens.streaming.sinks import read_all_snapshots, read_latest_snapshot


def stream_topic_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (null key, label) record per English post matching a tracked term."""
    _, path = post_streams.publish_labels(spark, base_dir, base_dir, new_output_dir(spark, "topic_sentiment"))
    return spark.read.schema(post_streams.LABEL_RECORD_SCHEMA).json(path)


_STREAM_LABELS_CTE = f"""
labels AS ({POST_LABELS_SQL}),
matched AS (
  SELECT DISTINCT l.status_id, l.label FROM labels l
  WHERE l.status_id IN (SELECT status_id FROM matches)
)"""

STREAM_TOPIC_SENTIMENT_SQL = with_ctes(FIRST_ARRIVALS_CTE, _MATCHES_CTE, _STREAM_LABELS_CTE) + """
SELECT CAST(NULL AS VARCHAR) AS key, label AS value FROM matched"""


def stream_keyed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records keyed by status_id with a JSON value, one per matching English post."""
    _, path = post_streams.publish_labels(spark, base_dir, base_dir, new_output_dir(spark, "keyed_labels"),
                                          keyed=True)
    return spark.read.schema(post_streams.KEYED_RECORD_SCHEMA).json(path).select("key", "status_id", "label")


STREAM_KEYED_LABELS_SQL = with_ctes(FIRST_ARRIVALS_CTE, _MATCHES_CTE, _STREAM_LABELS_CTE) + """
SELECT CAST(status_id AS VARCHAR) AS key, status_id, label FROM matched"""


def stream_label_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each label of the post stream as the echo sink showed and stored it."""
    _, path = post_streams.echo_labels(spark, base_dir, base_dir, new_output_dir(spark, "echo"))
    return read_all_snapshots(spark, path, "value string")


STREAM_LABEL_ECHO_SQL = with_ctes(FIRST_ARRIVALS_CTE, _MATCHES_CTE, _STREAM_LABELS_CTE) + """
SELECT label AS value FROM matched"""


def stream_post_label_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled English posts per UTC hour of posting and label, from the post stream."""
    _, path = post_streams.post_label_windows(spark, base_dir, base_dir, new_output_dir(spark, "post_windows"))
    return read_latest_snapshot(spark, path, "window_start timestamp, label string, n bigint")


STREAM_POST_LABEL_WINDOWS_SQL = with_ctes(FIRST_ARRIVALS_CTE, _MATCHES_CTE, _STREAM_LABELS_CTE) + """
SELECT to_timestamp(floor(epoch(f.created_at) / 3600) * 3600) AS window_start, m.label, count(*) AS n
FROM matched m JOIN first_arrivals f USING (status_id) GROUP BY ALL"""


def stream_sentence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence scores written by the stream scorer; equal to the batch scorer's rows."""
    _, path = post_streams.stream_sentence_scores_to(spark, base_dir, base_dir,
                                                     new_output_dir(spark, "stream_scores"))
    return spark.read.schema("status_id bigint, sentence_id int, sentence string, word_count bigint, "
                             "score double, polarity string").parquet(path)


STREAM_SENTENCE_SCORES_SQL = SENTENCE_SCORES_SQL


def trained_sentence_model(spark: SparkSession, base_dir: str, smoothing: float = 15.0) -> SentenceModel:
    """Naive Bayes over hashed words, learned from the rated posts; labels start with an upper-case letter."""
    feature_model, train = training_rows(spark, base_dir)
    table = naive_bayes_table(train.withColumn("features_arr", feature_array(F.col("features"))), smoothing, NUM_FEATURES)
    return naive_bayes_sentence_model(table, [label.capitalize() for label in label_values(feature_model)])


def stream_labels_by_sentence_model(spark: SparkSession, base_dir: str, model: SentenceModel | None = None) -> DataFrame:
    """Every English post labelled as it arrives, by a trained sentence model or any other that is given."""
    model = model or trained_sentence_model(spark, base_dir)
    _, path = post_streams.label_all_posts(spark, base_dir, model, new_output_dir(spark, "model_labels"))
    return spark.read.schema("status_id bigint, label string").parquet(path)


def stream_ingest_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean post table loaded by the continuous ingest."""
    out_dir = new_output_dir(spark, "stream_ingest")
    post_streams.ingest_stream(spark, base_dir, out_dir)
    loaded = spark.read.schema(post_streams.LOADED_SCHEMA).parquet(out_dir)
    return loaded.where(F.col("table") == "posts").select(*[f.name for f in POST_TABLE_SCHEMA.fields])


STREAM_INGEST_STATUSES_SQL = INGEST_STATUSES_SQL


def index_label_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label feed copied once per record into Parquet partitioned by topic and day."""
    _, path = feed_streams.index_feed(spark, base_dir, new_output_dir(spark, "label_index"))
    return spark.read.schema(
        "partition int, offset bigint, timestamp timestamp, key_text string, value_text string, "
        "topic string, day date").parquet(path).select(
        "topic", "partition", "offset", "timestamp", "key_text", "value_text", "day")


def label_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean label records per topic, UTC hour of record time and label."""
    _, path = feed_streams.window_counts(spark, base_dir, new_output_dir(spark, "label_windows"))
    return feed_streams.read_window_counts(spark, path)


LABEL_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM label_feed)
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start,
  CAST(value AS VARCHAR) AS label, count(*) AS n
FROM r WHERE value IN ('Negative'::BLOB, 'Neutral'::BLOB, 'Positive'::BLOB)
GROUP BY ALL"""


def label_window_counts_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly label counts emitted in append mode with ten minutes of allowed lateness."""
    _, path = feed_streams.window_counts_late(spark, base_dir, new_output_dir(spark, "label_windows_late"))
    return spark.read.schema(
        "topic string, window_start timestamp, window_end timestamp, label string, n bigint").parquet(path)


def label_feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label records whose value is not exactly a label, with the raw bytes and a reason.

    Replayed records are identical copies, so a hash ``distinct`` keeps each
    once. Written as a table; good and bad records partition the distinct records.
    """
    records = read_table(spark, base_dir, "label_feed").select(*feed_streams.RECORD_KEYS, "value").distinct()
    text = feed_streams.utf8_text(F.col("value"))
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(text.isNull(), F.lit("not_utf8"))
              .when(~text.isin(*feed_streams.LABELS), F.lit("unknown_label")))
    bad = records.select(*feed_streams.RECORD_KEYS, F.lower(F.hex("value")).alias("value_hex"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())
    path = os.path.join(out_dir or new_output_dir(spark, "label_quarantine"), "quarantine")
    bad.write.parquet(path)
    return spark.read.schema("topic string, partition int, offset bigint, value_hex string, reason string") \
        .parquet(path)
