"""Streaming jobs over arriving posts.

Posts are read as files arrive, with the declared schema. The ingest stream keeps
the first arrival of each ``status_id`` in a table, and the label and score streams
read that table, so they keep no state per post. Labels and scores are projections
over each post's row, and every sink is exactly-once: file sinks commit through the
checkpoint's log, and ``foreachBatch`` writers add one snapshot for each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions.scoring import load_lexicon
from moodlens.functions.text import truncate_at_links
from moodlens.models.sentence_models import SentenceModel, lexicon_model
from moodlens.operators import keywords as kw
from moodlens.operators.posts import label_by_longest_sentence
from moodlens.operators.sentences import score_sentences
from moodlens.session import make_dir
from moodlens.sources import statuses as feed
from moodlens.sources.tables import read_table, stream_table
from moodlens.streaming.sinks import append_new_keys, checkpoint_path, run, write_snapshot

WINDOW = "1 hour"


def posts_once(spark: SparkSession, source_dir: str, out_dir: str,
               max_files_per_trigger: int | None = None, available_now: bool = True,
               with_text: bool = True) -> tuple[DataFrame, StreamingQuery]:
    """The first arrival of each post, as a stream, and the ingest that it follows.

    Runs the ingest into ``out_dir``/ingested (continuously unless ``available_now``) and
    reads the table that it writes. Continuous streams with the same ``out_dir`` share one
    ingest, which goes on when one of them is stopped. ``with_text`` leaves out posts without text.
    """
    path = os.path.join(out_dir, "ingested")
    make_dir(spark, path)
    ingest = next((q for q in spark.streams.active if q.name == _ingest_name(path)), None)
    if ingest is None:
        ingest, _ = ingest_stream(spark, source_dir, path, max_files_per_trigger, available_now)
    elif available_now:
        ingest.processAllAvailable()
    loaded = spark.readStream.schema(LOADED_SCHEMA).parquet(path)
    return (loaded.where(F.col("reason").isNull()) if with_text else loaded), ingest


def topic_labels(posts: DataFrame, model: SentenceModel, term_lists: list) -> DataFrame:
    """(status_id, created_at, label) of English posts matching a tracked term, labelled on their raw text."""
    kept = posts.where((F.col("lang") == "en") & kw.matches_any_term(F.col("text"), term_lists))
    return label_by_longest_sentence(kept, model, keep=["created_at"])


def label_records(labels: DataFrame) -> DataFrame:
    """The published record: a null key and the label as value."""
    return labels.select(F.lit(None).cast("string").alias("key"), F.col("label").alias("value"))


def keyed_label_records(labels: DataFrame) -> DataFrame:
    """A traceable record: the status_id as key and a JSON value with id, label and time."""
    value = F.to_json(F.struct("status_id", "label", "created_at"),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"})
    return labels.select(F.col("status_id").cast("string").alias("key"), "status_id", "label",
                         value.alias("value"))


def _inputs(spark: SparkSession, base_dir: str, model: SentenceModel | None) -> tuple[SentenceModel, list]:
    """The sentence model, by default that of the lexicon in ``base_dir``, and the tracked terms."""
    model = model or lexicon_model(load_lexicon(read_table(spark, base_dir, "lexicon")))
    return model, kw.load_term_word_lists(read_table(spark, base_dir, "tracked_terms"))


def publish_labels(spark: SparkSession, source_dir: str, ref_dir: str, out_dir: str,
                   keyed: bool = False, max_files_per_trigger: int | None = None,
                   available_now: bool = True, kafka_servers: str | None = None,
                   kafka_topic: str | None = None, model: SentenceModel | None = None):
    """Label the post stream under ``source_dir`` and publish one record per post.

    ``ref_dir`` holds the tracked terms, and the lexicon that labels unless there is another
    sentence ``model``. By default records go to a
    JSON folder under ``out_dir``; the file sink commits each batch once through
    the checkpoint, so a restart resumes without duplicates. With
    ``kafka_servers`` and ``kafka_topic`` they are published to the topic
    instead (at least once). Returns (query, records_path or topic).
    """
    model, terms = _inputs(spark, ref_dir, model)
    posts, ingest = posts_once(spark, source_dir, out_dir, max_files_per_trigger, available_now)
    labels = topic_labels(posts, model, terms)
    records = keyed_label_records(labels) if keyed else label_records(labels)
    name = "keyed_labels" if keyed else "labels"
    if kafka_servers and kafka_topic:
        from moodlens.sources.kafka import label_topic_writer

        writer = label_topic_writer(records, kafka_servers, kafka_topic, checkpoint_path(out_dir, name))
        return run(writer, available_now, follows=ingest), kafka_topic
    path = os.path.join(out_dir, name)
    writer = (records.writeStream.format("json").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint_path(out_dir, name)))
    return run(writer, available_now, follows=ingest), path


def label_all_posts(spark: SparkSession, source_dir: str, model: SentenceModel, out_dir: str, lang: str = "en",
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Label every post in ``lang`` as it arrives, by what ``model`` says of its longest sentence.

    Posts without a sentence are Negative. (status_id, label) rows go to a Parquet folder
    under ``out_dir``, once per post also after a restart. Returns (query, path).
    """
    posts, ingest = posts_once(spark, source_dir, out_dir, max_files_per_trigger, available_now, with_text=False)
    rows = label_by_longest_sentence(posts.where(F.col("lang") == lang), model)
    path = os.path.join(out_dir, "post_labels")
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint_path(out_dir, "post_labels")))
    return run(writer, available_now, follows=ingest), path


LABEL_RECORD_SCHEMA = "key string, value string"
KEYED_RECORD_SCHEMA = "key string, status_id bigint, label string, value string"


def echo_labels(spark: SparkSession, source_dir: str, ref_dir: str, out_dir: str,
                preview_rows: int = 20, max_files_per_trigger: int | None = None,
                available_now: bool = True, model: SentenceModel | None = None):
    """Keep each batch's labels as they are produced, and print a bounded preview of them.

    Every batch's records are stored under ``out_dir``/echo as one snapshot
    folder per batch (read back with ``read_all_snapshots``, one attempt per
    batch), so the full output can be inspected later without collecting it
    anywhere. The preview reads that folder, so no post is labelled twice.
    Returns (query, path).
    """
    model, terms = _inputs(spark, ref_dir, model)
    posts, ingest = posts_once(spark, source_dir, out_dir, max_files_per_trigger, available_now)
    labels = topic_labels(posts, model, terms)
    path = os.path.join(out_dir, "echo")

    def show(batch: DataFrame, batch_id: int) -> None:
        stored = write_snapshot(batch.select("value"), path, batch_id)
        spark.read.schema("value string").parquet(stored).show(preview_rows, truncate=False)

    writer = (label_records(labels).writeStream.foreachBatch(show)
              .option("checkpointLocation", checkpoint_path(out_dir, "echo")))
    return run(writer, available_now, follows=ingest), path


def post_label_windows(spark: SparkSession, source_dir: str, ref_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       model: SentenceModel | None = None):
    """Hourly counts of labelled English posts by posting time, complete and final.

    The aggregate keeps one small state row per (hour, label), so late posts
    are still counted in their own hour. Each batch writes the whole (small)
    result as a new snapshot; ``read_latest_snapshot`` gives the current one.
    Returns (query, path).
    """
    model, terms = _inputs(spark, ref_dir, model)
    posts, ingest = posts_once(spark, source_dir, out_dir, max_files_per_trigger, available_now)
    labels = topic_labels(posts, model, terms)
    counts = (labels.groupBy(F.window("created_at", WINDOW).alias("w"), "label")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "label", "n"))
    path = os.path.join(out_dir, "post_label_windows")

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", checkpoint_path(out_dir, "post_label_windows")))
    return run(writer, available_now, follows=ingest), path


def stream_sentence_scores_to(spark: SparkSession, source_dir: str, ref_dir: str, out_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score every sentence of each post once, as it arrives, into a Parquet folder."""
    lex = load_lexicon(read_table(spark, ref_dir, "lexicon"))
    posts, ingest = posts_once(spark, source_dir, out_dir, max_files_per_trigger, available_now)
    cleaned = posts.withColumn("text", truncate_at_links(F.col("text")))
    rows = score_sentences(cleaned, lex).select(
        "status_id", "sentence_id", "sentence", "word_count", "score", "polarity")
    path = os.path.join(out_dir, "sentence_scores")
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint_path(out_dir, "sentence_scores")))
    return run(writer, available_now, follows=ingest), path


LOADED_SCHEMA = ("status_id bigint, created_at timestamp, received_at timestamp, user_id bigint, "
                 "lang string, text string, is_repost boolean, repost_of_id bigint, source string, "
                 "reason string, table string, day date")


def _ingest_name(out_dir: str) -> str:
    return f"ingest into {out_dir}"


def ingest_stream(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Continuously load arriving posts into ``out_dir`` (table=posts / table=quarantine, by day).

    Each batch keeps the earliest arrival per status_id within the batch and
    appends only ids not stored yet (by this or any earlier batch, including an
    interrupted attempt of the same batch), so stops, restarts and replays never
    load a post twice and no file is rewritten.
    """
    stream = stream_table(spark, source_dir, "statuses", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        tagged = feed.tag_for_loading(feed.first_arrivals(batch, feed.STATUS_COLUMNS))
        append_new_keys(spark, tagged, out_dir, "status_id", LOADED_SCHEMA, ["table", "day"])

    writer = (stream.writeStream.queryName(_ingest_name(out_dir)).foreachBatch(load)
              .option("checkpointLocation", checkpoint_path(out_dir, "ingest")))
    return run(writer, available_now), out_dir
