"""Streams: split input into several arriving files, stop and restart, compare with batch."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from moodlens.models.sentence_models import batch_model
from moodlens.plans import feed_jobs, sentence_jobs, stream_jobs
from moodlens.sources.tables import SCHEMAS, read_table
from moodlens.streaming import label_feed as feed_streams
from moodlens.streaming import posts as post_streams
from moodlens.streaming.sinks import append_new_keys, read_all_snapshots, read_latest_snapshot


def _split_files(spark, base, name, order_col, parts, dest):
    """Write the table as ``parts`` files in arrival order (input built for the test)."""
    df = read_table(spark, base, name).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        tmp = os.path.join(dest, f"_tmp_{name}_{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, src), os.path.join(dest, f"{name}-{i:03d}.parquet")))
    return paths


@pytest.fixture(scope="module")
def arriving(spark, odd_dir, tmp_path_factory):
    """Source folder whose files can be released in steps, plus the lexicon and term tables."""
    root = str(tmp_path_factory.mktemp("arriving"))
    src = os.path.join(root, "src")
    os.makedirs(src)
    steps = {
        "statuses": _split_files(spark, odd_dir, "statuses", "received_at", 4, root),
        "label_feed": _split_files(spark, odd_dir, "label_feed", "offset", 4, root),
    }
    for name in ("lexicon", "tracked_terms", "profanity_terms"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))

    def release(k):
        # files "arrive" in order: later files get later modification times
        for name, files in steps.items():
            for i, (tmp, final) in enumerate(files[:k]):
                target = os.path.join(src, os.path.basename(final))
                if not os.path.exists(target):
                    shutil.copy(tmp, target)
                    os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return src, release


def test_streams_across_restart(spark, odd_dir, arriving, tmp_path):
    src, release = arriving
    out = str(tmp_path / "out")
    release(2)
    post_streams.publish_labels(spark, src, odd_dir, out, max_files_per_trigger=1)
    post_streams.stream_sentence_scores_to(spark, src, odd_dir, out, max_files_per_trigger=1)
    post_streams.ingest_stream(spark, src, os.path.join(out, "ingest"), max_files_per_trigger=1)
    post_streams.post_label_windows(spark, src, odd_dir, out, max_files_per_trigger=1)
    feed_streams.index_feed(spark, src, out, max_files_per_trigger=1)
    feed_streams.window_counts(spark, src, out, max_files_per_trigger=1)
    release(4)
    for _ in range(2):  # restart, then a run with nothing new
        post_streams.publish_labels(spark, src, odd_dir, out, max_files_per_trigger=1)
        _, scores = post_streams.stream_sentence_scores_to(spark, src, odd_dir, out, max_files_per_trigger=1)
        post_streams.ingest_stream(spark, src, os.path.join(out, "ingest"), max_files_per_trigger=1)
        _, windows = post_streams.post_label_windows(spark, src, odd_dir, out, max_files_per_trigger=1)
        _, index = feed_streams.index_feed(spark, src, out, max_files_per_trigger=1)
        _, counts = feed_streams.window_counts(spark, src, out, max_files_per_trigger=1)

    con = duck(odd_dir)
    labels = spark.read.schema(post_streams.LABEL_RECORD_SCHEMA).json(os.path.join(out, "labels"))
    assert_same_rows(rows_of(labels), con.sql(stream_jobs.STREAM_TOPIC_SENTIMENT_SQL).fetchall())
    got_scores = spark.read.parquet(scores).select("status_id", "sentence_id", "sentence", "word_count",
                                                   "score", "polarity")
    assert_same_rows(rows_of(got_scores), con.sql(sentence_jobs.SENTENCE_SCORES_SQL).fetchall())
    loaded = spark.read.schema(post_streams.LOADED_SCHEMA).parquet(os.path.join(out, "ingest"))
    posts = loaded.where("table = 'posts'").select(*[f.name for f in feed_jobs.POST_TABLE_SCHEMA.fields])
    assert_same_rows(rows_of(posts), con.sql(feed_jobs.INGEST_STATUSES_SQL).fetchall())
    assert loaded.select("status_id").distinct().count() == loaded.count()
    latest = read_latest_snapshot(spark, windows, "window_start timestamp, label string, n bigint")
    assert_same_rows(rows_of(latest), con.sql(stream_jobs.STREAM_POST_LABEL_WINDOWS_SQL).fetchall())
    latest = feed_streams.read_window_counts(spark, counts)
    assert_same_rows(rows_of(latest), con.sql(stream_jobs.LABEL_WINDOW_COUNTS_SQL).fetchall())
    idx = spark.read.parquet(index)
    distinct = read_table(spark, odd_dir, "label_feed").select("topic", "partition", "offset").distinct().count()
    assert idx.count() == distinct == idx.select("topic", "partition", "offset").distinct().count()


def test_streams_share_an_ingest_and_end_with_it(spark, odd_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    shutil.copy(os.path.join(odd_dir, "statuses.parquet"), os.path.join(src, "statuses-1.parquet"))
    labels, path = post_streams.publish_labels(spark, src, odd_dir, out, available_now=False)
    scores, _ = post_streams.stream_sentence_scores_to(spark, src, odd_dir, out, available_now=False)
    ingest, = (q for q in spark.streams.active if q.id not in (labels.id, scores.id))
    ingest.processAllAvailable()
    labels.processAllAvailable()
    got = spark.read.schema(post_streams.LABEL_RECORD_SCHEMA).json(path)
    assert_same_rows(rows_of(got), duck(odd_dir).sql(stream_jobs.STREAM_TOPIC_SENTIMENT_SQL).fetchall())
    with open(os.path.join(src, "statuses-2.parquet"), "wb") as broken:
        broken.write(b"made up for the test: no Parquet file")
    assert labels.awaitTermination(120) and scores.awaitTermination(120)
    assert ingest.exception() is not None and not spark.streams.active


@pytest.mark.parametrize("name", ["stream_keyed_labels", "stream_label_echo", "stream_post_label_windows",
                                  "stream_sentence_scores"])
def test_first_arrival_counts_within_one_batch(spark, odd_dir, name):
    expected = duck(odd_dir).sql(getattr(stream_jobs, f"{name.upper()}_SQL")).fetchall()
    assert_same_rows(rows_of(getattr(stream_jobs, name)(spark, odd_dir)), expected)


def test_late_records_dropped_after_window_closes(spark, tmp_path):
    # made-up label records for the test: one topic, one label, batches released in turn
    src = str(tmp_path / "src")
    os.makedirs(src)
    out = str(tmp_path / "out")
    times = [["00:05", "00:20"], ["02:00"], ["02:05"], ["00:30"], ["04:00"]]
    offset = 0
    for i, batch in enumerate(times):
        rows = []
        for t in batch:
            rows.append((None, bytearray(b"Negative"), "t", 0, offset, f"2026-03-01 {t}:00", 0))
            offset += 1
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                         "ts string, timestamp_type int")
        df = df.select("key", "value", "topic", "partition", "offset",
                       F.to_timestamp("ts").alias("timestamp"), "timestamp_type")
        tmp = str(tmp_path / f"tmp{i}")
        df.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        target = os.path.join(src, f"label_feed-{i:03d}.parquet")
        shutil.copy(os.path.join(tmp, f), target)
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        _, path = feed_streams.window_counts_late(spark, src, out)
    got = {(r.window_start.hour, r.n) for r in spark.read.parquet(path).collect()}
    assert got == {(0, 2), (2, 2)}


def test_append_new_keys_replay_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k bigint, v string, d string"
    rows = spark.createDataFrame([(i, f"v{i}", "a" if i % 2 else "b") for i in range(20)], schema)
    append_new_keys(spark, rows.where("k < 12"), path, "k", schema, ["d"])
    append_new_keys(spark, rows, path, "k", schema, ["d"])
    append_new_keys(spark, rows, path, "k", schema, ["d"])
    got = spark.read.schema(schema).parquet(path)
    assert got.count() == 20 and got.select("k").distinct().count() == 20


def test_window_output_follows_the_batch_not_the_history(spark, tmp_path):
    # Made up for the test: one hour of labels per file; the last file replays the first and adds a late record.
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    hour = lambda h: [(None, b"Neutral", "air", 0, 10 * h + i, datetime(2026, 3, 1, h, i), 0) for i in range(5)]
    files = [hour(h) for h in range(6)] + [hour(0) + [(None, b"Positive", "air", 0, 99, datetime(2026, 3, 1, 0, 30), 0)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["label_feed"]).coalesce(1).write.parquet(os.path.join(src, f"label_feed-{i}.parquet"))
        _, path = feed_streams.window_counts(spark, src, out)
        _, index = feed_streams.index_feed(spark, src, out)
    sizes = read_all_snapshots(spark, path, feed_streams.WINDOW_SCHEMA).groupBy("batch").count().collect()
    assert sorted((r.batch, r["count"]) for r in sizes) == [*((i, 1) for i in range(6)), (6, 2)]
    got = {(r.window_start.hour, r.label): r.n for r in feed_streams.read_window_counts(spark, path).collect()}
    assert got == {**{(h, "Neutral"): 5 for h in range(6)}, (0, "Positive"): 1}
    assert spark.read.parquet(index).count() == 31
    assert not os.path.exists(os.path.join(out, "_checkpoints", "label_index", "state"))


def test_a_batch_leaves_one_file_per_topic_and_day(spark, tmp_path):
    # Made up for the test: label records of two topics and three days, all in one batch.
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    rows = [(None, b"Neutral", topic, 0, i, datetime(2026, 3, 1 + i % 3, 5), 0) for topic in ("air", "rail") for i in range(120)]
    spark.createDataFrame(rows, SCHEMAS["label_feed"]).write.parquet(os.path.join(src, "label_feed.parquet"))
    feed_streams.window_counts(spark, src, out)
    _, index = feed_streams.index_feed(spark, src, out)
    for table in (index, os.path.join(out, "window_records")):
        stored = spark.read.parquet(table)
        assert stored.count() == 240 and len(stored.inputFiles()) == 6


def times_scored(spark, base_dir, records) -> int:
    """How often the plan of ``records`` made from the posts' labels takes a text's scoring tokens."""
    labels = post_streams.topic_labels(read_table(spark, base_dir, "statuses"), *post_streams._inputs(spark, base_dir, None))
    return records(labels)._jdf.queryExecution().optimizedPlan().toString().count("|[,;:], 0)")


def test_label_records_score_each_post_once(spark, small_dir):
    assert times_scored(spark, small_dir, post_streams.label_records) == 1


def test_keyed_records_score_each_post_once(spark, small_dir):
    assert times_scored(spark, small_dir, post_streams.keyed_label_records) == 1


def test_echoed_labels_score_each_post_once(spark, small_dir):
    assert times_scored(spark, small_dir, lambda labels: post_streams.label_records(labels).select("value")) == 1


def test_echo_labels_each_post_once(spark, tmp_path, capfd):
    # Made up for the test: six posts about one term, fewer than the preview shows, and one of them delivered twice.
    src, labelled, at = str(tmp_path / "src"), str(tmp_path / "labelled"), datetime(2026, 3, 1)
    posts = [(i, at, at, 1, "en", f"The train number {i} came.", False, None, "web") for i in (*range(6), 0)]
    spark.createDataFrame(posts, SCHEMAS["statuses"]).write.parquet(os.path.join(src, "statuses.parquet"))
    spark.createDataFrame([(1, "train", "en", 10, True, at)], SCHEMAS["tracked_terms"]).write.parquet(os.path.join(src, "tracked_terms.parquet"))

    def counting():
        def label(sentences):
            with open(labelled, "a") as f:
                f.writelines(f"{s}\n" for s in sentences)
            return sentences.str.slice(0, 3)
        return label

    _, path = post_streams.echo_labels(spark, src, src, str(tmp_path / "out"), model=batch_model(counting))
    assert [r.value for r in read_all_snapshots(spark, path, "value string").collect()] == ["The"] * 6
    with open(labelled) as f:
        assert sorted(f) == [f"The train number {i} came.\n" for i in range(6)]
    assert capfd.readouterr().out.count("|The") == 6


def test_label_windows_score_each_post_once(spark, small_dir):
    assert times_scored(spark, small_dir, lambda labels: labels.groupBy("label").count()) == 1
