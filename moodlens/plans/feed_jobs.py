"""Jobs on the raw post feed: dedupe, filters, link handling, quality reports, loading.

Writers take an output folder; when none is given a fresh folder under the
session's shared output root is used (see ``moodlens.session``).
"""

from __future__ import annotations

import os

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.functions.dates import MICROS_PER_HOUR, utc_date
from moodlens.functions.text import is_blank, remove_links, truncate_at_links
from moodlens.plans import common
from moodlens.plans.sentence_sql import FIRST_ARRIVALS_CTE, with_ctes
from moodlens.session import new_output_dir, path_exists
from moodlens.sources import statuses as feed
from moodlens.sources.tables import STATUSES_SCHEMA, read_table

POST_TABLE_SCHEMA = T.StructType(STATUSES_SCHEMA.fields + [T.StructField("day", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(STATUSES_SCHEMA.fields + [
    T.StructField("reason", T.StringType()), T.StructField("day", T.DateType())])

_FIRST = with_ctes(FIRST_ARRIVALS_CTE)


def dedupe_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post (its first arrival) with the number of rows that carried its id."""
    return feed.dedupe_statuses(read_table(spark, base_dir, "statuses"))


DEDUPE_STATUSES_SQL = _FIRST + """
SELECT f.*, c.copies_seen FROM first_arrivals f
JOIN (SELECT status_id, count(*) AS copies_seen FROM statuses GROUP BY status_id) c USING (status_id)"""


def posts_in_language(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """Posts whose supplied language tag equals ``lang`` exactly (no detection)."""
    first = common.posts(spark, base_dir, ["created_at", "lang", "text"])
    return feed.posts_in_language(first, lang).select("status_id", "created_at", "lang", "text")


POSTS_IN_LANGUAGE_SQL = _FIRST + """
SELECT status_id, created_at, lang, text FROM first_arrivals WHERE lang = 'en'"""


def original_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that are not reposts; a missing flag counts as original."""
    first = common.posts(spark, base_dir, ["user_id", "is_repost", "text"])
    return feed.original_posts(first).select("status_id", "user_id", "is_repost", "text")


ORIGINAL_POSTS_SQL = _FIRST + """
SELECT status_id, user_id, is_repost, text FROM first_arrivals WHERE NOT coalesce(is_repost, false)"""


def truncate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's text cut at the first lower-case 'http'."""
    first = common.posts(spark, base_dir, ["text"])
    return first.select("status_id", truncate_at_links(F.col("text")).alias("clean_text"))


TRUNCATE_AT_LINKS_SQL = _FIRST + """
SELECT status_id, split_part(text, 'http', 1) AS clean_text FROM first_arrivals"""


def remove_links_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's text with only the links deleted."""
    first = common.posts(spark, base_dir, ["text"])
    return first.select("status_id", remove_links(F.col("text")).alias("clean_text"))


REMOVE_LINKS_ONLY_SQL = _FIRST + r"""
SELECT status_id,
  regexp_replace(text, '(^|[ \t\n\x0B\f\r])[hH][tT][tT][pP][sS]?://[^ \t\n\x0B\f\r]*', '\1', 'g') AS clean_text
FROM first_arrivals"""


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per supplied language tag (null kept as its own row) and their share."""
    first = common.posts(spark, base_dir, ["lang"])
    counts = first.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("lang", "n", (F.col("n") / total).alias("share"))


LANGUAGE_MIX_SQL = _FIRST + """
SELECT lang, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM first_arrivals GROUP BY lang"""


def late_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feed quality: rows, posts, redeliveries, late first arrivals, delays, empty texts.

    Rows are first reduced per post (one shuffle on ``status_id``, of times and a flag for
    blank text), then per day, which is a tiny second aggregate.
    """
    statuses = read_table(spark, base_dir, "statuses").withColumn("blank", is_blank(F.col("text")))
    per_post = feed.first_arrivals(statuses, ["created_at", "received_at", "blank"], with_copies=True)
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    per_day = per_post.select(
        utc_date(F.col("created_at")).alias("day"), "copies_seen",
        delay.alias("delay"), "blank")
    return per_day.groupBy("day").agg(
        F.sum("copies_seen").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("copies_seen") > 1).alias("redelivered"),
        F.count_if(F.col("delay") > MICROS_PER_HOUR).alias("late"),
        F.max(F.floor(F.col("delay") / 1_000_000)).cast("bigint").alias("max_delay_s"),
        F.count_if(F.col("blank")).alias("empty_text"))


LATE_STATUS_REPORT_SQL = _FIRST + r""",
per_post AS (
  SELECT f.status_id, CAST(timezone('UTC', f.created_at) AS DATE) AS day, c.copies_seen,
    epoch_us(f.received_at) - epoch_us(f.created_at) AS delay,
    (f.text IS NULL OR NOT regexp_matches(f.text, '[^ \t\n\x0B\f\r]')) AS blank
  FROM first_arrivals f JOIN (SELECT status_id, count(*) AS copies_seen FROM statuses GROUP BY 1) c
  USING (status_id)
)
SELECT day, CAST(sum(copies_seen) AS BIGINT) AS rows, count(*) AS posts,
  count(*) FILTER (WHERE copies_seen > 1) AS redelivered,
  count(*) FILTER (WHERE delay > 3600000000) AS late,
  CAST(max(floor(delay / 1000000)) AS BIGINT) AS max_delay_s,
  count(*) FILTER (WHERE blank) AS empty_text
FROM per_post GROUP BY day"""


def ingest_statuses_to(spark: SparkSession, statuses: DataFrame, out_dir: str) -> tuple[str, str]:
    """Load raw posts into ``out_dir``/table=posts and ``out_dir``/table=quarantine, by day.

    Both tables come out of one pass over the feed: each first arrival is tagged
    with its destination and written with ``partitionBy("table", "day")``.
    Returns both table paths. Every distinct ``status_id`` ends in exactly one
    of the two tables.
    """
    tagged = feed.tag_for_loading(feed.first_arrivals(statuses, feed.STATUS_COLUMNS))
    tagged.write.partitionBy("table", "day").parquet(out_dir)
    return os.path.join(out_dir, "table=posts"), os.path.join(out_dir, "table=quarantine")


def ingest_statuses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, deduplicated post table written by day; returns the loaded rows."""
    out_dir = out_dir or new_output_dir(spark, "ingest_statuses")
    posts_path, _ = ingest_statuses_to(spark, read_table(spark, base_dir, "statuses"), out_dir)
    return spark.read.schema(POST_TABLE_SCHEMA).parquet(posts_path).select(
        *[f.name for f in POST_TABLE_SCHEMA.fields])


INGEST_STATUSES_SQL = _FIRST + r"""
SELECT status_id, created_at, received_at, user_id, lang, text, coalesce(is_repost, false) AS is_repost,
  repost_of_id, source, CAST(timezone('UTC', created_at) AS DATE) AS day
FROM first_arrivals WHERE text IS NOT NULL AND regexp_matches(text, '[^ \t\n\x0B\f\r]')"""


def merge_new_statuses(spark: SparkSession, batch: DataFrame, table_path: str) -> int:
    """Insert the batch's posts whose ``status_id`` is not yet in the table at ``table_path``.

    Each new post is inserted with its earliest row of the batch; posts already
    stored stay unchanged, so merging the same batch again inserts nothing.
    Returns the number of inserted rows.
    """
    first = feed.first_arrivals(batch, feed.STATUS_COLUMNS)
    new = first
    if path_exists(spark, table_path):
        stored = spark.read.schema(STATUSES_SCHEMA).parquet(table_path).select("status_id")
        new = first.join(stored, "status_id", "left_anti")
    new = new.select(*feed.STATUS_COLUMNS).persist()
    inserted = new.count()
    if inserted:
        new.write.mode("append").parquet(table_path)
    new.unpersist()
    return inserted


UPSERT_CUTOFF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def upsert_statuses(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    cutoff: datetime = UPSERT_CUTOFF) -> DataFrame:
    """Load the feed in two arrival batches with keyed merges, repeating the second merge.

    The repeat shows the merge is a no-op on data it has already stored.
    """
    table_path = os.path.join(out_dir or new_output_dir(spark, "upsert_statuses"), "posts")
    statuses = read_table(spark, base_dir, "statuses")
    early = F.unix_micros("received_at") < F.lit(int(cutoff.timestamp() * 1_000_000))
    merge_new_statuses(spark, statuses.where(early), table_path)
    merge_new_statuses(spark, statuses.where(~early), table_path)
    merge_new_statuses(spark, statuses.where(~early), table_path)
    return spark.read.schema(STATUSES_SCHEMA).parquet(table_path)


UPSERT_STATUSES_SQL = _FIRST + """
SELECT * FROM first_arrivals"""
