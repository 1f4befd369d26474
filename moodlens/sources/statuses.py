"""Raw post feed: first-arrival dedupe and the clean post table.

The feed repeats deliveries (same ``status_id``, later ``received_at``) and stores
some rows twice. Every job works from the first arrival of each post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.dates import utc_date
from moodlens.functions.text import is_blank

STATUS_COLUMNS = ["status_id", "created_at", "received_at", "user_id", "lang", "text",
                  "is_repost", "repost_of_id", "source"]


def first_arrivals(statuses: DataFrame, columns: list[str] | None = None,
                   with_copies: bool = False) -> DataFrame:
    """One row per ``status_id``: the row with the earliest ``received_at``.

    ``columns`` limits the carried columns (``status_id`` and ``received_at`` are
    always read) so the scan prunes everything else. The pick is a rank-1 filter
    over a window on ``status_id`` ordered by arrival, which the optimizer runs
    as a partial top-1 per key before the shuffle and a final one after it (a
    hash aggregate cannot carry text in its buffer, so it would fall back to
    sorting twice). The result is hash-partitioned by ``status_id``, which later
    per-post and per-sentence steps reuse without another shuffle.
    ``with_copies`` adds ``copies_seen``, the number of rows with the id.
    """
    wanted = [c for c in (columns or STATUS_COLUMNS) if c != "status_id"]
    read = list(dict.fromkeys(["status_id", "received_at"] + wanted))
    by_id = Window.partitionBy("status_id")
    ranked = statuses.select(*read).withColumn(
        "_rank", F.row_number().over(by_id.orderBy(F.col("received_at").asc())))
    if with_copies:
        ranked = ranked.withColumn("copies_seen", F.count(F.lit(1)).over(by_id))
    first = ranked.where(F.col("_rank") == 1)
    return first.select("status_id", *wanted, *(["copies_seen"] if with_copies else []))


def dedupe_statuses(statuses: DataFrame) -> DataFrame:
    """All columns of each post's first arrival plus how many rows carried its id."""
    return first_arrivals(statuses, STATUS_COLUMNS, with_copies=True)


def posts_in_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose supplied tag equals ``lang`` exactly; null and other tags drop."""
    return posts.where(F.col("lang") == F.lit(lang))


def original_posts(posts: DataFrame) -> DataFrame:
    """Posts that are not reposts; a missing flag counts as original."""
    return posts.where(~F.coalesce(F.col("is_repost"), F.lit(False)))


def tag_for_loading(first: DataFrame) -> DataFrame:
    """Route first arrivals to the post table or to quarantine.

    A post with null or blank text goes to quarantine with reason ``empty_text``.
    Loaded rows get ``is_repost`` null -> false. Every row gets ``day``, the UTC
    date of ``created_at``, and ``table`` ('posts' or 'quarantine').
    """
    blank = is_blank(F.col("text"))
    return first.select(
        *[c for c in STATUS_COLUMNS if c != "is_repost"],
        F.when(blank, F.col("is_repost")).otherwise(
            F.coalesce(F.col("is_repost"), F.lit(False))).alias("is_repost"),
        F.when(blank, F.lit("empty_text")).alias("reason"),
        utc_date(F.col("created_at")).alias("day"),
        F.when(blank, F.lit("quarantine")).otherwise(F.lit("posts")).alias("table"))
