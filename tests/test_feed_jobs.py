"""Feed dedupe, filters, link handling, reports and loading, checked against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of
from moodlens.functions.text import remove_links, truncate_at_links
from moodlens.plans import feed_jobs as jobs

CASES = [
    (jobs.dedupe_statuses, jobs.DEDUPE_STATUSES_SQL),
    (jobs.posts_in_language, jobs.POSTS_IN_LANGUAGE_SQL),
    (jobs.original_posts, jobs.ORIGINAL_POSTS_SQL),
    (jobs.truncate_links, jobs.TRUNCATE_AT_LINKS_SQL),
    (jobs.remove_links_only, jobs.REMOVE_LINKS_ONLY_SQL),
    (jobs.language_mix, jobs.LANGUAGE_MIX_SQL),
    (jobs.late_status_report, jobs.LATE_STATUS_REPORT_SQL),
    (jobs.ingest_statuses, jobs.INGEST_STATUSES_SQL),
    (jobs.upsert_statuses, jobs.UPSERT_STATUSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    expected = duck(base).sql(sql).fetchall()
    assert_same_rows(rows_of(job(spark, base)), expected)


def test_link_rules(spark):
    df = spark.createDataFrame(
        [("a http://x b\nc HTTP",), ("see HTTPS://A.b/c?d and http://e then",), ("xhttp://no",), (None,)],
        "t string")
    rows = df.select(truncate_at_links(F.col("t")).alias("cut"), remove_links(F.col("t")).alias("rm")).collect()
    assert rows[0].cut == "a "
    assert rows[0].rm == "a  b\nc HTTP"
    assert rows[1].rm == "see  and  then"
    assert rows[2].cut == "x" and rows[2].rm == "xhttp://no"
    assert rows[3].cut is None and rows[3].rm is None


def test_ingest_partitions_ids(spark, odd_dir, tmp_path):
    posts_path, quarantine_path = jobs.ingest_statuses_to(
        spark, jobs.read_table(spark, odd_dir, "statuses"), str(tmp_path / "run"))
    loaded = {r[0] for r in spark.read.parquet(posts_path).select("status_id").collect()}
    quarantined = spark.read.parquet(quarantine_path)
    q_ids = {r[0] for r in quarantined.select("status_id").collect()}
    all_ids = {r[0] for r in jobs.read_table(spark, odd_dir, "statuses").select("status_id").distinct().collect()}
    assert loaded | q_ids == all_ids and not (loaded & q_ids)
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"empty_text"}


def test_repeated_merge_inserts_nothing(spark, odd_dir, tmp_path):
    table = str(tmp_path / "posts")
    statuses = jobs.read_table(spark, odd_dir, "statuses")
    first = jobs.merge_new_statuses(spark, statuses.where("received_at < '2026-03-15'"), table)
    second = jobs.merge_new_statuses(spark, statuses, table)
    again = jobs.merge_new_statuses(spark, statuses, table)
    stored = spark.read.parquet(table)
    assert again == 0 and first + second == stored.count()
    assert stored.select("status_id").distinct().count() == stored.count()
