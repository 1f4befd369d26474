"""URL filters: block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes (entry, changed_on, listed, category) into intervals in which an entry held.

    An entry's state lasts from its change to its next one: valid_from inclusive, valid_to
    exclusive, null while it still holds. Of several changes on one day, listing wins, then
    the greatest category. Changes without an entry or a date are left out.
    """
    daily = (
        entries.select(F.lower(F.trim("entry")).alias("entry"), F.col("changed_on").cast("date").alias("valid_from"),
                       F.coalesce("listed", F.lit(False)).alias("listed"), "category")
        .filter("entry != '' and valid_from is not null")
        .groupBy("entry", "valid_from").agg(F.max(F.struct("listed", "category")).alias("state")))
    changes = Window.partitionBy("entry").orderBy("valid_from")
    return (daily.withColumn("valid_to", F.lead("valid_from").over(changes)).filter("state.listed")
            .select("entry", "valid_from", "valid_to", F.col("state.category").alias("category")))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries in force on the day of its fetch.

    An entry covers its host and all hosts below it; the most specific one in force decides.
    Hosts and days are judged once each, however many pages they have, and the verdict is
    then joined to the captures. ``captures`` has page_id, url and fetched_at. One row for
    each input row: page_id, url, host, fetched_on, blocked, entry, category and
    listed_since. A capture without a host or a fetch time is not blocked.
    """
    given = captures.select("page_id", "url", url_host(F.col("url")).alias("host"),
                            F.to_date("fetched_at").alias("fetched_on"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    is_address = F.col("host").rlike(r"^[0-9.]+$|:")
    visits = (given.filter("host is not null and fetched_on is not null").select("host", "fetched_on").distinct()
              .withColumn("covered_by", F.explode(F.when(is_address, F.array("host")).otherwise(above))))
    in_force = (F.col("covered_by") == F.col("entry")) & (F.col("fetched_on") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    verdicts = (
        visits.join(entry_intervals(entries), in_force)
        .groupBy("host", "fetched_on")
        .agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "category", "valid_from")).alias("by")))
    return (given.join(verdicts, ["host", "fetched_on"], "left")
            .select("page_id", "url", "host", "fetched_on", F.col("by").isNotNull().alias("blocked"), "by.entry",
                    "by.category", F.col("by.valid_from").alias("listed_since")))
