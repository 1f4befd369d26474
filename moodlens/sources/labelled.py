"""Hand-labelled posts: loading from the table or from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_RENAMES = {"tweet_id": "id", "airline_sentiment": "sentiment"}


def load_labelled_posts(rated: DataFrame) -> DataFrame:
    """(id, text, sentiment): renamed, rows without text dropped, one row per id.

    Empty text and null labels stay. Rows sharing an id are identical copies,
    so a hash-based ``distinct`` (partial before the shuffle) keeps one of each.
    """
    renamed = rated.withColumnsRenamed(LABELLED_RENAMES).select("id", "text", "sentiment")
    return renamed.na.drop(subset=["text"]).distinct()


CSV_COLUMNS = ["tweet_id", "airline_sentiment", "airline", "text"]

CSV_READ_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("airline_sentiment", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("text", T.StringType()),
])


def write_labelled_csv(rated: DataFrame, path: str) -> None:
    """Write tweet_id, airline_sentiment, airline and text, each id once, as header CSV.

    Fields that need it are quoted and inner quotes doubled, so multi-line and
    quoted texts survive a strict read.
    """
    once = rated.select(*CSV_COLUMNS).distinct()
    (once.write
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_labelled_csv(spark: SparkSession, path: str, strict: bool = True,
                      schema: T.StructType | None = None) -> DataFrame:
    """Read a labelled CSV export as the training job does: header, inferred or given types.

    ``strict`` adds multi-line records and doubled-quote escaping; without it the
    reader's defaults apply, which split quoted newlines into extra rows and
    keep doubled quotes as they are. A multi-line file is read by one task per
    file, so exports should be written as many files.
    """
    reader = spark.read.option("header", True)
    if strict:
        reader = reader.option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    renamed = df.withColumnsRenamed(LABELLED_RENAMES).select("id", "text", "sentiment")
    return renamed.na.drop(subset=["text"])


def as_long_ids(df: DataFrame) -> DataFrame:
    """Cast ``id`` to a 64-bit integer (a strict read infers it; this pins the type)."""
    return df.withColumn("id", F.col("id").cast("bigint"))
