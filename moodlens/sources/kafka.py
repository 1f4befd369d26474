"""Message-broker ends of the streams.

Spark's Kafka connector (``spark-sql-kafka``) reads topics into exactly the
record layout of the label feed (key, value, topic, partition, offset,
timestamp, timestampType) and writes DataFrames with ``key`` and ``value``
columns to a topic. The connector is a separate package; these helpers fail
with a clear message when it is not on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _require_connector(spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
    except Exception as exc:
        raise RuntimeError("the Kafka connector (spark-sql-kafka) is not on the classpath; "
                           "add it with --packages or spark.jars.packages") from exc


def read_label_topics(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Stream the label topics as label-feed records (``timestamp_type`` renamed)."""
    _require_connector(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.withColumnRenamed("timestampType", "timestamp_type")


def label_topic_writer(records: DataFrame, servers: str, topic: str,
                       checkpoint: str) -> DataStreamWriter:
    """A writer publishing (key, value) records to ``topic``; delivery is at least once."""
    _require_connector(records.sparkSession)
    out = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint))
