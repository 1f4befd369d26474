"""Statistics without spread, tables stored as folders, and models supplied in turn."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, table_dir
from moodlens.operators import stats
from moodlens.operators.inference import model_column
from moodlens.sources.tables import stream_table


def counts(spark, values):
    return stats.value_counts(spark.createDataFrame([(v,) for v in values], "score double")
                              .withColumn("score", F.col("score").cast("decimal(12,9)")), "score")


@pytest.mark.parametrize("values", [[], [0.5]])
def test_density_needs_two_values(spark, values):
    for curve in (stats.score_density_from_counts, stats.binned_density_from_counts, stats.average_density_from_counts):
        assert rows_of(curve(spark, counts(spark, values))) == []


def test_equal_values_take_their_size_as_spread(spark):
    assert stats.density_inputs(spark, counts(spark, [0.1] * 3)).first().h == pytest.approx(0.9 * 0.1 * 3 ** -0.2)


def test_summary_has_one_row_without_values(spark):
    assert rows_of(stats.summary_from_counts(spark, counts(spark, []))) == [(None,) * 6]


def test_streams_read_folder_tables(spark, tmp_path):
    source = f"{table_dir('sf0.001')}/label_feed.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "tables" / "label_feed.parquet"))
    (tmp_path / "tables" / "lexicon.parquet").mkdir()
    shutil.copy(source, tmp_path / "tables" / "label_feed-2.parquet")
    stream = stream_table(spark, str(tmp_path / "tables"), "label_feed")
    stream.writeStream.format("memory").queryName("folder_feed").trigger(availableNow=True).start().awaitTermination()
    assert spark.table("folder_feed").count() == 2 * spark.read.parquet(source).count()


def test_each_call_uses_its_own_model(spark):
    texts = spark.createDataFrame([("ab",)], "t string")
    for n in (1, 2):
        got = texts.select(model_column(F.col("t"), lambda n=n: lambda s: pd.Series([n] * len(s))))
        assert rows_of(got) == [(n,)]
