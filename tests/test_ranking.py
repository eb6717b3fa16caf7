"""Exact row numbers without sending a hot group to one task."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from storyfeed.operators import ranking
from tests.helpers import as_bag


def test_row_number_matches_window_on_skewed_groups(spark):
    # Made-up rows: one outlet holds most of them, one group is null.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "publication string, id long")
    got = ranking.row_number(df, ["publication"], [F.col("id").asc()], "turn", partitions=8)
    expected = df.withColumn("turn", F.row_number().over(Window.partitionBy("publication").orderBy("id")))
    assert as_bag(got.collect()) == as_bag(expected.collect())
    overall = ranking.row_number(df, [], [F.col("id").desc(), F.col("publication").asc_nulls_last()], "position", partitions=8)
    positions = sorted(r.position for r in overall.collect())
    assert positions == list(range(1, len(rows) + 1))
