"""Copies of a row are removed, and counted on request."""

import pytest
from pyspark.sql import functions as F

from ticktally.operators.dedupe import distinct_by_id
from ticktally.sources import read_input

CASES = [("text_lines", "line_id", ("line_id", "recv_ts", "shard", "line")),
         ("metric_points", "point_id", ("point_id", "series_id", "point_ts", "value", "reading"))]


@pytest.mark.parametrize("table,id_col,cols", CASES)
def test_one_row_per_id(spark, odd, table, id_col, cols):
    df = read_input(spark, odd, table)
    got = distinct_by_id(df, id_col, cols)
    assert got.count() == df.select(id_col).distinct().count() < df.count()
    assert got.columns == list(cols)


def test_copies_are_counted(spark, odd):
    df = read_input(spark, odd, "metric_points")
    got = distinct_by_id(df, "point_id", ("point_id",), copies="copies")
    want = df.groupBy("point_id").agg(F.count(F.lit(1)).alias("copies"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.filter("copies > 1").count() > 0


def test_the_id_must_be_kept(spark):
    df = spark.createDataFrame([(1, "a")], "line_id long, line string")
    with pytest.raises(ValueError):
        distinct_by_id(df, "line_id", ("line",))
