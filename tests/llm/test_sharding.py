"""Shards are stable, follow their weights and number their rows without gaps."""

import pytest
from pyspark.sql import functions as F

from ticktally.llm import sharding


def test_a_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    few, more = sharding.rendezvous_shard("doc_id", [1.0] * 5), sharding.rendezvous_shard("doc_id", [1.0] * 6)
    moved = keys.select(few.alias("a"), more.alias("b")).where("a != b")
    assert moved.where("b != 5").count() == 0
    assert 600 < moved.count() < 1100


def test_slots_weights_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", 100)
    rows = [(k, "x") for k in range(3000)] + [(7, "x"), (7, "y"), (None, None)]
    records = spark.createDataFrame(rows, "doc_id long, shard string")
    found = sharding.assign_shards(records, [1.0, 3.0])
    assert found.columns == ["doc_id", "shard", "slot"]
    sizes = {x["shard"]: x for x in found.groupBy("shard").agg(F.count("*").alias("n"), F.count_distinct("slot").alias("d"), F.max("slot").alias("m")).collect()}
    assert all(x["n"] == x["d"] == x["m"] + 1 for x in sizes.values())
    assert 2.5 < sizes[1]["n"] / sizes[0]["n"] < 3.6
    assert found.where("doc_id = 7").select("shard").distinct().count() == 1
    assert sharding.assign_shards(records.limit(0), [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("doc_id", [1.0, 0.0])
