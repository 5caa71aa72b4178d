"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_ROWS = 100_000


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The shard from 0 on that draws the best lot for a key.

    Each shard draws from an exponential distribution with its weight as the rate, seeded by the key
    and the shard's number alone, and the smallest lot wins. So a shard gets rows in proportion to
    its weight, and a further shard takes rows from all others and moves none between them. Equal
    keys, null included, share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def lot(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + F.lit(0.5)) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("lot"), F.lit(shard).alias("shard"))

    lots = [lot(shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*lots) if len(lots) > 1 else lots[0])["shard"]


def assign_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the place of the record within its shard, gapless from 0.

    Rows are numbered within blocks of a shard and moved on by the rows of the blocks before, so no
    task sorts a whole shard. Columns of these names are replaced. Repeated rows each get a slot of
    their own; an empty table stays empty.
    """
    blocks = max(1, math.ceil(records.count() / _BLOCK_ROWS))
    placed = records.withColumns({"shard": rendezvous_shard(key, weights), "_block": F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key))
    numbered = placed.withColumn("_place", within).join(starts, ["shard", "_block"])
    slot = (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot")
    return numbered.select(*(x for x in records.columns if x not in ("shard", "slot")), "shard", slot)
