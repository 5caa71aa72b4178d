"""Merkle trees over tables: one root for all records, and for each record the hashes that prove it.

Records lie in blocks of neighbouring leaves. Each block hashes its own tree, and then the blocks swap
their roots like a butterfly: in round after round a block meets the ones that stand at the same place in
the neighbouring groups, and all of them hash their common ancestors. After the last round every block
knows the root and all hashes beside its way up, so nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticktally.llm.storage import cut_lineage

_BLOCK_LEVELS = 10  # 1024 leaves a block
_ROUND_LEVELS = 4  # 16 blocks swap at a time


def record_hash(*columns: Column) -> Column:
    """SHA-256 of values as text, in lower-case hex: each as its bytes' number, a colon and the value, null as ``-``."""
    texts = [F.col(x).cast("string") if isinstance(x, str) else x.cast("string") for x in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's hash and its proof lead to; it differs from the tree's if either was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _levels(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the ``levels`` rows above them; each node is the hash of two below it, or of the last one."""
    rows = [nodes]
    for _ in range(levels):
        below = rows[-1]
        rows.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return rows


def _siblings(rows: list[list[str]], place: int) -> list[str]:
    """What stands beside a node's way up, an empty text where it goes up alone."""
    beside = [(row, (place >> level) ^ 1) for level, row in enumerate(rows[:-1])]
    return [row[i] if i < len(row) else "" for row, i in beside]


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add the leaf's place within its group, gapless from 0 in this order, and the group's size.

    Rows are sorted in ranges that may cut a group anywhere, and numbered from the sizes of the ranges.
    """
    ranges = leaves.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    rows = cut_lineage(ranges.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33).alias("_part")
    parts = rows.groupBy("_group", part).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(whole).alias("_size"))
    placed = rows.withColumn("_part", part).join(starts, ["_group", "_part"])
    return placed.select(*leaves.columns, (F.col("_row") + F.col("_shift")).alias("_place"), "_size")


def _block_roots(leaves: DataFrame) -> DataFrame:
    """The root of every block, with the number of blocks in its group."""
    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["_size"].iloc[0])
        tree = _levels(rows.sort_values("_place")["_leaf"].tolist(), min(_BLOCK_LEVELS, (size - 1).bit_length()))
        first = rows[["_group", "_block"]].iloc[:1]
        return first.assign(_blocks=((size - 1) >> _BLOCK_LEVELS) + 1, _node=tree[-1][0])

    return leaves.select("_group", "_block", "_place", "_size", "_leaf").groupBy("_group", "_block").applyInPandas(
        climb, "_group string, _block long, _blocks long, _node string")


def _swap(level: int):
    """One round for one set of partners, which know their groups' roots at this level."""
    def swap(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_block").reset_index(drop=True)[["_group", "_block", "_blocks", "_node", "_upper"]]
        left = (int(rows["_blocks"].iloc[0]) - 1).bit_length() - level
        nodes = rows["_node"].dropna().tolist()
        if left > 0 and nodes:
            tree = _levels(nodes, min(_ROUND_LEVELS, left))
            rows["_upper"] = [[*upper, *_siblings(tree, place)] for place, upper in enumerate(rows["_upper"])]
            rows["_node"] = tree[-1][0]
        return rows

    return swap


def _exchange(roots: DataFrame) -> DataFrame:
    """The root of its group (_root) and what stands beside the way up to it (_upper), for every block.

    In each round at most 16 blocks swap: those whose numbers differ only in the four bits of that round.
    Empty blocks fill the last group, so that each block has a partner in all neighbouring groups.
    """
    levels = F.when(F.col("_blocks") > 1, F.length(F.bin(F.col("_blocks") - 1))).otherwise(1) - 1
    group_size = F.pow(F.lit(2), levels - levels % _ROUND_LEVELS).cast("long")  # blocks in a group of the last round
    full = F.ceil(F.col("_blocks") / group_size).cast("long") * group_size
    empty = roots.where((F.col("_block") == F.col("_blocks") - 1) & (full > F.col("_blocks"))).select(
        "_group", F.explode(F.sequence("_blocks", full - 1)).alias("_block"), "_blocks", F.lit(None).cast("string").alias("_node"))
    blocks = roots.unionByName(empty).withColumn("_upper", F.array().cast("array<string>"))
    most = roots.agg(F.max("_blocks")).first()[0] or 1
    for level in range(0, (most - 1).bit_length(), _ROUND_LEVELS):
        before = F.col("_block").bitwiseAND((1 << level) - 1)
        after = F.shiftright("_block", level + _ROUND_LEVELS)
        blocks = cut_lineage(blocks.groupBy("_group", before, after).applyInPandas(_swap(level), blocks.schema))
    return blocks.where("_block < _blocks").select("_group", "_block", F.col("_node").alias("_root"), "_upper")


def _tree(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Leaves with their places, and what each of their blocks knows after the exchange."""
    placed = cut_lineage(_numbered(leaves, order).withColumn("_block", F.shiftright("_place", _BLOCK_LEVELS)))
    return placed, _exchange(cut_lineage(_block_roots(placed)))


def _with_proofs(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Leaves with the columns of their block and their proof within the group (_proof)."""
    shared = [x for x in blocks.columns if x not in ("_group", "_block", "_upper")]
    schema = StructType([*placed.schema, *(blocks.schema[x] for x in shared), StructField("_beside", ArrayType(StringType()))])

    def climb(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("_place")
        tree = _levels(rows["_leaf"].to_pylist(), min(_BLOCK_LEVELS, (rows["_size"][0].as_py() - 1).bit_length()))
        above = block["_upper"][0].as_py()
        beside = pa.array([[*_siblings(tree, place), *above] for place in range(len(rows))], block["_upper"].type)
        repeated = block.select(shared).take(pa.array([0] * len(rows), pa.int64()))
        return pa.Table.from_arrays([*rows.columns, *repeated.columns, beside], names=schema.names)

    proven = placed.groupBy("_group", "_block").cogroup(blocks.groupBy("_group", "_block")).applyInArrow(climb, schema)

    def sides(beside: Column, level: Column) -> Column:
        is_right = F.getbit("_place", level) == 1
        return F.struct(F.when(is_right, beside).otherwise("").alias("before"), F.when(is_right, "").otherwise(beside).alias("after"))

    return proven.withColumn("_proof", F.transform("_beside", sides))


def merkle_manifest(records: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add the root of the record's group (subroot), of the whole table (root), and the record's ``proof``.

    ``leaf`` holds the hash of a record, for instance by ``record_hash``. Within a group leaves stand by
    ``order``, nulls first, and equal ones by their hash; repeated records are leaves of their own. Two
    nodes in a row make their parent, and one that is left over makes it alone. The groups' roots, by
    group with null first, make the tree above in the same way. ``proof`` lists what to put before and
    after the node on each level of the way up, see ``fold_proof``. A null hash counts as an empty text.
    Columns of these names are replaced, all others kept. An empty table gives no rows.
    """
    rows = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group"),
        F.coalesce(F.col(leaf), F.lit("")).alias("_leaf"), F.struct(*(F.col(f"`{x}`") for x in records.columns)).alias("_record"))
    placed, blocks = _tree(rows, [f"_record.`{order}`", "_leaf"])
    subroots = blocks.where("_block = 0").select(F.lit("").alias("_group"), F.col("_root").alias("_leaf"), F.col("_group").alias("_of"))
    above = _with_proofs(*_tree(subroots, ["_of"])).select(
        F.col("_of").alias("_group"), F.col("_root").alias("_top"), F.col("_proof").alias("_over"))
    proven = _with_proofs(placed, blocks.join(above, "_group"))
    kept = [F.col(f"_record.`{x}`") for x in records.columns if x not in ("subroot", "root", "proof")]
    return proven.select(*kept, F.col("_root").alias("subroot"), F.col("_top").alias("root"), F.concat("_proof", "_over").alias("proof"))
