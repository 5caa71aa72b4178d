"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are dealt into groups, and each group is packed by itself: largest piece first, each into
the fullest sequence that has room. Nearly all sequences of a group are then full and final. Those
with much room left go on as items of their own: groups are merged in a tree, and at each node the
lighter ones are put into the emptiest others by the same rule.

After best fit at most one sequence of a group is half empty or more, so only one per group can still
move. A node thus needs no more than that one and as many hosts from each group as groups meet there:
its input is bounded, however many documents there are, and leaving the rest out loses no merge.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.arrow import offsets_of
from ticktally.llm.bpe import codec, read_vocabulary
from ticktally.llm.storage import cut_lineage
from ticktally.llm.tokens import default_vocabulary

_GROUP_PIECES = 8192
_FAN_IN = 16
_BINS = "bin long, size int, host long, shift int, node long, open boolean"


def cut_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize each text, add the ``end`` id, and cut what is longer than ``capacity``.

    All pieces of a cut document are full except, if need be, the first. Rows: the key, piece from
    0, start (ids of the document before the piece), length, and ids_crc32, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers. A null or empty text is one piece of the ``end`` id alone.
    """
    words = read_vocabulary(vocabulary or default_vocabulary())

    def run(batches):
        for batch in batches:
            ids, offsets = codec(words).encode(batch[1])
            total = np.diff(offsets) + 1
            rest = (total - 1) % capacity + 1
            count = (total - rest) // capacity + 1
            row = np.repeat(np.arange(len(total)), count)
            piece = np.arange(len(row)) - np.repeat(offsets_of(count)[:-1], count)
            stop = rest[row] + piece * capacity
            start = np.where(piece > 0, stop - capacity, 0)
            last = np.uint32(end).tobytes()
            packed = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            first = 4 * offsets[row]
            checks = [
                zlib.crc32(last, zlib.crc32(packed[a + 4 * b : a + 4 * c - 4])) if c == n else zlib.crc32(packed[a + 4 * b : a + 4 * c])
                for a, b, c, n in zip(first.tolist(), start.tolist(), stop.tolist(), total[row].tolist(), strict=True)
            ]
            columns = [batch[0].take(pa.array(row)), piece.astype(np.int32), start, stop - start, np.array(checks, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(key, text).mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """Put pieces into as few sequences of at most ``capacity`` ids as best fit finds.

    Adds sequence_id and offset, the place of the piece in its sequence; the pieces of a sequence lie
    side by side from 0. Full pieces are sequences of their own. Other columns stay, whatever they are
    called; only sequence_id and offset are replaced. An empty table stays empty.
    """
    kept = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    names = {x: f"column{place}" for place, x in enumerate(kept)}
    placed = _place_pieces(cut_lineage(pieces.select(kept).toDF(*names.values())), capacity, names[key], names["piece"], names["length"])
    return placed.toDF(*kept, "sequence_id", "offset")


def _place_pieces(pieces: DataFrame, capacity: int, key: str, piece: str, length: str) -> DataFrame:
    full = pieces.where(F.col(length) >= capacity)
    full = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    short = pieces.where(F.col(length) < capacity)
    groups = max(1, math.ceil(short.count() / _GROUP_PIECES))
    dealt = short.withColumn("node", F.pmod(F.xxhash64(key, piece), F.lit(groups)))

    def first_round(group: pd.DataFrame) -> pd.DataFrame:
        bins, offset, size = best_fit(group[length].to_numpy(), capacity)
        group["bin"] = group["node"] * (1 << 32) + bins
        group["offset"], group["size"] = offset, size[bins]
        group["open"] = _still_open(size, capacity)[bins]
        return group

    types = [f"`{x.name}` {x.dataType.simpleString()}" for x in short.schema]
    packed = dealt.groupBy("node").applyInPandas(first_round, ", ".join([*types, "node long, bin long, offset long, size int, open boolean"]))
    packed = cut_lineage(packed) if groups > 1 else packed
    placed = packed.select(*short.columns, F.col("bin").alias("sequence_id"), "offset")
    if groups > 1:
        moves = _merge_groups(packed.where("open"), groups, capacity)
        placed = placed.join(moves, "sequence_id", "left").select(
            *short.columns, F.coalesce("host", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return full.unionByName(placed)


def _merge_groups(packed: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Where sequences left open by their groups end up: sequence_id, host and shift."""
    rows = packed.groupBy("bin", "size", "node").agg(F.lit(0).alias("shift")).selectExpr("bin", "size", "bin AS host", "shift", "node", "true AS open")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        hosts, host = np.unique(group["host"].to_numpy(), return_inverse=True)
        size = np.bincount(host, group["size"]).astype(np.int64)
        target, offset, filled = best_fit(size, capacity)
        lead = np.zeros(len(filled), np.int64)
        lead[target[offset == 0]] = hosts[offset == 0]
        group["host"], group["shift"] = lead[target][host], group["shift"] + offset[host]
        group["open"] = _still_open(filled, capacity)[target][host]
        return group

    final = None
    while groups > 1:
        groups = math.ceil(groups / _FAN_IN)
        rows = rows.withColumn("node", F.floor(F.col("node") / _FAN_IN)).groupBy("node").applyInPandas(merge, _BINS)
        rows = cut_lineage(rows)
        done = rows.where("NOT open") if groups > 1 else rows
        final = done if final is None else final.unionByName(done)
        rows = rows.where("open")
    return final.where("bin != host").selectExpr("bin AS sequence_id", "host", "shift")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of each item, its offset there, and how full each bin is; largest items go first.

    The bins lie on stacks by the room they have left, and the bits of one integer tell which stacks
    hold any, so the tightest one that fits is the lowest bit from the item's size on.
    """
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, filled = 0, []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        left = room - size
        filled[chosen] = capacity - left
        if left:
            stacks[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(filled, np.int64)


def _still_open(filled: np.ndarray, capacity: int) -> np.ndarray:
    """The emptiest bins of a group: the one that may move, and hosts for those of other groups."""
    still = np.zeros(len(filled), bool)
    still[np.argsort(filled, kind="stable")[: _FAN_IN + 1]] = True
    return still & (filled < capacity)
