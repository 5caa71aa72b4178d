"""Exact removal of passages that occur more than once in a corpus.

A window is a run of a fixed number of words. Each window names an anchor: the run of about half its
length inside it with the smallest hash. Equal windows have equal anchors, so windows are compared
only with those of the same anchor, and anchors that occur once need no comparison at all.

The passages around all other anchors are counted, so that each different one is handled once however
often it was copied, and dealt into shards by anchor. Each shard builds an FM-index over its passages and
streams them through it by backward search, which tells the windows that start more than once. Anchors
that occur too often for one shard give way to the whole window, which deals their windows out evenly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ticktally.llm.arrow import batch_slices, offsets_of, ragged, string_buffers
from ticktally.llm.fm_index import FmIndex
from ticktally.llm.storage import cut_lineage
from ticktally.llm.words import Words, find_words, run_hashes

_SHARD_WORDS = 250_000
_BITMAP = 32_768
_MOST_BITS = 1 << 28


def repeated_passages(docs: DataFrame, words: int = 35, most_per_anchor: int = 20_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where windows of ``words`` words lie whose words also start anywhere else, the same text included.

    Words are runs of bytes other than ASCII white space and compare exactly. Rows: the key, first and
    last, word numbers from 0; passages of one text may overlap. Null and short texts have none. Equal
    keys count as different texts, and each gets the passages of all.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = source.select("text")
    counts = texts.mapInArrow(lambda batches: _count_anchors(batches, words), "anchor long, rows long").groupBy("anchor").agg(F.sum("rows").alias("rows"))
    repeated = cut_lineage(counts.where("rows > 1"))
    number, longest = repeated.agg(F.count("*"), F.max("rows")).first()
    known = _bitmap(repeated, number)
    frequent = _bitmap(repeated.where(F.col("rows") > most_per_anchor), number) if (longest or 0) > most_per_anchor else np.zeros(1, np.uint8)
    kind = docs.schema[key].dataType.simpleString()

    passages = source.mapInArrow(lambda batches: _passages(batches, words, known, frequent), f"anchor long, id {kind}, first int, words binary")
    name = F.xxhash64("words").alias("passage")
    different = cut_lineage(passages.groupBy("anchor", "words").agg(F.count("*").alias("rows")).select("anchor", name, "rows", "words"))
    total = different.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0)) / 4).first()[0]
    shards = math.ceil((total + 1) / _SHARD_WORDS)
    dealt = different.withColumn("shard", F.pmod("anchor", F.lit(shards)))
    spans = dealt.groupBy("shard").applyInArrow(lambda table: _search_shard(table, words), "anchor long, passage long, start int, stop int")
    found = passages.select("anchor", name, "id", "first").join(spans, ["anchor", "passage"])
    return found.select(F.col("id").alias(key), (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("stop")).alias("last"))


def remove_repeats(docs: DataFrame, words: int = 35, most_per_anchor: int = 20_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word of a repeated window out of the texts, with the white space after it.

    Adds n_words, the words before, and n_removed. Which windows repeat is judged on the texts as they
    came. A null text stays null, with no words. Columns of these names are replaced.
    """
    spans = repeated_passages(docs, words, most_per_anchor, key, text)
    spans = spans.distinct().groupBy(key).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    kept = [x for x in docs.schema if x.name not in ("n_words", "n_removed")]
    rows = docs.select(*(x.name for x in kept)).join(spans, key, "left").select(*(x.name for x in kept), "_spans")

    def cut(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, text)):
            texts, total, removed = _cut(batch[text], batch["_spans"])
            columns = [texts if x.name == text else batch[x.name] for x in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int32()), pa.array(removed, pa.int32())], [*(x.name for x in kept), "n_words", "n_removed"])

    kept = [StructField(text, StringType()) if x.name == text else x for x in kept]
    return rows.mapInArrow(cut, StructType([*kept, StructField("n_words", IntegerType()), StructField("n_removed", IntegerType())]))


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Place of the first smallest of every ``span`` values in a row."""
    place, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = place[:-step], place[step:]
        place = np.where(values[left] <= values[right], left, right)
        size += step
    return place


def _windows_with_anchors(found: Words, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and place and hash of its anchor."""
    none = np.zeros(0, np.int64)
    if len(found.hashes) < words:
        return none, none, none.view(np.uint64)
    length = words // 2 + 1
    hashes = run_hashes(found.hashes, length)
    place = _lowest(hashes, words - length + 1)
    counts = np.diff(found.rows)
    end = np.repeat(found.rows[1:], counts)[: len(place)]
    first = np.flatnonzero(np.arange(len(place)) + words <= end)
    return first, place[first], hashes[place[first]]


def _runs(first: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where runs of windows with one anchor begin."""
    return np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)][: len(first)])


def _count_anchors(batches, words: int):
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        first, place, hashes = _windows_with_anchors(find_words(batch["text"].fill_null("")), words)
        anchors, rows = np.unique(hashes[_runs(first, place)].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(rows)], ["anchor", "rows"])


def _bitmap(anchors: DataFrame, number: int) -> np.ndarray:
    """A bit for each value that anchors take modulo the number of bits, at most 32 MB in all.

    An anchor that shares its bit with another is compared in vain, or gives way to the whole window
    without need, but alike in all texts.
    """
    bits = min(_MOST_BITS, max(_BITMAP, 1 << int(16 * number).bit_length()))
    bit = F.pmod("anchor", F.lit(bits))
    parts = anchors.groupBy(F.floor(bit / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(_BITMAP))).alias("bits"))
    out = np.zeros((bits // _BITMAP, _BITMAP // 8), np.uint8)
    for part, packed in parts.collect():
        out[part] = np.frombuffer(packed, np.uint8)
    return out.ravel()


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _passages(batches, words: int, known: np.ndarray, frequent: np.ndarray):
    """The words around each anchor that may repeat, as far as windows with that anchor reach."""
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        found = find_words(batch["text"].fill_null(""))
        first, place, hashes = _windows_with_anchors(found, words)
        often = _has(frequent, hashes)
        if often.any():
            hashes[often] = run_hashes(found.hashes, words)[first[often]]
            place[often] = -1 - np.arange(int(often.sum()))  # each window is a passage of its own
        heads = _runs(first, place)
        last = first[np.r_[heads[1:], len(first)][: len(heads)] - 1] + words
        anchor, first = hashes[heads], first[heads]
        keep = often[heads] | _has(known, anchor)
        anchor, first, size = anchor[keep], first[keep], (last - first)[keep]
        row = np.searchsorted(found.rows, first, "right") - 1
        packed = (found.hashes >> np.uint64(32)).astype("<u4")[ragged(first, size)]
        starts = (4 * offsets_of(size)).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(starts), pa.py_buffer(packed)])
        columns = [pa.array(anchor.view(np.int64)), batch["id"].take(pa.array(row)), pa.array((first - found.rows[row]).astype(np.int32)), data]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "first", "words"])


def _search_shard(table: pa.Table, words: int) -> pa.Table:
    """Parts of each passage that are covered by windows which start more than once.

    That is all of a passage with copies; the others are searched in the index.
    """
    data, offsets = string_buffers(table["words"].combine_chunks())
    sizes = np.diff(offsets) // 4
    copied = table["rows"].to_numpy() > 1
    index = FmIndex(np.frombuffer(data.tobytes(), "<u4"), sizes, words)
    start = np.sort(index.repeated_runs(np.flatnonzero(~copied)))
    passage = np.searchsorted(index.starts, start, "right") - 1
    heads = np.flatnonzero(np.r_[True, (passage[1:] != passage[:-1]) | (start[1:] > start[:-1] + words)][: len(start)])
    last = start[np.r_[heads[1:], len(start)][: len(heads)] - 1] + words - 1
    row = passage[heads]
    whole = np.flatnonzero(copied)
    rows = pa.array(np.concatenate([row, whole]))
    first = np.concatenate([start[heads] - index.starts[row], np.zeros(len(whole), np.int64)]).astype(np.int32)
    last = np.concatenate([last - index.starts[row], sizes[whole] - 1]).astype(np.int32)
    return pa.table({"anchor": table["anchor"].take(rows), "passage": table["passage"].take(rows), "start": first, "stop": last})


def _cut(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of their spans, and how many words each had and lost."""
    null = texts.is_null().to_numpy(zero_copy_only=False)
    texts = texts.fill_null("")
    found = find_words(texts)
    data, offsets = string_buffers(texts)
    counts = np.diff(found.rows)
    flat = spans.flatten()
    row = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, found.rows[row] + flat.field("first").to_numpy(), 1)
    np.add.at(change, found.rows[row] + flat.field("last").to_numpy() + 1, -1)
    gone = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    own = np.searchsorted(found.rows, gone, "right") - 1
    after = np.where(gone + 1 < found.rows[own + 1], np.r_[found.starts, 0][gone + 1], offsets[own + 1])
    keep = np.ones(len(data), bool)
    keep[ragged(found.starts[gone], after - found.starts[gone])] = False
    starts = np.r_[0, np.cumsum(keep)][offsets].astype(np.int32)
    mask = pa.py_buffer(np.packbits(~null, bitorder="little")) if null.any() else None
    cut = pa.Array.from_buffers(pa.string(), len(texts), [mask, pa.py_buffer(starts), pa.py_buffer(data[keep])])
    return cut, counts, np.bincount(own, minlength=len(texts))
