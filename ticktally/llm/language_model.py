"""Scores of documents by a language model that predicts each word from both of its neighbours.

A small network predicts the class of a word from the classes to its left and right: the most
frequent words have a class each, the others share classes by their ending. Its training loss depends
on the corpus only through how often each three classes follow each other, so Spark counts those over
all texts, and every training step then covers the whole corpus.

The words themselves are predicted from how often they, and each two neighbours, occur in the corpus.
These counts grow with it and stay in a table. Where a pair of words is rare, the network's prediction
weighs more. Every count leaves one occurrence out, that of the word being scored, so a word or pair
that occurs nowhere else counts as unseen.

Counts are dealt into shards by ranges of hashes. A block of texts asks each shard once for all its
distinct words and pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, LongType, StructField, StructType

from ticktally.llm.arrow import batch_slices
from ticktally.llm.storage import cut_lineage
from ticktally.llm.words import Words, find_words, mix

_CLASSES = 128
#: Classes of single frequent words; class 0 stands before and after a text.
_SINGLE = 64
_ENDINGS = _CLASSES - 1 - _SINGLE
_WIDTH = 24
#: Occurrences of a neighbour that the network's prediction counts for.
_PRIOR = 20.0
_SHARD_WORDS = 3_000_000
_BLOCK_BYTES = 4_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Log-probabilities of a class between two others, words per class, and a table of counts.

    The table has a row per shard: sorted hashes of the words and pairs that occur more than once, and
    their counts.
    """

    frequent: np.ndarray
    between: np.ndarray
    totals: np.ndarray
    shards: int
    counts: DataFrame


def _score(words: Words, frequent: np.ndarray, between: np.ndarray, totals: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-probability of each word given its neighbours; ``keys`` holds all words and pairs, sorted."""
    kinds = _classes(words, frequent)
    left, right = _neighbours(kinds, words.rows)
    line, pairs, place = _line(words)
    others = np.maximum(rows - 1.0, 0)
    single, double = others[np.searchsorted(keys, line)], others[np.searchsorted(keys, pairs)]
    network = np.exp(between[left, right, kinds]) * (single[place] + 0.5) / (totals[kinds] + 1)
    after = (double[place - 1] + _PRIOR * network) / (single[place - 1] + _PRIOR)
    before = (double[place] + _PRIOR * network) / (single[place + 1] + _PRIOR)
    return np.log((after + before) / 2)


def _line(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in a row with a 0 around each text, of each two neighbours, and the words' places."""
    heads = words.rows[:-1][np.diff(words.rows) > 0]
    line = np.r_[np.insert(words.hashes, heads, np.uint64(0)), np.zeros(1, np.uint64)]
    place = np.arange(len(words.hashes))
    return line, mix(line[:-1] * _BASE + line[1:]), place + np.searchsorted(heads, place, "right")


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte, all highest bytes together, so that small ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view("<u8").ravel() for x in column]


def _unpack_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(x, dtype=np.uint64) for x in _unpack(column)]


def _deal(keys: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Shards that sorted keys fall into, and which keys each gets."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(shard, np.arange(shards + 1))
    return [(int(k), slice(ends[k], ends[k + 1])) for k in np.flatnonzero(np.diff(ends))]


def _steps(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _classes(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Class of each word; ``frequent`` holds the sorted hashes of the words with their own."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - 1 > words.starts, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    kinds = 1 + _SINGLE + (mix(last * np.uint64(256) + before) % np.uint64(_ENDINGS)).astype(np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
        kinds = np.where(frequent[place] == words.hashes, 1 + place, kinds)
    return kinds


def _neighbours(kinds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes to the left and right of each word, 0 at the border of a text."""
    left, right = np.r_[0, kinds][:-1], np.r_[kinds, 0][1:]
    filled = rows[:-1] < rows[1:]
    left[rows[:-1][filled]] = 0
    right[rows[1:][filled] - 1] = 0
    return left, right


def fit_language_model(docs: DataFrame, steps: int = 150, text: str = "text") -> LanguageModel:
    """Count all words, pairs and class triples of all texts, then train the network on the triples.

    Upper and lower case are the same word. Null and empty texts add nothing. What reaches the driver
    is bounded by the number of classes.
    """
    texts = docs.select(F.col(text).alias("text"))
    counted = texts.mapInArrow(_count_words, "word long, rows long").groupBy("word").agg(F.sum("rows").alias("rows"))
    top = counted.orderBy(F.desc("rows"), "word").limit(_SINGLE).collect()
    frequent = np.sort(np.array([x["word"] for x in top], np.int64).view(np.uint64))
    cells = texts.mapInArrow(lambda batches: _count_triples(batches, frequent), "cell long, rows long")
    sums = cells.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow().to_pandas()
    triples = np.zeros(_CLASSES**3)
    triples[sums["cell"].to_numpy(np.int64)] = sums["rows"].to_numpy(np.float64)
    triples = triples.reshape(_CLASSES, _CLASSES, _CLASSES)
    shards = math.ceil((triples.sum() + 1) / _SHARD_WORDS)
    parts = texts.mapInArrow(lambda batches: _count_keys(batches, shards), "shard int, keys binary, rows binary")
    counts = cut_lineage(parts.groupBy("shard").applyInArrow(_sum_shard, "shard int, keys binary, rows binary"))
    return LanguageModel(frequent, train_window_network(triples, steps), triples.sum(axis=(0, 1)), shards, counts)


def _count_words(batches):
    """Words of each part of a partition with their counts."""
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        words, rows = np.unique(find_words(batch["text"].fill_null(""), lower=True).hashes.view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(rows)], ["word", "rows"])


def _count_triples(batches, frequent: np.ndarray):
    """Counts of class triples of a whole partition."""
    total = np.zeros(_CLASSES**3, np.int64)
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        words = find_words(batch["text"].fill_null(""), lower=True)
        kinds = _classes(words, frequent)
        left, right = _neighbours(kinds, words.rows)
        total += np.bincount((left * _CLASSES + right) * _CLASSES + kinds, minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "rows"])


def _count_keys(batches, shards: int):
    """Distinct words and pairs of a few million words at a time, with their counts, by shard."""

    def dealt():
        keys, rows = np.unique(np.concatenate(held), return_counts=True)
        for shard, own in _deal(keys, shards):
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "keys": [_steps(keys[own])], "rows": [_pack(rows[own])]})

    held, size = [], 0
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        held += _line(find_words(batch["text"].fill_null(""), lower=True))[:2]
        size += len(held[-1])
        if size > _SHARD_WORDS:
            yield from dealt()
            held, size = [], 0
    if held:
        yield from dealt()


def _sum_shard(table: pa.Table) -> pa.Table:
    """All counts of a shard from two on."""
    keys, rows = np.concatenate(_unpack_keys(table["keys"])), np.concatenate(_unpack(table["rows"]))
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys, rows = keys[heads], np.add.reduceat(rows, heads)
    return pa.table({"shard": table["shard"][:1], "keys": [_steps(keys[rows > 1])], "rows": [_pack(rows[rows > 1])]})


def train_window_network(counts: np.ndarray, steps: int, seed: int = 0) -> np.ndarray:
    """Log-probability of each class between each two others, from counts by left, right and middle.

    Both neighbours are embedded, summed and squashed, and a softmax over the classes follows. The
    log-share of each class is its starting bias. Adam minimises the mean loss over all words.
    """
    classes = counts.shape[0]
    random = np.random.default_rng(seed)
    total = max(counts.sum(), 1.0)
    share = (counts.sum(axis=(0, 1)) + 1) / (total + classes)
    weights = [random.normal(0, 0.3, (classes, _WIDTH)), random.normal(0, 0.3, (classes, _WIDTH)), random.normal(0, 0.1, (_WIDTH, classes)), np.log(share)]
    weights = [x.astype(np.float32) for x in weights]
    seen = np.flatnonzero(counts.sum(axis=2).ravel())
    left, right = np.divmod(seen, classes)
    target = (counts.reshape(-1, classes)[seen] / total).astype(np.float32)
    mass = target.sum(axis=1, keepdims=True)
    mean, square = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    for step in range(1, steps + 1 if len(seen) else 1):
        hidden = np.tanh(weights[0][left] + weights[1][right])
        error = np.exp(_log_softmax(hidden @ weights[2] + weights[3])) * mass - target
        back = error @ weights[2].T * (1 - hidden**2)
        slopes = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), hidden.T @ error, error.sum(axis=0)]
        np.add.at(slopes[0], left, back)
        np.add.at(slopes[1], right, back)
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            weights[k] -= 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    hidden = np.tanh(weights[0][:, None, :] + weights[1][None, :, :])
    return _log_softmax(hidden @ weights[2] + weights[3]).astype(np.float32)


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=-1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=-1, keepdims=True))


def score_documents(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add n_words, log_probability, the sum over all words, and word_score, their mean.

    A null or text without words scores 0 with a null mean. Columns of these names are replaced.
    """
    added = [StructField("n_words", LongType()), StructField("log_probability", DoubleType()), StructField("word_score", DoubleType())]
    kept = [x for x in docs.schema if x.name not in {y.name for y in added}]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    block = F.pmod(F.xxhash64(*(x.name for x in kept if isinstance(x.dataType, AtomicType))), F.lit(size // _BLOCK_BYTES + 1))
    dealt = docs.select(*(x.name for x in kept), block.alias("_block"))
    frequent, between, totals, shards = model.frequent, model.between, model.totals, model.shards

    def slices(table: pa.Table):
        return (part for whole in table.to_batches() for part in batch_slices(whole, text))

    def distinct(table: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([x for part in slices(table) for x in _line(find_words(part[text].fill_null(""), lower=True))[:2]]))

    def ask(table: pa.Table) -> pa.Table:
        keys = distinct(table)
        parts = _deal(keys, shards)
        columns = [pa.array([x for x, _ in parts], pa.int32()), pa.array([table["_block"][0].as_py()] * len(parts), pa.int64()), pa.array([_steps(keys[own]) for _, own in parts], pa.binary())]
        return pa.table(columns, ["shard", "_block", "keys"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, rows = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (_unpack_keys(known["keys"]), _unpack(known["rows"])))
        found = []
        for wanted in _unpack_keys(asked["keys"]):
            place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            found.append(_pack(np.where(keys[place] == wanted, rows[place], 0) if len(keys) else np.zeros(len(wanted))))
        return pa.table({"shard": asked["shard"], "_block": asked["_block"], "rows": pa.array(found, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, rows = distinct(table), np.concatenate(_unpack(answers.sort_by("shard")["rows"]))
        out = []
        for batch in slices(table):
            words = find_words(batch[text].fill_null(""), lower=True)
            count = np.diff(words.rows)
            each = _score(words, frequent, between, totals, keys, rows)
            total = np.diff(np.r_[0.0, np.cumsum(each)][words.rows])
            mean = pa.array(total / np.maximum(count, 1), mask=count == 0)
            columns = [*(batch[x.name] for x in kept), pa.array(count), pa.array(total), mean]
            out.append(pa.RecordBatch.from_arrays(columns, [*(x.name for x in kept), *(x.name for x in added)]))
        return pa.Table.from_batches(out)

    asked = dealt.groupBy("_block").applyInArrow(ask, "shard int, _block long, keys binary")
    answers = asked.groupBy("shard").cogroup(model.counts.groupBy("shard")).applyInArrow(answer, "shard int, _block long, rows binary")
    return dealt.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, StructType([*kept, *added]))
