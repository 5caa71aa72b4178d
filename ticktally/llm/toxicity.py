"""Toxicity scores from the highest-scoring passages of a text.

Every word carries evidence: the log-odds that a document holding it is toxic, against the share of
toxic documents. These odds have a Dirichlet prior, taken for a word from all words with the same
beginning, and for a beginning from all documents, so rare and new words are judged by what they
resemble. A fixed cost per word makes ordinary text fall, and one linear scan finds all passages that
stand out from the words around them. Chance makes some passages rise too, and higher ones the longer the
text is. Their greatest height follows an extreme-value distribution, which turns a height into how
surprising it is; the surprise of all significant passages makes up the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ticktally.llm.arrow import batch_slices, offsets_of
from ticktally.llm.storage import cut_lineage
from ticktally.llm.words import Words, find_words, mix

#: Leading bytes of a word that make up its beginning.
_BEGINNING = 6
#: Documents that the prior counts for.
_PRIOR = 10.0
#: What each word takes off the running sum.
_COST = 1.5
_MOST = 5.0
#: Evidence is summed in whole parts of this size, so a passage is as high wherever it lies.
_PART = 2.0**-20
#: A word counts again this many words after its last place; by then the cost has worn off a height of 48.
_APART = 32
#: A passage counts if fewer than one clean text in twenty has one as high by chance.
_SIGNIFICANT = 3.0
#: More surprise than this says no more.
_CERTAIN = 8.0
_PASSAGE = StructType([StructField("first", IntegerType()), StructField("last", IntegerType()), StructField("surprise", DoubleType())])


@dataclass
class ToxicityModel:
    """Evidence of words and beginnings by hash, and how heights become a probability."""

    words: np.ndarray
    word_evidence: np.ndarray
    beginnings: np.ndarray
    beginning_evidence: np.ndarray
    scale: float = 1.0
    rate: float = 1.0
    intercept: float = -2.0
    slope: float = 1.0

    @property
    def tells_apart(self) -> bool:
        """Whether scores differ between texts: held-out texts of both classes were there to compare."""
        return self.slope > 0

    def evidence(self, words: Words) -> np.ndarray:
        """Evidence of each word, less the cost; words never seen count by their beginning.

        What speaks for toxicity doesn't do so again shortly after, else any repeated word would add
        up. Further on it does, so that no passage hides a later one with the same words.
        """
        value = _look_up(self.beginnings, self.beginning_evidence, _beginnings(words), np.zeros(len(words.starts)))
        value = np.minimum(_look_up(self.words, self.word_evidence, words.hashes, value), _MOST)
        telling = np.flatnonzero(value > _COST)
        text = np.searchsorted(words.rows, telling, "right")
        order = np.lexsort((telling, words.hashes[telling], text))
        place, text = telling[order], text[order]
        hashes = words.hashes[place]
        again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]) & (np.diff(place) < _APART)][: len(order)]
        value[place[again]] = 0
        return value - _COST

    def surprise(self, height: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Minus the logarithm of how many passages as high a clean text of this length has."""
        return self.scale * height - np.log(self.rate * np.maximum(length, 1))

    def total_surprise(self, row: np.ndarray, height: np.ndarray, length: np.ndarray) -> np.ndarray:
        """For each text the surprise of its significant passages together, else of its highest."""
        each = self.surprise(height, length[row])
        best = self.surprise(np.zeros(len(length)), length)
        np.maximum.at(best, row, each)
        return np.clip(np.maximum(best, np.bincount(row, np.where(each > _SIGNIFICANT, each, 0), len(length))), -_CERTAIN, _CERTAIN)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * surprise, -50, 50)))


def _look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, default: np.ndarray) -> np.ndarray:
    if not len(keys):
        return default
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[place] == asked, values[place], default)


def _words(texts: pa.Array) -> Words:
    return find_words(pc.utf8_lower(pc.fill_null(texts, "")), letters_only=True)


def _beginnings(words: Words) -> np.ndarray:
    value = np.zeros(len(words.starts), np.uint64)
    last = max(len(words.data) - 1, 0)
    for k in range(_BEGINNING):
        place = words.starts + k
        value = value * np.uint64(256) + np.where(place < words.ends, words.data[np.minimum(place, last)], 0).astype(np.uint64)
    return mix(value)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents at most, drawn by a hash of the key.

    Three quarters of them give the evidence of all their words; the others, unseen by it, give the
    distribution of heights and the final probability. The model grows with the sample alone.
    Rows of ``labels`` with a null key or label don't count. With one class only, or no labelled
    document, every text gets the same score, that class's share.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, sample_rows / max(1, known.count()))
    lot = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))
    drawn = known.where(lot < share * 1_000_000).groupBy(key).agg(F.max((F.col(label) > 0).cast("int")).alias("toxic"))
    sample = docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key)
    learns = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(4)) > 0
    sample = sample.select("text", "toxic", learns.alias("learns"), F.xxhash64(key).alias("document"))
    model = _fit_words(sample.where("learns"))
    return _fit_heights(model, sample.where("NOT learns"))


def _fit_words(sample: DataFrame) -> ToxicityModel:
    counts = cut_lineage(
        sample.select("text", "toxic").mapInArrow(_count_words, "word long, beginning long, toxic long, clean long").groupBy("word", "beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    rows = counts.where("word IS NULL").agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = rows[0] or 0, rows[1] or 0
    share = (toxic + 0.5) / (toxic + clean + 1)

    def odds(prior: Column | float) -> Column:
        """Share of toxic documents among those with a word, with its Dirichlet prior."""
        return (F.col("toxic") + _PRIOR * prior) / (F.col("toxic") + F.col("clean") + _PRIOR)

    def logit(x: Column) -> Column:
        return F.log(x / (1 - x)) - math.log(share / (1 - share))

    words = counts.where("word IS NOT NULL")
    beginnings = words.groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    beginnings = beginnings.select("beginning", odds(F.lit(share)).alias("prior"))
    telling = words.join(beginnings, "beginning").select("word", logit(odds(F.col("prior"))).alias("evidence"))
    general = beginnings.select("beginning", logit(F.col("prior")).alias("evidence"))
    return ToxicityModel(*_sorted_table(telling, "word"), *_sorted_table(general, "beginning"), intercept=math.log(share / (1 - share)), slope=0.0)


def _sorted_table(rows: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select(key, "evidence").toArrow().to_pandas()
    keys = found[key].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["evidence"].to_numpy(np.float64)[order]


def _count_words(batches):
    """Toxic and clean documents that hold each word; the row without a word counts all documents."""
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        words, toxic = _words(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
        order = np.lexsort((row, words.hashes))
        hashes, row = words.hashes[order], row[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(hashes)]
        hashes, row, beginnings = hashes[new], row[new], _beginnings(words)[order][new]
        heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
        bad = np.add.reduceat(toxic[row], heads).astype(np.int64) if len(heads) else np.zeros(0, np.int64)
        every = np.diff(np.r_[heads, len(hashes)])
        columns = [
            pa.array([None, *hashes[heads].view(np.int64).tolist()], pa.int64()),
            pa.array([None, *beginnings[heads].view(np.int64).tolist()], pa.int64()),
            np.r_[toxic.sum(), bad].astype(np.int64),
            np.r_[len(toxic) - toxic.sum(), every - bad].astype(np.int64),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "beginning", "toxic", "clean"])


def _fit_heights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the distribution of greatest heights to clean texts, then the probability to all."""

    def measure(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            words = _words(batch["text"])
            row, _, _, height = find_passages(words, model.evidence(words))
            row = np.r_[np.arange(batch.num_rows), row]
            columns = [batch["document"].take(pa.array(row)), batch["toxic"].take(pa.array(row)), np.diff(words.rows)[row], np.r_[np.zeros(batch.num_rows), height]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["document", "toxic", "length", "height"])

    seen = sample.select("text", "toxic", "document").mapInArrow(measure, "document long, toxic int, length long, height double").toArrow().to_pandas()
    row, first = np.unique(seen["document"].to_numpy(np.int64), return_inverse=True, return_index=True)[1:][::-1]
    toxic, length = seen["toxic"].to_numpy(np.float64)[first], seen["length"].to_numpy(np.float64)[first]
    if len(first) < 2 or toxic.min() == toxic.max():
        return model
    greatest = np.zeros(len(first))
    np.maximum.at(greatest, row, seen["height"].to_numpy(np.float64))
    clean = toxic == 0
    middle, high = np.quantile(greatest[clean], [0.5, 0.95])
    model.scale = (math.log(math.log(2)) - math.log(-math.log(0.95))) / max(high - middle, 1.0)
    model.rate = math.exp(model.scale * middle + math.log(math.log(2)) - np.log(np.maximum(length[clean], 1)).mean())
    value = model.total_surprise(row, seen["height"].to_numpy(np.float64), length)
    model.intercept, model.slope = _fit_logistic(value, toxic)
    return model


def _fit_logistic(value: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Newton's method, halving steps that overshoot; the slope is pulled towards zero a little.

    The pull gives classes that separate a finite slope.
    """
    x = np.c_[np.ones(len(value)), value]
    pull = np.array([0.0, 0.5])

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic > 0, -1, 1) * (x @ weights)).sum() + (pull * weights**2).sum() / 2

    weights = np.array([math.log(toxic.mean() / (1 - toxic.mean())), 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slopes = x.T @ (p - toxic) + pull * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-9), slopes)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(max(weights[1], 0.0))


def find_passages(words: Words, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, last word and height of every passage that stands out from its surroundings.

    These are the highest passage of a text, the highest ones of what lies before and after it, and so
    on, as long as they are above zero. A scan over the rises of the running sum finds them: a rise
    joins the nearest passage that began lower, and all since, if that makes the whole higher;
    otherwise it begins a passage. Each passage knows the nearest one before it that began lower, so
    the scan takes time in proportion to the rises.
    """
    parts = np.rint(evidence / _PART).astype(np.int64)
    total = offsets_of(parts)
    up = np.r_[False, parts > 0, False]
    border = np.zeros(len(parts) + 1, bool)
    border[words.rows] = True
    heads = np.flatnonzero(up[1:-1] & (~up[:-2] | border[:-1]))
    tails = np.flatnonzero(up[1:-1] & (~up[2:] | border[1:]))
    rows = np.searchsorted(words.rows, heads, "right") - 1
    found: list[tuple[int, int, int, int, int, int]] = []
    text, begin = -1, 0
    for row, first, last, low, high in zip(*(x.tolist() for x in (rows, heads, tails, total[heads], total[tails + 1])), strict=True):
        if row != text:
            text, begin = row, len(found)
        lower = len(found) - 1
        while True:
            while lower >= begin and found[lower][3] >= low:
                lower = found[lower][5]
            if lower < begin or found[lower][4] >= high:
                break
            _, first, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((row, first, last, low, high, lower))
    row, first, last, low, high, _ = np.array(found, np.int64).reshape(-1, 6).T
    return row, first - words.rows[row], last - words.rows[row], (high - low) * _PART


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, a probability, and ``passages``, the significant ones by word numbers.

    The whole text is read; words are runs of letters, upper and lower case alike. A null or empty
    text has no passages and a low score. Columns of these names are replaced.
    """

    def run(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, text)):
            words = _words(batch[text])
            length = np.diff(words.rows)
            row, first, last, height = find_passages(words, model.evidence(words))
            score = model.probability(model.total_surprise(row, height, length))
            surprise = model.surprise(height, length[row])
            high = surprise > _SIGNIFICANT
            spans = pa.StructArray.from_arrays([pa.array(first[high].astype(np.int32)), pa.array(last[high].astype(np.int32)), pa.array(surprise[high])], ["first", "last", "surprise"])
            starts = offsets_of(np.bincount(row[high], minlength=batch.num_rows)).astype(np.int32)
            kept = [x for x in batch.schema.names if x not in ("toxicity", "passages")]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(score), pa.ListArray.from_arrays(pa.array(starts), spans)], [*kept, "toxicity", "passages"])

    kept = [x for x in docs.schema if x.name not in ("toxicity", "passages")]
    added = StructType([StructField("toxicity", DoubleType()), StructField("passages", ArrayType(_PASSAGE))])
    return docs.mapInArrow(run, StructType([*kept, *added]))
