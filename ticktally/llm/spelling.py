"""Spelling variants: words that differ by one character, and the common form that each stands for.

Two such words share nearly all of their characters, so words meet in blocks that share a half. What is
left of the words of a block is a sorted list. All words walk down that list together, each with a band
of three cells of its edit matrix. The row of cells of a prefix serves all words below it, and a range
of the list is left as soon as its prefix is more than one edit away.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktally.llm.arrow import offsets_of, ragged
from ticktally.llm.storage import cut_lineage

_SLICE_ROWS = 1 << 15


def close_pairs(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, blocks: np.ndarray,
                asking: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (row that asks, row found, whether the first goes on as the second) one edit apart in a block.

    Rows are strings inside ``chars``, sorted within their block; ``blocks`` holds where blocks start and,
    at the end, the number of rows. ``asking`` are the rows to search for.
    """
    rows = len(starts)
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(blocks))
    padded = np.append(chars, 0)

    def char(row: np.ndarray, place: np.ndarray) -> np.ndarray:
        inside = (place >= 0) & (place < sizes[row])
        return np.where(inside, padded[np.where(inside, starts[row] + place, -1)], -1)

    # rows that have the same first characters as the row above them, in the same block
    alike = np.flatnonzero(np.append(False, block[1:] == block[:-1]))
    word, low, high = asking, blocks[block[asking]], blocks[block[asking] + 1]
    # edits between the prefix of the list and the word's prefix that is one shorter, equal, one longer
    shorter, equal, longer = (np.full(len(word), x, np.int8) for x in (2, 0, 1))
    begun = np.zeros(len(word), bool)  # the list has the whole word and goes on
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    depth = 0
    while len(word):
        # split every range where the next character changes
        here = char(alike, np.full(len(alike), depth))
        changes = here != char(alike - 1, np.full(len(alike), depth))
        cuts, alike = alike[changes], alike[~changes & (here >= 0)]
        before = np.zeros(rows + 2, np.int64)
        before[cuts + 1] = 1
        before = np.cumsum(before)
        first, count = before[low + 1], before[high] - before[low + 1]
        source = np.repeat(np.arange(len(word)), count + 1)
        edges = offsets_of(count + 1)
        tops, bottoms = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
        inner = cuts[ragged(first, count)]
        is_first = np.zeros(len(source), bool)
        is_first[edges[:-1]] = True
        is_last = np.zeros(len(source), bool)
        is_last[edges[1:] - 1] = True
        tops[is_first], tops[~is_first] = low, inner
        bottoms[is_last], bottoms[~is_last] = high, inner
        word, low, high = word[source], tops, bottoms
        shorter, equal, longer = shorter[source], equal[source], longer[source]
        begun = begun[source]

        ended = sizes[low] == depth
        if ended.any():
            gap = sizes[word] - depth
            edits = np.select([gap == -1, gap == 0, gap == 1], [shorter, equal, longer], 2)
            hit = ended & (edits == 1)
            found.append((word[hit], low[hit], begun[hit]))
        next_char = char(low, np.full(len(low), depth))
        steps = [char(word, np.full(len(word), depth + shift)) != next_char for shift in (-1, 0, 1)]
        new_shorter = np.minimum(shorter + steps[0], equal + 1)
        new_equal = np.minimum(np.minimum(equal + steps[1], longer + 1), new_shorter + 1)
        new_longer = np.minimum(longer + steps[2], new_equal + 1)
        go = ~ended & (np.minimum(np.minimum(new_shorter, new_equal), new_longer) <= 1)
        begun = (equal[go] == 0) & (sizes[word[go]] == depth)
        word, low, high = word[go], low[go], high[go]
        shorter, equal, longer = (np.minimum(x[go], 2).astype(np.int8) for x in (new_shorter, new_equal, new_longer))
        depth += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def _halve(blocks: DataFrame) -> DataFrame:
    """Each row twice: sharing the first half of what its block leaves open, and sharing the rest of it."""
    left = F.col("size") - F.length("head") - F.length("tail")
    first = F.floor(left / 2).cast("int")
    extra = F.length("rest") - (left - first)
    return blocks.select("word", "n", "size", F.explode(F.array(
        F.struct(F.concat("head", F.substring("rest", F.lit(1), first)).alias("head"), "tail",
                 F.substring("rest", first + 1, F.length("rest")).alias("rest")),
        F.struct("head", F.concat(F.substring("rest", extra + 1, F.length("rest")), "tail").alias("tail"),
                 F.substring("rest", F.lit(1), extra).alias("rest")),
    )).alias("half")).select("word", "n", "size", "half.*")


def _blocks(words: DataFrame, most_rows: int) -> DataFrame:
    """Words in blocks (size, head, tail) that hold every pair of words one edit apart in just one block.

    ``size`` is the length of the shorter word of the pairs that a block is for: each word is there for its
    own length and for partners one shorter. The first place where two words differ lies in the open
    middle; where there is a tail, not right at its start. Blocks above ``most_rows`` rows are halved
    again, so a common beginning or ending makes no large task.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit("").alias("head"),
                        F.lit("").alias("tail"), F.col("word").alias("rest")).where("size > 0")
    open_rows, done = _halve(rows), []
    while True:
        open_rows = cut_lineage(open_rows)
        key = ["size", "head", "tail"]
        large = open_rows.groupBy(*key).count().where(
            (F.col("count") > most_rows) & (F.col("size") - F.length("head") - F.length("tail") > 1)).select(*key)
        large = cut_lineage(large)
        if large.isEmpty():
            done.append(open_rows)
            break
        done.append(open_rows.join(large, key, "left_anti").select(*open_rows.columns))
        open_rows = _halve(open_rows.join(large, key, "left_semi").select(*open_rows.columns))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


_FOUND = "word string, n_near long, near_n long, near string"


def _search(batches):
    """Near words of every word within the blocks of a partition, which is sorted by block and rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= _SLICE_ROWS:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            whole = int(_block_starts(rows)[-1])  # the last block may go on
            if whole:
                yield from _search_blocks(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
    if waiting:
        yield from _search_blocks(pa.Table.from_batches(waiting))


def _block_starts(rows: pa.Table) -> np.ndarray:
    key = rows["block"].combine_chunks()
    changed = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def _search_blocks(rows: pa.Table):
    rest = rows["rest"].combine_chunks()
    sizes = pc.utf8_length(rest).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(rest.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    own = rows["own"].to_numpy()
    blocks = np.append(_block_starts(rows), len(sizes))
    asks, near, at_end = close_pairs(chars, offsets_of(sizes)[:-1], sizes, blocks, np.flatnonzero(own))
    keep = ~(at_end & rows["has_tail"].to_numpy()[asks])
    asks, near = asks[keep], near[keep]
    guests = ~own[near]  # they don't search themselves
    asks, near = np.concatenate([asks, near[guests]]), np.concatenate([near, asks[guests]])
    if not len(asks):
        return
    n = rows["n"].to_numpy()
    place = np.empty(len(sizes), np.int64)
    place[pc.sort_indices(rows["word"]).to_numpy()] = np.arange(len(sizes))
    order = np.lexsort((place[near], -n[near], asks))
    asks, near = asks[order], near[order]
    first = np.flatnonzero(np.append(True, asks[1:] != asks[:-1]))
    counts = np.diff(np.append(first, len(asks)))
    words = rows["word"].combine_chunks()
    yield pa.RecordBatch.from_arrays(
        [words.take(pa.array(asks[first])), pa.array(counts), pa.array(n[near[first]]), words.take(pa.array(near[first]))],
        ["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """For every word with a near word: how many (n_near), and the most frequent one (near, near_n).

    ``words`` holds distinct words and their frequency ``n``. Near words differ by exactly one inserted,
    deleted or replaced code point. Of equally frequent ones the first in code-point order counts.
    """
    key = F.concat_ws(" ", F.col("size").cast("string"), F.length("head").cast("string"), F.concat("head", "tail"))
    blocks = _blocks(words, most_rows).select(
        "word", F.col("n").cast("long").alias("n"), "rest", key.alias("block"), (F.length("word") == F.col("size")).alias("own"),
        (F.length("tail") > 0).alias("has_tail"))
    found = blocks.repartition("block").sortWithinPartitions("block", "rest").mapInArrow(_search, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near")


def group_spellings(words: DataFrame, ratio: int = 10, most_rows: int = 10_000) -> DataFrame:
    """The form that each word is a rare spelling of, and the word that its forms lead to.

    ``words`` has the columns ``word`` and ``n``, its number of occurrences; rows of one word are added
    up; null and empty words and null counts are left out. A word's ``form`` is its most frequent near word if
    that is at least ``ratio`` (2 or more) times as frequent, else null. ``root`` is the last word on the
    way from form to form, the word itself if it has none. Also returns ``n``, ``n_near`` and ``form_n``.
    An empty table gives no rows; other columns are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = cut_lineage(words.where("word != '' AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    found = words.join(near_words(words, most_rows), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = cut_lineage(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    # each form is ratio times as frequent as the word before, which bounds the way; a round doubles it
    steps = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), ratio)
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = cut_lineage(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: str, shortest: int = 7) -> Column:
    """Longest runs of ASCII letters and U+00C0 to U+00FF in a text column, A-Z in lower case, as an array.

    Runs below ``shortest`` characters are left out. A null text gives null.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, _CAPITALS, _CAPITALS.lower()))


def spelling_variants(occurrences: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``group_spellings`` of the words in a column ``word`` that occur ``least`` times in all.

    Words below ``shortest`` code points are left out; nearly all of them have near words that mean
    something else.
    """
    counts = occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return group_spellings(counts.where(F.col("n") >= least), ratio)
