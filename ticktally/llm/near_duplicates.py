"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents with equal shingle sets are one class from the start. Each class then goes down several
independent trees. At a node it goes to the child named by its smallest shingle under a hash function
of the node, which two sets share as often as they are similar. Small nodes are compared
exhaustively by sketches. Large ones branch again and again, by two hash functions each time, so that
similar sets stay together in at least one child. A large node stays whole only where its children
would hold about as many pairs as it does, as its sets are too alike to part; it is compared in blocks.

Sketches only tell which classes may be linked through others. The full sets of each such cluster are
then compared exactly, again in blocks if it is large, and only as many links leave a block as join
its members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.arrow import batch_slices, offsets_of, ragged
from ticktally.llm.graph import connected_components
from ticktally.llm.storage import cut_lineage
from ticktally.llm.words import find_words, mix, sequence_hashes

_TREES = 8
#: Hash functions by which a large node branches. A pair of 0.8 that meets in a node also meets in
#: some leaf below it in 15 of 16 cases, however deep that is, and so in one of the trees but for 2 in 100,000.
_BRANCHES = 2
_NODE_ROWS = 256
#: A node branches if its children can be expected to hold at most this share of its pairs, going by
#: so many hash functions, as one alone may part a node well or hardly at all.
_WORTH = 0.8
_LOOKS = 8
#: Bits of each hashed value that the estimate of shared pairs goes by.
_SIGNS = 8
#: Rows of a block of sketches; larger blocks repeat fewer rows.
_BLOCK_ROWS = 1024
_CLUSTER_ROWS = 512
_SKETCH = 64
#: Share of equal sketch values from which two sets may be linked: over five standard deviations
#: of a sketch below the similarity asked for.
_MARGIN = 0.25
#: Cluster members that are sent to every task; beyond that many, texts are shuffled to them.
_BROADCAST_ROWS = 2_000_000
_SALTS = mix(np.arange(1, _SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its number of shingles and the smallest key that it is linked to.

    Words are separated by ASCII white space, A-Z count as a-z. The set of a document holds its
    distinct sequences of ``words`` words; a shorter text is one sequence. Two documents are linked if
    their sets share at least ``similarity`` of all their shingles. Texts that are null or without
    words have an empty set and no links. Rows: the key, n_shingles and component_id. Repeated rows
    stay; keys must be whole numbers and not null.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    measured = cut_lineage(
        source.mapInArrow(lambda batches: _measure(batches, words), "id long, n_shingles long, mark long, mark2 long, sketch binary")
    )
    classes = measured.where("n_shingles > 0").groupBy("mark", "mark2", "n_shingles").agg(F.min("id").alias("class"), F.first("sketch").alias("sketch"))
    classes = cut_lineage(classes)
    near = connected_components(_candidates(classes, similarity))
    links = _confirm(source, near, words, similarity)
    joined = connected_components(links).withColumnsRenamed({"id": "class"})
    named = classes.join(joined, "class", "left").select("mark", "mark2", "n_shingles", F.coalesce("component", "class").alias("component_id"))
    component = F.coalesce("component_id", "id").alias("component_id")
    return measured.drop("sketch").join(named, ["mark", "mark2", "n_shingles"], "left").select(F.col("id").alias(key), "n_shingles", component)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, back to back, and where each text's start."""
    found = find_words(texts, lower=True)
    hashes, rows = sequence_hashes(found.hashes, found.rows, words)
    counts = np.diff(found.rows)
    row = np.repeat(np.arange(len(counts)), np.diff(rows))
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([mix(_fold(found.hashes[found.rows[x] : found.rows[x + 1]])) for x in short], np.uint64).reshape(-1)
    hashes, row = np.r_[hashes, whole], np.r_[row, short]
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _fold(hashes: np.ndarray) -> np.ndarray:
    """One value for a short sequence that no full shingle has."""
    value = np.full(1, len(hashes), np.uint64)
    for word in hashes:
        value = mix(value * np.uint64(31) + word)
    return value


def _measure(batches, words: int):
    """Size, two marks of the whole set, and its smallest value under each hash function."""
    for batch in (part for whole in batches for part in batch_slices(whole, "text")):
        hashes, rows = shingle_sets(batch["text"].fill_null(""), words)
        size = np.diff(rows)
        filled = np.flatnonzero(size)
        heads = rows[:-1][filled]
        marks = np.zeros((2, len(size)), np.uint64)
        sketch = np.zeros((len(size), _SKETCH), np.uint64)
        if len(heads):
            marks[0, filled] = np.add.reduceat(mix(hashes ^ np.uint64(1)), heads)
            marks[1, filled] = np.add.reduceat(mix(hashes ^ np.uint64(2)), heads)
            for k, salt in enumerate(_SALTS):
                value = (hashes ^ salt) * np.uint64(0xD6E8FEB86659FD93)
                value ^= value >> np.uint64(32)
                value *= np.uint64(0x9E3779B97F4A7C15)
                sketch[filled, k] = np.minimum.reduceat(value, heads)
        packed = np.ascontiguousarray(sketch >> np.uint64(32), "<u4")
        starts = np.arange(0, packed.nbytes + 1, 4 * _SKETCH, dtype=np.int32)
        columns = [batch["id"], pa.array(size), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64))]
        columns.append(pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(starts), pa.py_buffer(packed)]))
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "mark", "mark2", "sketch"])


def _value(place) -> F.Column:
    """The sketch value at a place."""
    return F.substring("sketch", place * 4 + 1, F.lit(4))


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Links that join all classes whose sketches are similar and which meet in some node."""
    units = _in_blocks(_leaves(classes), "node", _BLOCK_ROWS)
    least = similarity - _MARGIN
    return units.repartition("node", "left", "right").sortWithinPartitions("node", "left", "right").mapInArrow(
        lambda batches: _similar_sketches(batches, least, similarity), "a long, b long"
    ).distinct()


def _leaves(classes: DataFrame) -> DataFrame:
    """The classes of each node that branches no further, with the size of the node."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(_TREES - 1)))
    nodes = classes.select("class", "n_shingles", "sketch", trees.alias("tree")).withColumn("node", F.xxhash64("tree", _value(F.col("tree"))))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    grown = cut_lineage(nodes.join(sizes, "node"))
    leaves = grown.where(F.col("size") <= _NODE_ROWS)
    level = 0
    while not (large := grown.where(F.col("size") > _NODE_ROWS)).isEmpty():
        whole = cut_lineage(_shared_pairs(large, level).where(F.col("shared") * _BRANCHES > _WORTH).select("node"))
        children = _children(large.join(whole, "node", "left_anti"), level).drop("node", "size", "place")
        filled = children.groupBy("child").agg(F.count("*").alias("size")).where("size > 1")
        children = children.join(filled, "child")
        grown = cut_lineage(children.withColumnRenamed("child", "node"))
        leaves = leaves.unionByName(large.join(whole, "node", "left_semi")).unionByName(grown.where(F.col("size") <= _NODE_ROWS))
        level += 1
    return leaves.select("node", "class", "n_shingles", "sketch", "size")


def _places(tree, level: int, functions: int) -> list:
    """Places of the sketch that hold the values of a tree's next hash functions.

    No path uses a place of the sketch twice before all are used, and no two trees share one on their
    first levels. A place used before parts nothing, so branching ends at the latest there.
    """
    turns = [level * _BRANCHES + x for x in range(1, functions + 1)]
    rounds = _SKETCH // _TREES
    return [(tree + turn // rounds) % _TREES + _TREES * (turn % rounds) for turn in turns]


def _child(value) -> F.Column:
    return F.xxhash64("node", "place", value)


def _shared_pairs(large: DataFrame, level: int) -> DataFrame:
    """Estimate for each large node which share of its pairs one of its next hash functions keeps together.

    Every row adds 1 or -1 for each bit of its hashed value. Equal values add up and others cancel out,
    so the square of a sum is about the number of pairs with equal values. Rows are only summed up where
    they lie: a large group of similar texts sends one row per task, however many values it has.
    """
    values = [F.xxhash64(_value(place)).alias(f"value{look}") for look, place in enumerate(_places(F.col("tree"), level, _LOOKS))]
    ones = {f"{look}_{bit}": F.sum(F.getbit(f"value{look}", F.lit(bit))) for look in range(_LOOKS) for bit in range(_SIGNS)}
    sums = large.select("node", "size", *values).groupBy("node", "size").agg(*(total.alias(name) for name, total in ones.items()))
    squares = F.aggregate(F.array(*ones), F.lit(0.0), lambda total, x: total + F.pow(2 * x - F.col("size"), F.lit(2)))
    pairs = F.col("size") * (F.col("size") - 1)
    return sums.select("node", ((squares / len(ones) - F.col("size")) / pairs).alias("shared"))


def _children(large: DataFrame, level: int) -> DataFrame:
    """Each row of the large nodes of a level once for each hash function that they branch by."""
    rows = large.withColumn("place", F.explode(F.array(*_places(F.col("tree"), level, _BRANCHES))))
    return rows.withColumn("child", _child(_value(F.col("place"))))


def _in_blocks(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Copy the rows of groups above ``limit`` into each pair of blocks they belong to.

    Every two rows of a group meet in some pair of blocks, and no pair holds more than about twice
    ``limit`` rows.
    """
    blocks = F.ceil(F.col("size") / limit).cast("int")
    own = rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(F.lit("block"), "class"), F.col("blocks")).cast("int"))
    other = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    other = other.where((F.col("blocks") <= 2) & (F.col("other") == 0) | (F.col("blocks") > 2) & (F.col("other") != F.col("own")))
    pair = {"left": F.when(F.col("blocks") > 2, F.least("own", "other")).otherwise(0), "right": F.when(F.col("blocks") > 2, F.greatest("own", "other")).otherwise(0)}
    return other.withColumns(pair).drop("blocks", "own", "other", "size")


def _similar_sketches(batches, least: float, similarity: float):
    """Go through sorted nodes; a node that a batch cuts waits for its other rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = np.c_[table["node"].to_numpy(), table["left"].to_numpy(), table["right"].to_numpy()]
        heads = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        yield from _link_nodes(table.slice(0, int(heads[-1])), heads, least, similarity)
        rest = table.slice(int(heads[-1])).combine_chunks()
    if rest is not None:
        yield from _link_nodes(rest, np.zeros(1, np.int64), least, similarity)


def _link_nodes(table: pa.Table, heads: np.ndarray, least: float, similarity: float):
    """Link the members of each node to the smallest class they reach by similar sketches."""
    if not len(table):
        return
    heads = heads[heads < len(table)]
    sizes = np.diff(np.r_[heads, len(table)])
    names, counts = table["class"].to_numpy(), table["n_shingles"].to_numpy()
    data = table["sketch"].combine_chunks()
    data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
    sketches = np.frombuffer(b"".join(data.to_pylist()), "<u4").reshape(len(table), _SKETCH)
    row = np.arange(len(table))
    after = np.repeat(heads + sizes, sizes) - row - 1
    pairs = [np.zeros((0, 2), np.int64)]
    ends = np.cumsum(after)
    start = 0
    while start < len(row):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + (1 << 18), "right")))
        a = np.repeat(row[start:stop], after[start:stop])
        b = ragged(row[start:stop] + 1, after[start:stop])
        fits = np.minimum(counts[a], counts[b]) >= similarity * np.maximum(counts[a], counts[b])
        a, b = a[fits], b[fits]
        alike = (sketches[a] == sketches[b]).mean(axis=1) >= least
        pairs.append(np.c_[a[alike], b[alike]])
        start = stop
    yield _star_links(names, np.concatenate(pairs))


def _star_links(names: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """Replace links between rows by one from each row to the smallest name it can reach."""
    label = names.copy()
    while len(pairs):
        before = label.copy()
        lower = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        np.minimum.at(label, pairs[:, 0], lower)
        np.minimum.at(label, pairs[:, 1], lower)
        if (label == before).all():
            break
    linked = label != names
    return pa.RecordBatch.from_arrays([pa.array(label[linked]), pa.array(names[linked])], ["a", "b"])


def _confirm(source: DataFrame, near: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between classes of a cluster whose full sets are similar enough."""
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    members = cut_lineage(near.join(sizes, "component").select("id", F.col("component").alias("cluster"), "size"))
    small = members.count() <= _BROADCAST_ROWS
    texts = source.join(F.broadcast(members) if small else members, "id")

    def sets(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            hashes, rows = shingle_sets(batch["text"].fill_null(""), words)
            starts = pa.py_buffer((8 * rows).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, starts, pa.py_buffer(np.ascontiguousarray(hashes))])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], batch["size"], packed], ["class", "cluster", "size", "shingles"])

    full = texts.select("id", "cluster", "size", "text").mapInArrow(sets, "class long, cluster long, size long, shingles binary")
    return _in_blocks(full, "cluster", _CLUSTER_ROWS).groupBy("cluster", "left", "right").applyInArrow(
        lambda table: pa.Table.from_batches([_similar_sets(table, similarity)]), "a long, b long"
    )


def _similar_sets(table: pa.Table, similarity: float) -> pa.RecordBatch:
    """Compare each set with all later ones, by marking its shingles among those of all sets.

    The comparison is made in whole numbers, so a pair at the border is linked.
    """
    names = table["class"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    size = np.array([len(x) for x in sets])
    starts = offsets_of(size)
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(number.max(initial=0)) + 1, np.int64)
    percent = round(100 * similarity)
    pairs = [np.zeros((0, 2), np.int64)]
    for k in range(len(sets) - 1):
        own = number[starts[k] : starts[k + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[number[starts[k + 1] :]], starts[k + 1 : -1] - starts[k + 1])
        marked[own] = 0
        found = np.flatnonzero(100 * common >= percent * (size[k] + size[k + 1 :] - common))
        pairs.append(np.c_[np.full(len(found), k), found + k + 1])
    return _star_links(names, np.concatenate(pairs))
