"""Approximate nearest neighbours by largest inner product, over several space-filling curves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ticktally.llm.vectors import first_per_query, is_finite_vector, matrix, search_blocks

_BITS = 4
_AXES = 8
#: Inner products held at once.
_PRODUCTS = 4 << 20
#: Borders that cut a standard normal variable into 16 equally likely cells.
_CELLS = np.array([-1.534, -1.150, -0.887, -0.674, -0.489, -0.319, -0.157, 0, 0.157, 0.319, 0.489, 0.674, 0.887, 1.150, 1.534])


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, curves: int = 10, ranges: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k nearest rows found for every row where the SQL condition ``is_query`` holds.

    Each curve is a Hilbert ordering of the vectors projected onto a few random axes. Its keys are
    cut into ``ranges`` of about equally many rows. A query is compared with its own range and both
    neighbouring ones on every curve, and what the curves find is merged by exact inner product.
    More curves or fewer ranges find more; vectors without any structure need windows that together
    cover most rows, clustered ones far fewer.

    Vectors that are null, empty, all zero or hold null or non-finite components take no part, nor
    do vectors of different lengths meet. Rows: query_id, rank from 1, vec_id, score; ties go to the
    smaller id. An empty table gives no rows.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.expr(is_query).alias("asks"))
    usable = usable.where(is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows, asking, longest = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.sqrt(squares))).first()
    keyed = _with_keys(usable, curves, longest or 1.0)
    share = [x / ranges for x in range(1, ranges)]
    borders = keyed.agg(*(F.percentile_approx(F.col("keys")[c], share, 1000).alias(f"c{c}") for c in range(curves))).first()
    cut = F.array(*(F.array(*(F.lit(int(x)).cast("long") for x in sorted(set(borders[c] or [0])))) for c in range(curves)))
    places = F.transform(F.col("keys"), lambda x, c: F.size(F.filter(F.get(cut, c), lambda border: border < x)))
    placed = keyed.select("id", "vector", "asks", F.posexplode(places).alias("curve", "range"))
    queries = placed.where("asks").select("id", "vector", "curve", F.explode(F.sequence(F.col("range") - 1, F.col("range") + 1)).alias("range"))
    sizes = {"queries": 3 * asking // ranges, "candidates": rows // ranges}
    return search_blocks(queries, placed, best_by_product, k, "double", ("curve", "range"), sizes=sizes)


def _with_keys(rows: DataFrame, curves: int, longest: float) -> DataFrame:
    """Add ``keys``: the place of each vector on every curve.

    Largest inner product is turned into nearest direction: candidates get one more component that
    brings them all to the length of the longest one, queries get zero there.
    """

    def keys(batches):
        for batch in batches:
            out = np.zeros((batch.num_rows, curves), np.int64)
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                points = matrix(batch["vector"].take(pa.array(same)))
                norm = np.linalg.norm(points, axis=1)
                asks = batch["asks"].take(pa.array(same)).fill_null(False).to_numpy(zero_copy_only=False)
                rest = np.where(asks, 0, np.sqrt(np.maximum(longest**2 - norm**2, 0)))
                points = np.c_[points, rest] / np.hypot(norm, rest)[:, None] * np.sqrt(length)
                for curve in range(curves):
                    axes = np.linalg.qr(np.random.default_rng([curve, int(length)]).normal(size=(length + 1, length + 1)))[0][:, :_AXES]
                    out[same, curve] = hilbert_keys(np.searchsorted(_CELLS, points @ axes), _BITS)
            column = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, curves, dtype=np.int32)), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "keys"])

    return rows.mapInArrow(keys, StructType([*rows.schema, StructField("keys", ArrayType(LongType()))]))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points on a grid with 2**bits cells along each axis.

    From the coarsest bit to the finest, each axis mirrors or swaps the finer bits of the first axis
    so that the curve enters a cell where it left the one before; a Gray code then orders the cells.
    """
    axes = [np.array(x, np.int64) for x in cells.T]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ flip) >> bit) & 1)
    return place


def best_by_product(asked: np.ndarray, ids: np.ndarray, there: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k candidates of each query with the largest inner product.

    A matrix product picks them with a margin for its rounding. Their scores are then summed in one
    fixed order, so equal vectors tie and a pair scores alike wherever it is found.
    """
    found = []
    norm, widest = np.linalg.norm(asked, axis=1), np.linalg.norm(there, axis=1).max()
    step = max(1, _PRODUCTS // len(ids))
    for first in range(0, len(asked), step):
        part = asked[first : first + step]
        rough = part @ there.T
        least = np.full(len(part), -np.inf)
        if k < len(ids):
            least = np.partition(rough, -k, axis=1)[:, -k] - 1e-12 * norm[first : first + step] * widest
        row, place = np.nonzero(rough >= least[:, None])
        score = np.zeros(len(row))
        for axis in range(part.shape[1]):
            score += part[row, axis] * there[place, axis]
        best = first_per_query(row, ids[place], score, k)
        found.append((first + row[best], ids[place[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
