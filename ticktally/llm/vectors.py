"""Search of many query vectors among many candidates, in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Search within a block: (query vectors, candidate ids, candidate vectors, k) to (row of the query,
#: candidate id, score) of the best k candidates of each query.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_finite_vector(vector: Column) -> Column:
    """Neither null nor empty, and without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Search,
    k: int,
    score_type: str,
    cell: tuple[str, ...] = (),
    query_rows: int = 2048,
    candidate_rows: int = 2048,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """The k best candidates of every query among the candidates of its cells.

    Both sides have ``id``, ``vector`` and the cell columns; vectors of different lengths never meet,
    and no query meets its own id. Each cell is cut into blocks of about ``query_rows`` queries and
    ``candidate_rows`` candidates, and each pair of blocks is searched by one call, so a task holds
    two blocks whatever the number of rows. ``sizes`` gives the rows of a cell on either side.
    """
    q = max(1, math.ceil((sizes or {}).get("queries", 0) / query_rows))
    c = max(1, math.ceil((sizes or {}).get("candidates", 0) / candidate_rows))
    keys = [*cell, "length", "query_block", "block"]
    length = F.size("vector").alias("length")

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select(
            *cell, "id", "vector", length, F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    left = dealt(queries, "query_block", q, "block", c).groupBy(*keys)
    right = dealt(candidates, "block", c, "query_block", q).groupBy(*keys)

    def best(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not len(asked) or not len(there):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], kind)})
        ids, names = asked["id"].to_numpy(), there["id"].to_numpy()
        row, found, score = search(matrix(asked["vector"]), names, matrix(there["vector"]), k + 1)
        other = ids[row] != found
        return pa.table({"query_id": ids[row][other], "vec_id": found[other], "score": pa.array(score[other], kind)})

    kind = {"double": pa.float64(), "long": pa.int64()}[score_type]
    found = left.cogroup(right).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.groupBy("query_id", "rank").agg(F.first("vec_id").alias("vec_id"), F.first("score").alias("score"))


def first_per_query(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best pairs of each query: highest score first, ties to the smaller id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return order[place < k]
