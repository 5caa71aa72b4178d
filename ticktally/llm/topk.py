"""Exact top-k search by integer inner product with the threshold algorithm."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.vectors import first_per_query, is_finite_vector, search_blocks

_FIRST_DEPTH = 16


def top_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the highest score for every row where the SQL condition ``is_query`` holds.

    Components become floor(scale * x), and the score is the inner product of these integers. The
    search reads lists of the candidates sorted by each component, see ``threshold_search``.
    Vectors that are null, empty or hold null or non-finite components take no part, and vectors of
    different lengths don't meet. Rows: query_id, rank from 1, vec_id, score; ties go to the smaller
    id. An empty table gives no rows.
    """
    usable = vectors.where(is_finite_vector(F.col(vector))).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.expr(is_query).alias("asks"),
    )
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    sizes = {"queries": asking, "candidates": rows}
    return search_blocks(usable.where("asks"), usable, threshold_search, k, "long", sizes=sizes)


def threshold_search(asked: np.ndarray, ids: np.ndarray, there: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k candidates of each query with the largest inner product of integer vectors.

    One list per component holds the candidates from the largest value to the smallest; a query
    reads it from the end that suits the sign of its own component. All lists are read to the same
    depth, and every candidate met is scored in full. One that was not met yet scores at most what
    the values at that depth add up to, so the search ends when the kth best score is above that.
    """
    exact = np.abs(asked).max() * np.abs(there).max() * there.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    asked, there = asked.astype(kind), there.astype(kind)
    lists = np.argsort(-there, axis=0, kind="stable")
    values = np.take_along_axis(there, lists, 0)
    axes, n = np.arange(there.shape[1]), len(there)
    rows, places, scores = [], [], []
    for row, query in enumerate(asked):
        used = axes[query != 0]
        ends = query[used] < 0
        seen = np.zeros(n, bool)
        place, score = np.zeros(0, np.int64), np.zeros(0, kind)
        depth, before = min(_FIRST_DEPTH, n), 0
        while True:
            seen_now = seen.copy()
            for side, part in ((False, slice(before, depth)), (True, slice(n - depth, n - before))):
                seen_now[lists[part, used[ends == side]]] = True
            if depth == n:
                seen_now[:] = True
            new = np.flatnonzero(seen_now & ~seen)
            seen = seen_now
            place, score = np.concatenate([place, new]), np.concatenate([score, there[new] @ query])
            if len(place) == n:
                break
            bound = query[used] @ values[np.where(ends, n - depth, depth - 1), used]
            if len(score) >= k and np.partition(score, -k)[-k] > bound:
                break
            depth, before = min(4 * depth, n), depth
        best = first_per_query(np.zeros(len(place), np.int64), ids[place], score, k)
        rows.append(np.full(len(best), row))
        places.append(place[best])
        scores.append(score[best])
    return np.concatenate(rows), ids[np.concatenate(places)], np.concatenate(scores).astype(np.int64)
