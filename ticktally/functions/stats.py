"""Reservoir statistics as column expressions over a sorted array of samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantiles a histogram report carries, with their field names.
QUANTILES = (("p50", 0.5), ("p75", 0.75), ("p95", 0.95),
             ("p98", 0.98), ("p99", 0.99), ("p999", 0.999))

STAT_FIELDS = ("count", "min", "max", "mean", "stddev") + tuple(n for n, _ in QUANTILES)


def quantile(sorted_values: Column, n: Column, q: float) -> Column:
    """Quantile of sorted samples x1..xn at position h = q(n+1) clamped to [1, n],
    interpolated linearly between x(floor h) and x(floor h + 1)."""
    h = F.least(F.greatest(F.lit(q) * (n + 1), F.lit(1.0)), n.cast("double"))
    lo = F.floor(h).cast("int")
    x_lo = F.element_at(sorted_values, lo).cast("double")
    x_hi = F.element_at(sorted_values, F.least(lo + 1, n.cast("int"))).cast("double")
    return F.when(n > 0, x_lo + (h - lo) * (x_hi - x_lo))


def reservoir_stats(values: Column) -> list[Column]:
    """Aggregate columns for count, min, max, mean, stddev and the sorted sample."""
    return [
        F.count(values).alias("count"),
        F.min(values).alias("min"),
        F.max(values).alias("max"),
        F.avg(values).alias("mean"),
        F.stddev_samp(values).alias("_sd"),
        F.sort_array(F.collect_list(values)).alias("_sorted"),
    ]


def finish_stats(prefix: str = "") -> list[Column]:
    """Columns after ``reservoir_stats``: stddev 0 for one sample, quantiles."""
    n = F.coalesce(F.col("count"), F.lit(0))
    cols = [n.cast("long").alias("count"), F.col("min"), F.col("max"),
            F.col("mean").cast("double").alias("mean"),
            F.when(n == 1, F.lit(0.0)).otherwise(F.col("_sd")).alias("stddev")]
    for name, q in QUANTILES:
        cols.append(quantile(F.col("_sorted"), n, q).alias(name))
    return cols
