"""Jobs over metric updates (metric_points) and their registrations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.time import REPORT_END, REPORT_START, TickGrid
from ticktally.operators import metrics as M
from ticktally.operators import registry as R
from ticktally.sources import read_input


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "metric_points")


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "series_registry")


def _series(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return M.series_of_kind(_registry(spark, folder), kind)


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct updates with a value (counters, meters, histograms)."""
    return M.distinct_points(_points(spark, folder),
                             ("point_id", "series_id", "point_ts", "value")) \
        .filter(F.col("value").isNotNull())


def counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current count of every counter series."""
    return M.counter_totals(_points(spark, folder), _series(spark, folder, "counter"))


def counter_series(spark: SparkSession, folder: str, interval_s: int = 3600,
                   start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """Count of every counter series at every report tick."""
    grid = TickGrid(interval_s, start, end)
    c = M.cumulative_at_ticks(_samples(spark, folder), ["series_id"], "point_ts", "value",
                              grid, _series(spark, folder, "counter"))
    return c.select("series_id", grid.tick_ts(F.col("_k")).alias("tick"), "count")


def meter_series(spark: SparkSession, folder: str, interval_s: int = 3600,
                 span_s: int = 10, step_s: int = 5,
                 start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """Count and trailing-span rate of every meter series at every report tick."""
    grid = TickGrid(interval_s, start, end)
    m = M.meter_at_ticks(_samples(spark, folder), ["series_id"], "point_ts", "value", grid,
                         _series(spark, folder, "meter"), span_s, step_s)
    return m.select("series_id", grid.tick_ts(F.col("_k")).alias("tick"), "count", "rate")


def gauge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of every gauge series."""
    return M.gauge_latest(_points(spark, folder), _series(spark, folder, "gauge"))


def gauge_series(spark: SparkSession, folder: str, interval_s: int = 3600,
                 start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """Reading of every gauge series at every report tick, carried forward."""
    grid = TickGrid(interval_s, start, end)
    pts = M.distinct_points(_points(spark, folder))
    g = M.latest_at_ticks(pts, ["series_id"], ("point_ts", "point_id"), "reading", grid,
                          _series(spark, folder, "gauge"))
    return g.select("series_id", grid.tick_ts(F.col("_k")).alias("tick"), "reading")


def histogram_reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 latest samples of every histogram series."""
    return M.histogram_reservoir(_points(spark, folder), _series(spark, folder, "histogram"))


def histogram_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, moments and quantiles of every histogram series' reservoir."""
    return M.histogram_stats(_points(spark, folder), _series(spark, folder, "histogram"))


def histogram_series(spark: SparkSession, folder: str, interval_s: int = 3600,
                     start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """Reservoir statistics of every histogram series at every report tick."""
    grid = TickGrid(interval_s, start, end)
    h = M.histogram_at_ticks(_samples(spark, folder), _series(spark, folder, "histogram"), grid)
    return h.select("series_id", grid.tick_ts(F.col("_k")).alias("tick"),
                    *[c for c in h.columns if c not in ("series_id", "_k")])


def approx_series_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95, p99 of all samples of every histogram series."""
    return M.approx_quantiles(_points(spark, folder), _series(spark, folder, "histogram"))


def point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct update with its copies and first quarantine reason (or null)."""
    return M.quarantine(_points(spark, folder), R.distinct_events(_registry(spark, folder)))


def silent_series(spark: SparkSession, folder: str, gap_s: int = 86_400, end: datetime = REPORT_END) -> DataFrame:
    """Registered series that got no update for longer than ``gap_s`` seconds, and when."""
    return M.silent_series(_points(spark, folder), R.distinct_events(_registry(spark, folder)), end, gap_s)
