"""Jobs over metric registrations (series_registry)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticktally.functions.time import REPORT_END
from ticktally.operators import registry as R
from ticktally.sources import read_input


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_events(read_input(spark, folder, "series_registry"))


def metric_names(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified, sanitized name and kind of every registered series."""
    return R.metric_names(_events(spark, folder))


def metric_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized labels of every registered series, one row per label."""
    return R.metric_labels(_events(spark, folder))


def label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Variables lost by label normalization: too short or overwritten."""
    return R.label_collisions(_events(spark, folder))


def unsupported_series(spark: SparkSession, folder: str) -> DataFrame:
    """Registered series whose kind the reporter does not support."""
    return R.unsupported_series(_events(spark, folder))


def series_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Registration intervals [added_at, removed_at) of every series."""
    return R.series_lifetimes(_events(spark, folder))


def live_series(spark: SparkSession, folder: str, at: datetime = REPORT_END) -> DataFrame:
    """Series registered at ``at``, with kind, added_at and qualified name."""
    return R.live_series(_events(spark, folder), at)


def registry_event_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What every registry event did: starts, relabels, ends, no-op or skipped."""
    return R.event_outcomes(read_input(spark, folder, "series_registry"))
