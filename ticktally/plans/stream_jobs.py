"""Continuous jobs: each reads its input folder as a file stream, runs over
everything available with a checkpoint under the shared folder, and returns
the resulting table. Calling the streaming building blocks with a fixed
``out`` folder instead resumes from the saved progress on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticktally.operators import reports as RP
from ticktally.operators.metrics import series_of_kind
from ticktally.session import run_dir
from ticktally.sources import read_input
from ticktally.streaming import jobs as SJ
from ticktally.streaming.reporter import message_rows, run_reporter, snapshot_rows


def _series(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return series_of_kind(read_input(spark, folder, "series_registry"), kind)


def stream_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines ingested exactly once into a stored table."""
    return SJ.line_ingest(spark, folder, run_dir(spark, "stream_line_ingest"))


def stream_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest running total of every word."""
    return SJ.word_totals(spark, folder, run_dir(spark, "stream_word_totals"))


def stream_email_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest total of every valid address (reject counters kept alongside)."""
    addresses, _ = SJ.email_counts(spark, folder, run_dir(spark, "stream_email_counts"))
    return addresses


def stream_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative accepted and rejected token counts per shard."""
    return SJ.validation_summary(spark, folder, run_dir(spark, "stream_validation_summary"))


def stream_rolling_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per word at every token, from per-word streaming state."""
    return SJ.rolling_word_counts(spark, folder, run_dir(spark, "stream_rolling_word_counts"))


def stream_window_counts_update(spark: SparkSession, folder: str) -> DataFrame:
    """Latest total of every (10 s window, word), late rows included."""
    return SJ.window_counts_update(spark, folder, run_dir(spark, "stream_window_counts_update"))


def stream_window_counts_closed(spark: SparkSession, folder: str) -> DataFrame:
    """(10 s window, word) totals emitted once each window closes."""
    return SJ.window_counts_closed(spark, folder, run_dir(spark, "stream_window_counts_closed"))


def stream_email_rolling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per valid address at every valid token, with a reject counter alongside."""
    return SJ.rolling_email_counts(spark, folder, run_dir(spark, "stream_email_rolling_counts"))


def stream_reject_meter(spark: SparkSession, folder: str, delay_s: int = 3600) -> DataFrame:
    """Rejected tokens so far and their trailing 10 s rate, once at each 5 s step that closes."""
    return SJ.reject_meter(spark, folder, run_dir(spark, "stream_reject_meter"), delay_s)


def stream_meter_series(spark: SparkSession, folder: str, delay_s: int = 3600) -> DataFrame:
    """Marks so far and trailing rate of every meter series, once at each step that closes."""
    return SJ.meter_series(spark, folder, run_dir(spark, "stream_meter_series"), delay_s)


def stream_max_window_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Largest total of any word per 10 s window, once the window closes, and the largest so far."""
    return SJ.max_window_gauge(spark, folder, run_dir(spark, "stream_max_window_gauge"))


def stream_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest count of every counter series."""
    out = SJ.counter_totals(spark, folder, run_dir(spark, "stream_counter_totals"))
    return out.join(_series(spark, folder, "counter"), "series_id", "left_semi")


def stream_gauge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of every gauge series."""
    out = SJ.gauge_latest(spark, folder, run_dir(spark, "stream_gauge_latest"))
    return out.join(_series(spark, folder, "gauge"), "series_id", "left_semi")


def stream_histogram_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reservoir statistics of every histogram series with samples."""
    out = SJ.histogram_stats(spark, folder, run_dir(spark, "stream_histogram_stats"))
    return out.join(_series(spark, folder, "histogram"), "series_id", "left_semi")


def stream_live_series(spark: SparkSession, folder: str) -> DataFrame:
    """Registered series maintained from the registry stream."""
    return SJ.live_series(spark, folder, run_dir(spark, "stream_live_series"))


def stream_report_snapshots(spark: SparkSession, folder: str, setting_id: int | None = None,
                            delay_s: int = 3600) -> DataFrame:
    """Snapshots of every live series at each tick the watermark has passed."""
    setting = RP.load_setting(read_input(spark, folder, "reporter_settings"), setting_id)
    return run_reporter(spark, folder, run_dir(spark, "stream_report_snapshots"), setting,
                        snapshot_rows, delay_s)


def stream_metric_report_messages(spark: SparkSession, folder: str,
                                  setting_id: int | None = None,
                                  delay_s: int = 3600) -> DataFrame:
    """Keyed JSON messages per live series at each closed tick, written to a folder."""
    setting = RP.load_setting(read_input(spark, folder, "reporter_settings"), setting_id)
    return run_reporter(spark, folder, run_dir(spark, "stream_metric_report_messages"),
                        setting, message_rows, delay_s)
