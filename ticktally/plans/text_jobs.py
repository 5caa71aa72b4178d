"""Jobs over the raw line stream (text_lines): tokens, e-mail validation,
word counts, windows and the text jobs' own metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticktally.functions.text import plain_words
from ticktally.functions.time import REPORT_END, REPORT_START, TickGrid
from ticktally.operators import counting, lines as L
from ticktally.operators.metrics import cumulative_at_ticks, meter_at_ticks, meter_steps
from ticktally.sources import read_input

WINDOW_S = 10
METER_SPAN_S = 10
METER_STEP_S = 5
HISTOGRAM_SIZE = 500


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "text_lines")


def line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct line_id, line text exactly as stored."""
    return L.distinct_lines(_lines(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every line: line_id, pos, recv_ts, shard, word."""
    toks = L.tokenize(L.distinct_lines(_lines(spark, folder)))
    return toks.select("line_id", "pos", "recv_ts", "shard", "word")


def email_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that are wholly a valid e-mail address."""
    lines = L.distinct_lines(L.with_at_sign(_lines(spark, folder)),
                             ("line_id", "shard", "line"))
    return L.email_tokens(lines, keep=("shard",)).select("line_id", "pos", "shard", "address")


def custom_tokenizer_counts(spark: SparkSession, folder: str,
                            tokenizer: Callable[[str], Iterable[tuple[str, int]]] = plain_words) -> DataFrame:
    """Total weight per word of whatever ``tokenizer`` makes of the lines."""
    lines = L.distinct_lines(_lines(spark, folder), ("line_id", "line"))
    return counting.totals(L.tokenize_with(lines, tokenizer), weight="weight")


def email_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each valid e-mail address over all lines."""
    return counting.totals(email_tokens(spark, folder), key="address")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: tokens, accepted and rejected e-mail validations."""
    return L.validation_summary(_lines(spark, folder))


def shard_reject_counters(spark: SparkSession, folder: str) -> DataFrame:
    """One reject counter per tokenizer shard, never added together."""
    return validation_summary(spark, folder).select("shard", "rejected")


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every distinct word."""
    lines = L.distinct_lines(_lines(spark, folder), ("line_id", "line"))
    return counting.totals(L.tokenize(lines, keep=()))


def rolling_word_counts(spark: SparkSession, folder: str,
                        chunk_lines: int = 1 << 16) -> DataFrame:
    """Running total per word at every token, in (line_id, pos) order."""
    lines = L.distinct_lines(_lines(spark, folder), ("line_id", "line"))
    toks = L.tokenize(lines, keep=())
    return counting.running_count(toks, chunk_lines=chunk_lines) \
        .select("line_id", "pos", "word", "running_total")


def email_rolling_counts(spark: SparkSession, folder: str,
                         chunk_lines: int = 1 << 16) -> DataFrame:
    """Running count of each valid address at every valid token."""
    toks = email_tokens(spark, folder)
    return counting.running_count(toks, key="address", chunk_lines=chunk_lines) \
        .select("line_id", "pos", "address", "running_total")


def late_lines(spark: SparkSession, folder: str, delay_s: float = 10.0) -> DataFrame:
    """Lines more than ``delay_s`` behind the newest earlier receive time."""
    return L.late_lines(_lines(spark, folder), delay_s=delay_s)


def _window_totals(spark: SparkSession, folder: str) -> DataFrame:
    lines = L.distinct_lines(_lines(spark, folder), ("line_id", "recv_ts", "line"))
    return counting.tumbling_counts(L.tokenize(lines, keep=("recv_ts",)), WINDOW_S)


def tumbling_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per word and 10-second tumbling window of receive time."""
    return _window_totals(spark, folder)


def custom_rule_windows(spark: SparkSession, folder: str,
                        rule: Callable[[Column], Column] = lambda word: word != "",
                        aggregate: Column | None = None,
                        counter: Observation | None = None) -> DataFrame:
    """One aggregate per word and 10-second window over the tokens that pass a rule.

    ``rule`` maps the word to a condition and ``aggregate`` works on the columns
    of ``tokenize``; by default it counts the distinct lines that hold the word.
    A ``counter`` receives ``rejected``, the tokens that failed, once the result
    is computed.
    """
    toks = tokenize(spark, folder).withColumn("_passes", F.coalesce(rule(F.col("word")), F.lit(False)))
    if counter is not None:
        toks = toks.observe(counter, F.count_if(~F.col("_passes")).alias("rejected"))
    if aggregate is None:
        aggregate = F.count_distinct("line_id")
    return counting.tumbling_aggregates(toks.filter("_passes").drop("_passes"), aggregate, WINDOW_S)


def max_window_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Largest per-word window total per window and the largest so far."""
    return counting.window_max_gauge(_window_totals(spark, folder))


def keyed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens with weight 1, partitioned so each word sits in one partition."""
    lines = L.distinct_lines(_lines(spark, folder), ("line_id", "line"))
    toks = L.tokenize(lines, keep=()).select(
        "line_id", "pos", "word", F.lit(1).cast("long").alias("weight"))
    return L.partition_by_word(toks)


def line_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the keyed and windowed jobs: a 500-sample histogram fed
    with the constant 1 once per line, as one row of statistics."""
    n = L.distinct_lines(_lines(spark, folder), ("line_id",)).agg(
        F.least(F.count(F.lit(1)), F.lit(HISTOGRAM_SIZE)).cast("long").alias("count"))
    one = F.when(F.col("count") > 0, F.lit(1.0))
    return n.select("count",
                    F.when(F.col("count") > 0, F.lit(1)).cast("long").alias("min"),
                    F.when(F.col("count") > 0, F.lit(1)).cast("long").alias("max"),
                    one.alias("mean"), F.when(F.col("count") > 0, F.lit(0.0)).alias("stddev"),
                    *[one.alias(q) for q in ("p50", "p75", "p95", "p98", "p99", "p999")])


def windowed_counts_with_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word tumbling window totals; the line histogram is ``line_histogram``."""
    return _window_totals(spark, folder)


def reject_meter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Reject meter: count and trailing 10 s rate at every 5 s step."""
    return meter_steps(L.reject_marks(_lines(spark, folder)),
                       span_s=METER_SPAN_S, step_s=METER_STEP_S)


def email_job_reports(spark: SparkSession, folder: str, interval_s: int = 3600,
                      start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """Each shard's reject counter at every report tick."""
    grid = TickGrid(interval_s, start, end)
    val = L.line_validation(_lines(spark, folder))
    shards = val.select("shard").distinct()
    counts = cumulative_at_ticks(val, ["shard"], "recv_ts", "rejected", grid, shards)
    return counts.select("shard", grid.tick_ts(F.col("_k")).alias("tick"),
                         F.lit("counter").alias("type"), "count")


def reject_meter_reports(spark: SparkSession, folder: str, interval_s: int = 3600,
                         start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """The reject meter's count and rate at every report tick."""
    grid = TickGrid(interval_s, start, end)
    marks = L.reject_marks(_lines(spark, folder))
    m = meter_at_ticks(marks, [], "ts", "weight", grid, None, METER_SPAN_S, METER_STEP_S)
    return m.select(grid.tick_ts(F.col("_k")).alias("tick"), "count", "rate")


def window_gauge_reports(spark: SparkSession, folder: str, interval_s: int = 3600,
                         start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    """The largest-window gauge at every report tick."""
    grid = TickGrid(interval_s, start, end)
    return counting.window_gauge_at_ticks(spark, _window_totals(spark, folder), grid)
