"""Continuous forms of the jobs, reading their inputs as file streams.

Each job runs a streaming query over what is available (``availableNow``)
with its checkpoint under ``out``; running it again after new files arrive,
or after a stop, continues from the saved progress. Jobs whose result is a
per-key table write a changelog (one folder per micro-batch) and return the
newest row per key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticktally.functions.names import sorted_map_json
from ticktally.functions.stats import finish_stats, reservoir_stats
from ticktally.functions.text import is_email
from ticktally.functions.time import floor_to, utc_date
from ticktally.operators import lines as L
from ticktally.operators import registry as R
from ticktally.operators.counting import running_count, totals, window_max_gauge
from ticktally.operators.metrics import RESERVOIR_SIZE, fill_idle_steps, latest_samples
from ticktally.sources import METRIC_POINTS, TEXT_LINES, read_input, stream_input
from ticktally.sources.tables import read_stored
from ticktally.streaming.runner import (
    counted_totals,
    latest_rows,
    run_available,
    write_changelog,
    write_counted,
    write_files,
)
from ticktally.streaming.ticks import at_closed_ticks, close_steps, next_marks, tick_updates

LINE_COLUMNS = ("line_id", "recv_ts", "shard", "line")
STORED_LINES = T.StructType([TEXT_LINES[name] for name in LINE_COLUMNS])
POINT_COLUMNS = ("point_id", "series_id", "point_ts", "value", "reading")
REGISTRY_COLUMNS = ("event_id", "series_id", "event_ts", "action", "kind", "scope",
                    "metric_name", "variables")


def drop_copies(stream: DataFrame, id_col: str, ts_col: str,
                copies_within: str | None = None) -> DataFrame:
    """Drop redelivered copies of a stream across micro-batches.

    By default the de-duplication state keeps every id seen, which is exact
    whatever the delay of a copy. When copies are known to arrive within a
    bound of event time (``copies_within``, e.g. "2 hours"), the state is
    kept only that long behind the watermark; rows later than that bound are
    then dropped as late, so only use it when the bound holds.
    """
    if copies_within is None:
        return stream.dropDuplicates([id_col])
    return stream.withWatermark(ts_col, copies_within).dropDuplicatesWithinWatermark([id_col])


def _lines(spark, source, max_files):
    return stream_input(spark, source, "text_lines", max_files)


def _distinct_lines(spark, source, max_files, copies_within: str | None = None) -> DataFrame:
    """Lines of the stream, copies dropped across micro-batches by line_id."""
    return drop_copies(_lines(spark, source, max_files), "line_id", "recv_ts", copies_within) \
        .select(*LINE_COLUMNS)


def line_ingest(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                copies_within: str | None = None) -> DataFrame:
    """Ingest lines exactly once into ``out/lines``."""
    write_files(_distinct_lines(spark, source, max_files, copies_within), f"{out}/lines",
                f"{out}/_ck")
    return read_stored(spark, f"{out}/lines", STORED_LINES)


WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("total", T.LongType())])


def word_totals(spark: SparkSession, source: str, out: str,
                max_files: int | None = None) -> DataFrame:
    """Running word totals; every micro-batch emits the totals it changed."""
    toks = L.tokenize(_distinct_lines(spark, source, max_files), keep=())
    agg = toks.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    write_changelog(agg, f"{out}/changes", f"{out}/_ck")
    return latest_rows(spark, f"{out}/changes", WORD_TOTALS, ["word"])


COUNTS = T.StructType([T.StructField("kind", T.StringType()),
                       T.StructField("key", T.StringType()),
                       T.StructField("total", T.LongType())])


def email_counts(spark: SparkSession, source: str, out: str,
                 max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Address totals and per-shard reject counters, kept in one stateful query.

    Returns (address, total) and (shard, rejected).
    """
    lines = _distinct_lines(spark, source, max_files)
    toks = L.tokenize(lines, keep=("shard",))
    ok = is_email(F.col("word"))
    rows = toks.select(
        F.when(ok, "address").otherwise("reject").alias("kind"),
        F.when(ok, F.col("word")).otherwise(F.col("shard").cast("string")).alias("key"))
    agg = rows.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("total"))
    write_changelog(agg, f"{out}/changes", f"{out}/_ck")
    latest = latest_rows(spark, f"{out}/changes", COUNTS, ["kind", "key"])
    addresses = latest.filter(F.col("kind") == "address") \
        .select(F.col("key").alias("address"), "total")
    rejects = latest.filter(F.col("kind") == "reject") \
        .select(F.col("key").cast("int").alias("shard"), F.col("total").alias("rejected"))
    return addresses, rejects


SUMMARY = T.StructType([T.StructField("shard", T.IntegerType()),
                        T.StructField("tokens", T.LongType()),
                        T.StructField("accepted", T.LongType()),
                        T.StructField("rejected", T.LongType())])


def validation_summary(spark: SparkSession, source: str, out: str,
                       max_files: int | None = None) -> DataFrame:
    """Cumulative accepted and rejected counts per shard."""
    per_line = L.line_validation(_lines(spark, source, max_files).dropDuplicates(["line_id"]),
                                 deduplicate=False)
    agg = per_line.groupBy("shard").agg(F.sum("tokens").alias("tokens"),
                                        F.sum("accepted").alias("accepted"),
                                        F.sum("rejected").alias("rejected"))
    write_changelog(agg, f"{out}/changes", f"{out}/_ck")
    return latest_rows(spark, f"{out}/changes", SUMMARY, ["shard"])


def rolling_counts(spark: SparkSession, source: str, out: str,
                   tokens: Callable[[DataFrame], DataFrame], key: str,
                   max_files: int | None = None, chunk_lines: int = 1 << 16,
                   counters: dict[str, Column] | None = None) -> DataFrame:
    """One (key, running total) row per token, in arrival order across batches.

    ``tokens`` turns lines into rows with line_id, pos and ``key``. Lines are first
    stored once each, with the ``counters`` of ``write_counted``. The second query
    keeps the total per key in Spark's state store. Each of its micro-batches is
    numbered like the batch job (per key and line-id range, so a frequent one is
    spread over many tasks), from the total that the key had before. A replayed
    batch finds the same totals and overwrites its own rows.
    """
    write_counted(_distinct_lines(spark, source, max_files), f"{out}/lines", f"{out}/_ck_lines", counters or {})
    lines = spark.readStream.schema(STORED_LINES).parquet(f"{out}/lines")
    toks = tokens(lines).select("line_id", "pos", key)
    counted = toks.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    rows = toks.withColumn("total", F.lit(None).cast("long")).unionByName(counted, allowMissingColumns=True)
    stored = T.StructType([*toks.schema, T.StructField("running_total", T.LongType())])

    def number(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.filter("total IS NULL").drop("total")
        before = totals(new, key=key, out="_n").join(batch.filter("total IS NOT NULL").select(key, "total"), key) \
            .select(key, (F.col("total") - F.col("_n")).alias("_before"))
        running_count(new, key=key, chunk_lines=chunk_lines).join(before, key) \
            .select("line_id", "pos", key, (F.col("running_total") + F.col("_before")).alias("running_total")) \
            .write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        batch.unpersist()

    run_available(rows.writeStream.outputMode("update").foreachBatch(number), f"{out}/_ck")
    return read_stored(spark, f"{out}/rows", stored)


def rolling_word_counts(spark: SparkSession, source: str, out: str,
                        max_files: int | None = None, chunk_lines: int = 1 << 16) -> DataFrame:
    """Running total per word at every token."""
    return rolling_counts(spark, source, out, lambda lines: L.tokenize(lines, keep=()), "word",
                          max_files=max_files, chunk_lines=chunk_lines)


def rolling_email_counts(spark: SparkSession, source: str, out: str,
                         max_files: int | None = None, chunk_lines: int = 1 << 16) -> DataFrame:
    """Running total per valid address at every valid token; see ``rejected_tokens``."""
    return rolling_counts(spark, source, out,
                          lambda lines: L.email_tokens(L.with_at_sign(lines), keep=()), "address",
                          max_files, chunk_lines, {"rejected": F.sum(L.rejected_tokens(F.col("line")))})


def rejected_tokens(spark: SparkSession, out: str) -> int:
    """The cumulative reject counter of ``rolling_email_counts`` after its last batch."""
    return counted_totals(spark, f"{out}/lines").get("rejected", 0)


FEED = T.StructType([*WORD_TOTALS, T.StructField("valid", T.BooleanType())])


def feed_counts(spark: SparkSession, feed: DataFrame, out: str,
                trigger: dict | None = None) -> DataFrame:
    """Totals of all tokens of a live text feed, and whether each is an e-mail address.

    ``feed`` is any stream with a column ``line``, such as ``stream_text_lines``
    or ``stream_socket_lines``; it needs no ids, and equal lines all count. Every
    micro-batch emits the totals it changed. The rejected tokens so far are the
    totals of the rows that are not valid. By default the job ends when it has
    read what is there; ``trigger`` takes the arguments of Spark's stream trigger
    instead.
    """
    agg = L.tokenize(feed, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    rows = agg.withColumn("valid", is_email(F.col("word")))
    write_changelog(rows, f"{out}/changes", f"{out}/_ck", trigger=trigger)
    return latest_rows(spark, f"{out}/changes", FEED, ["word"])


WINDOWS = T.StructType([T.StructField("window_start", T.TimestampType()),
                        T.StructField("word", T.StringType()),
                        T.StructField("window_end", T.TimestampType()),
                        T.StructField("total", T.LongType())])


def window_counts_update(spark: SparkSession, source: str, out: str, seconds: int = 10,
                         max_files: int | None = None) -> DataFrame:
    """Tumbling window totals updated as rows arrive; late rows still count."""
    toks = L.tokenize(_distinct_lines(spark, source, max_files), keep=("recv_ts",))
    agg = toks.groupBy(floor_to(F.col("recv_ts"), seconds).alias("window_start"), "word") \
        .agg(F.count(F.lit(1)).alias("total")) \
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS"))
    write_changelog(agg.select(*WINDOWS.fieldNames()), f"{out}/changes", f"{out}/_ck")
    return latest_rows(spark, f"{out}/changes", WINDOWS, ["window_start", "word"]) \
        .select("window_start", "window_end", "word", "total")


def window_counts_closed(spark: SparkSession, source: str, out: str, seconds: int = 10,
                         delay: str = "10 seconds", max_files: int | None = None) -> DataFrame:
    """Tumbling window totals emitted once, when the watermark closes the window.

    Rows behind the watermark are dropped, and so the de-duplication state can
    expire with the watermark too.
    """
    lines = (_lines(spark, source, max_files).withWatermark("recv_ts", delay)
             .dropDuplicatesWithinWatermark(["line_id"]))
    toks = L.tokenize(lines.select(*LINE_COLUMNS), keep=("recv_ts",))
    agg = toks.groupBy(F.window("recv_ts", f"{seconds} seconds").alias("w"), "word") \
        .agg(F.count(F.lit(1)).alias("total")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "word", "total")
    write_files(agg, f"{out}/windows", f"{out}/_ck")
    return read_stored(spark, f"{out}/windows", agg.schema)


def max_window_gauge(spark: SparkSession, source: str, out: str, seconds: int = 10,
                     delay: str = "10 seconds", max_files: int | None = None) -> DataFrame:
    """The largest total of any word per closed window, and the largest so far.

    Window totals feed a second aggregation in the same query, so each closed window
    is stored once. Windows close in order of time, so the largest so far never
    changes for a window that is stored.
    """
    lines = (_lines(spark, source, max_files).withWatermark("recv_ts", delay)
             .dropDuplicatesWithinWatermark(["line_id"]))
    size = f"{seconds} seconds"
    per_word = L.tokenize(lines.select(*LINE_COLUMNS), keep=("recv_ts",)) \
        .groupBy(F.window("recv_ts", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("total"))
    largest = per_word.groupBy(F.window(F.window_time("w"), size).alias("w")).agg(F.max("total").alias("total")) \
        .select(F.col("w.start").alias("window_start"), "total")
    write_files(largest, f"{out}/windows", f"{out}/_ck")
    return window_max_gauge(read_stored(spark, f"{out}/windows", largest.schema))


def reject_meter(spark: SparkSession, source: str, out: str, delay_s: int = 3600, step_s: int = 5,
                 span_s: int = 10, max_files: int | None = None) -> DataFrame:
    """Rejected tokens so far and their trailing rate, at each step once it closes.

    A step closes once event time, less ``delay_s``, has reached it, and never changes
    after that; rejects of later lines count in the steps that close later. Steps with
    no line in their span are not stored but filled in when the steps are read.
    """
    lines = L.line_validation(_distinct_lines(spark, source, max_files), deduplicate=False)
    marks = lines.filter(F.col("recv_ts").isNotNull()).select(
        F.lit("rejects").alias("series_id"), F.col("line_id").alias("point_id"), F.col("recv_ts").alias("point_ts"),
        F.col("rejected").alias("value"), F.lit("").alias("reading"))
    return fill_idle_steps(_closed_meter_steps(spark, marks, out, delay_s, step_s, span_s).drop("series_id"), step_s)


def _closed_meter_steps(spark: SparkSession, marks: DataFrame, out: str, delay_s: int, step_s: int, span_s: int) -> DataFrame:
    """Store count and trailing rate of every series at each closed step with marks in its span."""
    updates = tick_updates(marks, step_s, span_s, step_s, with_rows=False)
    steps = at_closed_ticks(updates, step_s, delay_s, close_steps, next_marks).select(
        "series_id", F.timestamp_seconds(F.col("tick") * step_s).alias("step_ts"), "count",
        (F.col("in_span") / F.lit(float(span_s))).alias("rate"))
    write_files(steps, f"{out}/steps", f"{out}/_ck")
    return read_stored(spark, f"{out}/steps", steps.schema)


# ---------------------------------------------------------------- metric updates


def _points(spark, source, max_files, copies_within: str | None = None):
    return drop_copies(stream_input(spark, source, "metric_points", max_files), "point_id",
                       "point_ts", copies_within)


COUNTER = T.StructType([T.StructField("series_id", T.StringType()),
                        T.StructField("count", T.LongType())])


def counter_totals(spark: SparkSession, source: str, out: str,
                   max_files: int | None = None) -> DataFrame:
    """Running sum of increments per series (copies dropped across batches)."""
    agg = _points(spark, source, max_files).filter(F.col("value").isNotNull()) \
        .groupBy("series_id").agg(F.sum("value").alias("count"))
    write_changelog(agg, f"{out}/changes", f"{out}/_ck")
    return latest_rows(spark, f"{out}/changes", COUNTER, ["series_id"])


GAUGE = T.StructType([T.StructField("series_id", T.StringType()),
                      T.StructField("last_ts", T.TimestampType()),
                      T.StructField("reading", T.StringType())])


def gauge_latest(spark: SparkSession, source: str, out: str,
                 max_files: int | None = None) -> DataFrame:
    """Latest reading per series by (point_ts, point_id): a late update never
    replaces a newer reading."""
    agg = _points(spark, source, max_files).groupBy("series_id") \
        .agg(F.max(F.struct("point_ts", "point_id", "reading")).alias("_l")) \
        .select("series_id", F.col("_l.point_ts").alias("last_ts"),
                F.col("_l.reading").alias("reading"))
    write_changelog(agg, f"{out}/changes", f"{out}/_ck")
    return latest_rows(spark, f"{out}/changes", GAUGE, ["series_id"])


def meter_series(spark: SparkSession, source: str, out: str, delay_s: int = 3600, step_s: int = 5,
                 span_s: int = 10, max_files: int | None = None) -> DataFrame:
    """Count and trailing rate of every meter series at each closed step with marks in its span.

    A step closes once event time, less ``delay_s``, has reached it. Marks that arrive
    later count in the steps that close later.
    """
    kinds = R.latest_kind(R.distinct_events(read_input(spark, source, "series_registry")))
    # updates of series that are registered for another kind only tell the time
    points = _points(spark, source, max_files).join(kinds, "series_id", "left") \
        .withColumn("series_id", F.when(F.coalesce("kind", F.lit("meter")) == "meter", F.col("series_id")))
    steps = _closed_meter_steps(spark, points, out, delay_s, step_s, span_s)
    return steps.join(kinds.filter("kind = 'meter'"), "series_id", "left_semi")


SAMPLES = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("slot", T.LongType()),
                        *(T.StructField(x, T.ArrayType(T.LongType())) for x in ("point_ts", "point_id", "value"))])


def _keep_latest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The latest samples of one slot of a series, in the order of time and id."""
    kept = np.array(json.loads(state.get[0]) if state.exists else [], np.int64).reshape(-1, 3)
    for frame in frames:
        rows = np.concatenate([kept, frame[["point_ts", "point_id", "value"]].to_numpy(np.int64)])
        kept = rows[np.lexsort((rows[:, 1], rows[:, 0]))][-RESERVOIR_SIZE:]
    state.update((json.dumps(kept.tolist()),))
    yield pd.DataFrame({"series_id": [key[0]], "slot": [key[1]], "point_ts": [kept[:, 0].tolist()],
                        "point_id": [kept[:, 1].tolist()], "value": [kept[:, 2].tolist()]})


def histogram_stats(spark: SparkSession, source: str, out: str,
                    max_files: int | None = None, slots: int = 8) -> DataFrame:
    """Reservoir statistics of every series with samples, from the 500 latest of each.

    Each series keeps its latest samples in ``slots`` states of at most 500, dealt by
    id, so a hot series is shared by as many tasks. Series that the registry holds for
    another kind are left out; those it does not know yet are kept.
    """
    others = R.latest_kind(R.distinct_events(read_input(spark, source, "series_registry"))).filter("kind != 'histogram'")
    samples = _points(spark, source, max_files).filter(F.col("value").isNotNull()).join(others, "series_id", "left_anti") \
        .select("series_id", F.pmod("point_id", F.lit(slots)).alias("slot"), F.unix_micros("point_ts").alias("point_ts"), "point_id", "value")
    kept = samples.groupBy("series_id", "slot").applyInPandasWithState(
        _keep_latest, SAMPLES, "samples string", "update", GroupStateTimeout.NoTimeout)
    write_changelog(kept, f"{out}/changes", f"{out}/_ck")
    latest = latest_rows(spark, f"{out}/changes", SAMPLES, ["series_id", "slot"])
    rows = latest.select("series_id", F.inline(F.arrays_zip("point_ts", "point_id", "value")))
    return latest_samples(rows).groupBy("series_id") \
        .agg(*reservoir_stats(F.col("value"))).select("series_id", *finish_stats())


def live_series(spark: SparkSession, source: str, out: str,
                max_files: int | None = None) -> DataFrame:
    """Registered series after all add and remove events of the stream, which are stored once each;
    a late event takes its place by its time."""
    return R.live_series(ingest_registry(spark, source, f"{out}/events", f"{out}/_ck", max_files))


# ---------------------------------------------------------------- ingest


def ingest_points(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None, copies_within: str | None = None) -> DataFrame:
    """Stream metric updates from ``source`` into a table partitioned by UTC date.

    Copies are dropped across micro-batches by the streaming de-duplication
    state (keyed by point_id, see ``drop_copies``); the file sink's commit log
    and the checkpoint make a restarted run continue without lost or repeated
    rows.
    """
    stream = (_points(spark, source, max_files, copies_within)
              .withColumn("point_date", utc_date(F.col("point_ts"))))
    write_files(stream.select(*POINT_COLUMNS, "point_date"), table, checkpoint,
                partition_by=("point_date",))
    return read_stored(spark, table, T.StructType([*METRIC_POINTS, T.StructField("point_date", T.DateType())]))


def ingest_registry(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Stream registry events into a stored table, one row per event_id,
    with the variables map stored as a JSON object with sorted keys."""
    stream = (stream_input(spark, source, "series_registry", max_files)
              .dropDuplicates(["event_id"])
              .withColumn("variables", sorted_map_json(F.col("variables"))))
    events = stream.select(*REGISTRY_COLUMNS)
    write_files(events, table, checkpoint)
    return read_stored(spark, table, events.schema)
