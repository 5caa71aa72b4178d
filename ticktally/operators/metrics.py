"""Metric aggregates over update rows: counters, meters, gauges and histograms.

Each metric update is a row (series_id, point_id, point_ts, value, reading).
Redelivered copies share point_id and every other column, so de-duplication
is a ``distinct`` on the projected columns. Per-series results aggregate the
updates first and only then meet the registry, so a hot series never skews a
join. Results at report ticks bucket each update by the first tick that sees
it, aggregate per (series, tick) and then run over the (series x ticks) grid,
whose size does not depend on the number of updates.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktally.functions.stats import QUANTILES, finish_stats, reservoir_stats
from ticktally.functions.time import MICROS, TickGrid, bucket_index
from ticktally.operators.dedupe import distinct_by_id
from ticktally.operators.registry import distinct_events, latest_kind

POINT_COLUMNS = ("point_id", "series_id", "point_ts", "value", "reading")
RESERVOIR_SIZE = 500


def distinct_points(points: DataFrame, columns=POINT_COLUMNS) -> DataFrame:
    """One row per point_id with ``columns`` (which must include point_id)."""
    return distinct_by_id(points, "point_id", columns)


def series_of_kind(registry: DataFrame, kind: str) -> DataFrame:
    """series_id of every series whose latest registry event has ``kind``."""
    return latest_kind(distinct_events(registry)).filter(F.col("kind") == kind) \
        .select("series_id")


def _keyed_window(keys):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _grid_frame(spark, grid: TickGrid, key_frame: DataFrame | None, keys) -> DataFrame:
    if key_frame is None:
        return spark.range(grid.first, grid.last + 1).withColumnRenamed("id", "_k")
    return key_frame.select(*keys, F.explode(grid.indexes()).alias("_k"))


# ---------------------------------------------------------------- counters


def counter_totals(points: DataFrame, series: DataFrame) -> DataFrame:
    """Sum of all non-null increments per series in ``series`` (0 without points)."""
    sums = (distinct_points(points, ("point_id", "series_id", "value"))
            .filter(F.col("value").isNotNull())
            .groupBy("series_id").agg(F.sum("value").alias("_s")))
    return series.join(sums, "series_id", "left") \
        .select("series_id", F.coalesce("_s", F.lit(0)).cast("long").alias("count"))


def cumulative_at_ticks(rows: DataFrame, keys, ts: str, weight: str, grid: TickGrid,
                        key_frame: DataFrame | None = None, out: str = "count") -> DataFrame:
    """Per key and tick T: the sum of ``weight`` over rows with ``ts`` < T.

    Rows are summed per (key, first tick that sees them) before the grid is
    built, so the running sum runs over one row per key and tick.
    """
    keys = list(keys)
    spark = rows.sparkSession
    vis = grid.visible_from(F.col(ts))
    per_tick = (rows.select(*keys, vis.alias("_k"), F.col(weight).alias("_w"))
                .filter(F.col("_k") <= grid.last)
                .groupBy(*keys, "_k").agg(F.sum("_w").alias("_n")))
    frame = _grid_frame(spark, grid, key_frame, keys)
    w = _keyed_window(keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    return (frame.join(per_tick, [*keys, "_k"], "left")
            .select(*keys, "_k", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long")
                    .alias(out)))


# ---------------------------------------------------------------- meters


def _ticks_for_step(c, grid: TickGrid, step_s: int):
    """Tick indexes k whose rounded-down step index floor(k*I/step) equals c."""
    lo = F.ceil(c * F.lit(step_s) / F.lit(grid.interval_s)).cast("long")
    hi = (F.ceil((c + 1) * F.lit(step_s) / F.lit(grid.interval_s)) - 1).cast("long")
    lo = F.greatest(lo, F.lit(grid.first).cast("long"))
    hi = F.least(hi, F.lit(grid.last).cast("long"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def trailing_rate_at_ticks(rows: DataFrame, keys, ts: str, weight: str, grid: TickGrid,
                           span_s: int = 10, step_s: int = 5) -> DataFrame:
    """Per key and tick T: sum of ``weight`` over [S - span, S) divided by span,
    S being T rounded down to a multiple of ``step_s``.

    Each row is sent to the ticks whose trailing span contains it (a short
    generator, empty for most rows), so only rows near a tick are shuffled.
    """
    if span_s % step_s:
        raise ValueError("span must be a multiple of step")
    m = span_s // step_s
    b = bucket_index(F.col(ts), step_s)
    ticks = F.flatten(F.transform(F.sequence(F.lit(1).cast("long"), F.lit(m).cast("long")),
                                  lambda j: _ticks_for_step(b + j, grid, step_s)))
    return (rows.select(*keys, F.col(weight).alias("_w"), ticks.alias("_ks"))
            .filter(F.size("_ks") > 0)
            .select(*keys, "_w", F.explode("_ks").alias("_k"))
            .groupBy(*keys, "_k").agg((F.sum("_w") / F.lit(float(span_s))).alias("rate")))


def meter_at_ticks(rows: DataFrame, keys, ts: str, weight: str, grid: TickGrid,
                   key_frame: DataFrame | None = None, span_s: int = 10,
                   step_s: int = 5) -> DataFrame:
    """Per key and tick: count = C(T) and rate = (C(S) - C(S - span)) / span."""
    keys = list(keys)
    counts = cumulative_at_ticks(rows, keys, ts, weight, grid, key_frame)
    rates = trailing_rate_at_ticks(rows, keys, ts, weight, grid, span_s, step_s)
    return counts.join(rates, [*keys, "_k"], "left") \
        .select(*keys, "_k", "count", F.coalesce("rate", F.lit(0.0)).alias("rate"))


def meter_steps(marks: DataFrame, ts: str = "ts", weight: str = "weight",
                span_s: int = 10, step_s: int = 5, block: int = 1 << 12) -> DataFrame:
    """Meter of one mark stream at every step, from the first step after the
    earliest mark to the first step at least ``span_s`` after the latest.

    The step grid is dense: one row per step of the marks' time range. It is made
    and summed up in blocks of steps, and only the blocks' sums meet in one place,
    so a stray old mark makes more blocks but no larger task.
    """
    if span_s % step_s:
        raise ValueError("span must be a multiple of step")
    step_us = step_s * MICROS
    b = bucket_index(F.col(ts), step_s)
    per_step = marks.groupBy(b.alias("_b")).agg(F.sum(weight).alias("_n"))
    us = F.unix_micros(F.col(ts))
    bounds = marks.agg(
        (F.floor(F.min(us) / step_us) + 1).cast("long").alias("_lo"),
        F.ceil((F.max(us) + F.lit(span_s * MICROS)) / step_us).cast("long").alias("_hi"))
    first = F.col("_block") * block
    steps = bounds.filter(F.col("_lo").isNotNull()) \
        .select("_lo", "_hi", F.explode(F.sequence(F.floor(F.col("_lo") / block),
                                                   F.floor(F.col("_hi") / block))).alias("_block")) \
        .repartition("_block") \
        .select("_block", F.explode(F.sequence(F.greatest("_lo", first),
                                               F.least("_hi", first + (block - 1)))).alias("_s"))
    # a step's marks count at the next step and are in the trailing span of span/step steps
    seen = per_step.select(
        "_n", "_b", F.explode(F.sequence(F.col("_b") + 1, F.col("_b") + span_s // step_s)).alias("_s")) \
        .groupBy("_s").agg(F.sum(F.when(F.col("_b") == F.col("_s") - 1, F.col("_n"))).alias("_new"),
                           F.sum("_n").alias("_span"))
    before = per_step.groupBy(F.floor((F.col("_b") + 1) / block).alias("_block")) \
        .agg(F.sum("_n").alias("_sum"))
    blocks = steps.select("_block").distinct().join(before, "_block", "left").select(
        "_block", F.sum("_sum").over(Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy("_block").orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    return steps.join(seen, "_s", "left") \
        .withColumn("_count", F.sum("_new").over(within)).join(blocks, "_block").select(
            F.timestamp_seconds(F.col("_s") * step_s).alias("step_ts"),
            (F.coalesce("_before", F.lit(0)) + F.coalesce("_count", F.lit(0))).cast("long").alias("count"),
            (F.coalesce("_span", F.lit(0)) / F.lit(float(span_s))).alias("rate"))


def fill_idle_steps(steps: DataFrame, step_s: int = 5, block: int = 1 << 12) -> DataFrame:
    """Add the steps between those given: their count is that of the step before, their rate 0.

    Only the given steps, at most one per ``step_s`` of time, meet in one place; long gaps are filled in blocks.
    """
    numbered = steps.withColumn("_s", F.floor(F.unix_seconds("step_ts") / step_s))
    following = F.lead("_s").over(Window.orderBy("_s"))
    gaps = numbered.withColumn("_last", F.coalesce(following, F.col("_s") + 1) - 1)
    parts = gaps.withColumn("_from", F.explode(F.sequence("_s", "_last", F.lit(block).cast("long")))).repartition("_from")
    to = F.least(F.col("_from") + (block - 1), F.col("_last"))
    return parts.withColumn("_step", F.explode(F.sequence("_from", to))).select(
        F.timestamp_seconds(F.col("_step") * step_s).alias("step_ts"), "count",
        F.when(F.col("_step") == F.col("_s"), F.col("rate")).otherwise(0.0).alias("rate"))


def tick_tags(grid: TickGrid, span_s: int = 10, step_s: int = 5) -> Column:
    """Ticks that an update matters to, as an array of struct<k, seen>.

    ``seen`` marks the first tick that sees it; the others have it in their trailing
    span, which only updates with a value count in.
    """
    if span_s % step_s:
        raise ValueError("span must be a multiple of step")
    m = span_s // step_s
    b = bucket_index(F.col("point_ts"), step_s)
    rate_ticks = F.flatten(F.transform(
        F.sequence(F.lit(1).cast("long"), F.lit(m).cast("long")),
        lambda j: _ticks_for_step(b + j, grid, step_s)))
    vis = grid.visible_from(F.col("point_ts"))
    return F.concat(
        F.when(vis <= grid.last, F.array(F.struct(vis.alias("k"), F.lit(True).alias("seen"))))
        .otherwise(F.array().cast("array<struct<k:bigint,seen:boolean>>")),
        F.transform(F.when(F.col("value").isNotNull(), rate_ticks)
                    .otherwise(F.array().cast("array<bigint>")),
                    lambda k: F.struct(k.alias("k"), F.lit(False).alias("seen"))))


def tick_aggregates(points: DataFrame, grid: TickGrid, span_s: int = 10,
                    step_s: int = 5) -> DataFrame:
    """Everything counters, meters and gauges need per (series_id, _k), in one pass.

    Each distinct update is tagged with the first tick that sees it (for the
    cumulative sum and the latest reading) and with the ticks whose trailing
    span holds it (for meter rates), so one shuffle serves all three kinds:
    ``_n`` sum of non-null values seen first at the tick, ``_p`` latest
    (point_ts, point_id, reading) seen first at the tick, ``_r`` sum of values
    in the tick's trailing span.
    """
    tagged = points.select("series_id", "point_id", "point_ts", "value", "reading",
                           F.explode(tick_tags(grid, span_s, step_s)).alias("t"))
    seen = F.col("t.seen")
    return tagged.groupBy("series_id", F.col("t.k").alias("_k")).agg(
        F.sum(F.when(seen, F.col("value"))).alias("_n"),
        F.max(F.when(seen, F.struct("point_ts", "point_id", "reading"))).alias("_p"),
        F.sum(F.when(~seen, F.col("value"))).alias("_r"))


# ---------------------------------------------------------------- gauges


def gauge_latest(points: DataFrame, series: DataFrame) -> DataFrame:
    """Latest point by (point_ts, point_id) per series in ``series``."""
    latest = (distinct_points(points)
              .groupBy("series_id")
              .agg(F.max(F.struct("point_ts", "point_id", "reading")).alias("_l")))
    return latest.join(series, "series_id") \
        .select("series_id", F.col("_l.point_ts").alias("last_ts"),
                F.col("_l.reading").alias("reading"))


def latest_at_ticks(rows: DataFrame, keys, order, value: str, grid: TickGrid,
                    key_frame: DataFrame, out: str = "reading") -> DataFrame:
    """Per key and tick T: ``value`` of the latest row (by ``order``) with ts < T.

    order[0] is the timestamp. A later row with a null value replaces an
    earlier value; ticks before the first row give null.
    """
    keys = list(keys)
    vis = grid.visible_from(F.col(order[0]))
    per_tick = (rows.select(*keys, vis.alias("_k"), F.struct(*order, value).alias("_p"))
                .filter(F.col("_k") <= grid.last)
                .groupBy(*keys, "_k").agg(F.max("_p").alias("_p")))
    frame = _grid_frame(rows.sparkSession, grid, key_frame, keys)
    w = _keyed_window(keys).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    return (frame.join(per_tick, [*keys, "_k"], "left")
            .select(*keys, "_k", F.last("_p", ignorenulls=True).over(w)[value].alias(out)))


# ---------------------------------------------------------------- histograms


def latest_samples(samples: DataFrame, size: int = RESERVOIR_SIZE) -> DataFrame:
    """The ``size`` latest rows of each series, with their recency (1 = latest).

    The row_number filter plans as a partial WindowGroupLimit before the
    shuffle, so a hot series sends at most ``size`` rows per map task.
    """
    w = Window.partitionBy("series_id").orderBy(F.desc("point_ts"), F.desc("point_id"))
    return samples.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= size)


def histogram_reservoir(points: DataFrame, series: DataFrame,
                        size: int = RESERVOIR_SIZE) -> DataFrame:
    """The ``size`` latest non-null samples of each series, recency 1 = latest."""
    samples = distinct_points(points, ("point_id", "series_id", "point_ts", "value")) \
        .filter(F.col("value").isNotNull())
    return latest_samples(samples, size).join(series, "series_id") \
        .select("series_id", "point_id", "point_ts", "value", "recency")


def histogram_stats(points: DataFrame, series: DataFrame,
                    size: int = RESERVOIR_SIZE) -> DataFrame:
    """Count, min, max, mean, stddev and quantiles of each series' reservoir."""
    res = histogram_reservoir(points, series, size)
    stats = res.groupBy("series_id").agg(*reservoir_stats(F.col("value")))
    return series.join(stats, "series_id", "left") \
        .select("series_id", *finish_stats())


HIST_TICK_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("_k", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("min", T.LongType()),
    T.StructField("max", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    *[T.StructField(n, T.DoubleType()) for n, _ in QUANTILES],
])


def window_summaries(values: np.ndarray, ends: np.ndarray, size: int) -> dict:
    """Statistics of the windows values[max(0, e - size):e] for every end e > 0, as in ``finish_stats``.

    All windows are laid out as rows of one (len(ends), size) array, padded
    with NaN (which sorts last), so sorting and summarizing is vectorized.
    """
    idx = ends[:, None] - size + np.arange(size)[None, :]
    return row_summaries(values.astype(np.int64)[np.clip(idx, 0, None)], idx >= 0)


def row_summaries(whole: np.ndarray, held: np.ndarray) -> dict:
    """Statistics of each row of whole numbers, counting those that are ``held``; no row may lack any."""
    win = np.where(held, whole.astype(np.float64), np.nan)
    win.sort(axis=1)
    n = held.sum(axis=1)
    rows = np.arange(len(whole))
    # doubles hold whole numbers exactly up to 2^53 only
    limits = np.iinfo(np.int64)
    out = {"count": n.astype(np.int64), "min": np.where(held, whole, limits.max).min(axis=1),
           "max": np.where(held, whole, limits.min).max(axis=1)}
    out["mean"] = np.nansum(win, axis=1) / n
    dev = win - out["mean"][:, None]
    ss = np.nansum(dev * dev, axis=1)
    out["stddev"] = np.where(n > 1, np.sqrt(ss / np.maximum(n - 1, 1)), 0.0)
    for name, q in QUANTILES:
        h = np.clip(q * (n + 1), 1.0, n.astype(np.float64))
        lo = np.floor(h).astype(np.int64)
        hi = np.minimum(lo + 1, n)
        out[name] = win[rows, lo - 1] + (h - lo) * (win[rows, hi - 1] - win[rows, lo - 1])
    return out


def _reservoirs_at_ticks(first: int, last: int, size: int, chunk_ticks: int):
    all_ticks = np.arange(first, last + 1, dtype=np.int64)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ticks = all_ticks[(all_ticks // chunk_ticks) == int(pdf["_chunk"].iloc[0])]
        pdf = pdf.sort_values(["point_ts", "point_id"], kind="stable")
        ends = np.searchsorted(pdf["_k"].to_numpy(), ticks, side="right")
        keep = ends > 0
        stats = window_summaries(pdf["value"].to_numpy(), ends[keep], size)
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "_k": ticks[keep],
                             **stats}, columns=HIST_TICK_SCHEMA.fieldNames())

    return run


def _chunked_reservoirs(kept: DataFrame, grid: TickGrid, size: int,
                        chunk_ticks: int) -> DataFrame:
    """Per-tick statistics with ticks taken ``chunk_ticks`` at a time.

    A (series, chunk) group holds the chunk's own kept samples plus the
    ``size`` latest samples before the chunk (its carry-in). Samples are
    numbered per series in (point_ts, point_id) order; the carry-in of a
    chunk preceded by E samples is numbers (E - size, E], which lie
    in two blocks of ``size`` numbers, so it is an equi-join on the block.
    """
    order = Window.partitionBy("series_id").orderBy("point_ts", "point_id")
    numbered = kept.withColumn("_g", F.row_number().over(order).cast("long")) \
        .withColumn("_block", F.floor((F.col("_g") - 1) / size).cast("long")) \
        .withColumn("_chunk", F.floor(F.col("_k") / chunk_ticks).cast("long"))
    counts = numbered.groupBy("series_id", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    # every chunk of the grid, also those without samples of their own
    chunks = counts.select("series_id").distinct().select(
        "series_id", F.explode(F.sequence(F.lit(grid.first // chunk_ticks).cast("long"),
                                          F.lit(grid.last // chunk_ticks).cast("long")))
        .alias("_chunk"))
    per_chunk = chunks.join(counts, ["series_id", "_chunk"], "left") \
        .withColumn("_n", F.coalesce("_n", F.lit(0)))
    before = Window.partitionBy("series_id").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = per_chunk.withColumn("_earlier", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .filter(F.col("_earlier") > 0)
    blocks = starts.select(
        "series_id", "_chunk", "_earlier",
        F.explode(F.array_distinct(F.array(
            F.floor((F.col("_earlier") - 1) / size).cast("long"),
            F.greatest(F.floor((F.col("_earlier") - 1) / size) - 1, F.lit(0)).cast("long"))))
        .alias("_block"))
    carry = numbered.drop("_chunk").join(blocks, ["series_id", "_block"]) \
        .filter((F.col("_g") > F.col("_earlier") - size) & (F.col("_g") <= F.col("_earlier")))
    cols = ["series_id", "_chunk", "point_id", "point_ts", "value", "_k"]
    rows = numbered.select(*cols).unionByName(carry.select(*cols))
    return rows.groupBy("series_id", "_chunk").applyInPandas(
        _reservoirs_at_ticks(grid.first, grid.last, size, chunk_ticks), HIST_TICK_SCHEMA)


def histogram_at_ticks(samples: DataFrame, series: DataFrame, grid: TickGrid,
                       size: int = RESERVOIR_SIZE, chunk_ticks: int = 256) -> DataFrame:
    """Reservoir statistics per histogram series at every tick.

    ``samples`` are distinct updates with a non-null value. The reservoir at
    tick k holds the ``size`` latest samples visible at k; each of them is
    among the ``size`` latest of its own tick bucket. So each (series, bucket)
    keeps its ``size`` latest samples (a partial WindowGroupLimit trims them
    before the shuffle) and a series is left with at most size x ticks rows,
    whatever its volume, before it meets the list of series. Those groups are
    then walked tick by tick with numpy, ``chunk_ticks`` ticks at a time (see
    ``_chunked_reservoirs``), so no group exceeds size x (chunk_ticks + 1).
    """
    kept = (samples.select("point_id", "series_id", "point_ts", "value")
            .withColumn("_k", grid.visible_from(F.col("point_ts")))
            .filter(F.col("_k") <= grid.last))
    w = Window.partitionBy("series_id", "_k").orderBy(F.desc("point_ts"), F.desc("point_id"))
    kept = kept.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size) \
        .drop("_r").join(series, "series_id", "left_semi")
    stats = _chunked_reservoirs(kept, grid, size, chunk_ticks)
    frame = series.select("series_id", F.explode(grid.indexes()).alias("_k"))
    out = frame.join(stats, ["series_id", "_k"], "left")
    return out.select("series_id", "_k",
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      *[c for c in HIST_TICK_SCHEMA.fieldNames()[3:]])


def approx_quantiles(points: DataFrame, series: DataFrame,
                     probs=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of all samples of each series (sketches merge
    map-side, so a hot series costs one sketch per task)."""
    samples = distinct_points(points, ("point_id", "series_id", "value")) \
        .filter(F.col("value").isNotNull())
    agg = samples.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    return agg.join(series, "series_id").select(
        "series_id", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                            for i, p in enumerate(probs)])


# ---------------------------------------------------------------- silence


def silent_series(points: DataFrame, events: DataFrame, end: datetime, gap_s: int = 86_400) -> DataFrame:
    """Times of more than ``gap_s`` seconds in which a registered series got no update.

    A lifetime is cut by its start, its end (at most ``end``) and the updates in it. Of the
    updates within ``gap_s`` of each other only the first and last of a bucket of that length
    can border such a gap, so a hot series sends two times per bucket and task.
    """
    from ticktally.operators.registry import series_lifetimes

    until = F.least(F.coalesce("removed_at", F.lit(end)), F.lit(end))
    lives = series_lifetimes(events).filter(F.col("added_at") < F.lit(end)).withColumn("until", until)
    life = ["series_id", "kind", "added_at", "removed_at", "until"]
    borders = points.select("series_id", "point_ts").join(lives, "series_id") \
        .filter((F.col("point_ts") > F.col("added_at")) & (F.col("point_ts") < F.col("until"))) \
        .groupBy(*life, bucket_index(F.col("point_ts"), gap_s)).agg(F.min("point_ts").alias("a"), F.max("point_ts").alias("b"))
    cuts = borders.select(*life, F.explode(F.array("a", "b")).alias("silent_from")) \
        .unionByName(lives.select(*life, F.explode(F.array("added_at", "until")).alias("silent_from")))
    following = F.lead("silent_from").over(Window.partitionBy(*life).orderBy("silent_from"))
    is_long = F.unix_micros("silent_to") - F.unix_micros("silent_from") > gap_s * MICROS
    lives_on = F.col("removed_at").isNull() | (F.col("removed_at") > F.lit(end))
    return cuts.withColumn("silent_to", following).filter(is_long).select(
        "series_id", "kind", "silent_from", "silent_to", ((F.col("silent_to") == F.lit(end)) & lives_on).alias("ongoing"))


# ---------------------------------------------------------------- quarantine


def series_info(events: DataFrame) -> DataFrame:
    """Per registered series: latest kind and all lifetimes as an array."""
    from ticktally.operators.registry import series_lifetimes

    kinds = latest_kind(events)
    lives = series_lifetimes(events).groupBy("series_id").agg(
        F.collect_list(F.struct("added_at", "removed_at")).alias("lifetimes"))
    return kinds.join(lives, "series_id", "left")


def quarantine(points: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each distinct update: unregistered, unsupported_kind, null_value,
    outside_lifetime, or null when clean.

    Updates meet one row per series carrying its kind and lifetimes, so the
    lifetime test is an array predicate and the join never multiplies rows.
    """
    from ticktally.operators.registry import SUPPORTED_KINDS

    per_point = distinct_by_id(points, "point_id", ("point_id", "series_id", "point_ts", "value"),
                               copies="copies")
    info = series_info(events).withColumn("_registered", F.lit(True))
    ts = F.col("point_ts")
    inside = F.exists(F.coalesce("lifetimes", F.array().cast(
        "array<struct<added_at:timestamp,removed_at:timestamp>>")),
        lambda l: (l["added_at"] <= ts) & (l["removed_at"].isNull() | (ts < l["removed_at"])))
    reason = (F.when(F.col("_registered").isNull(), "unregistered")
              .when(~F.col("kind").isin(*SUPPORTED_KINDS), "unsupported_kind")
              .when(F.col("value").isNull() & (F.col("kind") != "gauge"), "null_value")
              .when(~inside, "outside_lifetime"))
    return per_point.join(info, "series_id", "left") \
        .select("point_id", "series_id", "copies", reason.alias("reason"))
