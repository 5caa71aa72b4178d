"""Streaming jobs equal their batch counterparts, across micro-batches and restarts.

Each input table is split into several files in arrival order; the stream
reads one file per micro-batch, is stopped after the first half of the files
exists, and is restarted from its checkpoint once the rest arrive.
"""

import os
import shutil
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticktally.plans import metric_jobs, registry_jobs, text_jobs
from ticktally.streaming import jobs as SJ
from tests.oracle import normalized

TABLES = ("text_lines", "metric_points", "series_registry")
PARTS = 4


def _split(src_folder, dst_folder, table, upto):
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    out = os.path.join(dst_folder, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    n = t.num_rows
    for i in range(upto):
        path = os.path.join(out, f"part-{i:05d}.parquet")
        if not os.path.exists(path):
            lo, hi = n * i // PARTS, n * (i + 1) // PARTS
            pq.write_table(t.slice(lo, hi - lo), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run_in_two_phases(src, tmp_path, job, **kw):
    data = str(tmp_path / "in")
    out = str(tmp_path / "out")
    for t in TABLES:
        _split(src, data, t, PARTS // 2)
    job(data, out, **kw)
    for t in TABLES:
        _split(src, data, t, PARTS)
    return job(data, out, **kw)


CASES = {
    "line_ingest": (SJ.line_ingest, text_jobs.line_scan),
    "word_totals": (SJ.word_totals, text_jobs.word_totals),
    "validation_summary": (SJ.validation_summary, text_jobs.validation_summary),
    "rolling_word_counts": (SJ.rolling_word_counts, text_jobs.rolling_word_counts),
    "rolling_email_counts": (SJ.rolling_email_counts, text_jobs.email_rolling_counts),
    "window_counts_update": (SJ.window_counts_update, text_jobs.tumbling_word_counts),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_text_stream_equals_batch(spark, odd, tiny, tmp_path, name):
    stream_job, batch_job = CASES[name]
    # Running totals follow arrival order across micro-batches, so those cases
    # use input whose file order is line_id order (the odd copy is shuffled).
    src = tiny if name.startswith("rolling_") else odd
    got = run_in_two_phases(src, tmp_path, lambda d, o: stream_job(spark, d, o, max_files=1))
    want = batch_job(spark, src)
    assert got.columns == want.columns
    assert normalized(got.collect()) == normalized(want.collect())


def test_email_stream_keeps_reject_counters(spark, odd, tmp_path):
    addresses, rejects = run_in_two_phases(
        odd, tmp_path, lambda d, o: SJ.email_counts(spark, d, o, max_files=1))
    assert normalized(addresses.collect()) == \
        normalized(text_jobs.email_counts(spark, odd).collect())
    assert normalized(rejects.collect()) == \
        normalized(text_jobs.shard_reject_counters(spark, odd).collect())


METRIC_CASES = {
    "counter_totals": (SJ.counter_totals, metric_jobs.counter_totals, "counter"),
    "gauge_latest": (SJ.gauge_latest, metric_jobs.gauge_latest, "gauge"),
    "histogram_stats": (SJ.histogram_stats, metric_jobs.histogram_stats, "histogram"),
}


@pytest.mark.parametrize("name", sorted(METRIC_CASES))
def test_metric_stream_equals_batch(spark, odd, tmp_path, name):
    stream_job, batch_job, kind = METRIC_CASES[name]
    got = run_in_two_phases(odd, tmp_path, lambda d, o: stream_job(spark, d, o, max_files=1))
    want = batch_job(spark, odd)
    if kind == "histogram":
        want = want.filter("count > 0")
    series = metric_jobs._series(spark, odd, kind)
    got = got.join(series, "series_id", "left_semi").select(*want.columns)
    if kind == "counter":
        # counters without any update may be absent from the stream's output
        assert got.join(want, "series_id", "left_anti").count() == 0
        want = want.join(got, "series_id", "left_semi")
    g, w = normalized(got.collect()), normalized(want.collect())
    assert g == w, (set(g) - set(w), set(w) - set(g))


def test_reject_counter_goes_on_after_a_restart(spark, odd, tmp_path):
    def run(data, out):
        SJ.rolling_email_counts(spark, data, out, max_files=1)
        return SJ.rejected_tokens(spark, out)

    summary = text_jobs.validation_summary(spark, odd).agg(F.sum("rejected")).first()[0]
    assert run_in_two_phases(odd, tmp_path, run) == summary


def test_rolling_counts_in_any_order_of_arrival(spark, odd, tmp_path):
    rows = run_in_two_phases(odd, tmp_path, lambda d, o: SJ.rolling_word_counts(spark, d, o, max_files=1))
    assert rows.select("line_id", "pos").distinct().count() == rows.count()
    found = rows.groupBy("word").agg(F.count("*").alias("n"), F.countDistinct("running_total").alias("distinct"),
                                     F.min("running_total").alias("low"), F.max("running_total").alias("total"))
    assert found.filter("low != 1 OR n != total OR distinct != total").isEmpty()
    assert normalized(found.select("word", "total").collect()) == normalized(text_jobs.word_totals(spark, odd).collect())


def _copy_head(src, tmp_path, tables):
    """A folder with these tables without rows, and the other inputs as they are."""
    folder = tmp_path / "empty"
    folder.mkdir()
    for name in (*TABLES, "reporter_settings"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        pq.write_table(table.slice(0, 0) if name in tables else table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["stream_report_snapshots", "stream_metric_report_messages", "stream_meter_series", "stream_reject_meter",
                                 "stream_max_window_gauge", "stream_histogram_stats", "stream_rolling_word_counts"])
def test_streams_of_empty_tables_give_no_rows(spark, tiny, tmp_path, job):
    from ticktally.plans import stream_jobs

    assert getattr(stream_jobs, job)(spark, _copy_head(tiny, tmp_path, TABLES)).collect() == []


def test_window_gauge_of_closed_windows(spark, tiny, tmp_path):
    """With a delay that no line exceeds, the rows are those of the batch job for the closed windows."""
    got = run_in_two_phases(tiny, tmp_path, lambda d, o: SJ.max_window_gauge(spark, d, o, delay="12 hours", max_files=1))
    newest = pc.max(pq.read_table(os.path.join(tiny, "text_lines.parquet"))["recv_ts"]).as_py()
    want = text_jobs.max_window_gauge(spark, tiny).filter(
        F.col("window_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(newest - timedelta(hours=12)))
    rows = got.collect()
    assert rows and normalized(rows) == normalized(want.select(*got.columns).collect())


def _meter_steps(points, meters, rounds, delay_us, step_us=5_000_000, span_us=10_000_000):
    """Every step as it closes after a round of updates, one update at a time."""
    out, arrived, closed, newest, seen = [], {}, 0, 0, set()
    for round_ in rounds:
        for i in round_:
            point_id, series, ts, value = points[i]
            newest = max(newest, ts)
            if series in meters and value is not None and point_id not in seen:
                seen.add(point_id)
                arrived.setdefault(series, []).append((ts, value))
        last = (newest - delay_us) // step_us
        for series, marks in arrived.items():
            steps = {ts // step_us + j for ts, _ in marks for j in (1, 2)}
            for step in (k for k in steps if closed < k <= last):
                before = [value for ts, value in marks if ts < step * step_us]
                inside = [value for ts, value in marks if step * step_us - span_us <= ts < step * step_us]
                out.append((series, step * step_us, sum(before), sum(inside) / 10))
        closed = max(closed, last)
    return sorted(out)


def test_meter_steps_hold_what_had_arrived_when_they_closed(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "metric_points.parquet"))
    points = list(zip(table["point_id"].to_pylist(), table["series_id"].to_pylist(),
                      np.array(table["point_ts"].cast("timestamp[us]").to_numpy(), "datetime64[us]").astype(int).tolist(), table["value"].to_pylist()))
    meters = {row.series_id for row in metric_jobs._series(spark, odd, "meter").collect()}
    got = run_in_two_phases(odd, tmp_path, lambda d, o: SJ.meter_series(spark, d, o, delay_s=3600, max_files=1))
    n = len(points)
    rounds = [range(n * i // PARTS, n * (i + 1) // PARTS) for i in range(PARTS)]
    rows = sorted(tuple(row) for row in got.select("series_id", F.unix_micros("step_ts"), "count", "rate").collect())
    assert rows and rows == _meter_steps(points, meters, rounds, 3_600_000_000)


def test_reject_meter_equals_batch_at_closed_steps(spark, tiny, tmp_path):
    """With a delay that no line exceeds, all steps up to the last that closed are those of the batch job."""
    got = run_in_two_phases(tiny, tmp_path, lambda d, o: SJ.reject_meter(spark, d, o, delay_s=12 * 3600, max_files=1))
    newest = pc.max(pq.read_table(os.path.join(tiny, "text_lines.parquet"))["recv_ts"]).as_py()
    first, last = got.agg(F.min(F.unix_seconds("step_ts")), F.max(F.unix_seconds("step_ts"))).first()
    assert 12 * 3600 <= newest.timestamp() - last < 13 * 3600
    want = text_jobs.reject_meter_series(spark, tiny).filter(F.unix_seconds("step_ts").between(first, last))
    rows = got.filter("count > 0")
    assert got.columns == want.columns
    assert not rows.isEmpty() and rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()


def test_live_series_stream_equals_batch(spark, odd, tmp_path):
    got = run_in_two_phases(odd, tmp_path, lambda d, o: SJ.live_series(spark, d, o, max_files=1))
    want = registry_jobs.live_series(spark, odd)
    assert normalized(got.collect()) == normalized(want.collect())


def _arrived_between(table, ts, start, end):
    """Rows of a table that arrive from ``start`` until ``end``; late ones come with newer rows."""
    arrival = np.maximum.accumulate(table[ts].to_numpy())
    return table.filter(pa.array((arrival >= np.datetime64(start)) & (arrival < np.datetime64(end))))


def test_bounded_copy_state_matches_exact_when_the_bound_holds(spark, tiny, tmp_path):
    exact = SJ.line_ingest(spark, tiny, str(tmp_path / "a"))
    bounded = SJ.line_ingest(spark, tiny, str(tmp_path / "b"), copies_within="1 day")
    assert normalized(exact.collect()) == normalized(bounded.collect())


def test_state_is_kept_on_disk(spark, tiny, tmp_path):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    SJ.line_ingest(spark, tiny, str(tmp_path))
    state = tmp_path / "_ck" / "state"
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before


def _take_in(states, series_id, updates):
    """Updates (tick, time, value, reading) that were made up for a test, each a sample too."""
    states.add([pd.DataFrame([{
        "series_id": series_id, "tick": tick, "added": value, "in_span": 0, "marks": 0, "is_row": True, "is_sample": True,
        "ts": ts, "id": ts, "value": value, "reading": reading, "event": None} for tick, ts, value, reading in updates])])
