"""Checks of jobs whose result is derived from other jobs (no reference SQL)."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ticktally.plans import text_jobs
from ticktally.sources import read_input
from ticktally.streaming import jobs as SJ


def test_line_histogram_counts_lines_up_to_500(spark, tiny, sf001):
    for folder in (tiny, sf001):
        lines = read_input(spark, folder, "text_lines").select("line_id").distinct().count()
        r = text_jobs.line_histogram(spark, folder).first()
        assert r["count"] == min(lines, 500)
        assert (r["min"], r["max"], r.mean, r.stddev, r.p50, r.p999) == (1, 1, 1.0, 0.0, 1.0, 1.0)


def test_keyed_tokens_put_each_word_in_one_partition(spark, tiny):
    df = text_jobs.keyed_tokens(spark, tiny).withColumn("_p", F.spark_partition_id())
    spread = df.groupBy("word").agg(F.countDistinct("_p").alias("n")).filter("n > 1")
    assert spread.count() == 0
    assert df.count() == text_jobs.tokenize(spark, tiny).count()


def _write_lines(folder, batches):
    """Made-up line files, one per micro-batch, in arrival order."""
    out = os.path.join(folder, "text_lines.parquet")
    os.makedirs(out, exist_ok=True)
    schema = pa.schema([("line_id", pa.int64()), ("recv_ts", pa.timestamp("us", tz="UTC")),
                        ("shard", pa.int32()), ("feeder", pa.string()), ("line", pa.string())])
    lid = 0
    for i, batch in enumerate(batches):
        rows = []
        for sec, word in batch:
            lid += 1
            rows.append((lid, sec * 1_000_000, 0, None, word))
        cols = list(zip(*rows))
        path = os.path.join(out, f"part-{i:05d}.parquet")
        pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(cols, schema)],
                                schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_closed_windows_drop_rows_behind_the_watermark(spark, tmp_path):
    _write_lines(str(tmp_path / "in"), [[(1, "a"), (9, "a"), (10, "a")], [(25, "b"), (26, "b")],
                                        [(3, "a")], [(60, "z")]])
    got = SJ.window_counts_closed(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                                  delay="0 seconds", max_files=1).collect()
    assert sorted((int(r.window_start.timestamp()), r.word, r.total) for r in got) == \
        [(0, "a", 2), (10, "a", 1), (20, "b", 2)]


def test_reject_meter_counts_late_lines_in_steps_that_close_later(spark, tmp_path):
    _write_lines(str(tmp_path / "in"), [[(1001, "a"), (1002, "b")], [(1020, "c")], [(1003, "late")], [(1040, "d")]])
    got = SJ.reject_meter(spark, str(tmp_path / "in"), str(tmp_path / "out"), delay_s=0, max_files=1).collect()
    assert sorted((int(r.step_ts.timestamp()), r["count"], r.rate) for r in got) == \
        [(1005, 2, 0.2), (1010, 2, 0.2), (1015, 2, 0.0), (1020, 2, 0.0), (1025, 4, 0.1), (1030, 4, 0.1)]
