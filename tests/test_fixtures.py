"""Edge cases of the operators on small inputs built here (all made up for the tests)."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticktally.functions.names import sanitize
from ticktally.functions.time import TickGrid
from ticktally.operators import lines as L, metrics as M, registry as R
from ticktally.sources.schemas import METRIC_POINTS, SERIES_REGISTRY, TEXT_LINES


def ts(sec):
    return datetime.fromtimestamp(sec, tz=timezone.utc)


def lines_df(spark, texts, shard=0, start_id=1):
    rows = [(start_id + i, ts(i), shard, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXT_LINES)


# ---------------------------------------------------------------- F1 tokens

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a\r", ["a\r"]),
    (None, []),
]


def test_tokenize_splits_like_single_space_split(spark):
    texts = [t for t, _ in TOKEN_CASES]
    toks = L.tokenize(lines_df(spark, texts)).collect()
    got = {}
    for r in sorted(toks, key=lambda r: (r.line_id, r.pos)):
        got.setdefault(r.line_id, []).append(r.word)
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got.get(i + 1, []) == want, TOKEN_CASES[i]


# ---------------------------------------------------------------- F2 validation

VALID = ["a@b.co", "a.b+c@d-e.f.org", "_@_._", "a@b.c-d", "a." * 20000 + "a@b.co"]
INVALID = ["a@b", "a..b@c.de", "a@b.co,", "a@b.co.", "é@b.co", "a@b+c.de", "",
           "a@b.co\n", "a@b.co\r", "@b.co", "a@.b.co", "a-@b.co", "a@b.co-", "a@@b.co"]


def test_email_validity(spark):
    df = spark.createDataFrame([(w,) for w in VALID + INVALID], "word string")
    got = {r.word: r.ok for r in df.select("word", L.is_email(F.col("word")).alias("ok")).collect()}
    assert all(got[w] for w in VALID)
    assert not any(got[w] for w in INVALID)


def test_no_valid_address(spark):
    df = lines_df(spark, ["no address here", "", "   "])
    s = L.validation_summary(df).collect()
    assert [(r.tokens, r.accepted, r.rejected) for r in s] == [(4, 0, 4)]
    assert L.email_tokens(L.with_at_sign(df)).count() == 0


def test_copies_of_a_line_count_once(spark):
    df = lines_df(spark, ["a@b.co x"])
    s = L.validation_summary(df.unionByName(df)).collect()
    assert [(r.tokens, r.accepted) for r in s] == [(2, 1)]


# ---------------------------------------------------------------- F3 windows


# ---------------------------------------------------------------- F4 meter

@pytest.mark.parametrize("block", [2, 1 << 12])
def test_meter_steps(spark, block):
    marks = spark.createDataFrame([(ts(t), 1) for t in (1, 2, 6, 11, 12, 13)],
                                  "ts timestamp, weight long")
    got = M.meter_steps(marks, block=block).orderBy("step_ts").collect()
    assert [r.step_ts.timestamp() for r in got] == [5, 10, 15, 20, 25]
    assert [r["count"] for r in got] == [2, 3, 6, 6, 6]
    assert [r.rate for r in got] == pytest.approx([0.2, 0.3, 0.4, 0.3, 0.0])


def test_meter_at_ticks(spark):
    marks = spark.createDataFrame([("m", ts(t), 1) for t in (1, 2, 6, 11, 12, 13)],
                                  "series_id string, ts timestamp, weight long")
    grid = TickGrid(5, ts(0), ts(25))
    keys = spark.createDataFrame([("m",)], "series_id string")
    got = M.meter_at_ticks(marks, ["series_id"], "ts", "weight", grid, keys).orderBy("_k").collect()
    assert [r["count"] for r in got] == [2, 3, 6, 6, 6]
    assert [r.rate for r in got] == pytest.approx([0.2, 0.3, 0.4, 0.3, 0.0])


# ---------------------------------------------------------------- F5 histograms

HIST_CASES = {
    "ten": (list(range(1, 11)), (10, 1, 10, 5.5, 3.027650, 5.5, 8.25, 10, 10, 10, 10)),
    "one": ([7], (1, 7, 7, 7, 0, 7, 7, 7, 7, 7, 7)),
    "six_hundred": (list(range(1, 601)),
                    (500, 101, 600, 350.5, 144.481833, 350.5, 475.75, 575.95, 590.98, 595.99,
                     600)),
    "constant": ([1] * 600, (500, 1, 1, 1, 0, 1, 1, 1, 1, 1, 1)),
}


def test_histogram_statistics(spark):
    rows = []
    pid = 0
    for name, (vals, _) in HIST_CASES.items():
        for i, v in enumerate(vals):
            pid += 1
            rows.append((pid, name, ts(i), v, None))
    points = spark.createDataFrame(rows, METRIC_POINTS)
    series = spark.createDataFrame([(n,) for n in [*HIST_CASES, "none"]], "series_id string")
    got = {r.series_id: r for r in M.histogram_stats(points, series).collect()}
    for name, (_, want) in HIST_CASES.items():
        r = got[name]
        vals = (r["count"], r["min"], r["max"], r.mean, r.stddev, r.p50, r.p75, r.p95, r.p98,
                r.p99, r.p999)
        assert vals == pytest.approx(want, rel=1e-6), name
    empty = got["none"]
    assert empty["count"] == 0 and empty["min"] is None and empty.p50 is None


def test_histogram_at_ticks_matches_reservoir_at_each_tick(spark):
    rows = [(i, "h", ts(i), i % 7, None) for i in range(1, 1300)]
    points = spark.createDataFrame(rows, METRIC_POINTS)
    series = spark.createDataFrame([("h",)], "series_id string")
    grid = TickGrid(100, ts(0), ts(1500))
    got = {r["_k"]: r for r in M.histogram_at_ticks(points, series, grid).collect()}
    for k, r in got.items():
        visible = [v for (_, _, t, v, _) in rows if t.timestamp() < k * 100][-500:]
        assert r["count"] == len(visible)
        if visible:
            assert r["max"] == max(visible) and r.mean == pytest.approx(sum(visible) / len(visible))


# ---------------------------------------------------------------- F6 names, labels, records

def test_sanitize(spark):
    df = spark.createDataFrame([("a.b-c d:e",), ("速率",), ("a😀b",)], "s string")
    assert [r.o for r in df.select(sanitize(F.col("s")).alias("o")).collect()] == \
        ["a_b_c_d:e", "__", "a_b"]


def registry_df(spark, rows):
    return spark.createDataFrame(rows, SERIES_REGISTRY)


def test_labels_name_override_and_collision(spark):
    ev = registry_df(spark, [
        (1, "s1", ts(0), "add", "counter", ["job"], "n", {"<name>": "x", "<h>": "1", "<": "z"}),
        (2, "s2", ts(0), "add", "counter", ["job"], "n", {"<a.b>": "1", "<a-b>": "2"}),
    ])
    labels = {(r.series_id, r.label): (r.value, r.raw_key) for r in R.metric_labels(ev).collect()}
    assert labels[("s1", "name")] == ("x", "<name>")
    assert labels[("s1", "h")] == ("1", "<h>")
    assert labels[("s2", "a_b")] == ("1", "<a.b>")
    assert labels[("s2", "name")] == ("job_n", None)
    lost = {(r.series_id, r.raw_key): r.outcome for r in R.label_collisions(ev).collect()}
    assert lost == {("s1", "<"): "too_short", ("s2", "<a-b>"): "overwritten"}


# ---------------------------------------------------------------- F7 lifetimes and snapshots


def test_histogram_at_ticks_in_chunks_matches_unchunked(spark):
    import random

    rnd = random.Random(7)
    rows, pid = [], 0
    for series, n in (("dense", 4000), ("sparse", 40), ("bursty", 900)):
        for _ in range(n):
            pid += 1
            t = rnd.randrange(0, 3000) if series != "bursty" else rnd.choice([5, 6, 2900])
            rows.append((pid, series, ts(t), rnd.randrange(-5, 10**6), None))
    points = spark.createDataFrame(rows, METRIC_POINTS)
    series = spark.createDataFrame([("dense",), ("sparse",), ("bursty",), ("empty",)],
                                   "series_id string")
    grid = TickGrid(10, ts(0), ts(3100))
    whole = M.histogram_at_ticks(points, series, grid, size=50, chunk_ticks=10_000).collect()
    parts = M.histogram_at_ticks(points, series, grid, size=50, chunk_ticks=7).collect()
    assert len(whole) == 4 * 310
    assert sorted(whole) == sorted(parts)


def test_late_lines_ranges_agree_with_one_range(spark, odd):
    raw = spark.read.parquet(f"{odd}/text_lines.parquet")
    one = L.late_lines(raw, chunk_lines=1 << 40).collect()
    many = L.late_lines(raw, chunk_lines=97).collect()
    assert one and sorted(one) == sorted(many)
