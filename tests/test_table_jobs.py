import pytest

from ticktally.plans import table_jobs
from tests.oracle import assert_matches_reference

JOBS = ["points_ingest", "registry_ingest", "word_totals_upsert", "live_series_upsert"]


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, odd, job):
    assert_matches_reference(getattr(table_jobs, job)(spark, odd), odd, job)


def test_points_table_is_partitioned_by_date(spark, tiny, tmp_path):
    table_jobs.ingest_points(spark, tiny, str(tmp_path / "t"), str(tmp_path / "ck"))
    parts = sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("point_date="))
    assert parts and all(len(p) == len("point_date=2026-02-03") for p in parts)


def test_ingest_resumes_without_repeating_rows(spark, tiny, tmp_path):
    first = table_jobs.ingest_points(spark, tiny, str(tmp_path / "t"), str(tmp_path / "ck")).count()
    again = table_jobs.ingest_points(spark, tiny, str(tmp_path / "t"), str(tmp_path / "ck")).count()
    assert first == again > 0


def test_day_merges_take_in_days_in_any_order_and_rows_that_arrive_later(spark, tiny, tmp_path):
    from pyspark.sql import functions as F

    from ticktally.plans import registry_jobs, text_jobs
    from ticktally.sources import read_input
    from tests.oracle import normalized

    words, series = str(tmp_path / "w"), str(tmp_path / "s")
    lines, events = read_input(spark, tiny, "text_lines"), read_input(spark, tiny, "series_registry")
    # every other row of all days, then whole days, the later ones first and one of them twice
    for days, step in (("true", 2), ("{} >= '2026-02-06'", 1), ("{} < '2026-02-07'", 1)):
        table_jobs.merge_word_totals(lines.where(days.format("recv_ts")).where(F.col("line_id") % step == 0), words)
        table_jobs.merge_live_series(events.where(days.format("event_ts")).where(F.col("event_id") % step == 0), series)
    want = text_jobs.word_totals(spark, tiny)
    assert normalized(table_jobs.stored_word_totals(spark, words).select(*want.columns).collect()) == normalized(want.collect())
    want = registry_jobs.live_series(spark, tiny)
    assert normalized(table_jobs.stored_live_series(spark, series).select(*want.columns).collect()) == normalized(want.collect())


def test_quarantine_tables_split_distinct_points(spark, odd, tmp_path):
    from ticktally.plans import metric_jobs, registry_jobs

    out = str(tmp_path / "q")
    table_jobs.write_point_quarantine(spark, odd, out)
    clean = spark.read.parquet(f"{out}/clean")
    held = spark.read.parquet(f"{out}/quarantined")
    reasons = metric_jobs.point_quarantine(spark, odd)
    assert clean.count() == reasons.filter("reason is null").count()
    assert held.count() == reasons.filter("reason is not null").count()
    assert clean.join(held, "point_id").count() == 0

    table_jobs.write_registry_quarantine(spark, odd, str(tmp_path / "r"))
    held_events = spark.read.parquet(str(tmp_path / "r"))
    outcomes = registry_jobs.registry_event_outcomes(spark, odd)
    assert held_events.count() == outcomes.filter(
        "outcome in ('no_op_remove', 'unsupported_kind', 'unknown_action')").count() > 0
