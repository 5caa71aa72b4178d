import pytest

from ticktally.plans import metric_jobs, registry_jobs
from tests.oracle import assert_matches_reference

REGISTRY = ["metric_names", "metric_labels", "label_collisions", "unsupported_series",
            "series_lifetimes", "live_series", "registry_event_outcomes"]
METRICS = ["counter_totals", "counter_series", "meter_series", "gauge_latest", "gauge_series",
           "histogram_reservoir", "histogram_stats", "histogram_series", "point_quarantine",
           "silent_series"]


@pytest.mark.parametrize("job", REGISTRY)
def test_registry_matches_reference_sql(spark, odd, job):
    assert_matches_reference(getattr(registry_jobs, job)(spark, odd), odd, job)


def test_silent_series_on_odd_rows(spark, odd):
    assert_matches_reference(metric_jobs.silent_series(spark, odd), odd, "silent_series")


def test_approx_quantiles_within_rank_bound(spark, sf001):
    import math

    from tests.oracle import duck_rows

    got = {r.series_id: r for r in metric_jobs.approx_series_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, """
        WITH pts AS (SELECT DISTINCT point_id, series_id, value FROM metric_points WHERE value IS NOT NULL),
        kinds AS (SELECT series_id, kind FROM (SELECT DISTINCT * FROM series_registry)
                  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY event_ts DESC, event_id DESC) = 1)
        SELECT series_id, list(value ORDER BY value) FROM pts JOIN kinds USING (series_id)
        WHERE kind = 'histogram' GROUP BY 1""")
    assert set(got) == {s for s, _ in rows}
    for series, xs in rows:
        n = len(xs)
        assert got[series].n == n
        for q, v in ((0.5, got[series].p50), (0.95, got[series].p95), (0.99, got[series].p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n, (series, q)
